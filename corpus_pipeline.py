"""From raw documents to training shards, in five stages.

Toxic documents go, one document of each group of near duplicates stays, documents that repeat
benchmark items go, the sources are mixed to their target weights, and what is left is placed on
shards. Each stage takes ``(spark, docs, root)`` and works on all that the previous one kept;
``root`` holds the tables of labels and benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from playstats.llm.queries import table, toxicity_model
from playstats.llm.staging import stored


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that score as toxic."""
    scored = toxicity.with_toxicity(docs, toxicity_model(docs, table(spark, root, "labels")))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that benchmark items make up too much of; cut items out of the others."""
    # Stored, so that every text is searched once, not again for the filter, and a task never keeps
    # several Python processes busy, whose memory its executor would hold through later stages.
    found = stored(decontamination.find_items(docs, table(spark, root, "benchmark")))
    clean = decontamination.without_spans(found.where(~F.col("contaminated")))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every document as often as the mix of sources wants it."""
    taken = mixing.mix(docs).where("copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return taken.withColumn("__copy", copies).select(docs.columns)


def on_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the training shard of every document."""
    return sharding.with_shard(docs, sharding.document_key())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
    ("sharding", on_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn on the documents under ``root``, each result stored before the next."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
