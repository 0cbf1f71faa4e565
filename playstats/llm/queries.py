"""The corpus operators applied to the tables under a folder, each to its whole table.

Every function takes ``(spark, root)``. ``root`` holds ``documents``, ``pages``, ``benchmark``,
``embeddings`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import hashlib
import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import (
    decontamination,
    importance,
    licenses,
    mixing,
    near_duplicates,
    pseudonyms,
    quality_rules,
    sharding,
    tokens,
    toxicity,
    url_filter,
    vector_codes,
)
from playstats.llm.url_filter import Rule
from playstats.operators.joins import small_side
from playstats.sources.scratch import stored

#: Sites whose pages are decided by name.
SITE_RULES = (
    Rule("org/", "allow"),
    Rule("example.org/es/", "block"),
    Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"),
    Rule("com/de/", "block"),
)
#: Patterns of link farms and shops, for all other pages.
JUNK_PATTERNS = (
    Rule("spam-farm.*", "block"),
    Rule("cheap-pills.*", "block"),
    Rule("*/casino/", "block"),
    Rule("*/free-download/", "block"),
    Rule("*.exe", "block"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its address: site rules first, then junk patterns."""
    pages = table(spark, root, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, SITE_RULES, JUNK_PATTERNS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "fallback_rule")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    mixed = mixing.mix(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """The training shard of every document."""
    docs = table(spark, root, "documents")
    return sharding.with_shard(docs, sharding.document_key()).select("doc_id", "shard")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of the items' ids."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate documents that every document belongs to."""
    docs = table(spark, root, "documents")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "class_size")


def held_out() -> Column:
    """Documents that no model learns from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    return toxicity.train(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, by a model of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = toxicity_model(docs, table(spark, root, "labels"))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it passes all rules."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    judged = quality_rules.with_quality(docs, quality_rules.ordered_rules(docs))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept")


def without_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with pseudonyms in place of private values.

    The key is the session's ``spark.playstats.pseudonymKey``; set it to a secret of your own.
    Without one, each run draws a key, and the pseudonyms of different runs do not match.
    """
    key = spark.conf.get("spark.playstats.pseudonymKey", None) or token_hex(32)
    docs = table(spark, root, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(docs, key)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names, with their similarity to a known notice."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return licenses.with_licenses(docs).select("doc_id", "licenses")


def vector_codes_by_label(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector, its error, and the error of all vectors with its label."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    coded, books = vector_codes.with_codes(vectors)
    coded = stored(coded)
    totals = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = small_side(totals.withColumnRenamed("label", "same_label"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id",
        F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to draw so that they resemble the benchmark texts, best first."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    ranked = importance.with_ranks(docs, table(spark, root, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text they decode to.

    The environment variable TOKENIZER_DIR names the folder of the vocabulary.
    """
    encoder = tokens.read_encoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    docs = table(spark, root, "documents").select("doc_id", "text")
    ids = F.concat_ws(",", F.col("tokens").cast("array<string>"))
    return tokens.with_tokens(docs, encoder, decoded="decoded").select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
