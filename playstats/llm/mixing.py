"""Mixing sources to target weights by Pareto order sampling.

A source's target in words divided by its size says how often each of its documents is wanted.
The whole part is certain: every document is taken that many times. The rest is sampled: each
document draws random odds u / (1 - u), divided by its inclusion odds, and the documents with the
smallest quotients are taken while they fit into the source's remaining words. A few more, four
of each doubling in size at most, close the gap that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.staging import stored, word_count

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3
#: The order of a source's documents is cut into this many steps to find where its words are
#: filled; only the documents of one step are then ranked one by one.
STEPS = 16_384
#: Most sources whose targets are sent to every executor (a few megabytes).
BROADCAST_SOURCES = 50_000


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES
) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and its ``target`` in words.

    The targets share the sum of all sizes by weight. One that would exceed ``most_copies``
    times its source stops there, and the others share the excess. The windows run over one row
    per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("__limit", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    stopped = F.sum("__most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("__weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    words_left = F.sum("source_size").over(every) - F.coalesce(stopped, F.lit(0))
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("__weight", F.element_at(F.array(*map(F.lit, weights)), place))
        .withColumn("__most", F.col("source_size") * most_copies)
        .withColumn("__limit", F.col("__most") / F.col("__weight"))
        # Words per unit of weight if exactly the sources before this one had stopped. It grows
        # up to the right split and falls after it, so the largest value is the common level.
        .withColumn("__level", words_left / weight_left)
        .withColumn("__level", F.max("__level").over(every))
        .select(
            "source",
            "source_size",
            F.least(F.col("__most"), F.col("__weight") * F.col("__level")).alias("target"),
        )
    )


def _by_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join a per-source table; the NULL source is a source like any other.

    The table is counted first. If it is small, no document moves; otherwise Spark shuffles.
    """
    other = per_source.withColumnRenamed("source", "__source")
    if other.count() <= BROADCAST_SOURCES:
        other = F.broadcast(other)
    return rows.join(other, F.col("source").eqNullSafe(F.col("__source")), how).drop("__source")


def mix(
    docs: DataFrame,
    *,
    priority: Column | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = 17,
) -> DataFrame:
    """Add ``size, source_size, target, copies`` and ``taken`` to every document.

    ``copies`` says how often the mix repeats the document, ``taken`` how many words that makes.
    ``priority`` multiplies a document's inclusion odds; by default fragments come after longer
    texts. Random numbers are hashes of id and text, so reruns agree, and rows that repeat
    another row share its fate. A document without words has size 0 and takes nothing; NULL
    sources form one source; an empty table gives an empty result. Other columns pass through;
    those named like an added one are replaced.
    """
    plain = docs.drop("size", "source_size", "target", "copies", "taken")
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / 2.0**53
    size = word_count(F.col("text"))
    drawn = plain.withColumn("size", size).withColumn(
        "__odds", u / (1 - u) / (F.log2(F.col("size") + 2) if priority is None else priority)
    )
    sizes = stored(drawn.select("source", "size", "__odds"))
    ratio = F.col("target") / F.greatest("source_size", F.lit(1))
    targets = stored(
        source_targets(sizes, weights, most_copies)
        .withColumn("__certain", F.floor(ratio))
        .withColumn("__share", ratio - F.col("__certain"))
    )
    last = stored(_last_taken(sizes, targets))
    closing = F.coalesce(F.array_contains("__closing", _place()), F.lit(False))
    sampled = (_place() <= F.col("__last")) | closing
    return (
        _by_source(drawn, stored(_by_source(targets, last, "left")))
        .withColumn("copies", F.col("__certain") + F.coalesce(sampled, F.lit(False)).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("__odds", "__certain", "__share", "__last", "__closing")
    )


def _place() -> Column:
    """A document's place in its source's order, from 0 to 1: the quotient q as q / (1 + q)."""
    quotient = F.col("__odds") * (1 - F.col("__share")) / F.greatest("__share", F.lit(1e-12))
    return quotient / (1 + quotient)


def _last_taken(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the place of the last document and those of the closing ones: ``__last, __closing``.

    Words are first summed per step of the order, in partial sums; the step in which the source's
    remaining words are filled is then ranked document by document.
    """
    placed = (
        _by_source(sizes, targets)
        .withColumn("__place", _place())
        .withColumn("__step", F.floor(F.col("__place") * STEPS))
    )
    upto = Window.partitionBy("source").orderBy("__step")
    rest = F.first(F.col("__share") * F.col("source_size"))
    filling = (
        placed.groupBy("source", "__step")
        .agg(F.sum("size").alias("__words"), rest.alias("__rest"))
        .withColumn("__left", F.col("__rest") - F.sum("__words").over(upto) + F.col("__words"))
        .where("__left > 0")
        .groupBy("source")
        .agg(F.max("__step").alias("__at"), F.min("__left").alias("__left"))
    )
    ranked = F.sum("size").over(Window.partitionBy("source").orderBy("__place"))
    fits = F.col("__filled") <= F.col("__left")
    start = F.first("__at") / STEPS - 1e-9
    reached = stored(
        _by_source(placed, stored(filling))
        .where(F.col("__step") == F.col("__at"))
        .withColumn("__filled", ranked)
        .groupBy("source")
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("__place"))), start).alias("__last"),
            (F.first("__left") - F.coalesce(F.max(F.when(fits, F.col("__filled"))), F.lit(0)))
            .alias("__gap"),
        )
    )
    candidates = (
        _by_source(placed, reached)
        .where((F.col("__place") > F.col("__last")) & (F.col("size") > 0))
        .where(F.col("size") <= F.col("__gap"))
        .groupBy("source", F.floor(4 * F.log2("size")), "__gap")
        .agg(F.min(F.struct("__place", "size")).alias("__next"))
        .groupBy("source", "__gap")
        .agg(F.sort_array(F.collect_list(F.struct("__next.size", "__next.__place")), False).alias("__next"))
    )
    # From the largest on, each candidate is taken if it still fits.
    chosen = F.aggregate(
        "__next",
        F.struct(F.col("__gap").alias("gap"), F.array().cast("array<double>").alias("places")),
        lambda done, doc: F.when(
            doc["size"] <= done["gap"],
            F.struct(
                (done["gap"] - doc["size"]).alias("gap"),
                F.array_append(done["places"], doc["__place"]).alias("places"),
            ),
        ).otherwise(done),
    )
    closing = candidates.select("source", chosen["places"].alias("__closing"))
    return _by_source(reached.drop("__gap"), closing, "left")
