"""Global order over many tasks.

A window without a partition key gathers all rows in one task. Here the rows are dealt into ranges
of about equal size, written once, and ordered within each range; what has to cross from one range
into the next is one small row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.sources.scratch import stored

#: Number of the range that a row lies in, ascending in the order of the rows.
RANGE = "__range"


def in_ranges(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df``, stored in ranges of the given order, with the column ``__range``.

    Rows that are equal in all of ``order`` share a range, so the order should tell rows apart.
    """
    return stored(df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()))


def numbered(df: DataFrame, *order: Column | str, to: str = "position") -> DataFrame:
    """Add the position of every row in the given order: 1, 2, 3 and so on, as a long."""
    ranged = in_ranges(df, *order)
    # One row per range, as many as Spark has shuffle partitions.
    by_range = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(RANGE).count().select(
        RANGE, F.coalesce(F.sum("count").over(by_range), F.lit(0)).alias("__before")
    )
    within = F.row_number().over(Window.partitionBy(RANGE).orderBy(*order))
    return (
        ranged.join(F.broadcast(before), RANGE)
        .withColumn(to, F.col("__before") + within)
        .drop(RANGE, "__before")
    )


def with_next(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each column of ``order``: its value in the row that follows.

    The last row has NULL there. Rows should differ in ``order``.
    """
    ranged = in_ranges(df, *order)
    row = F.struct(*order)
    # One row per range: what follows the last row of a range is the first row of a later one.
    firsts = ranged.groupBy(RANGE).agg(F.min(row).alias("first"))
    after = firsts.select(RANGE, F.lead("first").over(Window.orderBy(RANGE)).alias("__after"))
    within = F.lead(row).over(Window.partitionBy(RANGE).orderBy(*order))
    return (
        ranged.withColumn("__next", within)
        .join(F.broadcast(after), RANGE)
        .withColumn("__next", F.coalesce("__next", "__after"))
        .withColumns({f"next_{name}": F.col(f"__next.{name}") for name in order})
        .drop(RANGE, "__next", "__after")
    )
