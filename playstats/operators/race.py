"""The artist race: dense month-by-artist counts, running totals, leaders, frames and peaks.

The months of a range are the distinct months with any play; there are at most a few per year of
history, so they travel as one small sorted array (a scalar subquery) instead of a joined table.
Each artist's monthly counts are folded into a month-to-count map, one row per artist, and the
array is exploded against it: the dense grid is produced without a join or a Cartesian product,
and the hottest artist costs one row per month like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.operators.dashboard import (
    DateLike,
    artist_counts,
    in_date_range,
    monthly_artist_counts,
    leaders_of,
    only_artists,
)


def range_months(monthly: DataFrame):
    """Scalar column: the sorted array of distinct months of per-month counts.

    Taken from the aggregated counts (not from the plays), so Spark can reuse their shuffle.
    """
    return monthly.agg(F.array_sort(F.collect_set("month"))).scalar()


def _densify(monthly: DataFrame, months) -> DataFrame:
    """One row per artist of ``monthly`` and month of ``months``; missing counts are 0.

    Names match by equality, so the NULL artist's cells are always 0.
    """
    per_artist = monthly.groupBy("artist_name").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "play_count"))).alias("counts")
    )
    cell = F.when(F.col("artist_name").isNotNull(), F.col("counts")[F.col("month")])
    return per_artist.select(
        F.explode(months).alias("month"),
        "artist_name",
        F.coalesce(cell, F.lit(0)).cast("long").alias("play_count"),
    )


def month_artist_grid(plays: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Every artist of the range (NULL included) against every month with plays, zero-filled."""
    monthly = monthly_artist_counts(plays, start, end)
    return _densify(monthly, range_months(monthly))


def running_totals(grid: DataFrame) -> DataFrame:
    """Per artist, the sum of ``play_count`` over months up to and including each month."""
    upto = (
        Window.partitionBy("artist_name")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return grid.select(
        "month", "artist_name", F.sum("play_count").over(upto).cast("long").alias("cumulative_plays")
    )


def cumulative_plays(plays: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Running totals per artist by month over the dense grid."""
    return running_totals(month_artist_grid(plays, start, end))


def artist_race(
    plays: DataFrame, n: int = 5, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Cumulative monthly plays of the ``n`` overall leaders, over all months of the range,
    by month and then running total, largest first.

    Leaders are picked first (a running total peaks at the plain total), so only their monthly
    counts are densified; the months still come from all artists.
    """
    return race_of(monthly_artist_counts(plays, start, end), n)


def race_of(monthly: DataFrame, n: int) -> DataFrame:
    """The race of the ``n`` leaders of per-month counts (``month, artist_name, play_count``)."""
    leaders = leaders_of(monthly.where(F.col("artist_name").isNotNull()), n)
    race = running_totals(_densify(only_artists(monthly, leaders), range_months(monthly)))
    return race.orderBy("month", F.desc("cumulative_plays"), "artist_name")


def race_frames(race: DataFrame) -> DataFrame:
    """One frame per month labelled 'yyyy-MM'; bars ascend by running total, then name."""
    bar = F.row_number().over(
        Window.partitionBy("month").orderBy("cumulative_plays", F.asc_nulls_last("artist_name"))
    )
    return race.select(
        F.date_format("month", "yyyy-MM").alias("frame"),
        "month",
        bar.cast("long").alias("bar"),
        "artist_name",
        "cumulative_plays",
    ).orderBy("month", "bar")


def race_peaks(plays: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Largest running total per artist of the grid, and the largest overall.

    A running total over the grid ends at, and peaks at, the artist's in-range total (0 for the
    NULL artist, which matches no cell), so the peaks come straight from the per-artist counts.
    """
    counts = artist_counts(in_date_range(plays, start, end))
    peaks = counts.select(
        "artist_name",
        F.when(F.col("artist_name").isNull(), F.lit(0))
        .otherwise(F.col("play_count"))
        .cast("long")
        .alias("peak_plays"),
    )
    overall = peaks.agg(F.max("peak_plays")).scalar()
    return peaks.withColumn("overall_peak", overall.cast("long"))
