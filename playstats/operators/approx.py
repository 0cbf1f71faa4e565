"""Approximate answers in bounded memory, for histories too large to count exactly.

Each uses a mergeable sketch that Spark aggregates partially on every task and merges after the
shuffle, so no task ever holds more than the sketch, however skewed the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions import month_start, rounded_ratio
from playstats.operators.dashboard import DateLike, in_date_range

# Relative standard error of the distinct-count sketches (HyperLogLog++): 1%, so a 5% error is
# five standard errors away.
DISTINCT_RSD = 0.01
# Items tracked by the heavy-hitter sketch; its count error stays below 3.5 / this of all rows.
TRACKED_ITEMS = 8192
# Heavy hitters: artists with at least this share of plays must appear...
HEAVY_SHARE = 0.01
# ...and the reporting cut sits halfway between it and the share that must not appear (0.9%).
REPORT_SHARE = 0.0095
# Rank accuracy of the quantile sketch: 1 / 10000 of the rows.
QUANTILE_ACCURACY = 10000


def approx_kpis(plays: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The headline numbers with exact plays and sketched distinct counts."""
    ranged = in_date_range(plays, start, end)
    total = F.count(F.lit(1))
    days = F.approx_count_distinct("played_date", DISTINCT_RSD)
    months = F.approx_count_distinct(month_start("played_date"), DISTINCT_RSD)
    return ranged.agg(
        total.alias("total_plays"),
        F.approx_count_distinct("artist_name", DISTINCT_RSD).alias("unique_artists"),
        F.approx_count_distinct("track_name", DISTINCT_RSD).alias("unique_tracks"),
        days.alias("active_days"),
        rounded_ratio(total, days).alias("avg_per_day"),
        rounded_ratio(total, months).alias("avg_per_month"),
    )


def approx_top_artists(
    plays: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Heavy-hitter artists (about 1% of plays or more) with estimated play counts.

    A frequent-items sketch tracks the named artists; the NULL artist, which is kept out of the
    sketch, is counted exactly alongside it in the same aggregation. Artists whose estimate reaches
    0.95% of the plays in range are reported.
    """
    ranged = in_date_range(plays, start, end)
    max_items = int(1 / REPORT_SHARE) + 2
    summary = ranged.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("artist_name").isNull()).alias("nulls"),
        F.expr(
            f"approx_top_k(artist_name, {max_items}, {TRACKED_ITEMS})"
            " FILTER (WHERE artist_name IS NOT NULL)"
        ).alias("top"),
    )
    named = summary.select("n", F.explode("top").alias("hit")).select(
        "n",
        F.col("hit.item").alias("artist_name"),
        F.col("hit.count").cast("long").alias("play_count"),
    )
    unnamed = summary.select(
        "n", F.lit(None).cast("string").alias("artist_name"), F.col("nulls").alias("play_count")
    )
    return (
        named.unionByName(unnamed)
        .where(F.col("play_count") >= F.col("n") * F.lit(REPORT_SHARE))
        .where(F.col("play_count") > 0)
        .select("artist_name", "play_count")
    )


def approx_play_length_quantiles(raw_spotify: DataFrame) -> DataFrame:
    """Plays with a length, and the approximate median, 90th and 99th percentile length."""
    q = F.percentile_approx("ms_played", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return raw_spotify.agg(
        F.count("ms_played").alias("plays"), q.alias("q")
    ).select(
        "plays",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
