"""Data-quality checks. They report and never change or deduplicate a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.operators import dashboard, summaries

PLAY_KEY = ["source", "played_at_ts", "artist_name", "track_name"]


def check_not_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name`` and its ``null_count`` (one pass, one aggregate)."""
    cols = cols or df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("null_count"))
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(rows))


def check_unique(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Non-NULL key values occurring more than once, with ``occurrences``."""
    keys = keys or PLAY_KEY
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def reconcile_marts(plays: DataFrame) -> DataFrame:
    """Do the summaries account for every play? Expected and actual play totals per summary.

    ``plays`` should be a stored or persisted table: it is aggregated once per summary.
    """
    all_plays = plays.select(F.count(F.lit(1))).scalar()
    dated_plays = plays.select(F.count_if(F.col("played_date").isNotNull())).scalar()

    def total(name: str, df: DataFrame, expected: str):
        return df.agg(F.sum("play_count").cast("long").alias("actual")).select(
            F.lit(name).alias("check_name"), F.lit(expected).alias("basis"), "actual"
        )

    matrix = dashboard.weekday_hour_matrix(plays)
    matrix_total = matrix.select(
        sum((F.col(f"h{h:02d}") for h in range(24)), F.lit(0)).alias("play_count")
    )
    actuals = (
        total("artist_summary", summaries.artist_summary(plays), "all")
        .unionByName(total("track_summary", summaries.track_summary(plays), "all"))
        .unionByName(total("daily_calendar", summaries.daily_calendar(plays), "all"))
        .unionByName(
            total("monthly_artist_counts", dashboard.monthly_artist_counts(plays), "dated")
        )
        .unionByName(total("weekday_hour_matrix", matrix_total, "dated"))
    )
    expected = F.when(F.col("basis") == "all", all_plays).otherwise(dated_plays)
    return (
        actuals.select(
            "check_name",
            expected.cast("long").alias("expected"),
            F.coalesce(F.col("actual"), F.lit(0)).cast("long").alias("actual"),
        )
        .withColumn("ok", F.col("expected") == F.col("actual"))
    )
