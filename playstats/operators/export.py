"""Reports over the streaming-service export: load accounting, bad entries, skips, play time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions import checked_long, is_integer_text, is_wall_minute_text
from playstats.operators.staging import MIN_MS_PLAYED, UNKNOWN_ARTIST, qualifies

_MS_PER_HOUR = 3_600_000.0


def export_load_report(
    records: DataFrame, min_ms: int = MIN_MS_PLAYED, unknown: str = UNKNOWN_ARTIST
) -> DataFrame:
    """Per export file: entries read, skips (``short``), unknown artists, and plays kept.

    An entry both short and unknown counts in both.
    """
    ms = checked_long(F.col("msPlayed"), "msPlayed")
    artist = F.col("artistName")
    short = ms.isNull() | (ms <= F.lit(min_ms))
    unknown_artist = artist.isNull() | (artist == F.lit(unknown))
    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(short).alias("short"),
        F.count_if(unknown_artist).alias("unknown"),
        F.count_if(qualifies(min_ms, unknown)).alias("kept"),
    )


def export_bad_records(records: DataFrame) -> DataFrame:
    """Entries whose play length or end time would abort the load, one row per problem."""
    ms, end = F.col("msPlayed"), F.col("endTime")
    bad_ms = ms.isNotNull() & ~is_integer_text(ms)
    bad_end = end.isNotNull() & ~is_wall_minute_text(end)
    problems = F.filter(
        F.array(F.when(bad_ms, F.lit("msPlayed")), F.when(bad_end, F.lit("endTime"))),
        lambda p: p.isNotNull(),
    )
    return records.where(bad_ms | bad_end).select(
        "file_name",
        "endTime",
        "artistName",
        "trackName",
        "msPlayed",
        F.explode(problems).alias("problem"),
    )


def export_skip_rates(records: DataFrame, min_ms: int = MIN_MS_PLAYED) -> DataFrame:
    """Per export artist: entries, skips (at most ``min_ms``) and the skipped fraction."""
    ms = checked_long(F.col("msPlayed"), "msPlayed")
    return (
        records.where(F.col("artistName").isNotNull() & F.col("msPlayed").isNotNull())
        .groupBy(F.col("artistName").alias("artist_name"))
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if(ms <= F.lit(min_ms)).alias("skips"))
        .withColumn("skip_rate", F.col("skips") / F.col("entries"))
    )


def export_listening_time(raw_spotify: DataFrame) -> DataFrame:
    """Per played day (NULL one row): plays, milliseconds played and hours."""
    return raw_spotify.groupBy("played_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("ms_played").cast("long").alias("ms_played"),
        (F.sum("ms_played") / F.lit(_MS_PER_HOUR)).alias("hours"),
    )


def artist_listening_time(raw_spotify: DataFrame) -> DataFrame:
    """Per export artist: plays, milliseconds and hours played, and active days."""
    return raw_spotify.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("ms_played").cast("long").alias("ms_played"),
        (F.sum("ms_played") / F.lit(_MS_PER_HOUR)).alias("hours"),
        F.count_distinct(F.col("played_date")).alias("active_days"),
    )
