"""The stored summary tables, rebuilt in full from ``plays``.

* ``top_artists`` (``artist_summary``): per artist, plays, days listened, first and last play;
* ``top_tracks`` (``track_summary``): the same per title and artist;
* ``listening_duration`` (``daily_calendar``): plays per day with weekday, ISO week and week start.

Each is one aggregation that shuffles on its grouping key after a partial aggregation, which
absorbs the skew of a very popular artist. The distinct day count is planned as a two-level
aggregation keyed by (group, day), so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions import iso_week, week_start, weekday_name


def _summary_columns():
    return [
        F.count(F.lit(1)).alias("play_count"),
        F.count_distinct(F.col("played_date")).alias("days_listened"),
        F.min("played_at").alias("first_listened"),
        F.max("played_at").alias("last_listened"),
    ]


def artist_summary(plays: DataFrame) -> DataFrame:
    """Per artist (NULL one group): plays, distinct days, first and last play."""
    return plays.groupBy("artist_name").agg(*_summary_columns())


def track_summary(plays: DataFrame) -> DataFrame:
    """Per title and artist: plays, distinct days, first and last play."""
    return plays.groupBy("track_name", "artist_name").agg(*_summary_columns())


def album_summary(plays: DataFrame) -> DataFrame:
    """Per album and artist, API plays only (export plays carry no album)."""
    return (
        plays.where(F.col("source") == "lastfm")
        .groupBy("album_name", "artist_name")
        .agg(
            F.count_distinct(F.col("track_name")).alias("distinct_tracks"),
            *_summary_columns(),
        )
        .select(
            "album_name",
            "artist_name",
            "distinct_tracks",
            "play_count",
            "days_listened",
            "first_listened",
            "last_listened",
        )
    )


def daily_calendar(plays: DataFrame) -> DataFrame:
    """Plays per day with weekday name, ISO week number and week start (NULL day one row)."""
    return (
        plays.groupBy("played_date")
        .agg(F.count(F.lit(1)).alias("play_count"))
        .select(
            "played_date",
            "play_count",
            weekday_name("played_date").alias("day_of_week"),
            iso_week("played_date").alias("week_number"),
            week_start("played_date").alias("week_start"),
        )
    )
