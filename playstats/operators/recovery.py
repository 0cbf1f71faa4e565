"""Plays that arrived too late for the load mark, brought back once each.

A load rejects everything at or below its mark. Most of that is stored already, as the API delivers
plays again, but some plays were only reported late. A play is known by its time, title and artist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAY_KEY = ["played_at_ts", "track_name", "artist_name"]
#: Columns taken from one of the rejected records of a play.
DETAILS = ["artist_mbid", "album_name", "album_mbid", "url"]


def _null_last(column: str) -> list[Column]:
    """Sort keys of a column inside a struct, where NULL would come first."""
    return [F.col(column).isNull().alias(f"no_{column}"), F.col(column)]


def lost_plays(late: DataFrame, raw_scrobbles: DataFrame) -> DataFrame:
    """One row per play that ``late`` holds and ``raw_scrobbles`` does not.

    With the columns of ``raw_scrobbles`` come ``landed_at``, when it first arrived, and
    ``deliveries``, how many rejected records it has. Its details are those of its first record, by
    time and then by text. Names compare exactly, NULL being equal to NULL.
    """
    first = F.min(F.struct("landed_at", *(c for name in DETAILS for c in _null_last(name))))
    plays = late.groupBy(*PLAY_KEY).agg(first.alias("first"), F.count("*").alias("deliveries"))
    stored = raw_scrobbles.select(*(F.col(c).alias(f"stored_{c}") for c in PLAY_KEY)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in PLAY_KEY]
    return plays.join(stored, same, "left_anti").select(
        "track_name",
        "artist_name",
        "first.artist_mbid",
        "first.album_name",
        "first.album_mbid",
        "played_at_ts",
        "first.url",
        "first.landed_at",
        "deliveries",
    )
