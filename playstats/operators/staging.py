"""From landed records to the unified ``plays`` table.

API records are flattened to the seven ``raw_scrobbles`` columns; export elements are filtered to
qualifying plays and typed into ``raw_spotify``; both are then staged with their own clock and
unioned by name. Nothing is deduplicated, trimmed or case-folded: a copy of a play counts again,
and two spellings of a name are two names. All steps are narrow (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.functions import (
    checked_long,
    epoch_to_wall,
    parse_wall_minute,
    wall_to_epoch,
)
from playstats.functions.clocks import DEFAULT_TZ

# Export plays at or below this many milliseconds are skips.
MIN_MS_PLAYED = 30000
# The export's placeholder for a missing artist, compared exactly.
UNKNOWN_ARTIST = "Unknown Artist"

RAW_SCROBBLE_COLUMNS = [
    "track_name",
    "artist_name",
    "artist_mbid",
    "album_name",
    "album_mbid",
    "played_at_ts",
    "url",
]


def flatten_scrobbles(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nested API records to the ``raw_scrobbles`` columns.

    ``date.uts`` becomes a 64-bit ``played_at_ts``; a value that is not an integer fails the job.
    ``keep`` names input columns carried in front (for example the run, ``batch_id`` and
    ``landed_at``).
    """
    return records.select(
        *(keep or []),
        F.col("name").alias("track_name"),
        F.col("artist.#text").alias("artist_name"),
        F.col("artist.mbid").alias("artist_mbid"),
        F.col("album.#text").alias("album_name"),
        F.col("album.mbid").alias("album_mbid"),
        checked_long(F.col("date.uts"), "date.uts", allow_plus=False).alias("played_at_ts"),
        F.col("url"),
    )


def drop_undated(raw: DataFrame) -> DataFrame:
    """Removes now-playing entries, which have no play time."""
    return raw.where(F.col("played_at_ts").isNotNull())


def newer_than(raw: DataFrame, mark: Column | int | None) -> DataFrame:
    """Rows strictly after the mark; every dated row when the mark is NULL."""
    if mark is None:
        return drop_undated(raw)
    m = mark if isinstance(mark, Column) else F.lit(mark).cast("long")
    ts = F.col("played_at_ts")
    return raw.where(ts.isNotNull() & (m.isNull() | (ts > m)))


def export_ms(records: DataFrame) -> Column:
    """``msPlayed`` as a 64-bit integer; a value that is not an integer fails the job."""
    return checked_long(F.col("msPlayed"), "msPlayed")


def qualifies(min_ms: int = MIN_MS_PLAYED, unknown: str = UNKNOWN_ARTIST) -> Column:
    """An export element is a play: longer than ``min_ms`` and by a known artist.

    NULL in either field disqualifies. The length test comes first so that every ``msPlayed`` is
    checked.
    """
    ms = checked_long(F.col("msPlayed"), "msPlayed")
    artist = F.col("artistName")
    return F.coalesce(ms > F.lit(min_ms), F.lit(False)) & F.coalesce(
        artist != F.lit(unknown), F.lit(False)
    )


def qualified_plays(
    records: DataFrame, min_ms: int = MIN_MS_PLAYED, unknown: str = UNKNOWN_ARTIST
) -> DataFrame:
    """Drops skips and the unknown artist from export elements."""
    return records.where(qualifies(min_ms, unknown))


def parse_export(records: DataFrame) -> DataFrame:
    """Export elements to the typed ``raw_spotify`` columns.

    ``endTime`` is read as wall time to the minute, padded or not, with no zone applied; an invalid
    time fails the job, a NULL one gives NULL.
    """
    ms = checked_long(F.col("msPlayed"), "msPlayed")
    played_at = parse_wall_minute(F.col("endTime"), checked=True)
    return records.select(
        F.col("artistName").alias("artist_name"),
        F.col("trackName").alias("track_name"),
        ms.alias("ms_played"),
        (ms / F.lit(1000.0)).alias("seconds_played"),
        played_at.alias("played_at"),
        played_at.cast("date").alias("played_date"),
    )


def raw_spotify_from_records(
    records: DataFrame, min_ms: int = MIN_MS_PLAYED, unknown: str = UNKNOWN_ARTIST
) -> DataFrame:
    """The ``raw_spotify`` rows of export elements: qualifying plays, typed.

    The end time is also checked in the filter: a query that does not use it still fails on an
    invalid one.
    """
    end = F.col("endTime")
    checked = parse_wall_minute(end, checked=True).isNull() == end.isNull()
    return parse_export(qualified_plays(records, min_ms, unknown).where(checked))


def stage_scrobbles(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """API plays with local wall time and day in ``tz``; no play length; source 'lastfm'."""
    played_at = epoch_to_wall(F.col("played_at_ts"), tz)
    return drop_undated(raw).select(
        "track_name",
        "artist_name",
        "album_name",
        "played_at_ts",
        played_at.alias("played_at"),
        played_at.cast("date").alias("played_date"),
        F.lit(None).cast("long").alias("ms_played"),
        F.lit("lastfm").alias("source"),
    )


def stage_export(raw: DataFrame) -> DataFrame:
    """Export plays with an epoch read as UTC; no album; source 'spotify'."""
    return raw.select(
        "track_name",
        "artist_name",
        F.lit(None).cast("string").alias("album_name"),
        wall_to_epoch(F.col("played_at")).alias("played_at_ts"),
        "played_at",
        "played_date",
        "ms_played",
        F.lit("spotify").alias("source"),
    )


def unify_plays(raw_scrobbles: DataFrame, raw_spotify: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Bag union of staged API and export plays: the ``plays`` table."""
    return stage_scrobbles(raw_scrobbles, tz).unionByName(stage_export(raw_spotify))
