"""Declared schemas of every input and stored table.

Inputs are schema-on-read: fields are picked by name, missing ones become NULL and unknown ones
are ignored. Numbers that arrive as JSON text (epoch seconds, milliseconds played, page headers)
are read as strings and cast with a strict check, so a quoted number never turns silently into
NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_NAME_ID = T.StructType(
    [T.StructField("mbid", T.StringType()), T.StructField("#text", T.StringType())]
)

# One landed API track record (an element of a page's track list).
TRACK = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("artist", _NAME_ID),
        T.StructField("album", _NAME_ID),
        T.StructField(
            "date",
            T.StructType(
                [T.StructField("uts", T.StringType()), T.StructField("#text", T.StringType())]
            ),
        ),
        T.StructField("url", T.StringType()),
        T.StructField("@attr", T.StructType([T.StructField("nowplaying", T.StringType())])),
    ]
)

# A landed API track record as stored by a load run: the run's file and time, then the record.
LANDED_TRACK = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("landed_at", T.TimestampType())]
    + [f for f in TRACK.fields if f.name != "@attr"]
)

# One raw API page response ("recent tracks"); the track list is kept as JSON text.
PAGE = T.StructType(
    [
        T.StructField(
            "recenttracks",
            T.StructType(
                [
                    T.StructField(
                        "@attr",
                        T.StructType(
                            [
                                T.StructField(n, T.StringType())
                                for n in ["user", "page", "perPage", "total", "totalPages"]
                            ]
                        ),
                    ),
                    T.StructField("track", T.StringType()),
                ]
            ),
        )
    ]
)

# One element of a streaming-service export file; every field is text.
EXPORT = T.StructType(
    [
        T.StructField("endTime", T.StringType()),
        T.StructField("artistName", T.StringType()),
        T.StructField("trackName", T.StringType()),
        T.StructField("msPlayed", T.StringType()),
    ]
)

# An export element together with the file it came from.
EXPORT_RECORD = T.StructType([T.StructField("file_name", T.StringType())] + EXPORT.fields)

RAW_SCROBBLES = T.StructType(
    [
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_mbid", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("album_mbid", T.StringType()),
        T.StructField("played_at_ts", T.LongType()),
        T.StructField("url", T.StringType()),
    ]
)

# API records that a load rejected as not newer than its mark.
LATE_SCROBBLES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        *RAW_SCROBBLES.fields,
        T.StructField("mark", T.LongType()),
    ]
)

# Landed API files and the load that stored them.
LOADED_FILES = T.StructType(
    [
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("mark", T.LongType()),
        T.StructField("mark_after", T.LongType()),
        T.StructField("folder", T.StringType()),
    ]
)

RAW_SPOTIFY = T.StructType(
    [
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("ms_played", T.LongType()),
        T.StructField("seconds_played", T.DoubleType()),
        T.StructField("played_at", T.TimestampNTZType()),
        T.StructField("played_date", T.DateType()),
    ]
)

PLAYS = T.StructType(
    [
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("played_at_ts", T.LongType()),
        T.StructField("played_at", T.TimestampNTZType()),
        T.StructField("played_date", T.DateType()),
        T.StructField("ms_played", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)

# Columns of a landed page track, as returned by the page landing operators.
PAGE_TRACK_COLUMNS = [
    "page_id",
    "fetch_id",
    "position",
    "track_name",
    "artist_name",
    "artist_mbid",
    "album_name",
    "album_mbid",
    "uts",
    "url",
    "now_playing",
]
