"""Plays recorded by both sources: an API scrobble and an export entry for the same listen.

An API play carries the time the listen was scrobbled (its start); an export play carries the
time it ended and how long it lasted. A pair is the same listen when artist and title are equal
and the API time falls within the export play's span, widened by a tolerance on both sides:
``end - ms_played / 1000 - tolerance <= api time <= end + tolerance``.

This is a range join. It runs as an equi-join on (artist, title, time bucket): each export play is
expanded to the few buckets its window touches, and the exact window is checked after the join.
Buckets last an hour; a longer play uses buckets 16, 256, ... times as long, so even an absurd
length touches few, and each API play sits in one bucket of every width in use. A bucket only ever
pairs plays of the same title, so even the most played artist produces no large groups. Copies of a play are
collapsed on each side before the join and reported as counts, so a play copied many times
yields one pair, not a product of its copies. The pairs are reported; no play is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.functions import wall_to_epoch
from playstats.sources.scratch import stored

# Seconds of clock difference allowed on either side of the export play's span.
TOLERANCE_SECONDS = 60
_BUCKET = 3600
# Each level of buckets is this many times as long as the one below.
_WIDER = 16


def _bucket(seconds: Column) -> Column:
    """The bucket of a time among those of the row's level."""
    return F.floor(seconds / (_BUCKET * F.pow(F.lit(_WIDER), F.col("level"))))


def times_in_spans(times: DataFrame, spans: DataFrame, at: str) -> DataFrame:
    """All pairs of a row of ``times`` and a row of ``spans`` of the same artist and title where the
    time ``at`` lies between ``low`` and ``high``, both included."""
    length = (F.col("high") - F.col("low")) / _BUCKET
    level = F.greatest(F.lit(0), F.ceil(F.log(length) / F.log(F.lit(_WIDER)))).cast("int")
    touched = F.sequence(_bucket(F.col("low")), _bucket(F.col("high")))
    spans = spans.withColumn("level", level).withColumn("bucket", F.explode(touched))
    # One row per width in use: usually one, never more than the digits of a play length.
    levels = sorted(r["level"] for r in spans.select("level").distinct().collect())
    in_use = F.array(*map(F.lit, levels)).cast("array<int>")
    times = times.withColumn("level", F.explode(in_use)).withColumn("bucket", _bucket(F.col(at)))
    met = times.join(spans, ["artist_name", "track_name", "level", "bucket"])
    return met.where(F.col(at).between(F.col("low"), F.col("high"))).drop("level", "bucket")


def cross_source_duplicates(plays: DataFrame, tolerance: int = TOLERANCE_SECONDS) -> DataFrame:
    """Distinct pairs of an API play and an export play of the same listen.

    Columns: artist and title, both play times, the export play length, the offset in seconds,
    and how many copies of each play there are.
    """
    keyed = F.col("artist_name").isNotNull() & F.col("track_name").isNotNull()
    api = (
        plays.where(keyed & (F.col("source") == "lastfm"))
        .groupBy("artist_name", "track_name", F.col("played_at_ts").alias("api_played_at_ts"))
        .agg(F.count(F.lit(1)).alias("api_copies"))
    )
    end = F.col("export_played_at_ts")
    low = end - F.col("ms_played") / F.lit(1000.0) - F.lit(tolerance)
    high = end + F.lit(tolerance)
    export = (
        plays.where(keyed & (F.col("source") == "spotify") & F.col("played_at_ts").isNotNull())
        .groupBy(
            "artist_name",
            "track_name",
            F.col("played_at_ts").alias("export_played_at_ts"),
            "ms_played",
        )
        .agg(F.count(F.lit(1)).alias("export_copies"))
        .select(
            "artist_name",
            "track_name",
            "export_played_at_ts",
            "ms_played",
            "export_copies",
            low.alias("low"),
            high.alias("high"),
        )
    )
    return (
        times_in_spans(api, export, "api_played_at_ts")
        .select(
            "artist_name",
            "track_name",
            "api_played_at_ts",
            "export_played_at_ts",
            "ms_played",
            (F.col("export_played_at_ts") - F.col("api_played_at_ts")).alias("offset_seconds"),
            "api_copies",
            "export_copies",
        )
    )


def _same_track() -> Column:
    return F.col("artist_name").isNotNull() & F.col("track_name").isNotNull()


def merged_history(plays: DataFrame, tolerance: int = TOLERANCE_SECONDS) -> DataFrame:
    """``plays`` with every listen that both sources recorded as one play.

    All API plays stay; ``ms_played`` becomes that of the longest export play that is the same
    listen. Export plays stay if no API play is the same listen. Both show wall time, which is what
    is compared. Copies within one source stay, and so do plays without artist, title or time.

    Of the export plays that end in the same minute only the longest meets the API plays, as it
    spans all that the others do. What they met last then decides on the others.
    """
    wall = wall_to_epoch("played_at")
    track = ["artist_name", "track_name"]
    api = plays.where(F.col("source") == "lastfm").withColumn("at", wall)
    export = plays.where(F.col("source") == "spotify").withColumn("end", wall)
    earliest = F.col("end") - tolerance - F.floor(F.coalesce("ms_played", F.lit(0)) / 1000)

    moments = api.where(_same_track() & F.col("at").isNotNull()).select(*track, "at").distinct()
    spans = (
        export.where(_same_track() & F.col("end").isNotNull())
        .groupBy(*track, "end")
        .agg(F.max("ms_played").alias("longest"), F.min(earliest).alias("low"))
        .withColumn("high", F.col("end") + tolerance)
    )
    met = stored(times_in_spans(moments, spans, "at").select(*track, "at", "end", "longest"))

    lengths = met.groupBy(*track, "at").agg(F.max("longest").alias("longest"))
    last_met = met.groupBy(*track, "end").agg(F.max("at").alias("last_met"))
    with_length = api.join(lengths, [*track, "at"], "left").withColumn("ms_played", F.col("longest"))
    alone = F.col("last_met").isNull() | (F.col("last_met") < earliest)
    only_exported = export.join(last_met, [*track, "end"], "left").where(alone)
    return with_length.select(*plays.columns).unionByName(only_exported.select(*plays.columns))
