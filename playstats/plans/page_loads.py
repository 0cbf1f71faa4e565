"""From fetched API pages to ``raw_scrobbles`` in one job.

All pages of a fetch are one run. New fetches are landed first, element by element as the API sent
them, and then loaded in the order in which they were made: each keeps the plays newer than the
newest one stored before it. As such a play is always stored, the mark of every fetch is a running
maximum over one row per fetch, and all fetches load in one pass.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats import schemas
from playstats.functions import checked_long
from playstats.operators.joins import small_side
from playstats.operators.pages import page_tracks
from playstats.operators.staging import RAW_SCROBBLE_COLUMNS, newer_than
from playstats.sources.partitions import LOAD, read_loads, write_load
from playstats.sources.scratch import stored

#: Folders under the warehouse: elements as landed, one row per loaded fetch, and the plays.
LANDED_TRACKS, LOADED_FETCHES, RAW_SCROBBLES = "landed_tracks", "loaded_fetches", "raw_scrobbles"

_FETCH = [T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
LANDED = T.StructType(
    [
        *_FETCH,
        T.StructField("page_id", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)
FETCHES = T.StructType(
    [
        *_FETCH,
        T.StructField("mark", T.LongType()),
        T.StructField("elements", T.LongType()),
        T.StructField("stored", T.LongType()),
    ]
)
PLAYS_BY_FETCH = T.StructType([_FETCH[0], *schemas.RAW_SCROBBLES.fields])


def fetches(pages: DataFrame) -> DataFrame:
    """One row per fetch: ``fetch_id`` and ``fetched_at``, the time of its earliest page."""
    return pages.groupBy("fetch_id").agg(F.min("fetched_at").alias("fetched_at"))


def fetch_marks(plays: DataFrame, stored_mark: int | None = None) -> DataFrame:
    """The load mark of every fetch, NULL for none: the newest play stored before it.

    ``plays`` holds ``fetch_id, fetched_at, played_at_ts``. The window runs over one row per fetch.
    """
    newest = plays.groupBy("fetch_id", "fetched_at").agg(F.max("played_at_ts").alias("newest"))
    earlier = (
        Window.orderBy("fetched_at", "fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = F.lit(stored_mark).cast("long")
    return newest.select("fetch_id", F.greatest(prior, F.max("newest").over(earlier)).alias("mark"))


def _elements(landed: DataFrame) -> DataFrame:
    """Landed elements with the columns of ``raw_scrobbles``; bad JSON or epochs fail the job."""
    track = F.from_json("record", schemas.TRACK, {"mode": "FAILFAST"})
    return landed.select("fetch_id", "fetched_at", track.alias("t")).select(
        "fetch_id",
        "fetched_at",
        F.col("t.name").alias("track_name"),
        F.col("t.artist.#text").alias("artist_name"),
        F.col("t.artist.mbid").alias("artist_mbid"),
        F.col("t.album.#text").alias("album_name"),
        F.col("t.album.mbid").alias("album_mbid"),
        checked_long(F.col("t.date.uts"), "uts", allow_plus=False).alias("played_at_ts"),
        F.col("t.url").alias("url"),
    )


def load_api_pages(pages: DataFrame, warehouse: str) -> DataFrame:
    """Land and load all fetches that are not loaded yet; return them with what was stored.

    The result has one row per new fetch: ``fetch_id, fetched_at, mark, elements, stored``. A fetch
    that is loaded already is left alone, even if more of its pages arrive. The load is named after
    its fetches and writes partitions of that name, the list of fetches last. So a load that was
    interrupted is simply run again, and no fetch ever counts twice.
    """
    spark, root = pages.sparkSession, warehouse.rstrip("/")
    done = read_loads(spark, f"{root}/{LOADED_FETCHES}", FETCHES)
    new = stored(fetches(pages).join(done.select("fetch_id"), "fetch_id", "left_anti"))
    which = F.xxhash64("fetch_id", "fetched_at")
    count, *digest = new.agg(F.count("*"), F.bit_xor(which), F.min(which)).first()
    if not count:
        return done.drop(LOAD).limit(0)
    load = sha256(f"{count} {digest}".encode()).hexdigest()[:16]

    tracks = page_tracks(pages.select("page_id", "fetch_id", "track"))
    landed = tracks.join(small_side(new), "fetch_id").select(*LANDED.fieldNames())
    write_load(landed, f"{root}/{LANDED_TRACKS}", load)

    this_load = F.col(LOAD) == load
    elements = _elements(read_loads(spark, f"{root}/{LANDED_TRACKS}", LANDED).where(this_load))
    marks = fetch_marks(elements, stored_mark(spark, root, but=load))
    loaded = newer_than(elements.join(small_side(marks), "fetch_id"), F.col("mark"))
    write_load(loaded.select(*PLAYS_BY_FETCH.fieldNames()), f"{root}/{RAW_SCROBBLES}", load)

    kept = read_loads(spark, f"{root}/{RAW_SCROBBLES}", PLAYS_BY_FETCH).where(this_load)
    counts = elements.groupBy("fetch_id").agg(F.count("*").alias("elements"))
    report = (
        new.join(marks, "fetch_id", "left")
        .join(counts, "fetch_id", "left")
        .join(kept.groupBy("fetch_id").agg(F.count("*").alias("stored")), "fetch_id", "left")
        .fillna(0, ["elements", "stored"])
    )
    write_load(report.select(*FETCHES.fieldNames()), f"{root}/{LOADED_FETCHES}", load)
    return read_loads(spark, f"{root}/{LOADED_FETCHES}", FETCHES).where(this_load).drop(LOAD)


def _complete(spark: SparkSession, root: str, but: str | None = None) -> DataFrame:
    """Plays of complete loads: those whose list of fetches is written."""
    plays = read_loads(spark, f"{root}/{RAW_SCROBBLES}", PLAYS_BY_FETCH)
    loads = read_loads(spark, f"{root}/{LOADED_FETCHES}", FETCHES).select(LOAD).distinct()
    if but is not None:
        loads = loads.where(F.col(LOAD) != but)
    return plays.join(small_side(loads), LOAD, "left_semi")


def stored_mark(spark: SparkSession, warehouse: str, but: str | None = None) -> int | None:
    """The newest stored play, without those of the load ``but``; None without any."""
    return _complete(spark, warehouse.rstrip("/"), but).agg(F.max("played_at_ts")).first()[0]


def read_loaded_plays(spark: SparkSession, warehouse: str) -> DataFrame:
    """``raw_scrobbles`` as loaded from API pages, one row per stored element."""
    return _complete(spark, warehouse.rstrip("/")).select(*RAW_SCROBBLE_COLUMNS)
