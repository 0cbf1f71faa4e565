"""Raw API page responses: their track elements, declared totals and fetch completeness.

A page's ``track`` field is JSON text holding an array of track objects, or a lone object when the
page has a single track. It is parsed once into an array of element texts (a lone object is
wrapped first), so each element is kept exactly as delivered for landing and parsed again, with the
declared track schema, for its columns. Invalid JSON, empty text included, fails the job; a NULL
track list has no elements. Everything is per page: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats import schemas
from playstats.functions import checked_long, parse_long

_FAILFAST = {"mode": "FAILFAST"}
# The only field of an element that counting dated elements needs.
_DATED = T.StructType(
    [T.StructField("date", T.StructType([T.StructField("uts", T.StringType())]))]
)


def element_texts(track: Column) -> Column:
    """The JSON text of every element of a page's track list, in page order."""
    trimmed = F.ltrim(track, F.lit(" \t\r\n"))
    as_array = (
        F.when(track.isNull(), F.lit("[]"))
        .when(trimmed == "", F.raise_error(F.lit("track list is empty text")).cast("string"))
        .when(trimmed.startswith("{"), F.concat(F.lit("["), track, F.lit("]")))
        .otherwise(track)
    )
    return F.from_json(as_array, T.ArrayType(T.StringType()), _FAILFAST)


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per track element: ``page_id``, ``fetch_id``, 1-based ``position``, raw ``record``."""
    return pages.select(
        "page_id",
        "fetch_id",
        F.posexplode(element_texts(F.col("track"))).alias("pos", "record"),
    ).select("page_id", "fetch_id", (F.col("pos") + 1).cast("long").alias("position"), "record")


def parse_elements(elements: DataFrame) -> DataFrame:
    """Columns of each element; missing fields give NULL, unknown ones are ignored."""
    t = F.from_json(F.col("record"), schemas.TRACK, _FAILFAST)
    return elements.select(
        "page_id",
        "fetch_id",
        "position",
        t["name"].alias("track_name"),
        t["artist"]["#text"].alias("artist_name"),
        t["artist"]["mbid"].alias("artist_mbid"),
        t["album"]["#text"].alias("album_name"),
        t["album"]["mbid"].alias("album_mbid"),
        t["date"]["uts"].alias("uts"),
        t["url"].alias("url"),
        F.coalesce(t["@attr"]["nowplaying"] == F.lit("true"), F.lit(False)).alias("now_playing"),
        "record",
    )


def page_tracks(pages: DataFrame) -> DataFrame:
    """Landed track records of raw pages, one per element, with the raw ``record`` text."""
    return parse_elements(page_elements(pages))


def newer_page_tracks(tracks: DataFrame, mark: Column) -> DataFrame:
    """Elements whose ``uts`` is strictly above ``mark`` (every dated one when it is NULL).

    A ``uts`` that is not an integer fails the job.
    """
    uts = checked_long(F.col("uts"), "uts", allow_plus=False)
    return tracks.where(uts.isNotNull() & (mark.isNull() | (uts > mark)))


def page_totals(pages: DataFrame) -> DataFrame:
    """Per page: header values as integers next to the elements it holds and how many are dated."""
    arr = element_texts(F.col("track"))
    parsed = F.transform(arr, lambda e: F.from_json(e, _DATED, _FAILFAST))
    dated = F.size(F.filter(parsed, lambda e: e["date"]["uts"].isNotNull()))
    return pages.select(
        "page_id",
        "fetch_id",
        parse_long("page").alias("page"),
        parse_long("perPage").alias("per_page"),
        parse_long("total").alias("total"),
        parse_long("totalPages").alias("total_pages"),
        F.size(arr).cast("long").alias("elements"),
        dated.cast("long").alias("dated"),
    )


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """Per fetch: declared totals against pages and dated tracks actually delivered.

    A fetch whose declared tracks or pages are missing or not integers is not complete.
    """
    totals = page_totals(pages)
    per_fetch = totals.groupBy("fetch_id").agg(
        F.max("total").alias("declared_total"),
        F.max("total_pages").alias("declared_pages"),
        F.count(F.lit(1)).alias("pages_found"),
        F.sum("dated").cast("long").alias("dated_found"),
        F.sum(F.col("elements") - F.col("dated")).cast("long").alias("now_playing_found"),
    )
    complete = F.coalesce(
        (F.col("dated_found") == F.col("declared_total"))
        & F.col("declared_pages").isNotNull()
        & (F.col("pages_found") == F.greatest(F.col("declared_pages"), F.lit(1))),
        F.lit(False),
    )
    return per_fetch.withColumn("complete", complete)
