"""Readers for landed input.

The landing area holds three Parquet tables under one root folder:

* ``scrobble_records`` - API track records as landed by daily load runs (``batch_id`` names the
  landed file, ``landed_at`` the run);
* ``export_records`` - elements of the streaming-service export files, all text;
* ``api_pages`` - raw API page responses, the track list kept as JSON text.

Raw JSON files are read with declared schemas: API track files (JSON arrays or JSON Lines) and
export files (JSON arrays).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats import schemas


def landing_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed Parquet table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_scrobble_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed API track records with their run (``batch_id``, ``landed_at``)."""
    return landing_table(spark, root, "scrobble_records")


def read_export_records(spark: SparkSession, root: str) -> DataFrame:
    """Export file elements with the file they came from."""
    return landing_table(spark, root, "export_records")


def read_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw API page responses, one row per page."""
    return landing_table(spark, root, "api_pages")


def with_run(records: DataFrame) -> DataFrame:
    """Landed records with ``batch_id`` and ``landed_at``, from the folder names if need be.

    Tracks landed from raw pages lie in folders ``run=<microseconds>/fetch_id=<id>``.
    """
    path = F.col("_metadata.file_path")
    fetch = F.regexp_extract(path, r"/fetch_id=(-?\d+)/", 1).try_cast("long")
    run = F.regexp_extract(path, r"/run=(-?\d+)/", 1).try_cast("long")
    return records.select(
        *(
            F.coalesce("batch_id", fetch).alias(name)
            if name == "batch_id"
            else F.coalesce("landed_at", F.timestamp_micros(run)).alias(name)
            if name == "landed_at"
            else F.col(name)
            for name in schemas.LANDED_TRACK.fieldNames()
        )
    )


def read_scrobble_json(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Track records from landed JSON: one row per element of an array file (``multiline``), or
    per line of a JSON Lines file. A malformed file fails the read."""
    return with_run(
        spark.read.schema(schemas.LANDED_TRACK)
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .json(path)
    )


def read_page_responses(spark: SparkSession, path: str) -> DataFrame:
    """Raw API page responses saved as JSON files (one response object per file, or JSON Lines).

    Returns one row per response with the header texts and the track list kept as JSON text, the
    layout of the ``api_pages`` table. A folder of files is one fetch, a file's time the time it
    was fetched; the ids are hashes of the paths.
    """
    return (
        spark.read.schema(schemas.PAGE)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
        .select(
            F.xxhash64("_metadata.file_path").alias("page_id"),
            F.xxhash64(F.regexp_replace("_metadata.file_path", "/[^/]*$", "")).alias("fetch_id"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("recenttracks.@attr.user").alias("user"),
            F.col("recenttracks.@attr.page").alias("page"),
            F.col("recenttracks.@attr.perPage").alias("perPage"),
            F.col("recenttracks.@attr.total").alias("total"),
            F.col("recenttracks.@attr.totalPages").alias("totalPages"),
            F.col("recenttracks.track").alias("track"),
        )
    )


def read_export_json(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Elements of export array files (a path, a glob or a list), with their file name."""
    if isinstance(paths, str):
        paths = [paths]
    return (
        spark.read.schema(schemas.EXPORT)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(list(paths))
        .select(F.col("_metadata.file_name").alias("file_name"), *schemas.EXPORT.fieldNames())
    )


def write_landing_json(records: DataFrame, path: str) -> None:
    """Land records as JSON Lines in a new folder (fails if the folder exists).

    Nested fields are written as they are, so :func:`read_scrobble_json` with
    ``multiline=False`` reads them back unchanged.
    """
    records.write.mode("errorifexists").json(path)
