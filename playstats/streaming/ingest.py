"""Streaming ingestion: landed files in, stored tables kept current, across restarts.

Each stream reads a landing folder (or a stored table) with Spark's file source, whose checkpoint
remembers which files were consumed, and writes through ``foreachBatch`` into a data folder named
by the batch id (see :class:`~playstats.sources.tables.TableStore`). A batch replayed after a
failure is skipped when its folder is complete and written afresh otherwise, so no row is lost or
repeated, and the rows land in the same tables the batch jobs use.

* :func:`stream_scrobbles` - API record files, each run above its mark, as the batch load does;
* :func:`stream_export` - export files, qualifying plays only;
* :func:`stream_plays` - the two raw tables staged into ``plays`` as their rows arrive.

Every function returns the started query; ``available_now`` (the default) consumes what has
landed and stops, which suits a scheduled run.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstats import schemas
from playstats.functions.clocks import DEFAULT_TZ
from playstats.operators.loading import runs_from
from playstats.operators.staging import raw_spotify_from_records, stage_export, stage_scrobbles
from playstats.plans.jobs import (
    PLAY_MONTH,
    PLAYS,
    RAW_SCROBBLES,
    RAW_SPOTIFY,
    append_runs,
    loaded_files,
    raw_folders,
    stage_plays,
    staged_folders,
    stored_mark,
    with_play_month,
)
from playstats.sources.landing import with_run
from playstats.sources.tables import TableStore, new_tag


def _origin(kind: str, checkpoint: str) -> str:
    """Names a stream by its checkpoint: batch numbers restart with a new one."""
    return f"{kind}-{zlib.crc32(checkpoint.rstrip('/').encode()):08x}"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def table_stream(
    spark: SparkSession,
    store: TableStore,
    name: str,
    schema,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """New files of a stored table's current version, as a stream (data columns only; a
    partition column, being derived, is not needed)."""
    version = store.ensure(name, schema, partition_by)
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(version)
    )


def stream_scrobbles(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load landed API record files (JSON Lines with ``batch_id`` and ``landed_at``) as they arrive.

    Runs must land in ascending ``landed_at``. A run's mark is fixed by the first micro-batch that
    holds some of its files and used for the rest, so the result does not depend on how the files
    are dealt to micro-batches, and equals the batch load.
    """
    source = (
        spark.readStream.schema(schemas.LANDED_TRACK)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    records = with_run(source.json(landing))

    origin = _origin("scrobbles", checkpoint)

    def load(batch: DataFrame, batch_id: int) -> None:
        version = store.ensure(RAW_SCROBBLES, schemas.RAW_SCROBBLES)
        if store.batch_done(version, origin, batch_id):
            return
        # The mark leaves out any incomplete earlier attempt of this same batch.
        prefix = store.batch_prefix(origin, batch_id)
        mark = stored_mark(store, exclude_prefix=prefix)
        none_known = store.spark.createDataFrame([], schemas.LOADED_FILES)
        new = runs_from(batch, none_known)
        if new:
            begun = loaded_files(store).where(F.col("folder").startswith(f"load=s{origin}-"))
            append_runs(store, *new, begun, mark, prefix.removeprefix("load=") + new_tag())

    return _start(records, load, checkpoint, available_now)


def stream_export(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the qualifying plays of export files to ``raw_spotify`` as the files arrive."""
    source = (
        spark.readStream.schema(schemas.EXPORT)
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", max_files_per_trigger)
    records = source.json(landing)

    def load(batch: DataFrame, batch_id: int) -> None:
        version = store.ensure(RAW_SPOTIFY, schemas.RAW_SPOTIFY)
        store.append_batch(version, _origin("export", checkpoint), batch_id, raw_spotify_from_records(batch))

    return _start(records, load, checkpoint, available_now)


def stream_plays(
    spark: SparkSession,
    store: TableStore,
    checkpoint: str,
    tz: str = DEFAULT_TZ,
    available_now: bool = True,
) -> StreamingQuery:
    """Stage new ``raw_scrobbles`` and ``raw_spotify`` rows into ``plays`` without rebuilds.

    Data folders that ``plays`` holds already are skipped, whoever staged them. If it holds rows of
    a raw table that was replaced since, it is rebuilt once before the stream starts.
    """
    api = table_stream(spark, store, RAW_SCROBBLES, schemas.RAW_SCROBBLES)
    export = table_stream(spark, store, RAW_SPOTIFY, schemas.RAW_SPOTIFY)
    if not staged_folders(store) <= set(raw_folders(store)):
        stage_plays(store, tz)
    origin = _origin("plays", checkpoint)
    folder = F.regexp_extract("_metadata.file_path", r"([^/]+/v[^/]+/load=[^/]+)/", 1)
    rows = api.select("*", folder.alias("folder")).unionByName(
        export.select("*", folder.alias("folder")), allowMissingColumns=True
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        version = store.ensure(PLAYS, schemas.PLAYS, [PLAY_MONTH])
        found = {r["folder"] for r in batch.select("folder").distinct().collect()}
        new = sorted(found - staged_folders(store, but=origin))
        fresh = batch.where(F.col("folder").isin(new))
        of_api = F.col("folder").startswith(f"{RAW_SCROBBLES}/")
        staged = stage_scrobbles(fresh.where(of_api), tz).unionByName(
            stage_export(fresh.where(~of_api))
        )
        store.append_batch(
            version,
            origin,
            batch_id,
            with_play_month(staged),
            partition_by=[PLAY_MONTH],
            sort_within=["played_date"],
            inputs=new,
        )

    return _start(rows, append, checkpoint, available_now)


def landed_record_lines(records: DataFrame) -> DataFrame:
    """Landed API records as JSON Lines text: the layout :func:`stream_scrobbles` reads."""
    return records.select(F.to_json(F.struct(*schemas.LANDED_TRACK.fieldNames())).alias("value"))
