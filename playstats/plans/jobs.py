"""Jobs that read landed data and write stored tables.

Tables live in a :class:`~playstats.sources.tables.TableStore`. Loads follow the same rules as a
daily run: API records are appended above the stored mark; the export table is replaced as a
whole (the previous version stays current when the load fails); ``plays`` and the three summary
tables are rebuilt in full.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats import schemas
from playstats.functions import month_start
from playstats.functions.clocks import DEFAULT_TZ
from playstats.operators import summaries
from playstats.operators.export import export_load_report
from playstats.operators.loading import (
    high_water_mark,
    late_records,
    load_report,
    loaded_records,
    run_marks,
    runs_from,
    flatten_runs,
)
from playstats.operators.joins import small_side
from playstats.operators.pages import newer_page_tracks, page_tracks
from playstats.operators.recovery import lost_plays
from playstats.operators.staging import (
    raw_spotify_from_records,
    stage_scrobbles,
    unify_plays,
)
from playstats.sources.scratch import stored
from playstats.sources.tables import TableStore, new_tag

RAW_SCROBBLES = "raw_scrobbles"
RAW_SPOTIFY = "raw_spotify"
# One row per landed file: its run, the run's mark and the data folder that holds its rows.
LOADED_FILES = "loaded_files"
PLAYS = "plays"
LATE_SCROBBLES = "late_scrobbles"
TOP_ARTISTS = "top_artists"
TOP_TRACKS = "top_tracks"
LISTENING_DURATION = "listening_duration"
# Partition column of the stored plays.
PLAY_MONTH = "play_month"

# The tables of a refresh, in the order they are built.
REFRESH_TABLES = [RAW_SCROBBLES, RAW_SPOTIFY, PLAYS, TOP_ARTISTS, TOP_TRACKS, LISTENING_DURATION]

# Declared schemas of stored tables that can be written empty without a schema-bearing file.
TABLE_SCHEMAS = {
    RAW_SCROBBLES: schemas.RAW_SCROBBLES,
    RAW_SPOTIFY: schemas.RAW_SPOTIFY,
    PLAYS: schemas.PLAYS,
}


def stored_mark(store: TableStore, exclude_prefix: str | None = None) -> int | None:
    """The largest stored ``played_at_ts``; None when the table is absent or empty.

    Each load records its own maximum next to its rows, so the mark is read from those records
    rather than by scanning the table; only folders without one are scanned. This single value
    is the only thing a load brings back to the driver.
    """
    return store.column_max(
        RAW_SCROBBLES, "played_at_ts", schemas.RAW_SCROBBLES, exclude_prefix
    )


def loaded_files(store: TableStore) -> DataFrame:
    """Landed files whose rows are in ``raw_scrobbles``: ``landed_at, batch_id, mark, folder``.

    A load notes its files before it writes their rows, and a note counts once its data folder is
    complete. So a file is known exactly when its rows are stored, also after an interrupted load.
    """
    if not store.exists(LOADED_FILES):
        return store.spark.createDataFrame([], schemas.LOADED_FILES)
    complete = [f.rsplit("/", 1)[1] for f in store.folders(RAW_SCROBBLES)]
    return store.read(LOADED_FILES, schemas.LOADED_FILES).where(F.col("folder").isin(complete))


def append_runs(
    store: TableStore,
    records: DataFrame,
    files: DataFrame,
    known: DataFrame,
    mark: int | None,
    tag: str,
    quarantine: bool = False,
) -> DataFrame:
    """Append the rows of ``files`` above their runs' marks in the data folder ``tag``.

    The marks are worked out once and stored; the rows, the quarantine and the returned report
    (lazy) all use the stored ones.
    """
    marks = run_marks(flatten_runs(records), mark, known)
    noted = store.append(
        LOADED_FILES,
        files.join(marks, "landed_at").select(
            "landed_at",
            "batch_id",
            F.col("mark_before").alias("mark"),
            "mark_after",
            F.lit(f"load={tag}").alias("folder"),
        ),
    )
    marks = (
        store.spark.read.schema(schemas.LOADED_FILES)
        .parquet(noted)
        .select("landed_at", F.col("mark").alias("mark_before"), "mark_after")
        .distinct()
    )
    if quarantine:
        store.append(LATE_SCROBBLES, late_records(records, marks=marks), tag=tag)
    folder = store.append(RAW_SCROBBLES, loaded_records(records, marks=marks), tag=tag)
    store.record_max(folder, "played_at_ts")
    return load_report(records, marks=marks)


def load_scrobbles(
    store: TableStore, records: DataFrame, quarantine: bool = True
) -> DataFrame:
    """Append every landed file that is not loaded yet; return the load report.

    Runs load in landing order, each above its mark: the latest play stored before the run. A
    file that arrives later for a loaded run uses that run's mark. Files that are loaded already
    are neither read nor reported again. Rejected dated records are appended to
    ``late_scrobbles`` when ``quarantine`` is set. The report (rows per landed file) is lazy.
    """
    known = loaded_files(store)
    new = runs_from(records, known)
    if new is None:
        store.ensure(RAW_SCROBBLES, schemas.RAW_SCROBBLES)
        return load_report(records.limit(0))
    return append_runs(store, *new, known, stored_mark(store), new_tag(), quarantine)


def rebuild_scrobbles(store: TableStore, records: DataFrame) -> str:
    """Replay every landed run from an empty table and replace ``raw_scrobbles`` as a whole.

    The old table stays current until the new version is complete.
    """
    tag = new_tag()
    marks = run_marks(flatten_runs(records)).withColumnRenamed("mark_before", "mark")
    files = records.select("landed_at", "batch_id").distinct().join(marks, "landed_at")
    # Files and late rows are noted first; they count once the rows of their load are complete.
    store.append(
        LOADED_FILES,
        files.withColumn("folder", F.lit(f"load={tag}")).select(*schemas.LOADED_FILES.fieldNames()),
    )
    store.replace(LATE_SCROBBLES, late_records(records), tag=tag)
    version = store.replace(RAW_SCROBBLES, loaded_records(records, None), tag=tag)
    store.record_max(f"{version}/load={tag}", "played_at_ts")
    return version


def read_late(store: TableStore) -> DataFrame:
    """The rejected records of complete loads; those of an interrupted one are left out."""
    complete = {folder.rsplit("/", 1)[1] for folder in store.folders(RAW_SCROBBLES)}
    folders = [f for f in store.folders(LATE_SCROBBLES) if f.rsplit("/", 1)[1] in complete]
    if not folders:
        return store.spark.createDataFrame([], schemas.LATE_SCROBBLES)
    read = store.spark.read.schema(schemas.LATE_SCROBBLES)
    return read.parquet(*(f"{store.root}/{f}" for f in folders))


def recover_late_plays(store: TableStore) -> DataFrame:
    """Append the late plays that ``raw_scrobbles`` lacks, once each; return them.

    All of them are older than the load mark, which stays as it was. What is recovered is in the
    table from then on, so a second run finds nothing.
    """
    raw = store.read(RAW_SCROBBLES, schemas.RAW_SCROBBLES)
    lost = stored(lost_plays(read_late(store), raw))
    if not lost.isEmpty():
        folder = store.append(RAW_SCROBBLES, lost.select(*schemas.RAW_SCROBBLES.fieldNames()))
        store.record_max(folder, "played_at_ts")
    return lost


def export_digest(export_records: DataFrame) -> str:
    """Equal for equal export elements in any order."""
    element = F.xxhash64(*schemas.EXPORT.fieldNames())
    counted = export_records.agg(
        F.count("*"), F.bit_xor(element), F.sum(F.pmod(element, F.lit(1_000_003)))
    )
    return " ".join(map(str, counted.first()))


def load_export(
    store: TableStore, export_records: DataFrame, note: str | None = None
) -> DataFrame:
    """Replace ``raw_spotify`` with the qualifying plays of all export elements.

    A bad play length or end time fails the write, and the previous ``raw_spotify`` stays current.
    Returns the per-file report of entries read, dropped and kept (lazy).
    """
    store.replace(RAW_SPOTIFY, raw_spotify_from_records(export_records), note=note)
    return export_load_report(export_records)


def ensure_raw_spotify(store: TableStore) -> str:
    """Create an empty typed ``raw_spotify`` when there is no export table yet."""
    return store.ensure(RAW_SPOTIFY, schemas.RAW_SPOTIFY)


def with_play_month(plays: DataFrame) -> DataFrame:
    """Adds the partition column of the stored plays: the first day of the play's month."""
    return plays.withColumn(PLAY_MONTH, month_start("played_date"))


def write_plays(store: TableStore, plays: DataFrame, note: str | None = None) -> str:
    """Replace ``plays``, partitioned by month and sorted by day within each file.

    Date-range queries then skip whole months at planning time and, inside a month, Parquet
    row groups outside the range. The month column is derived, so no shuffle is needed.
    """
    return store.replace(
        PLAYS,
        with_play_month(plays),
        partition_by=[PLAY_MONTH],
        sort_within=["played_date"],
        note=note,
    )


def raw_folders(store: TableStore) -> list[str]:
    """All data folders that ``plays`` is made of."""
    return store.folders(RAW_SCROBBLES) + store.folders(RAW_SPOTIFY)


def staged_folders(store: TableStore, but: str | None = None) -> set[str]:
    """The raw data folders whose rows are in ``plays``.

    Those staged by the stream named ``but`` are left out.
    """
    version = store.current(PLAYS)
    if version is None:
        return set()
    found = set((store.note(PLAYS) or "").split("\n"))
    for tag, inputs in store.noted_inputs(version).items():
        if but is None or not tag.startswith(f"s{but}-"):
            found.update(inputs)
    return found - {""}


def append_staged(store: TableStore, folders: list[str], tz: str = DEFAULT_TZ) -> None:
    """Stage whole data folders of ``raw_scrobbles`` into the existing ``plays``."""
    read = store.spark.read.schema(schemas.RAW_SCROBBLES)
    rows = stage_scrobbles(read.parquet(*(f"{store.root}/{f}" for f in folders)), tz)
    tag = new_tag()
    store.note_inputs(store.current(PLAYS), tag, folders)
    store.append(PLAYS, with_play_month(rows), [PLAY_MONTH], ["played_date"], tag)


def read_plays(store: TableStore) -> DataFrame:
    """The stored plays, with the month partition column that date ranges prune on."""
    return store.read(PLAYS, schemas.PLAYS)


def stage_plays(store: TableStore, tz: str = DEFAULT_TZ) -> str:
    """Rebuild ``plays`` from the stored raw tables, noting the data folders it holds."""
    folders = raw_folders(store)
    plays = unify_plays(
        store.read(RAW_SCROBBLES, schemas.RAW_SCROBBLES),
        store.read(RAW_SPOTIFY, schemas.RAW_SPOTIFY),
        tz,
    )
    return write_plays(store, plays, "\n".join(folders))


def rebuild_summaries(store: TableStore) -> None:
    """Rebuild those of the three summary tables that were not made from the present ``plays``."""
    plays, state = read_plays(store), store.state(PLAYS)
    for name, summary in (
        (TOP_ARTISTS, summaries.artist_summary),
        (TOP_TRACKS, summaries.track_summary),
        (LISTENING_DURATION, summaries.daily_calendar),
    ):
        if store.note(name) != state:
            store.replace(name, summary(plays), note=state)


def table_counts(store: TableStore, names: list[str]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` of its current version."""
    parts = [
        store.read(name, TABLE_SCHEMAS.get(name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh(
    store: TableStore,
    records: DataFrame,
    export_records: DataFrame | None = None,
    dest: str | None = None,
    tz: str = DEFAULT_TZ,
    incremental: bool = False,
) -> DataFrame:
    """The daily entry point; returns the row count of every stored table.

    Loads the landed files that are not loaded yet, and the export if its elements differ from
    those loaded last (without one, ``raw_spotify`` is created empty). ``plays`` and the summaries
    note what they were made from and are rebuilt if that has changed, so a rerun changes no table
    and a run after an interrupted one completes it. All tables are published to ``dest`` if set.

    With ``incremental``, only new API rows are staged and appended to an existing ``plays``, so
    the daily cost follows the new data rather than the whole history. The result is the same.
    """
    load_scrobbles(store, records)
    if export_records is not None:
        digest = export_digest(export_records)
        if store.note(RAW_SPOTIFY) != digest:
            load_export(store, export_records, digest)
    ensure_raw_spotify(store)
    wanted, staged = set(raw_folders(store)), staged_folders(store)
    missing = sorted(wanted - staged)
    api_only = all(f.startswith(f"{RAW_SCROBBLES}/") for f in missing)
    if incremental and store.exists(PLAYS) and staged <= wanted and api_only:
        if missing:
            append_staged(store, missing, tz)
    elif wanted != staged or not store.exists(PLAYS):
        stage_plays(store, tz)
    rebuild_summaries(store)
    if dest:
        publish_snapshot(store, dest, REFRESH_TABLES)
    return table_counts(store, REFRESH_TABLES)


def apply_export(store: TableStore, export_records: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Replace the export in a warehouse; return each artist's plays before and after.

    ``raw_spotify`` is replaced as a whole, then ``plays`` and the three summaries. If the new
    export does not load, every table stays as it was; an unchanged one changes nothing; and a run
    after an interrupted one does what was left to do. Each artist of either summary has one row
    ``artist_name, plays_before, plays_after``, NULL being one artist.
    """
    none = store.spark.createDataFrame([], "artist_name string, play_count long")
    before = store.read(TOP_ARTISTS) if store.exists(TOP_ARTISTS) else none
    digest = export_digest(export_records)
    if store.note(RAW_SPOTIFY) != digest:
        load_export(store, export_records, digest)
    store.ensure(RAW_SCROBBLES, schemas.RAW_SCROBBLES)
    if set(raw_folders(store)) != staged_folders(store):
        stage_plays(store, tz)
    rebuild_summaries(store)
    count, zero = F.col("play_count"), F.lit(0).cast("long")
    both = before.select("artist_name", count.alias("before"), zero.alias("after")).union(
        store.read(TOP_ARTISTS).select("artist_name", zero, count)
    )
    return both.groupBy("artist_name").agg(
        F.sum("before").alias("plays_before"), F.sum("after").alias("plays_after")
    )


def publish_snapshot(store: TableStore, dest: str, names: list[str]) -> DataFrame:
    """Copy each table whole to ``dest``; return row counts read back from the copies."""
    target = TableStore(store.spark, dest)
    for name in names:
        df = store.read(name, TABLE_SCHEMAS.get(name))
        partitioned = [PLAY_MONTH] if PLAY_MONTH in df.columns else None
        target.replace(name, df, partition_by=partitioned)
    return table_counts(target, names)


def read_snapshot(spark: SparkSession, name: str, local: str, published: str) -> DataFrame:
    """A table by name: the local copy when present, else the published one."""
    local_store = TableStore(spark, local)
    if local_store.exists(name):
        return local_store.read(name)
    return TableStore(spark, published).read(name)


def _landing_folder(landing: str, prefix: str) -> str:
    return f"{landing.rstrip('/')}/{prefix}-{time.time_ns() // 1000:016d}-{uuid.uuid4().hex[:8]}"


def _land(tracks: DataFrame, pages: DataFrame, folder: str) -> None:
    """Write the unmodified text of track records: a fetch is a landed file and its run.

    The folder names carry both, and the loads read them from there.
    """
    runs = pages.groupBy("fetch_id").agg(F.unix_micros(F.max("fetched_at")).alias("run"))
    lines = tracks.select("fetch_id", "record").join(small_side(runs), "fetch_id")
    lines.write.partitionBy("run", "fetch_id").text(folder)


def land_api_pages(pages: DataFrame, landing: str) -> tuple[str, DataFrame]:
    """Land the track records of raw pages, unmodified, as JSON Lines: one folder per fetch.

    Returns the new landing folder and the parsed track elements.
    """
    folder = _landing_folder(landing, "pages")
    tracks = page_tracks(pages)
    _land(tracks, pages, folder)
    return folder, tracks.drop("record")


def land_new_page_tracks(
    pages: DataFrame, raw_scrobbles: DataFrame, landing: str
) -> tuple[str, DataFrame]:
    """Land only the page tracks newer than the stored load mark, as a new JSON Lines folder."""
    mark = high_water_mark(raw_scrobbles).scalar()
    newer = newer_page_tracks(page_tracks(pages), mark)
    folder = _landing_folder(landing, "new-tracks")
    _land(newer, pages, folder)
    return folder, newer.drop("record")


__all__ = [
    "apply_export",
    "ensure_raw_spotify",
    "land_api_pages",
    "land_new_page_tracks",
    "load_export",
    "load_scrobbles",
    "publish_snapshot",
    "read_late",
    "read_plays",
    "read_snapshot",
    "rebuild_scrobbles",
    "recover_late_plays",
    "refresh",
    "stage_plays",
    "stored_mark",
    "table_counts",
    "write_plays",
]
