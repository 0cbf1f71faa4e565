"""Incremental load of landed API records: the per-run load mark and what it does to each record.

Records land in *runs* (one ``landed_at`` per run, possibly several files per run). Runs load in
ascending ``landed_at``; a run keeps only dated records strictly newer than its *mark*, the largest
``played_at_ts`` in the table before the run, fixed for the whole run.

Because a record above the current mark always loads, the table's maximum after a run is the
maximum of the mark and of the run's own dated records. The mark of every run is therefore a
running maximum over the runs before it: one small aggregate per run (partial aggregation on the
map side), a running-max window over those few rows, and a broadcast join back to the records.
All runs are decided in one distributed pass, with no driver loop over runs, and the result is the
same as loading the runs one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions import is_integer_text
from playstats.operators.joins import small_side
from playstats.operators.staging import RAW_SCROBBLE_COLUMNS, flatten_scrobbles

RUN_COLUMNS = ["batch_id", "landed_at"]


def flatten_runs(records: DataFrame) -> DataFrame:
    """Landed records flattened to ``raw_scrobbles`` columns, keeping their file and run."""
    return flatten_scrobbles(records, keep=RUN_COLUMNS)


def of_files(records: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """``records`` semi- or anti-joined with ``files``; a missing number is a number like any other."""
    files = files.select(F.col("batch_id").alias("__batch_id"), F.col("landed_at").alias("__landed_at"))
    same_file = F.col("batch_id").eqNullSafe(F.col("__batch_id"))
    return records.join(files, same_file & (F.col("landed_at") == F.col("__landed_at")), how)


def runs_from(records: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """The records of landed files that are not ``known`` yet, and those files; None without any.

    Files are found from their run and number alone. Only runs from the first new one on are then
    read. A record without ``landed_at`` belongs to no run and fails the load.
    """
    files = records.select(*RUN_COLUMNS).distinct()
    files = of_files(files, known, "left_anti")
    first, lost = files.agg(
        F.min(F.unix_micros("landed_at")), F.count_if(F.col("landed_at").isNull())
    ).first()
    if lost:
        raise ValueError("records without landed_at cannot be loaded")
    if first is None:
        return None
    since = records.where(F.col("landed_at") >= F.timestamp_micros(F.lit(first)))
    return of_files(since, small_side(files), "left_semi"), files


def run_marks(
    flat: DataFrame, prior_mark: int | None = None, known: DataFrame | None = None
) -> DataFrame:
    """One row per run: ``landed_at``, ``mark_before`` and ``mark_after``.

    ``prior_mark`` is the largest ``played_at_ts`` already stored (NULL for an absent or empty
    table). ``known`` holds runs of which a part is loaded (``landed_at, mark``): their mark stays.
    The window runs over one row per run, so its single partition stays small.
    """
    per_run = flat.groupBy("landed_at").agg(F.max("played_at_ts").alias("run_max"))
    by_time = Window.orderBy("landed_at")
    earlier = F.max("run_max").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    through = F.max("run_max").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    prior = F.lit(prior_mark).cast("long")
    marks = per_run.select(
        "landed_at",
        F.greatest(prior, earlier).alias("mark_before"),
        F.greatest(prior, through).alias("mark_after"),
    )
    if known is None:
        return marks
    fixed = known.groupBy("landed_at").agg(F.min("mark").alias("mark"), F.lit(True).alias("fixed"))
    return marks.join(fixed, "landed_at", "left").select(
        "landed_at",
        F.when(F.col("fixed"), F.col("mark")).otherwise(F.col("mark_before")).alias("mark_before"),
        "mark_after",
    )


def classify_records(records: DataFrame, prior_mark: int | None = None, marks: DataFrame | None = None) -> DataFrame:
    """Every landed record with its run's marks and what the load does with it.

    ``marks`` are those of :func:`run_marks`, if they are known already. ``status`` is 'undated' (no play time, never loads), 'not_newer' (at or below the run's mark)
    or 'appended'.
    """
    flat = flatten_runs(records)
    marks = small_side(run_marks(flat, prior_mark) if marks is None else marks)
    ts, mark = F.col("played_at_ts"), F.col("mark_before")
    status = (
        F.when(ts.isNull(), F.lit("undated"))
        .when(mark.isNotNull() & (ts <= mark), F.lit("not_newer"))
        .otherwise(F.lit("appended"))
    )
    return flat.join(marks, "landed_at").withColumn("status", status)


def loaded_records(
    records: DataFrame, prior_mark: int | None = None, marks: DataFrame | None = None
) -> DataFrame:
    """The ``raw_scrobbles`` rows that loading all runs of ``records`` appends."""
    return (
        classify_records(records, prior_mark, marks)
        .where(F.col("status") == "appended")
        .select(*RAW_SCROBBLE_COLUMNS)
    )


def late_records(
    records: DataFrame, prior_mark: int | None = None, marks: DataFrame | None = None
) -> DataFrame:
    """Dated records rejected as not newer than their run's mark, with that mark."""
    return (
        classify_records(records, prior_mark, marks)
        .where(F.col("status") == "not_newer")
        .select(*RUN_COLUMNS, *RAW_SCROBBLE_COLUMNS, F.col("mark_before").alias("mark"))
    )


def load_report(
    records: DataFrame, prior_mark: int | None = None, marks: DataFrame | None = None
) -> DataFrame:
    """Per landed file: records, undated, not newer, appended, and the run's marks."""
    status = F.col("status")
    return classify_records(records, prior_mark, marks).groupBy(
        *RUN_COLUMNS, "mark_before", "mark_after"
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(status == "undated").alias("undated"),
        F.count_if(status == "not_newer").alias("not_newer"),
        F.count_if(status == "appended").alias("appended"),
    ).select(
        *RUN_COLUMNS, "records", "undated", "not_newer", "appended", "mark_before", "mark_after"
    )


def bad_uts_records(records: DataFrame) -> DataFrame:
    """Records whose ``date.uts`` is present but not an integer: they would abort the load."""
    uts = F.col("date.uts")
    return records.where(uts.isNotNull() & ~is_integer_text(uts, allow_plus=False)).select(
        *RUN_COLUMNS, "name", uts.alias("uts")
    )


def high_water_mark(raw: DataFrame) -> DataFrame:
    """One row: ``mark``, the latest stored ``played_at_ts``; NULL when the table is empty."""
    return raw.agg(F.max("played_at_ts").cast("long").alias("mark"))


def load_counts(df: DataFrame, by: str | list[str] | None = None) -> DataFrame:
    """Row counts of a loaded input: per value of ``by`` (a file or batch column), or one row
    for the whole input when ``by`` is None."""
    if by is None:
        return df.agg(F.count(F.lit(1)).alias("rows"))
    keys = [by] if isinstance(by, str) else by
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
