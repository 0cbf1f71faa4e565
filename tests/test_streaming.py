"""Streams: results equal the batch jobs, and a replayed micro-batch changes nothing.

A micro-batch is replayed when its output was written but its commit was not recorded (for
example, the driver died in between). The test reproduces that by removing the last commit
record from the checkpoint the test itself created, then restarting the stream.
"""

from pathlib import Path

import edge_fixture as fx
from playstats import schemas
from playstats.operators import loading, staging
from playstats.plans import jobs
from playstats.sources import TableStore
from playstats.streaming import (
    landed_record_lines,
    stream_daily_counts,
    stream_export,
    stream_kpis,
    stream_plays,
    stream_scrobbles,
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _forget_last_commit(checkpoint: Path) -> None:
    commits = sorted((checkpoint / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    checksum = last.with_name(f".{last.name}.crc")
    if checksum.exists():
        checksum.unlink()


def test_scrobble_stream_equals_batch_and_survives_replay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    landing, ckpt = tmp_path / "landing", tmp_path / "ckpt"
    for batch in (1, 2):
        landed_record_lines(fx.scrobble_records(spark, (batch,))).write.text(
            str(landing / f"run-{batch}")
        )
        stream_scrobbles(spark, str(landing), store, str(ckpt)).awaitTermination()
    expected = _rows(loading.loaded_records(fx.scrobble_records(spark)))
    assert _rows(store.read(jobs.RAW_SCROBBLES, schemas.RAW_SCROBBLES)) == expected

    _forget_last_commit(ckpt)
    stream_scrobbles(spark, str(landing), store, str(ckpt)).awaitTermination()
    assert _rows(store.read(jobs.RAW_SCROBBLES, schemas.RAW_SCROBBLES)) == expected


def test_export_and_plays_streams_survive_replay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    scrobble_landing, export_landing = tmp_path / "scrobbles", tmp_path / "export"
    ck = {n: tmp_path / f"ckpt-{n}" for n in ["s", "e", "p", "d", "k"]}
    landed_record_lines(fx.scrobble_records(spark)).write.text(str(scrobble_landing / "run"))
    fx.export_records(spark).drop("file_name").write.json(str(export_landing / "files"))

    def run_all():
        stream_scrobbles(spark, str(scrobble_landing), store, str(ck["s"])).awaitTermination()
        stream_export(
            spark, str(export_landing), store, str(ck["e"]), multiline=False
        ).awaitTermination()
        stream_plays(spark, store, str(ck["p"])).awaitTermination()
        stream_daily_counts(spark, store, str(ck["d"]), result="days").awaitTermination()
        stream_kpis(spark, store, str(ck["k"]), result="kpis").awaitTermination()

    run_all()
    batch_plays = staging.unify_plays(
        loading.loaded_records(fx.scrobble_records(spark)),
        staging.raw_spotify_from_records(fx.export_records(spark)),
    )
    plays_cols = schemas.PLAYS.fieldNames()
    assert _rows(store.read(jobs.PLAYS, schemas.PLAYS).select(*plays_cols)) == _rows(batch_plays)

    for name in ["e", "p", "d", "k"]:
        _forget_last_commit(ck[name])
    run_all()
    assert _rows(store.read(jobs.PLAYS, schemas.PLAYS).select(*plays_cols)) == _rows(batch_plays)
    assert store.read(jobs.RAW_SPOTIFY).count() == 3
    days = dict((r["played_date"], r["play_count"]) for r in store.read("days").collect())
    assert sum(days.values()) == 10
    kpis = store.read("kpis").first()
    assert (kpis["total_plays"], kpis["unique_artists"], kpis["active_days"]) == (10, 4, 4)


def test_scrobble_stream_one_run_per_micro_batch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    landing = tmp_path / "landing"
    records = fx.scrobble_records(spark)
    for batch in (1, 2):
        landed_record_lines(records.where(f"batch_id = {batch}")).coalesce(1).write.text(
            str(landing / f"run-{batch}")
        )
    stream_scrobbles(
        spark, str(landing), store, str(tmp_path / "ckpt"), max_files_per_trigger=1
    ).awaitTermination()
    expected = _rows(loading.loaded_records(records))
    assert _rows(store.read(jobs.RAW_SCROBBLES, schemas.RAW_SCROBBLES)) == expected
    folders = store.data_folders(store.current(jobs.RAW_SCROBBLES))
    assert sum(1 for f in folders if f.startswith("load=sscrobbles-")) == 2
