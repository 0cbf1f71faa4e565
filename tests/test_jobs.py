"""Stored-table jobs: incremental loads, replaces that survive failures, the refresh."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

import edge_fixture as fx
from playstats import schemas
from playstats.operators import loading
from playstats.plans import jobs
from playstats.sources import TableStore


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


def _count(store, name):
    return store.read(name).count()


def test_incremental_load_is_idempotent(spark, store):
    jobs.load_scrobbles(store, fx.scrobble_records(spark, (1,)))
    assert _count(store, jobs.RAW_SCROBBLES) == 5
    jobs.load_scrobbles(store, fx.scrobble_records(spark, (2,)))
    assert _count(store, jobs.RAW_SCROBBLES) == 7
    jobs.load_scrobbles(store, fx.scrobble_records(spark, (2,)))
    assert _count(store, jobs.RAW_SCROBBLES) == 7
    assert jobs.stored_mark(store) == 1735513200
    late = store.read(jobs.LATE_SCROBBLES).collect()
    assert sorted(r["track_name"] for r in late if r["batch_id"] == 2)[:2] == ["Intro", "Intro"]


def test_one_pass_equals_run_by_run(spark, store, tmp_path):
    jobs.load_scrobbles(store, fx.scrobble_records(spark))
    other = TableStore(spark, str(tmp_path / "other"))
    jobs.load_scrobbles(other, fx.scrobble_records(spark, (1,)))
    jobs.load_scrobbles(other, fx.scrobble_records(spark, (2,)))
    a = sorted(tuple(r) for r in store.read(jobs.RAW_SCROBBLES).collect())
    b = sorted(tuple(r) for r in other.read(jobs.RAW_SCROBBLES).collect())
    assert a == b and len(a) == 7


def test_empty_table_loads_everything(spark, store):
    store.ensure(jobs.RAW_SCROBBLES, schemas.RAW_SCROBBLES)
    assert jobs.stored_mark(store) is None
    jobs.load_scrobbles(store, fx.scrobble_records(spark, (2,)))
    assert _count(store, jobs.RAW_SCROBBLES) == 9


def test_bad_epoch_fails_and_changes_nothing(spark, store):
    jobs.load_scrobbles(store, fx.scrobble_records(spark, (1,)))
    # A made-up record whose epoch text is not an integer.
    bad = spark.createDataFrame(
        [(3, fx.BATCH_2, "Oops", ("", "Zeta"), ("", "A"), ("12.5", "x"), "u")],
        schemas.LANDED_TRACK,
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        jobs.load_scrobbles(store, bad)
    assert _count(store, jobs.RAW_SCROBBLES) == 5


def test_failed_export_load_keeps_previous_table(spark, store):
    jobs.load_export(store, fx.export_records(spark))
    assert _count(store, jobs.RAW_SPOTIFY) == 3
    # A made-up qualifying entry with an impossible end time.
    broken = fx.EXPORT + [("f2.json", "2024-02-30 10:00", "Delta", "X", "90000")]
    with pytest.raises((Py4JJavaError, PySparkException)):
        jobs.load_export(store, fx.export_records(spark, broken))
    assert _count(store, jobs.RAW_SPOTIFY) == 3


def test_export_report(spark, store):
    report = {r["file_name"]: tuple(r)[1:] for r in jobs.load_export(store, fx.export_records(spark)).collect()}
    assert report == {"f0.json": (3, 1, 1, 1), "f1.json": (3, 0, 1, 2)}


def test_refresh_twice_changes_nothing(spark, store, tmp_path):
    dest = str(tmp_path / "published")
    first = dict(
        jobs.refresh(store, fx.scrobble_records(spark), fx.export_records(spark), dest=dest)
        .collect()
    )
    assert first == {
        "raw_scrobbles": 7,
        "raw_spotify": 3,
        "plays": 10,
        "top_artists": 4,
        "top_tracks": 5,
        "listening_duration": 4,
    }
    versions = {t: store.current(t) for t in jobs.REFRESH_TABLES}
    second = dict(jobs.refresh(store, fx.scrobble_records(spark), fx.export_records(spark)).collect())
    assert second == first
    assert {t: store.current(t) for t in jobs.REFRESH_TABLES if t != jobs.RAW_SCROBBLES} == {
        t: v for t, v in versions.items() if t != jobs.RAW_SCROBBLES
    }
    published = jobs.read_snapshot(spark, "plays", str(tmp_path / "nowhere"), dest)
    assert published.count() == 10


def test_stored_plays_prune_months(spark, store, data_dir):
    from playstats.operators import dashboard
    from playstats.plans import queries

    plays = queries.plays_from_landing(spark, f"{data_dir}/sf0.001")
    jobs.write_plays(store, plays)
    stored = jobs.read_plays(store)
    ranged = dashboard.in_date_range(stored, "2024-03-10", "2024-04-20")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(play_month" in plan
    assert "play_month" in plan and "2024-03-01" in plan
    a = sorted(tuple(r) for r in dashboard.kpis(stored, "2024-03-10", "2024-04-20").collect())
    b = sorted(tuple(r) for r in dashboard.kpis(plays, "2024-03-10", "2024-04-20").collect())
    assert a == b
    assert stored.count() == plays.count()


def test_mark_is_read_from_recorded_maxima(spark, store):
    jobs.load_scrobbles(store, fx.scrobble_records(spark, (1,)))
    version = store.current(jobs.RAW_SCROBBLES)
    folders = store.data_folders(version)
    assert len(folders) == 1
    recorded = Path(version.removeprefix("file:")) / folders[0] / "_MAX_played_at_ts"
    assert recorded.read_text() == "1729992600"
    # A folder appended without a recorded maximum is scanned instead.
    extra = loading.loaded_records(fx.scrobble_records(spark, (2,)))
    store.append(jobs.RAW_SCROBBLES, extra)
    assert jobs.stored_mark(store) == 1735513200
    assert jobs.stored_mark(store) == store.read(jobs.RAW_SCROBBLES).agg({"played_at_ts": "max"}).first()[0]


def test_incremental_refresh_equals_full_rebuild(spark, store, tmp_path):
    jobs.refresh(store, fx.scrobble_records(spark, (1,)), fx.export_records(spark))
    jobs.refresh(store, fx.scrobble_records(spark, (2,)), incremental=True)
    full = TableStore(spark, str(tmp_path / "full"))
    jobs.refresh(full, fx.scrobble_records(spark), fx.export_records(spark))
    for name in jobs.REFRESH_TABLES:
        a = sorted((tuple(r) for r in store.read(name).collect()), key=repr)
        b = sorted((tuple(r) for r in full.read(name).collect()), key=repr)
        assert a == b, name


def test_refresh_of_empty_input(spark, store, tmp_path):
    records = spark.createDataFrame([], schemas.LANDED_TRACK)
    exports = spark.createDataFrame([], schemas.EXPORT_RECORD)
    counts = dict(jobs.refresh(store, records, exports, dest=str(tmp_path / "pub")).collect())
    assert counts == {t: 0 for t in jobs.REFRESH_TABLES}
    assert jobs.stored_mark(store) is None
