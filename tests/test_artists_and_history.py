import datetime as dt

import edge_fixture as fx
import pytest
from pyspark.sql import functions as F

from playstats import schemas
from playstats.operators.artists import artist_transitions, resolve_artists
from playstats.operators.overlap import merged_history
from playstats.plans import jobs
from playstats.sources import TableStore


def scrobbles(spark, rows):
    """``raw_scrobbles`` with the given artist names, ids and play times."""
    full = [("t", artist, mbid, None, None, at, None) for artist, mbid, at in rows]
    return spark.createDataFrame(full, schemas.RAW_SCROBBLES)


def exports(spark, names):
    return spark.createDataFrame([(n, "t", 1, 1.0, None, None) for n in names], schemas.RAW_SPOTIFY)


def test_spellings_join_through_other_names(spark):
    api = [("ABBA", "1", 1), ("abba ", None, 2), ("Agnetha", "1", 3), ("Agnetha", "2", 4), ("Solo", "2", 5)]
    api += [("Other", "", 6), ("Else", "", 7), (None, "1", 8)]
    found = resolve_artists(scrobbles(spark, api), exports(spark, ["Abba", "Abba", "Else", None]))
    assert sorted(map(tuple, found.collect())) == [
        ("ABBA", 1, "Abba", 5),
        ("Abba", 2, "Abba", 5),
        ("Agnetha", 2, "Abba", 5),
        ("Else", 2, "Else", 1),
        ("Other", 1, "Other", 1),
        ("Solo", 1, "Abba", 5),
        ("abba ", 1, "Abba", 5),
    ]


def test_a_long_chain_of_names_is_one_artist(spark):
    api = [(f"n{i:03d}", str(i + step), i) for i in range(200) for step in (0, 1)]
    found = resolve_artists(scrobbles(spark, api), exports(spark, []))
    assert {(r.main_name, r.spellings) for r in found.collect()} == {("n000", 200)}


@pytest.mark.parametrize("partitions", [1, 7])
def test_transitions_cross_the_ranges(spark, partitions):
    rows = [("A", None, 0), ("A", None, 0), ("B", None, 0), ("A", None, 1800), ("B", None, 3601), (None, None, 3602)]
    rows += [("C", None, 10_000 + i) for i in range(300)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = artist_transitions(scrobbles(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found)) == [
        ("A", "A", 1, 0.5), ("A", "B", 1, 0.5), ("B", "A", 1, 1.0), ("C", "C", 299, 1.0)
    ]


def play(source, at, ms=None, title="t"):
    return (title, "A", None, None, at and dt.datetime(2024, 5, 1, 12) + dt.timedelta(seconds=at), None, ms, source)


def test_listens_of_both_sources_appear_once(spark):
    hour = 3_600_000
    rows = [
        play("lastfm", 1), play("lastfm", 1), play("lastfm", 300), play("lastfm", 5, title=None),
        play("spotify", 181, 120_000), play("spotify", 182, 120_000), play("spotify", 182, 120_999),
        play("spotify", 240, 30_001), play("spotify", 240, 30_001), play("spotify", 5, 99_999, title=None),
        play("spotify", None, 99_999), play("spotify", 90_000, 20 * hour), play("spotify", 90_000, 26 * hour),
    ]
    merged = merged_history(spark.createDataFrame(rows, schemas.PLAYS)).collect()
    kept = sorted((r.source, str(r.track_name), r.ms_played or 0) for r in merged)
    assert kept == [
        ("lastfm", "None", 0), ("lastfm", "t", 26 * hour), ("lastfm", "t", 26 * hour), ("lastfm", "t", 26 * hour),
        ("spotify", "None", 99_999), ("spotify", "t", 99_999), ("spotify", "t", 120_000),
        ("spotify", "t", 120_999), ("spotify", "t", 20 * hour),
    ]


def test_late_plays_come_back_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    records = fx.scrobble_records(spark)
    jobs.load_scrobbles(store, records)
    mark, before = jobs.stored_mark(store), store.read(jobs.RAW_SCROBBLES).count()
    found = jobs.recover_late_plays(store)
    stored = store.read(jobs.RAW_SCROBBLES)
    assert found.count() > 0 and stored.count() == before + found.count()
    assert jobs.stored_mark(store) == mark
    assert jobs.recover_late_plays(store).count() == 0
    key = [F.coalesce(F.col(c), F.lit("none")) for c in ("name", "artist.#text", "date.uts")]
    every = records.where("date.uts is not null").select(*key).distinct().count()
    assert stored.select("track_name", "artist_name", "played_at_ts").distinct().count() == every


def test_late_records_of_an_interrupted_load_do_not_count(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    jobs.load_scrobbles(store, fx.scrobble_records(spark, (1,)))
    before = jobs.read_late(store).count()
    append = store.append

    def stops_before_the_plays(name, *args, **kwargs):
        if name == jobs.RAW_SCROBBLES:
            raise OSError("the machine went away")
        return append(name, *args, **kwargs)

    monkeypatch.setattr(store, "append", stops_before_the_plays)
    with pytest.raises(OSError):
        jobs.load_scrobbles(store, fx.scrobble_records(spark))
    assert jobs.read_late(store).count() == before
    monkeypatch.undo()
    jobs.load_scrobbles(store, fx.scrobble_records(spark))
    once = TableStore(spark, str(tmp_path / "once"))
    jobs.load_scrobbles(once, fx.scrobble_records(spark))
    assert sorted(jobs.read_late(store).collect(), key=str) == sorted(jobs.read_late(once).collect(), key=str)
    jobs.rebuild_scrobbles(store, fx.scrobble_records(spark))
    assert jobs.read_late(store).count() == jobs.read_late(once).count()
    jobs.load_scrobbles(store, fx.scrobble_records(spark))
    assert jobs.read_late(store).count() == jobs.read_late(once).count()
