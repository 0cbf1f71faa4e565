"""Loading more than once: nothing is lost or repeated.

Records, pages and exports here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

import edge_fixture as fx
from playstats import schemas
from playstats.operators.pages import fetch_completeness, page_totals
from playstats.plans import jobs
from playstats.sources import TableStore, read_scrobble_json
from playstats.streaming import landed_record_lines, stream_plays, stream_scrobbles


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plays(store):
    return rows(jobs.read_plays(store).select(*schemas.PLAYS.fieldNames()))


def test_one_run_in_many_files_loads_whole_under_a_file_cap(spark, tmp_path):
    store, landing = TableStore(spark, str(tmp_path / "tables")), tmp_path / "landing"
    run = fx.scrobble_records(spark, (1,)).where("date.uts is not null")
    times = [r["uts"] for r in run.select("date.uts").orderBy(F.desc("date.uts")).collect()]
    for i, uts in enumerate(times):
        landed_record_lines(run.where(F.col("date.uts") == uts)).coalesce(1).write.text(str(landing / f"{i}"))
    stream_scrobbles(spark, str(landing), store, str(tmp_path / "c"), max_files_per_trigger=1).awaitTermination()
    assert store.read(jobs.RAW_SCROBBLES).count() == len(times) == 5


def test_second_landing_folder_with_its_own_checkpoint(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    for batch in (1, 2):
        landing = str(tmp_path / f"landing-{batch}")
        landed_record_lines(fx.scrobble_records(spark, (batch,))).write.text(landing)
        stream_scrobbles(spark, landing, store, str(tmp_path / f"c{batch}")).awaitTermination()
    assert store.read(jobs.RAW_SCROBBLES).count() == 7


def test_repeated_refreshes_change_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    names = [*jobs.REFRESH_TABLES, jobs.LATE_SCROBBLES]
    jobs.refresh(store, fx.scrobble_records(spark), fx.export_records(spark))
    before = {n: store.state(n) for n in names}
    for _ in range(2):
        jobs.refresh(store, fx.scrobble_records(spark), fx.export_records(spark))
    assert {n: store.state(n) for n in names} == before


@pytest.mark.parametrize("incremental", [False, True])
def test_refresh_completes_an_interrupted_one(spark, tmp_path, incremental):
    store = TableStore(spark, str(tmp_path / "a"))
    jobs.refresh(store, fx.scrobble_records(spark, (1,)), fx.export_records(spark))
    jobs.load_scrobbles(store, fx.scrobble_records(spark))  # and then the run died
    jobs.refresh(store, fx.scrobble_records(spark), fx.export_records(spark), incremental=incremental)
    whole = TableStore(spark, str(tmp_path / "b"))
    jobs.refresh(whole, fx.scrobble_records(spark), fx.export_records(spark))
    assert plays(store) == plays(whole) and len(plays(whole)) == 10


def test_refresh_loads_a_changed_export(spark, tmp_path):
    store, export = TableStore(spark, str(tmp_path)), fx.export_records(spark)
    jobs.refresh(store, fx.scrobble_records(spark), export)
    more = export.where("msPlayed > 30000").limit(1).withColumn("trackName", F.lit("New"))
    jobs.refresh(store, fx.scrobble_records(spark), export.union(more), incremental=True)
    assert len(plays(store)) == 11
    assert store.read(jobs.TOP_TRACKS).where("track_name = 'New'").count() == 1


def test_plays_stream_follows_a_replaced_table(spark, tmp_path):
    store, export = TableStore(spark, str(tmp_path / "tables")), fx.export_records(spark)
    jobs.load_scrobbles(store, fx.scrobble_records(spark))
    jobs.load_export(store, export)
    checkpoint = str(tmp_path / "c")
    stream_plays(spark, store, checkpoint).awaitTermination()
    jobs.load_export(store, export.union(export.where("artistName = 'Beta'")))
    for path in (checkpoint, str(tmp_path / "new")):
        stream_plays(spark, store, path).awaitTermination()
        streamed = plays(store)
        assert len(streamed) == 11
    jobs.stage_plays(store)
    assert plays(store) == streamed


def made_up_pages(spark, track, total_pages="1"):
    return spark.createDataFrame(
        [(1, 7, "2024-05-01 08:00:00", "u", "1", "200", "1", total_pages, track)],
        "page_id long, fetch_id long, fetched_at string, user string, page string, perPage string, "
        "total string, totalPages string, track string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))


TRACK = '{"name":"A","artist":{"#text":"B"},"date":{"uts":"1714550000"}}'


def test_landed_pages_load_completely(spark, tmp_path):
    pages = made_up_pages(spark, f"[{TRACK},{TRACK}]")
    folder, _ = jobs.land_api_pages(pages, str(tmp_path / "landing"))
    batch, stream = (TableStore(spark, str(tmp_path / n)) for n in ("batch", "stream"))
    jobs.load_scrobbles(batch, read_scrobble_json(spark, folder, multiline=False))
    stream_scrobbles(spark, folder, stream, str(tmp_path / "c")).awaitTermination()
    assert batch.read(jobs.RAW_SCROBBLES).count() == stream.read(jobs.RAW_SCROBBLES).count() == 2


def test_records_without_a_run_fail(spark, tmp_path):
    lost = fx.scrobble_records(spark).withColumn("landed_at", F.lit(None).cast("timestamp"))
    with pytest.raises(ValueError, match="landed_at"):
        jobs.load_scrobbles(TableStore(spark, str(tmp_path)), lost)


def test_runs_without_a_file_number_load_once(spark, tmp_path):
    batch, stream = (TableStore(spark, str(tmp_path / n)) for n in ("batch", "stream"))
    unnumbered = F.when(F.col("batch_id") == 2, F.col("batch_id"))
    records = fx.scrobble_records(spark).withColumn("batch_id", unnumbered)
    assert sum(r["records"] for r in jobs.load_scrobbles(batch, records).collect()) == 16
    assert jobs.load_scrobbles(batch, records).count() == 0
    landed_record_lines(records).write.text(str(tmp_path / "landing"))
    stream_scrobbles(spark, str(tmp_path / "landing"), stream, str(tmp_path / "c")).awaitTermination()
    assert batch.read(jobs.RAW_SCROBBLES).count() == stream.read(jobs.RAW_SCROBBLES).count() == 7


def test_page_lists(spark):
    assert page_totals(made_up_pages(spark, f"\n\t {TRACK}")).first()["elements"] == 1
    assert page_totals(made_up_pages(spark, None)).first()["elements"] == 0
    with pytest.raises(Exception, match="empty text"):
        page_totals(made_up_pages(spark, " \n")).collect()
    complete = [fetch_completeness(made_up_pages(spark, TRACK, t)).first()["complete"] for t in ("1", None, "x")]
    assert complete == [True, False, False]
