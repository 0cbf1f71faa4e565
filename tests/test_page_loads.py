import datetime as dt
import json

import pytest

from playstats.plans import page_loads
from playstats.plans.page_loads import load_api_pages, read_loaded_plays

SCHEMA = "page_id long, fetch_id long, fetched_at timestamp, track string"


def page(page_id, fetch_id, minute, *times):
    """A made-up page response with one track per play time."""
    tracks = [{"name": f"t{t}", "artist": {"#text": "A"}, "date": {"uts": str(t)}} for t in times]
    return (page_id, fetch_id, dt.datetime(2024, 1, 1, 8, minute), json.dumps(tracks))


def loaded(spark, warehouse):
    return sorted(r.played_at_ts for r in read_loaded_plays(spark, warehouse).collect())


def report(df):
    return sorted((r.fetch_id, r.mark, r.elements, r.stored) for r in df.collect())


def test_fetches_load_in_order_each_above_its_mark(spark, tmp_path):
    rows = [
        page(1, 30, 5, 40, 25),  # the later page of the first fetch
        page(2, 30, 1, 10, 20, 20),
        page(3, 10, 2, 40, 41),  # the same time as the next one: the smaller id goes first
        page(4, 20, 2, 41, 42),
        (5, 40, dt.datetime(2024, 1, 1, 9), None),
    ]
    found = load_api_pages(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert loaded(spark, str(tmp_path)) == [10, 20, 20, 25, 40, 41, 42]
    assert report(found.where("fetch_id < 40")) == [(10, 40, 2, 1), (20, 41, 2, 1), (30, None, 5, 5)]
    assert report(found.where("fetch_id = 40")) == [(40, None, 0, 0)]


def test_loaded_fetches_are_left_alone(spark, tmp_path):
    first = [page(1, 1, 1, 10, 20)]
    load_api_pages(spark.createDataFrame(first, SCHEMA), str(tmp_path))
    assert load_api_pages(spark.createDataFrame(first, SCHEMA), str(tmp_path)).count() == 0
    more = [*first, page(2, 1, 1, 99), page(3, 2, 9, 20, 30)]
    found = load_api_pages(spark.createDataFrame(more, SCHEMA), str(tmp_path))
    assert report(found) == [(2, 20, 2, 1)]
    assert loaded(spark, str(tmp_path)) == [10, 20, 30]


def test_an_interrupted_load_is_run_again(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([page(1, 1, 1, 10, 20), page(2, 2, 2, 15, 25)], SCHEMA)
    write = page_loads.write_load

    def stops_before_the_last_table(df, path, load):
        if path.endswith(page_loads.LOADED_FETCHES):
            raise OSError("the machine went away")
        write(df, path, load)

    monkeypatch.setattr(page_loads, "write_load", stops_before_the_last_table)
    with pytest.raises(OSError):
        load_api_pages(pages, str(tmp_path))
    assert loaded(spark, str(tmp_path)) == []
    monkeypatch.undo()
    load_api_pages(pages, str(tmp_path))
    assert loaded(spark, str(tmp_path)) == [10, 20, 25]


@pytest.mark.parametrize("track", ["[{", '[{"date": {"uts": "soon"}}]'])
def test_bad_pages_fail_and_store_nothing(spark, tmp_path, track):
    pages = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), track)], SCHEMA)
    with pytest.raises(Exception, match="uts is not an integer|[Mm]alformed|JSON"):
        load_api_pages(pages, str(tmp_path))
    assert loaded(spark, str(tmp_path)) == []
