import datetime as dt

import edge_fixture as fx
import pytest
from pyspark.sql import functions as F

from playstats.operators import dashboard, race
from playstats.operators.panels import dashboard_panels
from playstats.plans import jobs
from playstats.plans.queries import plays_from_landing
from playstats.sources import TableStore


def panel_rows(df, panel):
    return {(r.item, r.series): r.value for r in df if r.panel == panel}


def as_text(value):
    return value.isoformat() if isinstance(value, dt.date) else value


@pytest.mark.parametrize("start, end, k, n", [(None, None, None, None), ("2024-02-10", "2024-05-03", 7, 3), ("1999-01-01", "1999-01-02", None, None)])
def test_panels_equal_the_single_queries(spark, data_dir, tmp_path, start, end, k, n):
    store = TableStore(spark, str(tmp_path))
    jobs.write_plays(store, plays_from_landing(spark, f"{data_dir}/odd"))
    plays = jobs.read_plays(store)
    found = dashboard_panels(plays, start, end, k, n).collect()
    span = {"start": start, "end": end}

    def expected(df, item, series, value):
        return {(as_text(r[item]), series and as_text(r[series])): float(r[value]) for r in df.collect()}

    numbers = dashboard.kpis(plays, **span).first().asDict()
    assert panel_rows(found, "kpis") == {(c, None): v for c, v in numbers.items()}
    top = dashboard.top_artists(plays, k or 20, **span)
    assert panel_rows(found, "top_artists") == expected(top, "artist_name", None, "play_count")
    tracks = dashboard.top_tracks(plays, k or 50, **span)
    assert panel_rows(found, "top_tracks") == expected(tracks, "track_name", "artist_name", "play_count")
    days = dashboard.daily_activity(plays, **span)
    assert panel_rows(found, "daily_activity") == expected(days, "played_date", None, "play_count")
    matrix = [r.asDict() for r in dashboard.weekday_hour_matrix(plays, **span).collect()]
    cells = {(r["day_of_week"], c): v for r in matrix for c, v in r.items() if c != "day_of_week"}
    assert panel_rows(found, "weekday_hour_matrix") == cells
    trend = dashboard.artist_trend(plays, n or 5, **span)
    assert panel_rows(found, "artist_trend") == expected(trend, "month", "artist_name", "play_count")
    running = race.artist_race(plays, n or 5, **span)
    assert panel_rows(found, "artist_race") == expected(running, "month", "artist_name", "cumulative_plays")


def test_a_newer_export_changes_all_tables_or_none(spark, tmp_path):
    store, export = TableStore(spark, str(tmp_path)), fx.export_records(spark)
    jobs.refresh(store, fx.scrobble_records(spark), export)

    def states():
        return [store.state(name) for name in jobs.REFRESH_TABLES]

    before = states()
    same = jobs.apply_export(store, export)
    assert same.where("plays_before != plays_after").isEmpty() and states() == before

    with pytest.raises(Exception, match="not an integer"):
        jobs.apply_export(store, export.withColumn("msPlayed", F.lit("long")))
    assert states() == before

    new = export.where("msPlayed > 30000").limit(1).withColumn("artistName", F.lit("Brand New"))
    changes = {r.artist_name: (r.plays_before, r.plays_after) for r in jobs.apply_export(store, new).collect()}
    assert changes["Brand New"] == (0, 1)
    after = {r.artist_name: r.play_count for r in store.read(jobs.TOP_ARTISTS).collect()}
    assert {a: n for a, (_, n) in changes.items() if n} == after
    assert sum(after.values()) == store.read(jobs.PLAYS).count()
