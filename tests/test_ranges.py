"""Date-range queries over a narrow range against the same SQL restricted to that range.

A narrow range leaves heatmap cells, grid cells and months empty, so zero-filling is exercised.
"""

import pytest

from frames import assert_same_rows
from playstats.operators import dashboard, race
from playstats.plans import queries, reference_sql

START, END = "2024-03-30", "2024-04-02"

RANGED = {
    "kpis": lambda p: dashboard.kpis(p, START, END),
    "top_artists": lambda p: dashboard.top_artists(p, 20, START, END),
    "top_tracks": lambda p: dashboard.top_tracks(p, 50, START, END),
    "daily_activity": lambda p: dashboard.daily_activity(p, START, END),
    "weekday_hour_counts": lambda p: dashboard.weekday_hour_counts(p, START, END),
    "weekday_hour_matrix": lambda p: dashboard.weekday_hour_matrix(p, START, END),
    "hourly_profile": lambda p: dashboard.hourly_profile(p, START, END),
    "monthly_artist_counts": lambda p: dashboard.monthly_artist_counts(p, START, END),
    "artist_trend": lambda p: dashboard.artist_trend(p, 5, START, END),
    "month_artist_grid": lambda p: race.month_artist_grid(p, START, END),
    "cumulative_plays": lambda p: race.cumulative_plays(p, START, END),
    "artist_race": lambda p: race.artist_race(p, 5, START, END),
}


def ranged_sql(name: str) -> str:
    whole = "in_range AS (SELECT * FROM plays WHERE played_date IS NOT NULL)"
    narrow = (
        "in_range AS (SELECT * FROM plays WHERE played_date "
        f"BETWEEN DATE '{START}' AND DATE '{END}')"
    )
    sql = reference_sql.statement(name)
    assert whole in sql
    return sql.replace(whole, narrow)


@pytest.mark.parametrize("name", sorted(RANGED))
def test_narrow_range_matches_sql(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    plays = queries.plays_from_landing(spark, root)
    assert_same_rows(RANGED[name](plays), ranged_sql(name), root)


def test_narrow_heatmap_has_zeros(spark, data_dir):
    plays = queries.plays_from_landing(spark, f"{data_dir}/sf0.01")
    rows = dashboard.weekday_hour_matrix(plays, START, END).collect()
    cells = [v for r in rows for k, v in r.asDict().items() if k != "day_of_week"]
    assert len(rows) == 7 and cells.count(0) > 24
