"""Every operator over an empty plays table: no error, and fixed-shape results keep their shape."""

import pytest

from playstats import schemas
from playstats.operators import approx, dashboard, overlap, quality, race, sessions, summaries
from playstats.operators import artists, panels
from playstats.operators.overlap import merged_history


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], schemas.PLAYS)


ROW_COUNTS = {
    "kpis": (dashboard.kpis, 1),
    "date_bounds": (dashboard.date_bounds, 1),
    "weekday_hour_matrix": (dashboard.weekday_hour_matrix, 7),
    "hourly_profile": (dashboard.hourly_profile, 24),
    "approx_kpis": (approx.approx_kpis, 1),
    "check_not_null": (quality.check_not_null, 8),
    "top_artists": (dashboard.top_artists, 0),
    "top_tracks": (dashboard.top_tracks, 0),
    "leading_artists": (dashboard.leading_artists, 0),
    "daily_activity": (dashboard.daily_activity, 0),
    "weekday_hour_counts": (dashboard.weekday_hour_counts, 0),
    "monthly_artist_counts": (dashboard.monthly_artist_counts, 0),
    "artist_trend": (dashboard.artist_trend, 0),
    "kpis_by_source": (dashboard.kpis_by_source, 0),
    "yearly_kpis": (dashboard.yearly_kpis, 0),
    "monthly_plays": (dashboard.monthly_plays, 0),
    "weekly_plays": (dashboard.weekly_plays, 0),
    "monthly_source_counts": (dashboard.monthly_source_counts, 0),
    "new_artists_per_month": (dashboard.new_artists_per_month, 0),
    "top_tracks_per_artist": (dashboard.top_tracks_per_artist, 0),
    "yearly_top_artists": (dashboard.yearly_top_artists, 0),
    "weekly_artist_rankings": (dashboard.weekly_artist_rankings, 0),
    "month_artist_grid": (race.month_artist_grid, 0),
    "cumulative_plays": (race.cumulative_plays, 0),
    "artist_race": (race.artist_race, 0),
    "race_peaks": (race.race_peaks, 0),
    "listening_sessions": (sessions.listening_sessions, 0),
    "artist_streaks": (sessions.artist_streaks, 0),
    "cross_source_duplicates": (overlap.cross_source_duplicates, 0),
    "approx_top_artists": (approx.approx_top_artists, 0),
    "artist_summary": (summaries.artist_summary, 0),
    "track_summary": (summaries.track_summary, 0),
    "album_summary": (summaries.album_summary, 0),
    "daily_calendar": (summaries.daily_calendar, 0),
    "check_unique": (quality.check_unique, 0),
}


@pytest.mark.parametrize("name", sorted(ROW_COUNTS))
def test_operator_over_no_plays(empty, name):
    operator, rows = ROW_COUNTS[name]
    result = operator(empty).collect()
    assert len(result) == rows


def test_empty_kpis_values(empty):
    row = dashboard.kpis(empty).first().asDict()
    assert row == {
        "total_plays": 0,
        "unique_artists": 0,
        "unique_tracks": 0,
        "active_days": 0,
        "avg_per_day": None,
        "avg_per_month": None,
    }


def test_empty_reconcile(empty):
    rows = quality.reconcile_marts(empty).collect()
    assert len(rows) == 5 and all(r["ok"] and r["expected"] == 0 for r in rows)


def test_histories_artists_and_panels_without_plays(spark):
    plays = spark.createDataFrame([], schemas.PLAYS)
    raw = spark.createDataFrame([], schemas.RAW_SCROBBLES)
    export = spark.createDataFrame([], schemas.RAW_SPOTIFY)
    assert merged_history(plays).columns == schemas.PLAYS.fieldNames()
    assert merged_history(plays).count() == 0
    assert artists.resolve_artists(raw, export).count() == 0
    assert artists.artist_transitions(raw).count() == 0
    assert panels.artist_retention(plays).count() == 0
    # Six headline numbers and the empty heatmap remain.
    found = panels.dashboard_panels(plays).groupBy("panel").count().collect()
    assert dict(map(tuple, found)) == {"kpis": 6, "weekday_hour_matrix": 168}
