"""Hand-computed answers on the edge history of ``edge_fixture``."""

import datetime as dt

import pytest

import edge_fixture as fx
from playstats.operators import dashboard, loading, race, staging, summaries


@pytest.fixture(scope="module")
def plays(spark):
    raw_scrobbles = loading.loaded_records(fx.scrobble_records(spark))
    raw_spotify = staging.raw_spotify_from_records(fx.export_records(spark))
    return staging.unify_plays(raw_scrobbles, raw_spotify).cache()


def test_loaded_rows(spark):
    assert loading.loaded_records(fx.scrobble_records(spark, (1,))).count() == 5
    assert loading.loaded_records(fx.scrobble_records(spark)).count() == 7


def test_load_report(spark):
    report = {r["batch_id"]: r for r in loading.load_report(fx.scrobble_records(spark)).collect()}
    assert (report[1]["records"], report[1]["undated"], report[1]["appended"]) == (6, 1, 5)
    assert report[1]["mark_before"] is None and report[1]["mark_after"] == 1729992600
    b2 = report[2]
    assert (b2["records"], b2["undated"], b2["not_newer"], b2["appended"]) == (10, 1, 7, 2)
    assert (b2["mark_before"], b2["mark_after"]) == (1729992600, 1735513200)


def test_export_rows(spark):
    raw = staging.raw_spotify_from_records(fx.export_records(spark)).collect()
    assert sorted((r["artist_name"], r["ms_played"]) for r in raw) == [
        ("Alpha", 180000),
        ("Beta", 30001),
        ("unknown artist", 45500),
    ]
    beta = next(r for r in raw if r["artist_name"] == "Beta")
    assert beta["played_at"] == dt.datetime(2024, 3, 31, 2, 30)
    assert beta["seconds_played"] == 30.001


def test_stage_times(spark, plays, session_zone):
    for zone in ["UTC", "Europe/Berlin", "America/New_York"]:
        session_zone(zone)
        rows = {
            (r["track_name"], r["artist_name"], r["played_at_ts"]): (r["played_at"], r["source"])
            for r in staging.unify_plays(
                loading.loaded_records(fx.scrobble_records(spark)),
                staging.raw_spotify_from_records(fx.export_records(spark)),
            ).collect()
        }
        assert rows[("Intro", "Alpha", 1704065400)][0] == dt.datetime(2024, 1, 1, 0, 30)
        assert rows[("Song", "Alpha", 1711846800)][0] == dt.datetime(2024, 3, 31, 3, 0)
        assert rows[("Song", "Alpha", 1729989000)][0] == dt.datetime(2024, 10, 27, 2, 30)
        assert rows[("Song", "Alpha", 1729992600)][0] == dt.datetime(2024, 10, 27, 2, 30)
        assert rows[("Intro", "Beta", 1711852200)] == (dt.datetime(2024, 3, 31, 2, 30), "spotify")


def test_kpis(plays):
    k = dashboard.kpis(plays).first().asDict()
    assert k == {
        "total_plays": 10,
        "unique_artists": 4,
        "unique_tracks": 3,
        "active_days": 4,
        "avg_per_day": 2.5,
        "avg_per_month": 2.5,
    }


def test_empty_range_kpis(plays):
    k = dashboard.kpis(plays, start="2030-01-01", end="2030-12-31").collect()
    assert len(k) == 1
    assert k[0]["total_plays"] == 0 and k[0]["avg_per_day"] is None


def test_top_artists(plays):
    rows = [tuple(r) for r in dashboard.top_artists(plays).collect()]
    assert rows == [("Alpha", 5), ("Beta", 2), ("Gamma", 2), ("unknown artist", 1)]


def test_top_tracks_share(plays):
    rows = [tuple(r) for r in dashboard.top_tracks(plays).collect()]
    assert rows == [
        (1, "Song", "Alpha", 3, 30.0),
        (2, "Intro", "Alpha", 2, 20.0),
        (3, "Intro", "Beta", 2, 20.0),
        (4, "Intro", "Gamma", 2, 20.0),
        (5, "Écho", "unknown artist", 1, 10.0),
    ]


def test_daily_calendar(plays):
    rows = {r["played_date"]: r for r in summaries.daily_calendar(plays).collect()}
    expect = {
        dt.date(2024, 12, 30): (2, "Monday", 1, dt.date(2024, 12, 30)),
        dt.date(2024, 10, 27): (2, "Sunday", 43, dt.date(2024, 10, 21)),
        dt.date(2024, 3, 31): (4, "Sunday", 13, dt.date(2024, 3, 25)),
        dt.date(2024, 1, 1): (2, "Monday", 1, dt.date(2024, 1, 1)),
    }
    got = {
        d: (r["play_count"], r["day_of_week"], r["week_number"], r["week_start"])
        for d, r in rows.items()
    }
    assert got == expect


def test_heatmap(plays):
    rows = {r["day_of_week"]: r.asDict() for r in dashboard.weekday_hour_matrix(plays).collect()}
    assert list(rows) == [
        "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"
    ]
    nonzero = {
        (d, c): v for d, r in rows.items() for c, v in r.items() if c != "day_of_week" and v
    }
    assert nonzero == {
        ("Monday", "h00"): 4,
        ("Sunday", "h01"): 1,
        ("Sunday", "h02"): 3,
        ("Sunday", "h03"): 1,
        ("Sunday", "h23"): 1,
    }


def test_empty_heatmap_has_seven_zero_rows(plays):
    rows = dashboard.weekday_hour_matrix(plays, start="2030-01-01", end="2030-01-02").collect()
    assert len(rows) == 7
    assert all(v == 0 for r in rows for k, v in r.asDict().items() if k != "day_of_week")


def test_hourly_profile_has_24_hours(plays):
    rows = dashboard.hourly_profile(plays).collect()
    assert [r["hour_of_day"] for r in rows] == list(range(24))
    assert sum(r["play_count"] for r in rows) == 10


def test_artist_trend(plays):
    rows = sorted(
        (r["artist_name"], r["month"], r["play_count"])
        for r in dashboard.artist_trend(plays, n=3).collect()
    )
    assert rows == [
        ("Alpha", dt.date(2024, 1, 1), 2),
        ("Alpha", dt.date(2024, 3, 1), 1),
        ("Alpha", dt.date(2024, 10, 1), 2),
        ("Beta", dt.date(2024, 3, 1), 2),
        ("Gamma", dt.date(2024, 12, 1), 2),
    ]


def test_artist_race(plays):
    got = {}
    for r in race.artist_race(plays, n=3).collect():
        got.setdefault(r["artist_name"], []).append((r["month"], r["cumulative_plays"]))
    assert {a: [c for _, c in sorted(v)] for a, v in got.items()} == {
        "Alpha": [2, 3, 5, 5],
        "Beta": [0, 2, 2, 2],
        "Gamma": [0, 0, 0, 2],
    }


def test_race_frames_order(plays):
    frames = race.race_frames(race.artist_race(plays, n=3)).where("frame = '2024-03'").collect()
    assert [(r["bar"], r["artist_name"]) for r in sorted(frames, key=lambda r: r["bar"])] == [
        (1, "Gamma"),
        (2, "Beta"),
        (3, "Alpha"),
    ]


def test_grid_with_null_artist(spark, plays):
    with_null = plays.unionByName(
        plays.limit(1).selectExpr(
            "track_name", "CAST(NULL AS STRING) AS artist_name", "album_name", "played_at_ts",
            "played_at", "played_date", "ms_played", "source",
        )
    )
    grid = race.month_artist_grid(with_null).collect()
    months = {r["month"] for r in grid}
    artists = {r["artist_name"] for r in grid}
    assert len(grid) == len(months) * len(artists)
    assert all(r["play_count"] == 0 for r in grid if r["artist_name"] is None)
    peaks = {r["artist_name"]: r for r in race.race_peaks(with_null).collect()}
    assert peaks[None]["peak_plays"] == 0 and peaks["Alpha"]["overall_peak"] == 5


def test_display_orders(plays):
    days = [r["played_date"] for r in dashboard.daily_activity(plays).collect()]
    assert days == sorted(days)
    hours = [r["hour_of_day"] for r in dashboard.weekday_hour_counts(plays).collect()]
    assert hours == sorted(hours)
    trend = [r["month"] for r in dashboard.artist_trend(plays, n=3).collect()]
    assert trend == sorted(trend)
    race_rows = [(r["month"], -r["cumulative_plays"]) for r in race.artist_race(plays, 3).collect()]
    assert race_rows == sorted(race_rows)
