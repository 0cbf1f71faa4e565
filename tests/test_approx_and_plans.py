"""Sketch answers stay within their bounds; plans avoid Python UDFs and Cartesian products."""

import pytest

from playstats.operators import approx, dashboard
from playstats.plans import queries


@pytest.fixture(scope="module")
def plays(spark, data_dir):
    return queries.plays_from_landing(spark, f"{data_dir}/sf0.01").cache()


def test_approx_kpis_within_five_percent(plays):
    exact = dashboard.kpis(plays).first()
    est = approx.approx_kpis(plays).first()
    assert est["total_plays"] == exact["total_plays"]
    for c in ["unique_artists", "unique_tracks", "active_days"]:
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c]


def test_heavy_hitters(plays):
    n = plays.where("played_date IS NOT NULL").count()
    exact = {
        r["artist_name"]: r["play_count"]
        for r in dashboard.artist_counts(dashboard.in_date_range(plays)).collect()
    }
    got = {r["artist_name"]: r["play_count"] for r in approx.approx_top_artists(plays).collect()}
    for artist, count in exact.items():
        if count >= 0.01 * n:
            assert artist in got
        if count < 0.009 * n:
            assert artist not in got
    for artist, est in got.items():
        assert abs(est - exact[artist]) <= 0.001 * n


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    raw = queries.raw_spotify_from_landing(spark, f"{data_dir}/sf0.01")
    row = approx.approx_play_length_quantiles(raw).first()
    values = sorted(r[0] for r in raw.where("ms_played IS NOT NULL").select("ms_played").collect())
    n = len(values)
    assert row["plays"] == n
    for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        lo = values[max(0, int(q * n - 0.01 * n) - 1)]
        hi = values[min(n - 1, int(q * n + 0.01 * n))]
        assert lo <= row[col] <= hi


PLAN_QUERIES = [
    "top_artists", "top_tracks", "kpis", "weekday_hour_matrix", "hourly_profile", "artist_trend",
    "month_artist_grid", "cumulative_plays", "artist_race", "race_frames", "race_peaks",
    "new_artists_per_month", "top_tracks_per_artist", "yearly_top_artists", "album_summary",
    "page_totals", "fetch_completeness", "scrobble_load_report", "check_not_null",
]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_has_no_udf_or_cartesian_product(spark, data_dir, name):
    df = getattr(queries, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, f"{name} plans {bad}"


def test_scan_prunes_columns(spark, data_dir):
    """Ranking artists reads only the run time, the artist name and the epoch of each record."""
    df = queries.top_artists(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    scrobble_scans = [line for line in schemas if "landed_at" in line]
    assert scrobble_scans
    for line in scrobble_scans:
        assert "url" not in line and "album" not in line and "mbid" not in line


def test_running_totals_never_decrease_and_end_at_totals(plays):
    from playstats.operators import race

    rows = race.cumulative_plays(plays, "2024-02-10", "2024-09-20").collect()
    series = {}
    for r in rows:
        series.setdefault(r["artist_name"], []).append((r["month"], r["cumulative_plays"]))
    totals = {
        r["artist_name"]: r["play_count"]
        for r in dashboard.artist_counts(
            dashboard.in_date_range(plays, "2024-02-10", "2024-09-20")
        ).collect()
    }
    months = {m for values in series.values() for m, _ in values}
    assert len(months) == 8
    for artist, values in series.items():
        counts = [c for _, c in sorted(values)]
        assert len(counts) == len(months)
        assert counts == sorted(counts)
        assert counts[-1] == (0 if artist is None else totals[artist])


def test_load_marks_join_broadcasts_the_run_table(spark, data_dir):
    from playstats.operators import loading
    from playstats.sources import read_scrobble_records

    df = loading.loaded_records(read_scrobble_records(spark, f"{data_dir}/sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_is_ordered_take_over_partial_aggregate(spark, data_dir):
    df = queries.top_artists(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
