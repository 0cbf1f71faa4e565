"""Sessions and streaks against straightforward sequential computations."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playstats.operators import sessions
from playstats.plans import queries


def brute_sessions(rows, gap=1800):
    """Sessions by walking the plays in time order."""
    out, current = [], None
    for ts, artist in sorted(rows, key=lambda r: r[0]):
        if current is None or ts - current["end"] > gap:
            current = {"start": ts, "end": ts, "plays": 0, "artists": set()}
            out.append(current)
        current["end"] = ts
        current["plays"] += 1
        if artist is not None:
            current["artists"].add(artist)
    return sorted((s["start"], s["end"], s["plays"], len(s["artists"])) for s in out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessions_match_sequential_walk(spark, data_dir, folder):
    plays = queries.plays_from_landing(spark, f"{data_dir}/{folder}")
    rows = [
        (r["played_at_ts"], r["artist_name"])
        for r in plays.where("played_at_ts IS NOT NULL").collect()
    ]
    got = sorted(
        (r["session_start"], r["session_end"], r["plays"], r["artists"])
        for r in sessions.listening_sessions(plays).collect()
    )
    assert got == brute_sessions(rows)


def test_sessions_across_midnight(spark):
    # Made-up plays: one session runs from 23:50 UTC over midnight, then a long pause.
    base = 1704067200  # 2024-01-01 00:00 UTC
    times = [base - 600, base - 60, base + 900, base + 2700, base + 9000, base + 9000]
    plays = spark.createDataFrame(
        [(t, "A") for t in times], "played_at_ts long, artist_name string"
    )
    got = sorted(tuple(r)[:3] for r in sessions.listening_sessions(plays).collect())
    assert got == [(base - 600, base + 2700, 4), (base + 9000, base + 9000, 2)]


def test_streaks(spark):
    d = dt.date
    # Made-up active days: two runs of three days for A (the earlier one wins), one day for B.
    rows = [
        ("A", d(2024, 1, 1)), ("A", d(2024, 1, 2)), ("A", d(2024, 1, 2)), ("A", d(2024, 1, 3)),
        ("A", d(2024, 2, 10)), ("A", d(2024, 2, 11)), ("A", d(2024, 2, 12)),
        ("B", d(2024, 1, 5)), (None, d(2024, 1, 6)), ("B", None),
    ]
    plays = spark.createDataFrame(rows, "artist_name string, played_date date")
    got = {r["artist_name"]: tuple(r)[1:] for r in sessions.artist_streaks(plays).collect()}
    assert got == {
        "A": (6, 3, d(2024, 1, 1), d(2024, 1, 3)),
        "B": (1, 1, d(2024, 1, 5), d(2024, 1, 5)),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cross_source_duplicates_match_all_pairs(spark, data_dir, folder):
    from playstats.operators import overlap

    plays = queries.plays_from_landing(spark, f"{data_dir}/{folder}")
    rows = plays.where("artist_name IS NOT NULL AND track_name IS NOT NULL").collect()
    api = [r for r in rows if r["source"] == "lastfm"]
    export = [r for r in rows if r["source"] == "spotify" and r["played_at_ts"] is not None]
    from collections import Counter

    by_title = {}
    for a in api:
        by_title.setdefault((a["artist_name"], a["track_name"]), []).append(a["played_at_ts"])
    pairs = Counter(
        (e["artist_name"], e["track_name"], t, e["played_at_ts"], e["ms_played"])
        for e in export
        for t in by_title.get((e["artist_name"], e["track_name"]), [])
        if e["played_at_ts"] - e["ms_played"] / 1000 - 60 <= t <= e["played_at_ts"] + 60
    )
    got = Counter()
    for r in overlap.cross_source_duplicates(plays).collect():
        key = (
            r["artist_name"], r["track_name"], r["api_played_at_ts"], r["export_played_at_ts"],
            r["ms_played"],
        )
        got[key] += r["api_copies"] * r["export_copies"]
    assert got == pairs


def test_cross_source_window_edges(spark):
    # Made-up plays: an export play of 200 s ending at t=10000, and API plays around its span.
    rows = [("A", "x", t, None, "lastfm") for t in [9739, 9740, 9800, 10060, 10061]]
    rows += [("A", "x", 10000, 200000, "spotify"), ("A", "y", 10000, 200000, "spotify")]
    plays = spark.createDataFrame(
        rows, "artist_name string, track_name string, played_at_ts long, ms_played long, source string"
    )
    from playstats.operators import overlap

    got = sorted(
        (r["api_played_at_ts"], r["api_copies"], r["export_copies"])
        for r in overlap.cross_source_duplicates(plays).collect()
    )
    assert got == [(9740, 1, 1), (9800, 1, 1), (10060, 1, 1)]


def test_cross_source_copies_are_counted_not_multiplied(spark):
    # Made-up copies: the same listen landed 50 times by the API and 40 times in the export.
    rows = [("A", "x", 9800, None, "lastfm")] * 50 + [("A", "x", 10000, 200000, "spotify")] * 40
    plays = spark.createDataFrame(
        rows, "artist_name string, track_name string, played_at_ts long, ms_played long, source string"
    )
    from playstats.operators import overlap

    got = [tuple(r) for r in overlap.cross_source_duplicates(plays).collect()]
    assert got == [("A", "x", 9800, 10000, 200000, 200, 50, 40)]


@pytest.mark.parametrize("buckets", [1, 3, 17])
def test_sessions_with_a_hot_hour(spark, buckets):
    # Made-up plays: a third of them packed into one hour (many sharing a second), the rest
    # spread thinly, so bucket edges fall inside the crowded hour.
    base = 1704067200
    hot = [base + (i % 90) * 40 for i in range(600)]
    thin = [base - 86400 * 3 + i * 1500 for i in range(400)] + [base + 7200 + i * 2000 for i in range(800)]
    rows = [(t, f"a{t % 7}") for t in hot + thin]
    plays = spark.createDataFrame(rows, "played_at_ts long, artist_name string")
    got = sorted(
        (r["session_start"], r["session_end"], r["plays"], r["artists"])
        for r in sessions.listening_sessions(plays, buckets=buckets).collect()
    )
    assert got == brute_sessions(rows)


def test_sessions_of_nothing(spark):
    plays = spark.createDataFrame([], "played_at_ts long, artist_name string")
    assert sessions.listening_sessions(plays).count() == 0


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.integers(0, 40_000), min_size=1, max_size=120),
    st.integers(1, 9),
    st.integers(60, 3000),
)
def test_sessions_property(spark, offsets, buckets, gap):
    # Generated play times with clusters, ties and long pauses; artists cycle over three names.
    rows = [(1704067200 + o, f"a{i % 3}") for i, o in enumerate(offsets)]
    plays = spark.createDataFrame(rows, "played_at_ts long, artist_name string")
    got = sorted(
        (r["session_start"], r["session_end"], r["plays"], r["artists"])
        for r in sessions.listening_sessions(plays, gap=gap, buckets=buckets).collect()
    )
    assert got == brute_sessions(rows, gap)
