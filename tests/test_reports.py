"""Bad-record reports and incremental page landing on small made-up inputs."""

import json

import edge_fixture as fx
from playstats import schemas
from playstats.operators import export, loading, pages
from playstats.plans import jobs


def test_export_bad_records(spark):
    # Made-up export entries, several of them deliberately malformed.
    rows = [
        ("f.json", "2024-01-01 10:00", "A", "t", "40000"),
        ("f.json", "2024-1-1 9:5", "A", "t", " 40000 "),
        ("f.json", "2024-02-30 10:00", "A", "t", "40000"),
        ("f.json", "2024-13-01 00:00", "A", "t", "12.5"),
        ("f.json", "24-01-01 10:00", "A", "t", "-7"),
        ("f.json", "2024-01-01 24:00", "A", "t", ""),
        ("f.json", None, "A", "t", None),
        ("f.json", "2024-03-31 02:30", "A", "t", "99999999999999999999"),
    ]
    df = spark.createDataFrame(rows, schemas.EXPORT_RECORD)
    got = sorted((r["endTime"], r["msPlayed"], r["problem"]) for r in export.export_bad_records(df).collect())
    assert got == sorted(
        [
            ("2024-02-30 10:00", "40000", "endTime"),
            ("2024-13-01 00:00", "12.5", "endTime"),
            ("2024-13-01 00:00", "12.5", "msPlayed"),
            ("24-01-01 10:00", "-7", "endTime"),
            ("2024-01-01 24:00", "", "endTime"),
            ("2024-01-01 24:00", "", "msPlayed"),
            ("2024-03-31 02:30", "99999999999999999999", "msPlayed"),
        ]
    )


def test_scrobble_bad_records(spark):
    # Made-up records with malformed epochs.
    def rec(uts):
        return (1, fx.BATCH_1, "x", ("", "A"), ("", "B"), None if uts is None else (uts, "s"), "u")

    df = spark.createDataFrame(
        [rec(u) for u in ["100", " 100 ", "+100", "-5", "1e3", "", None, "9223372036854775808"]],
        schemas.LANDED_TRACK,
    )
    got = sorted(r["uts"] for r in loading.bad_uts_records(df).collect())
    assert got == sorted(["+100", "1e3", "", "9223372036854775808"])


def test_land_only_newer_page_tracks(spark, tmp_path):
    # Made-up page responses around the edge history's mark (1735513200).
    tracks = [
        {"name": "old", "artist": {"#text": "A", "mbid": ""}, "date": {"uts": "1735513200"}},
        {"name": "new", "artist": {"#text": "B", "mbid": ""}, "date": {"uts": "1735513201"}},
        {"name": "now", "artist": {"#text": "C", "mbid": ""}, "@attr": {"nowplaying": "true"}},
    ]
    page = (7, 70, fx.BATCH_2, json.dumps(tracks, ensure_ascii=False))
    lone = (8, 70, fx.BATCH_2, json.dumps({"name": "solo", "date": {"uts": "1735600000"}}))
    schema = "page_id long, fetch_id long, fetched_at timestamp, track string"
    raw = spark.createDataFrame([page, lone], schema)
    raw_scrobbles = loading.loaded_records(fx.scrobble_records(spark))
    folder, newer = jobs.land_new_page_tracks(raw, raw_scrobbles, str(tmp_path / "landing"))
    assert sorted(r["track_name"] for r in newer.collect()) == ["new", "solo"]
    landed = sorted(json.loads(r[0])["name"] for r in spark.read.text(folder).collect())
    assert landed == ["new", "solo"]
    every = sorted(r["track_name"] for r in pages.page_tracks(raw).collect())
    assert every == ["new", "now", "old", "solo"]
