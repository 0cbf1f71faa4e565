"""Landed files: page tracks land unmodified and read back; page responses and exports parse."""

import json

from playstats.operators import pages
from playstats.plans import jobs
from playstats.sources import (
    TableStore,
    materialize,
    read_api_pages,
    read_export_json,
    read_page_responses,
    read_scrobble_json,
)


def test_landed_page_tracks_round_trip(spark, data_dir, tmp_path):
    raw = read_api_pages(spark, f"{data_dir}/odd")
    folder, tracks = jobs.land_api_pages(raw, str(tmp_path / "landing"))
    landed = read_scrobble_json(spark, folder, multiline=False)
    assert landed.count() == tracks.count()
    originals = []
    for (text,) in raw.select("track").collect():
        value = json.loads(text)
        originals += value if isinstance(value, list) else [value]
    lines = [r[0] for r in spark.read.text(folder).collect()]
    def key(o):
        return json.dumps(o, sort_keys=True, ensure_ascii=False)

    assert sorted(map(key, originals)) == sorted(key(json.loads(line)) for line in lines)


def test_page_responses_and_export_files(spark, tmp_path):
    # Made-up API responses: a page with a list of two tracks and a page with a lone object.
    first = {
        "recenttracks": {
            "@attr": {"user": "u", "page": "1", "perPage": "2", "total": "3", "totalPages": "2"},
            "track": [
                {"name": "A", "artist": {"#text": "X", "mbid": ""}, "date": {"uts": "10"}},
                {"name": "B", "artist": {"#text": "Y", "mbid": ""}, "@attr": {"nowplaying": "true"}},
            ],
        }
    }
    second = {
        "recenttracks": {
            "@attr": {"user": "u", "page": "2", "perPage": "2", "total": "3", "totalPages": "2"},
            "track": {"name": "C", "artist": {"#text": "Z", "mbid": ""}, "date": {"uts": "5"}},
        }
    }
    folder = tmp_path / "pages"
    folder.mkdir()
    (folder / "p1.json").write_text(json.dumps(first, indent=1))
    (folder / "p2.json").write_text(json.dumps(second, indent=1))
    responses = read_page_responses(spark, str(folder))
    assert responses.select("fetch_id").distinct().count() == 1
    tracks = sorted(
        (r["track_name"], r["uts"], r["now_playing"])
        for r in pages.page_tracks(responses).collect()
    )
    assert tracks == [("A", "10", False), ("B", None, True), ("C", "5", False)]
    totals = {r["page"]: (r["elements"], r["dated"]) for r in pages.page_totals(responses).collect()}
    assert totals == {1: (2, 1), 2: (1, 1)}

    # A made-up export file.
    export = tmp_path / "StreamingHistory_music_0.json"
    export.write_text(
        json.dumps(
            [
                {"endTime": "2024-3-5 7:04", "artistName": "X", "trackName": "t", "msPlayed": 40000},
                {"endTime": "2024-03-05 07:09", "artistName": "Y", "trackName": "u", "msPlayed": "9"},
            ]
        )
    )
    rows = read_export_json(spark, str(export)).collect()
    assert [(r["file_name"], r["msPlayed"]) for r in rows] == [
        ("StreamingHistory_music_0.json", "40000"),
        ("StreamingHistory_music_0.json", "9"),
    ]


def test_materialize(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    df = spark.range(5).toDF("n")
    assert materialize(df, "numbers", store).count() == 5
    assert materialize(df, "numbers_view", store, kind="view").count() == 5
    assert spark.table("numbers_view").count() == 5


def test_landing_json_round_trip(spark, tmp_path):
    import edge_fixture as fx
    from playstats.operators.loading import load_counts
    from playstats.sources import write_landing_json

    records = fx.scrobble_records(spark)
    write_landing_json(records, str(tmp_path / "landed"))
    back = read_scrobble_json(spark, str(tmp_path / "landed"), multiline=False)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, records.collect()))
    counts = {r["batch_id"]: r["rows"] for r in load_counts(back, "batch_id").collect()}
    assert counts == {1: 6, 2: 10}
    assert load_counts(back).first()["rows"] == 16
