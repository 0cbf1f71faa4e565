"""Both versions of ARC survive the way through WARC; equal payloads are stored once."""

import gzip
import hashlib
import io

import pytest

from playstats.llm.legacy_archives import arc_records, convert, http_header

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version, records):
    block = f"{version} 0 test\n{V1 if version == 1 else V2}\n".encode()
    more = b"" if version == 1 else b" 200 - - 0 x.arc"
    out = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain" + more + b" %d\n" % len(block) + block + b"\n"
    for uri, date, content in records:
        out += f"{uri} 192.0.2.1 {date} text/html".encode() + more + b" %d\n" % len(content) + content + b"\n"
    return out


def page(body, number):
    return b"HTTP/1.1 200 OK\r\nX-Number: %d\r\nContent-Length: %d\r\n\r\n%s" % (number, len(body), body)


def test_round_trip(spark, tmp_path):
    long, tricky = b"same " * 40, "WARC/1.1\r\n\r\n é\n\n".encode() * 10
    (tmp_path / "arc").mkdir()
    first = [("http://a/", "20010203", page(long, 3)), ("http://b/", "20020101000000", page(b"", 4))]
    second = [
        ("http://c/", "20000101000000", page(long, 2)),
        ("dns:c", "20000101000000", b"plain"),
        ("http://d/", "20030101000000", page(tricky, 5)),
        ("http://e/", "20030101000000", page(b"", 6)),
        ("http://f/", "20030101000000", page(long, 1)),
    ]
    (tmp_path / "arc" / "1.arc").write_bytes(arc(1, first))
    (tmp_path / "arc" / "2.arc.gz").write_bytes(gzip.compress(arc(2, second)))
    rows = convert(
        spark, str(tmp_path / "arc"), str(tmp_path / "warc"), http_header("X-Number").cast("int")
    ).collect()
    by_uri = {r["uri"]: r for r in rows}
    assert len(rows) == len(by_uri) == 7
    assert {u: r["record_type"] for u, r in by_uri.items()} == {
        "http://a/": "revisit", "http://b/": "response", "http://c/": "revisit", "dns:c": "resource",
        "http://d/": "response", "http://e/": "response", "http://f/": "response",
    }
    assert by_uri["http://a/"]["refers_to_id"] == by_uri["http://f/"]["record_id"]
    assert by_uri["http://a/"]["captured_at"] == "2001-02-03T00:00:00Z"
    for uri, body in (("http://a/", long), ("http://d/", tricky), ("http://b/", b""), ("dns:c", b"plain")):
        assert by_uri[uri]["payload_digest"] == hashlib.sha256(body).hexdigest()
        assert by_uri[uri]["payload_bytes"] == len(body)


def test_cut_and_foreign_files_fail():
    whole = arc(1, [("http://a/", "2001", page(b"x" * 50, 1))])
    with pytest.raises(ValueError, match="ends after"):
        list(arc_records(io.BytesIO(whole[:-20])))
    with pytest.raises(ValueError, match="version block"):
        list(arc_records(io.BytesIO(b"<html>\n")))


def test_empty_archives_have_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "none.arc").write_bytes(b"")
    (tmp_path / "arc" / "none.arc.gz").write_bytes(gzip.compress(b""))
    assert list(arc_records(io.BytesIO(b""))) == []
    assert convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).count() == 0
