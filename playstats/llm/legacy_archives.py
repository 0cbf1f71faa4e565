"""Converting legacy web archives (ARC) to WARC.

An ARC file starts with a version block, whose lines name the fields of every record header that
follows; a header ends with the length of its record. Each record gets what WARC asks for and ARC
lacks: an identifier, an ISO timestamp, a record type and a digest of its payload. A payload that
an earlier record holds already is not stored again: the record becomes a revisit of that one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm.staging import stored
from playstats.operators.joins import small_side

#: Smaller payloads are always stored.
LEAST_BYTES = 100
#: Records in one archive file.
FILE_RECORDS = 10_000

_CAPTURE = (
    "record_id string, uri string, ip string, captured_at string, content_type string, "
    "head binary, payload binary, digest string, bytes long"
)
_RECORD = (
    "record_id string, record_type string, uri string, captured_at string, refers_to_id string, "
    "payload_digest string, payload_bytes long, http_headers map<string, string>"
)


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every record after the version block.

    The fields come from the block itself, so both versions of the format are read. Field names
    are in lower case. An empty file has no records.
    """
    header = file.readline().decode()
    if not header:
        return
    if not header.startswith("filedesc:"):
        raise ValueError(f"an ARC file starts with a version block, not {header[:40]!r}")
    block = file.read(int(header.split()[-1])).decode()
    names = block.splitlines()[1].lower().split()
    while line := file.readline():
        if not line.strip():
            continue  # records are parted by empty lines
        values = line.decode().split()
        if len(values) != len(names):
            raise ValueError(f"expected the fields {names}, found {values}")
        fields = dict(zip(names, values, strict=True))
        length = int(fields["archive-length"])
        content = file.read(length)
        if len(content) < length:
            raise ValueError(f"record of {fields['url']} ends after {len(content)} bytes of {length}")
        yield fields, content


def _split(content: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with its empty line, and payload; a record of another protocol has no head."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, _, payload = content.partition(b"\r\n\r\n")
    return head + b"\r\n\r\n", payload


def _timestamp(date: str) -> str:
    """``yyyyMMddhhmmss``, or a prefix of it, in ISO form."""
    full = date + "00000101000000"[len(date) :]
    return "{}-{}-{}T{}:{}:{}Z".format(full[:4], *re.findall("..", full[4:14]))


def _captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            rows: list[tuple] = []
            for i, (fields, body) in enumerate(arc_records(_opened(content))):
                head, payload = _split(body)
                rows.append(
                    (
                        f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{i}')}",
                        fields["url"],
                        fields["ip-address"],
                        _timestamp(fields["archive-date"]),
                        fields["content-type"],
                        head,
                        payload,
                        hashlib.sha256(payload).hexdigest(),
                        len(payload),
                    )
                )
                if len(rows) == 1000:
                    yield _frame(rows, _CAPTURE)
                    rows = []
            yield _frame(rows, _CAPTURE)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    names = [field.split()[0] for field in re.sub("<.*>", "", schema).split(", ")]
    return pd.DataFrame(rows, columns=names)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ARC files in a folder, plain or compressed with gzip.

    A file is read by one task, so it should be of the usual size (up to a gigabyte or less).
    """
    return _files(spark, path).mapInPandas(_captures, _CAPTURE)


def http_header(name: str) -> Column:
    """A header of an archived HTTP response, or NULL."""
    found = F.regexp_extract(F.col("head").cast("string"), rf"(?im)^{re.escape(name)}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def write_warc(captures: DataFrame, path: str, *order: Column) -> None:
    """Write records as WARC files into a new folder.

    Of the records with one payload of at least ``LEAST_BYTES`` bytes, the first in the given
    ``order`` (default: by time) is the response; the others revisit it.
    """
    rank = [c.alias(f"o{i}") for i, c in enumerate(order or [F.col("captured_at")])]
    firsts = (
        captures.where(F.col("bytes") >= LEAST_BYTES)
        .groupBy("digest")
        .agg(F.min(F.struct(*rank, "record_id", "uri", "captured_at")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    # Few payloads repeat, as a rule; then no payload moves.
    known = captures.join(small_side(firsts), "digest", "left")
    revisit = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    http = F.length("head") > 0
    body = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: <"), "record_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "captured_at"),
        F.concat(F.lit("WARC-Target-URI: "), "uri"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.lit(f"WARC-Profile: {profile}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), "first.record_id", F.lit(">"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To-Target-URI: "), "first.uri")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To-Date: "), "first.captured_at")),
        F.when(http, "Content-Type: application/http; msgtype=response").otherwise(
            F.concat(F.lit("Content-Type: "), "content_type")
        ),
        F.concat(F.lit("Content-Length: "), F.length(body).cast("string")),
    ]
    header = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")).cast("binary")
    (
        known.select(F.concat(header, body).cast("string").alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", FILE_RECORDS)
        .text(path)
    )


def warc_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and block of every WARC record."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = _headers(iter(file.readline, b"\r\n"))
        yield fields, file.read(int(fields["content-length"]))


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    parted = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parted}


def _archived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, block in warc_records(_opened(content)):
                head, payload = _split(block)
                http = _headers(iter(head.split(b"\r\n")[1:-2]))
                revisit = fields["warc-type"] == "revisit"
                rows.append(
                    (
                        fields["warc-record-id"].strip("<>"),
                        fields["warc-type"],
                        fields.get("warc-target-uri"),
                        fields["warc-date"],
                        fields["warc-refers-to"].strip("<>") if revisit else None,
                        fields["warc-payload-digest"].removeprefix("sha256:"),
                        int(http["content-length"]) if revisit else len(payload),
                        http,
                    )
                )
            yield _frame(rows, _RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in a folder.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits, whose
    archived HTTP head states its length.
    """
    return _files(spark, path).mapInPandas(_archived, _RECORD)


def convert(spark: SparkSession, source: str, target: str, *order: Column) -> DataFrame:
    """Convert the ARC files in ``source`` to WARC files in ``target``, and read those back."""
    write_warc(stored(read_arc(spark, source)), target, *order)
    return read_warc(spark, target)


def convert_pages(spark: SparkSession, source: str, target: str, header: str = "X-Page-Id") -> DataFrame:
    """Convert archives whose HTTP ``header`` numbers the pages; one row per page.

    Of the pages with one payload, that with the smallest number is the response. For the others
    ``refers_to`` is its number. Pages without a number come last and have a NULL ``page_id``.
    """
    number = F.coalesce(http_header(header).cast("long"), F.lit(2**63 - 1))
    records = convert(spark, source, target, number)
    records = records.withColumn("page_id", F.col("http_headers")[header.lower()].cast("long"))
    targets = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to")
    )
    wanted = records.where("refers_to_id is not null").select("refers_to_id").distinct()
    return records.join(targets.join(wanted, "refers_to_id"), "refers_to_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
