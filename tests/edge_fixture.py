"""A small hand-written history covering the awkward cases (values made up for the tests).

API records, batch 1 is rows 1 to 6 and batch 2 refetches all ten:

1. Intro / Alpha at 2024-01-01 00:30 Berlin (still 2023 in UTC)
2. Intro / Beta just before the spring clock change, 3. Song / Alpha one minute later (03:00)
4. and 5. Song / Alpha at 02:30 on the autumn change day, summer then winter time (5 sets the mark)
6. a now-playing entry without a date
7. equal to the mark and 8. below it: rejected in batch 2
9. and 10. the same Gamma play twice, on the Monday of ISO week 1 of 2025

Export entries: a play in the hour skipped in Berlin, one exactly on the 30-second threshold,
the unknown artist, a NULL artist, a copy of API row 1, and a lower-case 'unknown artist'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from playstats import schemas

API = [
    ("Intro", "Alpha", "1704065400"),
    ("Intro", "Beta", "1711846740"),
    ("Song", "Alpha", "1711846800"),
    ("Song", "Alpha", "1729989000"),
    ("Song", "Alpha", "1729992600"),
    ("Live", "Alpha", None),
    ("Late", "Beta", "1729992600"),
    ("Old", "Beta", "1711850000"),
    ("Intro", "Gamma", "1735513200"),
    ("Intro", "Gamma", "1735513200"),
]

EXPORT = [
    ("f0.json", "2024-03-31 02:30", "Beta", "Intro", "30001"),
    ("f0.json", "2024-03-31 02:35", "Beta", "Intro", "30000"),
    ("f0.json", "2024-03-31 10:00", "Unknown Artist", "Song", "200000"),
    ("f1.json", "2024-03-31 11:00", None, "Song", "200000"),
    ("f1.json", "2024-1-1 0:30", "Alpha", "Intro", "180000"),
    ("f1.json", "2024-03-31 23:59", "unknown artist", "Écho", "45500"),
]

BATCH_1 = dt.datetime(2024, 10, 28, 8, 4, tzinfo=dt.timezone.utc)
BATCH_2 = dt.datetime(2025, 1, 2, 8, 4, tzinfo=dt.timezone.utc)


def _record(batch_id, landed_at, title, artist, uts):
    date = None if uts is None else (uts, "shown")
    return (batch_id, landed_at, title, ("", artist), ("", "Album"), date, "https://example.net/x")


def scrobble_records(spark: SparkSession, batches=(1, 2)):
    rows = []
    if 1 in batches:
        rows += [_record(1, BATCH_1, *r) for r in API[:6]]
    if 2 in batches:
        rows += [_record(2, BATCH_2, *r) for r in API]
    return spark.createDataFrame(rows, schemas.LANDED_TRACK)


def export_records(spark: SparkSession, rows=EXPORT):
    return spark.createDataFrame(list(rows), schemas.EXPORT_RECORD)
