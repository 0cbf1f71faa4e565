"""Scalar helpers against plain Python definitions, on generated batches of values."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playstats.functions import (
    epoch_to_wall,
    is_integer_text,
    is_wall_minute_text,
    parse_long,
    rounded_ratio,
    wall_to_epoch,
)

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
FEW = settings(max_examples=8, deadline=None)


@FEW
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**6)), min_size=1, max_size=300))
def test_rounded_ratio_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    want = [
        None if d == 0 else float((Decimal(n) / Decimal(d)).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for n, d in pairs
    ]
    assert got == want


def _python_integer(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if LONG_MIN <= v <= LONG_MAX else None


_EDGES = [str(LONG_MAX), str(LONG_MAX + 1), str(LONG_MIN), str(LONG_MIN - 1), "", " ", "+", "-"]


@FEW
@given(
    st.lists(
        st.one_of(st.text(alphabet=" +-0123456789.ae", max_size=22), st.sampled_from(_EDGES)),
        min_size=1,
        max_size=300,
    )
)
def test_integer_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        parse_long("s").alias("v"), is_integer_text("s", allow_plus=False).alias("minus_only")
    ).collect()
    for text, row in zip(texts, rows):
        want = _python_integer(text)
        assert row["v"] == want, text
        assert row["minus_only"] == (want is not None and not text.strip(" ").startswith("+"))


def _python_wall_minute(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return False
    try:
        dt.datetime(*map(int, m.groups()))
        return True
    except ValueError:
        return False


@FEW
@given(
    st.lists(
        st.tuples(
            st.integers(1999, 2031),
            st.integers(0, 13),
            st.integers(0, 32),
            st.integers(0, 25),
            st.integers(0, 61),
            st.booleans(),
        ),
        min_size=1,
        max_size=300,
    )
)
def test_wall_minute_validation(spark, parts):
    def text(y, mo, d, h, mi, pad):
        return f"{y}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}" if pad else f"{y}-{mo}-{d} {h}:{mi}"

    texts = [text(*p) for p in parts]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(is_wall_minute_text("s")).collect()]
    assert got == [_python_wall_minute(t) for t in texts]


@FEW
@given(
    st.lists(st.integers(1672531200, 1767225600), min_size=1, max_size=300),
    st.sampled_from(["Europe/Berlin", "America/New_York", "Asia/Kolkata"]),
    st.sampled_from(["UTC", "Europe/Berlin", "America/Los_Angeles"]),
)
def test_epoch_to_wall_matches_zoneinfo(spark, epochs, tz, session_tz):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        df = spark.createDataFrame([(e,) for e in epochs], "e long")
        rows = df.select(
            epoch_to_wall("e", tz).alias("wall"),
            wall_to_epoch(epoch_to_wall("e", "UTC")).alias("back"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for e, row in zip(epochs, rows):
        want = dt.datetime.fromtimestamp(e, ZoneInfo(tz)).replace(tzinfo=None)
        assert row["wall"] == want
        assert row["back"] == e
