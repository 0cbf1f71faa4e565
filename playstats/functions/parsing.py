"""Strict text-to-value parsing.

A bad epoch or play length must abort a load rather than become NULL, because a NULL epoch looks
exactly like a now-playing entry and would be dropped without a trace. ``checked_*`` functions raise
inside the task on a bad value; ``parse_*`` functions return NULL instead, for reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute with a 4-digit year and 1- or 2-digit other fields.
_WALL_MINUTE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$"
# Parse pattern that accepts both padded and unpadded fields.
WALL_MINUTE_PATTERN = "yyyy-M-d H:m"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer_ok(trimmed: Column, allow_plus: bool) -> Column:
    # Spark's checked cast accepts exactly an optional sign and decimal digits within 64 bits
    # (after trimming white space); only the plus sign needs an extra test.
    ok = trimmed.try_cast("long").isNotNull()
    return ok if allow_plus else ok & ~trimmed.startswith("+")


def is_integer_text(text: Column | str, allow_plus: bool = True) -> Column:
    """True when the trimmed text is a decimal integer that fits in 64 bits; NULL for NULL.

    ``allow_plus=False`` accepts a leading minus sign only.
    """
    t = F.trim(_col(text))
    return F.when(t.isNotNull(), _integer_ok(t, allow_plus))


def parse_long(text: Column | str, allow_plus: bool = True) -> Column:
    """The trimmed text as a 64-bit integer, or NULL when it is not one."""
    t = F.trim(_col(text))
    return F.when(_integer_ok(t, allow_plus), t.try_cast("long"))


def checked_long(text: Column | str, what: str, allow_plus: bool = True) -> Column:
    """The trimmed text as a 64-bit integer; NULL stays NULL; anything else fails the task."""
    raw = _col(text)
    t = F.trim(raw)
    return (
        F.when(t.isNull(), F.lit(None).cast("long"))
        .when(_integer_ok(t, allow_plus), t.try_cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), raw)).cast("long"))
    )


def is_wall_minute_text(text: Column | str) -> Column:
    """True when the text is year-month-day hour:minute naming an existing calendar minute.

    Wall times skipped by a daylight-saving change are valid: no zone is involved.
    """
    t = _col(text)
    return t.rlike(_WALL_MINUTE) & F.try_to_timestamp(t, F.lit(WALL_MINUTE_PATTERN)).isNotNull()


def parse_wall_minute(text: Column | str, checked: bool = True) -> Column:
    """Wall-clock text to ``timestamp_ntz``; NULL stays NULL.

    With ``checked`` an invalid time fails the task, otherwise it becomes NULL.
    """
    t = _col(text)
    parsed = F.to_timestamp_ntz(t, F.lit(WALL_MINUTE_PATTERN))
    bad = (
        F.raise_error(F.concat(F.lit("endTime is not a valid wall time: "), t)).cast(
            "timestamp_ntz"
        )
        if checked
        else F.lit(None).cast("timestamp_ntz")
    )
    return (
        F.when(t.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(is_wall_minute_text(t), parsed)
        .otherwise(bad)
    )
