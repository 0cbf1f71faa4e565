"""Calendar parts of days and wall times: weekday, ISO week, week and month starts, hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (the order of ISO 8601 and of the heatmap rows).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name of a date ('Monday' to 'Sunday')."""
    return F.date_format(_col(day), "EEEE")


def weekday_index(day: Column | str) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(day))


def week_start(day: Column | str) -> Column:
    """The Monday of the ISO week of a date."""
    return F.trunc(_col(day), "week")


def iso_week(day: Column | str) -> Column:
    """ISO 8601 week number (1 to 53), without its year."""
    return F.weekofyear(_col(day)).cast("long")


def iso_year(day: Column | str) -> Column:
    """ISO 8601 week-numbering year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(week_start(day), 3)).cast("long")


def month_start(day_or_time: Column | str) -> Column:
    """First day of the month of a date or wall time, as a date."""
    return F.trunc(_col(day_or_time).cast("date"), "month")


def hour_of_day(wall: Column | str) -> Column:
    """Hour (0 to 23) of a wall-clock ``timestamp_ntz``."""
    return F.hour(_col(wall)).cast("long")
