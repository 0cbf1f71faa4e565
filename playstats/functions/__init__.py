"""Column expressions shared by the operators: strict parsing, the two clocks and calendar parts.

Every function returns a Spark ``Column`` built from built-in functions, so expressions stay inside
whole-stage code generation and never depend on the session time zone.
"""

from playstats.functions.calendar import (
    hour_of_day,
    iso_week,
    iso_year,
    month_start,
    weekday_index,
    weekday_name,
    week_start,
    WEEKDAYS,
)
from playstats.functions.parsing import (
    checked_long,
    is_integer_text,
    is_wall_minute_text,
    parse_long,
    parse_wall_minute,
)
from playstats.functions.clocks import epoch_to_wall, wall_to_epoch
from playstats.functions.numbers import rounded_ratio

__all__ = [
    "WEEKDAYS",
    "checked_long",
    "epoch_to_wall",
    "hour_of_day",
    "is_integer_text",
    "is_wall_minute_text",
    "iso_week",
    "iso_year",
    "month_start",
    "parse_long",
    "parse_wall_minute",
    "rounded_ratio",
    "wall_to_epoch",
    "week_start",
    "weekday_index",
    "weekday_name",
]
