"""The two clocks of a play.

API plays carry an instant (epoch seconds) that is shown as wall time in the listener's zone.
Export plays carry a wall time with no zone; their epoch is computed as if that wall time were UTC.
Both conversions are independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Europe/Berlin"


def _epoch_ntz() -> Column:
    """The epoch as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_wall(epoch_seconds: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds to the wall-clock ``timestamp_ntz`` of that instant in ``tz``."""
    utc_wall = F.timestamp_add("SECOND", _col(epoch_seconds), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def wall_to_epoch(wall: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 to a ``timestamp_ntz``, reading it as UTC."""
    return F.unix_timestamp(_col(wall)).cast("long")
