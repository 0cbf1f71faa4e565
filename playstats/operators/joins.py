"""Join helpers for small derived tables.

A broadcast hint is given only to a side whose size has been checked: the side is counted (up to
the limit) before the join is planned, and broadcast when it is within the limit; beyond it, the
side is returned unhinted and Spark plans a shuffle join. Nothing is cached, so a later query over
changed input never sees stale rows; the small side is simply computed again inside the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a derived side is broadcast. A row of these sides is a few dozen bytes, so the
# broadcast stays far below executor memory.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
