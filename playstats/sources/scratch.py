"""Intermediate tables under the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playstats.sources.tables import workspace_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it back.

    What follows depends on the stored files only, so a lost executor never repeats the work
    above, and later passes read just the columns they need.
    """
    path = f"{workspace_root(df.sparkSession)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
