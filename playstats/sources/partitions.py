"""Plain Parquet tables that are written one partition at a time.

A load writes its rows into a partition named after the load. Writing replaces just that partition,
so a load that is repeated after a failure leaves its rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats.sources.tables import path_exists

#: Partition column: the load that wrote a row.
LOAD = "load_id"


def write_load(df: DataFrame, path: str, load: str) -> None:
    """Write ``df`` as the partition of ``load``, in place of what that load wrote before."""
    named = df.withColumn(LOAD, F.lit(load))
    writer = named.write.partitionBy(LOAD).option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)


def read_loads(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the table with the column ``load_id``; none where it does not exist yet."""
    schema = T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
