"""Live counts over the ``plays`` table, updated as plays stream in.

Each query is a streaming aggregation without a watermark, so a late play still counts for its
day however late it arrives. The running counts live in Spark's checkpointed state store; a
restart resumes from the checkpoint without losing or double-counting a play. Every trigger
replaces the result table with the complete current counts (a new version, committed at the end),
so readers always see one consistent result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstats import schemas
from playstats.functions import month_start, rounded_ratio
from playstats.plans.jobs import PLAY_MONTH, PLAYS
from playstats.sources.tables import TableStore
from playstats.streaming.ingest import table_stream


def _start_complete(
    counts: DataFrame, handler, checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _replace_each_trigger(store: TableStore, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.replace(name, batch)

    return write


def stream_artist_counts(
    spark: SparkSession,
    store: TableStore,
    checkpoint: str,
    result: str = "live_artist_counts",
    available_now: bool = True,
) -> StreamingQuery:
    """Plays per artist (NULL one group), kept in table ``result``."""
    plays = table_stream(spark, store, PLAYS, schemas.PLAYS, [PLAY_MONTH])
    counts = plays.groupBy("artist_name").agg(F.count(F.lit(1)).alias("play_count"))
    return _start_complete(counts, _replace_each_trigger(store, result), checkpoint, available_now)


def stream_daily_counts(
    spark: SparkSession,
    store: TableStore,
    checkpoint: str,
    result: str = "live_daily_counts",
    available_now: bool = True,
) -> StreamingQuery:
    """Plays per day (NULL one row), kept in table ``result``; late plays count for their day."""
    plays = table_stream(spark, store, PLAYS, schemas.PLAYS, [PLAY_MONTH])
    counts = plays.groupBy("played_date").agg(F.count(F.lit(1)).alias("play_count"))
    return _start_complete(counts, _replace_each_trigger(store, result), checkpoint, available_now)


def kpis_from_value_counts(values: DataFrame) -> DataFrame:
    """The headline numbers from per-(kind, value) play counts.

    Every dated play contributes one 'day' value, so the plays are the sum over days.
    """
    kind, value = F.col("kind"), F.col("value")
    total = F.coalesce(F.sum(F.when(kind == "day", F.col("plays"))), F.lit(0)).cast("long")
    days = F.count_if((kind == "day") & value.isNotNull())
    months = F.count_if((kind == "month") & value.isNotNull())
    return values.agg(
        total.alias("total_plays"),
        F.count_if((kind == "artist") & value.isNotNull()).alias("unique_artists"),
        F.count_if((kind == "track") & value.isNotNull()).alias("unique_tracks"),
        days.alias("active_days"),
        rounded_ratio(total, days).alias("avg_per_day"),
        rounded_ratio(total, months).alias("avg_per_month"),
    )


def stream_kpis(
    spark: SparkSession,
    store: TableStore,
    checkpoint: str,
    result: str = "live_kpis",
    available_now: bool = True,
) -> StreamingQuery:
    """The headline numbers over the whole dated history, kept in table ``result``.

    Distinct counts are exact: the state holds one play count per distinct artist, title, day
    and month (the same set an exact distinct count needs), and each trigger folds it into one row.
    """
    plays = table_stream(spark, store, PLAYS, schemas.PLAYS, [PLAY_MONTH]).where(
        F.col("played_date").isNotNull()
    )
    keyed = plays.select(
        F.explode(
            F.array(
                F.struct(F.lit("artist").alias("kind"), F.col("artist_name").alias("value")),
                F.struct(F.lit("track").alias("kind"), F.col("track_name").alias("value")),
                F.struct(
                    F.lit("day").alias("kind"), F.col("played_date").cast("string").alias("value")
                ),
                F.struct(
                    F.lit("month").alias("kind"),
                    month_start("played_date").cast("string").alias("value"),
                ),
            )
        ).alias("kv")
    ).select("kv.kind", "kv.value")
    values = keyed.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("plays"))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.replace(result, kpis_from_value_counts(batch))

    return _start_complete(values, write, checkpoint, available_now)
