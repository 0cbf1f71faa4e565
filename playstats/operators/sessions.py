"""Listening sessions and artist streaks.

**Sessions.** Plays, ordered by ``played_at_ts``, form one session while each play follows the
previous one by at most ``gap`` seconds. A single global ordering of all plays would put the whole
history in one task, so the work is split into time buckets cut at approximate quantiles of the
play time: every bucket holds about the same number of plays, however the plays cluster (a day or
an hour holding a third of all plays is split like any other stretch), and only plays with the
very same epoch always share a bucket.

1. within each bucket, a window finds each play's predecessor in the same bucket;
2. a small table of one row per bucket (last play, last session start) carries the predecessor of
   a bucket's first play and the session it opens in from the buckets before, via a running max;
3. each play's session is the latest session start at or before it, in its bucket or carried in.

The bucket boundaries (one value per bucket, a number set by configuration, not by the data) are
the only values brought to the driver; the per-bucket table is broadcast behind a size check.

**Streaks.** An artist's active days are reduced to one row per (artist, day), so the most played
artist costs one row per day; consecutive days share ``day - rank`` and are counted as islands.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.operators.joins import small_side

# Plays at most this many seconds apart belong to the same session.
SESSION_GAP_SECONDS = 30 * 60


def time_buckets(dated: DataFrame, buckets: int | None = None) -> DataFrame:
    """Adds ``bucket``, the bucket of each play: time ranges holding about equal numbers of plays.

    ``buckets`` defaults to the session's shuffle partition count.
    """
    spark = dated.sparkSession
    if buckets is None:
        conf = spark.conf.get("spark.sql.shuffle.partitions", "200")
        buckets = int(conf) if conf.isdigit() else spark.sparkContext.defaultParallelism
    probabilities = [i / buckets for i in range(1, buckets)]
    accuracy = max(10_000, 20 * buckets)
    cuts = (
        dated.agg(F.percentile_approx("played_at_ts", probabilities, accuracy)).first()[0]
        if probabilities
        else None
    )
    edges = sorted({float(c) for c in (cuts or [])}) or [0.0]
    splits = [float("-inf"), *edges, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_ts", outputCol="_bucket")
    return (
        bucketizer.transform(dated.withColumn("_ts", F.col("played_at_ts").cast("double")))
        .withColumn("bucket", F.col("_bucket").cast("long"))
        .drop("_ts", "_bucket")
    )


def session_starts(
    plays: DataFrame, gap: int = SESSION_GAP_SECONDS, buckets: int | None = None
) -> DataFrame:
    """Every dated play with ``session_start``, the epoch of the first play of its session."""
    dated = time_buckets(plays.where(F.col("played_at_ts").isNotNull()), buckets)
    in_bucket = Window.partitionBy("bucket").orderBy("played_at_ts")
    with_prev = dated.withColumn("prev_ts", F.lag("played_at_ts").over(in_bucket))

    # One row per bucket: its last play and the start of the last session opening in it.
    opens_here = F.col("prev_ts").isNull() | (F.col("played_at_ts") - F.col("prev_ts") > gap)
    spans = with_prev.groupBy("bucket").agg(
        F.max("played_at_ts").alias("bucket_last"),
        F.min("played_at_ts").alias("bucket_first"),
        F.max(F.when(opens_here & F.col("prev_ts").isNotNull(), F.col("played_at_ts"))).alias(
            "inner_start"
        ),
    )
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.max("bucket_last").over(earlier)
    first_opens = prev_last.isNull() | (F.col("bucket_first") - prev_last > gap)
    bucket_start = F.greatest(
        F.col("inner_start"), F.when(first_opens, F.col("bucket_first"))
    )
    carry = spans.select(
        "bucket",
        prev_last.alias("prev_bucket_last"),
        bucket_start.alias("bucket_start"),
    ).select(
        "bucket",
        "prev_bucket_last",
        F.max("bucket_start").over(earlier).alias("carried_start"),
    )
    joined = with_prev.join(small_side(carry), "bucket")

    prev = F.coalesce(F.col("prev_ts"), F.col("prev_bucket_last"))
    starts = prev.isNull() | (F.col("played_at_ts") - prev > gap)
    latest_in_bucket = F.max(F.when(starts, F.col("played_at_ts"))).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.withColumn(
        "session_start", F.coalesce(latest_in_bucket, F.col("carried_start"))
    ).drop("bucket", "prev_ts", "prev_bucket_last", "carried_start")


def listening_sessions(
    plays: DataFrame, gap: int = SESSION_GAP_SECONDS, buckets: int | None = None
) -> DataFrame:
    """One row per session: its first and last play epoch, plays, span in minutes, artists."""
    return (
        session_starts(plays, gap, buckets)
        .groupBy("session_start")
        .agg(
            F.max("played_at_ts").alias("session_end"),
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct(F.col("artist_name")).alias("artists"),
        )
        .select(
            "session_start",
            "session_end",
            "plays",
            ((F.col("session_end") - F.col("session_start")) / F.lit(60.0)).alias("minutes"),
            "artists",
        )
    )


def artist_streaks(plays: DataFrame) -> DataFrame:
    """Per artist: active days and the longest run of consecutive active days (earliest first).

    Plays without an artist or a day are left out.
    """
    days = (
        plays.where(F.col("artist_name").isNotNull() & F.col("played_date").isNotNull())
        .select("artist_name", "played_date")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("artist_name").orderBy("played_date"))
    islands = (
        days.withColumn("island", F.date_sub(F.col("played_date"), rank))
        .groupBy("artist_name", "island")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min("played_date").alias("streak_start"),
            F.max("played_date").alias("streak_end"),
        )
    )
    best = F.row_number().over(
        Window.partitionBy("artist_name").orderBy(F.desc("length"), F.asc("streak_start"))
    )
    active = F.sum("length").over(Window.partitionBy("artist_name"))
    return (
        islands.withColumn("rank", best)
        .withColumn("active_days", active.cast("long"))
        .where(F.col("rank") == 1)
        .select(
            "artist_name",
            "active_days",
            F.col("length").cast("long").alias("longest_streak"),
            "streak_start",
            "streak_end",
        )
    )
