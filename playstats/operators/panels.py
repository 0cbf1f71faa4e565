"""All panels of a dashboard request from one pass over the plays.

The plays in range are counted once, at four levels: by artist and month, by title and artist, by
day, and by weekday and hour. These counts are small next to the plays; they are stored, and every
panel is worked out from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions import WEEKDAYS, hour_of_day, month_start, rounded_ratio, weekday_name
from playstats.operators.dashboard import DateLike, in_date_range, trend_of
from playstats.operators.race import race_of, range_months
from playstats.sources.scratch import stored

#: What the plays are counted by.
LEVELS = {
    "artists": ["artist_name", "month"],
    "tracks": ["track_name", "artist_name"],
    "days": ["played_date"],
    "hours": ["day_of_week", "hour"],
}


def play_counts(plays: DataFrame) -> dict[str, DataFrame]:
    """The number of plays ``n`` at each of the levels, from one scan and one shuffle."""
    columns = sorted({c for level in LEVELS.values() for c in level})
    rows = plays.select(
        "artist_name",
        "track_name",
        "played_date",
        month_start("played_at").alias("month"),
        weekday_name("played_date").alias("day_of_week"),
        hour_of_day("played_at").alias("hour"),
    )
    levels = [[F.col(c) for c in level] for level in LEVELS.values()]
    counts = rows.groupingSets(levels, *columns).agg(
        F.grouping_id().alias("level"), F.count("*").alias("n")
    )
    counts = stored(counts)

    def at(level: list[str]) -> DataFrame:
        # Every column that a level leaves out sets a bit, the last column the lowest one.
        left_out = sum(2**i for i, c in enumerate(reversed(columns)) if c not in level)
        return counts.where(F.col("level") == left_out).select(*level, "n")

    return {name: at(level) for name, level in LEVELS.items()}


def _kpis(counts: dict[str, DataFrame]) -> DataFrame:
    days, tracks = counts["days"], counts["tracks"]

    def distinct(name: str) -> Column:
        return tracks.select(F.count_distinct(name)).scalar().alias(f"unique_{name.removesuffix('_name')}s")

    found = days.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_plays"),
        F.count("*").alias("active_days"),
        F.count_distinct(month_start("played_date")).alias("months"),
    )
    total = F.col("total_plays")
    return found.select(
        total,
        distinct("artist_name"),
        distinct("track_name"),
        "active_days",
        rounded_ratio(total, F.col("active_days")).alias("avg_per_day"),
        rounded_ratio(total, F.col("months")).alias("avg_per_month"),
    )


def _first(counts: DataFrame, k: int, *names: str) -> DataFrame:
    """The ``k`` rows with the most plays; ties go by name, NULL last."""
    return counts.orderBy(F.desc("n"), *map(F.asc_nulls_last, names)).limit(k)


def _rows(panel: str, df: DataFrame, item: Column, series: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        item.cast("string").alias("item"),
        series.cast("string").alias("series"),
        value.cast("double").alias("value"),
    )


def _unpivoted(panel: str, df: DataFrame) -> DataFrame:
    """Every column of one row as a row of its own."""
    cells = [F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in df.columns]
    each = df.select(F.explode(F.array(*cells)).alias("c"))
    return _rows(panel, each, F.col("c.item"), F.lit(None), F.col("c.value"))


def _matrix(hours: DataFrame) -> DataFrame:
    """Plays of all 168 hours of the week, zeros included."""
    day = F.explode(F.array(*map(F.lit, WEEKDAYS))).alias("day_of_week")
    week = hours.sparkSession.range(1).select(day).select("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return week.join(hours, ["day_of_week", "hour"], "left").fillna(0, ["n"])


def dashboard_panels(
    plays: DataFrame,
    start: DateLike = None,
    end: DateLike = None,
    k: int | None = None,
    n: int | None = None,
) -> DataFrame:
    """Every value of the dashboard's panels as ``panel, item, series, value``.

    ``start`` and ``end`` bound the days, both included, and default to the whole history. ``k`` is
    the length of the rankings (20 artists, 50 titles by default), ``n`` the number of artists in
    the trend and the race (5). Months of stored plays outside the range are not read.
    """
    counts = play_counts(in_date_range(plays, start, end))
    monthly = counts["artists"].withColumnRenamed("n", "play_count")
    artists = counts["artists"].groupBy("artist_name").agg(F.sum("n").alias("n"))
    tracks = _first(counts["tracks"], k or 50, "track_name", "artist_name")
    artist, none, value = F.col("artist_name"), F.lit(None), F.col("n")
    hour = F.concat(F.lit("h"), F.lpad(F.col("hour").cast("string"), 2, "0"))
    panels = [
        _unpivoted("kpis", _kpis(counts)),
        _rows("top_artists", _first(artists, k or 20, "artist_name"), artist, none, value),
        _rows("top_tracks", tracks, F.col("track_name"), artist, value),
        _rows("daily_activity", counts["days"], F.col("played_date"), none, value),
        _rows("weekday_hour_matrix", _matrix(counts["hours"]), F.col("day_of_week"), hour, value),
        _rows("artist_trend", trend_of(monthly, n or 5), F.col("month"), artist, F.col("play_count")),
        _rows("artist_race", race_of(monthly, n or 5), F.col("month"), artist, F.col("cumulative_plays")),
    ]
    result = panels[0]
    for panel in panels[1:]:
        result = result.unionByName(panel)
    return result


def artist_retention(plays: DataFrame) -> DataFrame:
    """How many of the artists first played in a month are still played in each later one.

    Per cohort and month with any plays: ``months_since``, ``cohort_artists``, ``active_artists``,
    ``play_count`` and ``retention``. Plays without an artist or a day are left out.
    """
    known = F.col("artist_name").isNotNull() & F.col("played_date").isNotNull()
    monthly = (
        plays.where(known)
        .groupBy("artist_name", month_start("played_date").alias("month"))
        .agg(F.count("*").alias("n"))
    )
    first = F.min("month").over(Window.partitionBy("artist_name"))
    active = stored(
        monthly.withColumn("cohort", first)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_artists"), F.sum("n").alias("play_count"))
    )
    # From here on there is one row per pair of months.
    sizes = active.where("cohort = month").select("cohort", F.col("active_artists").alias("cohort_artists"))
    return (
        sizes.withColumn("month", F.explode(range_months(active)))
        .where("month >= cohort")
        .join(active, ["cohort", "month"], "left")
        .fillna(0, ["active_artists", "play_count"])
        .select(
            "cohort",
            "month",
            F.months_between("month", "cohort").cast("long").alias("months_since"),
            "cohort_artists",
            "active_artists",
            "play_count",
            (F.col("active_artists") / F.col("cohort_artists")).alias("retention"),
        )
    )
