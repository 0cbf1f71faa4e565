"""Dashboard queries over ``plays``: KPIs, rankings, activity, heatmaps and trends.

Every operator takes the plays table and an optional inclusive day range. ``start`` and ``end``
default to the first and last played day, so plays without a day are never in range. Rankings
break ties on their grouping columns, ascending by code point with NULL last, so results are
deterministic. Top-k queries sort only the aggregated groups (Spark plans them as a partial
aggregate feeding ``TakeOrderedAndProject``); per-group rankings use a window limit, which Spark
applies before the shuffle as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions import (
    WEEKDAYS,
    hour_of_day,
    iso_week,
    iso_year,
    month_start,
    rounded_ratio,
    week_start,
    weekday_index,
    weekday_name,
)

DateLike = dt.date | str | None


def _day(value: DateLike) -> Column:
    return F.lit(str(value)).cast("date")


# Month partition column of stored plays; when present, ranges also filter on it so that Spark
# prunes whole partitions before reading any file.
PLAY_MONTH = "play_month"


def in_date_range(plays: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Plays with ``start <= played_date <= end``; a missing bound is the first or last day."""
    day = F.col("played_date")
    cond = day.isNotNull()
    if start is not None:
        cond = cond & (day >= _day(start))
    if end is not None:
        cond = cond & (day <= _day(end))
    if PLAY_MONTH in plays.columns:
        month = F.col(PLAY_MONTH)
        cond = cond & month.isNotNull()
        if start is not None:
            cond = cond & (month >= F.trunc(_day(start), "month"))
        if end is not None:
            cond = cond & (month <= F.trunc(_day(end), "month"))
    return plays.where(cond)


def _plays() -> Column:
    return F.count(F.lit(1))


def date_bounds(plays: DataFrame) -> DataFrame:
    """One row: the first and last day with plays (both NULL when there is none)."""
    return plays.agg(
        F.min("played_date").alias("first_day"), F.max("played_date").alias("last_day")
    )


def kpi_columns() -> list[Column]:
    """Aggregates of the headline numbers; averages divide by active days and active months."""
    total = _plays()
    days = F.count_distinct(F.col("played_date"))
    months = F.count_distinct(month_start("played_date"))
    return [
        total.alias("total_plays"),
        F.count_distinct(F.col("artist_name")).alias("unique_artists"),
        F.count_distinct(F.col("track_name")).alias("unique_tracks"),
        days.alias("active_days"),
        rounded_ratio(total, days).alias("avg_per_day"),
        rounded_ratio(total, months).alias("avg_per_month"),
    ]


def kpis(plays: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """One row, always: plays, distinct artists and titles, active days and the two averages."""
    return in_date_range(plays, start, end).agg(*kpi_columns())


def kpis_by_source(plays: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The headline numbers per source with plays in range."""
    return in_date_range(plays, start, end).groupBy("source").agg(*kpi_columns())


def yearly_kpis(plays: DataFrame) -> DataFrame:
    """The headline numbers of each calendar year with plays."""
    return (
        in_date_range(plays)
        .groupBy(F.year("played_date").cast("long").alias("year"))
        .agg(*kpi_columns())
    )


def artist_counts(plays: DataFrame) -> DataFrame:
    return plays.groupBy("artist_name").agg(_plays().alias("play_count"))


def top_artists(
    plays: DataFrame, k: int = 20, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """The ``k`` most-played artists (NULL is a group) with their play counts."""
    return (
        artist_counts(in_date_range(plays, start, end))
        .orderBy(F.desc("play_count"), F.asc_nulls_last("artist_name"))
        .limit(k)
    )


def with_position(top: DataFrame, order: list[Column]) -> DataFrame:
    """Numbers the rows of an already limited result from 1 in ``order``; ties stay distinct."""
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def leading_artists(
    plays: DataFrame, n: int = 5, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Positions and names of the ``n`` leading artists of a range."""
    order = [F.desc("play_count"), F.asc_nulls_last("artist_name")]
    return with_position(top_artists(plays, n, start, end), order).select(
        "position", "artist_name"
    )


def with_share(counts: DataFrame, plays_in_range: DataFrame) -> DataFrame:
    """Adds ``share``, the percentage of all plays in range, unrounded (0.0 without plays)."""
    total = plays_in_range.select(_plays()).scalar()
    share = F.coalesce(
        F.try_divide(F.col("play_count").cast("double") * F.lit(100.0), total.cast("double")),
        F.lit(0.0),
    )
    return counts.withColumn("share", share)


def top_tracks(
    plays: DataFrame, k: int = 50, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """The ``k`` most-played title and artist pairs with position, plays and share."""
    ranged = in_date_range(plays, start, end)
    order = [
        F.desc("play_count"),
        F.asc_nulls_last("track_name"),
        F.asc_nulls_last("artist_name"),
    ]
    top = (
        ranged.groupBy("track_name", "artist_name")
        .agg(_plays().alias("play_count"))
        .orderBy(*order)
        .limit(k)
    )
    return with_share(with_position(top, order), ranged).select(
        "position", "track_name", "artist_name", "play_count", "share"
    )


def daily_activity(plays: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Plays and weekday name per active day, by day; days without plays have no row."""
    return (
        in_date_range(plays, start, end)
        .groupBy("played_date")
        .agg(_plays().alias("play_count"))
        .withColumn("day_of_week", weekday_name("played_date"))
        .orderBy("played_date")
    )


def weekday_hour_counts(
    plays: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Plays per weekday name and local hour, only the cells with plays, by hour (at most 168
    rows)."""
    return (
        in_date_range(plays, start, end)
        .groupBy(
            weekday_index("played_date").alias("wd"),
            weekday_name("played_date").alias("day_of_week"),
            hour_of_day("played_at").alias("hour_of_day"),
        )
        .agg(_plays().alias("play_count"))
        .orderBy("hour_of_day", "wd")
        .drop("wd")
    )


def weekday_hour_matrix(
    plays: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """The 7-by-24 heatmap: one row per weekday (Monday first), columns ``h00`` to ``h23``.

    Plays are counted per (weekday, hour) cell with a partial aggregation, which leaves at most
    168 rows; those are folded into one cell map and laid out as seven rows. Empty cells are 0,
    and all seven rows exist even with no plays. There is no join and no pivot.
    """
    cells = (
        in_date_range(plays, start, end)
        .groupBy(
            (weekday_index("played_date") * 24 + hour_of_day("played_at")).alias("cell")
        )
        .agg(_plays().alias("n"))
    )
    grid = cells.agg(F.map_from_entries(F.collect_list(F.struct("cell", "n"))).alias("m"))
    # The layout is one expression: 7 structs of 24 cells each, looked up in the cell map.
    rows = ", ".join(
        "struct('{}' AS day_of_week, {})".format(
            name,
            ", ".join(
                f"CAST(coalesce(m[{d * 24 + h}L], 0) AS BIGINT) AS h{h:02d}" for h in range(24)
            ),
        )
        for d, name in enumerate(WEEKDAYS)
    )
    return grid.select(F.expr(f"inline(array({rows}))"))


def hourly_profile(plays: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Plays per local hour of day, all 24 hours present (0 when none)."""
    hours = (
        in_date_range(plays, start, end)
        .groupBy(hour_of_day("played_at").alias("hour"))
        .agg(_plays().alias("n"))
    )
    profile = hours.agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("m"))
    rows = ", ".join(
        f"struct({h}L AS hour_of_day, CAST(coalesce(m[{h}L], 0) AS BIGINT) AS play_count)"
        for h in range(24)
    )
    return profile.select(F.expr(f"inline(array({rows}))"))


def monthly_artist_counts(
    plays: DataFrame, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Plays per month (first day) and artist (NULL a group of its own)."""
    return (
        in_date_range(plays, start, end)
        .groupBy(month_start("played_at").alias("month"), "artist_name")
        .agg(_plays().alias("play_count"))
    )


def only_artists(df: DataFrame, artists: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``artist_name`` equals one of ``artists`` (a NULL name never matches).

    ``artists`` is a short list (the leaders of a range, at most ``n`` rows), so it is broadcast.
    """
    return df.join(F.broadcast(artists.select("artist_name")), "artist_name", "left_semi")


def artist_trend(
    plays: DataFrame, n: int = 5, start: DateLike = None, end: DateLike = None
) -> DataFrame:
    """Monthly plays of the ``n`` leading artists, by month; months without a leader's plays
    have no row for it.

    The plays are counted once per month and artist; the leaders (at most ``n`` rows) come from
    those counts. Names match by equality: a NULL leader yields no rows.
    """
    return trend_of(monthly_artist_counts(plays, start, end), n)


def trend_of(monthly: DataFrame, n: int) -> DataFrame:
    """The rows of ``monthly`` (``month, artist_name, play_count``) of its ``n`` leading artists."""
    leaders = leaders_of(monthly, n)
    return (
        only_artists(monthly, leaders)
        .select("month", "artist_name", "play_count")
        .orderBy("month", "artist_name")
    )


def leaders_of(monthly: DataFrame, n: int) -> DataFrame:
    """The ``n`` artists with the most plays over all months; ties go by name, NULL last."""
    totals = monthly.groupBy("artist_name").agg(F.sum("play_count").alias("play_count"))
    return totals.orderBy(F.desc("play_count"), F.asc_nulls_last("artist_name")).limit(n)


def monthly_plays(plays: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Plays, distinct artists and distinct titles per month with plays."""
    return (
        in_date_range(plays, start, end)
        .groupBy(month_start("played_date").alias("month"))
        .agg(
            _plays().alias("play_count"),
            F.count_distinct(F.col("artist_name")).alias("unique_artists"),
            F.count_distinct(F.col("track_name")).alias("unique_tracks"),
        )
        .orderBy("month")
    )


def weekly_plays(plays: DataFrame) -> DataFrame:
    """Plays and active days per ISO week, labelled by its Monday, ISO year and number."""
    return (
        in_date_range(plays)
        .groupBy(week_start("played_date").alias("week_start"))
        .agg(
            _plays().alias("play_count"),
            F.count_distinct(F.col("played_date")).alias("active_days"),
        )
        .select(
            "week_start",
            iso_year("week_start").alias("iso_year"),
            iso_week("week_start").alias("iso_week"),
            "play_count",
            "active_days",
        )
        .orderBy("week_start")
    )


def monthly_source_counts(plays: DataFrame) -> DataFrame:
    """Plays per month and source over the whole history."""
    return (
        in_date_range(plays)
        .groupBy(month_start("played_date").alias("month"), "source")
        .agg(_plays().alias("play_count"))
    )


def new_artists_per_month(plays: DataFrame) -> DataFrame:
    """Per month: artists first played in it, and their plays in that month.

    Plays are first reduced to one row per artist and month, so even the most played artist
    contributes only one row per month to the per-artist window that finds its first month.
    """
    monthly = (
        in_date_range(plays)
        .where(F.col("artist_name").isNotNull())
        .groupBy("artist_name", month_start("played_date").alias("month"))
        .agg(_plays().alias("play_count"))
    )
    first = F.min("month").over(Window.partitionBy("artist_name"))
    return (
        monthly.withColumn("first_month", first)
        .where(F.col("month") == F.col("first_month"))
        .groupBy("month")
        .agg(
            _plays().alias("new_artists"),
            F.sum("play_count").cast("long").alias("new_artist_plays"),
        )
    )


def top_tracks_per_artist(plays: DataFrame, k: int = 3) -> DataFrame:
    """Each artist's ``k`` most-played titles (NULL a title of its own)."""
    counts = (
        plays.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name", "track_name")
        .agg(_plays().alias("play_count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("artist_name").orderBy(
            F.desc("play_count"), F.asc_nulls_last("track_name")
        )
    )
    return (
        counts.withColumn("position", rank.cast("long"))
        .where(F.col("position") <= k)
        .select("artist_name", "position", "track_name", "play_count")
    )


def yearly_top_artists(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-played artists of each calendar year."""
    counts = (
        in_date_range(plays)
        .groupBy(F.year("played_date").cast("long").alias("year"), "artist_name")
        .agg(_plays().alias("play_count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("play_count"), F.asc_nulls_last("artist_name"))
    )
    return (
        counts.withColumn("position", rank.cast("long"))
        .where(F.col("position") <= k)
        .select("year", "position", "artist_name", "play_count")
    )


def weekly_artist_rankings(plays: DataFrame, k: int = 10) -> DataFrame:
    """Each ISO week's ``k`` most-played artists, with last week's position and the change.

    ``previous_position`` is the artist's position in the week before (NULL when it was not in
    that week's top ``k``); ``change`` is positive for a climb. Both sides of the week-to-week
    join hold at most ``k`` rows per week, whatever the data size.
    """
    weekly = (
        in_date_range(plays)
        .groupBy(week_start("played_date").alias("week_start"), "artist_name")
        .agg(_plays().alias("play_count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("week_start").orderBy(
            F.desc("play_count"), F.asc_nulls_last("artist_name")
        )
    )
    top = weekly.withColumn("position", rank.cast("long")).where(F.col("position") <= k)
    before = top.select(
        F.date_add("week_start", 7).alias("next_week"),
        F.col("artist_name").alias("previous_artist"),
        F.col("position").alias("previous_position"),
    )
    same = (F.col("week_start") == F.col("next_week")) & F.col("artist_name").eqNullSafe(
        F.col("previous_artist")
    )
    return (
        top.join(before, same, "left")
        .select(
            "week_start",
            "position",
            "artist_name",
            "play_count",
            "previous_position",
            (F.col("previous_position") - F.col("position")).alias("change"),
        )
        .orderBy("week_start", "position")
    )
