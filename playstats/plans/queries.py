"""Ready-made jobs over a landing folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the landed tables ``scrobble_records``, ``export_records`` and ``api_pages``
(see :mod:`playstats.sources.landing`). Queries over plays derive them as the staging step does:
every API run loaded above its mark into a fresh ``raw_scrobbles``, the qualifying export plays
into ``raw_spotify``, both staged in Europe/Berlin and unioned. Date-range queries use their
default range, the whole dated history. Jobs that store tables write them to a fresh folder under
the shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstats import schemas
from playstats.functions.clocks import DEFAULT_TZ
from playstats.operators import (
    approx,
    artists,
    dashboard,
    export,
    loading,
    pages,
    panels,
    quality,
    overlap,
    race,
    sessions,
    staging,
    summaries,
)
from playstats.plans import jobs, page_loads
from playstats.sources import (
    TableStore,
    read_api_pages,
    read_export_records,
    read_scrobble_records,
    workspace_root,
)


def plays_from_landing(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The plays table derived lazily from the landed API records and export elements."""
    raw_scrobbles = loading.loaded_records(read_scrobble_records(spark, root))
    raw_spotify = staging.raw_spotify_from_records(read_export_records(spark, root))
    return staging.unify_plays(raw_scrobbles, raw_spotify, tz)


def raw_spotify_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """The qualifying, typed export plays derived lazily from the landed export elements."""
    return staging.raw_spotify_from_records(read_export_records(spark, root))


def _store(spark: SparkSession) -> TableStore:
    """A table store in a fresh folder under the shared checkpoint folder."""
    return TableStore(spark, workspace_root(spark))


# Dashboard queries over a date range (whole history by default).


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most-played artists with their play counts."""
    return dashboard.top_artists(plays_from_landing(spark, root))


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most-played title and artist pairs with position, plays and share of all plays."""
    return dashboard.top_tracks(plays_from_landing(spark, root))


def leading_artists(spark: SparkSession, root: str) -> DataFrame:
    """Positions and names of the 5 leading artists, which pick the trend lines."""
    return dashboard.leading_artists(plays_from_landing(spark, root))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Plays per active day with the weekday name."""
    return dashboard.daily_activity(plays_from_landing(spark, root))


def weekday_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays per weekday and local hour, only the cells with plays."""
    return dashboard.weekday_hour_counts(plays_from_landing(spark, root))


def weekday_hour_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The listening heatmap: 7 weekday rows by 24 hour columns, zero-filled."""
    return dashboard.weekday_hour_matrix(plays_from_landing(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Plays per local hour of day, all 24 hours present."""
    return dashboard.hourly_profile(plays_from_landing(spark, root))


def monthly_artist_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays per month and artist."""
    return dashboard.monthly_artist_counts(plays_from_landing(spark, root))


def artist_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly plays of the 5 leading artists."""
    return dashboard.artist_trend(plays_from_landing(spark, root))


def kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers: plays, distinct artists and titles, active days, averages."""
    return dashboard.kpis(plays_from_landing(spark, root))


def kpis_by_source(spark: SparkSession, root: str) -> DataFrame:
    """The headline numbers per source (API and export)."""
    return dashboard.kpis_by_source(plays_from_landing(spark, root))


def yearly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The headline numbers of each calendar year."""
    return dashboard.yearly_kpis(plays_from_landing(spark, root))


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day with plays."""
    return dashboard.date_bounds(plays_from_landing(spark, root))


def monthly_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays, distinct artists and distinct titles per month."""
    return dashboard.monthly_plays(plays_from_landing(spark, root))


def weekly_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays and active days per ISO week, with its Monday, ISO year and number."""
    return dashboard.weekly_plays(plays_from_landing(spark, root))


def monthly_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays per month and source."""
    return dashboard.monthly_source_counts(plays_from_landing(spark, root))


def new_artists_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Artists first played in each month, and their plays that month."""
    return dashboard.new_artists_per_month(plays_from_landing(spark, root))


def top_tracks_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's three most-played titles."""
    return dashboard.top_tracks_per_artist(plays_from_landing(spark, root))


def yearly_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-played artists of each calendar year."""
    return dashboard.yearly_top_artists(plays_from_landing(spark, root))


def weekly_artist_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Each ISO week's top 10 artists with last week's position and the change."""
    return dashboard.weekly_artist_rankings(plays_from_landing(spark, root))


def artist_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the artists first played in a month, how many are still played in each later month."""
    return panels.artist_retention(plays_from_landing(spark, root))


def dashboard_panels(spark: SparkSession, root: str) -> DataFrame:
    """Every panel of the dashboard over the whole history, from the stored plays table."""
    store = _store(spark)
    jobs.write_plays(store, plays_from_landing(spark, root))
    return panels.dashboard_panels(jobs.read_plays(store))


# The artist race.


def month_artist_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every artist against every month with plays, zero-filled."""
    return race.month_artist_grid(plays_from_landing(spark, root))


def cumulative_plays(spark: SparkSession, root: str) -> DataFrame:
    """Running play totals per artist by month over the dense grid."""
    return race.cumulative_plays(plays_from_landing(spark, root))


def artist_race(spark: SparkSession, root: str) -> DataFrame:
    """Running monthly totals of the 5 overall leaders: the data of the bar race."""
    return race.artist_race(plays_from_landing(spark, root))


def race_frames(spark: SparkSession, root: str) -> DataFrame:
    """The race as frames: one per month, bars in display order."""
    return race.race_frames(race.artist_race(plays_from_landing(spark, root)))


def race_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Largest running total per artist and overall, for the race chart's axis."""
    return race.race_peaks(plays_from_landing(spark, root))


# Across sources and spellings.


def merged_history(spark: SparkSession, root: str) -> DataFrame:
    """All plays, those recorded by both sources once and with the length the API lacks."""
    return overlap.merged_history(plays_from_landing(spark, root))


def resolve_artists(spark: SparkSession, root: str) -> DataFrame:
    """The main spelling of every artist name and how many spellings the artist has."""
    raw_scrobbles = loading.loaded_records(read_scrobble_records(spark, root))
    return artists.resolve_artists(raw_scrobbles, raw_spotify_from_landing(spark, root))


def artist_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often each artist is followed by each other one within half an hour (API plays)."""
    return artists.artist_transitions(loading.loaded_records(read_scrobble_records(spark, root)))


# Sessions and streaks.


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Listening sessions: plays split wherever more than 30 minutes pass."""
    return sessions.listening_sessions(plays_from_landing(spark, root))


def artist_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per artist, the longest run of consecutive active days."""
    return sessions.artist_streaks(plays_from_landing(spark, root))


# Approximate answers.


def approx_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The headline numbers with sketched distinct counts, for very large histories."""
    return approx.approx_kpis(plays_from_landing(spark, root))


def approx_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter artists (about 1% of plays or more) from a frequent-items sketch."""
    return approx.approx_top_artists(plays_from_landing(spark, root))


def approx_play_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile export play length."""
    return approx.approx_play_length_quantiles(raw_spotify_from_landing(spark, root))


# Summary tables, stored and read back.


def artist_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored top_artists summary: plays, days, first and last play per artist."""
    store = _store(spark)
    store.replace(jobs.TOP_ARTISTS, summaries.artist_summary(plays_from_landing(spark, root)))
    return store.read(jobs.TOP_ARTISTS)


def track_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored top_tracks summary: the same per title and artist."""
    store = _store(spark)
    store.replace(jobs.TOP_TRACKS, summaries.track_summary(plays_from_landing(spark, root)))
    return store.read(jobs.TOP_TRACKS)


def daily_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The stored listening_duration table: plays per day with weekday and ISO week."""
    store = _store(spark)
    store.replace(
        jobs.LISTENING_DURATION, summaries.daily_calendar(plays_from_landing(spark, root))
    )
    return store.read(jobs.LISTENING_DURATION)


def album_summary(spark: SparkSession, root: str) -> DataFrame:
    """Plays, titles, days and first and last play per album and artist (API plays)."""
    return summaries.album_summary(plays_from_landing(spark, root))


# Data quality.


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Number of NULLs in each column of the plays table."""
    return quality.check_not_null(plays_from_landing(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Play keys occurring more than once, reported and never removed."""
    return quality.check_unique(plays_from_landing(spark, root))


def cross_source_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Plays recorded by both the API and the export, as distinct pairs."""
    return overlap.cross_source_duplicates(plays_from_landing(spark, root))


def reconcile_marts(spark: SparkSession, root: str) -> DataFrame:
    """Do the summaries account for every play? Expected and actual totals."""
    # The plays are stored once (month-partitioned) and every summary total reads the table.
    store = _store(spark)
    jobs.write_plays(store, plays_from_landing(spark, root))
    return quality.reconcile_marts(jobs.read_plays(store))


# The export.


def load_export(spark: SparkSession, root: str) -> DataFrame:
    """Replace raw_spotify with the qualifying, typed export plays; return it."""
    store = _store(spark)
    jobs.load_export(store, read_export_records(spark, root))
    return store.read(jobs.RAW_SPOTIFY, schemas.RAW_SPOTIFY)


def export_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: entries read, skips, unknown artists and plays kept."""
    return export.export_load_report(read_export_records(spark, root))


def export_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Export entries whose play length or end time would abort the load."""
    return export.export_bad_records(read_export_records(spark, root))


def export_skip_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per export artist: entries, skips and the skipped fraction."""
    return export.export_skip_rates(read_export_records(spark, root))


def export_listening_time(spark: SparkSession, root: str) -> DataFrame:
    """Actual listening time per day from export play lengths."""
    return export.export_listening_time(raw_spotify_from_landing(spark, root))


def artist_listening_time(spark: SparkSession, root: str) -> DataFrame:
    """Actual listening time per artist from export play lengths."""
    return export.artist_listening_time(raw_spotify_from_landing(spark, root))


# The incremental API load.


def load_scrobbles(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed API run above its mark into a new raw_scrobbles; return it."""
    store = _store(spark)
    jobs.load_scrobbles(store, read_scrobble_records(spark, root))
    return store.read(jobs.RAW_SCROBBLES, schemas.RAW_SCROBBLES)


def scrobble_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed API file: what the incremental load did with its records."""
    return loading.load_report(read_scrobble_records(spark, root))


def late_scrobbles(spark: SparkSession, root: str) -> DataFrame:
    """Dated API records rejected as not newer than their run's mark (quarantined)."""
    store = _store(spark)
    jobs.load_scrobbles(store, read_scrobble_records(spark, root), quarantine=True)
    return jobs.read_late(store)


def recover_late_plays(spark: SparkSession, root: str) -> DataFrame:
    """Late plays that no load has stored, brought back into raw_scrobbles once each."""
    store = _store(spark)
    jobs.load_scrobbles(store, read_scrobble_records(spark, root))
    return jobs.recover_late_plays(store)


def scrobble_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """API records whose epoch text would abort the load."""
    return loading.bad_uts_records(read_scrobble_records(spark, root))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The load mark: the latest API play time stored after all runs."""
    return loading.high_water_mark(loading.loaded_records(read_scrobble_records(spark, root)))


def rebuild_scrobbles_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild raw_scrobbles from every landed run, replacing it whole."""
    store = _store(spark)
    records = read_scrobble_records(spark, root)
    jobs.rebuild_scrobbles(store, records)
    jobs.rebuild_scrobbles(store, records)
    return store.read(jobs.RAW_SCROBBLES, schemas.RAW_SCROBBLES)


# Raw API pages.


def land_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land the track records of raw API pages as JSON Lines; return their columns."""
    landing = workspace_root(spark)
    _, tracks = jobs.land_api_pages(read_api_pages(spark, root), landing)
    return tracks.select(*schemas.PAGE_TRACK_COLUMNS)


def load_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land all fetched pages and load them, fetch by fetch, into a new raw_scrobbles; return it."""
    warehouse = workspace_root(spark)
    page_loads.load_api_pages(read_api_pages(spark, root), warehouse)
    return page_loads.read_loaded_plays(spark, warehouse)


def page_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per API page: declared header values next to the elements it holds."""
    return pages.page_totals(read_api_pages(spark, root))


def fetch_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per API fetch: did its pages deliver the declared tracks and pages?"""
    return pages.fetch_completeness(read_api_pages(spark, root))


def land_new_page_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Land only the API page tracks newer than the stored load mark."""
    raw_scrobbles = loading.loaded_records(read_scrobble_records(spark, root))
    landing = workspace_root(spark)
    _, tracks = jobs.land_new_page_tracks(read_api_pages(spark, root), raw_scrobbles, landing)
    return tracks.select(*schemas.PAGE_TRACK_COLUMNS)


# The pipeline.


def stage_plays(spark: SparkSession, root: str) -> DataFrame:
    """Store raw_scrobbles, raw_spotify and the unified plays table; return plays."""
    store = _store(spark)
    jobs.load_scrobbles(store, read_scrobble_records(spark, root), quarantine=False)
    jobs.load_export(store, read_export_records(spark, root))
    jobs.stage_plays(store)
    return jobs.read_plays(store).select(*schemas.PLAYS.fieldNames())


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily refresh into a new warehouse; return each table's row count."""
    store = _store(spark)
    return jobs.refresh(
        store, read_scrobble_records(spark, root), read_export_records(spark, root)
    )


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Refresh, then copy every table to a shared folder; return the copies' counts."""
    store = _store(spark)
    jobs.refresh(store, read_scrobble_records(spark, root), read_export_records(spark, root))
    return jobs.publish_snapshot(store, workspace_root(spark), jobs.REFRESH_TABLES)
