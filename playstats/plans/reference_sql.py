"""Independent SQL statements of the queries in :mod:`playstats.plans.queries`.

Each statement computes, in plain SQL over the landed tables ``scrobble_records``,
``export_records`` and ``api_pages`` (views under those names), what the query of the same name
returns. They are written for DuckDB and serve as a second, independent implementation against
which the Spark jobs are tested. Where the SQL differs in method it is deliberately so: the load
mark, for instance, is a correlated subquery here and a running maximum in Spark.

Approximate queries have no statement: their answers are checked against error bounds instead.
"""

from __future__ import annotations

# Shared steps: landed API records flattened; each run's mark (the largest epoch of any earlier
# run); the loaded raw_scrobbles; the qualifying export plays; the unified plays in Europe/Berlin.
STAGED_PLAYS = """
records AS (
    SELECT batch_id, landed_at, name AS track_name,
           artist."#text" AS artist_name, artist.mbid AS artist_mbid,
           album."#text" AS album_name, album.mbid AS album_mbid,
           CAST(trim("date".uts) AS BIGINT) AS played_at_ts, url
    FROM scrobble_records
),
run_marks AS (
    SELECT r.landed_at,
           (SELECT max(e.played_at_ts) FROM records e WHERE e.landed_at < r.landed_at) AS mark
    FROM (SELECT DISTINCT landed_at FROM records) r
),
classified AS (
    SELECT r.*, m.mark,
           CASE WHEN r.played_at_ts IS NULL THEN 'undated'
                WHEN m.mark IS NOT NULL AND r.played_at_ts <= m.mark THEN 'not_newer'
                ELSE 'appended' END AS status
    FROM records r JOIN run_marks m ON r.landed_at = m.landed_at
),
raw_scrobbles AS (
    SELECT track_name, artist_name, artist_mbid, album_name, album_mbid, played_at_ts, url
    FROM classified WHERE status = 'appended'
),
raw_spotify AS (
    SELECT artistName AS artist_name, trackName AS track_name,
           CAST(trim(msPlayed) AS BIGINT) AS ms_played,
           CAST(CAST(trim(msPlayed) AS BIGINT) AS DOUBLE) / 1000.0 AS seconds_played,
           strptime(endTime, '%Y-%m-%d %H:%M') AS played_at,
           CAST(strptime(endTime, '%Y-%m-%d %H:%M') AS DATE) AS played_date
    FROM export_records
    WHERE CAST(trim(msPlayed) AS BIGINT) > 30000 AND artistName <> 'Unknown Artist'
),
plays AS (
    SELECT track_name, artist_name, album_name, played_at_ts,
           timezone('Europe/Berlin', to_timestamp(played_at_ts)) AS played_at,
           CAST(timezone('Europe/Berlin', to_timestamp(played_at_ts)) AS DATE) AS played_date,
           CAST(NULL AS BIGINT) AS ms_played, 'lastfm' AS source
    FROM raw_scrobbles
    UNION ALL
    SELECT track_name, artist_name, CAST(NULL AS VARCHAR), CAST(epoch(played_at) AS BIGINT),
           played_at, played_date, ms_played, 'spotify'
    FROM raw_spotify
),
in_range AS (SELECT * FROM plays WHERE played_date IS NOT NULL)
"""

# Track elements of raw API pages; a lone object is a list of one.
PAGE_ELEMENTS = """
page_lists AS (
    SELECT page_id, fetch_id, page, perPage, total, totalPages,
           CASE WHEN json_type(track::JSON) = 'OBJECT' THEN [track::JSON]
                ELSE CAST(track::JSON AS JSON[]) END AS elements
    FROM api_pages
),
page_elements AS (
    SELECT page_id, fetch_id, CAST(i AS BIGINT) AS position, elements[i] AS e
    FROM (SELECT *, unnest(range(1, len(elements) + 1)) AS i FROM page_lists)
),
page_tracks AS (
    SELECT page_id, fetch_id, position,
           e->>'name' AS track_name,
           e->'artist'->>'#text' AS artist_name, e->'artist'->>'mbid' AS artist_mbid,
           e->'album'->>'#text' AS album_name, e->'album'->>'mbid' AS album_mbid,
           e->'date'->>'uts' AS uts, e->>'url' AS url,
           coalesce((e->'@attr'->>'nowplaying') = 'true', false) AS now_playing
    FROM page_elements
)
"""


def _kpi_columns(src: str = "") -> str:
    days = "count(DISTINCT played_date)"
    months = "count(DISTINCT date_trunc('month', played_date))"

    def avg(den: str) -> str:
        return (
            f"CASE WHEN {den} > 0 THEN CAST((20 * count(*) + {den}) // (2 * {den}) AS DOUBLE) / 10"
            " END"
        )

    return f"""count(*) AS total_plays,
           count(DISTINCT artist_name) AS unique_artists,
           count(DISTINCT track_name) AS unique_tracks,
           {days} AS active_days,
           {avg(days)} AS avg_per_day,
           {avg(months)} AS avg_per_month"""


TOP_ARTISTS = """
SELECT artist_name, count(*) AS play_count FROM in_range GROUP BY artist_name
ORDER BY play_count DESC, artist_name ASC NULLS LAST LIMIT 20
"""

TOP_TRACKS = """
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, track_name ASC NULLS LAST,
                                     artist_name ASC NULLS LAST) AS BIGINT) AS position,
       track_name, artist_name, play_count,
       CAST(play_count AS DOUBLE) * 100.0 / CAST((SELECT count(*) FROM in_range) AS DOUBLE) AS share
FROM (SELECT track_name, artist_name, count(*) AS play_count FROM in_range GROUP BY ALL)
QUALIFY position <= 50
"""

LEADING_ARTISTS = """
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, artist_name ASC NULLS LAST) AS BIGINT)
         AS position, artist_name
FROM (SELECT artist_name, count(*) AS play_count FROM in_range GROUP BY artist_name)
QUALIFY position <= 5
"""

DAILY_ACTIVITY = """
SELECT played_date, count(*) AS play_count, dayname(played_date) AS day_of_week
FROM in_range GROUP BY played_date
"""

WEEKDAY_HOUR_COUNTS = """
SELECT dayname(played_date) AS day_of_week, CAST(hour(played_at) AS BIGINT) AS hour_of_day,
       count(*) AS play_count
FROM in_range GROUP BY ALL
"""

WEEKDAY_HOUR_MATRIX = (
    """
SELECT d.day_of_week,
"""
    + ",\n".join(
        f"       count(p.played_at) FILTER (WHERE hour(p.played_at) = {h}) AS h{h:02d}"
        for h in range(24)
    )
    + """
FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'),
             (6, 'Saturday'), (7, 'Sunday')) d(dow, day_of_week)
LEFT JOIN in_range p ON isodow(p.played_date) = d.dow
GROUP BY d.dow, d.day_of_week
"""
)

HOURLY_PROFILE = """
SELECT CAST(t.h AS BIGINT) AS hour_of_day, count(p.played_at) AS play_count
FROM range(24) t(h) LEFT JOIN in_range p ON hour(p.played_at) = t.h
GROUP BY t.h
"""

MONTHLY_ARTIST_COUNTS = """
SELECT CAST(date_trunc('month', played_at) AS DATE) AS month, artist_name, count(*) AS play_count
FROM in_range GROUP BY ALL
"""

ARTIST_TREND = """
WITH leaders AS (
    SELECT artist_name FROM in_range GROUP BY artist_name
    ORDER BY count(*) DESC, artist_name ASC NULLS LAST LIMIT 5
)
SELECT CAST(date_trunc('month', p.played_at) AS DATE) AS month, p.artist_name,
       count(*) AS play_count
FROM in_range p JOIN leaders l ON p.artist_name = l.artist_name
GROUP BY ALL
"""

KPIS = f"SELECT {_kpi_columns()} FROM in_range"

KPIS_BY_SOURCE = f"SELECT source, {_kpi_columns()} FROM in_range GROUP BY source"

YEARLY_KPIS = f"""
SELECT CAST(year(played_date) AS BIGINT) AS year, {_kpi_columns()}
FROM in_range GROUP BY year(played_date)
"""

DATE_BOUNDS = "SELECT min(played_date) AS first_day, max(played_date) AS last_day FROM plays"

MONTHLY_PLAYS = """
SELECT CAST(date_trunc('month', played_date) AS DATE) AS month, count(*) AS play_count,
       count(DISTINCT artist_name) AS unique_artists, count(DISTINCT track_name) AS unique_tracks
FROM in_range GROUP BY 1
"""

WEEKLY_PLAYS = """
SELECT CAST(date_trunc('week', played_date) AS DATE) AS week_start,
       CAST(isoyear(played_date) AS BIGINT) AS iso_year,
       CAST(weekofyear(played_date) AS BIGINT) AS iso_week,
       count(*) AS play_count, count(DISTINCT played_date) AS active_days
FROM in_range GROUP BY 1, 2, 3
"""

MONTHLY_SOURCE_COUNTS = """
SELECT CAST(date_trunc('month', played_date) AS DATE) AS month, source, count(*) AS play_count
FROM in_range GROUP BY ALL
"""

NEW_ARTISTS_PER_MONTH = """
WITH firsts AS (
    SELECT artist_name, CAST(date_trunc('month', min(played_date)) AS DATE) AS month
    FROM in_range WHERE artist_name IS NOT NULL GROUP BY artist_name
)
SELECT f.month, count(DISTINCT f.artist_name) AS new_artists, count(*) AS new_artist_plays
FROM firsts f JOIN in_range p
  ON p.artist_name = f.artist_name AND CAST(date_trunc('month', p.played_date) AS DATE) = f.month
GROUP BY f.month
"""

TOP_TRACKS_PER_ARTIST = """
SELECT artist_name,
       CAST(row_number() OVER (PARTITION BY artist_name
                               ORDER BY play_count DESC, track_name ASC NULLS LAST) AS BIGINT)
         AS position,
       track_name, play_count
FROM (SELECT artist_name, track_name, count(*) AS play_count FROM plays
      WHERE artist_name IS NOT NULL GROUP BY ALL)
QUALIFY position <= 3
"""

YEARLY_TOP_ARTISTS = """
SELECT year,
       CAST(row_number() OVER (PARTITION BY year
                               ORDER BY play_count DESC, artist_name ASC NULLS LAST) AS BIGINT)
         AS position,
       artist_name, play_count
FROM (SELECT CAST(year(played_date) AS BIGINT) AS year, artist_name, count(*) AS play_count
      FROM in_range GROUP BY ALL)
QUALIFY position <= 10
"""

_GRID = """
months AS (SELECT DISTINCT CAST(date_trunc('month', played_at) AS DATE) AS month FROM in_range),
artists AS (SELECT DISTINCT artist_name FROM in_range),
cell_counts AS (
    SELECT CAST(date_trunc('month', played_at) AS DATE) AS month, artist_name, count(*) AS n
    FROM in_range GROUP BY ALL
),
grid AS (
    SELECT m.month, a.artist_name, coalesce(c.n, 0) AS play_count
    FROM months m CROSS JOIN artists a
    LEFT JOIN cell_counts c ON c.month = m.month AND c.artist_name = a.artist_name
),
running AS (
    SELECT month, artist_name,
           CAST(sum(play_count) OVER (PARTITION BY artist_name ORDER BY month) AS BIGINT)
             AS cumulative_plays
    FROM grid
)
"""

MONTH_ARTIST_GRID = "WITH" + _GRID + "SELECT month, artist_name, play_count FROM grid"

CUMULATIVE_PLAYS = "WITH" + _GRID + "SELECT month, artist_name, cumulative_plays FROM running"

_RACE = """
WITH leaders AS (
    SELECT artist_name FROM in_range WHERE artist_name IS NOT NULL GROUP BY artist_name
    ORDER BY count(*) DESC, artist_name ASC LIMIT 5
),""" + _GRID.rstrip() + """,
race AS (SELECT r.* FROM running r JOIN leaders l ON r.artist_name = l.artist_name)
"""

ARTIST_RACE = _RACE + "SELECT month, artist_name, cumulative_plays FROM race"

RACE_FRAMES = (
    _RACE
    + """
SELECT strftime(month, '%Y-%m') AS frame, month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY cumulative_plays, artist_name) AS BIGINT)
         AS bar,
       artist_name, cumulative_plays
FROM race
"""
)

RACE_PEAKS = (
    "WITH"
    + _GRID
    + """
SELECT artist_name, max(cumulative_plays) AS peak_plays,
       max(max(cumulative_plays)) OVER () AS overall_peak
FROM running GROUP BY artist_name
"""
)

_PLAY_COLUMNS = [
    "track_name",
    "artist_name",
    "album_name",
    "played_at_ts",
    "played_at",
    "played_date",
    "ms_played",
    "source",
]

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM plays"
    for c in _PLAY_COLUMNS
)

CHECK_UNIQUE = """
SELECT source, played_at_ts, artist_name, track_name, count(*) AS occurrences
FROM plays
WHERE source IS NOT NULL AND played_at_ts IS NOT NULL AND artist_name IS NOT NULL
  AND track_name IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

RECONCILE_MARTS = """
WITH totals AS (
    SELECT count(*) AS all_plays, count(played_date) AS dated FROM plays
)
SELECT check_name, expected, actual, expected = actual AS ok
FROM (
    SELECT 'artist_summary' AS check_name, all_plays AS expected, all_plays AS actual FROM totals
    UNION ALL SELECT 'track_summary', all_plays,
        (SELECT CAST(sum(n) AS BIGINT) FROM (SELECT count(*) AS n FROM plays
                                            GROUP BY track_name, artist_name)) FROM totals
    UNION ALL SELECT 'daily_calendar', all_plays,
        (SELECT CAST(sum(n) AS BIGINT) FROM (SELECT count(*) AS n FROM plays
                                            GROUP BY played_date)) FROM totals
    UNION ALL SELECT 'monthly_artist_counts', dated,
        (SELECT count(*) FROM in_range) FROM totals
    UNION ALL SELECT 'weekday_hour_matrix', dated,
        (SELECT count(*) FROM in_range) FROM totals
)
"""

_SUMMARY = """count(*) AS play_count, count(DISTINCT played_date) AS days_listened,
       min(played_at) AS first_listened, max(played_at) AS last_listened"""

ARTIST_SUMMARY = f"SELECT artist_name, {_SUMMARY} FROM plays GROUP BY artist_name"

TRACK_SUMMARY = f"SELECT track_name, artist_name, {_SUMMARY} FROM plays GROUP BY ALL"

ALBUM_SUMMARY = f"""
SELECT album_name, artist_name, count(DISTINCT track_name) AS distinct_tracks, {_SUMMARY}
FROM plays WHERE source = 'lastfm' GROUP BY album_name, artist_name
"""

DAILY_CALENDAR = """
SELECT played_date, count(*) AS play_count, dayname(played_date) AS day_of_week,
       CAST(weekofyear(played_date) AS BIGINT) AS week_number,
       CAST(date_trunc('week', played_date) AS DATE) AS week_start
FROM plays GROUP BY played_date
"""

LOAD_EXPORT = "SELECT * FROM raw_spotify"

EXPORT_LOAD_REPORT = """
SELECT file_name, count(*) AS rows_read,
       count(*) FILTER (WHERE msPlayed IS NULL OR CAST(trim(msPlayed) AS BIGINT) <= 30000) AS short,
       count(*) FILTER (WHERE artistName IS NULL OR artistName = 'Unknown Artist') AS unknown,
       count(*) FILTER (WHERE CAST(trim(msPlayed) AS BIGINT) > 30000
                          AND artistName <> 'Unknown Artist') AS kept
FROM export_records GROUP BY file_name
"""

EXPORT_BAD_RECORDS = """
SELECT file_name, endTime, artistName, trackName, msPlayed, 'msPlayed' AS problem
FROM export_records
WHERE msPlayed IS NOT NULL AND (NOT regexp_full_match(trim(msPlayed), '[+-]?[0-9]+')
                                OR TRY_CAST(trim(msPlayed) AS BIGINT) IS NULL)
UNION ALL
SELECT file_name, endTime, artistName, trackName, msPlayed, 'endTime'
FROM export_records
WHERE endTime IS NOT NULL
  AND (NOT regexp_full_match(endTime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
       OR try_strptime(endTime, '%Y-%m-%d %H:%M') IS NULL)
"""

EXPORT_SKIP_RATES = """
SELECT artistName AS artist_name, count(*) AS entries,
       count(*) FILTER (WHERE CAST(trim(msPlayed) AS BIGINT) <= 30000) AS skips,
       CAST(count(*) FILTER (WHERE CAST(trim(msPlayed) AS BIGINT) <= 30000) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS skip_rate
FROM export_records
WHERE artistName IS NOT NULL AND msPlayed IS NOT NULL
GROUP BY artistName
"""

EXPORT_LISTENING_TIME = """
SELECT played_date, count(*) AS plays, CAST(sum(ms_played) AS BIGINT) AS ms_played,
       CAST(sum(ms_played) AS DOUBLE) / 3600000.0 AS hours
FROM raw_spotify GROUP BY played_date
"""

ARTIST_LISTENING_TIME = """
SELECT artist_name, count(*) AS plays, CAST(sum(ms_played) AS BIGINT) AS ms_played,
       CAST(sum(ms_played) AS DOUBLE) / 3600000.0 AS hours,
       count(DISTINCT played_date) AS active_days
FROM raw_spotify GROUP BY artist_name
"""

LOAD_SCROBBLES = "SELECT * FROM raw_scrobbles"

SCROBBLE_LOAD_REPORT = """
SELECT batch_id, landed_at, count(*) AS records,
       count(*) FILTER (WHERE status = 'undated') AS undated,
       count(*) FILTER (WHERE status = 'not_newer') AS not_newer,
       count(*) FILTER (WHERE status = 'appended') AS appended,
       any_value(mark) AS mark_before,
       (SELECT max(e.played_at_ts) FROM records e WHERE e.landed_at <= j.landed_at) AS mark_after
FROM classified j GROUP BY batch_id, landed_at
"""

LATE_SCROBBLES = """
SELECT batch_id, landed_at, track_name, artist_name, artist_mbid, album_name, album_mbid,
       played_at_ts, url, mark
FROM classified WHERE status = 'not_newer'
"""

SCROBBLE_BAD_RECORDS = """
SELECT batch_id, landed_at, name, "date".uts AS uts
FROM scrobble_records
WHERE "date".uts IS NOT NULL AND (NOT regexp_full_match(trim("date".uts), '-?[0-9]+')
                                  OR TRY_CAST(trim("date".uts) AS BIGINT) IS NULL)
"""

HIGH_WATER_MARK = "SELECT max(played_at_ts) AS mark FROM raw_scrobbles"

PAGE_TOTALS = """
SELECT p.page_id, p.fetch_id,
       TRY_CAST(trim(p.page) AS BIGINT) AS page, TRY_CAST(trim(p.perPage) AS BIGINT) AS per_page,
       TRY_CAST(trim(p.total) AS BIGINT) AS total,
       TRY_CAST(trim(p.totalPages) AS BIGINT) AS total_pages,
       CAST(len(p.elements) AS BIGINT) AS elements,
       (SELECT count(*) FROM page_tracks t WHERE t.page_id = p.page_id AND t.uts IS NOT NULL)
         AS dated
FROM page_lists p
"""

FETCH_COMPLETENESS = """
WITH per_page AS (
    SELECT p.page_id, p.fetch_id, TRY_CAST(trim(p.total) AS BIGINT) AS total,
           TRY_CAST(trim(p.totalPages) AS BIGINT) AS total_pages,
           len(p.elements) AS elements,
           (SELECT count(*) FROM page_tracks t WHERE t.page_id = p.page_id AND t.uts IS NOT NULL)
             AS dated
    FROM page_lists p
)
SELECT fetch_id, max(total) AS declared_total, max(total_pages) AS declared_pages,
       count(*) AS pages_found, CAST(sum(dated) AS BIGINT) AS dated_found,
       CAST(sum(elements - dated) AS BIGINT) AS now_playing_found,
       coalesce(CAST(sum(dated) AS BIGINT) = max(total)
                AND count(*) = greatest(max(total_pages), 1), false) AS complete
FROM per_page GROUP BY fetch_id
"""

LAND_API_PAGES = "SELECT * FROM page_tracks"

LAND_NEW_PAGE_TRACKS = """
SELECT * FROM page_tracks
WHERE uts IS NOT NULL
  AND ((SELECT max(played_at_ts) FROM raw_scrobbles) IS NULL
       OR CAST(trim(uts) AS BIGINT) > (SELECT max(played_at_ts) FROM raw_scrobbles))
"""

STAGE_PLAYS = "SELECT * FROM plays"

_TABLE_COUNTS = """
WITH daily AS (SELECT played_date FROM plays GROUP BY played_date),
     artists AS (SELECT artist_name FROM plays GROUP BY artist_name),
     tracks AS (SELECT track_name, artist_name FROM plays GROUP BY ALL)
SELECT 'raw_scrobbles' AS table_name, (SELECT count(*) FROM raw_scrobbles) AS row_count
UNION ALL SELECT 'raw_spotify', (SELECT count(*) FROM raw_spotify)
UNION ALL SELECT 'plays', (SELECT count(*) FROM plays)
UNION ALL SELECT 'top_artists', (SELECT count(*) FROM artists)
UNION ALL SELECT 'top_tracks', (SELECT count(*) FROM tracks)
UNION ALL SELECT 'listening_duration', (SELECT count(*) FROM daily)
"""

DAILY_REFRESH = _TABLE_COUNTS
PUBLISH_SNAPSHOT = _TABLE_COUNTS
REBUILD_SCROBBLES_FROM_LANDING = LOAD_SCROBBLES

# Streams end equal to their batch counterparts.
STREAM_SCROBBLES = LOAD_SCROBBLES
STREAM_EXPORT = LOAD_EXPORT
STREAM_PLAYS = STAGE_PLAYS
STREAM_ARTIST_COUNTS = "SELECT artist_name, count(*) AS play_count FROM plays GROUP BY artist_name"
STREAM_DAILY_COUNTS = "SELECT played_date, count(*) AS play_count FROM plays GROUP BY played_date"
STREAM_KPIS = KPIS

LISTENING_SESSIONS = """
WITH ordered AS (
    SELECT played_at_ts, artist_name,
           lag(played_at_ts) OVER (ORDER BY played_at_ts) AS prev
    FROM plays WHERE played_at_ts IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR played_at_ts - prev > 1800 THEN 1 ELSE 0 END)
                OVER (ORDER BY played_at_ts RANGE UNBOUNDED PRECEDING) AS session_id
    FROM ordered
)
SELECT min(played_at_ts) AS session_start, max(played_at_ts) AS session_end, count(*) AS plays,
       CAST(max(played_at_ts) - min(played_at_ts) AS DOUBLE) / 60.0 AS minutes,
       count(DISTINCT artist_name) AS artists
FROM numbered GROUP BY session_id
"""

ARTIST_STREAKS = """
WITH days AS (
    SELECT DISTINCT artist_name, played_date FROM plays
    WHERE artist_name IS NOT NULL AND played_date IS NOT NULL
),
islands AS (
    SELECT artist_name, played_date,
           played_date - CAST(row_number() OVER (PARTITION BY artist_name ORDER BY played_date)
                              AS INTEGER) AS island
    FROM days
),
runs AS (
    SELECT artist_name, count(*) AS length, min(played_date) AS streak_start,
           max(played_date) AS streak_end
    FROM islands GROUP BY artist_name, island
)
SELECT artist_name, CAST(sum(length) OVER (PARTITION BY artist_name) AS BIGINT) AS active_days,
       length AS longest_streak, streak_start, streak_end
FROM runs
QUALIFY row_number() OVER (PARTITION BY artist_name ORDER BY length DESC, streak_start) = 1
"""

WEEKLY_ARTIST_RANKINGS = """
WITH ranked AS (
    SELECT CAST(date_trunc('week', played_date) AS DATE) AS week_start, artist_name,
           count(*) AS play_count
    FROM in_range GROUP BY ALL
),
top AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week_start
                                      ORDER BY play_count DESC, artist_name ASC NULLS LAST)
                   AS BIGINT) AS position
    FROM ranked QUALIFY position <= 10
)
SELECT t.week_start, t.position, t.artist_name, t.play_count,
       p.position AS previous_position, p.position - t.position AS change
FROM top t LEFT JOIN top p
  ON p.week_start = t.week_start - INTERVAL 7 DAY
 AND p.artist_name IS NOT DISTINCT FROM t.artist_name
"""

CROSS_SOURCE_DUPLICATES = """
WITH api AS (
    SELECT artist_name, track_name, played_at_ts, count(*) AS copies
    FROM plays WHERE source = 'lastfm' GROUP BY ALL
),
export AS (
    SELECT artist_name, track_name, played_at_ts, ms_played, count(*) AS copies
    FROM plays WHERE source = 'spotify' AND played_at_ts IS NOT NULL GROUP BY ALL
)
SELECT a.artist_name, a.track_name, a.played_at_ts AS api_played_at_ts,
       e.played_at_ts AS export_played_at_ts, e.ms_played,
       e.played_at_ts - a.played_at_ts AS offset_seconds,
       a.copies AS api_copies, e.copies AS export_copies
FROM api a JOIN export e
  ON a.artist_name = e.artist_name AND a.track_name = e.track_name
 AND a.played_at_ts >= e.played_at_ts - e.ms_played / 1000.0 - 60
 AND a.played_at_ts <= e.played_at_ts + 60
"""

LOAD_API_PAGES = """
WITH fetches AS (
    SELECT fetch_id, min(fetched_at) AS fetched_at FROM api_pages GROUP BY fetch_id
),
elements AS (
    SELECT t.*, f.fetched_at, CAST(t.uts AS BIGINT) AS played_at_ts
    FROM page_tracks t JOIN fetches f ON t.fetch_id = f.fetch_id
),
newest AS (
    SELECT fetched_at, fetch_id, max(played_at_ts) AS newest FROM elements GROUP BY ALL
),
marks AS (
    SELECT f.fetch_id, (SELECT max(e.newest) FROM newest e
                        WHERE (e.fetched_at, e.fetch_id) < (f.fetched_at, f.fetch_id)) AS mark
    FROM fetches f
)
SELECT track_name, artist_name, artist_mbid, album_name, album_mbid, played_at_ts, url
FROM elements e JOIN marks m ON e.fetch_id = m.fetch_id
WHERE played_at_ts > m.mark OR (m.mark IS NULL AND played_at_ts IS NOT NULL)
"""

RECOVER_LATE_PLAYS = """
WITH late AS (SELECT * FROM classified WHERE status = 'not_newer'),
lost AS (
    SELECT * FROM late l WHERE NOT EXISTS (
        SELECT 1 FROM raw_scrobbles r WHERE r.played_at_ts = l.played_at_ts
        AND r.track_name IS NOT DISTINCT FROM l.track_name
        AND r.artist_name IS NOT DISTINCT FROM l.artist_name)
),
numbered AS (
    SELECT *, count(*) OVER play AS deliveries, row_number() OVER (play ORDER BY landed_at,
        artist_mbid NULLS LAST, album_name NULLS LAST, album_mbid NULLS LAST, url NULLS LAST) AS nth
    FROM lost WINDOW play AS (PARTITION BY played_at_ts, track_name, artist_name)
)
SELECT track_name, artist_name, artist_mbid, album_name, album_mbid, played_at_ts, url, landed_at,
       deliveries
FROM numbered WHERE nth = 1
"""

MERGED_HISTORY = """
WITH numbered AS (SELECT row_number() OVER () AS id, * FROM plays),
pairs AS (
    SELECT a.id AS api_id, e.id AS export_id, e.ms_played
    FROM numbered a JOIN numbered e
      ON a.source = 'lastfm' AND e.source = 'spotify'
     AND a.artist_name = e.artist_name AND a.track_name = e.track_name
     AND epoch_ms(a.played_at) >= epoch_ms(e.played_at) - e.ms_played - 60000
     AND epoch_ms(a.played_at) <= epoch_ms(e.played_at) + 60000
)
SELECT track_name, artist_name, album_name, played_at_ts, played_at, played_date,
       CASE WHEN source = 'lastfm' THEN (SELECT max(ms_played) FROM pairs WHERE api_id = id)
            ELSE ms_played END AS ms_played, source
FROM numbered WHERE id NOT IN (SELECT export_id FROM pairs)
"""

RESOLVE_ARTISTS = """
WITH spellings AS (
    SELECT artist_name, artist_mbid FROM raw_scrobbles WHERE artist_name IS NOT NULL
    UNION ALL SELECT artist_name, NULL FROM raw_spotify WHERE artist_name IS NOT NULL
),
names AS (SELECT artist_name, count(*) AS play_count FROM spellings GROUP BY artist_name),
tags AS (
    SELECT artist_name, 'name ' || lower(trim(artist_name, ' ')) AS tag FROM names
    UNION SELECT artist_name, 'id ' || artist_mbid FROM spellings WHERE artist_mbid <> ''
),
links AS (SELECT DISTINCT a.artist_name AS a, b.artist_name AS b FROM tags a JOIN tags b USING (tag)),
same AS (SELECT a, b FROM links UNION SELECT s.a, l.b FROM same s JOIN links l ON s.b = l.a)
SELECT n.artist_name, n.play_count,
       (SELECT o.artist_name FROM same s JOIN names o ON s.b = o.artist_name
        WHERE s.a = n.artist_name ORDER BY o.play_count DESC, o.artist_name LIMIT 1) AS main_name,
       (SELECT count(*) FROM same s WHERE s.a = n.artist_name) AS spellings
FROM names n
"""

ARTIST_TRANSITIONS = """
WITH steps AS (
    SELECT artist_name, played_at_ts, lead(artist_name) OVER later AS next_artist,
           lead(played_at_ts) OVER later AS next_ts
    FROM raw_scrobbles WHERE artist_name IS NOT NULL
    WINDOW later AS (ORDER BY played_at_ts, artist_name)
)
SELECT artist_name, next_artist, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist_name) AS share
FROM steps WHERE next_ts - played_at_ts <= 1800 GROUP BY artist_name, next_artist
"""

ARTIST_RETENTION = """
WITH monthly AS (
    SELECT artist_name, date_trunc('month', played_date)::DATE AS month, count(*) AS n
    FROM in_range WHERE artist_name IS NOT NULL GROUP BY ALL
),
firsts AS (SELECT artist_name, min(month) AS cohort FROM monthly GROUP BY artist_name),
sizes AS (SELECT cohort, count(*) AS cohort_artists FROM firsts GROUP BY cohort),
months AS (SELECT DISTINCT month FROM monthly)
SELECT s.cohort, m.month, date_diff('month', s.cohort, m.month) AS months_since, s.cohort_artists,
       count(p.artist_name) AS active_artists, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS play_count,
       count(p.artist_name) / s.cohort_artists AS retention
FROM sizes s JOIN months m ON m.month >= s.cohort
LEFT JOIN (monthly JOIN firsts USING (artist_name)) p ON p.cohort = s.cohort AND p.month = m.month
GROUP BY s.cohort, m.month, s.cohort_artists
"""

_USES_PAGES = {
    "PAGE_TOTALS",
    "FETCH_COMPLETENESS",
    "LAND_API_PAGES",
    "LAND_NEW_PAGE_TRACKS",
    "LOAD_API_PAGES",
}


def _merge(prefix_ctes: list[str], body: str) -> str:
    body = body.strip()
    ctes = ",\n".join(c.strip() for c in prefix_ctes)
    if body.upper().startswith("WITH"):
        return f"WITH RECURSIVE {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def statement(name: str) -> str:
    """The complete SQL statement of the query ``name``, with its shared steps in front."""
    key = name.upper()
    body = globals()[key]
    ctes = [STAGED_PLAYS]
    if key in _USES_PAGES:
        ctes.append(PAGE_ELEMENTS)
    return _merge(ctes, body)


NAMES = sorted(
    k.lower()
    for k, v in list(globals().items())
    if k.isupper() and not k.startswith("_") and isinstance(v, str)
    and k not in {"STAGED_PLAYS", "PAGE_ELEMENTS"}
)
