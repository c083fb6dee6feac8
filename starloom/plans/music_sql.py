"""Reference SQL (DuckDB dialect) for the music jobs; see ``arrivals_sql`` for conventions."""

from starloom.plans.arrivals_sql import int_text

UID = int_text("userId")
# Play order, then the remaining fields as tie-breaks (NULLs first, as Spark sorts).
PLAY_ORDER = ("ts, sessionId, itemInSession, userId, log_file, artist NULLS FIRST, song NULLS FIRST, "
              "length NULLS FIRST, auth NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST, "
              "gender NULLS FIRST, level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST, "
              "registration NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST")
SPLIT_MS = 1623801600000  # 2021-06-16 00:00 UTC

BASE = f"""
WITH plays AS (
  SELECT *, {UID} AS uid FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')
),
songs5 AS (SELECT DISTINCT song_id, title, artist_id, artist_name, duration FROM song_files),
first_songs AS (
  SELECT title, artist_name, duration, song_id, artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY title, artist_name, duration ORDER BY song_id, artist_id) AS rn
    FROM songs5) WHERE rn = 1
),
first_matched AS (
  SELECT p.*, s.song_id, s.artist_id FROM plays p
  LEFT JOIN first_songs s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
),
left_matched AS (
  SELECT p.*, s.song_id, s.artist_id FROM plays p
  LEFT JOIN songs5 s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
),
user_plays AS (
  SELECT uid AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         ts, sessionId, itemInSession, log_file
  FROM plays WHERE uid IS NOT NULL
),
user_events AS (
  SELECT {UID} AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         ts, sessionId, itemInSession, log_file
  FROM listen_log WHERE {UID} IS NOT NULL
)
"""

_HASH = ("md5(CAST(sessionId AS VARCHAR) || strftime(epoch_ms((ts // 1000) * 1000), '%Y-%m-%d %H:%M:%S'))")
_SECOND = "epoch_ms((ts // 1000) * 1000)"
_FACT_TAIL = "uid AS user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent"

DIM_SONGS = """
SELECT song_id, title, artist_id, nullif(year, 0) AS year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY song_file, duration NULLS LAST, year NULLS LAST,
                                title NULLS FIRST, artist_id NULLS FIRST) AS rn
  FROM song_files WHERE song_id IS NOT NULL)
WHERE rn = 1
"""

DIM_ARTISTS = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_file, song_id, artist_name NULLS FIRST,
                                artist_location NULLS FIRST, artist_latitude NULLS FIRST,
                                artist_longitude NULLS FIRST) AS rn
  FROM song_files WHERE artist_id IS NOT NULL)
WHERE rn = 1
"""

_LATEST = """row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
   log_file DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST,
   level DESC NULLS LAST)"""
_EARLIEST = """row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, log_file,
   first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, level NULLS FIRST)"""

DIM_USERS = BASE + f"""
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT *, {_LATEST} AS rn FROM user_events) WHERE rn = 1
"""

USERS_DISTINCT_LEVELS = BASE + """
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM user_plays
"""

DIM_TIME = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

TIME_TEXT_FORMS = """
SELECT ts, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS start_text, strftime(epoch_ms(ts), '%Y-%m-%d') AS date_text,
       strftime(epoch_ms(ts), '%H-%M-%S') AS time_text, strftime(epoch_ms(ts), '%a') AS weekday_name
FROM (SELECT DISTINCT ts FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL)
"""

STAGE_SONG_FILES = """
SELECT num_songs, substr(artist_id, 1, 255) AS artist_id, artist_latitude, artist_longitude,
       substr(artist_location, 1, 2000) AS artist_location, substr(artist_name, 1, 2000) AS artist_name,
       substr(song_id, 1, 255) AS song_id, substr(title, 1, 1000) AS title, duration, year
FROM song_files
"""

STAGE_LISTEN_EVENTS = f"""
SELECT substr(artist, 1, 1000) AS artist, substr(auth, 1, 255) AS auth, substr(firstName, 1, 255) AS first_name,
       substr(gender, 1, 10) AS gender, itemInSession AS item_in_session, substr(lastName, 1, 255) AS last_name,
       length, substr(level, 1, 255) AS level, substr(location, 1, 255) AS location, substr(method, 1, 10) AS method,
       substr(page, 1, 255) AS page, registration, sessionId AS session_id, substr(song, 1, 255) AS song, status, ts,
       substr(userAgent, 1, 1000) AS user_agent, {UID} AS user_id
FROM listen_log
"""

SONGPLAYS_FIRST_MATCH = BASE + f"""
SELECT row_number() OVER (ORDER BY {PLAY_ORDER}) AS songplay_id, epoch_ms(ts) AS start_time, {_FACT_TAIL}
FROM first_matched
"""

SONGPLAYS_LEFT_MATCH = BASE + f"""
SELECT {_HASH} AS songplay_id, {_SECOND} AS start_time, {_FACT_TAIL} FROM left_matched
"""

SONGPLAYS_WHOLE_SECOND_MATCH = BASE + f"""
SELECT {_HASH} AS songplay_id, {_SECOND} AS start_time, {_FACT_TAIL}
FROM plays p LEFT JOIN songs5 s
  ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
"""

SONGPLAY_SERIAL_IDS = BASE + f"""
SELECT row_number() OVER (ORDER BY {PLAY_ORDER}) AS songplay_id, epoch_ms(ts) AS start_time, uid AS user_id,
       sessionId AS session_id, itemInSession AS item_in_session
FROM plays
"""

SONGPLAY_HASH_IDS = BASE + f"""
SELECT {_HASH} AS songplay_id, {_SECOND} AS start_time, uid AS user_id, sessionId AS session_id,
       itemInSession AS item_in_session
FROM plays
"""

USERS_INSERT_IGNORE = BASE + f"""
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT *, {_EARLIEST} AS rn FROM user_plays) WHERE rn = 1
"""

USERS_LEVEL_UPSERT = BASE + f"""
SELECT f.user_id, f.first_name, f.last_name, f.gender, l.level FROM
  (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession,
       log_file, first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST) AS rn FROM user_plays)
   WHERE rn = 1) f
JOIN
  (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC,
       itemInSession DESC, log_file DESC, level DESC NULLS LAST) AS rn FROM user_plays) WHERE rn = 1) l
ON f.user_id = l.user_id
"""

USERS_MERGE_STAGED = BASE + f"""
, stored AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT *, {_LATEST} AS rn FROM user_events WHERE ts < {SPLIT_MS}) WHERE rn = 1
), batch AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT *, {_LATEST} AS rn FROM user_events WHERE ts >= {SPLIT_MS}) WHERE rn = 1
)
SELECT s.user_id, s.first_name, s.last_name, s.gender,
       CASE WHEN b.level IS NOT NULL AND s.level IS NOT NULL AND b.level <> s.level THEN b.level ELSE s.level END
         AS level
FROM stored s LEFT JOIN batch b ON s.user_id = b.user_id
UNION ALL
SELECT * FROM batch b WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.user_id = b.user_id)
"""

MUSIC_ROWWISE_LOAD = SONGPLAYS_FIRST_MATCH
MUSIC_HOURLY_CHECKED_LOAD = SONGPLAYS_LEFT_MATCH
USERS_STREAM_UPSERT = USERS_LEVEL_UPSERT

_PLAY_ROWS = ("epoch_ms(ts) AS start_time, uid AS user_id, level, song_id, artist_id, sessionId AS session_id, "
              "itemInSession AS item_in_session, location, userAgent AS user_agent")

SONGPLAYS_NEW_FILES_STREAM = BASE + f"SELECT {_PLAY_ROWS} FROM first_matched"

SONGPLAYS_SLICE_BACKFILL = BASE + f"""
SELECT {_PLAY_ROWS} FROM first_matched
WHERE epoch_ms(ts) >= TIMESTAMP '2021-06-10 00:00:00' AND epoch_ms(ts) < TIMESTAMP '2021-06-12 00:00:00'
"""

_MUSIC_TABLES = f"""
, users_t AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM user_plays),
songs_t AS ({DIM_SONGS}),
artists_t AS ({DIM_ARTISTS}),
time_t AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL),
songplays_t AS (SELECT {_HASH} AS songplay_id, {_SECOND} AS start_time FROM left_matched)
"""

EXPECTED_COUNT_CHECKS = BASE + _MUSIC_TABLES + """
SELECT table_name, check_name, observed, CAST(0 AS BIGINT) AS expected, observed = 0 AS passed FROM (
  SELECT 'users' AS table_name, 'null_user_id' AS check_name,
         (SELECT count(*) FROM users_t WHERE user_id IS NULL) AS observed
  UNION ALL SELECT 'songs', 'null_song_id', (SELECT count(*) FROM songs_t WHERE song_id IS NULL)
  UNION ALL SELECT 'artists', 'null_artist_id', (SELECT count(*) FROM artists_t WHERE artist_id IS NULL)
  UNION ALL SELECT 'time', 'null_start_time', (SELECT count(*) FROM time_t WHERE start_time IS NULL)
  UNION ALL SELECT 'songplays', 'null_start_time', (SELECT count(*) FROM songplays_t WHERE start_time IS NULL))
"""


def _violations(name: str, table: str, key: str) -> str:
    return (f"SELECT '{name}' AS table_name, 'unique' AS \"constraint\", "
            f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} "
            f"HAVING count(*) > 1)) AS violations "
            f"UNION ALL SELECT '{name}', 'not_null', (SELECT count(*) FROM {table} WHERE {key} IS NULL)")


CONSTRAINT_CHECKS = BASE + _MUSIC_TABLES + "SELECT * FROM (" + " UNION ALL ".join([
    _violations("users", "users_t", "user_id"), _violations("songs", "songs_t", "song_id"),
    _violations("artists", "artists_t", "artist_id"), _violations("time", "time_t", "start_time"),
    _violations("songplays", "songplays_t", "songplay_id")]) + ")"

# Song plays whose ids are open: every column but the id, to compare with the job's other columns.
SONGPLAYS_EXACT_MATCH_ROWS = BASE + f"""
SELECT {_SECOND} AS start_time, {_FACT_TAIL}
FROM plays p JOIN songs5 s
  ON substr(p.song, 1, 255) = substr(s.title, 1, 1000) AND p.artist = s.artist_name AND p.length = s.duration
"""
MUSIC_WAREHOUSE_LOAD_ROWS = SONGPLAYS_EXACT_MATCH_ROWS

SONGPLAYS_TITLE_ARTIST_MATCH_ROWS = BASE + f"""
SELECT epoch_ms(ts) AS start_time, {_FACT_TAIL}, CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
       CAST(month(epoch_ms(ts)) AS INTEGER) AS month
FROM plays p LEFT JOIN (SELECT DISTINCT song_id, title, artist_id, artist_name FROM song_files) s
  ON p.song = s.title AND p.artist = s.artist_name
"""
MUSIC_LAKE_LOAD_ROWS = SONGPLAYS_TITLE_ARTIST_MATCH_ROWS

SONGPLAY_UNIQUE_IDS_ROWS = BASE + """
SELECT epoch_ms(ts) AS start_time, uid AS user_id, sessionId AS session_id, itemInSession AS item_in_session
FROM plays
"""

HOURLY_PLAY_COUNTS = BASE + """
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, level, count(*) AS plays FROM plays GROUP BY 1, 2
"""

SONGPLAY_MATCH_RATES = BASE + """
, flags AS (
  SELECT EXISTS (SELECT 1 FROM song_files s WHERE s.title = p.song AND s.artist_name = p.artist
                 AND s.duration = p.length) AS exact,
         EXISTS (SELECT 1 FROM song_files s WHERE s.title = p.song AND s.artist_name = p.artist
                 AND round(s.duration) = round(p.length)) AS whole_seconds,
         EXISTS (SELECT 1 FROM song_files s WHERE s.title = p.song AND s.artist_name = p.artist) AS title_artist
  FROM plays p)
SELECT rule, matched, plays, matched / plays AS rate FROM (
  SELECT 'exact' AS rule, count(*) FILTER (WHERE exact) AS matched, count(*) AS plays FROM flags
  UNION ALL SELECT 'whole_seconds', count(*) FILTER (WHERE whole_seconds), count(*) FROM flags
  UNION ALL SELECT 'title_artist', count(*) FILTER (WHERE title_artist), count(*) FROM flags)
"""

LATE_LOG_ROWS = """
WITH r AS (
  SELECT strptime(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})/events-(\\d{2})', 1) || ' '
                  || regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})/events-(\\d{2})', 2), '%Y-%m-%d %H') AS file_hour,
         date_trunc('hour', epoch_ms(ts)) AS event_hour
  FROM listen_log WHERE regexp_matches(log_file, '\\d{4}-\\d{2}-\\d{2}/events-\\d{2}'))
SELECT CAST(file_hour AS DATE) AS file_day, count(*) AS rows,
       count(*) FILTER (WHERE file_hour > event_hour) AS late_rows,
       CAST(max(greatest(epoch(file_hour) - epoch(event_hour), 0) / 3600) AS INTEGER) AS max_late_hours
FROM r GROUP BY 1
"""

TOP_PLAYED_SONGS = BASE + f"""
, counted AS (SELECT song_id, count(*) AS plays FROM first_matched WHERE song_id IS NOT NULL GROUP BY song_id),
titles AS ({DIM_SONGS})
SELECT c.song_id, t.title, c.plays FROM counted c LEFT JOIN titles t ON c.song_id = t.song_id
ORDER BY c.plays DESC, c.song_id LIMIT 10
"""
