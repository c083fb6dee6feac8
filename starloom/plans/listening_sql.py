"""Reference SQL (DuckDB dialect) for the listening-lookup and profiling jobs."""

from starloom.plans.arrivals_sql import int_text

UID = int_text("userId")

BASE = f"""
WITH extract AS (
  SELECT *, {UID} AS uid FROM listen_log WHERE artist IS NOT NULL AND artist <> ''
),
session_items AS (
  SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song, length FROM (
    SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY ts DESC, log_file DESC,
             userId DESC, artist DESC NULLS LAST, song DESC NULLS LAST, length DESC NULLS LAST) AS rn
    FROM extract WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL) WHERE rn = 1
),
user_sessions AS (
  SELECT uid AS user_id, sessionId AS session_id, itemInSession AS item_in_session, artist, song,
         firstName AS first_name, lastName AS last_name FROM (
    SELECT *, row_number() OVER (PARTITION BY uid, sessionId, itemInSession ORDER BY ts DESC, log_file DESC,
             userId DESC, artist DESC NULLS LAST, song DESC NULLS LAST, firstName DESC NULLS LAST,
             lastName DESC NULLS LAST) AS rn
    FROM extract WHERE uid IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL) WHERE rn = 1
),
song_listeners AS (
  SELECT song, uid AS user_id, firstName AS first_name, lastName AS last_name FROM (
    SELECT *, row_number() OVER (PARTITION BY song, uid ORDER BY ts DESC, log_file DESC, userId DESC,
             firstName DESC NULLS LAST, lastName DESC NULLS LAST) AS rn
    FROM extract WHERE uid IS NOT NULL AND song IS NOT NULL) WHERE rn = 1
)
"""

SESSION_ITEMS = BASE + "SELECT * FROM session_items"
USER_SESSIONS = BASE + "SELECT * FROM user_sessions"
SONG_LISTENERS = BASE + "SELECT * FROM song_listeners"

SONG_AT_SESSION_ITEM = BASE + """
, chosen AS (SELECT sessionId, itemInSession FROM extract ORDER BY ts, sessionId, itemInSession LIMIT 1)
SELECT artist, song, length FROM session_items s JOIN chosen c
  ON s.session_id = c.sessionId AND s.item_in_session = c.itemInSession
"""

USER_SESSION_PLAYLIST = BASE + """
, chosen AS (
  SELECT uid, sessionId FROM extract WHERE uid IS NOT NULL AND sessionId IS NOT NULL
  GROUP BY uid, sessionId ORDER BY count(*) DESC, uid, sessionId LIMIT 1)
SELECT item_in_session, artist, song, first_name, last_name FROM user_sessions s JOIN chosen c
  ON s.user_id = c.uid AND s.session_id = c.sessionId
ORDER BY item_in_session
"""

LISTENERS_OF_SONG = BASE + """
, chosen AS (
  SELECT song FROM (SELECT DISTINCT song, uid FROM extract WHERE uid IS NOT NULL AND song IS NOT NULL)
  GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
SELECT user_id, first_name, last_name FROM song_listeners WHERE song = (SELECT song FROM chosen)
ORDER BY user_id
"""

TOP_SONG_AUDIENCES = BASE + """
SELECT * FROM song_listeners WHERE song IN (
  SELECT song FROM song_listeners GROUP BY song ORDER BY count(*) DESC, song LIMIT 10)
"""

EVENT_EXTRACT_CSV = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM listen_log WHERE artist IS NOT NULL AND artist <> ''
"""
LISTENING_LOOKUPS_LOAD = EVENT_EXTRACT_CSV

LOG_CSV_PARTITIONED_EXPORT = """
SELECT *, CAST(epoch_ms(ts) AS DATE) AS day FROM listen_log WHERE page = 'NextSong'
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows"
    for t in ("song_files", "listen_log", "arrivals", "city_temperatures", "label_book", "visa_types",
              "visa_posts", "us_states", "airline_codes", "airports", "intl_airports", "zip_codes"))


def _profile(table: str, column: str, is_double: bool = False) -> str:
    value = (f"CASE WHEN {column} = floor({column}) AND abs({column}) < 1e15 "
             f"THEN CAST(CAST({column} AS BIGINT) AS VARCHAR) || '.0' ELSE CAST({column} AS VARCHAR) END"
             if is_double else f"CAST({column} AS VARCHAR)")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, value, count(*) AS rows, "
            f"count(*) / (SELECT count(*) FROM {table}) AS share "
            f"FROM (SELECT {value} AS value FROM {table}) GROUP BY value")


SKEW_PROFILE = " UNION ALL ".join([
    _profile("listen_log", "userId"), _profile("listen_log", "page"), _profile("listen_log", "level"),
    _profile("arrivals", "i94port"), _profile("arrivals", "visatype"), _profile("arrivals", "i94mon", True)])


# Exact distinct counts the approximate jobs are held to (within their allowed error).
SONG_LISTENERS_EXACT = """
SELECT song, artist, CAST(count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS DOUBLE) AS listeners
FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY song, artist
"""
DAILY_ACTIVE_USERS_EXACT = """
SELECT CAST(epoch_ms(ts) AS DATE) AS day, level, CAST(count(DISTINCT userId) AS DOUBLE) AS users
FROM listen_log WHERE userId <> '' GROUP BY 1, 2
"""
