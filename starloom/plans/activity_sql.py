"""Reference SQL for the reports on change over time."""

USER_LEVEL_CHANGES = """
WITH e AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, level, lag(level) OVER (
             PARTITION BY TRY_CAST(userId AS INTEGER) ORDER BY ts, sessionId, itemInSession, log_file, level) AS before
           FROM listen_log WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL)
SELECT user_id, make_timestamp(ts * 1000) AS changed_at, before AS from_level, level AS to_level
FROM e WHERE before <> level"""

LISTENER_PROFILES = """
WITH e AS (SELECT DISTINCT *, TRY_CAST(userId AS INTEGER) AS user_id FROM listen_log WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL),
     l AS (SELECT user_id, level FROM e QUALIFY row_number() OVER (
             PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC, log_file DESC, level DESC) = 1),
     s AS (SELECT user_id, count(*) AS songs FROM (SELECT DISTINCT user_id, artist, song FROM e
             WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) GROUP BY user_id)
SELECT user_id, any_value(l.level) AS level, make_timestamp(min(ts) * 1000) AS first_seen, make_timestamp(max(ts) * 1000) AS last_seen,
       count(DISTINCT make_timestamp(ts * 1000)::DATE) AS active_days, count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (page = 'NextSong') AS plays, coalesce(sum(length) FILTER (page = 'NextSong'), 0)::DOUBLE AS listened_seconds,
       coalesce(any_value(s.songs), 0) AS songs, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, bool_or(page = 'Cancellation Confirmation') AS cancelled
FROM e JOIN l USING (user_id) LEFT JOIN s USING (user_id) GROUP BY user_id"""

WEEKLY_LISTENER_RETENTION = """
WITH a AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS u, date_trunc('week', make_timestamp(ts * 1000))::DATE AS w
           FROM listen_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
     f AS (SELECT u, min(w) AS c FROM a GROUP BY u),
     n AS (SELECT c, count(*) AS cohort_users FROM f GROUP BY c),
     g AS (SELECT c, cohort_users, unnest(generate_series(0, ((SELECT max(w) FROM a) - c) // 7)) AS k FROM n)
SELECT g.c AS cohort_week, k::INTEGER AS weeks_later, cohort_users, count(s.u) AS users,
       count(s.u) / cohort_users AS share
FROM g LEFT JOIN (SELECT u, c, w FROM a JOIN f USING (u)) s ON s.c = g.c AND s.w = g.c + 7 * k::INTEGER
GROUP BY g.c, k, cohort_users"""

SONGS_PLAYED_NEXT = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
     n AS (SELECT artist, song, lead(artist) OVER s AS next_artist, lead(song) OVER s AS next_song FROM p
           WINDOW s AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, log_file, artist, song)),
     c AS (SELECT *, count(*) AS plays FROM n WHERE next_song IS NOT NULL
             AND NOT (artist = next_artist AND song = next_song) GROUP BY ALL)
SELECT artist, song, row_number() OVER (PARTITION BY artist, song ORDER BY plays DESC, next_artist, next_song)::INTEGER AS rank,
       next_artist, next_song, plays
FROM c QUALIFY rank <= 10"""
