"""Music-listening star schema: song plays with users, songs, artists and time.

Inputs are song metadata records (one per song file) and app activity logs
(one row per event; ``page = 'NextSong'`` marks a play). Logs carry no song
or artist id, so plays are matched to songs by title, artist name and
duration, under one of several matching rules.

Scale: the activity log is the largest input and the song catalog also
grows, so neither is broadcast by hand; Spark broadcasts the catalog only
while its size estimate is under the threshold, and otherwise sort-merge
joins with adaptive skew splitting (hot songs are Zipf-skewed). Users are
skewed too (one user may hold a large share of events); every per-user
choice is a ``min_by``/``max_by`` aggregate, combined within each task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    calendar_parts,
    epoch_ms_to_timestamp,
    epoch_ms_to_whole_second,
    int_text,
    md5_session_second,
    truncate,
)
from starloom.operators.dedup import first_per_key, last_per_key, nulls_last
from starloom.operators.ids import dense_ids, unique_ids
from starloom.operators.joins import first_match_table, join_first_match

PLAY_PAGE = "NextSong"
# Order that numbers plays: time, then position, then who and which file.
PLAY_ORDER = ["ts", "sessionId", "itemInSession", "userId", "log_file"]
# The remaining log fields break the rare ties of PLAY_ORDER, so numbering is repeatable.
PLAY_TIE_BREAK = ["artist", "song", "length", "auth", "firstName", "lastName", "gender", "level", "location",
                  "method", "page", "registration", "status", "userAgent"]
# Order that decides a user's first and last event.
USER_EVENT_ORDER = ["ts", "sessionId", "itemInSession", "log_file"]
# Staging widths (characters) of the song staging table.
SONG_STAGE_WIDTHS = {"artist_id": 255, "song_id": 255, "title": 1000, "artist_location": 2000, "artist_name": 2000}
# Staging widths (characters) of the event staging table, by staged column name.
EVENT_STAGE_WIDTHS = {"artist": 1000, "user_agent": 1000, "gender": 10, "method": 10, "auth": 255,
                      "first_name": 255, "last_name": 255, "level": 255, "location": 255, "page": 255,
                      "song": 255}

SONG_STAGE_COLUMNS = ["num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
                      "artist_name", "song_id", "title", "duration", "year"]
# Staged event columns and the log fields they come from.
EVENT_STAGE_SOURCES = {"artist": "artist", "auth": "auth", "first_name": "firstName", "gender": "gender",
                       "item_in_session": "itemInSession", "last_name": "lastName", "length": "length",
                       "level": "level", "location": "location", "method": "method", "page": "page",
                       "registration": "registration", "session_id": "sessionId", "song": "song",
                       "status": "status", "ts": "ts", "user_agent": "userAgent", "user_id": "userId"}

SONGPLAY_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                    "location", "user_agent"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def user_id(c="userId") -> Column:
    """The log's text user id as an integer; NULL for '' or non-integer text."""
    return int_text(c)


def plays(log: DataFrame) -> DataFrame:
    """Song plays: ``NextSong`` events, rows repeated whole counted once."""
    return log.where(F.col("page") == PLAY_PAGE).distinct()


def songs_catalog(song_files: DataFrame, with_duration: bool = True) -> DataFrame:
    """Distinct (song_id, title, artist_id, artist_name[, duration]) rows to match plays against."""
    cols = ["song_id", "title", "artist_id", "artist_name"] + (["duration"] if with_duration else [])
    return song_files.select(*cols).distinct()


# ---------------------------------------------------------------- dimensions

def dim_songs(song_files: DataFrame, year_zero_is_null: bool = True) -> DataFrame:
    """One row per song id: the row of the least song file, then duration, then year."""
    order = ["song_file", *nulls_last("duration"), *nulls_last("year")]
    first = first_per_key(song_files.where(F.col("song_id").isNotNull()), ["song_id"], order,
                          keep=["title", "artist_id", "year", "duration"])
    year = F.nullif(F.col("year"), F.lit(0)) if year_zero_is_null else F.col("year")
    return first.select("song_id", "title", "artist_id", year.alias("year"), "duration")


def dim_artists(song_files: DataFrame) -> DataFrame:
    """One row per artist id: the row of the least song file, then song id."""
    first = first_per_key(song_files.where(F.col("artist_id").isNotNull()), ["artist_id"],
                          ["song_file", "song_id"],
                          keep=["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return first.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def _named_users(df: DataFrame) -> DataFrame:
    return df.select("user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                     "gender", "level")


def dim_users(log: DataFrame) -> DataFrame:
    """One row per user id with the values of the user's latest event (any page)."""
    events = log.withColumn("user_id", user_id()).where(F.col("user_id").isNotNull())
    latest = last_per_key(events, ["user_id"], [*USER_EVENT_ORDER, "firstName"],
                          keep=["firstName", "lastName", "gender", "level"])
    return _named_users(latest)


def users_distinct_levels(log: DataFrame) -> DataFrame:
    """Distinct user attribute combinations seen on plays: one row per level a user held."""
    p = log.where(F.col("page") == PLAY_PAGE).withColumn("user_id", user_id())
    return _named_users(p.where(F.col("user_id").isNotNull())).distinct()


def dim_time(log: DataFrame, weekday_style: str = "monday0", whole_seconds: bool = False,
             all_events: bool = False) -> DataFrame:
    """Each distinct play start time with hour, day, ISO week, month, year and weekday."""
    events = log if all_events else log.where(F.col("page") == PLAY_PAGE)
    to_ts = epoch_ms_to_whole_second if whole_seconds else epoch_ms_to_timestamp
    starts = events.select(to_ts("ts").alias("start_time")).where(F.col("start_time").isNotNull()).distinct()
    parts = calendar_parts("start_time", weekday_style)
    return starts.select("start_time", *[v.alias(k) for k, v in parts.items()])


def time_text_forms(log: DataFrame) -> DataFrame:
    """Each distinct play ts as 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-dd', 'HH-mm-ss' and a weekday name."""
    ts = log.where(F.col("page") == PLAY_PAGE).select("ts").where(F.col("ts").isNotNull()).distinct()
    t = epoch_ms_to_timestamp("ts")
    return ts.select("ts", F.date_format(t, "yyyy-MM-dd HH:mm:ss").alias("start_text"),
                     F.date_format(t, "yyyy-MM-dd").alias("date_text"),
                     F.date_format(t, "HH-mm-ss").alias("time_text"),
                     F.date_format(t, "E").alias("weekday_name"))


# ------------------------------------------------------------------- staging

def stage_song_files(song_files: DataFrame) -> DataFrame:
    """Faithful typed copy of every song record, text cut to the staging widths."""
    return song_files.select(*[truncate(c, SONG_STAGE_WIDTHS[c]).alias(c) if c in SONG_STAGE_WIDTHS else F.col(c)
                               for c in SONG_STAGE_COLUMNS])


def stage_listen_events(log: DataFrame, keep_file: bool = False) -> DataFrame:
    """Typed copy of every event: lower-case names, integer user ids, text cut to widths.

    ``keep_file`` also keeps the source file name, which tells repeated
    events of one file apart from equal events of two files.
    """
    cols = []
    for name, source in EVENT_STAGE_SOURCES.items():
        if name == "user_id":
            c = user_id(source)
        elif name in EVENT_STAGE_WIDTHS:
            c = truncate(source, EVENT_STAGE_WIDTHS[name])
        else:
            c = F.col(source)
        cols.append(c.alias(name))
    return log.select(*cols, *(["log_file"] if keep_file else []))


def log_view_of_staging(staged: DataFrame) -> DataFrame:
    """Staged events under the log's field names, so the fact builders read them like the log."""
    back = {name: source for name, source in EVENT_STAGE_SOURCES.items()}
    cols = [(F.col(name).cast("string") if name == "user_id" else F.col(name)).alias(source)
            for name, source in back.items()]
    return staged.select(*cols, *(["log_file"] if "log_file" in staged.columns else []))


# ------------------------------------------------------------------ the fact

def _songplay_columns(start_time: Column, song_id="song_id", artist_id="artist_id") -> list[Column]:
    return [start_time.alias("start_time"), user_id().alias("user_id"), F.col("level"),
            F.col(song_id).alias("song_id"), F.col(artist_id).alias("artist_id"),
            F.col("sessionId").alias("session_id"), F.col("location"), F.col("userAgent").alias("user_agent")]


def _match(p: DataFrame, songs: DataFrame, how: str, whole_seconds: bool = False,
           with_duration: bool = True, title_width: int | None = None, song_width: int | None = None) -> DataFrame:
    s = songs.select(F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_artist_id"),
                     F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name"),
                     *([F.col("duration").alias("_duration")] if with_duration else []))
    song = truncate("song", song_width) if song_width else F.col("song")
    title = truncate("_title", title_width) if title_width else F.col("_title")
    cond = (song == title) & (F.col("artist") == F.col("_artist_name"))
    if with_duration:
        if whole_seconds:
            cond = cond & (F.round("length", 0) == F.round("_duration", 0))
        else:
            cond = cond & (F.col("length") == F.col("_duration"))
    return p.join(s, cond, how)


def songplays_first_match(log: DataFrame, song_files: DataFrame, start: int = 1,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per play with at most one song (least song id) and dense ids from ``start``.

    ``carry`` names log columns passed through after the fact columns. Plays are
    numbered before songs are looked up, so that the join moves only the fact's columns.
    """
    own = [epoch_ms_to_timestamp("ts").alias("start_time"), user_id().alias("user_id"), "level",
           F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent")]
    numbered = dense_ids(log.where(F.col("page") == PLAY_PAGE), "songplay_id", PLAY_ORDER + PLAY_TIE_BREAK, start=start,
                         keep=[*own, *carry, "song", "artist", "length"], once=True)
    matched = join_first_match(numbered, song_match_table(song_files), ["song", "artist", "length"], ["song_id", "artist_id"])
    return matched.select(*SONGPLAY_COLUMNS, *carry)


def songplays_exact_match(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Plays matching a song on title, artist and exact duration; unmatched plays drop.

    Song and title are cut to their staging widths before matching.
    """
    matched = _match(plays(log), songs_catalog(song_files), "inner",
                     title_width=SONG_STAGE_WIDTHS["title"], song_width=EVENT_STAGE_WIDTHS["song"])
    out = matched.select(*_songplay_columns(epoch_ms_to_whole_second("ts"), "_song_id", "_artist_id"))
    return unique_ids(out, "songplay_id").select(*SONGPLAY_COLUMNS)


def songplays_exact_from_staging(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Exact-match song plays from the staging tables (text already cut to staging widths)."""
    matched = _match(plays(log_view_of_staging(staged_events)), songs_catalog(staged_songs), "inner")
    out = matched.select(*_songplay_columns(epoch_ms_to_whole_second("ts"), "_song_id", "_artist_id"))
    return unique_ids(out, "songplay_id").select(*SONGPLAY_COLUMNS)


def _hashed(matched: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    start = epoch_ms_to_whole_second("ts")
    return matched.select(md5_session_second("sessionId", start).alias("songplay_id"),
                          *_songplay_columns(start, "_song_id", "_artist_id"), *carry)


def songplays_left_match(log: DataFrame, song_files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every play, matched on title, artist and exact duration, with hashed play ids.

    ``carry`` names log columns passed through after the fact columns.
    """
    return _hashed(_match(plays(log), songs_catalog(song_files), "left"), carry)


def songplays_whole_second_match(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Every play, durations compared after rounding each to whole seconds (halves away from zero)."""
    return _hashed(_match(plays(log), songs_catalog(song_files), "left", whole_seconds=True))


def songplays_title_artist_match(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """Every play matched on title and artist only, unique ids, year and month partition columns."""
    matched = _match(plays(log), songs_catalog(song_files, with_duration=False), "left", with_duration=False)
    out = matched.select(*_songplay_columns(epoch_ms_to_timestamp("ts"), "_song_id", "_artist_id"))
    out = unique_ids(out, "songplay_id")
    return out.select(*SONGPLAY_COLUMNS, F.year("start_time").alias("year"), F.month("start_time").alias("month"))


def songplay_keys(p: DataFrame, id_kind: str, start: int = 1) -> DataFrame:
    """(songplay_id, start_time, user_id, session_id, item_in_session) of plays.

    id_kind: ``serial`` (dense from ``start`` in play order), ``unique`` or ``hash``.
    """
    start_time = epoch_ms_to_timestamp("ts")
    columns = [start_time.alias("start_time"), user_id().alias("user_id"), F.col("sessionId").alias("session_id"),
               F.col("itemInSession").alias("item_in_session")]
    if id_kind == "serial":
        return dense_ids(p, "songplay_id", PLAY_ORDER + PLAY_TIE_BREAK, start=start, keep=columns)
    if id_kind == "hash":
        start_time = epoch_ms_to_whole_second("ts")
        keyed = p.withColumn("songplay_id", md5_session_second("sessionId", start_time))
    else:
        keyed = unique_ids(p, "songplay_id")
    return keyed.select("songplay_id", start_time.alias("start_time"), *columns[1:])


def song_match_table(song_files: DataFrame) -> DataFrame:
    """One song per (title, artist name, duration): the least song id and its artist id."""
    return first_match_table(songs_catalog(song_files), ["title", "artist_name", "duration"],
                             ["song_id", "artist_id"], ["song_id", "artist_id"])


def songplay_rows(log_plays: DataFrame, song_files: DataFrame | None = None,
                  match_table: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Plays with at most one matched song, keyed by session and item (for incremental loads).

    Pass ``match_table`` (from ``song_match_table``) to reuse one prepared
    song table across many batches. ``carry`` names columns of the plays passed through.
    """
    table = match_table if match_table is not None else song_match_table(song_files)
    matched = join_first_match(log_plays, table, ["song", "artist", "length"], ["song_id", "artist_id"])
    return matched.select(epoch_ms_to_timestamp("ts").alias("start_time"), user_id().alias("user_id"), "level",
                          "song_id", "artist_id", F.col("sessionId").alias("session_id"),
                          F.col("itemInSession").alias("item_in_session"), "location",
                          F.col("userAgent").alias("user_agent"), *carry)


# -------------------------------------------------------------- user batches

def user_plays(log: DataFrame) -> DataFrame:
    """Plays with an integer user id, named like the users table, plus their order columns.

    Repeated rows stay: they cannot change a user's first or last values.
    """
    p = log.where(F.col("page") == PLAY_PAGE).withColumn("user_id", user_id()).where(F.col("user_id").isNotNull())
    return p.select("user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                    "gender", "level", *USER_EVENT_ORDER)


def user_events(log: DataFrame) -> DataFrame:
    """All events with an integer user id, named like the users table, plus order columns."""
    e = log.withColumn("user_id", user_id()).where(F.col("user_id").isNotNull())
    return e.select("user_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                    "gender", "level", *USER_EVENT_ORDER)


def latest_user_rows(events: DataFrame) -> DataFrame:
    """Per user, the values of the latest event (order ts, session, item, file)."""
    return last_per_key(events, ["user_id"], USER_EVENT_ORDER, keep=USER_COLUMNS[1:]).select(*USER_COLUMNS)


# ---------------------------------------------------------- activity reports

def hourly_play_counts(log: DataFrame) -> DataFrame:
    """(hour, level, plays): plays per UTC hour of day and subscription level."""
    p = plays(log)
    return p.groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"))


def match_rates(log: DataFrame, song_files: DataFrame) -> DataFrame:
    """(rule, matched, plays, rate): share of plays that find a song under each matching rule.

    Plays are counted per song, artist and length first, so the joins carry
    one row for each. Each rule's song keys are made distinct, so no join fans
    a row out; one aggregate then adds up the plays of all flags.
    """
    p = plays(log).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("_plays"))
    songs = song_files.select("title", "artist_name", "duration")
    rules = {
        "exact": ([F.col("song"), F.col("artist"), F.col("length")],
                  songs.select("title", "artist_name", "duration")),
        "whole_seconds": ([F.col("song"), F.col("artist"), F.round("length", 0)],
                          songs.select("title", "artist_name", F.round("duration", 0).alias("duration"))),
        "title_artist": ([F.col("song"), F.col("artist")], songs.select("title", "artist_name")),
    }
    flagged = p
    for name, (left_keys, keys_df) in rules.items():
        keys = keys_df.distinct().toDF(*[f"_{name}_{i}" for i in range(len(keys_df.columns))]) \
            .withColumn(f"_{name}", F.lit(True))
        cond = None
        for i, lk in enumerate(left_keys):
            part = lk == F.col(f"_{name}_{i}")
            cond = part if cond is None else cond & part
        flagged = flagged.join(keys, cond, "left").drop(*[f"_{name}_{i}" for i in range(len(left_keys))])
    none = F.lit(0).cast("bigint")
    counts = flagged.agg(F.coalesce(F.sum("_plays"), none).alias("plays"), *[
        F.coalesce(F.sum(F.when(F.col(f"_{name}").isNotNull(), F.col("_plays"))), none).alias(name) for name in rules])
    stacked = ", ".join(f"'{n}', `{n}`" for n in rules)
    return counts.select(F.expr(f"stack({len(rules)}, {stacked}) as (rule, matched)"), "plays") \
                 .select("rule", F.col("matched").cast("bigint"), "plays",
                         (F.col("matched") / F.col("plays")).alias("rate"))


def late_log_rows(log: DataFrame) -> DataFrame:
    """(file_day, rows, late_rows, max_late_hours): events logged in a later hourly file than their hour.

    The hour a file covers comes from its name (``.../yyyy-MM-dd/events-HH...``).
    Events of files whose name holds no such hour count under a NULL day, with no late rows.
    """
    parts = F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})/events-(\d{2})", 0)
    file_hour = F.try_to_timestamp(F.regexp_replace(parts, r"/events-", " "), F.lit("yyyy-MM-dd HH"))
    event_hour = F.date_trunc("hour", epoch_ms_to_timestamp("ts"))
    late_hours = (F.unix_seconds(file_hour) - F.unix_seconds(event_hour)) / F.lit(3600)
    rows = log.select(F.to_date(file_hour).alias("file_day"), late_hours.alias("late_hours"))
    return rows.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("late_hours") > 0).alias("late_rows"),
        F.max(F.when(F.col("late_hours").isNotNull(), F.greatest("late_hours", F.lit(0.0)))).cast("int").alias("max_late_hours"))


def top_played_songs(log: DataFrame, song_files: DataFrame, k: int = 10) -> DataFrame:
    """(song_id, title, plays): the ``k`` most played songs, ties by song id.

    Each play counts for at most one song (its least matching song id), so a
    title listed under two ids is never counted twice. Plays are counted per
    song id with partial aggregation; titles are joined to the ``k`` rows only.
    """
    matched = songplay_rows(plays(log), song_files).where(F.col("song_id").isNotNull())
    counted = matched.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    top = counted.orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(k)
    titles = dim_songs(song_files).select("song_id", "title")
    return top.join(titles, "song_id", "left").select("song_id", "title", "plays") \
              .orderBy(F.col("plays").desc(), F.col("song_id").asc())
