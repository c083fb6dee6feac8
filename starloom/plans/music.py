"""Music jobs: staging, dimensions, song-play facts, surrogate keys, user loads and full loads."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from starloom.models import music as m
from starloom.operators.loads import insert_ignore, merge_changed, upsert_columns
from starloom.operators.quality import constraint_report, enforce, expected_count_report, row_count_report
from starloom.plans._common import open_inputs
from starloom.session import ROWS_PER_TASK, partitions_for, run_dir
from starloom.sinks.files import write_parquet
from starloom.sinks.parts import PartedTable, merge_by_bucket
from starloom.sinks.storage import freeze, open_stored, read_or_empty, stored_max
from starloom.sinks.tables import TableSpec, reset_tables

log = logging.getLogger(__name__)

# The month is loaded in two runs split at this instant (UTC).
SPLIT_INSTANT = _dt.datetime(2021, 6, 16, tzinfo=_dt.timezone.utc)

USERS_SCHEMA = StructType([StructField("user_id", IntegerType()), StructField("first_name", StringType()),
                           StructField("last_name", StringType()), StructField("gender", StringType()),
                           StructField("level", StringType())])
SONGPLAYS_SCHEMA = StructType([StructField("songplay_id", LongType()), StructField("start_time", TimestampType()),
                               StructField("user_id", IntegerType()), StructField("level", StringType()),
                               StructField("song_id", StringType()), StructField("artist_id", StringType()),
                               StructField("session_id", LongType()), StructField("location", StringType()),
                               StructField("user_agent", StringType())])
SERIAL_SCHEMA = StructType([StructField("songplay_id", LongType()), StructField("start_time", TimestampType()),
                            StructField("user_id", IntegerType()), StructField("session_id", LongType()),
                            StructField("item_in_session", IntegerType())])


def epoch_ms(instant: _dt.datetime) -> int:
    return int(instant.timestamp() * 1000)


def _before(log_df: DataFrame, instant: _dt.datetime) -> DataFrame:
    return log_df.where(F.col("ts") < F.lit(epoch_ms(instant)))


def _from(log_df: DataFrame, instant: _dt.datetime) -> DataFrame:
    return log_df.where(F.col("ts") >= F.lit(epoch_ms(instant)))


# --------------------------------------------------------------- staging

def stage_song_files(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Empty the song staging table, copy every song record into it, return what it holds."""
    staged = m.stage_song_files(open_inputs(spark, data_dir)["song_files"])
    path = path or f"{run_dir(spark, 'stage_song_files')}/staging_songs"
    write_parquet(staged, path, mode="overwrite")
    return spark.read.schema(staged.schema).parquet(path)


def stage_listen_events(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Empty the event staging table, copy every event into it, return what it holds."""
    staged = m.stage_listen_events(open_inputs(spark, data_dir)["listen_log"])
    path = path or f"{run_dir(spark, 'stage_listen_events')}/staging_events"
    write_parquet(staged, path, mode="overwrite")
    return spark.read.schema(staged.schema).parquet(path)


# ------------------------------------------------------------ dimensions

def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension: one row per song id."""
    return m.dim_songs(open_inputs(spark, data_dir)["song_files"])


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension: one row per artist id."""
    return m.dim_artists(open_inputs(spark, data_dir)["song_files"])


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension: each user's latest event."""
    return m.dim_users(open_inputs(spark, data_dir)["listen_log"])


def users_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users as distinct attribute combinations seen on plays."""
    return m.users_distinct_levels(open_inputs(spark, data_dir)["listen_log"])


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension of play start times (Monday = 0)."""
    return m.dim_time(open_inputs(spark, data_dir)["listen_log"])


def time_text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text renderings of each distinct play timestamp."""
    return m.time_text_forms(open_inputs(spark, data_dir)["listen_log"])


# ------------------------------------------------------------------ facts

def songplays_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays with at most one song each and dense ids from 1."""
    t = open_inputs(spark, data_dir)
    return m.songplays_first_match(t["listen_log"], t["song_files"])


def songplays_exact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays matching a song exactly; unmatched plays dropped."""
    t = open_inputs(spark, data_dir)
    return m.songplays_exact_match(t["listen_log"], t["song_files"])


def songplays_left_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song play, exact matches, hashed ids."""
    t = open_inputs(spark, data_dir)
    return m.songplays_left_match(t["listen_log"], t["song_files"])


def songplays_whole_second_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song play, durations matched on whole seconds."""
    t = open_inputs(spark, data_dir)
    return m.songplays_whole_second_match(t["listen_log"], t["song_files"])


def songplays_title_artist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song play matched on title and artist only, with year and month."""
    t = open_inputs(spark, data_dir)
    return m.songplays_title_artist_match(t["listen_log"], t["song_files"])


def songplay_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with unique (not consecutive) integer ids."""
    return m.songplay_keys(m.plays(open_inputs(spark, data_dir)["listen_log"]), "unique")


def songplay_hash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with MD5 ids of session and start second."""
    return m.songplay_keys(m.plays(open_inputs(spark, data_dir)["listen_log"]), "hash")


# ----------------------------------------------------- loads into tables

def load_serial_ids(spark: SparkSession, log_df: DataFrame, path: str) -> str:
    """Append plays with dense ids that continue after the largest id stored at ``path``."""
    start = (stored_max(spark, path, SERIAL_SCHEMA, "songplay_id") or 0) + 1
    keys = m.songplay_keys(m.plays(log_df), "serial", start=start)
    return write_parquet(keys, path, mode="append")


def songplay_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense play ids over two loads (before and from the split instant) into one table."""
    log_df = open_inputs(spark, data_dir)["listen_log"]
    path = f"{run_dir(spark, 'songplay_serial_ids')}/songplays"
    load_serial_ids(spark, _before(log_df, SPLIT_INSTANT), path)
    load_serial_ids(spark, _from(log_df, SPLIT_INSTANT), path)
    return spark.read.schema(SERIAL_SCHEMA).parquet(path)


def load_users_insert_ignore(spark: SparkSession, log_df: DataFrame, path: str) -> str:
    """Insert each unseen user with the values of its first play in the batch."""
    stored = read_or_empty(spark, path, USERS_SCHEMA)
    rows = insert_ignore(stored, m.user_plays(log_df), ["user_id"], m.USER_EVENT_ORDER)
    return write_parquet(rows, path, mode="append")


def users_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users loaded in two runs; stored rows never change."""
    log_df = open_inputs(spark, data_dir)["listen_log"]
    path = f"{run_dir(spark, 'users_insert_ignore')}/users"
    load_users_insert_ignore(spark, _before(log_df, SPLIT_INSTANT), path)
    load_users_insert_ignore(spark, _from(log_df, SPLIT_INSTANT), path)
    return spark.read.schema(USERS_SCHEMA).parquet(path)


def load_users_level_upsert(log_df: DataFrame, users: PartedTable) -> list[str]:
    """New users are inserted; known users keep names and gender and take the newest level."""
    return merge_by_bucket(users, m.user_plays(log_df), ["user_id"],
                           lambda stored, plays: upsert_columns(stored, plays, ["user_id"], m.USER_EVENT_ORDER, ["level"]))


def users_level_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users loaded in two runs with the level upsert rule."""
    log_df = open_inputs(spark, data_dir)["listen_log"]
    users = PartedTable(spark, f"{run_dir(spark, 'users_level_upsert')}/users", USERS_SCHEMA)
    load_users_level_upsert(_before(log_df, SPLIT_INSTANT), users)
    load_users_level_upsert(_from(log_df, SPLIT_INSTANT), users)
    return users.read()


def merge_users(staged: DataFrame, users: PartedTable) -> list[str]:
    """Merge staged users (one row each) into the stored table: update changed levels, insert new users."""
    return merge_by_bucket(users, staged, ["user_id"],
                           lambda stored, batch: merge_changed(stored, batch, ["user_id"], ["level"]))


def users_merge_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store users as of the split instant, stage the later batch, merge it in."""
    log_df = open_inputs(spark, data_dir)["listen_log"]
    root = run_dir(spark, "users_merge_staged")
    users, staged_path = PartedTable(spark, f"{root}/users", USERS_SCHEMA), f"{root}/staging_users"
    merge_users(m.latest_user_rows(m.user_events(_before(log_df, SPLIT_INSTANT))), users)
    write_parquet(m.latest_user_rows(m.user_events(_from(log_df, SPLIT_INSTANT))), staged_path)
    merge_users(spark.read.schema(USERS_SCHEMA).parquet(staged_path), users)
    return users.read()


# ------------------------------------------------------------ full loads

def run_rowwise_load(spark: SparkSession, log_df: DataFrame, song_files: DataFrame, root: str) -> DataFrame:
    """Fold song records, then log events, into the five music tables stored under ``root``.

    Songs, artists and time insert only unseen keys; users keep their first
    names and take the latest level (they are merged in hash buckets below
    ``user_buckets``, then put out as one table); plays get dense ids continuing after the
    stored maximum. The fact keeps each play's log file and is written last:
    files it holds are skipped, so a rerun over the same files adds no rows,
    and a run stopped before that write is simply repeated.
    """
    paths = {name: f"{root}/{name}" for name in ("songs", "artists", "time", "users", "songplays")}
    for name, dim in (("songs", m.dim_songs(song_files)), ("artists", m.dim_artists(song_files))):
        key = dim.columns[0]
        stored = read_or_empty(spark, paths[name], dim.schema)
        write_parquet(dim.join(stored.select(key), key, "left_anti"), paths[name], mode="append")

    fact_schema = StructType([*SONGPLAYS_SCHEMA.fields, StructField("log_file", StringType())])
    loaded = read_or_empty(spark, paths["songplays"], fact_schema).select("log_file").distinct()
    new_log = log_df.join(loaded, "log_file", "left_anti")
    times = m.dim_time(new_log)
    stored_times = read_or_empty(spark, paths["time"], times.schema)
    write_parquet(times.join(stored_times.select("start_time"), "start_time", "left_anti"), paths["time"],
                  mode="append")
    users = PartedTable(spark, f"{root}/user_buckets", USERS_SCHEMA)
    load_users_level_upsert(new_log, users)
    write_parquet(users.read(), paths["users"], mode="overwrite")

    start = (stored_max(spark, paths["songplays"], SONGPLAYS_SCHEMA, "songplay_id") or 0) + 1
    write_parquet(m.songplays_first_match(new_log, song_files, start=start, carry=("log_file",)), paths["songplays"],
                  mode="append")
    return spark.read.schema(SONGPLAYS_SCHEMA).parquet(paths["songplays"])


def music_rowwise_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-wise music load into stored tables; returns the song-play fact."""
    t = open_inputs(spark, data_dir)
    return run_rowwise_load(spark, t["listen_log"], t["song_files"], run_dir(spark, "music_rowwise_load"))


def warehouse_specs(staged_events: DataFrame, staged_songs: DataFrame) -> dict[str, DataFrame]:
    """The warehouse tables' contents, built set-based from the two staging tables."""
    view = m.log_view_of_staging(staged_events)
    songs = (staged_songs.where(F.col("song_id").isNotNull())
             .select("song_id", "title", "artist_id", F.nullif(F.col("year"), F.lit(0)).alias("year"), "duration")
             .distinct())
    artists = (staged_songs.where(F.col("artist_id").isNotNull())
               .select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                       F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
               .distinct())
    return {
        "songplays": m.songplays_exact_from_staging(staged_events, staged_songs),
        "users": m.latest_user_rows(m.user_events(view)),
        "songs": songs,
        "artists": artists,
        "time": m.dim_time(view, weekday_style="sunday0", whole_seconds=True, all_events=True),
    }


def run_warehouse_load(spark: SparkSession, log_df: DataFrame, song_files: DataFrame, root: str,
                       database: str) -> DataFrame:
    """Stage both inputs in bulk, then fill the five music tables set-based.

    Tables live in ``database`` (created if missing) in folders below ``root``.
    Staging tables are emptied and reloaded with the whole input; users are
    merged (changed levels updated, new users inserted); the other tables
    are replaced, so a repeated run leaves the same rows.
    """
    staged_events = m.stage_listen_events(log_df, keep_file=True)
    staged_songs = m.stage_song_files(song_files)
    empty_events, empty_songs = staged_events.limit(0), staged_songs.limit(0)
    contents = warehouse_specs(empty_events, empty_songs)
    specs = [TableSpec("staging_events", staged_events.schema), TableSpec("staging_songs", staged_songs.schema)]
    specs += [TableSpec(name, df.schema) for name, df in contents.items()]
    reset_tables(spark, database, specs, root, drop_existing=False)

    staged_events.write.insertInto(f"`{database}`.staging_events", overwrite=True)
    staged_songs.write.insertInto(f"`{database}`.staging_songs", overwrite=True)
    contents = warehouse_specs(spark.table(f"`{database}`.staging_events"), spark.table(f"`{database}`.staging_songs"))

    stored_users = spark.table(f"`{database}`.users")
    merged_users = merge_changed(stored_users, contents.pop("users"), ["user_id"], ["level"]).checkpoint(eager=True)
    merged_users.write.insertInto(f"`{database}`.users", overwrite=True)
    for name, df in contents.items():
        df.write.insertInto(f"`{database}`.`{name}`", overwrite=True)
    return spark.table(f"`{database}`.songplays")


def music_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-staged, set-based music load into catalog tables; returns the song-play fact."""
    t = open_inputs(spark, data_dir)
    root = run_dir(spark, "music_warehouse_load")
    database = "music_" + root.rsplit("-", 1)[-1]
    return run_warehouse_load(spark, t["listen_log"], t["song_files"], root, database)


def run_lake_load(spark: SparkSession, song_files: DataFrame, log_df: DataFrame, out: str) -> DataFrame:
    """Five partitioned Parquet datasets under ``out``, overwritten on rerun; returns song plays.

    songs by (year, artist_id); time and songplays by (year, month); artists
    and users unpartitioned. Each dataset's row count is logged.
    """
    datasets = {
        "songs": (m.dim_songs(song_files, year_zero_is_null=False), ["year", "artist_id"]),
        "artists": (m.dim_artists(song_files), None),
        "users": (m.dim_users(log_df), None),
        "time": (m.dim_time(log_df, weekday_style="name"), ["year", "month"]),
        "songplays": (m.songplays_title_artist_match(log_df, song_files), ["year", "month"]),
    }
    for name, (df, by) in datasets.items():
        # Rows are counted as they are written: songs have a folder for every artist, too many to list again.
        written = Observation(name)
        write_parquet(df.observe(written, F.count(F.lit(1)).alias("rows")), f"{out}/{name}", mode="overwrite", partition_by=by)
        log.info("lake dataset %s holds %d rows", name, written.get["rows"])
    plays_df = datasets["songplays"][0]
    return spark.read.schema(plays_df.schema).parquet(f"{out}/songplays").select(*plays_df.columns)


def music_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Music lake load from the input folder to a new output folder; returns song plays."""
    t = open_inputs(spark, data_dir)
    return run_lake_load(spark, t["song_files"], t["listen_log"], run_dir(spark, "music_lake_load"))


def log_hour(c: str = "log_file") -> F.Column:
    """The hour a log file covers, 'yyyy-MM-ddTHH', from its name (the name itself otherwise)."""
    day = F.regexp_extract(F.col(c), r"(\d{4}-\d{2}-\d{2})/events-(\d{2})", 1)
    hour = F.regexp_extract(F.col(c), r"(\d{4}-\d{2}-\d{2})/events-(\d{2})", 2)
    return F.when(day != "", F.concat(day, F.lit("T"), hour)).otherwise(F.col(c))


def run_hourly_load(spark: SparkSession, log_df: DataFrame, song_files: DataFrame, root: str,
                    hours: list[str] | None = None) -> DataFrame:
    """Load the given log-file hours (all when None) and gate on quality.

    Each hour is one partition of the fact: loading a set of hours replaces
    exactly those partitions, so rerunning an hour never adds its rows twice
    and a multi-hour run equals running the hours one by one. Late events
    load with the file they came in. Users are added to those stored before;
    the other dimensions are emptied and reloaded each run. The run fails
    after reporting if any table is empty or has NULL keys.
    """
    staged = log_df.withColumn("load_hour", log_hour())
    if hours is not None:
        staged = staged.where(F.col("load_hour").isin(*hours))
    events_path = write_parquet(staged, f"{root}/staging_events", mode="overwrite", rows_per_file=ROWS_PER_TASK)
    songs_path = write_parquet(song_files, f"{root}/staging_songs", mode="overwrite", rows_per_file=ROWS_PER_TASK)
    events = spark.read.parquet(events_path)
    songs = spark.read.parquet(songs_path)
    with partitions_for(spark, events.count() + songs.count()):
        return _load_staged_hours(spark, events, songs, root)


def _load_staged_hours(spark: SparkSession, events: DataFrame, songs: DataFrame, root: str) -> DataFrame:
    """Fill and check the five music tables from the staged events and songs."""
    fact = _hourly_fact(events, songs)
    write_parquet(fact, f"{root}/songplays", mode="overwrite", partition_by=["load_hour"], replace_partitions=True)
    stored = spark.read.schema(fact.schema).parquet(f"{root}/songplays")

    users = m.users_distinct_levels(events)
    users = freeze(users.union(read_or_empty(spark, f"{root}/users", users.schema)).distinct(), "hourly-users")
    dims = {
        "users": users,
        "songs": m.dim_songs(songs),
        "artists": m.dim_artists(songs),
        "time": m.dim_time(stored.select(F.unix_millis("start_time").alias("ts"), F.lit(m.PLAY_PAGE).alias("page")),
                           weekday_style="sunday0"),
    }
    for name, df in dims.items():
        write_parquet(df, f"{root}/{name}", mode="overwrite")
    tables = {"songplays": stored, **{name: spark.read.schema(df.schema).parquet(f"{root}/{name}")
                                      for name, df in dims.items()}}
    keys = {"songplays": "start_time", "users": "user_id", "songs": "song_id", "artists": "artist_id",
            "time": "start_time"}
    filled = row_count_report(spark, tables).select(
        "table_name", F.lit("has_rows").alias("check_name"), F.col("row_count").alias("observed"),
        F.lit(None).cast("bigint").alias("expected"), "passed")
    nulls = expected_count_report([(name, f"null_{keys[name]}", df, F.col(keys[name]).isNull(), 0)
                                   for name, df in tables.items()])
    enforce(filled.unionByName(nulls))
    return tables["songplays"].select(*m.SONGPLAY_COLUMNS)


def _hourly_fact(plays_df: DataFrame, songs: DataFrame) -> DataFrame:
    """Left-matched plays with hashed ids, keeping the hour partition column."""
    return m.songplays_left_match(plays_df, songs, carry=("load_hour",))


def music_hourly_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-partitioned music load of every log hour, quality-gated; returns song plays."""
    t = open_inputs(spark, data_dir)
    return run_hourly_load(spark, t["listen_log"], t["song_files"], run_dir(spark, "music_hourly_checked_load"))


def backfill_slice(spark: SparkSession, log_df: DataFrame, song_files: DataFrame, path: str,
                   start: _dt.datetime, end: _dt.datetime) -> str:
    """Load or reload plays of [start, end) into the day-partitioned fact at ``path``.

    Whole days touching the interval are rebuilt, so each replaced day
    partition stays complete; one without plays any more is emptied.
    Partitions of other days are kept.
    """
    day_start = _dt.datetime.combine(start.date(), _dt.time(), _dt.timezone.utc)
    day_end = _dt.datetime.combine(end.date(), _dt.time(), _dt.timezone.utc)
    if day_end < end:
        day_end += _dt.timedelta(days=1)
    window = log_df.where((F.col("ts") >= F.lit(epoch_ms(day_start))) & (F.col("ts") < F.lit(epoch_ms(day_end))))
    rows = m.songplay_rows(m.plays(window), song_files).withColumn("day", F.to_date("start_time"))
    stored = open_stored(spark, path)
    inside = (F.col("day") >= F.lit(day_start.date())) & (F.col("day") < F.lit(day_end.date()))
    rows = freeze(rows, "backfill")
    if stored is not None:
        # At most one row per day of the interval.
        emptied = stored.where(inside).select("day").distinct().join(rows.select("day").distinct(), "day", "left_anti")
        for day in emptied.collect():
            rows.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={day['day']}")
    return write_parquet(rows, path, mode="overwrite", partition_by=["day"], replace_partitions=True)


def songplays_slice_backfill(spark: SparkSession, data_dir: str,
                             start: _dt.datetime = _dt.datetime(2021, 6, 10, tzinfo=_dt.timezone.utc),
                             end: _dt.datetime = _dt.datetime(2021, 6, 12, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """Backfill one interval twice into a day-partitioned fact; return that interval's stored rows."""
    t = open_inputs(spark, data_dir)
    path = f"{run_dir(spark, 'songplays_slice_backfill')}/songplays"
    for _ in range(2):
        backfill_slice(spark, t["listen_log"], t["song_files"], path, start, end)
    stored = spark.read.parquet(path)
    inside = (F.col("start_time") >= F.lit(start)) & (F.col("start_time") < F.lit(end))
    return stored.where(inside).drop("day")


# ----------------------------------------------------------------- checks

def music_tables(log_df: DataFrame, song_files: DataFrame) -> dict[str, DataFrame]:
    """The five music tables the quality checks run over."""
    return {
        "users": m.users_distinct_levels(log_df),
        "songs": m.dim_songs(song_files),
        "artists": m.dim_artists(song_files),
        "time": m.dim_time(log_df),
        "songplays": m.songplays_left_match(log_df, song_files),
    }


MUSIC_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time",
              "songplays": "songplay_id"}
NULL_CHECKS = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time",
               "songplays": "start_time"}


def expected_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate: no NULL keys in the music tables; fails the run after reporting."""
    t = open_inputs(spark, data_dir)
    tables = music_tables(t["listen_log"], t["song_files"])
    report = expected_count_report([(name, f"null_{col}", tables[name], F.col(col).isNull(), 0)
                                    for name, col in NULL_CHECKS.items()])
    return enforce(report)


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeated and NULL key values of the music tables."""
    t = open_inputs(spark, data_dir)
    tables = music_tables(t["listen_log"], t["song_files"])
    return constraint_report([(name, tables[name], [key]) for name, key in MUSIC_KEYS.items()])


# ---------------------------------------------------------------- reports

def hourly_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per UTC hour of day and level."""
    return m.hourly_play_counts(open_inputs(spark, data_dir)["listen_log"])


def songplay_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plays matched to a song under each matching rule."""
    t = open_inputs(spark, data_dir)
    return m.match_rates(t["listen_log"], t["song_files"])


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived in a later hourly log file than their own hour, per file day."""
    return m.late_log_rows(open_inputs(spark, data_dir)["listen_log"])


def top_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs."""
    t = open_inputs(spark, data_dir)
    return m.top_played_songs(t["listen_log"], t["song_files"])
