"""Reports on how listeners, travellers and temperatures change over time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import epoch_ms_to_timestamp
from starloom.models import arrivals as arrivals_model
from starloom.models import music
from starloom.plans._common import open_inputs
from starloom.session import run_dir
from starloom.sinks.files import write_csv
from starloom.sources.files import read_csv

EVENT_ORDER = ["ts", "sessionId", "itemInSession", "log_file", "level"]


def _users(log: DataFrame) -> DataFrame:
    return log.withColumn("user_id", music.user_id()).where(F.col("user_id").isNotNull())


def level_changes(log: DataFrame) -> DataFrame:
    """(user_id, changed_at, from_level, to_level): each event at which a user's level differs from the event before.

    Events are compared within each user and day; the days of a user are then
    joined through one row per day, so a very active user is spread over its days.
    """
    events = _users(log).select("user_id", *EVENT_ORDER, F.to_date(epoch_ms_to_timestamp("ts")).alias("day"))
    days = events.groupBy("user_id", "day").agg(F.max_by("level", F.struct(*EVENT_ORDER)).alias("last_level"))
    days = days.select("user_id", "day", F.lag("last_level").over(Window.partitionBy("user_id").orderBy("day")).alias("carried"))
    within = Window.partitionBy("user_id", "day").orderBy(*EVENT_ORDER)
    stepped = events.withColumn("before", F.lag("level").over(within)).join(days, ["user_id", "day"])
    before = F.coalesce("before", "carried")
    return stepped.where(before != F.col("level")).select(
        "user_id", epoch_ms_to_timestamp("ts").alias("changed_at"), before.alias("from_level"), F.col("level").alias("to_level"))


def user_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's upgrades and downgrades in event order."""
    return level_changes(open_inputs(spark, data_dir)["listen_log"])


def profiles(log: DataFrame) -> DataFrame:
    """One row per listener over all events: latest level, first and last event, activity, plays and reactions.

    Rows repeated whole count once. Everything is one aggregate per user, combined in each task first, so a
    very active user is not gathered anywhere.
    """
    page, play = F.col("page"), F.col("page") == music.PLAY_PAGE
    known = F.col("artist").isNotNull() & F.col("song").isNotNull()
    return _users(log.distinct()).groupBy("user_id").agg(
        F.max_by("level", F.struct(*EVENT_ORDER)).alias("level"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_seen"), epoch_ms_to_timestamp(F.max("ts")).alias("last_seen"),
        F.count_distinct(F.to_date(epoch_ms_to_timestamp("ts"))).alias("active_days"),
        F.count_distinct("sessionId").alias("sessions"), F.count_if(play).alias("plays"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
        F.count_distinct(F.when(play & known, F.struct("artist", "song"))).alias("songs"),
        F.count_if(page == "Thumbs Up").alias("thumbs_up"), F.count_if(page == "Thumbs Down").alias("thumbs_down"),
        F.bool_or(page == "Cancellation Confirmation").alias("cancelled"))


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per listener from the whole activity log, for churn and marketing analysis."""
    return profiles(open_inputs(spark, data_dir)["listen_log"])


def retention(log: DataFrame) -> DataFrame:
    """(cohort_week, weeks_later, cohort_users, users, share) by the week of each listener's first play."""
    week = F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts"))).alias("week")
    active = _users(log.where(F.col("page") == music.PLAY_PAGE)).select("user_id", week).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    seen = active.join(first, "user_id").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("users"))
    # One row per cohort: weeks without a listener are filled in here.
    last = seen.agg(F.max("week").alias("last_week"))
    cohorts = seen.where(F.col("week") == F.col("cohort_week")).select("cohort_week", F.col("users").alias("cohort_users"))
    weeks = cohorts.join(F.broadcast(last)).select(
        "cohort_week", "cohort_users", F.explode(F.expr("sequence(cohort_week, last_week, interval 7 days)")).alias("week"))
    users = F.coalesce("users", F.lit(0))
    return weeks.join(seen, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "cohort_users",
        users.alias("users"), (users / F.col("cohort_users")).alias("share"))


def weekly_listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the listeners who started in a week still play songs in each later week."""
    return retention(open_inputs(spark, data_dir)["listen_log"])


def next_songs(log: DataFrame, most: int = 10) -> DataFrame:
    """(artist, song, rank, next_artist, next_song, plays): what listeners most often play right after each song.

    Plays are followed within each hour of a session; hours are then joined
    through one row each, so a very long session is spread over its hours.
    """
    plays = music.plays(log).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    plays = plays.withColumn("hour", F.date_trunc("hour", epoch_ms_to_timestamp("ts")))
    order = ["ts", "itemInSession", "log_file", "artist", "song"]
    within = Window.partitionBy("userId", "sessionId", "hour").orderBy(*order)
    played, keys = F.struct("artist", "song"), ["userId", "sessionId", "hour"]
    hours = plays.groupBy(*keys).agg(F.min_by(played, F.struct(*order)).alias("first"),
                                     F.max_by(played, F.struct(*order)).alias("last"))
    next_hour = F.lead("first").over(Window.partitionBy("userId", "sessionId").orderBy("hour"))
    pairs = plays.select(played.alias("now"), F.lead(played).over(within).alias("next")).union(
        hours.select("last", next_hour))
    pairs = pairs.select("now.*", F.col("next.artist").alias("next_artist"), F.col("next.song").alias("next_song"))
    pairs = pairs.where("next_song is not null and not (artist = next_artist and song = next_song)")
    counted = pairs.groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("plays"))
    order = Window.partitionBy("artist", "song").orderBy(F.desc("plays"), "next_artist", "next_song")
    return counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "artist", "song", "rank", "next_artist", "next_song", "plays")


def songs_played_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten songs most often played right after each song."""
    return next_songs(open_inputs(spark, data_dir)["listen_log"])


def overstays(fact: DataFrame, countries: DataFrame, as_of: _dt.date) -> DataFrame:
    """(country, visit_purpose, stays, left_late, not_left, overstay_rate) of travellers admitted until a date."""
    rows = fact.where(F.col("allowed_until").isNotNull()).join(countries, fact["CoC"] == countries["code"])
    late = F.count_if(F.col("departure_dt") > F.col("allowed_until"))
    open_ended = F.count_if(F.col("departure_dt").isNull() & (F.col("allowed_until") < F.lit(as_of)))
    return rows.groupBy("country", "visit_purpose").agg(
        F.count(F.lit(1)).alias("stays"), late.alias("left_late"), open_ended.alias("not_left"),
        ((late + open_ended) / F.count(F.lit(1))).alias("overstay_rate"))


def arrivals_overstays(spark: SparkSession, data_dir: str, as_of: _dt.date = _dt.date(2020, 12, 31)) -> DataFrame:
    """Travellers who stayed beyond their allowed date, by citizenship country and visit purpose."""
    model = arrivals_model.ArrivalsModel(open_inputs(spark, data_dir))
    return overstays(model.fact, model.countries, as_of)


def unusual_temperatures(temperatures: DataFrame) -> DataFrame:
    """(city, dt, temperature, usual, spread): readings over two standard deviations off the city's usual for the month."""
    readings = temperatures.select(F.col("City").alias("city"), "dt", F.col("AverageTemperature").alias("temperature"),
                                   F.month("dt").alias("month"))
    usual = readings.groupBy("city", "month").agg(F.avg("temperature").alias("usual"),
                                                  F.stddev_samp("temperature").alias("spread"),
                                                  (F.min("temperature") < F.max("temperature")).alias("varies"))
    return readings.join(usual.where("varies"), ["city", "month"]).where(
        F.abs(F.col("temperature") - F.col("usual")) > 2 * F.col("spread")).select("city", "dt", "temperature", "usual", "spread")


def unusual_city_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a US city was unusually warm or cold for the time of year."""
    return unusual_temperatures(arrivals_model.dim_temperatures(open_inputs(spark, data_dir)["city_temperatures"]))


def repartitioned_export(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """Write the activity log evenly over ``files`` CSV files; return it read back, with each row's file number."""
    log = open_inputs(spark, data_dir)["listen_log"]
    path = f"{run_dir(spark, 'repartitioned_export')}/log"
    write_csv(log.repartition(files), path, one_line_rows=True)
    number = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int")
    return read_csv(spark, path, schema=log.schema, one_line_rows=True).withColumn("file_no", number)
