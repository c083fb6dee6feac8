"""Profiling jobs over the raw inputs: row counts and value skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.reports import skew_profile as profile
from starloom.plans._common import open_inputs

INPUT_TABLES = ("song_files", "listen_log", "arrivals", "city_temperatures", "label_book", "visa_types",
                "visa_posts", "us_states", "airline_codes", "airports", "intl_airports", "zip_codes")
# Candidate partition columns whose value skew is profiled, per table.
SKEW_CANDIDATES = {"listen_log": ["userId", "page", "level"], "arrivals": ["i94port", "visatype", "i94mon"]}


def table_row_counts(spark: SparkSession, data_dir: str, names=INPUT_TABLES) -> DataFrame:
    """(table_name, rows) for every input table, repeated rows included."""
    t = open_inputs(spark, data_dir)
    parts = [t[name].select(F.lit(1).alias("_one")).groupBy().agg(F.count("_one").alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in names]
    return reduce(DataFrame.unionByName, parts)


def skew_profile(spark: SparkSession, data_dir: str, candidates=None) -> DataFrame:
    """(table_name, column_name, value, rows, share) for candidate partition columns."""
    t = open_inputs(spark, data_dir)
    candidates = candidates or SKEW_CANDIDATES
    return profile({name: (t[name], cols) for name, cols in candidates.items()})
