"""Key ranges kept beside a clustered table, so that a look-up opens only files that can hold its keys."""

from __future__ import annotations

from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sinks.storage import open_stored


def _ranges_path(path: str) -> str:
    return f"{path.rstrip('/')}.key_ranges"


def write_key_ranges(spark: SparkSession, path: str, keys: list[str]) -> str:
    """Store the least and greatest value of each key column in every file of the table at ``path``.

    Reads only the key columns and keeps one row per file, in a folder next to
    the table. Run it after each write, with the same keys; ranges of files that
    are gone stay, and do no harm.
    """
    bounds = [bound(key).alias(f"{name}_{key}") for key in keys for name, bound in (("least", F.min), ("most", F.max))]
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(*bounds)
    files.write.mode("append").parquet(_ranges_path(path))
    return _ranges_path(path)


def files_with_keys(spark: SparkSession, path: str, keys: dict[str, list]) -> list[str]:
    """The table's files that can hold a row whose every key column has one of its listed values.

    Files written since the ranges were stored are always among them, and so is
    every file if no ranges are stored: old ranges never hide a row.
    """
    files = sorted(basename(file) for file in spark.read.parquet(path).inputFiles())
    ranges = open_stored(spark, _ranges_path(path))
    if ranges is None:
        return files
    holds = F.lit(True)
    for key, values in keys.items():
        within = [F.lit(value).between(F.col(f"least_{key}"), F.col(f"most_{key}")) for value in values]
        holds &= F.array_contains(F.array(*within), True) if within else F.lit(False)
    # A file in which a key is always null has no range, and equals no value.
    passed_over = {row["file"] for row in ranges.where(~F.coalesce(holds, F.lit(False))).select("file").collect()}
    return [file for file in files if file not in passed_over]


def look_up(spark: SparkSession, path: str, keys: dict[str, list]) -> DataFrame:
    """The table's rows whose every key column has one of its listed values, e.g. ``{"song": ["Intro"]}``."""
    table = spark.read.parquet(path)
    files = files_with_keys(spark, path, keys)
    rows = spark.read.schema(table.schema).parquet(*[f"{path}/{file}" for file in files]) if files else table.limit(0)
    for key, values in keys.items():
        rows = rows.where(F.col(key).isin(values))
    return rows
