"""Dataset writers. Each returns the path it wrote."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.text import escape_lines

_COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"


@contextmanager
def folders_spread_over_tasks(spark: SparkSession):
    """While writing one folder per partition value, keep every shuffle partition as a task.

    A partitioned write rebalances rows on the partition columns, which
    adaptive execution both splits (a hot folder gets several files) and
    coalesces. Coalescing small partitions would leave a single task to
    create every folder's file one after another, so it is paused for the
    write and restored afterwards.
    """
    before = spark.conf.get(_COALESCE)
    spark.conf.set(_COALESCE, "false")
    try:
        yield
    finally:
        spark.conf.set(_COALESCE, before)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None,
                  replace_partitions: bool = False, rows_per_file: int | None = None, few_folders: bool = False) -> str:
    """Write Parquet; with ``partition_by`` one folder per value.

    Rows are rebalanced on the partition columns first so each folder gets
    few, evenly sized files (``rebalance`` is split further by adaptive
    execution when one value is hot). ``replace_partitions`` overwrites only
    the partitions present in ``df`` and keeps the rest. ``rows_per_file`` starts a
    new file after that many rows, so that later reads can be dealt to more tasks. ``few_folders``
    lets adaptive execution join small tasks, which is faster unless many folders are written.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode(mode)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by and not few_folders:
        with folders_spread_over_tasks(df.sparkSession):
            writer.parquet(path)
    else:
        writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None,
              quote_all: bool = False, one_line_rows: bool = False) -> str:
    """UTF-8 CSV with a header; inner quotes are doubled so any text round-trips.

    With ``one_line_rows`` line breaks in texts are written as ``\\n`` and ``\\r`` and a backslash
    as ``\\u005c``, so that every row is one line and several tasks can read a large file.
    """
    if one_line_rows:
        df = df.select(*[escape_lines(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                         for f in df.schema.fields])
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = (writer_df.write.mode(mode)
              .options(header="true", encoding="UTF-8", quote='"', escape='"',
                       quoteAll=str(quote_all).lower(),
                       # Spark trims fields on write by default; text must stay as it is.
                       ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        with folders_spread_over_tasks(df.sparkSession):
            writer.csv(path)
    else:
        writer.csv(path)
    return path


def write_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """UTF-8 CSV with a header and every field in double quotes."""
    return write_csv(df, path, mode=mode, quote_all=True)


def write_clustered(df: DataFrame, path: str, cluster_by: list[str], order_by: list[str],
                    mode: str = "errorifexists") -> str:
    """Store a keyed table: each partition key's rows together, sorted by the clustering key.

    Range partitioning keeps a key in one contiguous range of files and the
    sort makes Parquet row-group statistics tight, so a lookup by key reads
    only the row groups that can hold it. Ranges follow both keys, so a key
    with very many rows spreads over several tasks.
    """
    (df.repartitionByRange(*cluster_by, *order_by)
       .sortWithinPartitions(*cluster_by, *order_by)
       .write.mode(mode).parquet(path))
    return path


def write_repartitioned(df: DataFrame, path: str, partitions: int, file_format: str = "parquet",
                        mode: str = "errorifexists") -> str:
    """Write after spreading rows evenly over ``partitions`` tasks (one file each)."""
    df.repartition(partitions).write.mode(mode).format(file_format).save(path)
    return path
