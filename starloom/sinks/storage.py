"""Small helpers around stored Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table at ``path``, or an empty table of ``schema`` if nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def stored_max(spark: SparkSession, path: str, schema: StructType, column: str) -> int | None:
    """The largest value of ``column`` in the stored table (a one-row aggregate)."""
    from pyspark.sql import functions as F
    row = read_or_empty(spark, path, schema).agg(F.max(column).alias("m")).first()
    return None if row is None else row["m"]


def open_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table stored at ``path``, or None when nothing is there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def freeze(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder of the shared storage root and read it back.

    This cuts the lineage like a checkpoint (a lost executor never
    recomputes, and nondeterministic values stay fixed), and the written
    table is columnar and compressed.
    """
    from starloom.session import run_dir
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
