"""Query a model's tables by name in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Register each table as a temporary view under its name, then run ``sql`` with named ``args``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
