from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.session import prepare
from starloom.sources.tables import InputTables


def open_inputs(spark: SparkSession, data_dir: str) -> InputTables:
    prepare(spark)
    return InputTables(spark, data_dir)
