"""Access to a folder of input tables stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import INPUT_SCHEMAS


class InputTables:
    """Lazily opens the named Parquet tables of one folder, once each.

    Known inputs are read with their declared schema (no footer inference).
    Nothing is read until a query runs; Spark prunes columns and pushes
    filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read
            if name in INPUT_SCHEMAS:
                reader = reader.schema(INPUT_SCHEMAS[name])
            self._opened[name] = reader.parquet(self.path(name))
        return self._opened[name]
