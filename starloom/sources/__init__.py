"""Readers: input table folders, JSON, CSV, code-book JSON and Parquet."""
from starloom.sources.tables import InputTables

__all__ = ["InputTables"
           ]
