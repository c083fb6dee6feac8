"""Writers: Parquet and CSV datasets, tables replaced part by part, and table reset."""

from starloom.sinks.files import (
    write_clustered,
    write_csv,
    write_csv_quoted,
    write_parquet,
)
from starloom.sinks.key_ranges import look_up, write_key_ranges
from starloom.sinks.tables import reset_tables, TableSpec

__all__ = ["write_clustered", "write_csv", "write_csv_quoted", "write_parquet", "write_key_ranges", "look_up",
            "reset_tables", "TableSpec"]
