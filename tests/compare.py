"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

INPUT_TABLES = ("song_files", "listen_log", "arrivals", "city_temperatures", "label_book", "visa_types",
                "visa_posts", "us_states", "airline_codes", "airports", "intl_airports", "zip_codes", "event_lines")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def row_set(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_vs_duckdb(spark_df, sql: str, data_dir: str, ordered: bool = False):
    """Return (spark rows, reference rows) normalized for comparison."""
    columns = spark_df.columns
    spark_rows = [r.asDict() for r in spark_df.collect()]
    names, rows = duckdb_rows(sql, data_dir)
    assert names == columns, (names, columns)
    ref_rows = [dict(zip(names, r)) for r in rows]
    if ordered:
        return ([tuple(_norm(r[c]) for c in columns) for r in spark_rows],
                [tuple(_norm(r[c]) for c in columns) for r in ref_rows])
    return row_set(spark_rows, columns), row_set(ref_rows, columns)
