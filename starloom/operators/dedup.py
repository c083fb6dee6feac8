"""One row per key, chosen by an explicit order.

Spark has no row order, so "first" and "last" always name the columns that
decide them. Both are aggregates (``min_by`` / ``max_by`` over structs), so
each task combines its rows per key before the shuffle: a hot key sends one
partial row per task, never all of its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: list) -> Column:
    return F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)])


def nulls_last(c) -> list[Column]:
    """Order terms that sort ``c`` ascending with NULLs after every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def _pick(df: DataFrame, keys: list[str], order: list, keep: list[str] | None, pick) -> DataFrame:
    keep = keep if keep is not None else [c for c in df.columns if c not in keys]
    # The kept values join the order as a final tie-break, so equal orders still pick deterministically.
    value = F.struct(*[F.col(c) for c in keep])
    tie_broken = F.struct(_order_struct(order), value)
    picked = df.groupBy(*keys).agg(pick(value, tie_broken).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in keep])


def first_per_key(df: DataFrame, keys: list[str], order: list, keep: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row that is least in ``order`` (NULLs sort first)."""
    return _pick(df, keys, order, keep, F.min_by)


def last_per_key(df: DataFrame, keys: list[str], order: list, keep: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order`` (NULLs sort first)."""
    return _pick(df, keys, order, keep, F.max_by)
