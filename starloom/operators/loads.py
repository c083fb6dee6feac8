"""Load modes as pure functions from (stored table, batch) to the new table.

Parquet tables have no MERGE or UPDATE, so each mode returns the rows the
table should hold; callers append (insert-only modes) or replace the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import first_per_key, last_per_key


def insert_ignore(stored: DataFrame, batch: DataFrame, key: list[str], order: list) -> DataFrame:
    """Rows to append: per unseen key, the batch's first row. Stored rows never change."""
    first = first_per_key(batch, key, order, keep=[c for c in stored.columns if c not in key])
    return first.join(stored.select(*key), key, "left_anti").select(*stored.columns)


def upsert_columns(stored: DataFrame, batch: DataFrame, key: list[str], order: list,
                   updated: list[str]) -> DataFrame:
    """Insert new keys; for known keys overwrite only ``updated`` columns.

    Replays the batch row by row in ``order``: a new key takes its first row's
    values and its last row's ``updated`` values; a known key keeps its other
    values and takes the last row's ``updated`` values, even NULL.
    """
    others = [c for c in stored.columns if c not in key and c not in updated]
    first, last = F.struct(*others), F.struct(*updated)
    place = F.struct(*order)
    batch_rows = batch.groupBy(*key).agg(
        F.min_by(first, F.struct(place, first)).alias("_first"),
        F.max_by(last, F.struct(place, last)).alias("_last")).select(
            *key, "_first.*", "_last.*", F.lit(True).alias("_in_batch"))
    old = stored.withColumn("_stored", F.lit(True))
    merged = old.alias("s").join(batch_rows.alias("b"), key, "full_outer")
    cols = [F.col(k) for k in key]
    for c in stored.columns:
        if c in key:
            continue
        if c in updated:
            cols.append(F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.when(F.col("s._stored"), F.col(f"s.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return merged.select(*cols)


def merge_changed(stored: DataFrame, staged: DataFrame, key: list[str], compare: list[str]) -> DataFrame:
    """Update stored rows whose ``compare`` values differ in the staged batch; insert new keys.

    A NULL on either side means no update. Staged rows must be unique per key
    (stage the latest row per key first). Stored keys absent from the batch stay.
    """
    s, b = stored.alias("s"), staged.alias("b")
    matched = s.join(b, key, "left")
    cols = [F.col(k) for k in key]
    for c in stored.columns:
        if c in key:
            continue
        if c in compare:
            changed = F.col(f"b.{c}").isNotNull() & F.col(f"s.{c}").isNotNull() & (F.col(f"b.{c}") != F.col(f"s.{c}"))
            cols.append(F.when(changed, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.col(f"s.{c}").alias(c))
    updated = matched.select(*cols)
    inserted = staged.join(stored.select(*key), key, "left_anti").select(*stored.columns)
    return updated.unionByName(inserted)


def upsert_last_wins(stored: DataFrame | None, batch: DataFrame, key: list[str], order: list) -> DataFrame:
    """A later write of a key replaces the earlier row (stored rows count as earliest)."""
    rows = batch if stored is None else stored.unionByName(batch)
    return last_per_key(rows, key, order, keep=[c for c in batch.columns if c not in key]).select(*batch.columns)
