"""Grouped reports: top-k by label and skew profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, label: str, count_name: str, k: int = 10, count_col: str | None = None) -> DataFrame:
    """The ``k`` labels with the most rows (or non-NULL ``count_col`` values).

    Ties are broken by label in ascending binary order. Counting is a partial
    then final aggregate, and the top-k keeps only ``k`` rows per task before
    the last merge.
    """
    counted = F.count(F.col(count_col) if count_col else F.lit(1)).alias(count_name)
    return (df.groupBy(label).agg(counted)
              .orderBy(F.col(count_name).desc(), F.col(label).asc())
              .limit(k))


def _value_text(df: DataFrame, column: str):
    """A column's value as text; doubles in plain decimal form with at least one decimal."""
    c = F.col(column)
    if dict(df.dtypes)[column] in ("double", "float"):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
        return F.when(whole, F.concat(c.cast("bigint").cast("string"), F.lit(".0"))).otherwise(c.cast("string"))
    return c.cast("string")


def skew_profile(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Row count and share of every value (NULL included) of candidate columns.

    One scan and one aggregate per table: each row is unpivoted into
    (column, value) pairs and counted with map-side combining, so a hot value
    costs one partial count per task. A column's total is the sum of its
    value counts (partial sums again), joined back on the column name: a
    table with one row per candidate column.
    """
    parts = []
    for table_name, (df, columns) in tables.items():
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), _value_text(df, c).alias("value")) for c in columns]))
        counts = (df.select(pairs.alias("p"))
                    .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
                    .agg(F.count(F.lit(1)).alias("rows")))
        totals = counts.groupBy("column_name").agg(F.sum("rows").alias("_total"))
        parts.append(counts.join(totals, "column_name").select(
            F.lit(table_name).alias("table_name"), "column_name", "value", "rows",
            (F.col("rows") / F.col("_total")).alias("share")))
    return reduce(DataFrame.unionByName, parts)
