"""Stable shards for documents by jump consistent hashing, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sinks.storage import freeze

BLOCK_ROWS = 10_000
MOST_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of ``key``; a null key has one too.

    The key draws a chain of ever larger shard numbers, each from a hash of the
    key and the number before; its shard is the last one below ``shards``. One
    more shard therefore changes a key's shard only to the new one, and does so
    for ``1 / (shards + 1)`` of the keys. A chain has about ``ln(shards)`` links;
    the limit of 64 would matter only beyond 10**20 shards.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) * F.lit(2.0 ** -53)
        after = F.least(F.floor((state["next"] + 1) / draw), F.lit(shards)).cast("bigint")
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), after.alias("next")))

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump)["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's shard and its place there.

    Returns the key, ``size`` (UTF-8 bytes plus 1; null texts have none),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, ... within the shard, without gaps)
    and ``grown_shard`` (its shard if there were one more). Equal keys share a
    shard; rows alike in key and text are interchangeable. Places are numbered in
    blocks of about ``BLOCK_ROWS`` rows, whose offsets are a running total, so no
    shard is sorted in one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = freeze(docs.select(
        F.col(key_col), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(key_col), shards).alias("shard"),
        jump_shard(F.col(key_col), shards + 1).alias("grown_shard")), "shards")
    blocks = max(1, -(-rows.count() // (BLOCK_ROWS * shards)))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("text_crc32", "size", key_col), F.lit(blocks)).cast("int"))
    sizes = rows.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    place = Window.partitionBy("shard", "_block").orderBy(key_col, "text_crc32", "size")
    numbered = rows.withColumn("_place", F.row_number().over(place)).join(offsets, ["shard", "_block"])
    return numbered.select(key_col, "size", "text_crc32", "shard",
                           (F.col("_offset") + F.col("_place") - 1).alias("slot"), "grown_shard")
