"""What each of several text filters removes, in every order, kept current while files arrive."""

from __future__ import annotations

from functools import partial, reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.texts import multisets, slices, word_hashes
from starloom.session import run_dir

#: The filters by letter. Bit k of a mask says that a text fails the k-th.
FILTERS = {
    "A": "under 50 words",
    "B": "under 65 % of its words are distinct",
    "C": "over 5 % of its characters are capital letters A to Z",
    "D": "holds one of # $ % & * |",
    "E": "the text of a smaller id, exactly",
}
LETTERS = "".join(FILTERS)
COPY = 1 << LETTERS.index("E")
_SUBSETS = range(1 << len(LETTERS))
_ORIGINALS = "text_key binary, id bigint, part string, mask int, good boolean, toxic boolean, n bigint"


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id",
                  text_col: str = "text", batches: int = 4) -> DataFrame:
    """Every part's counts after each step of all orders of the filters, over the Parquet files at ``path``.

    A stream reads all files that are there, in ``batches`` micro-batches. For
    every text the smallest id so far is stored. When a smaller one arrives, the
    earlier document turns into a copy: it is taken out of its part's counter and
    goes into that of the copies. Each micro-batch writes a folder of its own
    from those before it, so one that runs again replaces its own results only.

    Null texts are empty texts, a null part is the part ``''``. Rows that share text and smallest id
    all count as originals; a row without an id is never a copy. Of repeated labels, 1 wins. Other columns are not used.
    """
    root = run_dir(spark, "filter-audit")
    table = spark.read.parquet(path)
    files = table.inputFiles()
    folder, _, name = path.rstrip("/").rpartition("/")
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        path = f"{folder}/{{{name}}}"  # a stream takes a folder or a pattern, not the path of one file
    known = labels.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    stream = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", max(1, -(-len(files) // batches))).parquet(path).select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(text.cast("binary"))).alias("text_key"), F.arrow_udf(failed_filters, "int")(text).alias("mask"))
    (stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{root}/progress")
     .foreachBatch(partial(_count_batch, root=root, labels=known)).start().awaitTermination())
    counters = spark.read.schema("part string, mask int, good boolean, toxic boolean, n bigint").option(
        "recursiveFileLookup", "true").parquet(f"{root}/counters")
    return interaction_report(counters)


def failed_filters(texts: pa.Array) -> pa.Array:
    """The mask of the filters that each text fails by itself (all but that for copies)."""
    out = np.zeros(len(texts), np.int32)
    capital, barred = np.zeros(256, bool), np.zeros(256, bool)
    capital[ord("A"):ord("Z") + 1] = barred[list(b"#$%&*|")] = True
    for first, end, data, offsets in slices(texts):
        words, at = word_hashes(data, offsets)
        number = np.diff(at)
        rows = np.repeat(np.arange(end - first), number)
        distinct = np.bincount(multisets(words, rows)[1], minlength=end - first)
        capitals, marks, characters = (np.diff(np.concatenate(([0], np.cumsum(x)))[offsets]) for x in (
            capital[data], barred[data], (data & 0xC0) != 0x80))
        for bit, failed in enumerate((number < 50, 100 * distinct < 65 * number, 100 * capitals > 5 * characters, marks > 0)):
            out[first:end] |= failed.astype(np.int32) << bit
    return pa.array(out)


def _count_batch(batch: DataFrame, number: int, root: str, labels: DataFrame) -> None:
    """Count the batch's documents, and note which are now the first of their text and which no longer are."""
    spark = batch.sparkSession
    no = F.lit(False)
    batch.join(labels, "id", "left").select(
        "text_key", "id", "part", "mask", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"),
        F.lit(1).cast("bigint").alias("n")).write.mode("overwrite").parquet(f"{root}/arrived/{number}")
    arrived = spark.read.schema(_ORIGINALS).parquet(f"{root}/arrived/{number}")
    before = spark.createDataFrame([], _ORIGINALS) if number == 0 else spark.read.schema(_ORIGINALS).parquet(
        *[f"{root}/originals/{k}" for k in range(number)])

    least = arrived.where("id is not null").groupBy("text_key").agg(F.min("id").alias("id"))
    stored = before.groupBy("text_key").agg(F.min("id").alias("stored_id"))
    smaller = least.join(stored, "text_key", "left").where("stored_id is null or id <= stored_id")
    gained = arrived.join(smaller.select("text_key", "id"), ["text_key", "id"], "left_semi")
    replaced = smaller.where("id < stored_id").select("text_key", F.col("stored_id").alias("id"))
    retracted = before.join(replaced, ["text_key", "id"], "left_semi").withColumn("n", -F.col("n"))
    gained.unionByName(retracted).write.mode("overwrite").parquet(f"{root}/originals/{number}")

    moved = spark.read.schema(_ORIGINALS).parquet(f"{root}/originals/{number}")
    as_copy = F.col("mask").bitwiseOR(F.lit(COPY))
    counted = (arrived.withColumn("mask", F.when(F.col("id").isNull(), F.col("mask")).otherwise(as_copy))
               .unionByName(moved).unionByName(moved.withColumn("mask", as_copy).withColumn("n", -F.col("n"))))
    counted.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(
        f"{root}/counters/{number}")


def interaction_report(counters: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from documents counted by (part, mask, good, toxic).

    All counts follow from how many documents pass each subset of the filters, of
    which a part has 32. ``shapley`` is what the step's filter removes, summed over all orders.
    """
    def passing(kind: Column) -> Column:
        return F.array(*[F.sum(F.when((F.col("mask").bitwiseAND(F.lit(s)) == 0) & kind, F.col("n")).otherwise(0)) for s in _SUBSETS])

    parts = counters.groupBy("part").agg(passing(F.lit(True)).alias("all"), passing(F.col("good")).alias("good"),
                                         passing(F.col("toxic")).alias("toxic"))
    shares = F.array(*[_over_all_orders(F.col("all"), 1 << k) for k in range(len(LETTERS))])
    orders = F.array(*[F.lit("".join(p)) for p in permutations(LETTERS)])
    steps = parts.select("*", shares.alias("shares"), F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))).alias("step"))

    def applied(last: Column) -> Column:
        """The subset of the filters up to the given step."""
        return reduce(Column.__add__, [F.when(F.instr("filter_order", letter) <= last, 1 << k).otherwise(0)
                                       for k, letter in enumerate(LETTERS)])

    steps = steps.select("*", applied(F.col("step")).alias("now"), applied(F.col("step") - 1).alias("before"))
    own = F.col("now") - F.col("before")

    def at(counts: str, subset: Column) -> Column:
        return F.element_at(counts, (subset + 1).cast("int"))

    everything = F.lit(len(_SUBSETS) - 1)
    removed = at("all", F.col("before")) - at("all", F.col("now"))
    return steps.select(
        "part", "filter_order", "step", at("all", F.col("now")).alias("kept"), removed.alias("removed"),
        (at("all", F.lit(0)) - at("all", own) - removed).alias("redundant"),
        (at("all", everything - own) - at("all", everything)).alias("unique_fails"),
        (at("good", F.col("before")) - at("good", F.col("now"))).alias("good_lost"),
        (at("toxic", F.col("before")) - at("toxic", F.col("now"))).alias("toxic_lost"),
        F.element_at("shares", (F.log2(own) + 1).cast("int")).alias("shapley"))


def _over_all_orders(passing: Column, own: int) -> Column:
    """What one filter removes summed over all orders: a subset precedes it in |s|! (others - |s|)! of them."""
    others = len(LETTERS) - 1
    return reduce(Column.__add__, [
        (passing[s] - passing[s | own]) * (factorial(s.bit_count()) * factorial(others - s.bit_count()))
        for s in _SUBSETS if not s & own])
