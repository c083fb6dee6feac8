"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, data_dir) that works on all its
predecessor kept; ``run`` stores each stage's result as Parquet and hands the
stored table on. All stages but the last return the columns of ``documents``.

Null and empty texts go in the first stage. Documents are told apart by ``doc_id``:
rows that share one stay or go together, and a row without one is never dropped
as a copy or for what it holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import benchmark_overlaps
from starloom.llm.language import train_language
from starloom.llm.near_duplicates import near_duplicate_groups
from starloom.llm.packing import pack_by_retrieval
from starloom.llm.repeated_text import without_repeated_text
from starloom.llm.texts import rows_with
from starloom.session import prepare
from starloom.sinks.storage import freeze


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in no language that the labelled ones teach."""
    prepare(spark)
    return docs.where(train_language(docs).predict(F.col("text"))["accepted"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    prepare(spark)
    groups = freeze(near_duplicate_groups(docs).where("doc_id != group_id"), "extra-copies")
    return rows_with(docs, groups, ["doc_id"], "left_anti")


def repeated_passages_cut(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; all documents stay."""
    prepare(spark)
    return without_repeated_text(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def benchmark_free(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    prepare(spark)
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = freeze(benchmark_overlaps(docs, benchmark).where("contaminated"), "contaminated")
    return rows_with(docs, found, ["doc_id"], "left_anti")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 token ids, similar documents together."""
    prepare(spark)
    return pack_by_retrieval(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", repeated_passages_cut),
    ("benchmark decontamination", benchmark_free),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    prepare(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
