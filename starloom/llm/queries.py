"""The operators of this package, each applied to its whole standard table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.chat import rotate_perspectives
from starloom.llm.decontamination import benchmark_overlaps
from starloom.llm.distribution_rules import apply_distribution_rules, language_references
from starloom.llm.embedding_duplicates import near_duplicate_vectors
from starloom.llm.filter_audit import audit_filters
from starloom.llm.language import train_language
from starloom.llm.near_duplicates import near_duplicate_groups
from starloom.llm.packing import pack_by_retrieval
from starloom.llm.quality import POSITIVES, train_quality
from starloom.llm.repeated_text import repeated_text_digest
from starloom.llm.sharding import assign_shards
from starloom.llm.token_files import read_token_files, write_token_files


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
