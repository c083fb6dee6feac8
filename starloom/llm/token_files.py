"""Token-id files: documents in id order, rANS-coded in blocks that decode in parallel.

A token file is a Parquet table in shared storage; every row is a segment that
decodes without any other row:

* ``part``, ``before`` - the segment's place: its range of ids, and the token ids stored before it there
* ``doc_ids``, ``lengths`` - its documents, in order, with their numbers of token ids
* ``table`` - the frequency table shared by the segment's blocks (zlib, little-endian 32-bit)
* ``blocks`` - interleaved rANS blocks: ``n``, checkpoint ``states`` and positions ``at``, ``words``, ``crc``
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm import rans
from starloom.llm.tokens import encoder

SEGMENT_IDS, BLOCK_IDS = 4_000_000, 1_000_000
_BLOCK = "struct<n bigint, states binary, at binary, words binary, crc bigint>"
_SEGMENT = (f"part int, before bigint, doc_ids array<bigint>, lengths array<bigint>, table binary, "
            f"blocks array<{_BLOCK}>")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and store the ids at ``path`` in ascending ``id_col`` order.

    Null texts count as empty and null ids come first; rows with equal ids stay
    apart, in an order of their own. A text longer than a segment has one of its
    own. An empty table gives an empty file. Texts are sorted by range, so each
    task holds one segment at a time, whatever the size of its range.
    """
    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(lambda batches: _segments(batches, tokenizer_path, end_id), _SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files at ``path``: per document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    stored = spark.read.parquet(path)
    sizes = stored.select("part", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    sizes = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    decoded = stored.mapInArrow(_documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return decoded.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_ids(segment: dict) -> np.ndarray:
    """All token ids of one stored segment, checked against its checksums."""
    decoder = rans.Decoder(np.frombuffer(zlib.decompress(segment["table"]), "<u4").astype(np.int64))
    blocks = [decoder.decode({"n": b["n"], "crc": b["crc"], "states": np.frombuffer(b["states"], "<u8"),
                              "at": np.frombuffer(b["at"], "<i8"), "words": np.frombuffer(b["words"], "<u4")})
              for b in segment["blocks"]]
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint32)


def _segments(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(tokenizer_path).encode, np.uint32(end_id).tobytes()
    part, before = TaskContext.get().partitionId(), 0
    doc_ids: list = []
    pieces: list[bytes] = []
    waiting = 0
    for batch in batches:
        for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            doc_ids.append(doc_id)
            pieces.append(encode(text.as_py() or "") + end)
            waiting += len(pieces[-1]) // 4
            if waiting >= SEGMENT_IDS:
                yield _segment(part, before, doc_ids, pieces)
                doc_ids, pieces, before, waiting = [], [], before + waiting, 0
    if doc_ids:
        yield _segment(part, before, doc_ids, pieces)


def _segment(part: int, before: int, doc_ids: list, pieces: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(pieces), "<u4")
    table = rans.frequency_table(np.bincount(ids))
    blocks = []
    for first in range(0, len(ids), BLOCK_IDS):
        block = rans.encode(ids[first:first + BLOCK_IDS], table)
        blocks.append({k: v.tobytes() if isinstance(v, np.ndarray) else v for k, v in block.items()})
    row = {"part": part, "before": before, "doc_ids": doc_ids, "lengths": [len(p) // 4 for p in pieces],
           "table": zlib.compress(table.astype("<u4").tobytes()), "blocks": blocks}
    return pa.RecordBatch.from_pylist([row], schema=pa.schema([
        ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())), ("table", pa.binary()),
        ("blocks", pa.list_(pa.struct([("n", pa.int64()), ("states", pa.binary()), ("at", pa.binary()),
                                       ("words", pa.binary()), ("crc", pa.int64())])))]))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            segment = batch.slice(k, 1).to_pylist()[0]
            raw = np.ascontiguousarray(token_ids(segment), "<u4").tobytes()
            lengths = np.array(segment["lengths"], np.int64)
            starts = np.cumsum(lengths) - lengths
            crcs = [zlib.crc32(raw[4 * s:4 * (s + n)]) for s, n in zip(starts, lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(lengths), segment["part"], np.int32)), pa.array(segment["doc_ids"], pa.int64()),
                 pa.array(starts + segment["before"]), pa.array(lengths), pa.array(crcs, pa.int64())],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"])
