"""Hard negatives: for an anchor and a vector of its label, the closest vectors of other labels below a ceiling.

Vectors are dealt into blocks. A block scores a group of anchors with all of its
vectors in one matrix product; the best scores of a few of its rows then tell
which rows can be among the best of all, so that only those are sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sinks.storage import freeze

#: Every so many rows are looked at first, for a floor under the best scores.
STRIDE = 32
#: Scores held at once, for a group of anchors.
GROUP_SCORES = 4_000_000
#: A task holds one block of vectors, of about this many components.
BLOCK_COMPONENTS = 4_000_000
SCALE = 256
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """(anchor, positive, rank, negative) with scores, for every row of ``vectors`` that ``is_anchor`` picks.

    Components are rounded down to 1/256; a score is the integer inner product of
    two vectors, and higher ones come first, ties by the smaller id. An anchor's
    positives are its first ``positives`` other rows of the same label. The negatives of a positive are the
    first ``negatives`` rows of other labels whose score is between ``least_percent`` and
    ``most_percent`` percent of the positive's; above that they may be unlabelled positives.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no
    part. Of rows that share an id, the one with the least label and vector
    counts. Shorter vectors are filled up with zeros. Scores are exact below 2^53.

    All vectors are dealt into blocks of bounded size, every anchor meets every
    block, and a block sends back only its best rows.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(1, width or 1)
    blocks = max(1, -(-count * width // BLOCK_COMPONENTS))
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    asked = anchors.withColumn("positives", F.lit(None).cast("array<struct<id: bigint, score: bigint>>"))
    near = freeze(first(_search(rows, asked, blocks, width, lambda block, *anchor: block.positives(*anchor, positives)),
                        ["anchor_id"], positives), "positives")
    asked = anchors.join(near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives")), "id")
    found = _search(rows, asked, blocks, width,
                    lambda block, *anchor: block.negatives(*anchor, negatives, least_percent, most_percent))
    return first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, width: int, ask: Callable) -> DataFrame:
    """What ``ask(block, scores, id, label, positives)`` finds for every anchor in every block of rows."""
    own = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"),
                      "id", "label", "vector", F.lit(None).cast(anchors.schema["positives"].dataType).alias("positives"))
    every = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"),
                           "id", "label", "vector", "positives")
    dealt = own.union(every).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks", "id", "label", "vector")
    return dealt.mapInArrow(lambda batches: _answers(batches, width, ask), _FOUND)


def _answers(batches: Iterator[pa.RecordBatch], width: int, ask: Callable) -> Iterator[pa.RecordBatch]:
    """Gather the rows of one block, then let its anchors ask as they come."""
    parts: list[tuple] = []
    block, number = None, None
    for batch in batches:
        places, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((places[1:] != places[:-1]) | (asks[1:] != asks[:-1])) + 1
        for first, end in zip([0, *cuts], [*cuts, len(places)]):
            run = batch.slice(first, end - first)
            ids, labels = run.column("id").to_numpy(), run.column("label").to_numpy()
            vectors = _quantised(run.column("vector"), width)
            if places[first] != number:
                parts, block, number = [], None, places[first]
            if not asks[first]:
                parts.append((ids, labels, vectors))
                continue
            if block is None and parts:
                block, parts = Block(*(np.concatenate(x) for x in zip(*parts))), []
            if block is None:
                continue
            group, asked = max(1, GROUP_SCORES // len(block.ids)), run.column("positives").to_pylist()
            found = [(anchor, *row) for at in range(0, len(ids), group)
                     for scores, anchor, label, positives in zip(block.scores(vectors[at:at + group]), ids[at:at + group].tolist(),
                                                                 labels[at:at + group], asked[at:at + group])
                     for row in ask(block, scores, anchor, label, positives)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)],
                                                 ["anchor_id", "positive_id", "positive_score", "id", "score"])


def _quantised(column: pa.Array, width: int) -> np.ndarray:
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * values)
    return out


class Block:
    """Vectors sorted by label and id, so that the rows of one label lie side by side."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        once = np.concatenate(([True], ids[1:] != ids[:-1]))
        order = np.flatnonzero(once)[np.argsort(labels[once], kind="stable")]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.longest = _longest(self.vectors)
        self.short = self.vectors.astype(np.float32)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """The score of every row with each of the given vectors."""
        # No sum on the way exceeds the product of the lengths, and single precision holds whole numbers below 2^24.
        if self.longest * _longest(vectors) < 2 ** 24:
            return vectors.astype(np.float32) @ self.short.T
        return vectors @ self.vectors.T

    def positives(self, scores: np.ndarray, anchor: int, label: int, _: None, most: int) -> Iterator[tuple]:
        first, end = np.searchsorted(self.labels, [label, label + 1])
        # One more than asked for, since the anchor itself may be among them.
        found = [(row, score) for row, score in _best(scores[first:end], self.ids[first:end], most + 1, -np.inf, np.inf)
                 if row != anchor]
        for row, score in found[:most]:
            yield None, None, row, score

    def negatives(self, scores: np.ndarray, anchor: int, label: int, positives: list[dict], most: int,
                  least_percent: int, most_percent: int) -> Iterator[tuple]:
        first, end = np.searchsorted(self.labels, [label, label + 1])
        scores[first:end] = np.nan
        for positive in positives:
            score = positive["score"]
            low, high = -(-least_percent * score // 100), most_percent * score // 100
            for row, found in _best(scores, self.ids, most, low, high):
                yield positive["id"], score, row, found


def _longest(vectors: np.ndarray) -> float:
    return float(np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0)))


def _best(scores: np.ndarray, ids: np.ndarray, most: int, low: float, high: float) -> list[tuple[int, int]]:
    """The ``most`` best rows whose score is from ``low`` to ``high``; ties go to the smaller id."""
    if low > high:
        return []
    # The last of the best among a few rows is a floor for the best of all.
    few = scores[::STRIDE]
    few = few[(few >= low) & (few <= high)]
    if len(few) >= most:
        low = np.partition(few, len(few) - most)[len(few) - most]
    rows = np.flatnonzero((scores >= low) & (scores <= high))
    best = rows[np.lexsort((ids[rows], -scores[rows]))[:most]]
    return list(zip(ids[best].tolist(), scores[best].astype(np.int64).tolist()))
