"""Groups of near-duplicate documents, by BagMinHash signatures over five-word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import bagminhash
from starloom.llm.components import connected_components
from starloom.llm.texts import SLICE_BYTES, byte_view, release_buffers, rows_with, shingle_multisets, slices
from starloom.sinks.storage import freeze

COMPONENTS, ROWS_PER_BAND = 128, 5
BLOCK = 1_000
_ELEMENT = np.uint64((1 << 52) - 1)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``id_col`` and ``group_id`` (the smallest id of the document's group) of every row.

    Two texts are linked if the multisets of their word shingles have a
    weighted Jaccard similarity of at least ``similarity``; a group is all that
    links connect. Candidates share one of 25 bands of their signatures (a pair
    at 0.8 is missed about once in 20,000 pairs) and are verified on their
    whole texts.

    Equal texts are one class and take part once. Within a band, documents are
    first compared with one leader, then with another one drawn for that band,
    then with everything in the band that is still in another group: a large
    group of copies joins up in the first two steps, at one comparison per
    member, and no candidate pair between two final groups stays unchecked.

    Null texts are in no group but their own; texts without a word only equal
    their exact copies. A repeated id counts as one document with several
    texts; a null id gets a null group. Other columns are not used.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = freeze(texts.where("text is not null and id is not null").mapInArrow(
        lambda batches: _sign(batches, shingle_words), "id bigint, text_key binary, bands array<bigint>"), "signatures")
    classes = signed.groupBy("text_key").agg(F.min("id").alias("class"))
    exact = signed.select("id", "text_key").join(classes, "text_key").select("id", "class")
    exact = freeze(exact.where("id != class"), "exact-copies")
    bands = signed.join(exact, "id", "left_anti").select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = freeze(bands.join(shared.select("band", "leader"), "band"), "bands")

    pairs = members.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b"))
    links = _verified(texts, pairs, shingle_words, similarity)
    grouped, mixed = _mixed_bands(members, links)
    pairs = grouped.join(mixed, "band").where("group != drawn.group").select("drawn.id", "id").toDF("a", "b")
    links = links.union(_verified(texts, pairs, shingle_words, similarity))
    links = links.union(_links_across(texts, *_mixed_bands(members, links), shingle_words, similarity))
    all_links = links.union(exact.select(F.col("class").alias("a"), F.col("id").alias("b")))
    groups = connected_components(all_links)
    return docs.select(F.col(id_col)).join(groups, F.col(id_col).cast("bigint") == groups["id"], "left").select(
        id_col, F.coalesce("component", F.col(id_col).cast("bigint")).alias("group_id"))


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The exact-text key and the band keys of every text; a text without words has no bands."""
    for batch in batches:
        ids = batch.column("id")
        for first, end, data, offsets in slices(batch.column("text")):
            elements, rows, counts = shingle_multisets(data, offsets, size)
            some = np.bincount(rows, minlength=end - first) > 0
            keys = bagminhash.band_keys(bagminhash.signatures(elements, rows, counts, end - first, COMPONENTS),
                                        ROWS_PER_BAND)
            ends = np.concatenate(([0], np.cumsum(some * keys.shape[1])))
            raw = data.tobytes()
            digests = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, end - first), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[some].ravel(), pa.int64()))],
                ["id", "text_key", "bands"])


def _mixed_bands(members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(band, id, group so far), and the bands that span several groups with their size and one member drawn."""
    groups = connected_components(links)
    grouped = members.select("band", "id").join(groups, "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("group"))
    mixed = grouped.groupBy("band").agg(
        F.min("group").alias("g"), F.max("group").alias("h"), F.count(F.lit(1)).alias("n"),
        F.expr("min_by(struct(id, group), xxhash64(id, band))").alias("drawn")).where("g != h")
    return grouped, mixed.select("band", "n", "drawn")


def _verified(texts: DataFrame, pairs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity; every pair is compared once."""
    pairs = freeze(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    used = freeze(rows_with(texts, pairs.select(F.col("a").alias("id")).union(pairs.select("b")), ["id"]), "pair-texts")
    joined = pairs.join(used.toDF("a", "text_a"), "a").join(used.toDF("b", "text_b"), "b")
    return freeze(joined.select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _similar(batches, size, similarity), "a bigint, b bigint"), "near-links")


def _links_across(texts: DataFrame, grouped: DataFrame, mixed: DataFrame, size: int, similarity: float) -> DataFrame:
    """All links between different groups within the mixed bands.

    Documents outside the drawn member's group are looked up in an inverted
    index of the band's shingles, so no candidate pair becomes a row. A large
    band is cut into blocks of about ``BLOCK`` documents; every block of
    lookups meets every block of the index in a task of its own.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)
    rows = grouped.join(mixed, "band")
    index = rows.select("band", own.alias("i"), F.explode(every).alias("j"), F.lit(False).alias("asks"), "id", "group")
    asked = rows.where("group != drawn.group").select(
        "band", F.explode(every).alias("i"), own.alias("j"), F.lit(True).alias("asks"), "id", "group")
    both = freeze(index.union(asked), "open-bands")
    dealt = both.join(rows_with(texts, both, ["id"]), "id").repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
    return freeze(dealt.mapInArrow(lambda batches: _looked_up(batches, size, similarity),
                                   "a bigint, b bigint").distinct(), "links-across")


def _looked_up(batches: Iterator[pa.RecordBatch], size: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Links found in each (band, i, j) run of rows, which may span batches. Only shingle sets are kept, no texts."""
    kept: list[tuple] = []
    block = None
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("band", "i", "j"))))
        rows = zip(keys, *(batch.column(c).to_pylist() for c in ("asks", "id", "group")),
                   slices(batch.column("text"), most_rows=1))
        for key, asks, doc, group, (_, _, data, offsets) in rows:
            if key != block:
                yield from _ask(kept, similarity)
                kept, block = [], key
            elements, _, counts = shingle_multisets(data, offsets, size)
            kept.append((asks, doc, group, elements & _ELEMENT, counts.astype(np.int32)))
    yield from _ask(kept, similarity)


def _ask(rows: list[tuple], similarity: float) -> Iterator[pa.RecordBatch]:
    """Look up every asking row's shingles among the other rows of one block."""
    asking, indexed = [r for r in rows if r[0]], [r for r in rows if not r[0]]
    if not asking or not indexed:
        return
    ids, groups = np.array([r[1] for r in indexed]), np.array([r[2] for r in indexed])
    totals = np.array([r[4].sum() for r in indexed], np.int64)
    elements, weight = (np.concatenate([r[k] for r in indexed]) for k in (3, 4))
    owner = np.repeat(np.arange(len(indexed), dtype=np.int32), [len(r[3]) for r in indexed])
    order = np.argsort(elements, kind="stable")
    elements, owner, weight = elements[order], owner[order], weight[order]
    found = []
    for _, doc, group, own, counts in asking:
        low, high = np.searchsorted(elements, own, "left"), np.searchsorted(elements, own, "right")
        n = high - low
        at = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        shared = np.bincount(owner[at], np.minimum(weight[at], np.repeat(counts, n)), len(indexed))
        near = shared >= similarity * np.maximum(counts.sum() + totals - shared, 1)
        found += [(doc, ids[x]) for x in np.flatnonzero(near & (groups != group))]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])


def _similar(batches: Iterator[pa.RecordBatch], size: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = byte_view(batch.column("text_a")), byte_view(batch.column("text_b"))
        sizes = np.diff(left[1]) + np.diff(right[1])
        blocks = np.cumsum(sizes) // SLICE_BYTES
        keep = np.zeros(batch.num_rows, bool)
        for block in np.unique(blocks):
            for first in range(*(at := np.flatnonzero(blocks == block)[[0, -1]] + (0, 1)), 4_000):
                end = min(first + 4_000, at[1])
                keep[first:end] = _jaccard(*(shingle_multisets(
                    data[o[first]:o[end]], o[first:end + 1] - o[first], size) for data, o in (left, right)),
                    end - first) >= similarity
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))
        release_buffers()


def _jaccard(left: tuple, right: tuple, n_rows: int) -> np.ndarray:
    """Weighted Jaccard similarity of the left and right multiset of every row; 0 where both are empty."""
    common, i, j = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.bincount(left[1][i], np.minimum(left[2][i], right[2][j]), n_rows)
    total = np.bincount(left[1], left[2], n_rows) + np.bincount(right[1], right[2], n_rows)
    return shared / np.maximum(total - shared, 1)
