"""Passages that occur more than once in a corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.induced_sorting import repeated_strings
from starloom.llm.texts import mix, rows_with, slices
from starloom.sinks.storage import freeze

GRAM = 16
MOST_TOGETHER = 50_000
_BASE = 0x5851F42D4C957F2D
_KEY = ["id", "text_hash"]


def repeated_ranges(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The byte ranges of every text that a string of ``length`` bytes covers which also starts anywhere else.

    Returns ``id``, ``text_hash``, ``starts`` and ``ends`` (overlapping, unordered) for the
    texts that have any. Strings lie within one text and are judged on the input.

    Every string is filed under its anchor, the first of its 16-byte pieces with
    the least hash; strings that follow each other with one anchor form a
    stretch, about one per 90 bytes. Equal strings have equal anchors, so a
    stretch whose anchor occurs once is done, and one that occurs again whole is
    repeated whole. Only where stretches around equal anchors differ - at the
    ends of shared passages and around edits - are single strings compared: the
    suffixes at the anchors are sorted by Spark, and those before them are
    induced with their common prefixes. Anchors with more than
    ``MOST_TOGETHER`` stretches are not gathered for that; their strings are
    counted one by one, in sums that Spark makes before it shuffles.
    """
    if length < GRAM:
        raise ValueError(f"passages of fewer than {GRAM} bytes are not supported")
    texts = _keyed(docs, id_col, text_col)
    stretches = freeze(texts.where(F.octet_length("text") >= length).mapInArrow(
        lambda batches: _stretches(batches, length),
        "id bigint, text_hash bigint, at int, n int, least bigint, content bigint"), "stretches")
    shared = stretches.groupBy("least").agg(F.count(F.lit(1)).alias("c"), (F.min("content") != F.max("content")).alias(
        "mixed")).where("c > 1")
    shared = freeze(stretches.join(shared, "least"), "shared-stretches")
    alike = shared.groupBy("least", "content").agg(F.count(F.lit(1)).alias("alike"), F.min(F.struct(*_KEY, "at")).alias("one"))
    shared = freeze(shared.join(alike, ["least", "content"]), "alike-stretches")
    whole = shared.where("alike > 1").select(*_KEY, F.col("at").alias("start"), (F.col("at") + F.col("n") - 1 + length).alias("end"))

    # One of each kind of stretch stands for all; the answer matters where there is just one.
    open_ones = shared.where(F.col("mixed") & (F.struct(*_KEY, "at") == F.col("one"))).withColumn(
        "place", F.struct("at", "n", "least", (F.col("alike") == 1).alias("asks")))

    def with_texts(some: DataFrame) -> DataFrame:
        asked = freeze(some.groupBy(*_KEY).agg(F.collect_list("place").alias("places")), "open-stretches")
        return rows_with(texts, asked, _KEY).join(asked, _KEY).select(*_KEY, "text", "places")

    contexts = with_texts(open_ones.where(F.col("c") <= MOST_TOGETHER)).mapInArrow(
        lambda batches: _contexts(batches, length),
        "id bigint, text_hash bigint, least bigint, anchor int, nearest int, asks boolean, right binary, left binary")
    induced = contexts.repartition("least").sortWithinPartitions("least", "right").mapInArrow(
        lambda batches: _induced(batches, length), "id bigint, text_hash bigint, start int, end int")
    strings = freeze(with_texts(open_ones.where(F.col("c") > MOST_TOGETHER)).mapInArrow(
        lambda batches: _strings(batches, length),
        "id bigint, text_hash bigint, at int, asks boolean, string bigint"), "strings")
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("string")
    single = strings.where("asks").join(again, "string", "left_semi").select(
        *_KEY, F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    return whole.union(induced).union(single).groupBy(*_KEY).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def repeated_text_digest(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` after cutting all repeated ranges.

    Every copy of a passage is cut. Null texts count as empty, and equal rows are copies of each other like any others.
    """
    texts = _keyed(docs, id_col, text_col)
    ranges = freeze(repeated_ranges(docs, length, id_col, text_col), "repeated-ranges")
    cut = freeze(rows_with(texts, ranges, _KEY).dropDuplicates(_KEY).join(ranges, _KEY).mapInArrow(
        lambda batches: _cut(batches, False),
        "id bigint, text_hash bigint, n_removed bigint, n_spans bigint, kept binary").select(
            *_KEY, "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256")), "cut-texts")
    rows = texts.select(F.col("own_id").alias(id_col), *_KEY, F.octet_length("text").cast("bigint").alias("n_bytes"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("whole_sha256"))
    return rows.join(cut, _KEY, "left").select(
        id_col, "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"))


def without_repeated_text(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all repeated ranges cut from ``text_col``; characters that are covered in part stay.

    All rows and other columns are kept; a text that is repeated whole becomes empty.
    """
    ranges = freeze(repeated_ranges(docs, length, id_col, text_col), "repeated-ranges")
    cut = rows_with(_keyed(docs, id_col, text_col), ranges, _KEY).dropDuplicates(_KEY).join(ranges, _KEY).mapInArrow(
        lambda batches: _cut(batches, True),
        "id bigint, text_hash bigint, n_removed bigint, n_spans bigint, kept binary")
    cut = freeze(cut.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"),
                            F.col("kept").cast("string").alias("_kept")), "cut-texts")
    same = (F.coalesce(docs[id_col].cast("bigint"), F.lit(0)) == cut["_id"]) & (F.xxhash64(docs[text_col]) == cut["_hash"])
    return docs.join(cut, same, "left").select(
        *[F.coalesce("_kept", docs[c]).alias(c) if c == text_col else docs[c] for c in docs.columns])


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts with a key that also tells rows with equal or null ids apart, unless their texts are equal."""
    return docs.select(F.col(id_col).alias("own_id"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)).alias("id"),
                       F.xxhash64(text_col).alias("text_hash"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(size, np.uint64(b)))) for b in (_BASE, inverse))


class _Hashes:
    """Hashes of any substring of a slice of bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(19, int(len(data)).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Of the substring of this length at every place."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    wide = length - GRAM + 1
    for batch in batches:
        for first, _, data, offsets in slices(batch.column("text")):
            hashes = _Hashes(data)
            pieces = hashes.every(GRAM)
            least, width = pieces, 1
            while 2 * width <= wide:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            if width < wide:
                least = np.minimum(least[:width - wide], least[wide - width:])
            inside = np.ones(len(least) + 1, bool)
            inside[-1] = False
            for end in offsets[1:-1]:
                inside[max(0, end - length + 1):end] = False
            begins = inside.copy()
            # The anchor changes when a lesser piece comes in, or when it falls out itself.
            begins[1:-1] &= ~inside[:-2] | (least[1:] != least[:-1]) | (pieces[:len(least) - 1] == least[:-1])
            at = np.flatnonzero(begins)
            stops = np.flatnonzero(~inside)
            until = np.minimum(np.append(at[1:], len(least)), stops[np.searchsorted(stops, at)])
            number = until - at
            doc = np.searchsorted(offsets, at, side="right") - 1
            rows = pa.array(doc + first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("text_hash").take(rows),
                 pa.array((at - offsets[doc]).astype(np.int32)), pa.array(number.astype(np.int32)),
                 pa.array(least[at].view(np.int64)), pa.array(hashes.of(at, at + number - 1 + length).view(np.int64))],
                ["id", "text_hash", "at", "n", "least", "content"])


def _listed(batch: pa.RecordBatch, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start in the slice, number of strings, anchor hash and asking mark of every listed stretch."""
    places = batch.column("places")
    row = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
    at, n, least, asks = (x.to_numpy(zero_copy_only=False) for x in places.flatten().flatten())
    return row, offsets[row] + at, n.astype(np.int64), least, asks


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The hash of every single string in the listed stretches."""
    for batch in batches:
        for first, end, data, offsets in slices(batch.column("text")):
            part = batch.slice(first, end - first)
            row, start, n, _, asks = _listed(part, offsets)
            start = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            row, asks = np.repeat(row, n), np.repeat(asks, n)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), part.column("text_hash").take(pa.array(row)),
                 pa.array((start - offsets[row]).astype(np.int32)), pa.array(asks),
                 pa.array(_Hashes(data).of(start, start + length).view(np.int64))],
                ["id", "text_hash", "at", "asks", "string"])


def _contexts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes on either side of the anchor of every listed stretch."""
    wide = length - GRAM + 1
    for batch in batches:
        for first, end, data, offsets in slices(batch.column("text")):
            part = batch.slice(first, end - first)
            row, start, n, least, asks = _listed(part, offsets)
            pieces = np.append(_Hashes(data).every(GRAM).view(np.int64), np.zeros(wide, np.int64))
            anchor = np.concatenate([start[k:k + 10_000] + (pieces[start[k:k + 10_000, None] + np.arange(wide)]
                                                            == least[k:k + 10_000, None]).argmax(axis=1)
                                     for k in range(0, len(start), 10_000)] or [start])
            raw = data.tobytes()
            back = raw[::-1]
            right = [raw[a:e] for a, e in zip(anchor, start + n - 1 + length)]
            left = [back[len(raw) - a:len(raw) - s] for a, s in zip(anchor, start)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), part.column("text_hash").take(pa.array(row)), pa.array(least),
                 pa.array((anchor - offsets[row]).astype(np.int32)),
                 pa.array((anchor - start - n + 1).astype(np.int32)), pa.array(asks), pa.array(right, pa.binary()),
                 pa.array(left, pa.binary())],
                ["id", "text_hash", "least", "anchor", "nearest", "asks", "right", "left"])


def _induced(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated strings; whole groups of rows with one anchor hash are sorted together."""
    kept: list[pa.RecordBatch] = []
    waiting = 0
    for batch in batches:
        least = batch.column("least").to_numpy()
        if waiting + len(least) >= MOST_TOGETHER and len(least):
            # Up to here every group is complete: the last one may go on in the next batch.
            cut = int(np.searchsorted(least, least[-1]))
            if cut or (kept and kept[-1].column("least")[-1].as_py() != least[0]):
                yield from _ranges([*kept, batch.slice(0, cut)], length)
                kept, batch, waiting = [], batch.slice(cut), 0
        if batch.num_rows:
            kept.append(batch)
            waiting += batch.num_rows
    yield from _ranges(kept, length)


def _ranges(batches: list[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches([b for b in batches if b.num_rows]).combine_chunks() if any(
        b.num_rows for b in batches) else None
    if table is None:
        return
    wide = length - GRAM + 1

    def matrix(name: str, width: int) -> tuple[np.ndarray, np.ndarray]:
        column = table.column(name).to_pylist()
        return (np.frombuffer(b"".join(x.ljust(width, b"\0") for x in column), np.uint8).reshape(-1, width),
                np.array([len(x) for x in column]))

    least = table.column("least").to_numpy()
    group = np.cumsum(np.concatenate(([0], least[1:] != least[:-1])))
    found = repeated_strings(group, *matrix("right", length), *matrix("left", wide - 1), length)
    found &= np.arange(wide) >= table.column("nearest").to_numpy()[:, None]
    found &= table.column("asks").to_numpy(zero_copy_only=False)[:, None]
    edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, nearest = np.nonzero(edges == 1)
    furthest = np.nonzero(edges == -1)[1] - 1
    anchor = table.column("anchor").to_numpy()[row]
    yield from pa.table([table.column("id").take(row), table.column("text_hash").take(row),
                         pa.array((anchor - furthest).astype(np.int32)),
                         pa.array((anchor - nearest + length).astype(np.int32))],
                        names=["id", "text_hash", "start", "end"]).to_batches()


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """Texts without their ranges, with the bytes and the maximal runs removed."""
    for batch in batches:
        out = []
        for k in range(batch.num_rows):
            text = batch.column("text")[k].as_py().encode()
            steps = np.zeros(len(text) + 1, np.int64)
            np.add.at(steps, np.array(batch.column("starts")[k].values), 1)
            np.add.at(steps, np.array(batch.column("ends")[k].values), -1)
            gone = np.cumsum(steps[:-1]) > 0
            data = np.frombuffer(text, np.uint8)
            if whole_characters:
                head = np.flatnonzero((data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, head), np.diff(np.append(head, len(data))))
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            out.append((int(gone.sum()), spans, data[~gone].tobytes()))
        removed, spans, kept = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_hash"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(kept, pa.binary())], ["id", "text_hash", "n_removed", "n_spans", "kept"])
