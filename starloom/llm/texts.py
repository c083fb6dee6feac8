"""Reading the bytes, words and word shingles of Arrow text columns with numpy.

A word is a run of bytes without ASCII white space. All work goes over the raw
UTF-8 buffer of a batch, in slices of bounded size, so a task's memory does not
depend on how many rows Arrow puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_KEYS = 2_000_000
SLICE_BYTES = 500_000
SLICE_ROWS = 4_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def rows_with(texts: DataFrame, wanted: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """The rows of ``texts`` whose keys occur in ``wanted``, or with ``left_anti`` those whose keys do not.

    While there are at most ``MOST_BROADCAST_KEYS`` of them, the keys go to the
    texts, which then need no shuffle; beyond that, both sides are shuffled.
    """
    found = wanted.select(*keys).distinct()
    return texts.join(F.broadcast(found) if wanted.count() <= MOST_BROADCAST_KEYS else found, keys, how)


def release_buffers() -> None:
    """Return the memory of batches that are done with; Arrow would keep it for as long as the worker process lives."""
    pa.default_memory_pool().release_unused()


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its ``rows + 1`` offsets into them; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    return data, offsets


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES,
           most_rows: int = SLICE_ROWS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets from 0) of consecutive runs of rows; a longer text stands alone."""
    data, offsets = byte_view(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        end = min(max(end, first + 1), first + most_rows, rows)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end
    release_buffers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a common public hash)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the ``rows + 1`` offsets of each row's words."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]  # a word never runs on from one row into the next
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    at = np.arange(len(data), dtype=np.int64)
    at -= np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(data)]))))
    powers = np.full(int(at.max()) + 1, _BASE)
    powers = np.multiply.accumulate(powers)
    values = np.where(inside, data.astype(np.uint64) + np.uint64(1), np.uint64(0)) * powers[at]
    return mix(np.add.reduceat(values, starts)), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words, and the index of its row.

    A row with fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - offsets[row]
    length = np.minimum(counts, size)[row]
    keep = np.flatnonzero(place <= counts[row] - length)
    if not len(keep):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = length[keep].astype(np.uint64)
    for k in range(size):
        there = keep + k
        inside = k < length[keep]
        out = np.where(inside, (out ^ words[np.minimum(there, len(words) - 1)]) * _BASE + np.uint64(k), out)
    return mix(out), row[keep]


def multisets(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, element) and counts, sorted by row and element; at most 4,096 rows.

    Elements keep 52 bits of their hash, so that row and element sort as one number.
    """
    keys = np.sort((rows.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    if not len(keys):
        return keys, np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    counts = np.diff(np.concatenate((first, [len(keys)])))
    return keys[first], (keys[first] >> np.uint64(52)).astype(np.int64), counts


def shingle_multisets(data: np.ndarray, offsets: np.ndarray, size: int):
    """:func:`multisets` of the word shingles of a slice."""
    return multisets(*shingle_hashes(*word_hashes(data, offsets), size))
