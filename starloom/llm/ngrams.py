"""Hashed byte n-grams of whole texts: sparse features for training, fast linear scores for prediction."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.texts import slices, word_hashes


@dataclass(frozen=True)
class Ngrams:
    """Which n-grams count. The last bucket counts words that repeat the word before them."""

    sizes: tuple[int, ...]
    bits: int
    lower: bool

    @property
    def buckets(self) -> int:
        return (1 << self.bits) + 1

    def _hashed(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        wide = data.astype(np.uint32)
        code = wide.copy()
        for size in range(1, max(self.sizes) + 1):
            if size > 1:
                code = (code[:-1] << np.uint32(8)) | wide[size - 1:] if size <= 4 else code[:-1] * np.uint32(
                    0x01000193) ^ wide[size - 1:]
            if size in self.sizes:
                yield size, ((code + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.bits)

    def _parts(self, column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        yield from slices(pc.utf8_lower(column) if self.lower else column, max(100_000, 4_000_000 // width))

    def sums(self, column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the sum of the table rows of its n-grams, and their number."""
        total = np.zeros((len(column), table.shape[1]))
        number = np.zeros(len(column))
        for first, end, data, offsets in self._parts(column, table.shape[1]):
            for size, buckets in self._hashed(data):
                starts, ends = offsets[:-1], np.maximum(offsets[1:] - size + 1, offsets[:-1])
                some = np.flatnonzero(ends > starts)
                if not len(some):
                    continue
                cuts = np.stack([starts[some], ends[some]], 1).ravel()
                values = table[np.append(buckets, 0)]
                total[first + some] += np.add.reduceat(values, cuts, axis=0)[::2]
                number[first + some] += (ends - starts)[some]
            repeats = _repeated_words(data, offsets)
            total[first:end] += repeats[:, None] * table[-1]
        return total, number

    def features(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``label``, and the n-gram buckets and counts of ``text`` as binary arrays."""
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for first, end, data, offsets in self._parts(batch.column("text"), 1):
                hashed = list(self._hashed(data))
                repeats = _repeated_words(data, offsets)
                rows = []
                for k in range(end - first):
                    own = [b[offsets[k]:max(offsets[k + 1] - size + 1, offsets[k])] for size, b in hashed]
                    counts = np.bincount(np.concatenate(own), minlength=self.buckets).astype(np.float32)
                    counts[-1] = repeats[k]
                    used = np.flatnonzero(counts)
                    rows.append((labels[first + k], used.astype("<u4").tobytes(), counts[used].tobytes()))
                yield pa.RecordBatch.from_pylist([dict(zip(("label", "buckets", "counts"), r)) for r in rows],
                                                 schema=FEATURES)

    def sample(self, rows: DataFrame, most: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
        """(label, buckets, shares) of at most ``most`` rows of (id, label, text), the first in the order of a hash
        of their ids. What reaches the driver is bounded by that number and the number of buckets."""
        chosen = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(most)
        found = rows.join(F.broadcast(chosen), "id", "left_semi").select("label", "text").mapInArrow(
            self.features, "label string, buckets binary, counts binary").toArrow()
        buckets, counts = found.column("buckets"), found.column("counts")
        out = []
        for k in pc.sort_indices(found, [(name, "ascending") for name in found.column_names]).to_pylist():
            # The buckets stay where Arrow received them; only the shares take memory of their own.
            number = np.frombuffer(counts[k].as_buffer(), np.float32)
            if len(number):
                out.append((found.column("label")[k].as_py(), np.frombuffer(buckets[k].as_buffer(), "<u4"), number / number.sum()))
        return out


FEATURES = pa.schema([("label", pa.string()), ("buckets", pa.binary()), ("counts", pa.binary())])


def _repeated_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words, ends = word_hashes(data, offsets)
    same = np.concatenate(([0], np.cumsum(words[1:] == words[:-1]))) if len(words) else np.zeros(1, np.int64)
    last, first = np.maximum(ends[1:] - 1, 0), np.minimum(ends[:-1], max(len(words) - 1, 0))
    return np.where(ends[1:] > ends[:-1], same[last] - same[first], 0)
