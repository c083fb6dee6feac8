"""Lexical retrieval packing: fill each sequence with the documents most like the one that opens it."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.texts import release_buffers
from starloom.llm.tokens import encoder
from starloom.sinks.storage import freeze

SHARD_DOCS = 4_000
TOPIC_TERMS, TOPIC_DOCS = 3, 64
DENSE_TERMS = 2_000
K1, B = 1.2, 0.75
_PIECE = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")


def pack_by_retrieval(docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of tokenized documents, packed into sequences of ``window`` ids.

    Every text is encoded whole and closed with ``end_id``. A document's full
    windows become sequences of their own; what is left of it is packed. The
    first unused rest opens a sequence and asks the inverted index of its shard
    for the unused documents with the highest BM25 score on all its token ids;
    they fill the sequence in that order. One that does not fit is
    cut, and its remainder opens the next sequence, so only the last sequence
    of a shard is padded. Documents that share no term follow in the shard's order.

    All documents are first sorted by their most telling token ids among those
    that other documents have too, so similar ones meet wherever they stood; ids
    break ties, which lets a common topic fill many shards. A shard is up to
    ``SHARD_DOCS`` documents in a row of that order and
    has its own inverted index; document frequencies and the mean length cover
    all documents. Returns one row per piece with ``doc_id``, ``start`` (ids of
    its document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian 32-bit).
    Null texts count as empty: they hold just ``end_id``. Repeated ids are separate documents.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    # Most vocabularies fit 16 bits, which halves what is stored between the two passes.
    kind = "<u2" if max(encoder(tokenizer_path).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    encoded = freeze(texts.mapInArrow(lambda batches: _encoded(batches, tokenizer_path, end_id, kind),
                                      "doc_id bigint, ids binary"), "token-ids")
    # At most one row per token id of the vocabulary, whatever the size of the corpus.
    rows = encoded.mapInArrow(lambda batches: _term_counts(batches, kind), "term int, n bigint, tokens bigint").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("tokens").alias("tokens")).collect()
    frequency = np.zeros(max((r["term"] for r in rows), default=0) + 1)
    n_docs, n_tokens = 1, 0
    for r in rows:
        if r["term"] < 0:
            n_docs, n_tokens = r["n"], r["tokens"]
        else:
            frequency[r["term"]] = r["n"]
    idf = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    # Beyond some rarity, how often a document says a term tells more of its topic than how few others have it.
    shared = np.where(frequency > 1, np.minimum(idf, np.log1p(max(1.0, n_docs / TOPIC_DOCS))), 0).astype(np.float32)
    mean_length = n_tokens / n_docs
    topics = [f"topic{k}" for k in range(TOPIC_TERMS)]
    placed = encoded.mapInArrow(lambda batches: _with_topics(batches, kind, shared, mean_length),
                                "doc_id bigint, ids binary, " + ", ".join(f"{t} int" for t in topics))
    # Ranges are not quite even; with a fifth of room, most make one shard.
    placed = placed.repartitionByRange(max(1, -(-n_docs * 5 // (SHARD_DOCS * 4))), *topics, "doc_id")
    return placed.sortWithinPartitions(*topics, "doc_id").select("doc_id", "ids").mapInArrow(
        lambda batches: _packed(batches, kind, idf, mean_length, window), _PIECE)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int,
             kind: str) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(tokenizer_path).encode, np.uint32(end_id).tobytes()
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            ids = [np.frombuffer(encode(text or "") + end, "<u4").astype(kind).tobytes()
                   for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])
        release_buffers()


def _terms(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct token ids of every document in a row, how often each occurs, where each document's begin, and all lengths."""
    column = column.cast(pa.large_binary())
    width = np.dtype(kind).itemsize
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // width
    ids = np.frombuffer(column.buffers()[2], kind)[ends[0]:ends[-1]]
    length = np.diff(ends)
    # Document and id sort as one number, which takes one sort for all documents.
    key = np.uint32 if width == 2 and len(column) <= 1 << 16 else np.uint64
    shift = key(8 * width)
    keys = np.repeat(np.arange(len(column), dtype=key) << shift, length) | ids
    keys.sort()
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    terms = (keys[first] & key((1 << 8 * width) - 1)).astype(np.int32)
    starts = np.searchsorted(first, ends - ends[0])
    return terms, np.diff(np.append(first, len(keys))).astype(np.int32), starts, length


def _term_counts(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """Documents per token id in this task; term -1 holds the numbers of documents and of token ids."""
    counts = np.zeros(0, np.int64)
    docs = tokens = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        terms, _, _, length = _terms(batch.column("ids"), kind)
        found = np.bincount(terms, minlength=len(counts))
        found[:len(counts)] += counts
        counts, docs, tokens = found, docs + batch.num_rows, tokens + int(length.sum())
        release_buffers()
    used = np.flatnonzero(counts)
    if docs:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(counts[used], docs), pa.int64()),
             pa.array(np.append(used * 0, tokens), pa.int64())], ["term", "n", "tokens"])


def _bm25(idf: np.ndarray, often: np.ndarray, length: np.ndarray | int, mean_length: float) -> np.ndarray:
    return idf * often * (K1 + 1) / (often + K1 * (1 - B + B * length / mean_length))


def _with_topics(batches: Iterator[pa.RecordBatch], kind: str, shared: np.ndarray,
                 mean_length: float) -> Iterator[pa.RecordBatch]:
    """Add each document's token ids of highest weight, the highest first; -1 where it shares too few."""
    for batch in batches:
        topics = np.full((batch.num_rows, TOPIC_TERMS), -1, np.int32)
        if batch.num_rows:
            terms, often, starts, length = _terms(batch.column("ids"), kind)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            weight = _bm25(shared[terms], often, length[owner], mean_length)
            for k in range(TOPIC_TERMS):
                highest = np.maximum.reduceat(weight, starts[:-1])
                at = np.flatnonzero(weight == highest[owner])
                at = at[np.searchsorted(owner[at], np.arange(batch.num_rows))]
                topics[:, k] = np.where(highest > 0, terms[at], -1)
                weight[at] = 0
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), *map(pa.array, topics.T.copy())],
                                         ["doc_id", "ids", *(f"topic{k}" for k in range(TOPIC_TERMS))])
        release_buffers()


def _packed(batches: Iterator[pa.RecordBatch], kind: str, idf: np.ndarray, mean_length: float,
            window: int) -> Iterator[pa.RecordBatch]:
    """Pack this partition shard by shard; sequence ids start at the partition's own range."""
    sequence = TaskContext.get().partitionId() << 33
    shard: list[tuple[int, np.ndarray, tuple]] = []
    for batch in batches:
        out: list[tuple] = []
        terms, often, starts, _ = _terms(batch.column("ids"), kind) if batch.num_rows else ([], [], [0], [])
        for doc_id, item, a, b in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), starts[:-1], starts[1:]):
            ids = np.frombuffer(item.as_py(), kind)
            full = len(ids) - len(ids) % window
            for start in range(0, full, window):
                out.append((doc_id, start, ids[start:start + window], len(ids), sequence, 0))
                sequence += 1
                if len(out) >= 2_000:
                    yield _pieces(out)
                    out = []
            if full < len(ids):
                shard.append((doc_id, ids[full:].copy(), full, len(ids), (terms[a:b], often[a:b])))
            if len(shard) == SHARD_DOCS:
                pieces, sequence = _pack_shard(shard, idf, mean_length, window, sequence)
                yield _pieces(pieces)
                shard = []
        if out:
            yield _pieces(out)
    if shard:
        yield _pieces(_pack_shard(shard, idf, mean_length, window, sequence)[0])


def _pack_shard(shard: list[tuple], idf: np.ndarray, mean_length: float, window: int,
                sequence: int) -> tuple[list[tuple], int]:
    """Greedy packing of the documents' rests over one inverted index."""
    n = len(shard)
    term = np.concatenate([d[4][0] for d in shard])
    often = np.concatenate([d[4][1] for d in shard]).astype(np.float32)
    owner = np.repeat(np.arange(n), [len(d[4][0]) for d in shard])
    length = np.array([d[3] for d in shard], np.float32)
    score = _bm25(idf[term], often, length[owner], mean_length)
    order = np.argsort(term, kind="stable")
    postings, scores = owner[order], score[order]
    starts = np.searchsorted(term[order], np.arange(len(idf) + 1))
    # Terms that many documents of the shard have are summed as whole rows, which is faster.
    df = np.diff(starts)
    common = np.argsort(-df, kind="stable")[:DENSE_TERMS]
    common = common[df[common] > n // 8]
    row = np.full(len(idf), -1)
    row[common] = np.arange(len(common))
    dense = np.zeros((len(common), n), np.float32)
    inside = row[term] >= 0
    dense[row[term[inside]], owner[inside]] = score[inside]
    unused = np.ones(n, bool)
    columns = np.arange(n)
    left = [(0, d[1]) for d in shard]
    pieces, seed, following = [], None, 0
    while True:
        if seed is None:
            while following < n and not unused[following]:
                following += 1
            if following == n:
                return pieces, sequence + 1
            seed = following
            unused[seed] = False
        room, offset, current = window, 0, seed
        neighbours = None
        seed = None
        while True:
            done, ids = left[current]
            take = min(room, len(ids))
            doc_id, _, full, total, _ = shard[current]
            pieces.append((doc_id, full + done, ids[:take], total, sequence, offset))
            room, offset = room - take, offset + take
            if take < len(ids):
                left[current] = (done + take, ids[take:])
                seed = current
            if not room:
                sequence += 1
                break
            if neighbours is None:
                # Documents that are used up leave the rows now and then, so the later searches add up less.
                if 8 * np.count_nonzero(open_ones := unused[columns]) < 7 * len(columns):
                    columns, dense = columns[open_ones], dense.compress(open_ones, axis=1)
                    kept = unused[postings]
                    starts = np.concatenate(([0], np.cumsum(kept)))[starts]
                    postings, scores = postings[kept], scores[kept]
                neighbours = _neighbours(shard[current][4][0], row, dense, columns, starts, postings, scores, unused)
            current = next((k for k in neighbours if unused[k]), None)
            if current is None:
                while following < n and not unused[following]:
                    following += 1
                if following == n:
                    return pieces, sequence + 1
                current = following
            unused[current] = False


def _neighbours(terms: np.ndarray, row: np.ndarray, dense: np.ndarray, columns: np.ndarray, starts: np.ndarray,
                postings: np.ndarray, scores: np.ndarray, unused: np.ndarray) -> Iterator[int]:
    """Unused documents by falling BM25 score for all of the seed's terms, ties in the shard's order."""
    rows = row[terms]
    total = np.zeros(len(unused))
    total[columns] = dense[rows[rows >= 0]].sum(axis=0, dtype=np.float64)
    found = [slice(starts[t], starts[t + 1]) for t in terms[rows < 0] if starts[t + 1] > starts[t]]
    if found:
        total += np.bincount(np.concatenate([postings[s] for s in found]),
                             np.concatenate([scores[s] for s in found]), len(unused))
    total *= unused
    # Few are asked for, so finding the best of the rest each time is faster than sorting them all.
    while total[best := int(total.argmax())]:
        yield best
        total[best] = 0


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, ids, total, sequence, offset = zip(*rows)
    raw = [np.ascontiguousarray(x, "<u4").tobytes() for x in ids]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
         pa.array([zlib.crc32(x) for x in raw], pa.int64()), pa.array(total, pa.int64()),
         pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), pa.array(raw, pa.binary())],
        ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
