"""Near duplicates, repeated passages and embeddings against brute force. All rows are made up for the tests."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import bagminhash, embedding_duplicates, near_duplicates, repeated_text
from starloom.llm.hnsw import LINKS

DOCS = "doc_id long, text string, group_id int"


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def similarity(a, b):
    x, y = (Counter(tuple(t[k:k + 5]) for k in range(max(1, len(t) - 4))) for t in (a.split(), b.split()))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def roots(ids, linked):
    root = {i: i for i in ids}
    while True:
        after = {i: min(root[j] for j in ids if i == j or linked(i, j)) for i in ids}
        if after == root:
            return root
        root = after


def test_signatures_estimate_weighted_jaccard():
    elements = np.arange(1, 201, dtype=np.uint64) * np.uint64(7919)
    left, right = np.full(200, 3), np.where(np.arange(200) % 2, 3, 1)
    signed = bagminhash.signatures(np.tile(elements, 2), np.repeat([0, 1], 200), np.concatenate([left, right]), 2, 1024)
    assert abs((signed[0] == signed[1]).mean() - right.sum() / left.sum()) < 0.06


def digest(texts, length):
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    for t in texts:
        gone = [any(seen[t[s:s + length]] > 1 for s in range(max(0, k - length + 1), min(k, len(t) - length) + 1))
                for k in range(len(t))]
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield len(t), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()


def test_large_group_does_not_hide_missed_links_of_small_ones():
    rng = np.random.default_rng(9)
    pairs = np.repeat(rng.normal(size=(300, 16)), 2, axis=0)
    rows = np.concatenate([rng.normal(size=16) + rng.normal(0, 0.01, (600, 16)), pairs + rng.normal(0, 0.01, pairs.shape)])
    table = pa.table({"id": np.arange(1200), "copies": np.ones(1200, np.int64), "v": pa.array(rows.tolist()),
                      "shard": np.zeros(1200, np.int32)})
    index = embedding_duplicates._indexed(table).to_pylist()[0]
    # A graph whose links lead to the large group only.
    ids, links = np.frombuffer(index["ids"], np.int64), np.frombuffer(index["links"], np.int32).reshape(-1, LINKS)
    index["links"] = np.where((links >= 0) & (ids[links] < 600), links, -1).astype(np.int32).tobytes()
    found = embedding_duplicates._searched(table, pa.Table.from_pylist([index], schema=embedding_duplicates._INDEX), 0.95)
    number = np.bincount(found["id"].to_numpy(), found["links"].to_numpy())
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    assert (number == (unit @ unit.T >= 0.95).sum(axis=1) - 1).all()


def test_rare_links_are_found_by_a_poor_graph():
    rng = np.random.default_rng(10)
    rows = rng.normal(size=(3000, 16))
    rows[2999] = rows[1] + 0.01  # the only link, and no sampled vector has it
    table = pa.table({"id": np.arange(3000), "copies": np.ones(3000, np.int64), "v": pa.array(rows.tolist()),
                      "shard": np.zeros(3000, np.int32)})
    index = embedding_duplicates._indexed(table).to_pylist()[0]
    index["links"] = np.full(len(index["links"]) // 4, -1, np.int32).tobytes()  # a graph without links
    found = embedding_duplicates._searched(table, pa.Table.from_pylist([index], schema=embedding_duplicates._INDEX), 0.95)
    number = np.bincount(found["id"].to_numpy(), found["links"].to_numpy())
    assert number.nonzero()[0].tolist() == [1, 2999]


def test_workers_hold_little_beside_a_batch():
    rng = np.random.default_rng(1)
    vocabulary = [f"w{k}" for k in range(3_000)]
    texts = [" ".join(rng.choice(vocabulary, 4_000)) for _ in range(200)]
    ids = list(range(200))
    pairs = pa.RecordBatch.from_pydict({"a": ids, "b": ids, "text_a": texts, "text_b": texts})
    rows = pa.RecordBatch.from_pydict({"id": ids, "text_hash": ids, "text": texts})
    repeated_text._powers.cache_clear()
    for work, most in ((lambda: list(near_duplicates._similar(iter([pairs]), 5, 0.8)), 16e6),
                       (lambda: sum(b.num_rows for b in repeated_text._stretches(iter([rows]), 200)), 40e6)):
        tracemalloc.start()
        assert work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < most
