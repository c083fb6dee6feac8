"""Near-duplicate embeddings: a small-world graph per shard, searched by every vector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.hnsw import LINKS, SmallWorld
from starloom.sinks.storage import freeze

SHARDS, SHARD_VECTORS, BLOCK_VECTORS = 4, 50_000, 20_000
MOST_BYTES = 64_000_000  # of the vectors of one shard or block, in double precision
FIRST_BEAM, LAST_BEAM, SAMPLED, AUDITED, LEAST_RECALL = 24, 192, 1_000, 50, 0.995
_INDEX = pa.schema([("dim", pa.int32()), ("shard", pa.int32()), ("ids", pa.binary()), ("copies", pa.binary()),
                    ("vectors", pa.binary()), ("sizes", pa.binary()), ("links", pa.binary())])
_FOUND = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Per row: ``id_col``, ``n_links`` (other vectors with at least this cosine), ``component_id`` (the smallest id
    that links reach, its own included) and ``kept`` (it is that id).

    Vectors are dealt to shards by a hash of their ids, and each shard builds a
    graph. Every vector asks every shard, in blocks. A sample of each block is
    audited against all vectors of the shard, and the beam doubles until 99.5 %
    of the sampled vectors have all their links. Vectors with few and with many
    links are audited apart, so a large group cannot hide what small ones miss.
    Slightly changed copies of the shard's own vectors are audited too: they have
    a link for certain, so recall is measured even where links are very rare.
    Where no beam up to ``LAST_BEAM`` is enough, the block is compared with the
    whole shard. Links are verified in double precision.

    Equal vectors take part once and count as often as they occur. A task
    returns the number of links per vector and a spanning star per group, so a
    large group of near copies yields as many rows as it has members. Vectors
    that are null, empty or all zero, or that hold a null, a NaN or an
    infinity, link with nothing; so do vectors of different lengths. Ids are
    expected to be distinct; rows without one get no links and a null component.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    infinity = F.lit(float("inf"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity)) & F.exists("v", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & sound)
    groups = usable.groupBy("v").agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("copies"))
    classes = freeze(groups, "vector-classes")
    repeated = classes.where("copies > 1")
    copies = freeze(usable.join(repeated, "v").select("id", "class", "copies"), "vector-copies")

    n, longest = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    fit = max(1, MOST_BYTES // (8 * longest))
    shards, blocks = max(SHARDS, -(-n // min(SHARD_VECTORS, fit))), max(1, -(-n // min(BLOCK_VECTORS, fit)))
    dealt = classes.select(F.size("v").alias("dim"), F.pmod(F.xxhash64("class"), F.lit(shards)).cast("int").alias("shard"),
                           F.pmod(F.xxhash64("class", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
                           F.col("class").alias("id"), "copies", "v")
    index = freeze(dealt.drop("block").groupBy("dim", "shard").applyInArrow(
        _indexed, "dim int, shard int, ids binary, copies binary, vectors binary, sizes binary, links binary"), "graphs")
    asked = dealt.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ("dim", "shard", "block")
    found = freeze(asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        lambda left, right: _searched(left, right, cosine), "id bigint, links bigint, root bigint"), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")).union(
        copies.where("id != class").select("id", "class"))
    components = connected_components(joined)
    # A copy has the links of its class, and the other copies.
    own = rows.select("id").join(copies, "id", "left").withColumn("class", F.coalesce("class", "id"))
    counted = own.join(links.withColumnRenamed("id", "class"), "class", "left").join(components, "id", "left")
    component = F.coalesce("component", "id")
    return counted.select(
        F.col("id").alias(id_col), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _unit(table: pa.Table) -> np.ndarray:
    values = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    out = values.reshape(len(table), -1)
    out = out / np.abs(out).max(axis=1, keepdims=True)  # keeps squares of very large and small values in range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _indexed(table: pa.Table) -> pa.Table:
    """One row that holds the shard's graph."""
    graph, order = SmallWorld.build(_unit(table))
    columns = {"ids": table.column("id").to_numpy()[order], "copies": table.column("copies").to_numpy()[order],
               "vectors": graph.vectors, "sizes": np.array([len(level) for level in graph.levels]),
               "links": np.vstack(graph.levels)}
    row = {k: v.tobytes() for k, v in columns.items()}
    return pa.Table.from_pylist([{"dim": graph.vectors.shape[1], "shard": table.column("shard")[0].as_py(), **row}],
                                schema=_INDEX)


def _searched(asked: pa.Table, offered: pa.Table, cosine: float) -> pa.Table:
    """Links between one block of vectors and one shard: a count per asking vector, and a root per group."""
    if not len(asked) or not len(offered):
        return _FOUND.empty_table()
    stored = offered.to_pylist()[0]
    nodes, copies = np.frombuffer(stored["ids"], np.int64), np.frombuffer(stored["copies"], np.int64)
    links = np.frombuffer(stored["links"], np.int32).reshape(-1, LINKS)
    graph = SmallWorld(np.frombuffer(stored["vectors"]).reshape(len(nodes), -1),
                       np.split(links, np.cumsum(np.frombuffer(stored["sizes"], np.int64))[:-1]))
    ids, queries = asked.column("id").to_numpy(), _unit(asked)

    audited, expected, sizes = _audit(ids, queries, nodes, graph, cosine)
    beam = FIRST_BEAM
    while beam <= LAST_BEAM and not _complete(graph.within(audited, cosine, min(beam, len(nodes))), expected, sizes):
        beam *= 2
    query, node = (graph.within(queries, cosine, min(beam, len(nodes))) if beam <= LAST_BEAM
                   else _compared(graph, queries, cosine))
    other = ids[query] != nodes[node]
    query, node = query[other], node[other]
    number = np.bincount(query, copies[node], len(ids)).astype(np.int64)

    # The smallest id that each linked vector reaches within this block and shard.
    known, place = np.unique(np.concatenate([ids[query], nodes[node]]), return_inverse=True)
    a, b = place[:len(query)], place[len(query):]
    root = np.arange(len(known))
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    return pa.table([np.concatenate([ids, known]), np.concatenate([number, np.zeros(len(known), np.int64)]),
                     np.concatenate([ids, known[root]])], schema=_FOUND)


def _audit(ids: np.ndarray, queries: np.ndarray, nodes: np.ndarray, graph: SmallWorld,
           cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors to audit, a table of the nodes that each must find, and the size class of each.

    A class holds the queries whose numbers of links have equally many binary
    digits; up to ``AUDITED`` of each are taken. A query's match with itself is no link.
    Changed copies of up to ``AUDITED`` nodes form a class of their own, 0.
    """
    sample = np.arange(0, len(queries), max(1, len(queries) // SAMPLED))
    chosen, expected, sizes, taken = [], [], [], {}
    for first in range(0, len(sample), 100):
        part = sample[first:first + 100]
        # The margin leaves out cosines that rounding may put on either side of the threshold.
        near = (queries[part] @ graph.vectors.T >= cosine + 1e-12) & (ids[part][:, None] != nodes)
        for query, row, links in zip(part, near, near.sum(axis=1)):
            size = int(links).bit_length()
            if size and taken.get(size, 0) < AUDITED:
                taken[size] = taken.get(size, 0) + 1
                chosen.append(query)
                expected.append(row)
                sizes.append(size)
    probes = _changed_copies(graph.vectors[::-(-len(nodes) // AUDITED)], cosine)
    return (np.concatenate([queries[np.array(chosen, np.int64)], probes]),
            np.concatenate([np.array(expected, bool).reshape(-1, len(nodes)), probes @ graph.vectors.T >= cosine + 1e-12]),
            np.array(sizes + [0] * len(probes), np.int64))


def _changed_copies(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors turned away from the given ones, by half of what the threshold allows."""
    noise = np.random.default_rng(len(vectors)).normal(size=vectors.shape)
    noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-9)
    close = (1 + cosine) / 2
    turned = close * vectors + np.sqrt(1 - close * close) * noise
    return turned / np.linalg.norm(turned, axis=1, keepdims=True)


def _complete(found: tuple[np.ndarray, np.ndarray], expected: np.ndarray, sizes: np.ndarray) -> bool:
    """Whether in every size class enough queries have found all their links."""
    missed = expected.copy()
    missed[found] = False
    whole = ~missed.any(axis=1)
    return all(whole[sizes == size].mean() >= LEAST_RECALL for size in np.unique(sizes))


def _compared(graph: SmallWorld, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All (query, node) pairs with at least this cosine, without the graph's links."""
    pairs = [np.stack(np.nonzero(queries[k:k + 100] @ graph.vectors.T >= cosine)) + [[k], [0]]
             for k in range(0, len(queries), 100)]
    query, node = np.hstack(pairs)
    return query, node
