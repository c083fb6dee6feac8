"""A hierarchical navigable small-world graph over unit vectors, built and searched in numpy batches.

Nodes are ordered by falling level, so the nodes of every level are a prefix of
the node numbers. All queries of a batch walk the graph in step: each round
looks at the neighbours of every query's best open candidates at once.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 48
OPENED = 4
_VISITED = 64_000_000


class SmallWorld:
    """``vectors`` (unit, double) and ``levels``: one ``nodes x LINKS`` neighbour table each, -1 where empty."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        self.vectors, self.levels = vectors, levels
        self.small = vectors.astype(np.float32)

    @classmethod
    def build(cls, vectors: np.ndarray) -> tuple[SmallWorld, np.ndarray]:
        """The graph, and for each of its nodes the row of ``vectors`` it stands for."""
        rng = np.random.default_rng(len(vectors))
        level = np.floor(-np.log(rng.random(len(vectors)) + 1e-300) / np.log(LINKS)).astype(int)
        order = np.argsort(-level, kind="stable")
        graph = cls(vectors[order], [])
        tables: list[np.ndarray] = []
        for k in range(int(level.max(initial=0)), -1, -1):
            graph.levels = tables
            tables = [graph._level(int((level >= k).sum())), *tables]
        graph.levels = tables
        return graph, order

    def _level(self, nodes: int) -> np.ndarray:
        """Insert ``nodes`` nodes into a new lowest level, in batches that at most double it."""
        table = np.full((nodes, LINKS), -1, np.int32)
        upper = self.levels
        done = 0
        while done < nodes:
            end = min(nodes, done + min(max(done, 512), 2_048))
            new = np.arange(done, end)
            among = self.small[new] @ self.small[new].T
            np.fill_diagonal(among, -2)
            width = min(BUILD_BEAM, len(new))
            near = np.argpartition(-among, width - 1, axis=1)[:, :width]
            found, close = new[near].astype(np.int32), np.take_along_axis(among, near, 1)
            if done:
                self.levels = [table[:done], *upper]
                before, before_close = self.search(self.small[new], BUILD_BEAM)
                found, close = np.hstack([found, before]), np.hstack([close, before_close])
            table[new] = self._spread(new, found, close)
            self._link_back(table, new)
            done = end
        self.levels = upper
        return table

    def _spread(self, nodes: np.ndarray, found: np.ndarray, close: np.ndarray) -> np.ndarray:
        """Up to ``LINKS`` neighbours of each node: the nearest that are closer to it than to those already chosen,
        then the nearest others."""
        width = min(found.shape[1], 3 * LINKS)
        order = np.argsort(-close, axis=1, kind="stable")[:, :width]
        found, close = np.take_along_axis(found, order, 1), np.take_along_axis(close, order, 1)
        valid = (found >= 0) & (found != nodes[:, None]) & (close > -1.5)
        chosen = np.zeros(found.shape, bool)
        for first in range(0, len(nodes), 1_024):
            part = slice(first, first + 1_024)
            vectors = self.small[found[part]]
            mutual = vectors @ vectors.transpose(0, 2, 1)
            for k in range(width):
                rival = np.where(chosen[part], mutual[:, k], -2).max(axis=1)
                chosen[part, k] = valid[part, k] & (rival < close[part, k]) & (chosen[part].sum(axis=1) < LINKS)
        rank = np.where(chosen, 0, np.where(valid, 1, 2)) * width + np.arange(width)
        take = np.argsort(rank, axis=1)[:, :LINKS]
        out = np.full((len(nodes), LINKS), -1, np.int32)
        picked = np.where(np.take_along_axis(valid, take, 1), np.take_along_axis(found, take, 1), -1)
        out[:, :picked.shape[1]] = picked
        return out

    def _link_back(self, table: np.ndarray, new: np.ndarray) -> None:
        """Offer every new link to its target as well, which keeps the best spread of old and new ones."""
        source, target = np.repeat(new, LINKS), table[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        close = np.einsum("ij,ij->i", self.small[source], self.small[target])
        order = np.lexsort((-close, target))
        source, target, close = source[order], target[order], close[order]
        first = np.flatnonzero(np.concatenate(([True], target[1:] != target[:-1])))
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        nodes = target[first]
        keep = place < 2 * LINKS
        offered = np.full((len(nodes), 3 * LINKS), -1, np.int32)
        offered[:, :LINKS] = table[nodes]
        offered[np.searchsorted(nodes, target[keep]), LINKS + place[keep]] = source[keep]
        offered = np.sort(offered, axis=1)
        offered[:, 1:][offered[:, 1:] == offered[:, :-1]] = -1
        close = np.einsum("ikj,ij->ik", self.small[offered], self.small[nodes])
        table[nodes] = self._spread(nodes, offered, np.where(offered >= 0, close, -2))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes found for every query, and their cosines; -1 and -2 where there are fewer."""
        step = max(1, _VISITED // max(1, len(self.levels[0])))
        parts = [self._search(queries[k:k + step].astype(np.float32), beam) for k in range(0, len(queries), step)]
        return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        start = np.zeros((len(queries), 1), np.int32)
        for k in range(len(self.levels) - 1, -1, -1):
            start = np.where(start < len(self.levels[k]), start, start % len(self.levels[k]))
            start, close = self._walk(queries, self.levels[k], start, beam if k == 0 else 4)
        return start, close

    def _walk(self, queries: np.ndarray, table: np.ndarray, start: np.ndarray,
              beam: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        seen = np.zeros((n, len(table) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        found, close = np.full((n, beam), -1, np.int32), np.full((n, beam), -2, np.float32)
        opened = np.ones((n, beam), bool)
        alive, fresh = np.arange(n), start[:, :beam]
        while len(alive):
            rows = np.arange(len(alive))[:, None]
            new = ~seen[alive[:, None], fresh]
            seen[alive[:, None], fresh] = True
            cosine = np.einsum("ikj,ij->ik", self.small[fresh], queries[alive])
            cosine = np.where(new, cosine, -2)
            all_found, all_close = np.hstack([found[alive], fresh]), np.hstack([close[alive], cosine])
            all_opened = np.hstack([opened[alive], ~new])
            order = np.argsort(-all_close, axis=1, kind="stable")[:, :beam]
            all_found, all_close, all_opened = all_found[rows, order], all_close[rows, order], all_opened[rows, order]
            todo = np.argsort(all_opened, axis=1, kind="stable")[:, :OPENED]
            open_now = ~all_opened[rows, todo]
            fresh = np.where(open_now[:, :, None], table[all_found[rows, todo]], -1).reshape(len(alive), -1)
            # A node met twice in one round counts once.
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            all_opened[rows, todo] = True
            found[alive] = np.where(all_close > -1.5, all_found, -1)
            close[alive], opened[alive] = all_close, all_opened
            going = open_now.any(axis=1)
            alive, fresh = alive[going], fresh[going]
        return found, close

    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and neighbours of every node over the lowest level's links, taken in both directions."""
        table = self.levels[0]
        source, target = np.repeat(np.arange(len(table)), LINKS), table.ravel().astype(np.int64)
        source, target = source[target >= 0], target[target >= 0]
        pairs = np.unique(np.concatenate([source * len(table) + target, target * len(table) + source]))
        return np.searchsorted(pairs, np.arange(len(table) + 1) * len(table)), pairs % max(len(table), 1)

    def within(self, queries: np.ndarray, cosine: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """All (query, node) pairs found with at least this cosine, checked in double precision.

        The beam finds the first ones; from there the search goes on through
        their neighbours, along links in either direction, for as long as these
        are near enough, so a query in a large group finds the whole group
        whatever the beam.
        """
        out = []
        ends, linked = self._both_ways()
        step = max(1, _VISITED // max(1, len(self.vectors)))
        for first in range(0, len(queries), step):
            part = queries[first:first + step]
            node, _ = self._search(part.astype(np.float32), beam)
            query = np.repeat(np.arange(len(part)), node.shape[1])
            node = node.ravel()
            seen = np.zeros((len(part), len(self.vectors) + 1), bool)
            seen[:, -1] = True
            while len(node):
                key = np.unique(query.astype(np.int64) * (len(self.vectors) + 1) + node % (len(self.vectors) + 1))
                query, node = np.divmod(key, len(self.vectors) + 1)
                fresh = ~seen[query, node]
                query, node = query[fresh], node[fresh]
                seen[query, node] = True
                near = np.concatenate([np.einsum("ij,ij->i", part[query[k:k + 100_000]], self.vectors[node[k:k + 100_000]])
                                       for k in range(0, len(node), 100_000)] or [np.empty(0)]) >= cosine
                query, node = query[near], node[near]
                out.append(np.stack([query + first, node]))
                number = ends[node + 1] - ends[node]
                at = np.repeat(ends[node] - np.cumsum(number) + number, number) + np.arange(number.sum())
                query, node = np.repeat(query, number), linked[at]
        pairs = np.hstack(out) if out else np.empty((2, 0), np.int64)
        return pairs[0], pairs[1]
