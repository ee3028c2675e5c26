"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches with numpy.

Upper layers hold ever fewer vectors and lead a search near its target; the
bottom layer holds all. Vectors are inserted in batches: a batch is searched in
the graph so far and among itself, and then linked both ways.
"""

from __future__ import annotations

import io

import numpy as np

DEGREE = 16
BATCH = 256
SLACK = 0.02
#: Mean number of partners from which following links costs more than comparing all vectors.
DENSE = 64


def _layer(vectors: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int):
    """The ``beam`` best nodes found for each query and their similarities, best first."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), dtype=bool)
    seen[:, -1] = True  # the filler of short neighbour lists
    nodes = np.full((len(queries), beam), len(vectors))
    scores = np.full((len(queries), beam), -np.inf, dtype=np.float32)
    opened = np.ones((len(queries), beam), dtype=bool)
    nodes[:, 0], opened[:, 0] = entry, False
    scores[:, 0] = np.einsum("qd,qd->q", vectors[entry], queries)
    seen[rows[:, 0], entry] = True
    active = rows[:, 0]
    while len(active):
        place = np.argmax(~opened[active], axis=1)  # the beam is sorted: this is the best unopened node
        opened[active, place] = True
        near = neighbours[nodes[active, place]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        found = np.einsum("qnd,qd->qn", vectors[np.minimum(near, len(vectors) - 1)], queries[active])
        found = np.where(new, found, -np.inf).astype(np.float32)
        all_scores = np.concatenate([scores[active], found], axis=1)
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        pick = lambda old, more: np.take_along_axis(np.concatenate([old, more], axis=1), order, axis=1)
        nodes[active], opened[active] = pick(nodes[active], near), pick(opened[active], ~new)
        scores[active] = np.take_along_axis(all_scores, order, axis=1)
        active = active[(~opened[active]).any(axis=1)]
    return nodes, scores


def _diverse(vectors: np.ndarray, nodes: np.ndarray, scores: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` of each row's nodes, best first, each closer to the row's vector than to those chosen before."""
    filler = len(vectors)
    points = vectors[np.minimum(nodes, filler - 1)]
    between = points @ points.transpose(0, 2, 1)
    usable = (nodes < filler) & np.isfinite(scores)
    chosen = np.zeros(nodes.shape, dtype=bool)
    for at in range(nodes.shape[1]):
        apart = ~(chosen[:, :at] & (between[:, at, :at] > scores[:, at, None])).any(axis=1)
        chosen[:, at] = usable[:, at] & apart & (chosen.sum(axis=1) < degree)
    # Places left over go to the best of the others, which keeps dense groups connected.
    rank = np.where(chosen, 0, np.where(usable, 1, 2)) * nodes.shape[1] + np.arange(nodes.shape[1])
    order = np.argsort(rank, axis=1)[:, :degree]
    out = np.full((len(nodes), degree), filler)
    out[:, : order.shape[1]] = np.where(np.take_along_axis(usable, order, axis=1), np.take_along_axis(nodes, order, axis=1), filler)
    return out


class Graph:
    """The index of one shard; ``layers`` are (members, neighbours), the sparsest last."""

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], beam: int):
        self.vectors, self.layers, self.beam = vectors, layers, beam

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 48, seed: int = 0) -> Graph:
        levels = np.random.default_rng(seed).geometric(1 - 1 / DEGREE, len(vectors)) - 1
        layers = []
        for level in range(int(levels.max()) + 1):
            members = np.flatnonzero(levels >= level)
            layers.append((members, cls._link(vectors[members], beam, DEGREE * (2 if level == 0 else 1))))
        return cls(vectors, layers, beam)

    @staticmethod
    def _link(vectors: np.ndarray, beam: int, degree: int) -> np.ndarray:
        count = len(vectors)
        neighbours = np.full((count + 1, degree), count)
        done = 0
        while done < count:
            new = np.arange(done, min(count, done + min(BATCH, max(degree, done))))
            inside = vectors[new] @ vectors[new].T
            np.fill_diagonal(inside, -np.inf)
            nodes, scores = np.broadcast_to(new, inside.shape), inside
            if done:
                found = _layer(vectors, neighbours, vectors[new], np.zeros(len(new), dtype=np.int64), beam)
                nodes, scores = np.concatenate([nodes, found[0]], axis=1), np.concatenate([scores, found[1]], axis=1)
            order = np.argsort(-scores, axis=1)[:, : 2 * DEGREE]
            nodes, scores = np.take_along_axis(nodes, order, axis=1), np.take_along_axis(scores, order, axis=1)
            neighbours[new, :DEGREE] = _diverse(vectors, nodes, scores, DEGREE)
            Graph._link_back(vectors, neighbours, new)
            done = new[-1] + 1
        return neighbours

    @staticmethod
    def _link_back(vectors: np.ndarray, neighbours: np.ndarray, new: np.ndarray) -> None:
        """Add ``new`` to the lists of the nodes they chose; lists that overflow keep a diverse choice."""
        count, degree = len(vectors), neighbours.shape[1]
        to, source = neighbours[new, :DEGREE].ravel(), np.repeat(new, DEGREE)
        known = (neighbours[to] == source[:, None]).any(axis=1)
        to, source = to[(to < count) & ~known], source[(to < count) & ~known]
        if not len(to):
            return
        order = np.lexsort((-np.einsum("nd,nd->n", vectors[to], vectors[source]), to))
        to, source = to[order], source[order]
        nodes, first, many = np.unique(to, return_index=True, return_counts=True)
        place, row = np.arange(len(to)) - np.repeat(first, many), np.repeat(np.arange(len(nodes)), many)
        near = place < degree  # the best; the others still have their own link
        pool = np.concatenate([neighbours[nodes], np.full((len(nodes), degree), count)], axis=1)
        pool[row[near], degree + place[near]] = source[near]
        pool.sort(axis=1)  # moves the fillers to the end
        full = pool[:, degree] < count
        neighbours[nodes[~full]] = pool[~full, :degree]
        nodes, pool = nodes[full], pool[full][:, : int((pool < count).sum(axis=1).max())]
        scores = np.einsum("npd,nd->np", vectors[np.minimum(pool, count - 1)], vectors[nodes])
        scores = np.where(pool < count, scores, -np.inf)
        order = np.argsort(-scores, axis=1)
        neighbours[nodes] = _diverse(vectors, np.take_along_axis(pool, order, axis=1), np.take_along_axis(scores, order, axis=1), degree)

    def within(self, queries: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) pairs found with similarity of at least ``limit``.

        The beam leads to the first ones; from there the search follows the
        links of every node found until none is new, however many there are.
        Nodes just below the limit are followed too, but not returned. With a
        beam of 0, every node is compared.
        """
        if not self.beam:
            return np.nonzero(queries @ self.vectors.T >= limit)
        follow = limit - SLACK
        entry = np.zeros(len(queries), dtype=np.int64)
        for members, neighbours in reversed(self.layers[1:]):
            start = np.searchsorted(members, entry)
            start = np.where(members[np.minimum(start, len(members) - 1)] == entry, start, 0)
            entry = members[_layer(self.vectors[members], neighbours, queries, start, 1)[0][:, 0]]
        neighbours = self.layers[0][1]
        nodes, scores = _layer(self.vectors, neighbours, queries, entry, self.beam)
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
        seen[:, -1] = True
        query, place = np.nonzero(scores >= follow)
        node = nodes[query, place]
        seen[query, node] = True
        out = [(query, node, scores[query, place])]
        while len(query):
            before = seen.copy()
            seen[np.repeat(query, neighbours.shape[1]), neighbours[node].ravel()] = True
            query, node = np.nonzero(seen & ~before)
            score = np.einsum("nd,nd->n", self.vectors[node], queries[query])
            query, node, score = (x[score >= follow] for x in (query, node, score))
            out.append((query, node, score))
        query, node, score = (np.concatenate(x) for x in zip(*out, strict=True))
        return query[score >= limit], node[score >= limit]

    def widen(self, limit: float, recall: float, sample: int = 256) -> None:
        """Double the beam until searches for a sample of vectors find ``recall`` of what a full comparison finds.

        Recall is the mean over sampled vectors that have partners, so one large
        group does not hide what others lose. If two doublings do not help, or
        vectors have very many partners, the shard is compared in full from then on.
        """
        picked = np.unique(np.linspace(0, len(self.vectors) - 1, sample).astype(np.int64))
        true = (self.vectors[picked] @ self.vectors.T >= limit).sum(axis=1) - 1
        linked = true > 0
        if true.mean() > DENSE:
            self.beam = 0
            return
        for beam in (self.beam, 2 * self.beam, 4 * self.beam):
            self.beam = beam
            query, node = self.within(self.vectors[picked], limit)
            found = np.bincount(query[node != picked[query]], minlength=len(picked))
            if not linked.any() or (found[linked] / true[linked]).mean() >= recall:
                return
        self.beam = 0

    def dump(self) -> bytes:
        file = io.BytesIO()
        parts = {f"{name}{at}": value.astype(np.int32) for at, pair in enumerate(self.layers) for name, value in zip("mn", pair, strict=True)}
        np.savez(file, beam=self.beam, **parts)
        return file.getvalue()

    @classmethod
    def load(cls, vectors: np.ndarray, data: bytes) -> Graph:
        parts = np.load(io.BytesIO(data))
        layers = [(parts[f"m{at}"].astype(np.int64), parts[f"n{at}"].astype(np.int64)) for at in range(len(parts.files) // 2)]
        return cls(vectors, layers, int(parts["beam"]))
