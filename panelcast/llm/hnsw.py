"""Hierarchical navigable small-world graphs that are built and searched in batches."""

from __future__ import annotations

import numpy as np

SEEN_CELLS = 48 << 20


def _rank_in_row(rows: np.ndarray) -> np.ndarray:
    """The position of each entry among those of its row; ``rows`` is sorted."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows)


def beam_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int, stride: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The nodes found around each query, with their cosines: two arrays of ``width`` columns.

    All queries advance together. Each expands the ``stride`` best nodes of its
    beam that it hasn't expanded yet, until the whole beam is expanded. Free
    places have node -1.
    """
    n = len(queries)
    seen = np.zeros((n, len(graph)), dtype=np.int32)
    nodes = np.full((n, width), -1, dtype=np.int32)
    cosines = np.full((n, width), -2, dtype=np.float32)
    fresh = np.zeros((n, width), dtype=bool)
    first = min(width, entries.shape[1])
    nodes[:, :first] = entries[:, :first]
    cosines[:, :first] = np.where(entries[:, :first] >= 0, np.einsum("qd,qed->qe", queries, vectors[entries[:, :first]]), -2)
    fresh[:, :first] = entries[:, :first] >= 0
    np.put_along_axis(seen, np.maximum(entries[:, :first], 0), 1, axis=1)
    active, stamp = np.arange(n), 2
    while len(active):
        value = np.where(fresh[active], cosines[active], -3)
        best = np.argpartition(-value, min(stride, width) - 1, axis=1)[:, :stride]
        ready = np.take_along_axis(value, best, axis=1) > -3
        going = ready.any(axis=1)
        active, best, ready = active[going], best[going], ready[going]
        if not len(active):
            break
        fresh[active[:, None], best] = False
        around = np.where(ready[:, :, None], graph[nodes[active[:, None], best]], -1).reshape(len(active), -1)
        row, column = np.nonzero(around >= 0)
        node = around[row, column]
        new = seen[active[row], node] == 0
        row, node = row[new], node[new]
        marks = np.arange(stamp, stamp + len(row), dtype=np.int32)
        seen[active[row], node] = marks  # of a node that is met twice, the last stays
        new = seen[active[row], node] == marks
        row, node, stamp = row[new], node[new], 2
        if not len(row):
            continue
        cosine = np.einsum("ij,ij->i", queries[active[row]], vectors[node])
        place = _rank_in_row(row)
        more = int(place.max()) + 1
        all_nodes = np.concatenate([nodes[active], np.full((len(active), more), -1, dtype=np.int32)], axis=1)
        all_cosines = np.concatenate([cosines[active], np.full((len(active), more), -2, dtype=np.float32)], axis=1)
        all_fresh = np.concatenate([fresh[active], np.zeros((len(active), more), dtype=bool)], axis=1)
        all_nodes[row, width + place], all_cosines[row, width + place], all_fresh[row, width + place] = node, cosine, True
        top = np.argpartition(-all_cosines, width - 1, axis=1)[:, :width]
        nodes[active], cosines[active], fresh[active] = (np.take_along_axis(x, top, axis=1) for x in (all_nodes, all_cosines, all_fresh))
    return nodes, cosines


def _diverse(vectors: np.ndarray, nodes: np.ndarray, cosines: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` neighbours for each row of candidates.

    A candidate is taken if it lies closer to the row's own vector than to any
    neighbour taken before; the nearest of the others fill what is left.
    """
    order = np.argsort(-cosines, axis=1)
    nodes, cosines = np.take_along_axis(nodes, order, axis=1), np.take_along_axis(cosines, order, axis=1)
    own = vectors[nodes]
    between = own @ own.transpose(0, 2, 1)
    valid = cosines > -2
    taken = np.zeros_like(valid)
    for k in range(nodes.shape[1]):
        crowded = (taken & (between[:, k] > cosines[:, k, None])).any(axis=1)
        taken[:, k] = valid[:, k] & ~crowded & (taken.sum(axis=1) < degree)
    choice = np.argsort(np.where(taken, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :degree]
    out = np.where(np.take_along_axis(valid, choice, axis=1), np.take_along_axis(nodes, choice, axis=1), -1)
    return np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=-1).astype(np.int32)


class Hnsw:
    """A graph over unit vectors. Nodes are numbered by falling level, so a level is a prefix."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @staticmethod
    def level_sizes(n: int, degree: int) -> list[int]:
        sizes = [n]
        while sizes[-1] > 4 * degree:
            sizes.append(sizes[-1] // degree)
        return sizes

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 16, width: int = 64, batch: int = 512) -> Hnsw:
        """Add the vectors, which come in random order, batch after batch."""
        sizes = cls.level_sizes(len(vectors), degree)
        layers = [np.full((size, 2 * degree), -1, dtype=np.int32) for size in sizes]
        self, at = cls(vectors, layers), 0
        while at < len(vectors):
            end = min(len(vectors), at + max(1, min(batch, at)), *(s for s in sizes if s > at))
            own = np.arange(at, end)
            peers = vectors[own] @ vectors[own].T
            np.fill_diagonal(peers, -2)
            near = np.argsort(-peers, axis=1)[:, :degree]
            entries = np.zeros((len(own), 1), dtype=np.int32)
            for level in range(len(layers) - 1, -1, -1):
                if at:
                    found, cosines = beam_search(vectors, layers[level][: min(at, sizes[level])], vectors[own], entries, width if sizes[level] > at else 1)
                    entries = found
                else:
                    found, cosines = np.empty((len(own), 0), dtype=np.int32), np.empty((len(own), 0), dtype=np.float32)
                if sizes[level] > at:
                    found = np.concatenate([found, own[near].astype(np.int32)], axis=1)
                    cosines = np.concatenate([cosines, np.take_along_axis(peers, near, axis=1)], axis=1)
                    if found.shape[1]:
                        layers[level][own] = _diverse(vectors, found, cosines, 2 * degree)
                        self._link_back(layers[level], own)
            at = end
        return self

    def _link_back(self, layer: np.ndarray, own: np.ndarray) -> None:
        target = layer[own].ravel()
        source = np.repeat(own, layer.shape[1])[target >= 0]
        target = target[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        cosine = np.einsum("ij,ij->i", self.vectors[target], self.vectors[source])
        order = np.lexsort((-cosine, target))
        target, source = target[order], source[order]
        place = _rank_in_row(target)
        few = place < layer.shape[1]
        nodes, row = np.unique(target, return_inverse=True)
        new = np.full((len(nodes), layer.shape[1]), -1, dtype=np.int32)
        new[row[few], place[few]] = source[few]
        new = np.where((new[:, :, None] == layer[nodes][:, None, :]).any(axis=2), -1, new)
        for at in range(0, len(nodes), 512):
            part = np.concatenate([layer[nodes[at : at + 512]], new[at : at + 512]], axis=1)
            cosines = np.where(part >= 0, np.einsum("qd,qed->qe", self.vectors[nodes[at : at + 512]], self.vectors[part]), -2)
            layer[nodes[at : at + 512]] = _diverse(self.vectors, part, cosines, layer.shape[1])

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes around each query and their cosines, as :func:`beam_search` gives them."""
        entries = np.zeros((len(queries), 1), dtype=np.int32)
        for layer in self.layers[:0:-1]:
            entries, _ = beam_search(self.vectors, layer, queries, entries, 8)
        return beam_search(self.vectors, self.layers[0], queries, entries, width)

    def batch_size(self) -> int:
        return int(min(1024, max(16, SEEN_CELLS // max(len(self.vectors), 1))))
