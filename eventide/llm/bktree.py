"""BK-trees over 64-bit fingerprints, many trees held in a few arrays.

A child hangs from its parent on an edge numbered with their Hamming distance.  Nodes
within ``radius`` of a query at distance ``d`` from a node lie below its edges
``d - radius .. d + radius`` only (triangle inequality), so a search follows just those.
"""

from __future__ import annotations

import numpy as np

_EDGES = 65  # Hamming distances 0 to 64
_VISITS = 4_000_000  # most (query, node) pairs looked at together


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class Forest:
    """One tree for each shard; ``shard`` must be sorted, codes distinct within a shard."""

    def __init__(self, codes: np.ndarray, shard: np.ndarray) -> None:
        self.codes = codes
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        self.sizes = np.diff(np.r_[starts, len(codes)])
        self.root = np.repeat(starts, self.sizes)
        rows = np.flatnonzero(np.arange(len(codes)) != self.root)
        at = self.root[rows]
        edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(rows):  # one level of all trees: the first to arrive on an edge is the child
            edge = at * _EDGES + distance(codes[rows], codes[at])
            found, first, place = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(found)
            children.append(rows[first])
            at = rows[first][place]
            stay = at != rows
            rows, at = rows[stay], at[stay]
        edge, child = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edge)
        self.edge, self.child = edge[order], child[order]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query row, other row) of the same shard at most ``radius`` bits apart."""
        left, right = [], []
        query, node = queries, self.root[queries]
        while len(query):
            d = distance(self.codes[query], self.codes[node])
            near = (d <= radius) & (node != query)
            left.append(query[near])
            right.append(node[near])
            low = np.searchsorted(self.edge, node * _EDGES + np.maximum(d - radius, 1))
            high = np.searchsorted(self.edge, node * _EDGES + np.minimum(d + radius, 64), "right")
            fan = high - low
            begin = np.repeat(low - np.r_[0, np.cumsum(fan)[:-1]], fan)
            query, node = np.repeat(query, fan), self.child[begin + np.arange(fan.sum())]
        return np.concatenate(left), np.concatenate(right)

    def groups(self, radius: int) -> np.ndarray:
        """For every row the first row of its shard that it reaches over near codes."""
        label = np.arange(len(self.codes))
        size = np.repeat(self.sizes, self.sizes)
        queries = np.flatnonzero(size > 1)
        block = np.cumsum(size[queries]) // _VISITS
        for part in np.split(queries, np.flatnonzero(np.diff(block)) + 1):
            if len(part):
                _merge(label, *self.within(part, radius))
        return label


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the same, least label."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]
