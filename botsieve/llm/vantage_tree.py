"""A vantage-point tree over 64-bit fingerprints under Hamming distance (Yianilos, 1993)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_VANTAGE_TRIALS = 5
_PAIR_BATCH_SIZE = 500_000


class _SplitNode(NamedTuple):
    """An internal node. Points within ``radius`` of ``vantage`` go ``inside``. A child is a node or a leaf index."""

    vantage: np.uint64
    radius: int
    inside: _SplitNode | int
    outside: _SplitNode | int


class VantageTree:
    """An index of distinct fingerprints, split by distance to vantage points into leaves of at most ``leaf_size``."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._leaves: list[np.ndarray] = []
        self._root = self._grow(np.unique(points), leaf_size)

    def reach(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf's index, with the indices of the queries that could have a neighbour in its region.

        By the triangle inequality, a neighbour's distance to a vantage point is within ``max_distance`` of
        the query's own. At distance 0 every query reaches exactly one leaf, the one to which it belongs.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices
                continue
            distances = np.bitwise_count(queries[query_indices] ^ node.vantage)
            stack.append(
                (node.outside, query_indices[distances > node.radius - max_distance])
            )
            stack.append(
                (node.inside, query_indices[distances <= node.radius + max_distance])
            )

    def neighbours(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Yield all (query, point) pairs within ``max_distance``, in bounded batches of shape ``(2, n)``."""
        pairs, count = [], 0
        for leaf, query_indices in self.reach(queries, max_distance):
            leaf_queries = queries[query_indices]
            points = self._leaves[leaf]
            matches = np.flatnonzero(
                np.bitwise_count(leaf_queries[:, None] ^ points) <= max_distance
            )
            if len(matches):
                pairs.append(
                    np.stack(
                        [
                            leaf_queries[matches // len(points)],
                            points[matches % len(points)],
                        ]
                    )
                )
            if (count := count + len(matches)) >= _PAIR_BATCH_SIZE:
                yield np.concatenate(pairs, axis=1)
                pairs, count = [], 0
        if pairs:
            yield np.concatenate(pairs, axis=1)

    def _grow(self, points: np.ndarray, leaf_size: int) -> _SplitNode | int:
        if len(points) <= leaf_size:
            self._leaves.append(points)
            return len(self._leaves) - 1
        # Maximize the distance variance, so that fewer queries fall near the boundary and search both subtrees.
        candidates = points[np.linspace(0, len(points) - 1, _VANTAGE_TRIALS, dtype=int)]
        vantage = max(
            candidates, key=lambda candidate: np.bitwise_count(points ^ candidate).var()
        )
        distances = np.bitwise_count(points ^ vantage)
        radius = int(
            np.abs(np.bincount(distances).cumsum()[:-1] - len(points) / 2).argmin()
        )
        inside = distances <= radius
        return _SplitNode(
            vantage,
            radius,
            self._grow(points[inside], leaf_size),
            self._grow(points[~inside], leaf_size),
        )
