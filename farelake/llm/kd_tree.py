"""A balanced k-d tree for spatial partitioning and incremental nearest-neighbour search."""

import copy
import heapq
from collections.abc import Iterator

import numpy as np


class KdTree:
    """A k-d tree that splits at the median of the widest axis until each leaf has at most ``leaf_size`` points.

    The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``. Each node has a bounding box.
    With ``covers_space``, the boxes partition the entire space; otherwise each is the minimum
    bounding box of the node's points.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: float, covers_space: bool = False
    ):
        self.points = points
        self.leaves = 1
        while len(points) > self.leaves * max(leaf_size, 2):
            self.leaves *= 2
        self._axis, self._cut = np.zeros(self.leaves, np.intp), np.zeros(self.leaves)
        self._low = np.full((2 * self.leaves, points.shape[1]), -np.inf)
        self._high = -self._low
        self._members = {1: np.arange(len(points))}
        for node in range(1, 2 * self.leaves):
            node_points = points[self._members[node]]
            if len(node_points) and not covers_space:
                self._low[node], self._high[node] = node_points.min(
                    axis=0
                ), node_points.max(axis=0)
            if node < self.leaves:
                self._split(node, node_points)

    def without_points(self) -> "KdTree":
        """Return a routing-only copy with just the splits and bounding boxes, small enough to send to every task."""
        routing_tree = copy.copy(self)
        routing_tree.points, routing_tree._members = self.points[:0].copy(), {}
        return routing_tree

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Route each point through the splits and return its zero-based leaf index."""
        node = np.ones(len(points), np.intp)
        rows = np.arange(len(points))
        for _ in range(self.leaves.bit_length() - 1):
            node = 2 * node + (points[rows, self._axis[node]] >= self._cut[node])
        return node - self.leaves

    def leaves_within(self, query: np.ndarray, squared_distance: float) -> np.ndarray:
        """Return the leaves whose bounding boxes are within ``squared_distance`` of ``query``."""
        return np.flatnonzero(
            self._box_distances(query)[self.leaves :] <= squared_distance
        )

    def nearest_first(
        self, query: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield point indexes and squared distances, nearest first, in batches of at most ``batch_size``.

        Leaves are scanned in order of bounding box distance, and only when they could contain the next points.
        """
        lower_bounds = self._box_distances(query).tolist()
        heap = [(lower_bounds[1], 1)]
        indexes = np.empty(0, np.intp)
        distances = np.empty(0)
        while heap:
            node = heapq.heappop(heap)[1]
            if node < self.leaves:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(heap, (lower_bounds[child], child))
                continue
            indexes = np.concatenate([indexes, self._members[node]])
            distances = np.concatenate(
                [distances, squared_norms(self.points[self._members[node]] - query)]
            )
            is_ready = distances <= (heap[0][0] if heap else np.inf)
            if not heap or np.count_nonzero(is_ready) >= batch_size:
                ready = np.flatnonzero(is_ready)
                ready = ready[np.argsort(distances[ready])]
                for start in range(0, len(ready), batch_size):
                    yield indexes[ready[start : start + batch_size]], distances[
                        ready[start : start + batch_size]
                    ]
                indexes = indexes[~is_ready]
                distances = distances[~is_ready]

    def _split(self, node: int, node_points: np.ndarray) -> None:
        axis = np.ptp(node_points, axis=0).argmax()
        sorted_indexes = self._members.pop(node)[
            np.argsort(node_points[:, axis], kind="stable")
        ]
        left = 2 * node
        right = 2 * node + 1
        middle = len(sorted_indexes) // 2
        self._members[left], self._members[right] = (
            sorted_indexes[:middle],
            sorted_indexes[middle:],
        )
        self._axis[node], self._cut[node] = (
            axis,
            self.points[sorted_indexes[middle], axis],
        )
        self._low[[left, right]], self._high[[left, right]] = (
            self._low[node],
            self._high[node],
        )
        self._high[left, axis] = self._low[right, axis] = self._cut[node]

    def _box_distances(self, query: np.ndarray) -> np.ndarray:
        return squared_norms(np.clip(query, self._low, self._high) - query)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)
