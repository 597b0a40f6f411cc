"""Partition vectors into cells by direction and norm, and find the cells that each query must search."""

import numpy as np

from ratingflow.kernels.arrays import to_polar
from ratingflow.kernels.search import min_cosine_distance

# Weight the norm above the direction when splitting, since scores decrease only slowly with the angle.
_LENGTH_WEIGHT = 4.0

# A special cell outside the tree that holds copies of the targets with the lowest ids.
LOWEST_IDS_CELL = 0


class CellTree:
    """A k-d tree of ``depth`` levels, built from median splits on a sample of the targets.

    Node ``n`` has children ``2n`` and ``2n + 1``, and the leaves are the cells.
    """

    def __init__(self, sample: np.ndarray, depth: int, cosine: bool) -> None:
        self.depth, self.cosine = depth, cosine
        self.length_weight = (
            0 if cosine else _LENGTH_WEIGHT / (to_polar(sample)[1].mean() or 1)
        )
        self.axes = np.zeros(1 << depth, dtype=np.int64)
        self.cuts = np.full(1 << depth, np.inf)
        self.low = np.full((2 << depth, sample.shape[1]), 1.0)
        self.high = np.full((2 << depth, sample.shape[1]), -1.0)
        self.reach = np.full(2 << depth, -1.0)
        stack = [(1, self._coordinates(sample))]
        while stack:
            node, points = stack.pop()
            if node < 1 << depth and len(points) > 1:
                self.axes[node] = points.std(axis=0).argmax()
                values = points[:, self.axes[node]]
                median = np.median(values)
                self.cuts[node] = median if median < values.max() else values.mean()
                right_mask = values > self.cuts[node]
                stack += [
                    (2 * node, points[~right_mask]),
                    (2 * node + 1, points[right_mask]),
                ]

    @classmethod
    def from_fields(cls, fields: dict) -> "CellTree":
        """Rebuild a tree from ``vars(tree)``, the dict of scalars and arrays used to broadcast it."""
        tree = cls.__new__(cls)
        vars(tree).update(fields)
        return tree

    def _coordinates(self, vectors: np.ndarray) -> np.ndarray:
        directions, norms = to_polar(vectors)
        return np.column_stack([directions, norms * self.length_weight])

    def _descend(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), dtype=np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes

    def cell_of(self, targets: np.ndarray) -> np.ndarray:
        return self._descend(self._coordinates(targets))

    def home_of(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's home cell: the most promising one, with the highest-norm targets in its direction."""
        points = self._coordinates(queries)
        if not self.cosine:
            points[:, -1] = np.inf
        return np.where(queries.any(axis=1), self._descend(points), LOWEST_IDS_CELL)

    def set_extents(
        self,
        cells: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        max_norms: np.ndarray,
    ) -> None:
        """Set the direction bounding box and maximum norm of all targets in each cell, and propagate to the root."""
        self.low[cells], self.high[cells] = low, high
        self.reach[cells] = 1 if self.cosine else max_norms
        for level in reversed(range(self.depth)):
            nodes = np.arange(1 << level, 2 << level)
            for bounds, merge in (
                (self.low, np.minimum),
                (self.high, np.maximum),
                (self.reach, np.maximum),
            ):
                bounds[nodes] = merge(bounds[2 * nodes], bounds[2 * nodes + 1])

    def rivals_of(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, cell) pairs for the non-home cells that could meet each query's minimum score."""
        directions, norms = to_polar(queries)
        scale = 1 if self.cosine else np.where(norms > 0, norms, 1)
        thresholds = min_scores / scale
        rows = np.flatnonzero((norms > 0) | np.isinf(min_scores))
        nodes = np.ones(len(rows), dtype=np.int32)
        for _ in range(self.depth):
            rows = np.concatenate([rows, rows])
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            min_distances = min_cosine_distance(
                directions[rows].T, self.low[nodes].T, self.high[nodes].T
            )
            # Clamp at zero: when scores are negative, a target with a smaller norm scores higher.
            upper_bounds = np.maximum(self.reach[nodes] * (1 - min_distances), 0)
            is_candidate = (self.reach[nodes] >= 0) & (upper_bounds >= thresholds[rows])
            rows = rows[is_candidate]
            nodes = nodes[is_candidate]
        is_other_cell = nodes != self.home_of(queries)[rows]
        return rows[is_other_cell], nodes[is_other_cell]
