"""Exact top-k vector search within one block of targets, using branch-and-bound pruning.

Queries are recursively bisected into groups with similar directions. Scoring a few probe targets
gives each query a *floor*, a lower bound on its k-th best score. A target is pruned for a whole
group when its upper bound is below all of the group's floors. Pruning uses float32 with a rounding
tolerance; the few remaining pairs are scored exactly.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingflow.kernels.arrays import rowwise_dot, to_matrix, to_polar

# Cosine similarities are quantised to 1e-9 for ranking, so that parallel vectors tie.
COSINE_STEPS = 1e9

_SCORES_AT_ONCE = 1 << 18

# float32 values lose relative precision below this magnitude.
_UNDERFLOW = 1e-36


class Ranking(NamedTuple):
    """Ranking settings: select the top ``k`` scores, breaking ties by lowest id.

    The score is the dot product or cosine similarity, and is rounded to float32 before ranking if
    ``single_precision`` is set.
    """

    k: int
    cosine: bool = False
    single_precision: bool = False


def min_cosine_distance(
    directions: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the cosine distance from each unit column vector to any unit vector in a bounding box."""
    deltas = directions - np.minimum(np.maximum(directions, low), high)
    return np.einsum("ij,ij->j", deltas, deltas) / 2 - rounding_tolerance(
        len(directions)
    )


def rounding_tolerance(rank: int) -> float:
    """Return an upper bound on the float32 error in a unit-vector score. Pruning uses this margin to preserve ties."""
    return 2.5e-7 * (rank + 3)


class _Candidates(NamedTuple):
    """Targets not yet pruned: their indices, plus their unit directions and relative norms in float32."""

    columns: np.ndarray
    directions: np.ndarray
    reach: np.ndarray

    @property
    def size(self) -> int:
        return len(self.columns)

    def subset(self, mask: np.ndarray) -> "_Candidates":
        indices = np.flatnonzero(mask)
        return _Candidates(*(values.take(indices, axis=-1) for values in self))

    def score_limits(self, queries: np.ndarray, sign: int) -> np.ndarray:
        """Return a lower (``sign=-1``) or upper (``sign=1``) bound on each exact score, allowing for rounding error."""
        margins = np.full(
            (len(queries), 1),
            sign * rounding_tolerance(len(self.directions)),
            np.float32,
        )
        return np.hstack([queries, margins]) @ np.vstack(
            [self.directions * self.reach, self.reach]
        )

    def probes(self, centroid: np.ndarray, min_count: int, budget: int) -> np.ndarray:
        """Return a mask of probe targets: the best for a group's centroid, plus a strided sample for its outliers."""
        top_n = max(min_count, budget // 2)
        mask = np.zeros(self.size, dtype=bool)
        mask[
            np.argpartition(centroid @ self.directions * self.reach, -top_n)[-top_n:]
        ] = True
        mask[:: self.size // top_n + 1] = True
        return mask


class TargetBlock:
    """A search index over a non-empty table of ``(id, features)`` targets."""

    def __init__(self, targets: pa.Table, ranking: Ranking) -> None:
        targets = targets.sort_by("id")
        self.ranking = ranking
        self.ids = targets["id"].to_numpy()
        self.vectors = to_matrix(targets["features"])
        directions, self.lengths = to_polar(self.vectors)
        norms = np.ones_like(self.lengths) if ranking.cosine else self.lengths
        self.longest = norms.max() or 1.0
        self.candidates = _Candidates(
            np.arange(len(norms)),
            directions.T.astype(np.float32, order="C"),
            np.float32(norms / self.longest),
        )
        # For each target, count the duplicate vectors with a lower id, which always rank higher.
        order = np.lexsort(self.vectors.T)
        group_ids = np.cumsum(
            np.diff(self.vectors[order], axis=0, prepend=np.nan).any(axis=1)
        )
        self.earlier_copies = np.empty_like(order)
        self.earlier_copies[order] = _index_within_run(group_ids)

    def search(self, queries: pa.Table) -> pa.ListArray:
        """Return a list of ``(id, score)`` matches for each ``(features, floor, excluded)`` row, best first.

        ``excluded`` lists the ids in this block to omit from the query's results. Matches that score
        below ``floor`` may also be omitted.
        """
        vectors = to_matrix(queries["features"])
        directions, norms = to_polar(vectors)
        scale = 1 if self.ranking.cosine else np.where(norms > 0, norms, 1)
        directions = np.float32(directions)
        min_scores = np.float32(queries["floor"].to_numpy() / scale / self.longest)
        excluded = queries["excluded"].combine_chunks()
        parent_rows = pc.list_parent_indices(excluded).to_numpy()
        excluded_keys = parent_rows * len(self.ids) + np.searchsorted(
            self.ids, excluded.flatten().to_numpy()
        )
        excluded_keys = np.sort(np.append(excluded_keys, len(vectors) * len(self.ids)))

        # Over-fetch by each query's exclusion count so that k matches remain after filtering.
        limits = self.ranking.k + np.bincount(parent_rows, minlength=len(vectors))
        tiers = np.floor(np.log2(limits / self.ranking.k)) * 2 + (norms == 0)
        shape = len(vectors), min(self.ranking.k, len(self.ids))
        ids = np.empty(shape, np.int64)
        scores = np.empty(shape)
        is_filled = np.zeros(shape, bool)
        for tier in np.unique(tiers):
            tier_rows = np.flatnonzero(tiers == tier)
            for rows, columns in self._shortlists(
                directions, min_scores, tier_rows, limits[tier_rows].max()
            ):
                pair_keys = rows * len(self.ids) + columns
                is_allowed = (
                    excluded_keys[np.searchsorted(excluded_keys, pair_keys)]
                    != pair_keys
                )
                rows, columns, top_scores = self._best(
                    vectors, norms, rows[is_allowed], columns[is_allowed]
                )
                indices = rows, _index_within_run(rows)
                ids[indices], scores[indices], is_filled[indices] = (
                    self.ids[columns],
                    top_scores,
                    True,
                )

        # Results are written in place, so the conversion to Arrow is zero-copy when every list is full.
        selection = slice(None) if is_filled.all() else is_filled.ravel()
        entries = pa.StructArray.from_arrays(
            [ids.ravel()[selection], scores.ravel()[selection]], ["id", "score"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, is_filled.sum(axis=1).cumsum()).astype(np.int32), entries
        )

    def _shortlists(
        self,
        directions: np.ndarray,
        min_scores: np.ndarray,
        tier_rows: np.ndarray,
        limit: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, target) index pairs that include the top ``limit`` targets of each query in ``tier_rows``."""
        # A zero query vector scores zero against every target, so its top matches are the lowest ids.
        is_zero_query = not directions[tier_rows[0]].any()
        tie_ranks = np.arange(len(self.ids)) if is_zero_query else self.earlier_copies
        stack = [(tier_rows, self.candidates.subset(tie_ranks < limit))]
        while stack:
            rows, candidates = stack.pop()
            group = directions[rows]
            low = group.min(axis=0)[:, None]
            high = group.max(axis=0)[:, None]
            max_candidates = max(limit, _SCORES_AT_ONCE // len(rows))
            if candidates.size > max_candidates:
                probe_mask = candidates.probes(
                    group.mean(axis=0), limit, max_candidates // 4
                )
                lower_bounds = _nth_largest(
                    candidates.subset(probe_mask).score_limits(group, -1), limit
                )
                threshold = (
                    np.maximum(min_scores[rows], lower_bounds).min() - _UNDERFLOW
                )
                min_distances = min_cosine_distance(candidates.directions, low, high)
                candidates = candidates.subset(
                    candidates.reach * (1 - min_distances) >= threshold
                )
            if candidates.size > max_candidates and len(rows) > 1:
                sorted_rows = rows[np.argsort(group[:, np.argmax(high - low)])]
                stack += [(half, candidates) for half in np.array_split(sorted_rows, 2)]
            else:
                cutoffs = (
                    np.maximum(
                        min_scores[rows],
                        _nth_largest(candidates.score_limits(group, -1), limit),
                    )
                    - _UNDERFLOW
                )
                pair_indices = np.flatnonzero(
                    candidates.score_limits(group, 1) >= cutoffs[:, None]
                )
                row_indices, column_indices = np.divmod(pair_indices, candidates.size)
                yield rows[row_indices], candidates.columns[column_indices]

    def _best(
        self,
        vectors: np.ndarray,
        lengths: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score candidate pairs exactly and keep each query's top k. Each query's columns must be in id order."""
        scores = rowwise_dot(vectors[rows], self.vectors[columns])
        if self.ranking.cosine:
            scores /= lengths[rows] * self.lengths[columns]
        if self.ranking.single_precision:
            scores = scores.astype(np.float32).astype(np.float64)
        order = np.lexsort(
            (-(np.rint(scores * COSINE_STEPS) if self.ranking.cosine else scores), rows)
        )
        top_k = order[_index_within_run(rows[order]) < self.ranking.k]
        return rows[top_k], columns[top_k], scores[top_k]


def _nth_largest(scores: np.ndarray, n: int) -> np.ndarray | float:
    return np.partition(scores, -n, axis=1)[:, -n] if scores.shape[1] >= n else -np.inf


def _index_within_run(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal keys in a sorted array."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
