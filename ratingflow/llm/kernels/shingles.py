"""Build shingle sets and prune candidate pairs without a full comparison (PPJoin; Xiao et al., 2008).

Each set is ordered by ascending shingle frequency. Two sets that meet the similarity threshold must share a shingle
in their *prefixes*. After the first shared shingle, any further overlap lies in their *suffixes*, the rest of each set.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ratingflow.llm.kernels.words import split_words, window_hashes

# Number of hash buckets in a suffix profile, a histogram of the suffix's shingles.
PROFILE_CLASSES = 16


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 63-bit hashes of ``width``-word shingles. Shorter texts are hashed whole."""
    words = split_words(texts, lower_case=True)
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            shingles = windows[start : stop - width + 1]
        else:
            shingles = window_hashes(hashes[start:stop], max(stop - start, 1))
        shingles = np.sort(shingles >> 1).view(np.int64)
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def prefix_length(size: int, threshold_pct: int) -> int:
    """Return the prefix filter length: one more than the number of a set's shingles that a similar set may lack."""
    return size * (100 - threshold_pct) // 100 + 1


def is_similar(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def suffix_profiles(shingles: np.ndarray, count: int) -> np.ndarray:
    """Return a hash bucket histogram of the suffix following each of the first ``count`` shingles."""
    buckets = shingles % PROFILE_CLASSES
    prefix_counts = np.cumsum(
        buckets[:count, None] == np.arange(PROFILE_CLASSES), axis=0, dtype=np.int32
    )
    return (
        np.bincount(buckets, minlength=PROFILE_CLASSES).astype(np.int32) - prefix_counts
    )


class PairFilter:
    """Length, positional and suffix filters for pairs of prefix entries, each a set size and a suffix profile."""

    def __init__(
        self, sizes: np.ndarray, profiles: np.ndarray, threshold_pct: int
    ) -> None:
        self._sizes = sizes
        self._profiles = profiles
        self._percent = threshold_pct
        self._suffix_sizes = profiles.sum(axis=1)

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that may be similar if this is their first shared shingle. Cheaper filters run first."""
        for max_overlap in (self._by_length, self._by_position, self._by_suffix):
            is_candidate = is_similar(
                max_overlap(left, right),
                self._sizes[left],
                self._sizes[right],
                self._percent,
            )
            left = left[is_candidate]
            right = right[is_candidate]
        return left, right

    def _by_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.minimum(self._sizes[left], self._sizes[right])

    def _by_position(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return 1 + np.minimum(self._suffix_sizes[left], self._suffix_sizes[right])

    def _by_suffix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return 1 + np.minimum(
            self._profiles.take(left, axis=0), self._profiles.take(right, axis=0)
        ).sum(axis=1)
