"""Extract open-vocabulary n-grams from texts. Words and n-grams are identified by their hashes.

A word that repeats the previous word is replaced by its running repeat count. Repetition therefore produces tokens
that are rare in trusted text, even if the word itself is common.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ratingflow.llm.kernels.batches import find_run_bounds
from ratingflow.llm.kernels.words import GOLDEN_RATIO_64, Words, mix64, split_words

# Reserved (non-hash) ids: the start and end markers, followed by the repeat counts.
START, END = 0, 1
_MAX_REPEATS = 8

# Texts are split into two folds, each with its own model. A *token* is an id with the fold in its highest bit.
# Keys use the same layout, so each fold maps to its own range of shards.
FOLDS = 2
ID_BITS = (1 << 63) - 1
START_TOKENS = START | np.arange(FOLDS) << 63

# The key of the empty n-gram for each fold.
EMPTY_CONTEXTS = np.arange(-FOLDS, 0)


def token_ids(words: Words) -> np.ndarray:
    """Return each word's id: its hash, or a repeat-count id if it repeats the previous word."""
    ids = words.hashes().view(np.int64)
    is_repeat = np.zeros(len(ids) + 1, dtype=bool)
    is_repeat[1:-1] = ids[1:] == ids[:-1]
    is_repeat[words.offsets] = False
    repeat_indices = np.flatnonzero(is_repeat)
    repeat_counts = repeat_indices - np.maximum.accumulate(
        (repeat_indices - 1) * ~is_repeat[repeat_indices - 1]
    )
    ids[repeat_indices] = END + np.minimum(repeat_counts, _MAX_REPEATS)
    return ids


def extract_ngrams(
    texts: pa.Array, folds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all full-order n-grams as columns of tokens in text order, and the n-gram count per text.

    Each text produces a leading n-gram of only start tokens, then one per word and one for the end marker.
    """
    words = split_words(texts)
    counts = words.counts + 2
    ends = np.cumsum(counts)
    is_word = np.ones(ends[-1], dtype=bool)
    is_word[ends - counts] = is_word[ends - 1] = False
    ngrams = np.empty((order, ends[-1]), np.int64)
    tokens = ngrams[-1]
    tokens[is_word], tokens[ends - counts], tokens[ends - 1] = (
        token_ids(words),
        START,
        END,
    )
    tokens &= ID_BITS
    tokens |= np.repeat(folds << 63, counts)
    for row in reversed(range(order - 1)):
        ngrams[row, 1:] = ngrams[row + 1, :-1]
        ngrams[row, ends - counts] = START_TOKENS[folds]
    return ngrams, counts


def suffix_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the 64-bit keys of each n-gram's suffixes, shortest first. A unigram's key is the token itself."""
    keys = list(ngrams[-1:])
    folds = ngrams[-1:].ravel() & ~ID_BITS
    for tokens in ngrams.view(np.uint64)[-2::-1]:
        keys.append(
            mix64((keys[-1].view(np.uint64) + 1) * GOLDEN_RATIO_64 + tokens).view(
                np.int64
            )
            & ID_BITS
            | folds
        )
    return keys


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id using equal-width range partitioning."""
    return ((keys >> 32) + (1 << 31)) * num_shards >> 32


def get_fold_shards(fold: int, num_shards: int) -> range:
    """Return the shards that hold a fold's keys. With an odd shard count, both folds share the middle shard."""
    first, last = get_shard_ids(
        START_TOKENS[fold] | np.array([0, ID_BITS]), num_shards
    ).tolist()
    return range(first, last + 1)


def find_indices_in_shards(
    keys: np.ndarray, shard_range: range, num_shards: int
) -> np.ndarray:
    """Return the indices of the keys that belong to ``shard_range``, which must not be empty."""
    low, high = (
        -(-(shard << 32) // num_shards) << 32
        for shard in (shard_range.start, shard_range.stop)
    )
    return np.flatnonzero((keys >= low - (1 << 63)) & (keys <= high - (1 << 63) - 1))


def iter_shard_slices(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Yield the shard id and slice for each shard present in ``keys``, which must be sorted."""
    shard_ids = get_shard_ids(keys, num_shards)
    return (
        (int(shard_ids[start]), slice(start, stop))
        for start, stop in pairwise(find_run_bounds(shard_ids))
    )


def lookup_sorted(
    keys: np.ndarray, table_keys: np.ndarray, table_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys in a sorted table, returning their values (0 if missing) and a mask of the keys found."""
    if not len(table_keys):
        return np.zeros_like(keys), np.zeros(len(keys), dtype=bool)
    indices = np.searchsorted(table_keys, keys)
    found = table_keys.take(indices, mode="clip") == keys
    return table_values.take(indices, mode="clip") * found, found
