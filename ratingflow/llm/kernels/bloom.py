"""A pair of blocked Bloom filters that separates unique hashes from possible duplicates.

All bits for a hash are in one 64-bit word, so a lookup needs one memory access and filters can be folded word by word.
"""

import numpy as np

_BITS_PER_HASH = 4

# The low bits of a hash select bit positions within a word, six bits per position. The high bits select the word.
_LOW_BITS = 6 * _BITS_PER_HASH


def _locate_bits(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each hash."""
    bits = [
        np.uint64(1) << ((hashes >> 6 * field) & 63) for field in range(_BITS_PER_HASH)
    ]
    return hash_to_word_index(hashes) % n_words, np.bitwise_or.reduce(bits)


def hash_to_word_index(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's word index before it is reduced modulo the filter size."""
    return (hashes >> _LOW_BITS).view(np.int64)


def marks(hashes: np.ndarray, n_words: int, factor: int) -> np.ndarray:
    """Remap hashes for a filter of ``n_words * factor`` words that folds into the originals' ``n_words`` filter."""
    quotients, word_indices = np.divmod(hashes >> _LOW_BITS, n_words)
    return (word_indices * factor + quotients % factor) << _LOW_BITS | hashes & (
        1 << _LOW_BITS
    ) - 1


def contains(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible, but false negatives are not."""
    word_indices, masks = _locate_bits(hashes, len(bloom))
    return bloom[word_indices] & masks == masks


def add(
    seen_filter: np.ndarray, duplicate_filter: np.ndarray, hashes: np.ndarray
) -> None:
    """Add all hashes to ``seen_filter``, and those already present or repeated in the input to ``duplicate_filter``."""
    sorted_hashes = np.sort(hashes)
    is_duplicate = contains(seen_filter, sorted_hashes)
    is_duplicate[1:] |= sorted_hashes[1:] == sorted_hashes[:-1]
    np.bitwise_or.at(
        duplicate_filter,
        *_locate_bits(sorted_hashes[is_duplicate], len(duplicate_filter))
    )
    np.bitwise_or.at(seen_filter, *_locate_bits(sorted_hashes, len(seen_filter)))


def fold(shard: np.ndarray, start: int, factor: int) -> np.ndarray:
    """Shrink the filter shard that begins at word ``start`` by OR-ing word ``i`` into word ``i // factor``."""
    target_indices = (start % factor + np.arange(len(shard))) // factor
    return np.bitwise_or.reduceat(
        shard, np.flatnonzero(np.diff(target_indices, prepend=-1))
    )
