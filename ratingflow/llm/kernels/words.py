"""Split batches of texts into words and hash them. A word is a run of bytes other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratingflow.llm.kernels.batches import flatten_binary_column

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words longer than this are rare, so they are hashed individually.
_SHORT_WORD_BYTES = 32

# Number of bits in an 8-byte chunk that lie past the end of a word, indexed by bytes remaining (0 to 8).
_SPARE_BITS = np.arange(64, -1, -8).astype(np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


class Words(NamedTuple):
    """Word spans in ``data``. Text ``i`` contains the words in the slice ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def update_hash(
            state: np.ndarray, starts: np.ndarray, remaining: np.ndarray
        ) -> np.ndarray:
            chunks = uint64_view[starts]
            chunks <<= _SPARE_BITS.take(remaining, mode="clip")
            chunks ^= state
            return mix64(chunks)

        hashes = update_hash(
            self.lengths.view(np.uint64) * GOLDEN_RATIO_64, self.starts, self.lengths
        )
        pending = np.flatnonzero(self.lengths > 8)
        for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = self.lengths[pending] - byte_offset
            hashes[pending] = update_hash(
                hashes[pending], self.starts[pending] + byte_offset, remaining
            )
            pending = pending[remaining > 8]
        spans = zip(self.starts[pending].tolist(), self.lengths[pending].tolist())
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(self.data[start : start + length])
            for start, length in spans
        ]
        return hashes


def split_words(texts: pa.Array, lower_case: bool = False) -> Words:
    """Split a non-empty binary column without nulls into words. ``lower_case`` only affects ASCII A to Z."""
    # Padding separates the texts and lets the last word be read eight bytes at a time.
    padding = pa.scalar(b" " * 8, texts.type)
    separator = pa.scalar(b"", texts.type)
    data, offsets = flatten_binary_column(
        pc.binary_join_element_wise(texts, padding, separator)
    )
    if lower_case:
        data = data | (data - ord("A") < 26) * np.uint8(0x20)
    in_word = (data != ord(" ")) & (data - ord("\t") > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive word hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, width):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + num_windows]
    return mix64(combined)
