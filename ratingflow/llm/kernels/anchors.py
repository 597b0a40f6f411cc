"""Split texts into overlapping segments so that identical windows always fall in segments with the same anchor.

A window's *anchor* is the minimum hash of its fixed-length substrings (winnowing; Schleimer, Wilkerson and Aiken,
2003). A *segment* is a run of windows that share an anchor position, so all windows in a segment are distinct.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from ratingflow.llm.kernels.batches import flatten_binary_column, find_run_bounds
from ratingflow.llm.kernels.words import GOLDEN_RATIO_64

_WINDOWS_PER_BATCH = 1 << 16


class Segments(NamedTuple):
    """Per-segment source row, start offset, length, anchor hash, anchor offset (``leads``) and content hash."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    leads: np.ndarray
    digests: np.ndarray


class TextSegmenter:
    def __init__(self, window_bytes: int, anchor_bytes: int) -> None:
        self._window = window_bytes
        self._anchor = anchor_bytes
        capacity = _WINDOWS_PER_BATCH + window_bytes
        self._powers = np.cumprod(np.full(capacity, GOLDEN_RATIO_64))
        self._inverse_powers = (
            np.cumprod(
                np.full(capacity, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
            )
            * GOLDEN_RATIO_64
        )
        self._places = np.arange(capacity, dtype=np.uint64)
        self._place_mask = np.uint64((1 << capacity.bit_length()) - 1)

    def cut(self, texts: pa.Array) -> Segments:
        """Split a binary column into segments that cover every window exactly once."""
        empty = Segments(*[np.zeros(0, np.int64)] * len(Segments._fields))
        return Segments(
            *map(
                np.concatenate,
                zip(empty, *self._cut_in_slabs(*flatten_binary_column(texts))),
            )
        )

    def _cut_in_slabs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Segments]:
        text_bounds = np.concatenate([offsets, offsets - self._window + 1])
        for base in range(0, len(data) - self._window + 1, _WINDOWS_PER_BATCH):
            chunk = data[base : base + _WINDOWS_PER_BATCH + self._window - 1]
            hashes = self._rolling_hashes(chunk)
            window_minima = self._lowest_per_window(hashes)
            interior_bounds = text_bounds[
                (text_bounds > base) & (text_bounds < base + len(window_minima))
            ]
            bounds = np.union1d(find_run_bounds(window_minima), interior_bounds - base)
            rows = np.searchsorted(offsets, base + bounds[:-1], "right") - 1
            in_text = base + bounds[:-1] + self._window <= offsets[rows + 1]
            rows = rows[in_text]
            starts = bounds[:-1][in_text]
            lengths = np.diff(bounds)[in_text] + self._window - 1
            content, spans = chunk.tobytes(), zip(
                starts.tolist(), (starts + lengths).tolist()
            )
            digests = np.array(
                [xxhash.xxh3_64_intdigest(content[start:end]) for start, end in spans],
                np.uint64,
            )
            anchor_positions = (window_minima[starts] & self._place_mask).view(np.int64)
            anchors = hashes[anchor_positions].view(np.int64)
            anchor_offsets = anchor_positions - starts
            yield Segments(
                rows,
                base + starts - offsets[rows],
                lengths,
                anchors,
                anchor_offsets,
                digests.view(np.int64),
            )

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        hashes *= self._inverse_powers[: len(hashes)]
        return hashes

    def _lowest_per_window(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with its position in the low bits so that ties resolve to the leftmost."""
        minima = hashes & ~self._place_mask | self._places[: len(hashes)]
        covered = 1
        hashes_per_window = self._window - self._anchor + 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        return minima
