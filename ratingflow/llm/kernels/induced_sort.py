"""Build the suffix array and longest common prefix (LCP) array of a text that may not fit in memory.

This is the external-memory variant of induced sorting (SA-IS; Nong, Zhang and Chan, 2009): priority queues replace
the buckets, and LCP values are induced along with the suffix order (Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it is larger than the suffix at the next position, and *S-type* otherwise. An *LMS* (leftmost
S-type) suffix, also called a valley here, is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, an ascending pass sorts all L-type suffixes and a descending pass sorts all S-type ones. Starting from
unsorted LMS suffixes instead sorts the LMS substrings, which span from one LMS position to the next. Their
lexicographic names form a reduced text of at most half the length, which is sorted recursively to get the LMS order.

Queues and all text-sized arrays are stored on disk. Symbols are read in batches through a memory map.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from ratingflow.llm.kernels.batches import split_by_size, spread, stable_argsort
from ratingflow.llm.kernels.spill import SpillConfig, DiskQueue

# Blocks of suffix positions, paired with each suffix's LCP with the preceding suffix.
Suffixes = Iterable[tuple[np.ndarray, np.ndarray]]

_PREFIX_BITS = 16
MAX_PREFIX = (1 << _PREFIX_BITS) - 1

_UP, _DOWN = 1, -1
_SENTINEL = np.iinfo(np.int64).max


def sort_suffixes_descending(
    text: np.ndarray, max_prefix: int, spill: SpillConfig
) -> Suffixes:
    """Yield all suffixes in descending order, with LCP values capped at ``max_prefix``."""
    if not 0 < max_prefix <= MAX_PREFIX or len(text) >= 1 << 32:
        raise ValueError(
            f"Prefixes can be counted up to {MAX_PREFIX}, in texts of under 2 ** 32 symbols."
        )
    if len(text):
        level = _RecursionLevel(text, spill)
        lms_positions = spill.store(level.valleys(), np.uint32)
        reduced_suffixes = sort_suffixes_descending(
            level.name_stretches(lms_positions), max_prefix, spill
        )
        seeds = _reverse_suffixes(
            level.valleys_by_name(reduced_suffixes, lms_positions, max_prefix), spill
        )
        queue = DiskQueue(spill, (level.seed_rows(*block, _UP) for block in seeds))
        for positions, lcps, _ in level.induce(queue, max_prefix):
            yield positions, lcps


def _reverse_suffixes(suffixes: Suffixes, spill: SpillConfig) -> Suffixes:
    """Yield the suffixes in reverse order, realigning their LCP values."""
    packed = spill.store(
        (positions << _PREFIX_BITS | lcps for positions, lcps in suffixes), np.int64
    )[::-1]
    for block in spill.blocks(len(packed)):
        prev_packed = np.append(
            packed[block.start - 1] if block.start else 0, packed[block][:-1]
        )
        yield packed[block] >> _PREFIX_BITS, prev_packed & MAX_PREFIX


class _RecursionLevel:
    """Sorting state for the text at one level of the recursion.

    A queue row's key encodes a suffix's first symbol and that symbol's repeat count, so a whole run of equal symbols
    is induced in one step. Seeds use the highest count because they follow all induced suffixes with the same symbol.
    The row's value packs the suffix's position and its LCP with the previous row (0 if not yet known).
    """

    def __init__(self, text: np.ndarray, spill: SpillConfig) -> None:
        self._text, self._disk = text, spill
        self._run_lengths = spill.store(self._measure_runs(), np.uint32)
        self._keys_per_symbol = int(self._run_lengths.max()) + 2

    def _measure_runs(self) -> Iterator[np.ndarray]:
        """Yield the length of the run of equal symbols ending at each position."""
        run_start = 0
        for block in self._disk.blocks(len(self._text)):
            positions = np.arange(block.start, block.stop)
            changed = self._text[block] != self._text.take(positions - 1)
            starts = np.maximum.accumulate(np.where(changed, positions, run_start))
            run_start = starts[-1]
            yield positions - starts + 1

    def valleys(self) -> Iterator[np.ndarray]:
        text = self._text
        for block in self._disk.blocks(len(text) - 1):
            ends = (
                np.flatnonzero(text[block] < text[block.start + 1 : block.stop + 1])
                + block.start
            )
            starts = ends - self._run_lengths.take(ends) + 1
            yield starts[(starts > 0) & (text.take(starts - 1) > text.take(starts))]

    def name_stretches(self, lms_positions: np.ndarray) -> np.ndarray:
        """Build the reduced text: an order-preserving integer name per LMS substring, shared by equal substrings."""
        spill, text = self._disk, self._text
        # LMS positions are never adjacent, so each has its own slot. It holds the substring's length, later its name.
        slots = spill.zeros(len(text) // 2 + 1, np.uint32)
        queue = DiskQueue(spill)
        for block in spill.blocks(len(lms_positions)):
            starts = lms_positions[block].astype(np.int64)
            next_start = (
                lms_positions[block.stop]
                if block.stop < len(lms_positions)
                else len(text)
            )
            slots[starts >> 1] = np.diff(starts, append=next_start) + 1
            queue.push(self.seed_rows(starts, 0, _UP))

        def iter_sorted_lms_positions() -> Iterator[np.ndarray]:
            for positions, _, is_s_type in self.induce(queue, max_prefix=0):
                positions = positions[is_s_type & (positions > 0)]
                yield positions[text.take(positions - 1) > text.take(positions)]

        sorted_lms = spill.store(iter_sorted_lms_positions(), np.uint32)
        last_name = len(lms_positions) + 1
        last_start = 0
        last_length = 0
        for block in spill.blocks(len(sorted_lms)):
            starts = sorted_lms[block].astype(np.int64)
            lengths = slots.take(starts >> 1)
            limits = lengths * (lengths == np.append(last_length, lengths[:-1]))
            differs = (
                self._common_prefixes(
                    np.append(last_start, starts[:-1]), starts, limits
                )
                < lengths
            )
            slots[starts >> 1] = names = last_name - np.cumsum(differs)
            last_name = names[-1]
            last_start = starts[-1]
            last_length = lengths[-1]
        return spill.store(
            (slots[block][slots[block] > 0] for block in spill.blocks(len(slots))),
            np.uint32,
        )

    def valleys_by_name(
        self, reduced_suffixes: Suffixes, lms_positions: np.ndarray, max_prefix: int
    ) -> Suffixes:
        """Map the reduced text's sorted suffixes back to LMS suffixes. Matching names imply matching LMS substrings."""
        last_start = 0
        for lms_indices, reduced_lcps in reduced_suffixes:
            starts = lms_positions.take(lms_indices).astype(np.int64)
            known_lcps = np.minimum(
                lms_positions.take(lms_indices + reduced_lcps) - starts, max_prefix
            )
            prev_starts = np.append(last_start, starts[:-1])
            limits = (max_prefix - known_lcps) * (prev_starts > 0)
            yield starts, known_lcps + self._common_prefixes(
                prev_starts + known_lcps, starts + known_lcps, limits
            )
            last_start = starts[-1]

    def seed_rows(
        self, positions: np.ndarray, lcps: np.ndarray | int, direction: int
    ) -> np.ndarray:
        keys = self._first_keys(positions, direction) + self._keys_per_symbol - 1
        return np.column_stack([keys, positions << _PREFIX_BITS | lcps])

    def induce(
        self, lms_queue: DiskQueue, max_prefix: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Induce all suffixes from LMS seeds, yielding positions, LCP values and an S-type mask in descending order."""
        end = np.array([len(self._text)])
        lms_queue.push(
            self._run_rows(
                end,
                self._first_keys(end - 1, _UP),
                np.zeros(1, int),
                np.zeros(1, int),
                0,
            )
        )
        ascending = self._sweep(lms_queue, _UP, max_prefix)
        l_type = _reverse_suffixes(
            ((positions[mask], lcps[mask]) for positions, lcps, mask in ascending),
            self._disk,
        )
        queue = DiskQueue(
            self._disk, (self.seed_rows(*block, _DOWN) for block in l_type)
        )
        return self._sweep(queue, _DOWN, max_prefix)

    def _sweep(
        self, queue: DiskQueue, direction: int, max_prefix: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Drain the queue, pushing the run of symbols preceding each suffix if that run sorts later in this pass.

        Rows are popped in batches. A batch ends before the first row that a newly induced row would precede.
        Yields positions, LCP values, and a mask of the suffixes that were induced rather than seeded.
        """
        last_position = np.array([len(self._text)])
        batch_size = self._disk.block
        while len(rows := queue.peek()[:batch_size]):
            keys = rows[:, 0].copy()
            positions = rows[:, 1] >> _PREFIX_BITS
            induced_keys = self._first_keys(positions - 1, direction)
            can_induce = (induced_keys > keys) & (positions > 0)
            is_deferred = keys[1:] > np.minimum.accumulate(
                np.where(can_induce, induced_keys, _SENTINEL)[:-1]
            )
            count = len(rows) - np.count_nonzero(is_deferred)
            queue.drop(count)
            batch_size = batch_size + count if count == len(rows) else 2 * count + 64

            positions = positions[:count]
            lcps = rows[:count, 1] & MAX_PREFIX
            if max_prefix and len(unknown := np.flatnonzero(lcps == 0)):
                prev_positions = np.concatenate([last_position, positions]).take(
                    unknown
                )
                lcps[unknown] = self._common_prefixes(
                    prev_positions, positions.take(unknown), max_prefix
                )
            last_position = positions[-1:]

            sources = np.flatnonzero(can_induce[:count])
            lengths = self._run_lengths.take(positions.take(sources) - 1)
            needs_split = lengths.sum() > self._disk.block
            for start, stop in (
                split_by_size(lengths, self._disk.block)
                if needs_split
                else [(0, len(sources))]
            ):
                if len(source_batch := sources[start:stop]):
                    queue.push(
                        self._run_rows(
                            positions, induced_keys, lcps, source_batch, max_prefix
                        )
                    )
            symbols = keys[:count] // self._keys_per_symbol
            yield positions, lcps, (
                keys[:count] + 1
            ) // self._keys_per_symbol == symbols

    def _run_rows(
        self,
        positions: np.ndarray,
        keys: np.ndarray,
        lcps: np.ndarray,
        sources: np.ndarray,
        max_prefix: int,
    ) -> np.ndarray:
        """Build queue rows for the run of equal symbols preceding each popped suffix indexed by ``sources``.

        The LCP of adjacent rows with the same key is their run length plus the minimum LCP between their sources.
        """
        run_indices, run_offsets = spread(
            self._run_lengths.take(positions.take(sources) - 1)
        )
        sources = sources.take(run_indices)
        keys = keys.take(sources) + run_offsets
        values = (positions.take(sources) - 1 - run_offsets) << _PREFIX_BITS
        if max_prefix:
            order = stable_argsort(keys)
            keys, values, sources, run_offsets = (
                array.take(order) for array in (keys, values, sources, run_offsets)
            )
            source_lcps = np.minimum.reduceat(
                np.concatenate([lcps, [0]]).astype(np.uint16), sources + 1
            )[:-1]
            values[1:] |= np.minimum(source_lcps + run_offsets[1:] + 1, max_prefix) * (
                keys[1:] == keys[:-1]
            )
        return np.column_stack([keys, values])

    def _first_keys(self, positions: np.ndarray, direction: int) -> np.ndarray:
        return self._text.take(positions).astype(np.int64) * (
            direction * self._keys_per_symbol
        )

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of suffix pairs by direct comparison, for boundaries where it cannot be induced."""
        text = self._text
        limits = np.minimum(limits, len(text) - np.maximum(left, right))
        lcps = (text.take(left, mode="clip") == text.take(right, mode="clip")).astype(
            np.int64
        )
        pending = np.flatnonzero((lcps > 0) & (limits > 1))
        width = 4
        while len(pending):
            offsets = np.arange(width)[:, None] + lcps[pending]
            equal = text.take(left[pending] + offsets, mode="clip") == text.take(
                right[pending] + offsets, mode="clip"
            )
            match_lengths = np.where(equal, width, np.arange(width)[:, None]).min(
                axis=0
            )
            lcps[pending] += match_lengths
            pending = pending[
                (match_lengths == width) & (lcps[pending] < limits[pending])
            ]
            width = max(4, min(4 * width, self._disk.block // max(len(pending), 1)))
        return np.minimum(lcps, limits)
