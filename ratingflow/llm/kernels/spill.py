"""Disk-backed arrays and priority queues.

As in Spark, spill files are scoped to one task attempt. They are anonymous and deleted when their arrays are freed.
"""

import mmap
import tempfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from ratingflow.llm.kernels.batches import stable_argsort

# Number of similarly sized sorted runs to merge at a time.
_FAN_IN = 16


class SpillConfig(NamedTuple):
    """The spill directory and the target number of items per in-memory block."""

    folder: str | None = None
    block: int = 1 << 16

    def blocks(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )

    def store(self, blocks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate the blocks into a flat, disk-backed array."""
        writer = DiskArrayWriter(self, dtype)
        for block in blocks:
            writer.append(block)
        return writer.finish()

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        return self.store(
            (
                np.zeros(block.stop - block.start, dtype)
                for block in self.blocks(length)
            ),
            dtype,
        )


class DiskArrayWriter:
    """Append-only writer for a disk-backed array."""

    def __init__(self, spill: SpillConfig, dtype: type) -> None:
        self._file = tempfile.TemporaryFile(
            dir=spill.folder, buffering=16 * spill.block
        )
        self._dtype = dtype

    def append(self, values: np.ndarray) -> None:
        self._file.write(values.astype(self._dtype, copy=False).tobytes())

    def finish(self) -> np.ndarray:
        """Return the file as a memory-mapped array, leaving paging to the operating system."""
        with self._file as file:
            file.flush()
            return np.frombuffer(
                mmap.mmap(file.fileno(), 0) if file.tell() else bytearray(), self._dtype
            )


class DiskQueue:
    """An external-memory priority queue of int64 ``(key, value)`` rows, pushed and popped in batches.

    Equal keys are popped in FIFO order. The smallest rows are kept in a sorted in-memory buffer. The rest are stored
    in sorted runs, which are merged by tier and spilled to disk once they exceed the block size.
    """

    def __init__(
        self, spill: SpillConfig, sorted_blocks: Iterable[np.ndarray] = ()
    ) -> None:
        self._disk = spill
        self._front = np.zeros((0, 2), np.int64)
        self._unsorted: list[np.ndarray] = []
        self._unsorted_rows = 0
        # Runs are ordered oldest first. A run's tier is the number of merges it has been through.
        self._runs = [spill.store(sorted_blocks, np.int64).reshape(-1, 2)]
        self._tiers = [-1]

    def push(self, rows: np.ndarray) -> None:
        if len(self._front) and (in_front := rows[:, 0] < self._front[-1, 0]).any():
            self._front, rows = _merge_blocks(
                [self._front, rows.compress(in_front, 0)]
            ), rows.compress(~in_front, 0)
            if len(self._front) > 4 * self._disk.block:
                self._runs.insert(
                    0, self._disk.store([self._front], np.int64).reshape(-1, 2)
                )
                self._tiers.insert(0, -1)
                self._front = self._front[:0].copy()
        self._unsorted.append(rows)
        self._unsorted_rows += len(rows)
        if self._unsorted_rows > self._disk.block:
            self._close_run()

    def peek(self) -> np.ndarray:
        """Return a sorted batch of the smallest rows. The batch is empty only if the queue is empty."""
        if not len(self._front):
            self._close_run()
            self._front = self._take_smallest(self._runs)
        return self._front

    def drop(self, count: int) -> None:
        """Remove the first ``count`` rows returned by ``peek``."""
        self._front = self._front[count:]

    def _close_run(self) -> None:
        if self._unsorted_rows:
            self._add_run([_merge_blocks(self._unsorted)], self._unsorted_rows, tier=0)
        self._unsorted, self._unsorted_rows = [], 0
        while self._tiers[-_FAN_IN:] == [tier := self._tiers[-1]] * _FAN_IN:
            runs = self._runs[-_FAN_IN:]
            del self._runs[-_FAN_IN:], self._tiers[-_FAN_IN:]
            self._add_run(self._merge(runs), sum(map(len, runs)), tier + 1)

    def _add_run(self, blocks: Iterable[np.ndarray], num_rows: int, tier: int) -> None:
        run = (
            self._disk.store(blocks, np.int64)
            if num_rows > self._disk.block
            else np.concatenate(list(blocks))
        )
        self._runs.append(run.reshape(-1, 2))
        self._tiers.append(tier)

    def _merge(self, runs: list[np.ndarray]) -> Iterator[np.ndarray]:
        yield self._take_smallest(runs)
        while any(map(len, runs)):
            yield self._take_smallest(runs)

    def _take_smallest(self, runs: list[np.ndarray]) -> np.ndarray:
        """Pop and merge the smallest rows from ``runs``, stopping once one run reaches the per-run row limit."""
        rows_per_run = max(1, self._disk.block // _FAN_IN)
        limits = [
            (run[rows_per_run - 1, 0], index)
            for index, run in enumerate(runs)
            if len(run) > rows_per_run
        ]
        cutoff_key, cutoff_index = min(
            limits, default=(np.iinfo(np.int64).max, len(runs))
        )
        blocks = [self._front[:0]]
        for index, run in enumerate(runs):
            if len(run) and run[0, 0] <= cutoff_key:
                count = run[:rows_per_run, 0].searchsorted(
                    cutoff_key, "right" if index <= cutoff_index else "left"
                )
                blocks.append(run[:count])
                runs[index] = run[count:] if count < len(run) else run[:0].copy()
        return _merge_blocks(blocks)


def _merge_blocks(blocks: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(blocks)
    return rows.take(stable_argsort(rows[:, 0].copy()), axis=0)
