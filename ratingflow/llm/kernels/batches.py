"""Cut, join and pack the Arrow batches that tasks receive."""

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The arrays made from this much text still fit a core's cache.
CACHED_TEXT_BYTES = 1 << 19

# Packed integers begin with their count and the lowest of them.
_HEADER_FORMAT = "<Iq"


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into near-equal ranges whose sizes add up to at most ``limit`` plus one item."""
    if len(sizes):
        before = np.cumsum(sizes, dtype=np.int64) - sizes
        total = int(before[-1] + sizes[-1]) + 1
        yield from pairwise(
            find_run_bounds(before * -(-total // limit) // total).tolist()
        )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CACHED_TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty batches with at most ``max_bytes`` in ``text``, plus one document."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], min_bytes: int, max_rows: int = 1 << 16
) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks that end with the document at which they reach ``min_bytes`` of text or ``max_rows``."""
    waiting, size, rows = [], 0, 0
    for batch in batches:
        while len(batch):
            sizes = size + np.cumsum(
                pc.binary_length(batch["text"][: max_rows - rows]).to_numpy(),
                dtype=np.int64,
            )
            count = min(int(np.searchsorted(sizes, min_bytes)) + 1, len(sizes))
            waiting = [*waiting, batch[:count]]
            batch = batch[count:]
            size = sizes[count - 1]
            rows = rows + count
            if size >= min_bytes or rows == max_rows:
                yield pa.concat_batches(waiting)
                waiting, size, rows = [], 0, 0
    if waiting:
        yield pa.concat_batches(waiting)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches sorted by the numeric ``keys`` so that none splits a group; gives each with its group bounds."""
    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        bounds = find_run_bounds(*(rows[key].to_numpy() for key in keys))[:-1]
        unfinished = [rows.slice(bounds[-1])]
        if len(bounds) > 1:
            yield rows.slice(0, bounds[-1]), bounds
    for rows in unfinished:
        yield rows, np.array([0, len(rows)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    starts = np.ones(len(columns[0]) + 1, dtype=bool)
    starts[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(starts)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of 64-bit integers. Sorting keys with their index attached is many times faster, if both fit."""
    index_bits = len(keys).bit_length()
    if (
        len(keys) < 2
        or (int(keys.max()) - (lowest := int(keys.min()))).bit_length() + index_bits
        > 63
    ):
        return np.argsort(keys, kind="stable")
    return (
        np.sort((keys - lowest) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def stable_argsort_wide(keys: np.ndarray) -> np.ndarray:
    """``stable_order`` for keys that leave no room for an index. After their leading bits, little is left to sort."""
    width = (int(keys.max(initial=0)) - int(keys.min(initial=0))).bit_length()
    rough = stable_argsort(keys >> max(0, width + len(keys).bit_length() - 62))
    return rough.take(np.argsort(keys.take(rough), kind="stable"))


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the different keys first occurs, from the lowest key up, and each key's place among them."""
    order = stable_argsort_wide(keys)
    places = np.empty(len(keys), np.int64)
    ascending = keys.take(order)
    is_new = np.ones(len(keys), dtype=bool)
    is_new[1:] = ascending[1:] != ascending[:-1]
    places[order] = np.cumsum(is_new) - 1
    return order.compress(is_new), places


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index ``i`` repeated ``counts[i]`` times, and beside it the numbers from 0 to ``counts[i] - 1``."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return (
        owners,
        np.arange(len(owners)) - (np.cumsum(counts, dtype=np.int64) - counts)[owners],
    )


def flatten_binary_column(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and the offsets of its values in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose values are the bytes of ``data`` between consecutive ``offsets``, counted in items."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_small_ints(values: np.ndarray) -> bytes:
    """Compress 64-bit integers that are mostly close to their lowest. Each byte plane in use is coded on its own."""
    lowest = int(values.min()) if len(values) else 0
    excess = np.subtract(values, lowest, dtype="<i8").view("<u8")
    planes = (
        excess.view(np.uint8)
        .reshape(-1, 8)
        .T[: (int(excess.max(initial=0)).bit_length() + 7) // 8]
    )
    coded = [pa.compress(plane.copy(), "zstd", asbytes=True) for plane in planes]
    head = struct.pack(_HEADER_FORMAT, len(values), lowest)
    return head + b"".join(len(plane).to_bytes(4, "little") + plane for plane in coded)


def unpack_small_ints(packed: bytes) -> np.ndarray:
    count, lowest = struct.unpack_from(_HEADER_FORMAT, packed)
    excess = np.zeros(count, "<i8")
    rest = memoryview(packed)[struct.calcsize(_HEADER_FORMAT) :]
    for plane in excess.view(np.uint8).reshape(-1, 8).T:
        if not rest:
            break
        end = 4 + int.from_bytes(rest[:4], "little")
        plane[:], rest = (
            np.frombuffer(pa.decompress(rest[4:end], count, "zstd"), np.uint8),
            rest[end:],
        )
    return np.add(excess, lowest, out=excess)


def delta_encode(values: np.ndarray) -> bytes:
    """Compress sorted 64-bit integers as the first and their gaps."""
    first = int(values[0]) if len(values) else 0
    return first.to_bytes(8, "little", signed=True) + pack_small_ints(
        np.diff(values, prepend=first)
    )


def delta_decode(packed: bytes) -> np.ndarray:
    gaps = unpack_small_ints(packed[8:])
    gaps[:1] = int.from_bytes(packed[:8], "little", signed=True)
    return np.cumsum(gaps)
