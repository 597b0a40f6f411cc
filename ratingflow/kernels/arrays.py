"""Helpers for Arrow batches and NumPy matrices."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], num_rows: int, max_bytes: int = 1 << 25
) -> Iterator[pa.Table]:
    """Combine small batches into tables, flushing once the buffer reaches ``num_rows`` or ``max_bytes``."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            sum(map(len, buffer)) >= num_rows
            or sum(b.nbytes for b in buffer) >= max_bytes
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(column), dtype=np.float64).reshape(
        len(column), -1
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right so that equal vectors always tie exactly."""
    return sum(left[:, i] * right[:, i] for i in range(left.shape[1]))


def to_polar(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vector and L2 norm of each row. Zero rows remain zero vectors."""
    norms = np.sqrt(rowwise_dot(vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def iter_runs(sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(key, slice)`` for each run of equal keys in a sorted array."""
    starts = np.flatnonzero(np.diff(sorted_keys, prepend=sorted_keys[:1] - 1)).tolist()
    return (
        (int(sorted_keys[start]), slice(start, stop))
        for start, stop in pairwise([*starts, len(sorted_keys)])
    )


def pack(values: np.ndarray) -> bytes:
    """Losslessly compress a numeric array, preserving its dtype and size but not its shape.

    Non-negative vectors are sparse, so zeros are encoded in a bitmap. Each byte plane of the non-zero
    values is compressed separately.
    """
    flat = np.ascontiguousarray(values).ravel()
    is_nonzero = flat.view(f"u{flat.itemsize}") != 0
    planes = flat.compress(is_nonzero).view(np.uint8).reshape(-1, flat.itemsize).T
    compressed = [
        pa.compress(plane.copy(), "zstd", asbytes=True)
        for plane in (np.packbits(is_nonzero), *planes)
    ]
    header = flat.dtype.str.encode() + flat.size.to_bytes(5, "little")
    return header + b"".join(
        len(plane).to_bytes(4, "little") + plane for plane in compressed
    )


def unpack(packed: bytes) -> np.ndarray:
    dtype = np.dtype(packed[:3].decode())
    count = int.from_bytes(packed[3:8], "little")
    reader = pa.BufferReader(memoryview(packed)[8:])

    def read_plane(size: int) -> np.ndarray:
        compressed = reader.read_buffer(int.from_bytes(reader.read(4), "little"))
        return np.frombuffer(pa.decompress(compressed, size, "zstd"), np.uint8)

    indices = np.flatnonzero(
        np.unpackbits(read_plane((count + 7) // 8), count=count).view(bool)
    )
    values = np.zeros(count, dtype)
    values[indices] = (
        np.stack([read_plane(len(indices)) for _ in range(dtype.itemsize)], axis=1)
        .view(dtype)
        .ravel()
    )
    return values


def unpack_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decompress and concatenate the packed arrays in a non-empty column."""
    return np.concatenate([unpack(value.as_py()) for value in column])
