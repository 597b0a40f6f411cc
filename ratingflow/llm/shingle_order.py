"""Sort each document's shingles by their corpus-wide document frequency.

One row per shingle would be several times the size of the text. Instead, documents are packed into blocks.
Each block sends every counting shard one list of its distinct shingles, and receives counts only for those that
occur in more than one document. Even a shingle in a third of all documents is thus shuffled only once per block.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, collect_list, struct

from ratingflow.llm.corpus import KEY_TYPE, to_keyed_texts
from ratingflow.llm.kernels.batches import (
    find_run_bounds,
    stable_argsort,
    iter_text_blocks,
    iter_text_chunks,
)
from ratingflow.llm.kernels.shingles import prefix_length, shingle_sets
from ratingflow.llm.staging import stage, workspace

BLOCK_BYTES = 6 << 20

_BLOCKS_PER_TASK = 1 << 32
_BLOCKS_SCHEMA = "block bigint, bytes bigint, texts binary"

# The leading bits of a shingle's hash select its shard, and the next bits are its key within that shard.
_COUNTS_SCHEMA = "shard bigint, block bigint, keys array<int>, counts array<bigint>"


class _ShingleLayout(NamedTuple):
    """Shingle width in words, number of hash bits ignored when counting, and number of key bits."""

    width: int
    ignored_bits: int
    key_bits: int


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``(doc, size, digest, shared)`` per row: its key, and the size and 128-bit hash of its shingle set.

    ``shared`` lists the shingles that may also occur in another document, rarest first. It is null if the document
    has too many unique shingles to reach ``percent`` similarity with any other.
    """
    with workspace(docs.sparkSession) as stage_result:
        packed = to_keyed_texts(docs).mapInArrow(
            partial(_pack_blocks, block_bytes), _BLOCKS_SCHEMA
        )
        blocks = stage(packed)
        total_bytes = blocks.agg(F.sum("bytes")).first()[0] or 1
        shard_bits = (total_bytes // block_bytes).bit_length()
        # The key space is far larger than a shard's shingle count. The rare collisions only overestimate frequencies.
        key_bits = min(block_bytes.bit_length() + 3, 31, 63 - shard_bits)
        layout = _ShingleLayout(width, 63 - shard_bits - key_bits, key_bits)
        count_requests = blocks.mapInArrow(
            partial(_build_count_requests, layout), _COUNTS_SCHEMA
        )
        shard_counts = stage(
            count_requests.groupBy("shard")
            .applyInArrow(_aggregate_shard_counts, _COUNTS_SCHEMA)
            .filter(array_size("keys") > 0)
        )
        block_counts = shard_counts.groupBy("block").agg(
            collect_list(struct("shard", "keys", "counts")).alias("news")
        )
        schema = f"doc {KEY_TYPE}, size bigint, digest string, shared array<bigint>"
        blocks_with_counts = blocks.join(block_counts.hint("merge"), "block", "left")
        return stage_result(
            blocks_with_counts.mapInArrow(
                partial(_order_shingle_sets, layout, percent), schema
            )
        )


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block_id, block in enumerate(
        iter_text_blocks(batches, block_bytes), first_block_id
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield pa.record_batch(
            {
                "block": [block_id],
                "bytes": [block.nbytes],
                "texts": [sink.getvalue().to_pybytes()],
            }
        )


def _unpack_block(
    packed: pa.BinaryScalar, width: int
) -> tuple[pa.Array, list[np.ndarray]]:
    """Deserialize a block and return its document keys and shingle sets."""
    block = pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return block["doc"], [
        shingles
        for chunk in iter_text_chunks([block])
        for shingles in shingle_sets(chunk["text"], width)
    ]


def _build_count_requests(
    layout: _ShingleLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["texts"]):
            _, doc_shingles = _unpack_block(packed, layout.width)
            leading_bits, counts = np.unique(
                np.concatenate(doc_shingles) >> layout.ignored_bits, return_counts=True
            )
            shards = leading_bits >> layout.key_bits
            keys = leading_bits & (1 << layout.key_bits) - 1
            bounds = find_run_bounds(shards)
            yield pa.record_batch(
                {
                    "shard": shards[bounds[:-1]],
                    "block": np.full(len(bounds) - 1, block_id),
                    "keys": pa.ListArray.from_arrays(bounds, keys.astype(np.int32)),
                    "counts": pa.ListArray.from_arrays(bounds, counts),
                }
            )


def _aggregate_shard_counts(asked: pa.Table) -> pa.Table:
    """Sum one shard's counts by key and return, for each block, its keys and totals where the total exceeds 1."""
    keys, totals = (
        pc.list_flatten(asked[name]).to_numpy().copy() for name in ("keys", "counts")
    )
    order = stable_argsort(keys.astype(np.int64))
    run_bounds = find_run_bounds(keys[order])
    totals[order] = np.repeat(
        np.add.reduceat(totals[order], run_bounds[:-1]), np.diff(run_bounds)
    )
    shared_indices = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(
        shared_indices, np.append(0, np.cumsum(pc.list_value_length(asked["keys"])))
    )
    keys, totals = (
        pa.ListArray.from_arrays(bounds, values[shared_indices])
        for values in (keys, totals)
    )
    return pa.table(
        {
            "shard": asked["shard"],
            "block": asked["block"],
            "keys": keys,
            "counts": totals,
        }
    )


def _order_shingle_sets(
    layout: _ShingleLayout, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed, block_counts in zip(batch["texts"], batch["news"]):
            doc_keys, doc_shingles = _unpack_block(packed, layout.width)
            frequencies = _frequencies(
                np.concatenate(doc_shingles), block_counts.values, layout
            )
            frequencies = np.split(frequencies, np.cumsum(list(map(len, doc_shingles))))
            shared = [
                _sort_shared_by_frequency(*pair, percent)
                for pair in zip(doc_shingles, frequencies)
            ]
            yield pa.record_batch(
                {
                    "doc": doc_keys,
                    "size": list(map(len, doc_shingles)),
                    "digest": list(map(xxhash.xxh3_128_hexdigest, doc_shingles)),
                    "shared": pa.array(shared, pa.list_(pa.int64())),
                }
            )


def _frequencies(
    shingles: np.ndarray, block_counts: pa.StructArray | None, layout: _ShingleLayout
) -> np.ndarray:
    if block_counts is None:
        return np.ones_like(shingles)
    shards, keys, counts = block_counts.flatten()
    shared_prefixes = (
        shards.take(keys.value_parent_indices()).to_numpy() << layout.key_bits
        | keys.flatten().to_numpy()
    )
    indices = (
        pc.index_in(shingles >> layout.ignored_bits, pa.array(shared_prefixes))
        .fill_null(-1)
        .to_numpy()
    )
    return np.append(counts.flatten(), 1)[indices]


def _sort_shared_by_frequency(
    shingles: np.ndarray, frequencies: np.ndarray, percent: int
) -> np.ndarray | None:
    num_singletons = np.count_nonzero(frequencies == 1)
    if num_singletons >= min(prefix_length(len(shingles), percent), len(shingles)):
        return None
    return shingles[stable_argsort(frequencies)[num_singletons:]]
