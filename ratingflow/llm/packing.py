"""Pack tokenised documents into fixed-length training sequences.

Documents are bin-packed within their input partition, with no shuffle and in bounded space. A task keeps a fixed
number of windows (bins) open and puts each piece into the best-fitting one. If it fits none, the fullest is closed to
make room (Csirik and Johnson, 2001). The windows still open at the end are pooled across tasks and repacked.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ratingflow.llm.corpus import doc_id, text_bytes
from ratingflow.llm.kernels.batches import iter_text_chunks
from ratingflow.llm.staging import stage
from ratingflow.llm.tokenizer import shared_tokenizer
from ratingflow.operators.skew import repartition_small_input

# Number of tasks whose leftover windows are repacked together.
_TASKS_PER_POOL = 16

# A sequence id combines the packing round, the partition id and a per-task counter.
_IDS_PER_TASK, _IDS_PER_ROUND = 1 << 32, 1 << 62

_ROWS_PER_BATCH = 512
_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64())
    | {
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "pool": pa.int32(),
    }
)


class Piece(NamedTuple):
    """A span of ``length`` token ids at offset ``start`` in a document, encoded as little-endian uint32."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class BestFitPacker:
    """Best-fit bin packing into windows of ``capacity`` tokens, at most ``limit`` of which are open at a time."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._by_room: list[tuple[int, int, list[Piece]]] = []
        self._ages = count()

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces in input order, yielding each window as it is closed."""
        for piece in pieces:
            best_fit_index = bisect_left(self._by_room, (piece.length,))
            if best_fit_index < len(self._by_room):
                free_space, creation_order, window = self._by_room.pop(best_fit_index)
            else:
                free_space = self._capacity
                creation_order = next(self._ages)
                window = []
            window.append(piece)
            if free_space == piece.length:
                yield window
                continue
            if len(self._by_room) == self._limit:
                yield self._by_room.pop(0)[-1]
            insort(self._by_room, (free_space - piece.length, creation_order, window))

    def leftovers(self) -> Iterator[list[Piece]]:
        """Flush the windows that are still open."""
        while self._by_room:
            yield self._by_room.pop(0)[-1]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 4096,
    open_windows: int = 256,
) -> DataFrame:
    """Tokenise and pack ``docs``, returning one row per ``Piece`` with its ``sequence_id`` and ``offset`` within it.

    A document is encoded as its token ids followed by ``eos_id``, and is split only if it exceeds ``capacity``. Null or
    empty text becomes ``eos_id`` alone. Duplicate rows and rows with a null id are all packed, other columns are
    ignored, and empty input gives empty output. Which pieces share a sequence depends on the input partitioning.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive.")

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for chunk in iter_text_chunks(batches):
            token_ids, offsets = get_encoder().encode(chunk["text"], eos_id)
            for document_id, doc_start, doc_end in zip(
                chunk["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
            ):
                for start in range(doc_start, doc_end, capacity):
                    piece_tokens = token_ids[start : min(start + capacity, doc_end)]
                    yield Piece(
                        document_id,
                        start - doc_start,
                        len(piece_tokens),
                        doc_end - doc_start,
                        piece_tokens.tobytes(),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        packer = BestFitPacker(capacity, open_windows)
        yield from _to_batches(
            _assign_sequence_positions(
                packer.pack(tokenize_and_split(batches)),
                count(partition_id * _IDS_PER_TASK),
            )
        )
        pool_id = partition_id // _TASKS_PER_POOL
        yield from _to_batches(
            (*piece, None, None, pool_id)
            for window in packer.leftovers()
            for piece in window
        )

    def repack_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (Piece(**row) for batch in batches for row in batch.to_pylist())
        packer = BestFitPacker(capacity, open_windows * _TASKS_PER_POOL)
        sequence_ids = count(
            _IDS_PER_ROUND + TaskContext.get().partitionId() * _IDS_PER_TASK
        )
        for windows in (packer.pack(pieces), packer.leftovers()):
            yield from _to_batches(_assign_sequence_positions(windows, sequence_ids))

    schema = from_arrow_schema(_SCHEMA)
    texts = repartition_small_input(docs.select(doc_id(), text_bytes()), "doc_id")
    with shared_tokenizer(docs.sparkSession, tokenizer_file) as get_encoder:
        packed = stage(texts.mapInArrow(pack_partition, schema))
    pooled = packed.where(col("pool").isNotNull()).repartition("pool")
    longest_first = pooled.select(*Piece._fields).sortWithinPartitions(
        desc("length"), *Piece._fields
    )
    repacked = stage(longest_first.mapInArrow(repack_leftovers, schema))
    return packed.where(col("pool").isNull()).union(repacked).drop("pool")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into ``(sequence_id, n_tokens, doc_ids, offsets, ids)`` rows.

    ``ids`` is padded to ``capacity`` with ``pad_id``, unless the sequence length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_tokens: concat(acc, piece_tokens)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        rpad(
            token_ids,
            (4 * padded_length).cast("int"),
            lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )


def _assign_sequence_positions(
    windows: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> Iterator[tuple]:
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window:
            yield *piece, sequence_id, offset, None
            offset += piece.length


def _to_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=_SCHEMA)
