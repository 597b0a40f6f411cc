"""Write and read a tokenised corpus as compressed, checksummed blocks of token ids.

A block holds whole documents in ascending id order and is encoded independently (``kernels.range_coder``), so blocks
are written and read in parallel and corruption is confined to one block. Each is stored as a Parquet row with an
index of its documents, which works on any storage that Spark supports and makes writes atomic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from ratingflow.llm.corpus import doc_id, text_bytes
from ratingflow.llm.kernels.batches import (
    to_binary_column,
    iter_text_blocks,
    iter_text_chunks,
)
from ratingflow.llm.kernels.range_coder import CorruptBlock, decode_block, encode_block
from ratingflow.llm.prefix_sums import with_exclusive_prefix_sums
from ratingflow.llm.staging import LARGE_ROW_OPTIONS, WRITE_SETTINGS
from ratingflow.llm.tokenizer import shared_tokenizer
from ratingflow.operators.skew import join_aggregate
from ratingflow.session import default_settings

# ``block`` increases monotonically across files, with gaps. ``lengths`` holds the token count for each of ``doc_ids``.
FILE_SCHEMA = "block bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, coded binary"

_BLOCKS_PER_TASK = 1 << 32


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    block_bytes: int = 6 << 20,
) -> None:
    """Write each document's token ids, then ``eos_id``, to a new directory, about ``block_bytes`` of text per block.

    Documents are sorted by ascending id, with nulls last and ties broken by text hash. Null or empty text is encoded
    as just ``eos_id``. Duplicate rows are all written, and other columns are ignored. Empty input produces
    a directory with no blocks. Fails if the path already exists.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        for block_id, block in enumerate(
            iter_text_blocks(batches, block_bytes), first_block_id
        ):
            encoder = get_encoder()
            chunks = [
                encoder.encode(chunk["text"], eos_id)
                for chunk in iter_text_chunks([block])
            ]
            ids = np.concatenate([ids for ids, _ in chunks])
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "lengths": [
                        np.concatenate([np.diff(offsets) for _, offsets in chunks])
                    ],
                    "coded": [
                        encode_block(ids, max(encoder.vocabulary_size, eos_id + 1))
                    ],
                }
            )

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_docs = (
        docs.select(doc_id(), text_bytes())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    spark = docs.sparkSession
    with shared_tokenizer(spark, tokenizer_file) as get_encoder, default_settings(
        spark, WRITE_SETTINGS
    ):
        blocks = sorted_docs.mapInArrow(encode_partition, FILE_SCHEMA)
        blocks.write.options(**LARGE_ROW_OPTIONS).parquet(path, compression="none")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for every document in a directory written by ``write_token_files``.

    ``start`` is the token count of all preceding documents, and ``ids`` holds little-endian unsigned 32-bit integers.
    Reading a corrupt block fails the job with ``CorruptBlock``.
    """
    blocks = spark.read.schema(FILE_SCHEMA).parquet(path)
    block_offsets = with_exclusive_prefix_sums(
        blocks.select("block", "n_ids"), [col("block")], before=col("n_ids")
    ).drop("n_ids")
    blocks_with_offsets = join_aggregate(blocks, block_offsets, "block")
    return blocks_with_offsets.mapInArrow(
        _decode_batches, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_offset, doc_ids, lengths, encoded in zip(
            *batch.select(["before", "doc_ids", "lengths", "coded"]).columns
        ):
            ids = decode_block(encoded.as_py())
            offsets = np.append(0, np.cumsum(lengths.values))
            if offsets[-1] != len(ids):
                raise CorruptBlock("A block and the index of its documents disagree.")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": block_offset.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": to_binary_column(ids, offsets),
                }
            )
