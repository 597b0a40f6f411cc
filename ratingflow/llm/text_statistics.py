"""Per-document text statistics for quality filtering."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from ratingflow.llm.corpus import to_keyed_texts
from ratingflow.llm.kernels.batches import iter_text_chunks
from ratingflow.llm.kernels.words import Words, split_words, window_hashes

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WIDTH = 3


def text_statistics(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return each document's key ``doc``, the ``extra_columns`` and five counts, all 0 for null or empty text.

    ``n_words``: runs of characters other than ASCII whitespace. ``word_chars``: code points in those words.
    ``n_symbols``: characters among ``#*$%&|<>``. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """
    texts = to_keyed_texts(docs, *extra_columns)
    schema = StructType(
        [
            *texts.drop("text").schema,
            *(StructField(name, LongType()) for name in STATISTICS),
        ]
    )
    return texts.mapInArrow(_compute_batch_statistics, schema)


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        byte_stats = np.array(
            [_byte_counts(text) for text in chunk["text"].to_pylist()], dtype=np.int64
        )
        passthrough = chunk.drop_columns("text")
        counts = [words.counts, *byte_stats.T, _count_repeated_words(words)]
        yield pa.record_batch(
            [*passthrough.columns, *counts], [*passthrough.schema.names, *STATISTICS]
        )


def _byte_counts(text: bytes) -> tuple[int, int, int]:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    word_chars = len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
    return (
        word_chars,
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    doc_indices = words.owners()
    ngram_hashes = window_hashes(words.hashes(), _REPEAT_WIDTH)
    starts = np.flatnonzero(
        doc_indices[: len(ngram_hashes)] == doc_indices[_REPEAT_WIDTH - 1 :]
    )
    ngram_hashes = ngram_hashes[starts] + doc_indices[starts].view(np.uint64)
    sorted_hashes = np.sort(ngram_hashes)
    is_repeated = pc.is_in(
        ngram_hashes,
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    is_covered = np.zeros(len(doc_indices), dtype=bool)
    is_covered[
        starts[is_repeated.to_numpy(zero_copy_only=False), None]
        + np.arange(_REPEAT_WIDTH)
    ] = True
    return np.bincount(doc_indices[is_covered], minlength=len(words.counts))
