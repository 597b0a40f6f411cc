"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Most lines are unique, so shuffling them all would be wasteful. A first pass builds Bloom filters of the
lines seen once and seen twice. Only lines in the seen-twice filter are shuffled, and they are then counted by
their text, so a false positive costs a little time but never changes the result.

Both filters grow with the corpus and are built in slices on the executors. Only the seen-twice filter is collected.
It holds few lines and is sparse, so it can be folded to a size that is safe to broadcast.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, compress, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    char_length,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
)

from ratingflow.llm.corpus import (
    KEY_TYPE,
    to_keyed_rows,
    to_keyed_texts,
    hint_shuffle_hash,
)
from ratingflow.llm.kernels import bloom
from ratingflow.llm.kernels.batches import (
    find_run_bounds,
    iter_text_blocks,
    iter_text_chunks,
)
from ratingflow.llm.staging import shared, stage, workspace
from ratingflow.operators.skew import join_lookup

MAX_FILTER_BYTES = 64 << 20

# 16 bits per line give a false positive rate of about 1%.
_LINES_PER_WORD = 4

_MAX_SLICE_WORDS = 1 << 21
_TEXT_BYTES_PER_BATCH = 4 << 20


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return every row of ``docs`` with common lines removed from ``text``, adding ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared by a normalised key: ASCII whitespace is trimmed and A to Z are
    lowercased. A key is common if it has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents. With ``keep_first``, its first occurrence in the document with the lowest id is kept (nulls last).
    ``max_filter_bytes`` caps the broadcast filter. Below two bytes per duplicate key, false positives rise sharply.

    Null or empty text counts as one empty line and is returned unchanged. Duplicate rows each count as a document and
    are treated identically. Other columns pass through, unless their name collides with one of the two count columns.
    """
    if min_documents < 2 or min_chars < 1:
        raise ValueError(
            "A common line must have a character and stand in at least two documents."
        )
    texts = to_keyed_texts(docs)
    (line_count,) = docs.agg(F.sum(array_size(split("text", "\n")))).first()
    duplicate_filter = build_duplicate_filter(texts, line_count or 0, max_filter_bytes)
    with workspace(docs.sparkSession) as stage_result, shared(
        docs.sparkSession, duplicate_filter
    ) as filter_bc:
        schema = f"doc {KEY_TYPE}, hash bigint, key binary, lines array<int>"
        candidates = texts.mapInArrow(partial(_find_candidate_lines, filter_bc), schema)
        candidates = stage(
            candidates.filter(char_length(col("key").cast("string")) >= min_chars)
        )
        lines_to_drop = stage_result(
            _verify_candidate_lines(candidates, min_documents, keep_first)
        )
    return _remove_lines(docs, lines_to_drop)


def _line_keys(text: bytes) -> Iterator[bytes]:
    return map(bytes.strip, text.lower().split(b"\n"))


def _hash_keys(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


def build_duplicate_filter(
    texts: DataFrame, line_count: int, max_bytes: int
) -> np.ndarray:
    """Build a Bloom filter of at most ``max_bytes`` containing every line key found in two or more keyed texts."""
    required_words = max(1, line_count // _LINES_PER_WORD)
    filter_words = max(1, min(required_words, max_bytes // 8))
    fold_factor = math.ceil(required_words / filter_words)
    partition_count = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_width = min(
        math.ceil(filter_words * fold_factor / partition_count), _MAX_SLICE_WORDS
    )
    slice_marks = texts.mapInArrow(
        partial(_partition_filter_bits, filter_words, fold_factor, slice_width),
        "slice bigint, marks array<bigint>",
    )
    sorted_marks = slice_marks.repartition("slice").sortWithinPartitions("slice")
    seen_twice = np.zeros(filter_words, np.uint64)
    for start, bits in sorted_marks.mapInArrow(
        partial(_build_filter_slices, fold_factor, slice_width),
        "start bigint, bits binary",
    ).collect():
        filter_slice = np.frombuffer(bits, np.uint64)[: filter_words - start]
        seen_twice[start : start + len(filter_slice)] |= filter_slice
    return seen_twice


def _partition_filter_bits(
    words: int, factor: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the filter bits that each text block sets, grouped by slice. A block emits each key at most twice."""
    for block in iter_text_blocks(batches, _TEXT_BYTES_PER_BATCH):
        hashes = _hash_keys(
            chain.from_iterable(
                set(_line_keys(text)) for text in block["text"].to_pylist()
            )
        )
        marks, counts = np.unique(
            bloom.marks(hashes, words, factor), return_counts=True
        )
        marks = np.repeat(marks, np.minimum(counts, 2))
        slice_ids = bloom.hash_to_word_index(marks) // width
        bounds = find_run_bounds(slice_ids)
        marks_by_slice = pa.ListArray.from_arrays(
            bounds.astype(np.int32), marks.view(np.int64)
        )
        yield pa.record_batch(
            {"slice": slice_ids[bounds[:-1]], "marks": marks_by_slice}
        )


def _build_filter_slices(
    factor: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build both filters one slice at a time, and yield each folded slice of the seen-twice filter."""

    def iter_slice_runs() -> Iterator[tuple[int, np.ndarray]]:
        for batch in filter(len, batches):
            slice_ids = batch["slice"].to_numpy()
            for start, stop in pairwise(find_run_bounds(slice_ids)):
                yield int(slice_ids[start]), batch["marks"][
                    start:stop
                ].flatten().to_numpy().view(np.uint64)

    for slice_id, runs in groupby(iter_slice_runs(), itemgetter(0)):
        seen_once, seen_twice = np.zeros((2, width), np.uint64)
        for _, marks in runs:
            bloom.add(seen_once, seen_twice, marks)
        folded = bloom.fold(seen_twice, slice_id * width, factor)
        yield pa.record_batch(
            {"start": [slice_id * width // factor], "bits": [folded.tobytes()]}
        )


def _find_candidate_lines(
    twice: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and key that matches the Bloom filter, with the key's line numbers."""
    for chunk in iter_text_chunks(batches):
        line_numbers = defaultdict(list)
        for row_index, text in enumerate(chunk["text"].to_pylist()):
            for line_number, key in enumerate(_line_keys(text)):
                line_numbers[row_index, key].append(line_number)
        hashes = _hash_keys(key for _, key in line_numbers)
        is_candidate = bloom.contains(twice.value, hashes)
        if is_candidate.any():
            row_indices, keys = zip(*compress(line_numbers, is_candidate))
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(list(row_indices)),
                    "hash": hashes[is_candidate].view(np.int64),
                    "key": pa.array(keys, pa.binary()),
                    "lines": pa.array(
                        compress(line_numbers.values(), is_candidate),
                        pa.list_(pa.int32()),
                    ),
                }
            )


def _verify_candidate_lines(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Count candidates exactly and return ``(doc, dropped)``: the line numbers to drop from each affected document."""
    first_doc = (
        F.min(struct(col("doc.doc_id").isNull(), "doc"))["doc"]
        if keep_first
        else lit(None).cast(KEY_TYPE)
    )
    doc_counts = candidates.groupBy("hash", "key").agg(
        count("*").alias("documents"), first_doc.alias("first")
    )
    common_keys = stage(
        doc_counts.filter(col("documents") >= min_documents).drop("documents")
    )
    lines_to_drop = when(
        col("doc") == col("first"), F.slice("lines", 2, array_size("lines"))
    ).otherwise(col("lines"))
    confirmed = join_lookup(candidates, common_keys, "hash", also_on=["key"])
    return confirmed.groupBy("doc").agg(
        flatten(collect_set(lines_to_drop)).alias("dropped")
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    joined = to_keyed_rows(docs).join(hint_shuffle_hash(lines_to_drop), "doc", "left")
    joined = joined.withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
    lines_to_keep = array_except(sequence(lit(0), array_size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(lines_to_keep, lambda line_number: get("lines", line_number)), "\n"
    )
    updated_columns = {
        "text": when(col("dropped").isNull(), col("row.text")).otherwise(cleaned_text),
        "n_lines": array_size("lines").cast("bigint"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("bigint"),
    }
    columns = {
        name: col("row")[name]
        for name in docs.columns
        if name in updated_columns or name.lower() not in updated_columns
    }
    return joined.select(
        *(column.alias(name) for name, column in (columns | updated_columns).items())
    )
