"""Exact substring deduplication: remove long spans that occur more than once in a corpus (after Lee et al., 2022).

Repeats are found with one suffix array per shard. To keep a repeat from being split across shards, texts are divided
into overlapping segments and partitioned by anchor (``kernels.anchors``). Identical segments are sorted only once.
A segment with a unique anchor has nothing to match, so its text is not shuffled. The rest are shuffled with their
anchor replaced by a short digest. Each shard is sorted on disk (``kernels.induced_sort``), and adjacent suffixes
with a long enough common prefix are repeats.
"""

import math
import os
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    inline,
    lit,
    sha2,
    shiftleft,
    struct,
    substr,
    substring,
    unhex,
)

from ratingflow.llm.corpus import to_keyed_texts, hint_shuffle_hash
from ratingflow.llm.kernels.anchors import TextSegmenter
from ratingflow.llm.kernels.batches import flatten_binary_column, iter_text_chunks
from ratingflow.llm.kernels.induced_sort import MAX_PREFIX, sort_suffixes_descending
from ratingflow.llm.kernels.spill import SpillConfig, DiskArrayWriter
from ratingflow.llm.staging import stage, workspace
from ratingflow.operators.skew import join_lookup

_TEXT_BYTES_PER_BATCH = 4 << 20
_ANCHOR_DIGEST_BYTES = 10
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


class _SearchConfig(NamedTuple):
    min_bytes: int
    anchor_bytes: int
    shard_bytes: int

    @property
    def saved_bytes(self) -> int:
        """Bytes saved in a segment, and in each of its windows, by replacing the anchor with its digest."""
        return self.anchor_bytes - _ANCHOR_DIGEST_BYTES


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` per row, with the removed byte ranges and the remaining bytes.

    A UTF-8 byte is removed if it is part of a ``min_bytes``-byte substring that also occurs elsewhere in the input,
    including in the same document and at overlapping positions. All occurrences are removed, which may split a
    multi-byte character. ``spans`` are maximal, sorted and half-open. ``shard_bytes`` sets the work per task and
    does not affect memory usage.

    Null text is treated as empty, and duplicate rows count as repeats of each other. Other columns are ignored,
    and empty input gives empty output.
    """
    if not 1 <= min_bytes <= MAX_PREFIX:
        raise ValueError(
            f"min_bytes must lie between 1 and {MAX_PREFIX}, not {min_bytes}"
        )
    texts = to_keyed_texts(docs)
    with workspace(docs.sparkSession) as keep:
        repeats = _find_repeats(
            texts, _SearchConfig(min_bytes, min_bytes - min_bytes // 3, shard_bytes)
        )
        # Pack each range into one bigint, which is much cheaper to collect than a struct.
        packed = (
            shiftleft(col("start").cast("bigint"), 32) + col("start") + col("length")
        )
        ranges = keep(repeats.groupBy("doc").agg(collect_set(packed).alias("ranges")))
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    texts_with_ranges = texts.join(hint_shuffle_hash(ranges), "doc", "left")
    return texts_with_ranges.select("doc.doc_id", "text", "ranges").mapInArrow(
        _remove_spans, schema
    )


def _find_repeats(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return ``(doc, start, length)`` ranges covering all repeated windows in the ``(doc, text)`` input."""
    doc_type = texts.schema["doc"].dataType.simpleString()
    schema = (
        f"doc {doc_type}, start int, length int, anchor bigint, lead int, digest bigint"
    )
    with workspace(texts.sparkSession) as keep:
        segments = stage(
            texts.mapInArrow(partial(_split_into_segments, search), schema)
        )
        has_variants = (F.min("digest") < F.max("digest")).alias("mixed")
        anchors = segments.groupBy("anchor").agg(count("*").alias("n"), has_variants)
        segments = keep(
            join_lookup(
                segments, stage(anchors.filter(col("n") > 1).drop("n")), "anchor"
            )
        )

    # Deduplicate segments: one variant represents all segments with identical bytes.
    mixed = segments.filter("mixed")
    span_cols = ["doc", "start", "length"]
    representative = F.min(struct(*span_cols, "lead")).alias("at")
    variants = stage(
        mixed.groupBy("anchor", "digest").agg(count("*").alias("n"), representative)
    )
    duplicates = variants.filter(col("n") > 1).select(
        "anchor", "digest", lit(0).alias("start"), "at.length"
    )
    repeats = stage(duplicates.union(_compare_variants(variants, texts, search)))
    matches = join_lookup(
        mixed,
        repeats.toDF("anchor", "digest", "skip", "span"),
        "digest",
        also_on=["anchor"],
    )
    identical_segments = segments.filter(~col("mixed")).select(*span_cols)
    return identical_segments.union(
        matches.select("doc", col("start") + col("skip"), "span")
    )


def _compare_variants(
    variants: DataFrame, texts: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Return the ``(anchor, digest, start, length)`` ranges in which a variant shares windows with other variants."""
    anchor_sizes = variants.groupBy("anchor").agg(
        F.sum(col("at.length") - search.saved_bytes).alias("load")
    )
    can_split = lit(search.anchor_bytes < search.min_bytes)
    hot_anchors = stage(
        anchor_sizes.filter((col("load") > search.shard_bytes) & can_split)
    )
    locations = collect_list(
        struct("anchor", "digest", "at.start", "at.length", "at.lead")
    )
    locations_by_doc = variants.groupBy("at.doc").agg(locations.alias("all"))
    segment_text = substring("text", col("start") + 1, col("length")).alias("text")
    segments = texts.join(hint_shuffle_hash(stage(locations_by_doc)), "doc").select(
        "text", inline("all")
    )
    segments = segments.select("anchor", "digest", "lead", segment_text).dropDuplicates(
        ["anchor", "digest"]
    )
    segments = stage(
        join_lookup(segments, hot_anchors, "anchor", "left", like=variants)
    )

    (total,) = variants.agg(F.sum(col("at.length") - search.saved_bytes)).first()
    num_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total or 0) / search.shard_bytes),
    )
    non_skewed = segments.filter(col("load").isNull()).select(
        "anchor", "digest", _replace_anchor_with_digest(search)
    )
    schema = "anchor bigint, digest bigint, start int, length int"
    repeats = non_skewed.repartition(num_shards, "anchor").mapInArrow(
        partial(_find_shard_repeats, search), schema
    )
    if hot_anchors.isEmpty():
        return repeats
    # A passage that occurs in many different contexts would skew its shard. Recurse with longer anchors to split it.
    skewed = segments.filter(col("load").isNotNull()).select(
        struct("anchor", "digest").alias("doc"), "text"
    )
    next_search = search._replace(
        anchor_bytes=search.min_bytes - (search.min_bytes - search.anchor_bytes) // 12
    )
    return repeats.union(
        _find_repeats(skewed, next_search).select("doc.*", "start", "length")
    )


def _replace_anchor_with_digest(search: _SearchConfig) -> Column:
    """Replace the anchor bytes in a variant's text with a digest. This is safe because any match shares the anchor."""
    anchor = substring("text", col("lead") + 1, search.anchor_bytes)
    digest = substring(unhex(sha2(anchor, 256)), 1, _ANCHOR_DIGEST_BYTES)
    suffix = substr("text", col("lead") + search.anchor_bytes + 1)
    return concat(substring("text", 1, col("lead")), digest, suffix).alias("text")


def _split_into_segments(
    search: _SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segmenter = TextSegmenter(search.min_bytes, search.anchor_bytes)
    for chunk in iter_text_chunks(batches, _TEXT_BYTES_PER_BATCH):
        segments = segmenter.cut(chunk["text"])
        yield pa.record_batch(
            {
                "doc": chunk["doc"].take(segments.rows),
                "start": segments.starts.astype(np.int32),
                "length": segments.lengths.astype(np.int32),
                "anchor": segments.anchors,
                "lead": segments.leads.astype(np.int32),
                "digest": segments.digests,
            }
        )


def _find_shard_repeats(
    search: _SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate a shard's variants on disk and yield their runs of repeated windows."""
    spill = SpillConfig(os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
    writers = [
        DiskArrayWriter(spill, dtype)
        for dtype in (np.uint8, np.bool_, np.int64, np.int64, np.int64)
    ]
    written = 0
    window = search.min_bytes - search.saved_bytes
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_binary_column(chunk["text"])
        window_fits = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= window
        )
        columns = (
            data,
            window_fits,
            written + offsets[:-1],
            chunk["anchor"].to_numpy(),
            chunk["digest"].to_numpy(),
        )
        for writer, values in zip(writers, columns):
            writer.append(values)
        written += len(data)
    text, window_fits, starts, anchors, digests = (
        writer.finish() for writer in writers
    )

    is_repeated = _mark_repeated_windows(text, window_fits, window, spill)
    for block in spill.blocks(len(text)):
        positions = np.flatnonzero(is_repeated[block]) + block.start
        variant_indices = np.searchsorted(starts, positions, "right") - 1
        run_starts = np.flatnonzero(
            np.diff(positions + variant_indices, prepend=-2) > 1
        )
        yield pa.record_batch(
            {
                "anchor": anchors[variant_indices[run_starts]],
                "digest": digests[variant_indices[run_starts]],
                "start": (
                    positions[run_starts] - starts[variant_indices[run_starts]]
                ).astype(np.int32),
                "length": (
                    np.diff(run_starts, append=len(positions)) + search.min_bytes - 1
                ).astype(np.int32),
            }
        )


def _mark_repeated_windows(
    text: np.ndarray, window_fits: np.ndarray, window: int, spill: SpillConfig
) -> np.ndarray:
    """Return a mask of the positions where a repeated window starts.

    Equal windows form a run in the suffix array. Windows that extend past the end of their variant are ignored.
    """
    is_repeated = spill.zeros(len(text), np.bool_)
    run_id, last_run_id, last_position = 0, -1, 0
    for positions, lcp_lengths in sort_suffixes_descending(text, window, spill):
        run_ids = run_id + np.cumsum(lcp_lengths < window)
        run_id = run_ids[-1]
        in_bounds = window_fits.take(positions)
        positions = np.append(last_position, positions[in_bounds])
        run_ids = np.append(last_run_id, run_ids[in_bounds])
        same_run = run_ids[1:] == run_ids[:-1]
        is_repeated[positions[1:][same_run]] = is_repeated[positions[:-1][same_run]] = (
            True
        )
        last_run_id = run_ids[-1]
        last_position = positions[-1]
    return is_repeated


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _TEXT_BYTES_PER_BATCH):
        texts = chunk["text"].to_pylist()
        all_spans = []
        cleaned_texts = []
        for text, ranges in zip(texts, chunk["ranges"]):
            spans = _merge_ranges(ranges.values.to_numpy()) if ranges.is_valid else []
            bounds = [0, *(bound for span in spans for bound in span), len(text)]
            all_spans.append(spans)
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": list(map(len, texts)),
                "spans": pa.array(all_spans, pa.list_(_SPAN_TYPE)),
                "kept": cleaned_texts,
            }
        )


def _merge_ranges(packed: np.ndarray) -> list[tuple[int, int]]:
    starts, ends = np.divmod(np.sort(packed), 1 << 32)
    ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1]).tolist()
    return list(
        zip(
            starts[[0, *(gap + 1 for gap in gaps)]].tolist(), ends[[*gaps, -1]].tolist()
        )
    )
