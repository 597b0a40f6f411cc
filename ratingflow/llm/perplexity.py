"""Score documents with a language model and filter out high-perplexity outliers within each language.

The model may not fit on one machine, so document n-grams are joined to its shards. Each block of documents sends
every shard one packed request of n-grams and document indices, and receives one packed list of partial sums.
The most frequent n-grams would skew the join, so they are looked up in a size-bounded broadcast instead.
Most other n-grams are absent from the model and have zero weight. A bitmap per shard filters them before the join.
A document only needs the shards of one fold, so it is not tokenized again in the other fold's passes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    lit,
    octet_length,
    percentile,
    pmod,
    sequence,
    when,
)

from ratingflow.llm.corpus import (
    KEY_TYPE,
    doc_id,
    null_safe_key,
    to_keyed_texts,
    hint_shuffle_hash,
    filter_by_doc_keys,
)
from ratingflow.llm.kernels.batches import (
    delta_encode,
    pack_small_ints,
    find_run_bounds,
    iter_text_blocks,
    iter_text_chunks,
    delta_decode,
    unpack_small_ints,
    stable_argsort_wide,
)
from ratingflow.llm.kernels.gram_counts import UNITS_PER_NAT, sum_by_key
from ratingflow.llm.kernels.ngrams import (
    EMPTY_CONTEXTS,
    FOLDS,
    START_TOKENS,
    iter_shard_slices,
    extract_ngrams,
    find_indices_in_shards,
    lookup_sorted,
    get_shard_ids,
    get_fold_shards,
    suffix_keys,
)
from ratingflow.llm.kneser_ney import (
    TEXT_BYTES_PER_BATCH,
    LanguageModel,
    assign_folds,
    plan_shard_passes,
)
from ratingflow.llm.staging import shared, stage, workspace
from ratingflow.operators.skew import join_lookup
from ratingflow.sources.scratch import scratch_scope

_MAX_BROADCAST_IDS = 1_000_000
_DOCS_AT_ONCE = 1 << 13

# Each shard is replicated across enough salt buckets (``lanes``) that no task serves more than this much text.
_TEXT_BYTES_PER_TASK = 64 << 20

# More passes (waves) would reduce disk usage further, but each one rescans the fold's documents.
_MAX_WAVES_PER_FOLD = 4

# Memory budget for the bitmaps of one pass. Smaller bitmaps give more false positives, but never false negatives.
_BITMAP_BYTES_PER_SHARD = 1 << 20
_BITMAP_BYTES_PER_WAVE = 128 << 20

_ROSTER = f"roster array<struct<doc: {KEY_TYPE}, lang: string, n_tokens: bigint, weight: bigint>>"


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose minimum ``quality`` in ``labels`` is 1, ignoring nulls."""
    ids = stage(
        labels.groupBy(doc_id())
        .agg(F.min("quality").alias("worst"))
        .filter("worst = 1")
        .select("doc_id")
    )
    ids = broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids
    return docs.select(doc_id(), "text").join(ids, "doc_id", "left_semi")


def classify_by_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    quantile: float = 0.75,
    iqr_factor: float = 1.5,
) -> DataFrame:
    """Return ``(doc_id, lang, n_tokens, perplexity, max_perplexity, kept, doc)`` per row; ``doc`` is the document key.

    Each text, plus an end token, is scored by the model trained on the other fold. The threshold for a language is
    the ``quantile`` of its documents' log-perplexities, plus ``iqr_factor`` times the distance from the lower quartile
    to that quantile. A factor of 0 rejects a fixed fraction. The defaults give Tukey's inner fence.

    Texts that are null or have no words get a null perplexity and are rejected. A null language forms its own group.
    Duplicate rows are each counted and returned, other columns are ignored, and empty input gives empty output.
    """
    cost = when(
        col("n_tokens") > 1,
        model.uniform_cost - col("weight") / col("n_tokens") / UNITS_PER_NAT,
    )
    spark = docs.sparkSession
    with workspace(spark) as keep, shared(
        spark, (model.hot_grams, model.hot_weights)
    ) as local:
        scored = keep(
            _sum_weights(docs, model, local).withColumns(
                {"cost": cost, "lang_key": null_safe_key("lang")}
            )
        )
    # Rounding bounds the number of distinct values that the exact quantiles have to count.
    low, high = (
        percentile(F.round("cost", 3), q) for q in (min(0.25, quantile), quantile)
    )
    thresholds = stage(
        scored.groupBy("lang_key").agg(
            (high + iqr_factor * (high - low)).alias("limit")
        )
    )
    return join_lookup(scored, thresholds, "lang_key").select(
        "doc.doc_id",
        "lang",
        "n_tokens",
        exp("cost").alias("perplexity"),
        exp("limit").alias("max_perplexity"),
        (F.round("cost", 3) <= col("limit")).eqNullSafe(True).alias("kept"),
        "doc",
    )


def filter_by_perplexity(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the documents that ``classify_by_perplexity`` keeps, with all their columns."""
    return filter_by_doc_keys(docs, classify_by_perplexity(docs, model).filter("kept"))


def _sum_weights(docs: DataFrame, model: LanguageModel, local: Broadcast) -> DataFrame:
    """Return ``(doc, lang, n_tokens, weight)`` per row, where ``weight`` is the sum of its n-gram weights."""
    num_tasks = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / _TEXT_BYTES_PER_TASK
    lanes = math.ceil(
        max(docs.sparkSession.sparkContext.defaultParallelism, num_tasks)
        / model.shard_count
    )
    # Sort so that a retried task produces identical blocks.
    texts = to_keyed_texts(
        docs, col("lang").cast("string").alias("lang")
    ).sortWithinPartitions("doc", "lang")
    run_passes = partial(_sum_weights_in_passes, model, local, lanes)
    if model.shard_count <= docs.sparkSession.sparkContext.defaultParallelism:
        return run_passes(texts, range(model.shard_count))
    doc_fold = pmod("doc.text_hash", lit(FOLDS))
    sums = (
        run_passes(
            texts.filter(doc_fold != fold), get_fold_shards(fold, model.shard_count)
        )
        for fold in range(FOLDS)
    )
    return reduce(DataFrame.union, sums)


def _sum_weights_in_passes(
    model: LanguageModel, local: Broadcast, lanes: int, texts: DataFrame, shards: range
) -> DataFrame:
    """Sum weights as in ``_sum_weights``, for texts whose n-grams all belong to ``shards``."""
    spark, sums = texts.sparkSession, []
    with workspace(spark) as keep:
        for wave in plan_shard_passes(spark, shards, _MAX_WAVES_PER_FOLD):
            with shared(spark, _build_shard_bitmaps(model, wave)) as bitmaps:
                sums.append(
                    stage(_join_wave(texts, model, local, bitmaps, lanes, wave))
                )
        return keep(_merge_pass_sums(sums))


def _merge_pass_sums(sums: list[DataFrame]) -> DataFrame:
    if len(sums) == 1:
        return sums[0]
    # Duplicate rows have the same key and the same sum in each pass, so deduplicate before aggregating.
    tagged_sums = (
        df.select("doc", "weight", lit(pass_id).alias("wave"))
        for pass_id, df in enumerate(sums)
    )
    totals = (
        reduce(DataFrame.union, tagged_sums)
        .distinct()
        .groupBy("doc")
        .agg(F.sum("weight").alias("weight"))
    )
    return sums[0].drop("weight").join(hint_shuffle_hash(totals), "doc")


def _select_pass_shards(model: LanguageModel, wave: range) -> DataFrame:
    return model.shards.filter(col("shard").between(wave[0], wave[-1]))


def _get_bit_index(keys: np.ndarray, bitmap_bytes: int) -> np.ndarray:
    """Return each key's bit index in a bitmap of ``bitmap_bytes`` bytes."""
    return (keys & 0xFFFFFFFF) * (8 * bitmap_bytes) >> 32


def _build_shard_bitmaps(model: LanguageModel, wave: range) -> np.ndarray:
    """Build one packed bitmap per shard in ``wave``, with a bit set for each of the shard's n-grams."""
    bitmap_bytes = max(
        1, min(_BITMAP_BYTES_PER_SHARD, _BITMAP_BYTES_PER_WAVE // len(wave))
    )

    def build_bitmap(shard: pa.Table) -> pa.Table:
        bits = np.zeros(8 * bitmap_bytes, dtype=bool)
        for grams in shard["grams"].to_pylist():
            bits[_get_bit_index(delta_decode(grams), bitmap_bytes)] = True
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "bits": [np.packbits(bits, bitorder="little").tobytes()],
            }
        )

    df = (
        _select_pass_shards(model, wave)
        .drop("weights")
        .groupBy("shard")
        .applyInArrow(build_bitmap, "shard bigint, bits binary")
    )
    bitmaps = np.zeros((len(wave), bitmap_bytes), np.uint8)
    with scratch_scope():
        for shard, bits in stage(df).toLocalIterator():
            bitmaps[shard - wave.start] = np.frombuffer(bits, np.uint8)
    return bitmaps


def _join_wave(
    texts: DataFrame,
    model: LanguageModel,
    local: Broadcast,
    bitmaps: Broadcast,
    lanes: int,
    wave: range,
) -> DataFrame:
    """Sum weights as in ``_sum_weights``, restricted to n-grams that belong to the shards in ``wave``."""
    shards = _select_pass_shards(model, wave)
    replicas = shards.withColumn(
        "lane", explode(sequence(lit(0).cast("bigint"), lit(lanes - 1)))
    )
    requests = texts.mapInArrow(
        partial(
            _build_lookup_requests,
            local,
            bitmaps,
            model.order,
            model.shard_count,
            wave,
            lanes,
        ),
        f"shard bigint, lane bigint, block bigint, {_ROSTER}, grams binary, counts binary, owners binary",
    )
    cogrouped = requests.groupBy("shard", "lane").cogroup(
        replicas.groupBy("shard", "lane")
    )
    responses = cogrouped.applyInArrow(
        _lookup_shard_weights, f"block bigint, {_ROSTER}, owners binary, sums binary"
    )
    return responses.groupBy("block").applyInArrow(
        _aggregate_responses, f"doc {KEY_TYPE}, lang string, n_tokens long, weight long"
    )


def _build_lookup_requests(
    local: Broadcast,
    bitmaps: Broadcast,
    order: int,
    shards: int,
    wave: range,
    lanes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one request per block and shard: the n-grams not in the broadcast, with counts and document indices.

    A block's first request also carries its document metadata in ``roster``, including token counts and partial sums.
    """
    partition_id = TaskContext.get().partitionId()
    blocks = iter_text_blocks(batches, TEXT_BYTES_PER_BATCH, max_rows=_DOCS_AT_ONCE)
    for block_id, block in enumerate(blocks, partition_id << 32):
        n_tokens, sums, grams, doc_indices = _score_locally(
            block, order, shards, wave, bitmaps.value, local.value
        )
        metadata = (
            block.drop_columns("text")
            .append_column("n_tokens", n_tokens)
            .append_column("weight", sums)
        )
        for shard, shard_slice in (
            iter_shard_slices(grams, shards) if len(grams) else [(wave[0], slice(0, 0))]
        ):
            bounds = find_run_bounds(grams[shard_slice])
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "lane": [partition_id % lanes],
                    "block": [block_id],
                    "roster": pa.ListArray.from_arrays(
                        [0, 0 if shard_slice.start else len(metadata)],
                        metadata.to_struct_array(),
                    ),
                    "grams": [delta_encode(grams[shard_slice][bounds[:-1]])],
                    "counts": [pack_small_ints(np.diff(bounds))],
                    "owners": [pack_small_ints(doc_indices[shard_slice])],
                }
            )


def _score_locally(
    block: pa.RecordBatch,
    order: int,
    shards: int,
    wave: range,
    bitmaps: np.ndarray,
    hot: tuple[np.ndarray, ...],
) -> tuple[np.ndarray, ...]:
    """Score a block against the broadcast hot n-grams for one pass.

    Return each document's token count and partial sum, followed by the remaining n-grams that pass the bitmap
    filter (sorted) and their document indices.
    """
    candidates, lengths = [], []
    for chunk in iter_text_chunks([block]):
        grams, counts = extract_ngrams(chunk["text"], 1 - assign_folds(chunk), order)
        doc_indices = np.repeat(
            len(lengths) + np.arange(len(chunk), dtype=np.int32), counts
        )
        lengths.extend(counts)
        for keys in suffix_keys(grams):
            pass_indices = find_indices_in_shards(keys, wave, shards)
            pass_keys = keys[pass_indices]
            width = bitmaps.shape[1]
            bits = (get_shard_ids(pass_keys, shards) - wave.start) * (
                8 * width
            ) + _get_bit_index(pass_keys, width)
            bitmap_hits = np.flatnonzero(bitmaps.take(bits >> 3) >> (bits & 7) & 1 == 1)
            candidates.append(
                (pass_keys[bitmap_hits], doc_indices[pass_indices[bitmap_hits]])
            )
    keys, doc_indices = map(np.concatenate, zip(*candidates))
    sort_order = stable_argsort_wide(keys)
    keys, doc_indices, n_tokens = (
        keys[sort_order],
        doc_indices[sort_order],
        np.array(lengths) - 1,
    )
    # The empty-context weight applies to every token. Add it only in the pass that holds the fold's start token.
    empty_context_weights = lookup_sorted(EMPTY_CONTEXTS, *hot)[0] * np.isin(
        get_shard_ids(START_TOKENS, shards), wave
    )
    sums = n_tokens * empty_context_weights[1 - assign_folds(block)]
    bounds = find_run_bounds(keys)
    weights, is_hot = (
        np.repeat(values, np.diff(bounds))
        for values in lookup_sorted(keys[bounds[:-1]], *hot)
    )
    np.add.at(sums, doc_indices, weights)
    return n_tokens, sums, keys[~is_hot], doc_indices[~is_hot]


def _lookup_shard_weights(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up each request in one shard and return the nonzero weight sums with their document indices."""
    grams = weights = np.zeros(0, np.int64)
    if len(shard) and len(requests):
        decoded = (
            (delta_decode(row["grams"]), unpack_small_ints(row["weights"]))
            for row in shard.to_pylist()
        )
        grams, weights = sum_by_key(*map(np.concatenate, zip(*decoded)))
    packed_indices, packed_sums = [], []
    for keys, counts, doc_indices in zip(
        requests["grams"], requests["counts"], requests["owners"]
    ):
        key_weights, _ = lookup_sorted(delta_decode(keys.as_py()), grams, weights)
        sums = np.zeros(_DOCS_AT_ONCE, np.int64)
        np.add.at(
            sums,
            unpack_small_ints(doc_indices.as_py()),
            np.repeat(key_weights, unpack_small_ints(counts.as_py())),
        )
        packed_indices.append(delta_encode(np.flatnonzero(sums)))
        packed_sums.append(pack_small_ints(sums[sums != 0]))
    packed = {
        "owners": pa.array(packed_indices, pa.binary()),
        "sums": pa.array(packed_sums, pa.binary()),
    }
    return pa.table(
        {"block": requests["block"], "roster": requests["roster"], **packed}
    )


def _aggregate_responses(answers: pa.Table) -> pa.Table:
    metadata = pa.Table.from_struct_array(pc.list_flatten(answers["roster"]))
    weights = metadata["weight"].to_numpy().copy()
    for doc_indices, sums in zip(answers["owners"], answers["sums"]):
        weights[delta_decode(doc_indices.as_py())] += unpack_small_ints(sums.as_py())
    return metadata.drop_columns("weight").append_column("weight", [weights])
