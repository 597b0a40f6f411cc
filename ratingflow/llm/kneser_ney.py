"""Train an interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998) with joins and aggregations.

The model is stored in additive form. ``P(w | h) = discounted(h w) + backoff(h) * P(w | shorter h)`` can be written as
a product with one factor for each context and each n-gram seen in training. A text's log-probability is
then a sum of *weights* over its n-grams of every order, and each weight can be looked up independently in its shard.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, posexplode

from ratingflow.llm.corpus import to_keyed_texts
from ratingflow.llm.kernels.batches import (
    delta_encode,
    pack_small_ints,
    find_run_bounds,
    stable_argsort,
    iter_text_blocks,
    iter_text_chunks,
    delta_decode,
    unpack_small_ints,
)
from ratingflow.llm.kernels.gram_counts import (
    PartitionPlan,
    to_log_units,
    build_levels,
    pack_counts,
    compute_partial_sums,
    unpack_counts,
    compute_weights,
)
from ratingflow.llm.kernels.ngrams import (
    EMPTY_CONTEXTS,
    FOLDS,
    ID_BITS,
    START,
    START_TOKENS,
    iter_shard_slices,
    extract_ngrams,
    lookup_sorted,
    suffix_keys,
)
from ratingflow.llm.staging import LARGE_ROW_OPTIONS, shared, stage
from ratingflow.sources.scratch import (
    new_scratch_folder,
    new_scratch_path,
    scratch_scope,
)

TEXT_BYTES_PER_BATCH = 8 << 20

# Partitions are counted in passes that each rescan the text. Each pass is split further to compute the weights.
_COUNT_PASSES = 3
_WEIGHT_PASSES = 3

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Discounts are quantized to this step so that their sums do not depend on summation order.
_DISCOUNT_STEP = 2.0**-20

# With few rows per Parquet page, a scan filtered by shard can skip most of the model.
_SHARD_OPTIONS = {**LARGE_ROW_OPTIONS, "parquet.page.row.count.limit": "4"}

_COUNTS_SCHEMA = "part bigint, tokens binary, numbers binary, counts binary"


class LanguageModel(NamedTuple):
    """A trained model: the vocabulary size of the training text and the n-gram weights of both folds.

    The most frequent (hot) n-grams are held in memory, sorted. All n-grams are stored in ``shards``, a table of packed
    ``(shard, grams, weights)`` rows. An n-gram's weight is the sum of its entries across the rows of its shard.
    """

    order: int
    vocabulary_size: int
    hot_grams: np.ndarray
    hot_weights: np.ndarray
    shards: DataFrame
    shard_count: int

    @property
    def uniform_cost(self) -> float:
        """The negative log-probability of a token, in nats, before any weights are applied."""
        return math.log(self.vocabulary_size + 1)


def assign_folds(chunk: pa.RecordBatch) -> np.ndarray:
    """Assign each keyed text to a fold by its hash, so that duplicate texts share a fold."""
    return chunk["doc"].field("text_hash").to_numpy() % FOLDS


def plan_shard_passes(
    spark: SparkSession, shards: range, max_passes: int
) -> list[range]:
    """Split shards into ranges to join sequentially, so that only one range's shuffle files are on disk at a time."""
    pass_count = min(
        max_passes, math.ceil(len(shards) / spark.sparkContext.defaultParallelism)
    )
    return [
        range(int(shard_ids[0]), int(shard_ids[-1]) + 1)
        for shard_ids in np.array_split(shards, pass_count)
    ]


def train_language_model(
    trusted_docs: DataFrame,
    order: int = 3,
    *,
    max_hot_grams: int = 1 << 20,
    grams_per_shard: int = 1 << 20,
) -> LanguageModel:
    """Train a model on the full text of ``trusted_docs``, without pruning rare words or n-grams.

    An out-of-vocabulary word gets the *floor* probability: the backoff mass of its contexts, split evenly between all
    known tokens and itself. Each of two folds gets its own model, so that every text can be scored out of fold.
    Null text is treated as empty. With no training text, all tokens are equally likely.
    """
    if order < 1:
        raise ValueError("An n-gram needs at least one token.")
    spark = trusted_docs.sparkSession
    texts = to_keyed_texts(trusted_docs)
    with scratch_scope():
        # Counts are already aggregated per block, so a map-side combine before the shuffle would gain little.
        block_counts = texts.mapInArrow(
            _count_tokens, "gram bigint, count bigint"
        ).repartition("gram")
        token_counts = stage(
            block_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        )
        token_id = col("gram").bitwiseAND(ID_BITS)
        vocab_size, total_tokens = (
            token_counts.filter(token_id != START)
            .agg(count_distinct(token_id), F.sum("count"))
            .first()
        )
        # This threshold bounds the hot set: fewer than k n-grams can each exceed 1/k of all occurrences.
        hot_from = order * (total_tokens or 0) / max_hot_grams
        hot_tokens = (
            token_counts.filter(col("count") > hot_from).toArrow()["gram"].to_numpy()
        )
        parts = _plan_partitions(
            token_counts, total_tokens or 0, grams_per_shard / order
        )

    model_path = new_scratch_path(spark, "corpus")
    with scratch_scope():
        pass_folders = {
            count_pass: new_scratch_folder(spark, "corpus")
            for count_pass in plan_shard_passes(
                spark, range(parts.number), _COUNT_PASSES
            )
        }
        count_fn = partial(_count_ngrams, texts, order, parts, hot_from)
        counts_by_pass = {
            count_pass: stage(count_fn(count_pass), folder.uri)
            for count_pass, folder in pass_folders.items()
        }
        counts = reduce(DataFrame.union, counts_by_pass.values())
        hot_higher_order = (
            counts.select(explode("hot").alias("gram")).toArrow()["gram"].to_numpy()
        )
        counts_of_counts = _sum_list_column(counts, "having", (order, 5))
        discounts = np.array(
            [_estimate_discounts(histogram) for histogram in counts_of_counts]
        )

        range_count = max(1, math.ceil(counts_of_counts[0].sum() / grams_per_shard))
        sums = stage(
            _compute_shared_sums(
                counts.drop("having", "hot"), parts, discounts, range_count
            )
        )
        counts_of_counts[0], discounts[0], empty_context_sums = _compute_unigram_stats(
            sums
        )

        shard_count = max(1, math.ceil(counts_of_counts.sum() / grams_per_shard))
        weight_fn = partial(
            _compute_partition_weights,
            parts,
            empty_context_sums,
            discounts,
            1 / (vocab_size + 1),
            shard_count,
        )
        weight_dfs = []
        for count_pass, pass_counts in counts_by_pass.items():
            inputs = pass_counts.drop("having", "hot"), sums.drop("tally")
            for weight_pass in plan_shard_passes(spark, count_pass, _WEIGHT_PASSES):
                left, right = (
                    df.filter(
                        col("part").between(weight_pass[0], weight_pass[-1])
                    ).groupBy("part")
                    for df in inputs
                )
                schema = "shard bigint, grams binary, weights binary"
                weights = left.cogroup(right).applyInArrow(
                    lambda part, part_sums: weight_fn(part, part_sums), schema
                )
                weight_dfs.append(
                    stage(weights, f"{model_path}/{weight_pass[0]}", _SHARD_OPTIONS)
                )
            # Delete the counts once their weights are written, so that the model is never on disk twice.
            pass_folders[count_pass].remove()

    shards = reduce(DataFrame.union, weight_dfs)
    start_keys = suffix_keys(np.tile(START_TOKENS, (order, 1)))
    hot_grams = np.unique(
        np.concatenate([EMPTY_CONTEXTS, *start_keys, hot_tokens, hot_higher_order])
    )
    backoffs = to_log_units(
        empty_context_sums["held_back"].to_numpy()
        / empty_context_sums["total"].to_numpy()
    )
    hot_weights = (
        _collect_weights(shards, hot_grams)
        + lookup_sorted(hot_grams, empty_context_sums["gram"].to_numpy(), backoffs)[0]
    )
    return LanguageModel(order, vocab_size, hot_grams, hot_weights, shards, shard_count)


def _extract_block_ngrams(block: pa.RecordBatch, order: int) -> np.ndarray:
    return np.hstack(
        [
            extract_ngrams(chunk["text"], assign_folds(chunk), order)[0]
            for chunk in iter_text_chunks([block])
        ]
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, TEXT_BYTES_PER_BATCH):
        yield pa.record_batch(
            list(np.unique(_extract_block_ngrams(block, 1), return_counts=True)),
            ["gram", "count"],
        )


def _plan_partitions(
    token_counts: DataFrame, total_tokens: int, tokens_per_partition: float
) -> PartitionPlan:
    """Plan the partitions. To limit skew, a pivot token that would fill over half of one is split across several."""
    skewed_tokens = (
        token_counts.filter(col("count") > tokens_per_partition / 2)
        .toArrow()
        .sort_by("gram")
    )
    split_counts = np.ceil(
        2 * skewed_tokens["count"].to_numpy() / tokens_per_partition
    ).astype(np.int64)
    return PartitionPlan(
        max(1, math.ceil(total_tokens / tokens_per_partition)),
        skewed_tokens["gram"].to_numpy(),
        split_counts,
    )


def _count_ngrams(
    texts: DataFrame, order: int, parts: PartitionPlan, hot_from: float, wave: range
) -> DataFrame:
    """Count the n-grams of the partitions in ``wave``, returning one ``_merge_partition`` row per partition."""
    grouped = texts.mapInArrow(
        partial(_partition_ngrams, order, parts, wave), _COUNTS_SCHEMA
    ).groupBy("part")
    schema = f"{_COUNTS_SCHEMA}, having array<bigint>, hot array<bigint>"
    return grouped.applyInArrow(lambda rows: _merge_partition(hot_from, rows), schema)


def _partition_ngrams(
    order: int, parts: PartitionPlan, wave: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the packed n-grams and counts for each text block and each partition in ``wave``."""
    for block in iter_text_blocks(batches, TEXT_BYTES_PER_BATCH):
        chunk_results = []
        for chunk in iter_text_chunks([block]):
            grams, _ = extract_ngrams(chunk["text"], assign_folds(chunk), order)
            partition_ids = parts.of(grams)
            selected = np.flatnonzero(
                (partition_ids >= wave.start)
                & (partition_ids < wave.stop)
                & (grams[-1] & ID_BITS != START)
            )
            chunk_results.append(
                (grams.take(selected, axis=1), partition_ids[selected])
            )
        grams, partition_ids = map(np.hstack, zip(*chunk_results))
        sort_indices = stable_argsort(partition_ids)
        for start, stop in pairwise(find_run_bounds(partition_ids[sort_indices])):
            packed = pack_counts(
                grams.take(sort_indices[start:stop], axis=1),
                np.ones(stop - start, np.int64),
            )
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_ids[sort_indices[start]], **packed}]
            )


def _merge_partition(hot_from: float, rows: pa.Table) -> pa.Table:
    """Merge a partition's counts into one row, with its hot n-grams and per-order counts of counts (1 to 4, and 5+)."""
    packed = pack_counts(*map(np.hstack, zip(*map(unpack_counts, rows.to_pylist()))))
    levels = build_levels(*unpack_counts(packed))
    counts_of_counts = np.concatenate(
        [np.bincount(np.minimum(level.counts, 5) - 1, minlength=5) for level in levels]
    )
    hot_grams = np.concatenate(
        [
            counts_of_counts[:0],
            *(level.keys[level.occurrences > hot_from] for level in levels[1:]),
        ]
    )
    return pa.Table.from_pylist(
        [
            {
                "part": rows["part"][0].as_py(),
                **packed,
                "having": counts_of_counts,
                "hot": hot_grams,
            }
        ]
    )


def _sum_list_column(
    rows: DataFrame, column: str, shape: tuple[int, int]
) -> np.ndarray:
    sums = np.zeros(shape)
    for position, total in (
        rows.select(posexplode(column)).groupBy("pos").agg(F.sum("col")).collect()
    ):
        sums.flat[position] = total
    return sums


def _estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1 to 4."""
    if counts_of_counts[:4].all():
        k = np.arange(1, 4)
        estimates = (
            k
            - (k + 1)
            * counts_of_counts[0]
            / (counts_of_counts[0] + 2 * counts_of_counts[1])
            * counts_of_counts[k]
            / counts_of_counts[k - 1]
        )
        if estimates.min() > 0:
            return np.ceil(estimates / _DISCOUNT_STEP) * _DISCOUNT_STEP
    return np.array(_DEFAULT_DISCOUNTS)


def _compute_shared_sums(
    packed_counts: DataFrame,
    parts: PartitionPlan,
    discounts: np.ndarray,
    range_count: int,
) -> DataFrame:
    """Aggregate the partial sums of keys shared across partitions, into one packed row per partition and key range.

    The output omits the keys, which each partition can recompute. No key is hot: each partition emits it at most once.
    """

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            grams, counts = unpack_counts(row)
            keys, totals, backoff_mass = compute_partial_sums(
                grams, build_levels(grams, counts), parts, discounts
            )
            for key_range, indices in iter_shard_slices(keys, range_count):
                key_fields = {
                    "part": row["part"],
                    "key_range": key_range,
                    "grams": delta_encode(keys[indices]),
                }
                yield pa.RecordBatch.from_pylist(
                    [key_fields | _pack_sums(totals[indices], backoff_mass[indices])]
                )

    key_schema = "part bigint, key_range bigint"
    sums_schema = "total binary, held_back binary"
    partial_sums = packed_counts.mapInArrow(
        emit_partial_sums, f"{key_schema}, grams binary, {sums_schema}"
    )
    return partial_sums.groupBy("key_range").applyInArrow(
        _aggregate_shared_sums,
        f"{key_schema}, {sums_schema}, owned binary, tally array<bigint>",
    )


def _pack_sums(totals: np.ndarray, backoff_mass: np.ndarray) -> dict[str, bytes]:
    return {
        "total": pack_small_ints(np.int64(totals)),
        "held_back": pack_small_ints(np.int64(backoff_mass / _DISCOUNT_STEP)),
    }


def _unpack_int_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([unpack_small_ints(value) for value in column.to_pylist()])


def _aggregate_shared_sums(rows: pa.Table) -> pa.Table:
    """Return each partition's aggregated sums for one key range. The lowest partition that has a sum owns it.

    The first row also holds the range's ``tally``: the unigram counts of counts and total count for each fold.
    """
    rows = rows.sort_by("part")
    keys = [delta_decode(value) for value in rows["grams"].to_pylist()]
    backoff_mass = _unpack_int_column(rows["held_back"]) * _DISCOUNT_STEP
    # A unigram has one sum as an n-gram and another as a context, so group them separately.
    group_ids = 2 * np.unique(np.concatenate(keys), return_inverse=True)[1] + (
        backoff_mass > 0
    )
    totals, backoff_mass = (
        np.bincount(group_ids, values)[group_ids]
        for values in (_unpack_int_column(rows["total"]), backoff_mass)
    )
    indices = np.arange(len(group_ids))
    first_indices = np.full(group_ids.max() + 1, len(group_ids))
    np.minimum.at(first_indices, group_ids, indices)
    owned = first_indices[group_ids] == indices
    folds = np.concatenate(keys) >> 63 & 1
    unigram_stats = []
    for fold in range(FOLDS):
        unigram_counts = totals[owned & (backoff_mass == 0) & (folds == fold)].astype(
            np.int64
        )
        unigram_stats += [
            *np.bincount(np.minimum(unigram_counts, 5) - 1, minlength=5).tolist(),
            int(unigram_counts.sum()),
        ]
    result = rows.select(["part", "key_range"]).to_pylist()
    for row, (start, stop) in zip(result, pairwise(np.cumsum([0, *map(len, keys)]))):
        row.update(_pack_sums(totals[start:stop], backoff_mass[start:stop]))
        row.update(
            owned=pack_small_ints(owned[start:stop]),
            tally=[] if start else unigram_stats,
        )
    return pa.Table.from_pylist(result)


def _compute_unigram_stats(sums: DataFrame) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the unigram counts of counts, the unigram discounts, and the sums for the empty contexts."""
    unigram_stats = _sum_list_column(sums, "tally", (FOLDS, 6))
    counts_of_counts = unigram_stats[:, :5]
    totals = unigram_stats[:, 5].astype(np.int64)
    discounts = _estimate_discounts(counts_of_counts.sum(axis=0))
    backoff_mass = counts_of_counts @ discounts[[0, 1, 2, 2, 2]]
    empty_context_sums = pa.table(
        {
            "gram": EMPTY_CONTEXTS,
            "total": totals,
            "held_back": backoff_mass,
            "owned": [False] * FOLDS,
        }
    )
    return (
        counts_of_counts.sum(axis=0),
        discounts,
        empty_context_sums.filter(totals > 0),
    )


def _compute_partition_weights(
    parts: PartitionPlan,
    empty: pa.Table,
    discounts: np.ndarray,
    floor: float,
    shards: int,
    part: pa.Table,
    sums: pa.Table,
) -> pa.Table:
    """Compute a partition's weights, returning one packed row per shard."""
    grams, counts = unpack_counts(part.to_pylist()[0])
    levels, sums = build_levels(grams, counts), sums.sort_by("key_range")
    totals, backoff_mass, owned = (
        _unpack_int_column(sums[name]) for name in ("total", "held_back", "owned")
    )
    keys = compute_partial_sums(grams, levels, parts, discounts)[0]
    sums = pa.table(
        [keys, totals, backoff_mass * _DISCOUNT_STEP, owned > 0], schema=empty.schema
    )
    grams, weights = compute_weights(
        grams, levels, pa.concat_tables([sums, empty]), discounts, floor
    )
    return pa.Table.from_pylist(
        [
            {
                "shard": shard,
                "grams": delta_encode(grams[indices]),
                "weights": pack_small_ints(weights[indices]),
            }
            for shard, indices in iter_shard_slices(grams, shards)
        ]
    )


def _collect_weights(shards: DataFrame, grams: np.ndarray) -> np.ndarray:
    """Look up a bounded number of sorted n-grams in the shards and collect their weights to the driver."""

    def lookup_weights(
        grams_bc: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard_grams = delta_decode(row["grams"])
            candidates = grams_bc.value[
                grams_bc.value.searchsorted(
                    shard_grams[0]
                ) : grams_bc.value.searchsorted(shard_grams[-1], "right")
            ]
            weights, found = lookup_sorted(
                candidates, shard_grams, unpack_small_ints(row["weights"])
            )
            yield pa.record_batch({"gram": candidates[found], "weight": weights[found]})

    with shared(shards.sparkSession, grams) as grams_bc:
        partial_weights = shards.mapInArrow(
            partial(lookup_weights, grams_bc), "gram bigint, weight bigint"
        )
        with scratch_scope():
            total_weights = (
                stage(
                    partial_weights.groupBy("gram").agg(F.sum("weight").alias("weight"))
                )
                .toArrow()
                .sort_by("gram")
            )
    return lookup_sorted(
        grams, total_weights["gram"].to_numpy(), total_weights["weight"].to_numpy()
    )[0]
