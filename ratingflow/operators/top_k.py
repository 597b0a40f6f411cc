"""Exact top-k search between two tables of vectors, without scoring every pair.

1. Targets within the size limit are broadcast, and the queries are scored against them without a shuffle.
2. For larger inputs, one block of the largest-norm targets is broadcast. A dot product cannot exceed the
   product of the norms, which proves for most queries that no remaining target can enter their top k.
3. For the remaining queries, and for cosine similarity, the targets are partitioned into cells of similar
   vectors. Each query probes its most promising cell to get a score threshold, then only the cells that
   could beat it.

A task never holds more than one block of targets and one of queries, however the vectors are distributed.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from ratingflow.config import SEED
from ratingflow.functions.ratings import dot_product
from ratingflow.kernels.arrays import coalesce_batches, to_matrix
from ratingflow.kernels.cells import LOWEST_IDS_CELL, CellTree
from ratingflow.kernels.search import (
    COSINE_STEPS,
    Ranking,
    TargetBlock,
    rounding_tolerance,
)
from ratingflow.operators.skew import join_lookup, repartition_small_input
from ratingflow.sources.scratch import materialize, share
from ratingflow.sources.store import empty_table

# Maximum number of targets per broadcast or task: about 10 MB at five floats each.
BLOCK_ROWS = 300_000

# Query blocks are smaller by this factor, since each query produces a list of matches.
_TARGETS_PER_QUERY = 4

# The tree has at most 2^15 cells, built from a sample of about a million vectors.
_MAX_DEPTH = 15
_SAMPLES_PER_CELL = 32

# Enough samples to estimate the cutoff for the largest-norm block to within a few percent.
_SAMPLES_PER_BLOCK = 1000

# Bounds routing memory even if every query has to probe every cell.
_ROUTING_BATCH_SIZE = 512

_MATCH_SCHEMA = StructType().add("id", "long").add("score", "double")
_MATCH_LIST_SCHEMA = (
    StructType().add("id", "long").add("matches", ArrayType(_MATCH_SCHEMA))
)
_NO_SCORE_THRESHOLD = float("-inf")


class _SearchOptions(NamedTuple):
    """Options for a single ``top_matches`` call."""

    ranking: Ranking
    excluded: DataFrame | None
    block_rows: int
    carry: tuple[str, ...]


def top_matches(
    queries: DataFrame,
    targets: DataFrame,
    ranking: Ranking,
    excluded: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``(id, matches)`` for each query with a match, listing its top targets as ``(id, score)``, best first.

    Both inputs have columns ``(id, features)`` with one row per id; cosine similarity requires non-zero vectors.
    ``excluded`` holds ``(id, match_id)`` pairs to filter out before ranking, and ``carry`` names query
    columns to pass through. The optimizer cannot estimate how much larger the result is than the
    queries, so callers should prevent it from auto-broadcasting the result in a join.
    """
    if not 1 <= ranking.k <= block_rows:
        raise ValueError(f"k must lie between 1 and {block_rows}, not {ranking.k}")
    queries = queries.select(col("id").cast("bigint"), "features", *carry)
    targets = targets.select(col("id").cast("bigint"), "features")
    options = _SearchOptions(ranking, excluded, block_rows, tuple(carry))
    target_count = targets.count()
    if target_count == 0:
        return empty_table(queries.sparkSession, _list_schema(queries, carry))
    if target_count <= block_rows:
        results = _search_block(queries, targets, options)
    elif ranking.cosine:
        results = _CellSearch(targets, options).run(queries)
    else:
        results = _search_largest_norm_first(queries, targets, options)
    return results.filter(array_size("matches") > 0)


def flatten_matches(
    match_lists: DataFrame, query_col: str, match_col: str, score_col: str
) -> DataFrame:
    """Explode match lists into ``(query_col, pos, match_col, score_col)`` rows, with a 1-based ``pos``."""
    return match_lists.select("id", posexplode("matches")).select(
        col("id").alias(query_col),
        (col("pos") + 1).alias("pos"),
        col("col.id").alias(match_col),
        col("col.score").alias(score_col),
    )


def _list_schema(queries: DataFrame, carry: Sequence[str]) -> StructType:
    return StructType([*_MATCH_LIST_SCHEMA, *queries.select(*carry).schema])


def _search_block(
    queries: DataFrame, targets: DataFrame, options: _SearchOptions
) -> DataFrame:
    """Return a possibly empty match list for every query. The caller must ensure the targets fit in one block."""
    ranking, excluded, block_rows, carry = options
    if excluded is not None:
        excluded = join_lookup(
            excluded,
            targets.select(col("id").alias("match_id")),
            "match_id",
            "left_semi",
        )
    probes = repartition_small_input(queries, "id").withColumn(
        "floor", lit(_NO_SCORE_THRESHOLD)
    )
    broadcast_targets = share(queries.sparkSession, targets.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TargetBlock(broadcast_targets.value, ranking)
        # Larger batches form tighter query groups, which prune more targets.
        for batch in coalesce_batches(batches, block_rows // _TARGETS_PER_QUERY):
            yield from batch.select(["id", *carry]).add_column(
                1, "matches", block.search(batch)
            ).to_batches()

    return _with_exclusions(probes, excluded, ["id"]).mapInArrow(
        search_partition, _list_schema(queries, carry)
    )


def _search_largest_norm_first(
    queries: DataFrame, targets: DataFrame, options: _SearchOptions
) -> DataFrame:
    """Search one block of the largest-norm targets, falling back to all targets for unresolved queries.

    The block also includes the lowest ids, which fully determine the result for a zero-vector query.
    """
    rank = targets.select(array_size("features")).first()[0]
    norm = sqrt(dot_product("features", "features", rank))
    samples_per_block = min(_SAMPLES_PER_BLOCK, options.block_rows)
    sample = targets.sample(samples_per_block / options.block_rows, SEED).select(
        "id", norm.alias("length")
    )
    norm_cutoff = lit(
        sample.orderBy(desc("length"))
        .limit(samples_per_block // 2)
        .agg(F.min("length"))
        .first()[0]
    )
    id_cutoff = lit(
        sample.orderBy("id").limit(samples_per_block // 8).agg(F.max("id")).first()[0]
    )
    block = targets.filter((norm > norm_cutoff) | (col("id") <= id_cutoff))
    if not 0 < block.count() <= options.block_rows:
        return _CellSearch(targets, options).run(queries)

    results = materialize(
        _search_block(
            queries, block, options._replace(carry=("features", *options.carry))
        )
    )
    kth_match = get("matches", options.ranking.k - 1)
    exceeds_bound = kth_match["score"] > norm * norm_cutoff * (
        1 + rounding_tolerance(rank)
    )
    is_resolved = (
        when(norm == 0, kth_match["id"] <= id_cutoff)
        .otherwise(exceeds_bound)
        .eqNullSafe(True)
    )
    resolved = results.filter(is_resolved).drop("features")
    unresolved = results.filter(~is_resolved).drop("matches")
    return (
        resolved
        if unresolved.isEmpty()
        else resolved.union(_CellSearch(targets, options).run(unresolved))
    )


def _with_exclusions(
    probes: DataFrame, excluded: DataFrame | None, keys: list[str]
) -> DataFrame:
    """Add an array of excluded ids to each probe. They all belong to the probed block, which bounds the array size."""
    if excluded is None:
        return probes.withColumn("excluded", lit(None).cast("array<bigint>"))
    return probes.join(
        excluded.groupBy(*keys).agg(collect_set("match_id").alias("excluded")),
        keys,
        "left",
    )


def _broadcast_tree(spark: SparkSession, tree: CellTree) -> Callable[[], CellTree]:
    fields = share(spark, vars(tree))
    return lambda: CellTree.from_fields(fields.value)


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("id"), col(num_buckets_col))


def _explode_buckets(num_buckets_col: str) -> Column:
    return explode(sequence(lit(0).cast("bigint"), col(num_buckets_col) - 1))


class _CellSearch:
    """Partitioned top-k search for target tables too large to broadcast.

    Skew is handled by salting both sides. A cell with too many targets is split into *shards*, and its queries
    are replicated to every shard. A cell with too many queries splits them into *lanes*, and its targets are
    replicated to every lane. Only the sample and one row per cell are ever collected or broadcast;
    ``_MAX_DEPTH`` bounds both.
    """

    def __init__(self, targets: DataFrame, options: _SearchOptions) -> None:
        ranking, excluded, block_rows, self.carry = options
        self.ranking = ranking
        self.block_rows = block_rows
        if excluded is None:
            # Among duplicate vectors, only those with the k lowest ids can appear in the top k.
            row_number = F.row_number().over(
                Window.partitionBy("features").orderBy("id")
            )
            targets = (
                targets.withColumn("copy", row_number)
                .filter(col("copy") <= ranking.k)
                .drop("copy")
            )
        targets = materialize(targets)

        tree = self._cut_into_cells(targets)
        get_tree = _broadcast_tree(targets.sparkSession, tree)
        cell_udf = arrow_udf(
            lambda features: pa.array(get_tree().cell_of(to_matrix(features))), "int"
        )
        lowest_ids = targets.orderBy("id").limit(min(block_rows, 100 * ranking.k))
        self.targets = materialize(
            targets.withColumn("cell", cell_udf("features")).union(
                lowest_ids.withColumn("cell", lit(LOWEST_IDS_CELL))
            )
        )
        self.tree, self.shards = self._measure_cells(tree)
        self.excluded = None
        if excluded is not None:
            target_shards = self.targets.join(broadcast(self.shards), "cell").select(
                col("id").alias("match_id"),
                "cell",
                _hash_bucket("shards").alias("shard"),
            )
            self.excluded = materialize(
                join_lookup(excluded, target_shards, "match_id")
            )

    def _cut_into_cells(self, targets: DataFrame) -> CellTree:
        target_count = targets.count()
        depth = min(
            _MAX_DEPTH, max(1, math.ceil(math.log2(2 * target_count / self.block_rows)))
        )
        sample_size = max(4096, _SAMPLES_PER_CELL << depth)
        sample = (
            targets.sample(min(1.0, sample_size / target_count), SEED)
            .limit(2 * sample_size)
            .toArrow()
        )
        return CellTree(to_matrix(sample["features"]), depth, self.ranking.cosine)

    def _measure_cells(
        self, tree: CellTree
    ) -> tuple[Callable[[], CellTree], DataFrame]:
        """Compute exact cell bounds and return a getter for the updated tree and the shard count per cell."""
        rank = tree.low.shape[1]
        unit_vector = [
            coalesce(try_divide(col("features")[i], "length"), lit(0.0))
            for i in range(rank)
        ]
        cell_stats = (
            self.targets.withColumn(
                "length", sqrt(dot_product("features", "features", rank))
            )
            .groupBy("cell")
            .agg(
                array(*map(F.min, unit_vector)).alias("low"),
                array(*map(F.max, unit_vector)).alias("high"),
                F.max("length").alias("longest"),
                ceil(count("*") / self.block_rows).alias("shards"),
            )
            .toArrow()
        )
        low = to_matrix(cell_stats["low"])
        high = to_matrix(cell_stats["high"])
        tree.set_extents(
            cell_stats["cell"].to_numpy(), low, high, cell_stats["longest"].to_numpy()
        )
        shard_counts = self.targets.sparkSession.createDataFrame(
            cell_stats.select(["cell", "shards"])
        )
        return _broadcast_tree(self.targets.sparkSession, tree), shard_counts

    def run(self, queries: DataFrame) -> DataFrame:
        get_tree, k = self.tree, self.ranking.k
        initial_cell_udf = arrow_udf(
            lambda features: pa.array(get_tree().home_of(to_matrix(features))), "int"
        )
        probe_columns = {
            "floor": lit(_NO_SCORE_THRESHOLD),
            "cell": initial_cell_udf("features"),
        }
        probes = materialize(
            queries.select("id", "features").withColumns(probe_columns)
        )
        # A zero-vector query with fewer than k matches among the lowest ids restarts in the regular cells.
        is_usable = (col("cell") != LOWEST_IDS_CELL) | (array_size("matches") == k)
        initial_matches = materialize(self._visit(probes).filter(is_usable))
        thresholds = initial_matches.groupBy("id").agg(
            F.max(get("matches", k - 1)["score"]).alias("floor")
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                    chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                    row_indices, cells = get_tree().rivals_of(
                        to_matrix(chunk["features"]), chunk["floor"].to_numpy()
                    )
                    yield chunk.take(row_indices).append_column("cell", pa.array(cells))

        to_route = (
            probes.select("id", "features")
            .join(thresholds, "id", "left")
            .fillna({"floor": _NO_SCORE_THRESHOLD})
        )
        additional_matches = self._visit(
            materialize(to_route.mapInArrow(route_queries, probes.schema))
        )
        results = self._merge(initial_matches.union(additional_matches))
        return (
            results.hint("merge").join(queries.drop("features"), "id")
            if self.carry
            else results
        )

    def _visit(self, probes: DataFrame) -> DataFrame:
        """Search the cell of each ``(id, features, floor, cell)`` probe and return one match list per shard."""
        ranking = self.ranking
        lanes = probes.groupBy("cell").agg(
            ceil(_TARGETS_PER_QUERY * count("*") / self.block_rows).alias("lanes")
        )
        bucket_counts = broadcast(lanes.join(self.shards, "cell"))
        salted_queries = probes.join(bucket_counts, "cell").select(
            *probes.columns,
            _hash_bucket("lanes").alias("lane"),
            _explode_buckets("shards").alias("shard"),
        )
        salted_targets = self.targets.join(bucket_counts, "cell").select(
            *self.targets.columns,
            _hash_bucket("shards").alias("shard"),
            _explode_buckets("lanes").alias("lane"),
        )

        def search_group(queries: pa.Table, targets: pa.Table) -> pa.Table:
            if queries.num_rows == 0 or targets.num_rows == 0:
                return pa.table({})
            matches = TargetBlock(targets, ranking).search(queries)
            return queries.select(["id", "cell"]).add_column(1, "matches", matches)

        group_keys = ["cell", "shard", "lane"]
        salted_queries = _with_exclusions(
            salted_queries, self.excluded, ["id", "cell", "shard"]
        )
        cogrouped = salted_queries.groupBy(*group_keys).cogroup(
            salted_targets.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(search_group, _list_schema(probes, ["cell"]))

    def _merge(self, shard_matches: DataFrame) -> DataFrame:
        """Merge the per-shard match lists into one top-k list per query."""

        def with_sort_key(match: Column) -> Column:
            sort_score = (
                rint(match["score"] * COSINE_STEPS)
                if self.ranking.cosine
                else match["score"]
            )
            return struct(-sort_score, match.alias("match"))

        top_k = F.slice(
            sort_array(transform(flatten("lists"), with_sort_key)), 1, self.ranking.k
        )["match"]
        return (
            shard_matches.filter(array_size("matches") > 0)
            .groupBy("id")
            .agg(collect_list("matches").alias("lists"))
            .select(
                "id",
                when(array_size("lists") == 1, col("lists")[0])
                .otherwise(top_k)
                .alias("matches"),
            )
        )
