"""Fit user or recipe factors while holding the other side's factors fixed.

The optimal factor vector for an id depends on its ratings only through a few sums, its *normal equations*.
These are pre-aggregated within each partition, so even an id with a billion ratings causes no skew, and
sums from different batches can be merged by addition.
"""

import math
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType

from ratingflow.config import ModelSettings
from ratingflow.kernels.arrays import to_list_array, to_matrix
from ratingflow.kernels.least_squares import solve_packed
from ratingflow.kernels.rating_blocks import Side, equation_rows, pack_by_block
from ratingflow.operators.selection import materialize_ratings
from ratingflow.operators.skew import (
    CachedSkewJoiner,
    join_lookup,
    sample_hot_keys,
    salt_bucket_count,
)
from ratingflow.session import create_isolated_session
from ratingflow.sources.scratch import (
    SHUFFLE_CLEANUP,
    IterationCheckpoint,
    cache_on_disk,
    materialize,
    new_scratch_folder,
)

# The loop's joins are sized and salted up front, so further optimization would gain nothing.
# Generated code is reused across half-steps, and Python workers are reused across loops.
# Lanes filter the output of one shared shuffle. Predicate pushdown would create a separate shuffle per lane.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.exchange.reuse": "false",
    "spark.sql.optimizer.excludedRules": (
        "org.apache.spark.sql.catalyst.optimizer.PushDownPredicates,"
        "org.apache.spark.sql.catalyst.optimizer.PushPredicateThroughNonJoin"
    ),
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    **SHUFFLE_CLEANUP,
}

# Each task holds one block in memory: 12 bytes plus at most one fixed factor vector per rating.
_RATINGS_PER_BLOCK = 8_000_000

# Up to this many blocks share one shuffled copy of a vector. On smaller inputs, planning overhead outweighs the saving.
_BLOCKS_PER_GROUP = 6
_FEWEST_RATINGS_FOR_GROUPS = 2_000_000

_PARTNER_KEYS = {"user_id": "recipe_id", "recipe_id": "user_id"}
_MESSAGES = "group int, readers int, source int, vectors binary, order binary, sums binary, hot_sums binary, products binary"


def _product_terms(rank: int) -> list[str]:
    return [
        f"double(features[{i}]) * features[{j}]"
        for i in range(rank)
        for j in range(i, rank)
    ]


def _equation_terms(settings: ModelSettings) -> list[str]:
    """Return one rating's normal equation terms as SQL expressions over ``rating`` and the fixed ``features``."""
    products, target = _product_terms(settings.rank), "double(rating)"
    if settings.implicit:
        confidence = f"double({settings.alpha!r}) * abs(rating)"
        products = [f"{confidence} * {term}" for term in products]
        target = f"if(rating > 0, 1 + {confidence}, 0)"
    return products + [f"{target} * features[{i}]" for i in range(settings.rank)]


def _array_of_sums(terms: Iterable[str]) -> str:
    return "array(" + ", ".join(f"sum({term})" for term in terms) + ")"


def _keyed_by(factors: DataFrame, key: str) -> DataFrame:
    return factors.select(col("id").alias(key), "features")


def join_fixed_factors(
    ratings: DataFrame, factors: DataFrame, fixed_key: str
) -> DataFrame:
    """Inner join ratings to factors on ``fixed_key``, adding each factor vector as ``features``."""
    return join_lookup(ratings, _keyed_by(factors, fixed_key), fixed_key)


def _equation_sums(settings: ModelSettings) -> list[Column]:
    return [
        count("*").alias("rating_count"),
        expr(_array_of_sums(_equation_terms(settings))).alias("sums"),
    ]


def normal_equations(rated: DataFrame, key: str, settings: ModelSettings) -> DataFrame:
    """Aggregate rows with a ``rating`` and the fixed side's ``features`` into ``(key, rating_count, sums)``."""
    return rated.groupBy(key).agg(*_equation_sums(settings))


def equation_merge_exprs(settings: ModelSettings) -> dict[str, str]:
    """Map each aggregate column of ``normal_equations`` to the SQL expression that merges its partial results."""
    indices = range(len(_equation_terms(settings)))
    return {
        "rating_count": "sum(rating_count)",
        "sums": _array_of_sums(f"sums[{i}]" for i in indices),
    }


def _solve_features(settings: ModelSettings) -> Column:
    rank = settings.rank
    reg = settings.reg
    nonnegative = settings.nonnegative

    @arrow_udf(ArrayType(DoubleType()))
    def solve(counts: pa.Array, sums: pa.Array) -> pa.Array:
        return to_list_array(
            solve_packed(to_matrix(sums), reg * counts.to_numpy(), rank, nonnegative)
        )

    return solve("rating_count", "sums").alias("features")


def solve_equations(equations: DataFrame, settings: ModelSettings) -> DataFrame:
    """Replace each row's ``sums`` with the ``features`` that minimise its regularised squared error."""
    return equations.select("*", _solve_features(settings)).drop("sums")


def fold_in(
    ratings: DataFrame,
    key: str,
    factors: DataFrame,
    fixed_key: str,
    settings: ModelSettings,
) -> DataFrame:
    """Fit a vector for each key against the fixed ``factors``, returning ``(key, rating_count, features)``."""
    rated = join_fixed_factors(ratings, factors, fixed_key)
    return solve_equations(normal_equations(rated, key, settings), settings)


def _is_read_by_lane(lane: int) -> Column:
    return col("readers").bitwiseAND(1 << lane) != 0


class AlternatingLeastSquares(CachedSkewJoiner):
    """Run the user and recipe half-steps of ALS over valid ratings, which are materialized once.

    Ratings are partitioned into blocks once by user and once by recipe, then cached. A half-step shuffles only factor
    vectors, once per block group that needs them, or their partial sums when those are smaller. Input factors must
    cover exactly the ids that have ratings.

    Results are bound to an isolated Spark session. Write them out and read them back before any other use.
    """

    def __init__(
        self, ratings: DataFrame, settings: ModelSettings, concurrent_fits: int = 1
    ) -> None:
        session = create_isolated_session(ratings.sparkSession, _LOOP_SETTINGS)
        self._folder = new_scratch_folder(ratings.sparkSession, "table")
        super().__init__(materialize_ratings(ratings, session, self._folder.uri))
        # More blocks mean more factor replication, so use only as many as parallelism and memory require.
        parallelism = min(
            self.partitions,
            math.ceil(session.sparkContext.defaultParallelism / concurrent_fits),
        )
        self.blocks = max(
            2, parallelism, math.ceil(self.row_count / _RATINGS_PER_BLOCK)
        )
        blocks_per_group = (
            _BLOCKS_PER_GROUP if self.row_count >= _FEWEST_RATINGS_FOR_GROUPS else 1
        )
        self.groups = max(2, math.ceil(self.blocks / blocks_per_group))
        self.lanes = math.ceil(self.blocks / self.groups)
        session.conf.set("spark.sql.shuffle.partitions", self.blocks)
        session.conf.set("spark.sql.exchange.reuse", self.lanes > 1)
        self._recipe_messages = IterationCheckpoint(session)
        self._hot = {
            key: sample_hot_keys(self.facts, key, self.blocks) for key in _PARTNER_KEYS
        }
        self._sides = {key: self._side(key, settings) for key in _PARTNER_KEYS}
        self._blocks = {key: self._lay_out(key) for key in _PARTNER_KEYS}

    def starting_users(
        self, known_factors: DataFrame | None, default: Column
    ) -> DataFrame:
        """Return initial factors for every user with ratings, from ``known_factors`` or else ``default``."""
        side = self._sides["user_id"]
        blocks = reduce(DataFrame.union, self._blocks["user_id"])
        users = blocks.filter(col("name") == "ids").mapInArrow(
            side.plain_ids, "id bigint"
        )
        if len(side.hot):
            users = users.union(
                users.sparkSession.createDataFrame(pa.table({"id": side.hot}))
            )
        if self.lanes > 1:
            users = materialize(users)
        if known_factors is None:
            return users.withColumn("features", default)
        return users.join(known_factors, "id", "left").withColumn(
            "features", coalesce("features", default)
        )

    def recipes_from(self, user_factors: DataFrame) -> DataFrame:
        return self._half_steps(user_factors, ["user_id", "recipe_id"])

    def users_from(self, recipe_factors: DataFrame) -> DataFrame:
        return self._half_steps(recipe_factors, ["recipe_id", "user_id"])

    def recipes_after(self, recipe_factors: DataFrame, iterations: int) -> DataFrame:
        """Return the recipe factors after ``iterations`` ALS iterations, keeping intermediate factors packed.

        With multiple lanes, each iteration runs as a separate job, and the result is valid only until the next call.
        """
        return self._half_steps(
            recipe_factors, ["recipe_id", *["user_id", "recipe_id"] * iterations]
        )

    def user_equations(self, recipe_factors: DataFrame) -> DataFrame:
        """Return the users' ``normal_equations``, aggregated per block. Hot users have several partial rows."""
        messages = self._sent(recipe_factors, "recipe_id")
        packed = self._in_blocks(
            "user_id",
            Side.equations,
            messages,
            "ids binary, counts binary, sums binary",
        )
        rows = packed.mapInArrow(
            equation_rows, "id bigint, rating_count bigint, sums array<double>"
        )
        return rows.withColumnRenamed("id", "user_id")

    def block_of(self, key: str) -> Column:
        """Return each rating's block id when partitioning by ``key``.

        Hot ids are salted by the other side's id, and also by input partition when both ids are hot.
        """
        both_hot = col("user_id").isin(*self._hot["user_id"]) & col("recipe_id").isin(
            *self._hot["recipe_id"]
        )
        salt = F.hash(_PARTNER_KEYS[key]).cast("bigint") + when(
            both_hot, spark_partition_id()
        ).otherwise(0)
        block = self._home(key) + pmod(
            salt, salt_bucket_count(col(key), self._hot[key])
        )
        return (block % self.blocks).cast("int")

    def __exit__(self, *exc_info: object) -> None:
        for lanes in self._blocks.values():
            for blocks in lanes:
                blocks.unpersist()
        super().__exit__(*exc_info)
        self._recipe_messages.clear()
        self._folder.remove()

    def _home(self, key: str) -> Column:
        return pmod(xxhash64(col(key).cast("bigint")), lit(self.blocks)).cast("int")

    def _side(self, key: str, settings: ModelSettings) -> Side:
        hot_ids, other_hot_ids = (
            sorted(self._hot[name]) for name in (key, _PARTNER_KEYS[key])
        )
        counts = (
            dict(
                self.facts.filter(col(key).isin(hot_ids)).groupBy(key).count().collect()
            )
            if hot_ids
            else {}
        )
        arrays = (
            np.array(values, np.int64)
            for values in (hot_ids, [counts[value] for value in hot_ids], other_hot_ids)
        )
        alpha = settings.alpha if settings.implicit else None
        return Side(
            self.blocks,
            self.groups,
            *arrays,
            settings.rank,
            settings.reg,
            settings.nonnegative,
            alpha,
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.blocks, "block")

    def _dealt_to_groups(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.groups, "group")

    def _addressed(self, rows: DataFrame) -> DataFrame:
        """Add the ``group`` id and ``readers`` bitmask that route each row to its ``block`` only."""
        return rows.selectExpr(
            "*",
            f"block % {self.groups} AS group",
            f"shiftleft(1, int(block div {self.groups})) AS readers",
        )

    def _packed(self, rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(
            pack_by_block,
            ", ".join(["block int", *(f"{c} binary" for c in rows.columns[1:])]),
        )

    def _lay_out(self, key: str) -> list[DataFrame]:
        """Build and cache one side's rating blocks, returning one DataFrame per lane."""
        side = self._sides[key]
        other_key = _PARTNER_KEYS[key]
        rows = self.facts.select(
            self.block_of(key).alias("block"),
            col(key).cast("bigint").alias("id"),
            col(other_key).cast("bigint").alias("partner"),
            self.block_of(other_key).alias("partner_block"),
            col("rating").cast("double").alias("rating"),
        )
        grouped = self._dealt(self._packed(rows)).groupBy("block")
        arrays = grouped.applyInArrow(
            lambda table: side.lay_out(table), "block int, name string, values binary"
        )
        arrays = self._addressed(arrays)
        if self.lanes == 1:
            return [self._cached(arrays)]
        arrays = cache_on_disk(arrays)
        try:
            return [
                self._cached(arrays.filter(_is_read_by_lane(lane)))
                for lane in range(self.lanes)
            ]
        finally:
            arrays.unpersist()

    def _cached(self, blocks: DataFrame) -> DataFrame:
        return cache_on_disk(
            self._dealt_to_groups(blocks).sortWithinPartitions("group")
        )

    def _in_blocks(
        self,
        key: str,
        kernel: Callable[..., pa.Table],
        messages: DataFrame,
        schema: str,
    ) -> DataFrame:
        side = self._sides[key]
        partitioned = self._dealt_to_groups(messages)
        results = []
        for lane, blocks in enumerate(self._blocks[key]):
            lane_messages = (
                partitioned.filter(_is_read_by_lane(lane))
                if self.lanes > 1
                else partitioned
            )
            cogrouped = (
                blocks.toDF(*blocks.columns)
                .groupBy("group")
                .cogroup(lane_messages.groupBy("group"))
            )
            results.append(
                cogrouped.applyInArrow(
                    lambda layout, incoming: kernel(side, layout, incoming), schema
                )
            )
        return reduce(DataFrame.union, results)

    def _sent(self, factors: DataFrame, key: str) -> DataFrame:
        with_block = factors.select(
            self._home("id").alias("block"),
            col("id").cast("bigint").alias("id"),
            "features",
        )
        return self._in_blocks(
            key, Side.send, self._addressed(self._packed(with_block)), _MESSAGES
        )

    def _half_steps(self, factors: DataFrame, keys: list[str]) -> DataFrame:
        """Starting from the factors for ``keys[0]``, run one ALS half-step for each remaining key."""
        first_key, *intermediate_keys, last_key = keys
        messages = self._sent(factors, first_key)
        for key in intermediate_keys:
            if self.lanes > 1 and key == "user_id":
                # Each lane duplicates the upstream plan, so truncate lineage at the smaller of the two message sets.
                messages = self._recipe_messages.save(messages)
            messages = self._in_blocks(key, Side.step, messages, _MESSAGES)
        fitted = self._in_blocks(
            last_key, Side.last_step, messages, "block int, ids binary, values binary"
        )
        # A final shuffle is needed only to merge the partial sums of hot ids.
        fitted = self._dealt(fitted) if self._hot[last_key] else fitted
        return fitted.mapInArrow(
            self._sides[last_key].as_rows, "id bigint, features array<double>"
        )
