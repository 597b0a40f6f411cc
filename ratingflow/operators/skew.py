"""Skew-aware joins for data where one user or recipe accounts for a large share of all rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Most lookups
here are aggregated by the join key and so never qualify. Hot keys are salted instead.
"""

import math
import re
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ratingflow.config import SEED
from ratingflow.sources.scratch import materialize

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[Hashable, int]

_SAMPLE_FRACTION = 0.01
_MAX_FILTER_KEYS = 200

# Below this row count, a task in an iterative job takes longer to schedule than to run.
_FEWEST_ROWS_PER_TASK = 50_000

# Spark sizes tasks by compressed bytes, but narrow rows take ten times as much space once hashed or sorted.
_MOST_ROWS_PER_TASK = 400_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a plain scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _get_conf_bytes(
        rows, "spark.sql.autoBroadcastJoinThreshold"
    )


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive work. Large inputs already have enough partitions."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    open_cost_bytes = _get_conf_bytes(rows, "spark.sql.files.openCostInBytes")
    return (
        rows.repartition(cores, *keys)
        if estimate_size_bytes(rows) < cores * open_cost_bytes
        else rows
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Return a task count that uses all cores and averages at most ``_MOST_ROWS_PER_TASK`` rows per task."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / _MOST_ROWS_PER_TASK),
    )


def aggregate_small_groups(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Run ``groupBy(*keys).agg(*agg_exprs)`` in tasks of bounded size, for keys that are nearly unique.

    Map-side aggregation would buffer a whole input split without reducing the shuffle, so only hot groups use it.
    """
    group_hash = xxhash64(*keys)
    hot_groups = list(
        estimate_hot_keys(rows.select(group_hash.alias("group")), "group")
    )
    small_groups = (
        rows.filter(~group_hash.isin(hot_groups))
        .repartition(estimate_task_count(rows), *keys)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    return (
        small_groups.union(
            rows.filter(group_hash.isin(hot_groups)).groupBy(*keys).agg(*agg_exprs)
        )
        if hot_groups
        else small_groups
    )


def estimate_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Estimate which values of ``key`` would each fill over half of an average shuffle partition.

    The estimate affects only partitioning, never the result of a join.
    """
    return (
        {}
        if fits_broadcast(rows)
        else sample_hot_keys(rows, key, _shuffle_partitions(rows))
    )


def sample_hot_keys(rows: DataFrame, key: str, num_partitions: int) -> HotKeys:
    """Like ``estimate_hot_keys``, but for a given partition count and without skipping small inputs."""
    top_counts = (
        rows.select(key)
        .sample(_SAMPLE_FRACTION, SEED)
        .rollup(key)
        .agg(grouping(key).alias("is_total"), F.count("*").alias("rows"))
        .orderBy(desc("is_total"), desc("rows"))
        .take(2 * num_partitions + 1)
    )
    loads = {
        row[key]: 2 * num_partitions * row["rows"] / top_counts[0]["rows"]
        for row in top_counts[1:]
    }
    return {
        value: 2 ** math.ceil(math.log2(load))
        for value, load in loads.items()
        if load > 1
    }


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
    also_on: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join whose left side may be skewed on ``key``.

    A lookup within the session's broadcast threshold is broadcast. Otherwise hot keys are salted,
    and only their lookup rows are replicated across the salt buckets.
    If ``facts`` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as ``like``
    to sample for hot keys. If ``tasks`` is set, a shuffle join runs in at least that many tasks.
    """
    join_keys = [key, *also_on]
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), join_keys, how)
    hot_keys = estimate_hot_keys(facts if like is None else like, key)
    if hot_keys:
        facts = _add_salt(facts, key, hot_keys)
        lookup = lookup.withColumn("_slice", _explode_salts(key, hot_keys))
        join_keys.append("_slice")
    return facts.join(
        lookup.repartition(tasks, *join_keys) if tasks else lookup, join_keys, how
    ).drop("_slice")


def join_aggregate(
    facts: DataFrame,
    aggregated: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run ``join_lookup`` against an aggregate, which the optimizer estimates to be as large as its input.

    Materializing the aggregate first gives its actual size. If it can be broadcast, the facts are not shuffled.
    """
    if not fits_broadcast(aggregated) and not fits_broadcast(
        facts if like is None else like
    ):
        aggregated = materialize(aggregated)
    return join_lookup(facts, aggregated, key, how, like, tasks=tasks)


def filter_by_keys(
    source: DataFrame, requested_keys: DataFrame, key: str, tasks: int | None = None
) -> DataFrame:
    """Return the rows of the stored table ``source`` whose ``key`` appears in ``requested_keys``.

    A small key set becomes an ``IN`` filter, so predicate pushdown can skip Parquet pages that cannot match.
    """
    keys = requested_keys.select(key).dropna().distinct()
    collected_keys = keys.take(_MAX_FILTER_KEYS + 1)
    if len(collected_keys) > _MAX_FILTER_KEYS:
        return join_aggregate(source, keys, key, "left_semi", tasks=tasks).select(
            *source.columns
        )
    return source.filter(col(key).isin([value for (value,) in collected_keys]))


class CachedSkewJoiner(AbstractContextManager):
    """A variant of ``join_lookup`` for iterative jobs that repeatedly join the same materialized fact table.

    The facts are salted, partitioned and cached on disk once per join key. After that, only lookups are
    shuffled. Lost cache blocks are recomputed from the facts, and exiting the ``with`` block unpersists the cache.
    """

    def __init__(self, facts: DataFrame) -> None:
        self.facts, self.row_count = facts, facts.count()
        # Use at least two partitions, since Spark does not treat a single partition as partitioned by key.
        self.partitions = max(
            2, min(_shuffle_partitions(facts), self.row_count // _FEWEST_ROWS_PER_TASK)
        )
        self._layouts: dict[str, tuple[DataFrame, Column]] = {}

    def join(self, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
        if key not in self._layouts:
            hot_keys = sample_hot_keys(self.facts, key, self.partitions)
            salted_facts = _add_salt(self.facts, key, hot_keys).repartition(
                self.partitions, key, "_slice"
            )
            self._layouts[key] = salted_facts.persist(
                StorageLevel.DISK_ONLY
            ), _explode_salts(key, hot_keys)
        cached_facts, salts = self._layouts[key]
        salted_lookup = lookup.withColumn("_slice", salts).repartition(
            self.partitions, key, "_slice"
        )
        return cached_facts.join(
            salted_lookup.hint("shuffle_hash"), [key, "_slice"], how
        ).drop("_slice")

    def __exit__(self, *exc_info: object) -> None:
        while self._layouts:
            _, (cached_facts, _) = self._layouts.popitem()
            cached_facts.unpersist()


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_conf_bytes(rows: DataFrame, name: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", rows.sparkSession.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _add_salt(facts: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Add a salt column by hashing the key and the bigint and float columns.

    The input partition id is added to spread duplicate rows. The salt is deterministic across task retries.
    """
    numeric_columns = [
        name for name, data_type in facts.dtypes if data_type in ("bigint", "float")
    ]
    salt = F.hash(key, *numeric_columns).cast("bigint") + spark_partition_id()
    return facts.withColumn(
        "_slice", pmod(salt, salt_bucket_count(col(key), hot)).cast("int")
    )


def _explode_salts(key: str, hot: HotKeys) -> Column:
    return explode(sequence(lit(0), salt_bucket_count(col(key), hot) - 1))


def salt_bucket_count(key: Column, hot: HotKeys) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    values_by_count = defaultdict(list)
    for value, count in hot.items():
        if value is not None:
            values_by_count[count].append(value)
    bucket_count = when(key.isNull(), hot.get(None, 1))
    for count, values in values_by_count.items():
        bucket_count = bucket_count.when(key.isin(values), count)
    return bucket_count.otherwise(1)
