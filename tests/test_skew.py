"""Tests that a hot key holding a third of all rows is spread across tasks without changing results."""

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from ratingflow.operators import profiling, selection
from ratingflow.operators.skew import CachedSkewJoiner, estimate_hot_keys, join_lookup
from ratingflow.queries.serving import serve_popular_fallback
from ratingflow.sources.scratch import materialize
from ratingflow.sources.tables import RATINGS
from tests.support import to_multiset, physical_plan, session_settings


@pytest.fixture
def skewed_log(spark):
    recipe_id = when(col("id") % 3 == 0, 1).when(col("id") % 3 == 1, col("id") % 3000)
    return spark.range(30_000, numPartitions=16).select(
        lit(7).cast("bigint").alias("user_id"),
        recipe_id.alias("recipe_id"),
        lit(5.0).cast("float").alias("rating"),
    )


def test_hot_keys_include_null(skewed_log, nothing_is_small):
    assert estimate_hot_keys(skewed_log, "recipe_id") == {1: 8, None: 8}


def test_small_tables_are_not_sampled_or_salted(skewed_log):
    assert estimate_hot_keys(skewed_log, "recipe_id") == {}
    assert "_slice" not in physical_plan(selection.filter_eligible_ratings(skewed_log))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_log, nothing_is_small, how):
    lookup = spark.createDataFrame(
        [(1, "a"), (1, "b"), (4, "c"), (None, "d")], "recipe_id bigint, label string"
    )
    salted = join_lookup(skewed_log, lookup, "recipe_id", how)
    assert "_slice" in physical_plan(salted)
    assert to_multiset(salted) == to_multiset(skewed_log.join(lookup, "recipe_id", how))


@pytest.mark.parametrize("one_input_partition", [False, True])
def test_hot_key_is_spread_across_partitions(
    spark, skewed_log, nothing_is_small, one_input_partition
):
    if one_input_partition:
        skewed_log = materialize(
            skewed_log.withColumn("user_id", monotonically_increasing_id()).coalesce(1)
        )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        eligible = selection.filter_eligible_ratings(skewed_log).select(
            "recipe_id", spark_partition_id()
        )
        rows_per_partition = [
            count
            for (recipe_id, _), count in to_multiset(eligible).items()
            if recipe_id == 1
        ]
    assert (
        len(rows_per_partition) >= 4
        and max(rows_per_partition) < sum(rows_per_partition) / 2
    )


def test_large_log_with_few_recipes_uses_broadcast_join_without_shuffle(
    spark, data_dir
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = physical_plan(
            selection.filter_eligible_ratings(RATINGS.load(spark, data_dir))
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_repeated_joins_shuffle_fact_table_only_once(
    spark, skewed_log, nothing_is_small
):
    lookup = spark.createDataFrame(
        [(1, "a"), (4, "c")], "recipe_id bigint, label string"
    )
    with CachedSkewJoiner(skewed_log) as joiner:
        for _ in range(2):
            joined = joiner.join(lookup, "recipe_id")
            assert to_multiset(joined) == to_multiset(
                skewed_log.join(lookup, "recipe_id")
            )
        plan_above_cache, cache_scan, _ = physical_plan(joined).partition(
            "InMemoryTableScan"
        )
        assert (
            cache_scan
            and "ShuffledHashJoin" in plan_above_cache
            and "Exchange" not in plan_above_cache
        )
    assert "InMemoryTableScan" not in physical_plan(joined.select("label"))


def test_per_group_top_k_applies_partial_limit_before_shuffle(spark, data_dir):
    assert "20, Partial" in physical_plan(serve_popular_fallback(spark, data_dir))


def test_review_count_summary_prunes_columns_and_pushes_down_filters(spark, data_dir):
    plan = physical_plan(profiling.review_count_summary(RATINGS.load(spark, data_dir)))
    assert (
        "ReadSchema: struct<user_id:bigint>" in plan
        and "ReadSchema: struct<recipe_id:bigint>" in plan
    )
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
