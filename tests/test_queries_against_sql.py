"""Test every query that has a SQL equivalent against DuckDB."""

import sys

import pytest

from ratingflow.queries.catalog import RECIPE_NAME_LOOKUP_SQL
from ratingflow.queries.registry import all_queries
from ratingflow.queries.serving import SERVE_FROM_STORED_MODEL_SQL
from tests.support import assert_matches_sql, physical_plan

QUERIES = all_queries()
STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
} | {
    "recipe_name_sql": RECIPE_NAME_LOOKUP_SQL,
    "stream_serve_requests": SERVE_FROM_STORED_MODEL_SQL,
}

FIXED_SHAPE_QUERIES = [
    "has_non_digit",
    "raw_column_quality",
    "profile_ratings",
    "review_count_summary",
    "popularity_threshold_sweep",
    "cuisine_demand",
    "stored_model_error",
    "model_coverage",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, either_dir, name):
    result = QUERIES[name](spark, either_dir)
    assert assert_matches_sql(result, STATEMENTS[name], either_dir) > 0
    plan = physical_plan(result)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", FIXED_SHAPE_QUERIES)
def test_fixed_shape_queries_return_rows_for_empty_input(spark, empty_dir, name):
    assert (
        assert_matches_sql(QUERIES[name](spark, empty_dir), STATEMENTS[name], empty_dir)
        > 0
    )
