"""Tests that per-task memory usage stays bounded as tables grow, using synthetic data."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ratingflow.kernels.arrays import to_list_array
from ratingflow.kernels.search import Ranking, TargetBlock
from ratingflow.model import FactorModel
from ratingflow.operators import skew
from ratingflow.operators.graph import dense_core
from ratingflow.operators.profiling import find_duplicate_pairs
from ratingflow.operators.scoring import explain_suggestions
from ratingflow.sources.tables import RATINGS
from tests.awkward_tables import write_table
from tests.support import to_multiset, stage_sizes

ROWS = (
    [(i % 59, i // 8, 5.0) for i in range(400)]
    + [(0, 0, 4.0)] * 300
    + [(99, 99, 4.0), (99, 99, 5.0)]
)
TASKS = 39


@pytest.fixture
def ratings(spark, tmp_path, monkeypatch, nothing_is_small):
    """Return ratings with one hot user-recipe pair, lowering the per-task row limit to need at least ``TASKS`` tasks."""
    monkeypatch.setattr(skew, "_MOST_ROWS_PER_TASK", len(ROWS) // TASKS, raising=False)
    monkeypatch.setattr(skew, "_SAMPLE_FRACTION", 1.0)
    return RATINGS.read(spark, write_table(tmp_path, RATINGS, ROWS))


def test_search_peak_memory_is_under_three_times_result_size():
    rng = np.random.default_rng(1)
    num_queries = 40_000
    block = TargetBlock(
        pa.table(
            {"id": np.arange(500), "features": to_list_array(rng.random((500, 5)))}
        ),
        Ranking(20),
    )
    filters = {
        "floor": np.full(num_queries, -np.inf),
        "excluded": pa.nulls(num_queries, pa.list_(pa.int64())),
    }
    queries = pa.table(
        {"features": to_list_array(rng.random((num_queries, 5))), **filters}
    )
    tracemalloc.start()
    try:
        results, (_, peak_bytes) = (
            block.search(queries),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert (
        len(results.flatten()) == 20 * num_queries and peak_bytes < 3 * results.nbytes
    )


def test_find_duplicate_pairs_scales_task_count_with_input_size(spark, ratings):
    with stage_sizes(spark) as task_counts:
        assert to_multiset(find_duplicate_pairs(ratings)) == to_multiset(
            [(0, 0, 301, 2, 4.0, 5.0, False), (99, 99, 2, 2, 4.0, 5.0, False)]
        )
    assert max(task_counts) >= TASKS


def test_explain_suggestions_scales_task_count_with_input_size(spark, ratings):
    vectors = spark.range(100).selectExpr(
        "id", "array(float(id), float(50)) AS features"
    )
    suggestions = spark.createDataFrame(
        [(99, 3), (500, 3)], "user_id bigint, recipe_id bigint"
    )
    with stage_sizes(spark) as task_counts:
        explained = explain_suggestions(
            suggestions, ratings, FactorModel(vectors, vectors, 2)
        )
        assert to_multiset(explained.drop("similarity")) == to_multiset(
            [(99, 3, 99), (500, 3, None)]
        )
    assert max(task_counts) >= TASKS


def test_dense_core_scales_task_count_with_input_size(spark, ratings):
    with stage_sizes(spark) as task_counts:
        assert to_multiset(dense_core(ratings)) == to_multiset(ROWS[:-2])
    assert max(task_counts) >= TASKS
