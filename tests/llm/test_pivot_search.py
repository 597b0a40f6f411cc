import math
from operator import mul

import numpy as np
import pytest

from ratingflow.llm.pivot_search import (
    PivotTable,
    block_counts,
    choose_pivots,
    pivot_distances,
    quantize,
    top_inner_products,
)
from tests.support import INF, NAN, to_multiset


def search(spark, rows: list[tuple], **options: int):
    schema = "vec_id long, embedding array<float>, id string, vector string, row string"
    vectors_df = quantize(
        spark.createDataFrame([(*row, "x", "x", "x") for row in rows], schema)
    )
    return top_inner_products(vectors_df.filter("id % 5 = 0"), vectors_df, 5, **options)


def brute_force_search(rows: list[tuple]) -> list[tuple]:
    vectors = [
        (i, [math.floor(256 * float(np.float32(x))) for x in vector])
        for i, vector in rows
    ]
    results = []
    for query_id, query in vectors:
        if query_id % 5 == 0:
            ranked = sorted(
                (-sum(map(mul, query, vector)), i)
                for i, vector in vectors
                if i != query_id
            )
            results += [
                (query_id, rank, i, -neg_score)
                for rank, (neg_score, i) in enumerate(ranked[:5], 1)
            ]
    return results


@pytest.mark.parametrize("dimensions", [2, 24])
def test_search_matches_brute_force(spark, many_partitions, dimensions):
    rng = np.random.default_rng(dimensions)
    rows = [
        (i - 20, (rng.normal(size=dimensions) * rng.exponential()).tolist())
        for i in range(300)
    ]
    rows += [(i, [3.0] * dimensions) for i in range(1000, 1150)]
    rows += [
        (2000, [0.0] * dimensions),
        (2005, []),
        (2010, [1.5]),
        (2015, [-1e6] * dimensions),
        rows[0],
        rows[1],
    ]
    invalid_rows = [
        (3000, None),
        (3005, [None, 1.0]),
        (3010, [NAN, 1.0]),
        (3015, [INF]),
        (3020, [3e38]),
        (None, [9.0]),
    ]
    assert to_multiset(
        search(spark, rows + invalid_rows, block_rows=200)
    ) == to_multiset(brute_force_search(rows))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    rows = [(i, [1.0, -1.0 * i]) for i in range(count)]
    assert to_multiset(search(spark, rows)) == to_multiset(brute_force_search(rows))


def test_candidates_are_replicated_only_as_needed_for_memory_or_parallelism():
    assert block_counts(0, 0, 1000, cores=8) == (1, 1)
    assert block_counts(1000, 2000, 1000, cores=8) == (16, 2)
    assert block_counts(20_000, 1_000_000, 1000, cores=8) == (20, 1000)


def test_pivots_prune_most_candidates_at_low_intrinsic_dimension():
    rng = np.random.default_rng(0)
    vectors = np.floor(
        rng.normal(size=(5000, 3)) @ rng.normal(size=(3, 64)) * 64
    ).astype(np.int64)
    distances = pivot_distances(vectors, choose_pivots(vectors[:500], 32))
    table = PivotTable(np.arange(5000), vectors, distances)
    results = [table.search(i, vectors[i], distances[i], 5) for i in range(50)]
    for i, (_, scores, _) in enumerate(results):
        assert (
            scores.tolist()
            == sorted(np.delete(vectors @ vectors[i], i), reverse=True)[:5]
        )
    assert np.mean([num_scored for *_, num_scored in results]) < 250
