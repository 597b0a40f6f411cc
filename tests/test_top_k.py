"""Compare the pruned top-k search with a brute-force search over all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from ratingflow.kernels import search
from ratingflow.kernels.arrays import to_list_array
from ratingflow.kernels.search import Ranking, TargetBlock
from ratingflow.operators.top_k import top_matches
from tests.support import physical_plan

RANKINGS = [Ranking(7), Ranking(7, single_precision=True), Ranking(7, cosine=True)]


def make_vectors(rng, count, distribution, nonzero):
    vectors = rng.random((count, 5))
    if distribution == "signed":
        vectors = rng.normal(size=(count, 5))
    elif distribution == "coarse":
        vectors = np.floor(vectors * 3)
    elif distribution == "copies":
        vectors[::3] = vectors[0] + 1
    elif distribution == "long tail":
        vectors *= rng.lognormal(0, 3, (count, 1))
    elif distribution == "extremes":
        vectors *= 10.0 ** rng.choice([-30, -25, 15], (count, 1), p=[0.5, 0.498, 0.002])
    vectors[5::17] = 0
    if nonzero:
        vectors = vectors[vectors.any(axis=1)]
    ids = rng.permutation(len(vectors)) * 3_000_000_007 - 5
    return ids, vectors.astype(np.float32)


def make_exclusions(rng, query_ids, target_ids):
    excluded = {
        int(i): set(rng.choice(target_ids, rng.integers(0, 30)).tolist())
        for i in query_ids
    }
    excluded[int(query_ids[0])] = set(target_ids.tolist())
    excluded[int(query_ids[1])] = set(target_ids[3:].tolist())
    excluded[int(query_ids[5])] = set(np.sort(target_ids)[:-20].tolist())
    return excluded


def brute_force_top_k(queries, targets, ranking, excluded):
    target_ids = targets[0]
    target_vectors = targets[1].astype(np.float64)
    matches = {}
    for query_id, vector in zip(queries[0].tolist(), queries[1].astype(np.float64)):
        scores = (target_vectors * vector).sum(axis=1)
        if ranking.cosine:
            scores = scores / (
                np.sqrt((vector * vector).sum())
                * np.sqrt((target_vectors * target_vectors).sum(axis=1))
            )
        if ranking.single_precision:
            scores = scores.astype(np.float32)
        order = np.lexsort(
            (target_ids, -(np.round(scores, 9) if ranking.cosine else scores))
        )
        order = order[~np.isin(target_ids[order], list(excluded.get(query_id, ())))][
            : ranking.k
        ]
        if len(order):
            matches[query_id] = list(
                zip(target_ids[order].tolist(), scores[order].tolist())
            )
    return matches


def to_vector_table(ids_and_vectors):
    return pa.table(
        {"id": ids_and_vectors[0], "features": to_list_array(ids_and_vectors[1])}
    )


def matches_by_id(table):
    rows = table.to_pylist()
    return {
        row["id"]: [(m["id"], m["score"]) for m in row["matches"]]
        for row in rows
        if row["matches"]
    }


def search_block(queries, targets, ranking, excluded):
    excluded_ids = pa.array(
        [sorted(excluded.get(i, ())) for i in queries[0].tolist()], pa.list_(pa.int64())
    )
    query_table = to_vector_table(queries).append_column(
        "floor", pa.array(np.full(len(excluded_ids), -np.inf))
    )
    matches = TargetBlock(to_vector_table(targets), ranking).search(
        query_table.append_column("excluded", excluded_ids)
    )
    return matches_by_id(query_table.append_column("matches", matches))


@pytest.mark.parametrize("ranking", RANKINGS)
@pytest.mark.parametrize(
    "shape", ["plain", "signed", "coarse", "copies", "long tail", "extremes"]
)
@pytest.mark.parametrize("exclude", [False, True])
def test_block_search_equals_brute_force(monkeypatch, ranking, shape, exclude):
    monkeypatch.setattr(search, "_SCORES_AT_ONCE", 512)
    rng = np.random.default_rng(1)
    queries, targets = (
        make_vectors(rng, count, shape, ranking.cosine) for count in (400, 1500)
    )
    excluded = make_exclusions(rng, queries[0], targets[0]) if exclude else {}
    assert search_block(queries, targets, ranking, excluded) == brute_force_top_k(
        queries, targets, ranking, excluded
    )


@pytest.mark.parametrize("block_rows", [10_000, 64], ids=["broadcast", "cells"])
@pytest.mark.parametrize(
    "ranking, shape, exclude",
    [
        (Ranking(7), "plain", False),
        (Ranking(7), "copies", True),
        (Ranking(7), "coarse", False),
        (Ranking(50), "long tail", False),
        (Ranking(7, single_precision=True), "signed", True),
        (Ranking(7, cosine=True), "copies", False),
        (Ranking(7, cosine=True), "coarse", True),
    ],
)
def test_distributed_search_equals_brute_force(
    spark, ranking, shape, exclude, block_rows
):
    rng = np.random.default_rng(3)
    queries, targets = (
        make_vectors(rng, count, shape, ranking.cosine) for count in (200, 700)
    )
    excluded = make_exclusions(rng, queries[0], targets[0]) if exclude else {}
    pairs = [
        (query, target)
        for query, excluded_ids in excluded.items()
        for target in excluded_ids
    ]
    edge_case_pairs = [
        (None, int(targets[0][0])),
        (int(queries[0][2]), None),
        (int(queries[0][2]), 1),
        *pairs[:9],
    ]
    matches_df = top_matches(
        spark.createDataFrame(to_vector_table(queries)),
        spark.createDataFrame(to_vector_table(targets)),
        ranking,
        (
            spark.createDataFrame(pairs + edge_case_pairs, "id bigint, match_id bigint")
            if exclude
            else None
        ),
        block_rows,
    )
    assert matches_by_id(matches_df.toArrow()) == brute_force_top_k(
        queries, targets, ranking, excluded
    )
    assert ("CoGroups" in physical_plan(matches_df)) == (block_rows == 64)


@pytest.mark.parametrize("k, needs_cells", [(3, False), (30, True)])
def test_largest_norm_targets_resolve_small_k_without_cogroup(spark, k, needs_cells):
    rng = np.random.default_rng(5)
    queries = make_vectors(rng, 200, "plain", False)
    targets = make_vectors(rng, 700, "long tail", False)
    tagged_df = spark.createDataFrame(
        to_vector_table(queries).append_column("tag", pa.array(-queries[0]))
    )
    matches_df = top_matches(
        tagged_df,
        spark.createDataFrame(to_vector_table(targets)),
        Ranking(k),
        block_rows=64,
        carry=["tag"],
    )
    table = matches_df.toArrow()
    assert matches_by_id(table) == brute_force_top_k(queries, targets, Ranking(k), {})
    assert (table["tag"].to_numpy() == -table["id"].to_numpy()).all()
    assert ("CoGroups" in physical_plan(matches_df)) == needs_cells


def test_empty_queries_or_targets_return_no_rows(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 2.0])], "id bigint, features array<float>"
    )
    assert top_matches(vectors_df, vectors_df.limit(0), Ranking(3)).count() == 0
    assert top_matches(vectors_df.limit(0), vectors_df, Ranking(3)).count() == 0


def test_k_must_be_positive(spark):
    vectors_df = spark.createDataFrame([(1, [1.0])], "id bigint, features array<float>")
    with pytest.raises(ValueError, match="k must"):
        top_matches(vectors_df, vectors_df, Ranking(0))
