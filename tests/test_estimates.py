"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratingflow.operators.profiling import profile_ratings
from ratingflow.queries import profiling, scoring
from ratingflow.queries.common import CLEAN_EXPORT
from ratingflow.sources.rating_log import ratings_from_rows
from tests.brute_force import fetch, load_vectors


def sorted_key_counts(data_dir, key):
    return sorted(
        Counter(
            fetch(data_dir, f"SELECT {key} FROM interactions WHERE {key} IS NOT NULL")
        ).values()
    )


def counts_within_rank_tolerance(counts, pct):
    min_rank = len(counts) * (pct - 1) // 100
    max_rank = math.ceil(len(counts) * (pct + 1) / 100)
    return counts[max(min_rank, 1) - 1 : max_rank]


def lists_by_owner(result):
    matches_by_query = defaultdict(list)
    for query_id, rank, match_id, score in sorted(
        zip(*result.toArrow().to_pydict().values())
    ):
        matches_by_query[query_id].append((match_id, score))
        assert rank == len(matches_by_query[query_id])
    return matches_by_query


def test_profile_averages_over_rows_and_does_not_interpolate_the_median(spark):
    raters = {
        (10, 5): [1, 2, 3, 4, 5, 6],
        (11, 4): [1, 1, 2, 3, 4],
        (12, 3): [1, 2, 3, 4],
        (13, 1): [7],
    }
    ratings = ratings_from_rows(
        spark,
        [
            (user, *recipe_rating)
            for recipe_rating, users in raters.items()
            for user in users
        ],
    )
    assert tuple(profile_ratings(ratings, relative_error=0).first()) == (
        16,
        4,
        7,
        3.9375,
        4.0,
        4,
    )


def test_profile_is_exact_except_for_median(spark, either_dir):
    *stats, median = profiling.profile_rating_log(spark, either_dir).first()
    assert stats == pytest.approx(
        fetch(either_dir, profiling.PROFILE_RATINGS_SQL)[0][:-1]
    )
    assert median in counts_within_rank_tolerance(
        sorted_key_counts(either_dir, "recipe_id"), 50
    )


def test_quantiles_are_observed_counts_within_rank_tolerance(spark, either_dir):
    rows = profiling.approx_review_count_quantiles(spark, either_dir).collect()
    counts = {
        side: sorted_key_counts(either_dir, f"{side}_id") for side in ("user", "recipe")
    }
    assert len({row[:2] for row in rows}) == len(rows) == 12
    for side, pct, count in rows:
        assert count in counts_within_rank_tolerance(counts[side], pct)


def test_quantiles_are_null_for_empty_input(spark, empty_dir):
    assert [
        row[2]
        for row in profiling.approx_review_count_quantiles(spark, empty_dir).collect()
    ] == [None] * 12


def test_distinct_estimates_are_within_five_percent(spark, either_dir):
    exact = fetch(
        either_dir,
        f"""SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT recipe_id)
            FROM (SELECT *, unnest([strftime(review_date, '%Y-%m'), strftime(review_date, '%Y'), 'all']) AS period
                  FROM {CLEAN_EXPORT} WHERE review_date IS NOT NULL)
            GROUP BY period ORDER BY period""",
    )
    estimates = sorted(profiling.approx_distinct_by_period(spark, either_dir).collect())
    for estimate, expected in zip(estimates, exact, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_top_recipes_meet_score_and_recall_bounds(spark, either_dir):
    users, recipes = (
        load_vectors(either_dir, table) for table in ("user_factors", "item_factors")
    )
    matrix = np.array(list(recipes.values()))
    recommendations = lists_by_owner(
        scoring.approx_top_recipes_per_user(spark, either_dir)
    )
    assert recommendations.keys() == users.keys()
    top_k_hits = []
    for user, entries in recommendations.items():
        exact_top_scores = np.sort(matrix @ users[user])[::-1][:20]
        scores = np.array([score for _, score in entries])
        assert len(dict(entries)) == 20
        assert entries == sorted(entries, key=lambda entry: (-entry[1], entry[0]))
        assert np.allclose(
            scores, [recipes[recipe] @ users[user] for recipe, _ in entries], rtol=1e-12
        )
        assert (scores >= 0.95 * exact_top_scores).all()
        top_k_hits += list(scores >= exact_top_scores[-1])
    assert np.mean(top_k_hits) >= 0.9


def test_approx_similar_users_meet_similarity_and_recall_bounds(spark, either_dir):
    users = {
        user: v / np.linalg.norm(v)
        for user, v in load_vectors(either_dir, "user_factors").items()
        if v.any()
    }
    matrix = np.array(list(users.values()))
    neighbours = lists_by_owner(scoring.approx_similar_users(spark, either_dir))
    assert neighbours.keys() == users.keys()
    similarity_gaps = []
    for user, entries in neighbours.items():
        tenth_best = np.sort(matrix @ users[user])[-11]
        cosines = np.array([cosine for _, cosine in entries])
        assert len(dict(entries).keys() - {user}) == len(entries) == 10
        assert (np.diff(cosines) <= 0).all()
        assert np.allclose(
            cosines,
            [users[neighbour] @ users[user] for neighbour, _ in entries],
            rtol=1e-12,
        )
        similarity_gaps += list(tenth_best - cosines)
    assert max(similarity_gaps) <= 0.05
    assert np.mean(np.array(similarity_gaps) <= 1e-6) >= 0.9
