"""Test deterministic model fits against brute-force references."""

import numpy as np
import pytest

from ratingflow.kernels import least_squares
from ratingflow.queries import streams
from ratingflow.queries.common import ACCEPTED_REVIEWS, ELIGIBLE_RATINGS, USABLE_RATINGS
from ratingflow.sources.tables import RATINGS
from tests.brute_force import fit_nonnegative_vectors, fetch, load_vectors


def fetch_eligible_ratings(data_dir):
    return fetch(data_dir, f"SELECT user_id, recipe_id, rating FROM {ELIGIBLE_RATINGS}")


def key_by_recipe(ratings):
    return [(recipe, user, rating) for user, recipe, rating in ratings]


def assert_fitted(rows, expected):
    assert sorted(row[0] for row in rows) == sorted(expected)
    for row in rows:
        count, vector = expected[row[0]]
        assert row["rating_count"] == count
        assert np.allclose(row[-5:], vector, atol=1e-6)


def expected_warm_start_vectors(data_dir, iterations):
    ratings = fetch_eligible_ratings(data_dir)
    stored_vectors = load_vectors(data_dir, "user_factors")
    users = {user: stored_vectors.get(user, np.ones(5)) for user, _, _ in ratings}
    for _ in range(iterations):
        recipes = {
            recipe: fit[1]
            for recipe, fit in fit_nonnegative_vectors(
                key_by_recipe(ratings), users
            ).items()
        }
        users = {
            user: fit[1]
            for user, fit in fit_nonnegative_vectors(ratings, recipes).items()
        }
    return {("user", key): v for key, v in users.items()} | {
        ("recipe", key): v for key, v in recipes.items()
    }


def assert_same_vectors(actual, expected):
    assert actual.keys() == expected.keys()
    assert np.allclose(
        [actual[key] for key in expected], list(expected.values()), atol=1e-5
    )


@pytest.mark.parametrize(
    "rank, reg, block_steps", [(1, 0.15, 8), (5, 0.15, 8), (5, 1e-4, 0), (8, 0.01, 8)]
)
def test_solver_finds_optimal_nonnegative_solution(monkeypatch, rank, reg, block_steps):
    monkeypatch.setattr(least_squares, "_BLOCK_STEPS", block_steps)
    rng = np.random.default_rng(4)
    fixed_factors = rng.normal(size=(300, 3, rank)) * (rng.random((300, 3, rank)) > 0.2)
    ratings = rng.integers(-2, 6, (300, 3)).astype(float)
    fixed_factors[0], ratings[1] = 0, 0
    upper_indices = np.triu_indices(rank)
    normal_equations = np.array(
        [
            [*(y.T @ y)[upper_indices], *(y.T @ r)]
            for y, r in zip(fixed_factors, ratings)
        ]
    )
    triples = [(key, (key, i), ratings[key, i]) for key, i in np.ndindex(ratings.shape)]
    expected = fit_nonnegative_vectors(
        triples, {index: fixed_factors[index] for _, index, _ in triples}, reg
    )
    actual = least_squares.solve_packed(
        normal_equations, np.full(300, 3 * reg), rank, nonnegative=True
    )
    assert np.allclose(actual, [vector for _, vector in expected.values()], atol=1e-6)


def test_streamed_reviews_refresh_reviewer_vectors(spark, either_dir):
    recipes = load_vectors(either_dir, "item_factors")
    reviews = fetch(
        either_dir, f"SELECT user_id, recipe_id, rating FROM {ACCEPTED_REVIEWS}"
    )
    reviewers = {user for user, recipe, _ in reviews if recipe in recipes}
    reviewer_ratings = [
        row
        for row in reviews + fetch(either_dir, f"FROM {USABLE_RATINGS}")
        if row[0] in reviewers
    ]
    assert_fitted(
        streams.stream_refresh_user_vectors(spark, either_dir).collect(),
        fit_nonnegative_vectors(reviewer_ratings, recipes),
    )
