"""Tests for train/test splits, trained model properties and held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from ratingflow.config import ModelSettings
from ratingflow.operators import selection
from ratingflow.operators.refit import AlternatingLeastSquares
from ratingflow.queries.common import ELIGIBLE_RATINGS
from ratingflow.sources.rating_log import ratings_from_rows
from ratingflow.sources.tables import RATINGS, RAW_REVIEWS
from tests.brute_force import fit_nonnegative_vectors, fetch
from tests.support import to_multiset

ELIGIBLE_RATINGS_QUERY = f"SELECT user_id, recipe_id, rating FROM {ELIGIBLE_RATINGS}"


def split_user_recipe_vectors(vectors_df):
    rows = vectors_df.collect()
    return (
        {key: np.array(v) for side, key, v in rows if side == target_side}
        for target_side in ("user", "recipe")
    )


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def drop_cold_start_rows(train, test):
    users = {row[0] for row in train}
    recipes = {row[1] for row in train}
    return [row for row in test if row[0] in users and row[1] in recipes]


def baseline_rmse(train, test):
    return rmse(
        np.array([row[2] for row in drop_cold_start_rows(train, test)])
        - np.mean([row[2] for row in train])
    )


def assert_user_vectors_are_optimal(ratings, users, recipes):
    assert users.keys() == {row[0] for row in ratings} and recipes.keys() == {
        row[1] for row in ratings
    }
    assert all(
        len(v) == 5 and np.isfinite(v).all() and (v >= 0).all()
        for v in [*users.values(), *recipes.values()]
    )
    assert all(
        np.allclose(users[user], fit[1], atol=1e-3)
        for user, fit in fit_nonnegative_vectors(ratings, recipes).items()
    )


def test_recipe_is_eligible_with_five_valid_ratings_even_from_one_user(spark):
    rows = (
        [(1, 10, 0.0)] * 5
        + [(user, 11, 5.0) for user in (1, 2, 3, 4, None)]
        + [(5, 11, math.nan)]
    )
    assert to_multiset(
        selection.filter_eligible_ratings(ratings_from_rows(spark, rows))
    ) == to_multiset(rows[:5])


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="train_fraction"):
        selection.split_at_random(spark.range(1), 80)
    with pytest.raises(ValueError, match="positive"):
        ModelSettings(reg=0)
