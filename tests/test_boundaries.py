"""Boundary tests using hand-written rows at and just beyond each threshold."""

from datetime import datetime, timedelta

from ratingflow.operators.profiling import get_most_reviewed_recipes
from ratingflow.operators.sketches import find_heavy_hitters
from ratingflow.operators.timeline import join_follow_up_reviews
from ratingflow.sources.rating_log import ratings_from_rows
from ratingflow.sources.tables import RAW_RECIPES
from tests.support import to_multiset


def test_id_at_exactly_half_a_percent_is_heavy_hitter(spark):
    users = [-1] * 5 + [-2] * 3 + list(range(992)) + [None] * 50
    ratings = ratings_from_rows(spark, [(user, None, 5) for user in users])
    assert to_multiset(find_heavy_hitters(ratings)) == to_multiset([("user", -1, 5)])


def test_top_n_breaks_cutoff_ties_by_lowest_id(spark):
    ratings = ratings_from_rows(
        spark, [(1, recipe, 5) for recipe in (9, 9, 9, 8, 8, -3, -3, 4, 4)]
    )
    names = spark.createDataFrame([("9", "stew")], RAW_RECIPES.schema)
    assert to_multiset(get_most_reviewed_recipes(ratings, names, 2)) == to_multiset(
        [(1, 9, 3, "stew"), (2, -3, 2, None)]
    )


def test_follow_up_join_includes_both_bounds_of_one_day_window(spark):
    requested_at = datetime(2024, 3, 1, 12)
    epsilon = timedelta(microseconds=1)
    day = timedelta(days=1)
    requests = spark.createDataFrame(
        [(1, requested_at, 7)],
        "request_id long, requested_at timestamp_ntz, user_id long",
    )
    reviews = spark.createDataFrame(
        [
            (i, requested_at + delay, 7, 1, 5.0)
            for i, delay in enumerate([-epsilon, 0 * epsilon, day, day + epsilon])
        ],
        "submission_id long, submitted_at timestamp_ntz, user_id long, recipe_id long, rating float",
    )
    matches = join_follow_up_reviews(requests, reviews).select(
        "submission_id", "delay_seconds"
    )
    assert to_multiset(matches) == to_multiset([(1, 0), (2, 86_400)])
