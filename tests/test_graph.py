"""Test k-core, connected components and co-occurrence against brute-force references."""

import random

import pytest

from ratingflow.operators import cooccurrence
from ratingflow.operators.graph import connected_components, dense_core
from ratingflow.queries.common import USABLE_RATINGS
from ratingflow.queries.profiling import rating_graph_components
from ratingflow.queries.scoring import ALSO_LIKED_RECIPES_SQL
from ratingflow.sources.tables import RATINGS
from tests import brute_force
from tests.awkward_tables import write_table
from tests.support import assert_matches_sql, to_multiset, shuffle_bytes_written


def write_and_read_ratings(spark, data_dir, rows):
    return RATINGS.read(spark, write_table(data_dir, RATINGS, rows))


def test_k_core_pruning_cascades_through_chain(spark, tmp_path):
    core = [(100, 100, 3.0)] * 5
    chain = [row for i in range(6) for row in [(i, i, 4.0)] * 3 + [(i + 1, i, 4.0)] * 2]
    assert to_multiset(
        dense_core(
            write_and_read_ratings(
                spark, tmp_path, [*core, *chain, *[(6, 100, 4.0)] * 3]
            )
        )
    ) == to_multiset(core)


def test_connected_components_match_brute_force(spark, either_dir):
    expected = brute_force.components(
        brute_force.fetch(either_dir, f"FROM {USABLE_RATINGS}")
    )
    assert len({row[2] for row in expected}) > 1
    assert to_multiset(rating_graph_components(spark, either_dir)) == to_multiset(
        expected
    )


def test_each_long_chain_forms_one_component(spark, tmp_path):
    recipes = random.Random(1).sample(range(10_000), 2000)
    rows = [
        (user, recipes[user + step], 5.0)
        for user in range(1999)
        if user != 1500
        for step in (0, 1)
    ]
    assert to_multiset(
        connected_components(write_and_read_ratings(spark, tmp_path, rows))
    ) == to_multiset(brute_force.components(rows))


def test_graph_operators_return_no_rows_for_empty_input(spark, empty_dir):
    ratings = RATINGS.load(spark, empty_dir)
    for operator in (dense_core, connected_components, cooccurrence.also_liked):
        assert operator(ratings).count() == 0


@pytest.mark.parametrize(
    "appetites, task_entries",
    [
        ([1.0], 10_000),
        ([1.0, 1.0], 200),
        ([0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.4, 0.3, 0.3, 0.2], 500),
    ],
)
def test_cooccurrence_counts_are_exact_with_skewed_users_and_recipes(
    spark, tmp_path, appetites, task_entries
):
    rng = random.Random(2)
    rows = [
        (user, rng.randrange(150), 5.0)
        for user in range(400)
        for _ in range(rng.randint(1, 4))
    ]
    rows += [(user, user % 2, 5.0) for user in range(400)]
    for user, like_probability in enumerate(appetites, 1000):
        rows += [
            (user, recipe, 4.0)
            for recipe in range(150)
            if rng.random() < like_probability
        ]
    result = cooccurrence.also_liked(
        write_and_read_ratings(spark, tmp_path, rows),
        band_recipes=8,
        task_entries=task_entries,
    )
    assert assert_matches_sql(result, ALSO_LIKED_RECIPES_SQL, str(tmp_path)) > 500


def test_shuffle_size_is_bounded_with_many_likes_per_user(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (user, recipe, 5.0)
        for user in range(1000)
        for recipe in rng.sample(range(200), 40)
    ]
    bytes_before = shuffle_bytes_written(spark)
    result = cooccurrence.also_liked(
        write_and_read_ratings(spark, tmp_path, rows), task_entries=10_000
    )
    assert assert_matches_sql(result, ALSO_LIKED_RECIPES_SQL, str(tmp_path)) == 2000
    assert shuffle_bytes_written(spark) - bytes_before < 100 * len(rows)
