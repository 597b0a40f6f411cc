"""Tests for shuffle volume and disk usage during training, using synthetic ratings."""

import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ratingflow.config import ModelSettings
from ratingflow.kernels.arrays import pack, unpack
from ratingflow.operators import refit, selection
from ratingflow.sources.scratch import materialize
from ratingflow.sources.tables import RATINGS
from tests.awkward_tables import write_table
from tests.support import to_multiset, shuffle_bytes_written

NUM_ROWS = 60_000


@pytest.fixture
def log(tmp_path):
    columns = (
        np.random.default_rng(high).integers(1, high, NUM_ROWS).tolist()
        for high in (2000, 1000, 6)
    )
    return write_table(
        tmp_path,
        RATINGS,
        [(user, recipe, float(rating)) for user, recipe, rating in zip(*columns)],
    )


def test_materialize_ratings_cleans_up_shuffle_files(spark, log, nothing_is_small):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    ratings_df = selection.filter_eligible_ratings(RATINGS.read(spark, log))
    files_before = list_shuffle_files()
    selection.materialize_ratings(ratings_df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_pack_uses_one_bit_per_zero_and_is_lossless():
    vectors = np.maximum(np.random.default_rng(1).normal(size=(2000, 5)), 0)
    assert len(pack(vectors)) < 7.3 * np.count_nonzero(vectors) + vectors.size / 8
    for values in (
        vectors,
        np.array([-0.0, 0.0, np.nan, 5e-324]),
        np.int32([0, -1]),
        np.zeros(3),
        np.zeros(0),
    ):
        assert unpack(pack(values)).tobytes() == values.tobytes()


def test_rating_blocks_leave_no_shuffle_files_and_are_recomputed_after_eviction(
    spark, log
):
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    jsc = spark.sparkContext._jsc
    local_dirs = block_manager.diskBlockManager().localDirsString()

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    rdd_ids_before = set(jsc.getPersistentRDDs())
    with refit.AlternatingLeastSquares(
        RATINGS.read(spark, log), ModelSettings()
    ) as als:
        users_df = materialize(als.starting_users(None, lit([1.0] * 5)))
        scratch_files = als.facts.inputFiles()
        recipes_df = materialize(als.recipes_from(users_df))
        deadline = time.monotonic() + 10
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not list_shuffle_files() - files_before
        for rdd_id in set(jsc.getPersistentRDDs()) - rdd_ids_before:
            block_manager.master().removeRdd(rdd_id, True)
        assert sorted(materialize(als.recipes_from(users_df)).collect()) == sorted(
            recipes_df.collect()
        )
    assert not any(Path(file.removeprefix("file:")).exists() for file in scratch_files)


@pytest.fixture
def favourites(spark, tmp_path):
    """Return ratings from 6,000 users (10 each, across 40 recipes) and a vector for each recipe."""
    rng = np.random.default_rng(2)
    rows = [
        (i // 10, recipe, 1.0 + i % 5)
        for i, recipe in enumerate(rng.integers(40, size=NUM_ROWS).tolist())
    ]
    vectors_df = spark.createDataFrame(
        list(enumerate(rng.random((40, 5)).tolist())), "id long, features array<float>"
    )
    return RATINGS.read(spark, write_table(tmp_path, RATINGS, rows)), vectors_df


def test_popular_recipes_shuffle_partial_sums_instead_of_user_vectors(
    spark, favourites
):
    ratings_df, recipes_df = favourites
    with refit.AlternatingLeastSquares(
        ratings_df, ModelSettings(implicit=True, nonnegative=False)
    ) as als:
        bytes_before = shuffle_bytes_written(spark)
        assert materialize(als.recipes_after(recipes_df, 1)).count() == 40
        assert shuffle_bytes_written(spark) - bytes_before < 10 * 6000


def test_fitted_vectors_are_written_without_another_shuffle(spark, favourites):
    ratings_df, recipes_df = favourites
    with refit.AlternatingLeastSquares(ratings_df, ModelSettings()) as als:
        bytes_before = shuffle_bytes_written(spark)
        assert materialize(als.users_from(recipes_df)).count() == 6000
        assert shuffle_bytes_written(spark) - bytes_before < 10 * 6000


def test_user_equations_match_join_result_without_shuffling_ratings(spark, favourites):
    ratings_df, recipes_df = favourites
    ratings_df = ratings_df.union(ratings_df.withColumn("user_id", lit(-1)))
    joined_df = refit.join_fixed_factors(ratings_df, recipes_df, "recipe_id")
    with refit.AlternatingLeastSquares(ratings_df, ModelSettings()) as als:
        bytes_before = shuffle_bytes_written(spark)
        actual_df = materialize(als.user_equations(recipes_df))
        assert shuffle_bytes_written(spark) - bytes_before < NUM_ROWS
    expected_df = refit.normal_equations(joined_df, "user_id", ModelSettings())
    totals = np.zeros((2, 6001, 21))
    for total, equations_df in zip(totals, (actual_df, expected_df)):
        for user, count, sums in equations_df.collect():
            total[user] += [count, *sums]
    assert actual_df.dtypes == expected_df.dtypes and np.allclose(*totals, rtol=1e-10)


@pytest.fixture
def twelve_blocks(monkeypatch):
    monkeypatch.setattr(refit, "_RATINGS_PER_BLOCK", NUM_ROWS // 12)


def test_starting_users_returns_all_users_without_a_shuffle(spark, favourites):
    ratings_df, _ = favourites
    with refit.AlternatingLeastSquares(
        ratings_df.union(ratings_df.withColumn("user_id", lit(-1))), ModelSettings()
    ) as als:
        bytes_before = shuffle_bytes_written(spark)
        user_ids = to_multiset(als.starting_users(None, lit([1.0] * 5)).select("id"))
        assert shuffle_bytes_written(spark) == bytes_before
    assert user_ids == to_multiset((user,) for user in range(-1, 6000))
