"""Filter ratings for training and split them into train and test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, rand, when

from ratingflow.config import MIN_REVIEWS, SEED, TRAIN_FRACTION
from ratingflow.functions.ratings import is_finite, pair_bucket
from ratingflow.operators.skew import join_aggregate, repartition_small_input
from ratingflow.sources.scratch import new_scratch_path, write_and_read


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating. Duplicates and out-of-range ratings are retained."""
    return ratings.filter(
        col("user_id").isNotNull()
        & col("recipe_id").isNotNull()
        & is_finite(col("rating"))
    )


def count_reviews_per_recipe(ratings: DataFrame) -> DataFrame:
    """Return ``(recipe_id, num_reviews)``, counting rows rather than distinct users."""
    return ratings.groupBy("recipe_id").agg(count("*").alias("num_reviews"))


def popular_recipes(ratings: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Return ``(recipe_id, num_reviews)`` for recipes with at least ``min_reviews`` rows."""
    return count_reviews_per_recipe(ratings).filter(col("num_reviews") >= min_reviews)


def count_popular_recipes(
    ratings: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return a single row with the number of popular recipes."""
    return popular_recipes(ratings, min_reviews).agg(
        count("*").alias("popular_recipes")
    )


def filter_popular(ratings: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Keep rows whose recipe has at least ``min_reviews`` reviews. No threshold is applied to users."""
    return join_aggregate(
        ratings, popular_recipes(ratings, min_reviews), "recipe_id", "left_semi"
    ).select(*ratings.columns)


def filter_popular_with_counts(
    ratings: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the same rows as ``filter_popular``, adding each recipe's ``num_reviews``."""
    return join_aggregate(
        ratings, popular_recipes(ratings, min_reviews), "recipe_id"
    ).select(*ratings.columns, "num_reviews")


def filter_eligible_ratings(
    ratings: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the training input: valid ratings for recipes with at least ``min_reviews`` valid ratings."""
    return filter_popular(filter_valid_ratings(ratings), min_reviews)


def materialize_ratings(
    ratings: DataFrame,
    read_session: SparkSession | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write ratings to scratch storage, in at least one file per core, and read them back for repeated scans.

    The result is bound to ``read_session``, which defaults to the input's session. ``path`` must not already exist.
    """
    spark = ratings.sparkSession
    repartitioned = repartition_small_input(
        ratings.select("user_id", "recipe_id", "rating"), "user_id", "recipe_id"
    )
    return write_and_read(
        read_session or spark, repartitioned, path or new_scratch_path(spark, "table")
    )


def split_by_pair(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``bucket`` from 0 to 99 and a train/test ``split``, both determined by the user and recipe ids.

    The split is reproducible on any cluster, and duplicate pairs cannot leak from the training set into the test set.
    """
    is_train = col("bucket") < round(100 * _validate_train_fraction(train_fraction))
    bucketed = ratings.withColumn("bucket", pair_bucket(100, seed))
    return bucketed.withColumn("split", when(is_train, "train").otherwise("test"))


def split_at_random(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a random train/test ``split``, assigned independently to each row.

    The assignment depends on row order, so materialize the result before reading the train and test sets.
    """
    return ratings.withColumn(
        "split",
        when(rand(seed) < _validate_train_fraction(train_fraction), "train").otherwise(
            "test"
        ),
    )


def get_train_test_sets(split_ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets without the ``bucket`` and ``split`` columns."""
    train, test = (
        split_ratings.filter(col("split") == split).drop("bucket", "split")
        for split in ("train", "test")
    )
    return train, test


def _validate_train_fraction(train_fraction: float) -> float:
    if not 0 < train_fraction <= 1:
        raise ValueError(
            f"train_fraction must be above 0 and at most 1, not {train_fraction}"
        )
    return train_fraction
