"""Exact statistics of the rating log.

All aggregations run map-side first, so a hot user or recipe key adds one row per task to a shuffle.
Distinct values are counted by grouping on the (key, value) pair, which also spreads hot keys across partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    rint,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from ratingflow.config import (
    MAX_RATING,
    RECOMMENDATION_COUNT,
    MIN_RATING,
    MIN_REVIEWS,
    SIDE_KEYS,
)
from ratingflow.functions.ratings import is_finite, total
from ratingflow.operators.selection import (
    count_reviews_per_recipe,
    filter_valid_ratings,
)
from ratingflow.operators.skew import aggregate_small_groups, join_aggregate
from ratingflow.sources.scratch import materialize

SWEEP_THRESHOLDS = (1, 2, 3, 5, 10, 20, 50, 100)


def count_rows_per_id(log: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return ``(id, rows)`` and any additional aggregates for each non-null value of ``key``."""
    non_null_df = log.filter(col(key).isNotNull())
    return non_null_df.groupBy(col(key).alias("id")).agg(
        count("*").alias("rows"), *aggregates
    )


def summarise_users_and_recipes(log: DataFrame, *aggregates: Column) -> DataFrame:
    """Apply ``aggregates`` to the ``count_rows_per_id`` output, returning one row per ``side`` (user and recipe)."""
    users, recipes = (
        count_rows_per_id(log, key).agg(lit(side).alias("side"), *aggregates)
        for side, key in SIDE_KEYS.items()
    )
    return users.union(recipes)


def _median_row_count(relative_error: float) -> Column:
    """Return the discrete median of the row counts, within the given relative rank error.

    The exact version stores a frequency per distinct count, and n rows yield at most sqrt(2n) distinct counts.
    """
    if relative_error == 0:
        return expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY `rows`)").cast(
            "bigint"
        )
    return percentile_approx("rows", 0.5, math.ceil(4 / relative_error))


def profile_ratings(log: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Return one row with review, recipe and user counts, mean rating, and mean and median reviews per recipe.

    Non-finite ratings are treated as missing. They are excluded from the means, but not from the median.
    """
    rating = when(is_finite(col("rating")), col("rating"))
    recipe_totals = log.groupBy("recipe_id").agg(
        count("*").alias("all_rows"),
        count(rating).alias("rated"),
        F.sum(rating).alias("stars"),
    )
    has_id = col("recipe_id").isNotNull()
    recipe_summary = recipe_totals.withColumn(
        "rows", when(has_id, col("all_rows"))
    ).agg(
        total("all_rows").alias("review_count"),
        count("rows").alias("recipe_count"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"),
        avg(when(has_id, col("rated"))).alias("mean_reviews_per_recipe"),
        _median_row_count(relative_error).alias("median_reviews_per_recipe"),
    )
    metrics = recipe_summary.unionByName(
        log.agg(count_distinct("user_id").alias("user_count")), True
    )
    column_order = [
        *recipe_summary.columns[:2],
        "user_count",
        *recipe_summary.columns[2:],
    ]
    return metrics.agg(*[F.max(name).alias(name) for name in column_order])


def review_count_summary(log: DataFrame) -> DataFrame:
    """Compute the exact mean, median and maximum row count per user and per recipe."""
    return summarise_users_and_recipes(
        log,
        count("*").alias("id_count"),
        avg("rows").alias("mean_reviews"),
        _median_row_count(0).alias("median_reviews"),
        F.max("rows").alias("max_reviews"),
        count_if(col("rows") == 1).alias("single_review_ids"),
    )


def get_most_reviewed_recipes(
    log: DataFrame, raw_recipes: DataFrame, n: int = RECOMMENDATION_COUNT
) -> DataFrame:
    """Return the top ``n`` recipes by row count with their names from ``raw_recipes``, breaking ties by lowest id."""
    top_n = count_rows_per_id(log, "recipe_id").orderBy(desc("rows"), "id").limit(n)
    sorted_recipes = sort_array(collect_list(struct(-col("rows"), "id", "rows")))
    ranked = (
        top_n.agg(sorted_recipes.alias("chart"))
        .select(posexplode("chart"))
        .select(col("pos") + 1, "col.id", "col.rows")
        .toDF("pos", "recipe_id", "review_count")
    )
    rank_lookup = broadcast(ranked.withColumn("id", col("recipe_id").cast("string")))
    with_names = raw_recipes.join(rank_lookup, "id").select(*ranked.columns, "name")
    return (
        with_names.unionByName(ranked, True)
        .groupBy(*ranked.columns)
        .agg(F.min("name").alias("name"))
    )


def recipe_stats(log: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Summarise valid ratings per recipe and flag recipes with enough ratings for training."""
    return (
        filter_valid_ratings(log)
        .groupBy("recipe_id")
        .agg(
            count("*").alias("num_reviews"),
            count_distinct("user_id").alias("num_users"),
            avg("rating").alias("mean_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            (count("*") >= min_reviews).alias("is_popular"),
        )
    )


def user_stats(log: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Summarise valid ratings per user, alongside the mean rating of the same recipes across all users."""
    ratings = filter_valid_ratings(log)
    recipe_metrics = ratings.groupBy("recipe_id").agg(
        avg("rating").alias("recipe_mean"),
        (count("*") >= min_reviews).alias("is_popular"),
    )
    return (
        join_aggregate(ratings, recipe_metrics, "recipe_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("num_reviews"),
            count_distinct("recipe_id").alias("num_recipes"),
            avg("rating").alias("mean_rating"),
            avg("recipe_mean").alias("crowd_rating"),
            count_if("is_popular").alias("popular_reviews"),
        )
    )


def rating_distribution(log: DataFrame) -> DataFrame:
    """Count rows per whole-star bucket, with separate buckets for missing, zero and out-of-range ratings."""
    rating = when(is_finite(col("rating")), col("rating"))
    bucket = (
        when(rating.isNull(), "missing")
        .when(rating == 0, "zero")
        .when(rating.between(MIN_RATING, MAX_RATING), floor(rating).cast("string"))
        .otherwise("out_of_range")
    )
    buckets = log.groupBy(bucket.alias("bucket")).agg(
        count("*").alias("row_count"),
        count_if(rating != rint(rating)).alias("fractional_rows"),
    )
    return (
        buckets.agg(
            collect_list(struct("*")).alias("buckets"),
            F.sum("row_count").alias("all_rows"),
        )
        .select(inline("buckets"), "all_rows")
        .select(*buckets.columns, (col("row_count") / col("all_rows")).alias("share"))
    )


def find_duplicate_pairs(log: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Find duplicate user-recipe pairs and flag recipes that reach ``min_reviews`` only because of duplicates."""
    ratings = filter_valid_ratings(log)
    pairs = aggregate_small_groups(
        ratings,
        ["user_id", "recipe_id"],
        count("*").alias("row_count"),
        count_distinct("rating").alias("distinct_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    duplicates = materialize(pairs.filter(col("row_count") > 1))
    # Derive distinct users per recipe as rows minus duplicates to avoid shuffling every pair again.
    dup_counts = duplicates.groupBy("recipe_id").agg(
        F.sum(col("row_count") - 1).alias("repeats")
    )
    is_inflated = (col("num_reviews") >= min_reviews) & (
        col("num_reviews") - col("repeats") < min_reviews
    )
    flags = (
        count_reviews_per_recipe(ratings)
        .join(dup_counts, "recipe_id")
        .withColumn("popular_by_repeats", is_inflated)
    )
    return join_aggregate(duplicates, flags, "recipe_id").select(
        *pairs.columns, "popular_by_repeats"
    )


def threshold_sweep(
    log: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the recipes, ratings and users retained for training at each minimum review threshold."""
    ratings = filter_valid_ratings(log)
    counts = count_reviews_per_recipe(ratings)
    users = (
        join_aggregate(ratings, counts, "recipe_id")
        .groupBy("user_id")
        .agg(F.max("num_reviews").alias("reach"))
    )
    recipes = ratings.groupBy("recipe_id").agg(
        count("*").alias("reach"), count_distinct("user_id").alias("pairs")
    )
    # A user is retained if their most reviewed recipe is. ``pairs`` is non-null only for recipe rows.
    entities = recipes.select("reach", "pairs").unionByName(users.select("reach"), True)
    is_recipe = col("pairs").isNotNull()

    def build_metrics(threshold: int) -> Column:
        is_retained = col("reach") >= threshold
        recipe_count = count_if(is_retained & is_recipe)
        user_count = count_if(is_retained & ~is_recipe)
        density = try_divide(
            F.sum(when(is_retained, col("pairs"))),
            user_count.cast("double") * recipe_count,
        )
        return struct(
            lit(threshold).alias("min_reviews"),
            recipe_count.alias("recipe_count"),
            total(when(is_retained & is_recipe, col("reach"))).alias("rating_count"),
            user_count.alias("user_count"),
            density.alias("density"),
        )

    return entities.agg(
        array(*map(build_metrics, thresholds)).alias("outcomes")
    ).select(inline("outcomes"))


def monthly_activity(dated_ratings: DataFrame) -> DataFrame:
    """Compute rating statistics and the number of first-time users for each calendar month."""
    monthly_totals = (
        dated_ratings.select(trunc("review_date", "month").alias("review_month"), "*")
        .unpivot(["review_month", "rating"], ["user_id", "recipe_id"], "side", "id")
        .groupBy("side", "id", "review_month")
        .agg(count("*").alias("rows"), F.sum("rating").alias("stars"))
        .withColumn(
            "first_month", F.min("review_month").over(Window.partitionBy("side", "id"))
        )
    )
    is_user = col("side") == "user_id"
    return monthly_totals.groupBy("review_month").agg(
        F.sum(when(is_user, col("rows"))).alias("review_count"),
        count_if(is_user).alias("user_count"),
        count_if(~is_user).alias("recipe_count"),
        count_if(is_user & (col("review_month") == col("first_month"))).alias(
            "first_time_users"
        ),
        (F.sum("stars") / F.sum("rows")).alias("mean_rating"),
    )


def diff_ratings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two multisets of ratings, counting each recipe's rows in both, only ``old_df`` and only ``new_df``."""
    combined = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    rating_counts = combined.groupBy("user_id", "recipe_id", "rating").agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    common_count = least("old", "new")
    return rating_counts.groupBy("recipe_id").agg(
        F.sum(common_count).alias("kept_rows"),
        F.sum(col("old") - common_count).alias("lost_rows"),
        F.sum(col("new") - common_count).alias("gained_rows"),
    )
