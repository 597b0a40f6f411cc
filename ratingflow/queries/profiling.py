"""Queries that profile the rating log and the review history."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import cleaning, graph, profiling, sketches
from ratingflow.operators.selection import filter_valid_ratings
from ratingflow.plans import ingest
from ratingflow.queries.common import CLEAN_EXPORT, USABLE_RATINGS
from ratingflow.sources.scratch import new_scratch_path
from ratingflow.sources.tables import RATINGS, RAW_RECIPES, RAW_REVIEWS


def profile_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the rating log with an approximate median (at most 1% rank error)."""
    return ingest.profile_log(spark, RATINGS.path(data_dir))["profile"]


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the rating log with an exact median."""
    return profiling.profile_ratings(RATINGS.load(spark, data_dir), relative_error=0)


PROFILE_RATINGS_SQL = """
    WITH per_recipe AS (SELECT count(*) AS reviews, count(*) FILTER (isfinite(rating)) AS rated
                        FROM interactions WHERE recipe_id IS NOT NULL GROUP BY recipe_id)
    SELECT count(*) AS review_count, count(DISTINCT recipe_id) AS recipe_count,
           count(DISTINCT user_id) AS user_count, avg(rating) FILTER (isfinite(rating)) AS mean_rating,
           (SELECT avg(rated) FROM per_recipe) AS mean_reviews_per_recipe,
           (SELECT quantile_disc(reviews, 0.5) FROM per_recipe) AS median_reviews_per_recipe
    FROM interactions"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the 40 lowest valid ratings in the log, where anomalies are most likely to appear."""
    return cleaning.preview(
        filter_valid_ratings(RATINGS.load(spark, data_dir)),
        40,
        ["rating", "user_id", "recipe_id"],
    )


PREVIEW_SQL = (
    f"SELECT * FROM {USABLE_RATINGS} ORDER BY rating, user_id, recipe_id LIMIT 40"
)


def review_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median and maximum number of reviews per user and per recipe."""
    return profiling.review_count_summary(RATINGS.load(spark, data_dir))


REVIEW_COUNT_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS side, count(*) AS id_count, avg(n) AS mean_reviews,
           quantile_disc(n, 0.5) AS median_reviews, max(n) AS max_reviews,
           count(*) FILTER (n = 1) AS single_review_ids
    FROM (SELECT count(*) AS n FROM interactions WHERE {entity}_id IS NOT NULL GROUP BY {entity}_id)"""
    for entity in ("user", "recipe")
)


def most_reviewed_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most reviewed recipes with their names."""
    return profiling.get_most_reviewed_recipes(
        RATINGS.load(spark, data_dir), RAW_RECIPES.load(spark, data_dir)
    )


MOST_REVIEWED_RECIPES_SQL = """
    SELECT *, (SELECT min(name) FROM raw_recipes WHERE id = recipe_id::VARCHAR) AS name
    FROM (SELECT row_number() OVER (ORDER BY count(*) DESC, recipe_id)::INT AS pos, recipe_id,
                 count(*) AS review_count
          FROM interactions WHERE recipe_id IS NOT NULL GROUP BY recipe_id QUALIFY pos <= 20)"""


def recipe_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per recipe and flag recipes with enough reviews for training."""
    return profiling.recipe_stats(RATINGS.load(spark, data_dir))


RECIPE_RATING_STATS_SQL = f"""
    SELECT recipe_id, count(*) AS num_reviews, count(DISTINCT user_id) AS num_users,
           avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating,
           count(*) >= 5 AS is_popular
    FROM {USABLE_RATINGS} GROUP BY recipe_id"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity, mean rating and number of reviews eligible for training.

    Includes the overall mean rating of the same recipes for comparison.
    """
    return profiling.user_stats(RATINGS.load(spark, data_dir))


USER_RATING_STATS_SQL = f"""
    SELECT user_id, count(*) AS num_reviews, count(DISTINCT recipe_id) AS num_recipes,
           avg(rating) AS mean_rating, avg(crowd.mean_rating) AS crowd_rating,
           count(*) FILTER (is_popular) AS popular_reviews
    FROM {USABLE_RATINGS} JOIN ({RECIPE_RATING_STATS_SQL}) crowd USING (recipe_id) GROUP BY user_id"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of star ratings, with separate buckets for missing, zero and out-of-range values."""
    return profiling.rating_distribution(RATINGS.load(spark, data_dir))


RATING_DISTRIBUTION_SQL = """
    SELECT CASE WHEN rating IS NULL OR NOT isfinite(rating) THEN 'missing' WHEN rating = 0 THEN 'zero'
                WHEN rating BETWEEN 1 AND 5 THEN floor(rating)::INT::VARCHAR
                ELSE 'out_of_range' END AS bucket,
           count(*) AS row_count,
           count(*) FILTER (isfinite(rating) AND rating <> floor(rating)) AS fractional_rows,
           count(*) / (SELECT count(*) FROM interactions) AS share
    FROM interactions GROUP BY bucket"""


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user-recipe pairs, which inflate popularity and bias training."""
    return profiling.find_duplicate_pairs(RATINGS.load(spark, data_dir))


REPEATED_RATING_PAIRS_SQL = f"""
    SELECT user_id, recipe_id, count(*) AS row_count, count(DISTINCT rating) AS distinct_ratings,
           min(rating) AS min_rating, max(rating) AS max_rating,
           bool_or(is_popular AND num_users < 5) AS popular_by_repeats
    FROM {USABLE_RATINGS} JOIN ({RECIPE_RATING_STATS_SQL}) USING (recipe_id)
    GROUP BY user_id, recipe_id HAVING count(*) > 1"""


def popularity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recipes, ratings and users retained for training at each minimum review threshold."""
    return profiling.threshold_sweep(RATINGS.load(spark, data_dir))


POPULARITY_THRESHOLD_SWEEP_SQL = f"""
    SELECT min_reviews, count(DISTINCT recipe_id) AS recipe_count, count(rating) AS rating_count,
           count(DISTINCT user_id) AS user_count,
           count(DISTINCT (user_id, recipe_id)) / nullif(user_count * recipe_count, 0) AS density
    FROM (SELECT unnest([1, 2, 3, 5, 10, 20, 50, 100]) AS min_reviews)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY recipe_id) AS n FROM {USABLE_RATINGS}) ON n >= min_reviews
    GROUP BY min_reviews"""


def monthly_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review activity by month, using the dates in the raw export."""
    return profiling.monthly_activity(
        cleaning.clean_dated_ratings(RAW_REVIEWS.load(spark, data_dir))
    )


MONTHLY_REVIEW_ACTIVITY_SQL = f"""
    SELECT review_month, count(*) AS review_count, count(DISTINCT user_id) AS user_count,
           count(DISTINCT recipe_id) AS recipe_count,
           count(DISTINCT user_id) FILTER (review_date = first_date) AS first_time_users,
           avg(rating) AS mean_rating
    FROM (SELECT *, date_trunc('month', review_date)::DATE AS review_month,
                 min(review_date) OVER (PARTITION BY user_id) AS first_date
          FROM {CLEAN_EXPORT} WHERE review_date IS NOT NULL)
    GROUP BY review_month"""


def approx_review_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of reviews per user and per recipe to show their long-tailed distributions."""
    return sketches.review_count_quantiles(RATINGS.load(spark, data_dir))


def approx_distinct_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and recipe counts per month, per year and overall from stored summaries."""
    return ingest.summarise_periods(
        spark, RAW_REVIEWS.path(data_dir), new_scratch_path(spark, "summaries")
    )["periods"]


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and recipes with at least 0.5% of log rows, such as the shared new-user ID."""
    return sketches.find_heavy_hitters(RATINGS.load(spark, data_dir))


APPROX_HEAVY_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS side, {entity}_id AS id, count(*) AS row_estimate
    FROM interactions WHERE {entity}_id IS NOT NULL
    GROUP BY id HAVING 200 * count(*) >= (SELECT count({entity}_id) FROM interactions)"""
    for entity in ("user", "recipe")
)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the user-recipe graph. Predictions across components are not meaningful."""
    return graph.connected_components(
        filter_valid_ratings(RATINGS.load(spark, data_dir))
    )
