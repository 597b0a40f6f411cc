"""Batch scoring and monitoring queries for the stored model."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import evaluation, monitoring, scoring
from ratingflow.operators.cooccurrence import also_liked
from ratingflow.operators.intake import accepted_submissions
from ratingflow.operators.selection import filter_valid_ratings
from ratingflow.plans.serving import publish_top_recipes
from ratingflow.queries.common import (
    ACCEPTED_REVIEWS,
    ALL_SCORES,
    ELIGIBLE_RATINGS,
    RANKED_SCORES,
    USABLE_RATINGS,
    dot_sql,
)
from ratingflow.sources.models import load_model
from ratingflow.sources.scratch import new_scratch_path
from ratingflow.sources.tables import RATINGS, RECIPE_FACTORS, SUBMISSIONS, USER_FACTORS


def top_recipes_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's top 20 recipes to a scratch path and read them back."""
    return publish_top_recipes(spark, data_dir, new_scratch_path(spark, "lists"))[
        "lists"
    ]


TOP_RECIPES_PER_USER_SQL = f"SELECT * FROM {RANKED_SCORES} WHERE pos <= 20"


def flatten_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored model's ``recommendations`` arrays into one row per entry, with float scores."""
    return scoring.flatten_recommendations(
        scoring.recommend(load_model(spark, data_dir))
    )


FLATTEN_RECOMMENDATIONS_SQL = f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating::FLOAT DESC, recipe_id)::INT AS pos,
           recipe_id, rating::FLOAT AS rating
    FROM {ALL_SCORES} QUALIFY pos <= 20"""


def approx_top_recipes_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 recipes without scoring all user-recipe pairs.

    Uses exact pruning because it is as fast as an approximate search.
    """
    return scoring.top_recipes(load_model(spark, data_dir))


def top_unrated_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 recipes, excluding those they have already rated."""
    return scoring.top_recipes(
        load_model(spark, data_dir), rated=RATINGS.load(spark, data_dir)
    )


TOP_UNRATED_RECIPES_SQL = f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, recipe_id)::INT AS pos,
           recipe_id, rating
    FROM {ALL_SCORES} ANTI JOIN interactions USING (user_id, recipe_id) QUALIFY pos <= 20"""


def explain_top_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three unrated recipes, each explained by the most similar recipe the user liked."""
    model = load_model(spark, data_dir)
    ratings = RATINGS.load(spark, data_dir)
    return scoring.explain_suggestions(
        scoring.top_recipes(model, 3, rated=ratings),
        filter_valid_ratings(ratings),
        model,
    )


EXPLAIN_TOP_RECIPES_SQL = f"""
    WITH directed AS (SELECT *, sqrt({dot_sql("r", "r")}) AS size FROM item_factors r WHERE size > 0),
         suggested AS (FROM ({TOP_UNRATED_RECIPES_SQL}) WHERE pos <= 3)
    SELECT * FROM suggested LEFT JOIN (
        SELECT s.user_id, s.recipe_id, b.id AS because_of, {dot_sql("a", "b")} / (a.size * b.size) AS similarity
        FROM suggested s JOIN {USABLE_RATINGS} liked ON liked.user_id = s.user_id AND liked.rating >= 4
        JOIN directed a ON a.id = s.recipe_id JOIN directed b ON b.id = liked.recipe_id
        QUALIFY row_number() OVER (PARTITION BY s.user_id, s.recipe_id ORDER BY round(similarity, 9) DESC, b.id) = 1
    ) USING (user_id, recipe_id)"""


def top_users_per_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's top 20 users by predicted rating, excluding those who have already rated it."""
    return scoring.top_users(
        load_model(spark, data_dir), rated=RATINGS.load(spark, data_dir)
    )


TOP_USERS_PER_RECIPE_SQL = f"""
    SELECT recipe_id, row_number() OVER (PARTITION BY recipe_id ORDER BY rating DESC, user_id)::INT AS pos,
           user_id, rating
    FROM {ALL_SCORES} ANTI JOIN interactions USING (user_id, recipe_id) QUALIFY pos <= 20"""


def similar_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's ten nearest neighbours by cosine similarity of their latent factors."""
    return scoring.nearest_neighbours(RECIPE_FACTORS.load(spark, data_dir), "recipe_id")


SIMILAR_RECIPES_SQL = f"""
    WITH directed AS (SELECT *, sqrt({dot_sql("r", "r")}) AS size FROM item_factors r WHERE size > 0)
    SELECT recipe_id,
           row_number() OVER (PARTITION BY recipe_id ORDER BY round(similarity, 9) DESC, similar_id)::INT AS pos,
           similar_id, similarity
    FROM (SELECT a.id AS recipe_id, b.id AS similar_id, {dot_sql("a", "b")} / (a.size * b.size) AS similarity
          FROM directed a JOIN directed b ON a.id <> b.id)
    QUALIFY pos <= 10"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten nearest neighbours by cosine similarity of their latent factors."""
    return scoring.nearest_neighbours(USER_FACTORS.load(spark, data_dir), "user_id")


def also_liked_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related recipes per recipe, ranked by Jaccard similarity of the users who liked them."""
    return also_liked(filter_valid_ratings(RATINGS.load(spark, data_dir)))


ALSO_LIKED_RECIPES_SQL = f"""
    WITH likes AS (SELECT *, count(*) OVER (PARTITION BY recipe_id) AS fans
                   FROM (SELECT DISTINCT user_id, recipe_id FROM {USABLE_RATINGS} WHERE rating >= 4)
                   QUALIFY fans >= 5)
    SELECT recipe_id, row_number() OVER (PARTITION BY recipe_id ORDER BY jaccard DESC, other_id)::INT AS pos,
           other_id, shared_fans, jaccard
    FROM (SELECT a.recipe_id, b.recipe_id AS other_id, count(*) AS shared_fans,
                 count(*) / (a.fans + b.fans - count(*)) AS jaccard
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.recipe_id <> b.recipe_id
          GROUP BY a.recipe_id, b.recipe_id, a.fans, b.fans HAVING count(*) >= 2)
    QUALIFY pos <= 10"""


def score_logged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged ratings with their predictions, dropping users and recipes missing from the model."""
    return scoring.predict(RATINGS.load(spark, data_dir), load_model(spark, data_dir))


SCORE_LOGGED_RATINGS_SQL = f"""
    SELECT user_id, recipe_id, rating, {dot_sql("u", "r")} AS prediction
    FROM interactions JOIN user_factors u ON u.id = user_id JOIN item_factors r ON r.id = recipe_id"""


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE and MAE over all valid ratings it can score."""
    return evaluation.evaluate_predictions(
        filter_valid_ratings(score_logged_ratings(spark, data_dir))
    )


EVALUATE_PREDICTIONS_SQL = f"""
    SELECT count(*) AS scored_rows, sqrt(avg((prediction - rating) ** 2)) AS rmse,
           avg(abs(prediction - rating)) AS mae
    FROM ({SCORE_LOGGED_RATINGS_SQL}) WHERE isfinite(rating)"""


def stored_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's coverage and error on the rating log, overall and by user activity level."""
    return monitoring.error_by_activity(
        RATINGS.load(spark, data_dir), load_model(spark, data_dir)
    )


STORED_MODEL_ERROR_SQL = f"""
    SELECT coalesce(activity, 'all') AS band, count(*) AS row_count, count(score) AS scored_rows,
           sqrt(avg((score - rating) ** 2)) AS rmse, avg(abs(score - rating)) AS mae,
           avg(score) AS mean_score, avg(rating) FILTER (score IS NOT NULL) AS mean_rating
    FROM (SELECT rating, {dot_sql("u", "r")} AS score, count(*) OVER (PARTITION BY user_id) AS n,
                 CASE WHEN n = 1 THEN '1' WHEN n < 5 THEN '2-4' WHEN n < 20 THEN '5-19'
                      WHEN n < 100 THEN '20-99' ELSE '100+' END AS activity
          FROM {USABLE_RATINGS} LEFT JOIN user_factors u ON u.id = user_id
                                LEFT JOIN item_factors r ON r.id = recipe_id)
    GROUP BY ROLLUP (activity)"""


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and recipes that are covered, missing or stale in the stored model."""
    return monitoring.model_coverage(
        RATINGS.load(spark, data_dir), load_model(spark, data_dir)
    )


MODEL_COVERAGE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS side, status, count(id) AS id_count, coalesce(sum(n), 0)::BIGINT AS rating_count
    FROM (SELECT unnest(['covered', 'missing', 'stale']) AS status)
    LEFT JOIN (SELECT id, n, CASE WHEN n IS NULL THEN 'stale' WHEN features IS NULL THEN 'missing'
                                  ELSE 'covered' END AS status
               FROM (SELECT {entity}_id AS id, count(*) AS n FROM {ELIGIBLE_RATINGS} GROUP BY id)
               FULL JOIN {factors_table} USING (id)) USING (status)
    GROUP BY status"""
    for entity, factors_table in (("user", "user_factors"), ("recipe", "item_factors"))
)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG at 20 per user, using highly rated submissions as ground truth."""
    reviews = accepted_submissions(SUBMISSIONS.load(spark, data_dir))
    return monitoring.ranking_quality(reviews, load_model(spark, data_dir))


RANKING_QUALITY_SQL = f"""
    SELECT user_id, liked, hits, hits / 20 AS precision_at_20, hits / liked AS recall_at_20,
           gain / list_sum([1 / log2(i + 1) FOR i IN generate_series(1, least(liked, 20))]) AS ndcg_at_20
    FROM (SELECT user_id, count(*) AS liked, count(pos) AS hits, coalesce(sum(1 / log2(pos + 1)), 0) AS gain
          FROM (SELECT DISTINCT user_id, recipe_id FROM {ACCEPTED_REVIEWS} WHERE rating >= 4)
          LEFT JOIN ({TOP_RECIPES_PER_USER_SQL}) USING (user_id, recipe_id)
          WHERE user_id IN (SELECT id FROM user_factors) GROUP BY user_id)"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each recipe would be recommended, along with its review count."""
    return monitoring.compute_recipe_exposure(
        RATINGS.load(spark, data_dir), load_model(spark, data_dir)
    )


RECOMMENDATION_EXPOSURE_SQL = f"""
    SELECT id AS recipe_id, count(pos) AS list_count, count(*) FILTER (pos = 1) AS first_count,
           avg(pos) AS mean_pos, (SELECT count(*) FROM {USABLE_RATINGS} u WHERE u.recipe_id = id) AS num_reviews
    FROM item_factors LEFT JOIN ({TOP_RECIPES_PER_USER_SQL}) lists ON lists.recipe_id = id
    GROUP BY id"""
