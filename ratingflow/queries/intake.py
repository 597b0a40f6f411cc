"""Queries on requests and submitted reviews."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import intake
from ratingflow.plans import intake as jobs
from ratingflow.queries.common import (
    ACCEPTED_REVIEWS,
    CUISINE_MENU,
    PARSED_REQUESTS,
    STARTER_RATINGS,
    TYPED_SUBMISSIONS,
    USABLE_RATINGS,
    load_valid_requests,
    create_log_copy,
)
from ratingflow.sources.rating_log import read_ratings
from ratingflow.sources.scratch import new_scratch_path
from ratingflow.sources.tables import (
    CATALOG,
    ONBOARDING,
    RATINGS,
    REQUESTS,
    SUBMISSIONS,
)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid requests with their parsed preferences, candidate count and cuisines."""
    return load_valid_requests(spark, data_dir).drop("requested_at")


PARSE_REQUESTS_SQL = f"SELECT * EXCLUDE (requested_at) FROM {PARSED_REQUESTS}"


def parse_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate submitted reviews, dropping declined and unparsable submissions."""
    return intake.accepted_submissions(SUBMISSIONS.load(spark, data_dir))


PARSE_SUBMISSIONS_SQL = f"SELECT * EXCLUDE (has_review) FROM {ACCEPTED_REVIEWS}"


def cuisine_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new-user requests per cuisine and the starter ratings they add to the log."""
    return intake.cuisine_demand(
        load_valid_requests(spark, data_dir), ONBOARDING.load(spark, data_dir)
    )


CUISINE_DEMAND_SQL = f"""
    SELECT menu.cuisine, count(request_id) AS request_count, count(DISTINCT user_id) AS user_count,
           count(*) FILTER (spicy_pref = 2) AS no_spice_requests,
           count(request_id) * (SELECT count(recipe_id) FROM onboarding_recipes o
                                WHERE o.cuisine = menu.cuisine AND isfinite(sum_of_average_rating)
                               ) AS starter_ratings
    FROM (SELECT unnest({CUISINE_MENU}) AS cuisine) menu
    LEFT JOIN {PARSED_REQUESTS} ON list_contains(cuisines, menu.cuisine)
    GROUP BY menu.cuisine"""


def append_starter_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append starter ratings for new-user requests to a copy of the log and return the appended ratings."""
    log_path = create_log_copy(spark, data_dir)
    return jobs.add_starter_ratings(
        spark, REQUESTS.path(data_dir), ONBOARDING.path(data_dir), log_path
    )["starter_ratings"]


APPEND_STARTER_RATINGS_SQL = f"SELECT * FROM {STARTER_RATINGS}"


def append_submitted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append submitted reviews to a copy of the log and return the updated log."""
    log_path = create_log_copy(spark, data_dir)
    jobs.add_submitted_reviews(spark, SUBMISSIONS.path(data_dir), log_path)
    return read_ratings(spark, log_path)


APPEND_SUBMITTED_REVIEWS_SQL = f"""
    SELECT * FROM interactions UNION ALL SELECT user_id, recipe_id, rating FROM {ACCEPTED_REVIEWS}"""


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission with its validation status: ``accepted`` or a rejection reason."""
    output_path = new_scratch_path(spark, "screened")
    return jobs.screen_submissions(
        spark, SUBMISSIONS.path(data_dir), CATALOG.path(data_dir), output_path
    )["statuses"]


VALIDATE_SUBMISSIONS_SQL = f"""
    SELECT submission_id, user_id, recipe_id, rating,
           CASE WHEN NOT has_review THEN 'declined'
                WHEN user_id IS NULL OR recipe_id IS NULL OR rating IS NULL THEN 'unparsable'
                WHEN rating < 1 OR rating > 5 THEN 'out_of_range'
                WHEN recipe_id IN (SELECT recipe_id FROM recipes) THEN 'accepted'
                ELSE 'unknown_recipe' END AS status
    FROM {TYPED_SUBMISSIONS}"""


def upsert_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert submissions in batches and return the current rating for each user-recipe pair."""
    input_paths = RATINGS.path(data_dir), SUBMISSIONS.path(data_dir)
    return jobs.update_current_ratings(
        spark, *input_paths, new_scratch_path(spark, "current-ratings")
    )["current_ratings"]


UPSERT_CURRENT_RATINGS_SQL = f"""
    SELECT user_id, recipe_id, coalesce(rating, logged) AS rating, submission_id
    FROM (SELECT user_id, recipe_id, avg(rating) AS logged FROM {USABLE_RATINGS} GROUP BY ALL)
    FULL JOIN (FROM {ACCEPTED_REVIEWS} QUALIFY row_number() OVER (
                   PARTITION BY user_id, recipe_id ORDER BY submitted_at DESC, submission_id DESC) = 1)
    USING (user_id, recipe_id)"""


def assign_new_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an unused ID to each new user whose ID is missing or is the shared placeholder."""
    requests_path = REQUESTS.path(data_dir)
    log_path = RATINGS.path(data_dir)
    return jobs.assign_newcomer_ids(
        spark, requests_path, log_path, data_dir, new_scratch_path(spark, "assignments")
    )["assignments"]
