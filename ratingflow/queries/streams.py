"""Queries that backfill the streaming jobs from a data directory and return their final state."""

import math

from pyspark.sql import DataFrame, SparkSession

from ratingflow.model import features_as_columns
from ratingflow.queries.common import (
    ACCEPTED_REVIEWS,
    PARSED_REQUESTS,
    STARTER_RATINGS,
    USABLE_RATINGS,
    create_log_copy,
)
from ratingflow.sources.deliveries import unpack_deliveries
from ratingflow.sources.models import load_model
from ratingflow.sources.scratch import new_scratch_path
from ratingflow.sources.tables import (
    CATALOG,
    ONBOARDING,
    RATINGS,
    REQUESTS,
    REVIEW_FILES,
    SUBMISSIONS,
    Table,
)
from ratingflow.streaming import activity, log_feeds, serving
from ratingflow.streaming.runner import replay

BACKFILL_BATCHES = 2

_ARRIVAL_COLUMNS = {REQUESTS.name: "requested_at", SUBMISSIONS.name: "received_at"}


def _prepare_backfill(spark: SparkSession, data_dir: str, *tables: Table) -> dict:
    """Replay the tables into new source directories and return the keyword arguments for a streaming job."""
    source_dirs = {table.name: new_scratch_path(spark, table.name) for table in tables}
    batch_sizes = [
        replay(
            table.load(spark, data_dir),
            _ARRIVAL_COLUMNS[table.name],
            source_dirs[table.name],
            BACKFILL_BATCHES,
        )
        for table in tables
    ]
    return {**source_dirs, "files_per_batch": max(batch_sizes)}


def stream_review_files_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered review files into a new rating log and return its contents."""
    source_dir, file_count = unpack_deliveries(REVIEW_FILES.load(spark, data_dir))
    files_per_batch = max(1, math.ceil(file_count / BACKFILL_BATCHES))
    return log_feeds.stream_deliveries(
        spark, source_dir, new_scratch_path(spark, "log"), files_per_batch
    )["log"]


def stream_intake_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and submissions into a copy of the log and return the appended starter ratings and reviews."""
    stream_kwargs = _prepare_backfill(spark, data_dir, REQUESTS, SUBMISSIONS)
    log_path = create_log_copy(spark, data_dir)
    return log_feeds.stream_intake(
        spark, onboarding=ONBOARDING.path(data_dir), log=log_path, **stream_kwargs
    )["appended"]


STREAM_INTAKE_TO_LOG_SQL = f"""
    SELECT 'starter' AS source, request_id AS source_id, user_id, recipe_id, rating FROM {STARTER_RATINGS}
    UNION ALL SELECT 'review', submission_id, user_id, recipe_id, rating FROM {ACCEPTED_REVIEWS}"""


def stream_user_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's latest cook time and spice preferences from the request stream."""
    stream_kwargs = _prepare_backfill(spark, data_dir, REQUESTS)
    return activity.stream_preferences(
        spark, out=new_scratch_path(spark, "preferences"), **stream_kwargs
    )["preferences"]


STREAM_USER_PREFERENCES_SQL = f"""
    SELECT user_id, request_id, requested_at, cook_time, spicy_pref,
           count(*) OVER (PARTITION BY user_id) AS request_count
    FROM {PARSED_REQUESTS}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, request_id DESC) = 1"""


def stream_newly_popular_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes that reach the 5-review training threshold through streamed submissions."""
    stream_kwargs = _prepare_backfill(spark, data_dir, SUBMISSIONS)
    output_path = new_scratch_path(spark, "newly-popular")
    return activity.stream_newly_popular(
        spark, log=RATINGS.path(data_dir), out=output_path, **stream_kwargs
    )["newly_popular"]


STREAM_NEWLY_POPULAR_RECIPES_SQL = f"""
    SELECT recipe_id, coalesce(n, 0) AS logged_reviews, count(*) OVER (PARTITION BY recipe_id) AS new_reviews,
           submitted_at AS popular_at
    FROM {ACCEPTED_REVIEWS}
    LEFT JOIN (SELECT recipe_id, count(*) AS n FROM {USABLE_RATINGS} GROUP BY recipe_id) USING (recipe_id)
    QUALIFY logged_reviews + row_number() OVER (PARTITION BY recipe_id ORDER BY submitted_at) = 5"""


def stream_daily_top_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the 20 most reviewed recipes per day from the submission stream."""
    stream_kwargs = _prepare_backfill(spark, data_dir, SUBMISSIONS)
    return activity.stream_daily_chart(
        spark, out=new_scratch_path(spark, "chart"), **stream_kwargs
    )["chart"]


STREAM_DAILY_TOP_RECIPES_SQL = f"""
    SELECT submitted_at::DATE AS review_day,
           row_number() OVER (PARTITION BY review_day ORDER BY count(*) DESC, recipe_id)::INT AS pos,
           recipe_id, count(*) AS review_count, avg(rating) AS mean_rating
    FROM {ACCEPTED_REVIEWS} WHERE received_at <= submitted_at + INTERVAL 24 HOURS
    GROUP BY review_day, recipe_id QUALIFY pos <= 20"""


def stream_reviews_after_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the same user's reviews in the next 24 hours, using a stream-stream join."""
    stream_kwargs = _prepare_backfill(spark, data_dir, REQUESTS, SUBMISSIONS)
    return activity.stream_follow_ups(
        spark, out=new_scratch_path(spark, "follow-ups"), **stream_kwargs
    )["matches"]


STREAM_REVIEWS_AFTER_REQUESTS_SQL = f"""
    SELECT request_id, submission_id, user_id, recipe_id, rating,
           (epoch_us(submitted_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
    FROM {PARSED_REQUESTS} JOIN {ACCEPTED_REVIEWS} USING (user_id)
    WHERE submitted_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS"""


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream from the stored model. Results match the batch query."""
    stream_kwargs = _prepare_backfill(spark, data_dir, REQUESTS)
    output_path = new_scratch_path(spark, "answers")
    results = serving.stream_answers(
        spark,
        catalog=CATALOG.path(data_dir),
        model=data_dir,
        out=output_path,
        **stream_kwargs,
    )
    return results["answers"].drop("user_kind")


def stream_refresh_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the vector of each user in the submission stream on their full rating history."""
    stream_kwargs = _prepare_backfill(spark, data_dir, SUBMISSIONS)
    output_path = new_scratch_path(spark, "user-vectors")
    results = serving.stream_user_vectors(
        spark,
        log=RATINGS.path(data_dir),
        model=data_dir,
        out=output_path,
        **stream_kwargs,
    )
    return features_as_columns(
        results["user_vectors"], load_model(spark, data_dir).rank
    )


def stream_retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming service, serving each request from a model that includes its ratings."""
    return serving.stream_service(
        spark,
        onboarding=ONBOARDING.path(data_dir),
        catalog=CATALOG.path(data_dir),
        log=create_log_copy(spark, data_dir),
        out=new_scratch_path(spark, "service"),
        **_prepare_backfill(spark, data_dir, REQUESTS, SUBMISSIONS),
    )["answers"]
