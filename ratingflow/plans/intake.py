"""Jobs that ingest requests and submitted reviews."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, col, lit

from ratingflow.operators import intake
from ratingflow.operators.selection import filter_valid_ratings
from ratingflow.operators.timeline import split_by_time
from ratingflow.plans import Results
from ratingflow.sources.keyed_table import KeyedTable, compact_parts, read_table, upsert
from ratingflow.sources.models import load_model
from ratingflow.sources.rating_log import RatingLog, ratings_from_rows, read_ratings
from ratingflow.sources.scratch import materialize
from ratingflow.sources.store import Store
from ratingflow.sources.tables import (
    CATALOG,
    ONBOARDING,
    RATINGS,
    REQUESTS,
    SUBMISSIONS,
)

# Keep the latest submission per key. Ratings from the log have a null timestamp, which sorts first.
_CURRENT_RATINGS = KeyedTable(
    "current_ratings",
    ["user_id", "recipe_id"],
    {
        column: f"max(struct(submitted_at, submission_id, rating)).{column}"
        for column in ("rating", "submission_id", "submitted_at")
    },
)


def add_starter_ratings(
    spark: SparkSession, requests: str, onboarding: str, log: str
) -> Results:
    """Append starter ratings for the new users' chosen cuisines to the log, once per request."""
    parsed_requests = intake.parse_requests(REQUESTS.read(spark, requests))
    rating_log = RatingLog(spark, log)
    rating_log.append_once(
        intake.build_starter_entries(
            parsed_requests, ONBOARDING.read(spark, onboarding)
        )
    )
    ratings = (
        rating_log.appended()
        .filter(col("source") == "starter")
        .withColumnRenamed("source_id", "request_id")
    )
    return {
        "starter_ratings": ratings.drop("source").join(
            parsed_requests, "request_id", "left_semi"
        )
    }


def add_submitted_reviews(spark: SparkSession, submissions: str, log: str) -> Results:
    """Append the parseable submitted reviews to the log, once per submission."""
    raw_submissions = SUBMISSIONS.read(spark, submissions)
    RatingLog(spark, log).append_once(intake.build_review_entries(raw_submissions))
    return {"accepted": intake.accepted_submissions(raw_submissions)}


def add_review(
    spark: SparkSession,
    log: str,
    user_id: int,
    recipe_id: int,
    rating: float,
    submission_id: int | None = None,
) -> Results:
    """Append a single review. Idempotent only when a ``submission_id`` is provided."""
    review = filter_valid_ratings(
        ratings_from_rows(spark, [(user_id, recipe_id, rating)])
    ).coalesce(1)
    if review.isEmpty():
        raise ValueError(
            f"A review needs two ids and a finite rating, not {(user_id, recipe_id, rating)}"
        )
    source_columns = {"source": lit("review"), "source_id": lit(submission_id)}
    RatingLog(spark, log).append_once(review.withColumns(source_columns))
    return {"review": review}


def screen_submissions(
    spark: SparkSession, submissions: str, catalog: str, out: str
) -> Results:
    """Validate submissions against the rating scale and the catalog; write accepted rows and quarantine the rest."""
    raw_submissions = SUBMISSIONS.read(spark, submissions)
    validated = materialize(
        intake.validate_submissions(raw_submissions, CATALOG.read(spark, catalog))
    )
    is_accepted = col("status") == "accepted"
    store = Store(spark, out)
    store.commit(
        replace={
            "accepted": RATINGS.conform(validated.filter(is_accepted)),
            "quarantine": validated.filter(~is_accepted).select("raw.*", "status"),
        }
    )
    return {
        "statuses": validated.drop("raw"),
        "accepted": store.read("accepted"),
        "quarantine": store.read("quarantine"),
    }


def assign_newcomer_ids(
    spark: SparkSession, requests: str, log: str, model: str, out: str
) -> Results:
    """Assign a unique id to each new user who lacks one, preserving assignments already stored in ``out``."""
    raw_requests = REQUESTS.read(spark, requests)
    new_users = intake.find_new_users_without_id(raw_requests)
    used_ids = (
        read_ratings(spark, log).select("user_id").union(raw_requests.select("user_id"))
    )
    used_ids = used_ids.union(load_model(spark, model).users.select("id"))
    store = Store(spark, out)
    if "assignments" in store.tables:
        existing_assignments = store.read("assignments")
        new_users = new_users.join(existing_assignments, "request_id", "left_anti")
        used_ids = used_ids.union(existing_assignments.select("new_user_id"))
    store.commit(append={"assignments": intake.assign_user_ids(new_users, used_ids)})
    return {"assignments": store.read("assignments")}


def update_current_ratings(
    spark: SparkSession, log: str, submissions: str, out: str, batches: int = 3
) -> Results:
    """Upsert submissions into a table holding the latest rating per user and recipe.

    The table is seeded with each pair's mean rating from the log. Submissions are upserted in ``batches`` intervals
    of arrival time. Since only the latest is kept, the upsert is order-independent and idempotent.
    """
    store = Store(spark, out)
    if _CURRENT_RATINGS.name not in store.tables:
        ratings_by_pair = filter_valid_ratings(read_ratings(spark, log)).groupBy(
            "user_id", "recipe_id"
        )
        initial_ratings = ratings_by_pair.agg(
            avg("rating").alias("rating"),
            lit(None).cast("bigint").alias("submission_id"),
            lit(None).cast("timestamp_ntz").alias("submitted_at"),
        )
        upsert(store, [(_CURRENT_RATINGS, initial_ratings)])
    for batch in split_by_time(
        SUBMISSIONS.read(spark, submissions), "received_at", batches
    ):
        reviews = intake.accepted_submissions(batch).withColumn(
            "rating", col("rating").cast("double")
        )
        upsert(
            store,
            [
                (
                    _CURRENT_RATINGS,
                    reviews.select(*_CURRENT_RATINGS.keys, *_CURRENT_RATINGS.merge),
                )
            ],
        )
        compact_parts(store)
    return {
        "current_ratings": read_table(store, _CURRENT_RATINGS.name).drop("submitted_at")
    }
