"""Streaming jobs that ingest new ratings into the rating log."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import intake
from ratingflow.operators.cleaning import clean_ratings
from ratingflow.operators.deliveries import parse_multiline_reviews
from ratingflow.plans import Results
from ratingflow.sources.deliveries import read_deliveries_stream
from ratingflow.sources.rating_log import RatingLog
from ratingflow.sources.store import CommitMetadata, Store
from ratingflow.sources.tables import ONBOARDING, REQUESTS, SUBMISSIONS
from ratingflow.streaming.runner import (
    FILES_PER_BATCH,
    union_event_streams,
    run_stream,
    split_events,
    read_parquet_stream,
)


def stream_deliveries(
    spark: SparkSession,
    folder: str,
    log: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> Results:
    """Clean incoming CSV files and append their ratings to the log, exactly once per file."""

    def append_batch(batch_df: DataFrame, _: Store, metadata: CommitMetadata) -> None:
        rating_log = RatingLog(spark, log, create=True)
        rating_log.limit_small_files()
        rating_log.append(batch_df.hint("rebalance"), "delivery", metadata)

    ratings_df = clean_ratings(
        parse_multiline_reviews(read_deliveries_stream(spark, folder, files_per_batch))
    )
    run_stream(ratings_df, "deliveries", log, append_batch, every)
    return {"log": RatingLog(spark, log).read()}


def stream_intake(
    spark: SparkSession,
    requests: str,
    submissions: str,
    onboarding: str,
    log: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> Results:
    """Append starter ratings and reviews to the log as requests and submissions arrive.

    The log deduplicates against IDs already ingested by this stream or by a batch job, so the stream
    is stateless.
    """

    def append_batch(batch_df: DataFrame, *_: Store | CommitMetadata) -> None:
        requests_df, submissions_df = split_events(batch_df)
        starter_ratings_df = intake.build_starter_entries(
            intake.parse_requests(requests_df), ONBOARDING.read(spark, onboarding)
        )
        rating_log = RatingLog(spark, log)
        rating_log.limit_small_files()
        rating_log.append_once(
            starter_ratings_df.union(intake.build_review_entries(submissions_df))
        )

    events_df = union_event_streams(
        read_parquet_stream(spark, REQUESTS, requests, files_per_batch),
        read_parquet_stream(spark, SUBMISSIONS, submissions, files_per_batch),
    )
    run_stream(events_df, "intake", log, append_batch, every)
    return {"appended": RatingLog(spark, log).appended()}
