"""Jobs that build, profile and maintain the rating log."""

from pyspark.sql import SparkSession

from ratingflow.operators import cleaning, deliveries, profiling, sketches
from ratingflow.plans import Results
from ratingflow.sources.deliveries import read_deliveries
from ratingflow.sources.rating_log import TARGET_FILE_BYTES, RatingLog, read_ratings
from ratingflow.sources.store import publish
from ratingflow.sources.tables import RAW_REVIEWS


def clean_export(
    spark: SparkSession, export: str, log: str, by_line: bool = False
) -> Results:
    """Clean the raw review export and overwrite the entire rating log with the result.

    ``by_line`` parses each line of a CSV export as a record, which splits reviews that contain line breaks.
    """
    raw_reviews = RAW_REVIEWS.read(spark, export, multiline=not by_line)
    rating_log = RatingLog(spark, log, create=True)
    rating_log.overwrite(cleaning.clean_ratings(raw_reviews))
    return {
        "raw_preview": cleaning.preview(raw_reviews, 40),
        "digit_check": cleaning.build_digit_check_report(raw_reviews),
        "log_preview": cleaning.preview(rating_log.read(), 20),
    }


def clean_deliveries_by_line(spark: SparkSession, folder: str, log: str) -> Results:
    """Parse a directory of delivered CSV files line by line and overwrite the rating log with the cleaned ratings."""
    rating_log = RatingLog(spark, log, create=True)
    rating_log.overwrite(
        cleaning.clean_ratings(
            deliveries.parse_reviews_by_line(read_deliveries(spark, folder))
        )
    )
    return {"log_preview": cleaning.preview(rating_log.read(), 20)}


def inspect_deliveries(spark: SparkSession, folder: str) -> Results:
    """Parse multiline reviews from a directory of delivered CSV files, audit the files and infer column types."""
    files = read_deliveries(spark, folder, with_empty=True)
    return {
        "reviews": deliveries.parse_multiline_reviews(files),
        "audit": deliveries.audit_files(files),
        "column_types": deliveries.infer_column_types(files),
    }


def reclean_export(spark: SparkSession, export: str, log: str) -> Results:
    """Replace the log's imported ratings with a freshly cleaned export, keeping all appended ratings."""
    rating_log = RatingLog(spark, log)
    rating_log.replace_import(cleaning.clean_ratings(RAW_REVIEWS.read(spark, export)))
    return {"log": rating_log.read_with_source()}


def quarantine_export(spark: SparkSession, export: str, out: str) -> Results:
    """Quarantine the raw reviews that cleaning drops, with a rejection reason, so they can be repaired."""
    rejected = publish(
        cleaning.get_rejected_reviews(RAW_REVIEWS.read(spark, export)),
        out,
        "quarantine",
    )
    return {
        "quarantine": rejected,
        "rows_per_reason": rejected.groupBy("reason").count(),
    }


def profile_log(spark: SparkSession, log: str, relative_error: float = 0.01) -> Results:
    """Compute summary statistics for the rating log. A ``relative_error`` of 0 makes the median exact."""
    ratings = read_ratings(spark, log)
    return {
        "preview": cleaning.preview(ratings, 40),
        "profile": profiling.profile_ratings(ratings, relative_error),
    }


def summarise_periods(spark: SparkSession, export: str, out: str) -> Results:
    """Write monthly sketches and use them to estimate distinct users and recipes per period."""
    dated_ratings = cleaning.clean_dated_ratings(RAW_REVIEWS.read(spark, export))
    summaries = publish(
        sketches.monthly_summaries(dated_ratings), out, "monthly_summaries"
    )
    return {"periods": sketches.distinct_by_period(summaries)}


def compact_log(
    spark: SparkSession, log: str, target_bytes: int = TARGET_FILE_BYTES
) -> Results:
    """Compact the small files created by appends to the log, leaving the data unchanged.

    The old files are moved to the log's ``_retired`` directory, which readers ignore. It can be emptied at any time.
    """
    rating_log = RatingLog(spark, log)
    rating_log.compact(target_bytes)
    return {"log": rating_log.read()}
