"""Queries on the raw review export and the delivered review files."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import cleaning, deliveries
from ratingflow.operators.profiling import diff_ratings
from ratingflow.operators.selection import filter_valid_ratings
from ratingflow.plans import ingest
from ratingflow.queries.common import (
    CLEAN_EXPORT,
    TYPED_EXPORT,
    USABLE_RATINGS,
    export_id_sql,
    rating_sql,
)
from ratingflow.sources.deliveries import (
    read_deliveries,
    unpack_deliveries,
    restore_archived_names,
)
from ratingflow.sources.rating_log import read_ratings
from ratingflow.sources.scratch import new_scratch_path
from ratingflow.sources.tables import RATINGS, RAW_REVIEWS, REVIEW_FILES


def clean_reviews_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export, write it to a scratch rating log and read it back."""
    log_path = new_scratch_path(spark, "log")
    ingest.clean_export(spark, RAW_REVIEWS.path(data_dir), log_path)
    return read_ratings(spark, log_path)


CLEAN_REVIEWS_TO_LOG_SQL = f"SELECT user_id, recipe_id, rating FROM {CLEAN_EXPORT}"


def coerce_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw review's IDs and rating to numeric types, returning null for malformed values."""
    return cleaning.coerce_ratings(RAW_REVIEWS.load(spark, data_dir))


COERCE_RATINGS_SQL = f"SELECT user_id, recipe_id, rating FROM {TYPED_EXPORT}"


def quarantine_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw reviews rejected during cleaning and read them back with their rejection reasons."""
    return ingest.quarantine_export(
        spark, RAW_REVIEWS.path(data_dir), new_scratch_path(spark, "quarantine")
    )["quarantine"]


QUARANTINE_RAW_REVIEWS_SQL = f"""
    SELECT *, CASE WHEN {export_id_sql("user_id")} IS NULL THEN 'bad_user_id'
                   WHEN {export_id_sql("recipe_id")} IS NULL THEN 'bad_recipe_id'
                   WHEN {rating_sql("rating")} IS NULL THEN 'bad_rating'
                   WHEN {rating_sql("rating")} = 0 THEN 'unrated' END AS reason
    FROM raw_interactions WHERE reason IS NOT NULL"""


def digit_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw reviews whose IDs and date contain only digits."""
    return cleaning.digit_only_rows(RAW_REVIEWS.load(spark, data_dir))


DIGIT_ONLY_ROWS_SQL = """
    SELECT * FROM raw_interactions WHERE regexp_full_match(user_id || recipe_id || review_date, '[0-9]*')"""


def find_text_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw reviews whose IDs and date contain only digits but whose rating has non-digit characters."""
    return cleaning.find_non_digit_ratings(RAW_REVIEWS.load(spark, data_dir))


FIND_TEXT_RATINGS_SQL = f"""
    SELECT user_id, recipe_id, rating FROM ({DIGIT_ONLY_ROWS_SQL}) WHERE regexp_matches(rating, '[^0-9]')"""


def has_non_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row report indicating whether ``find_text_ratings`` matches any rows."""
    return cleaning.build_digit_check_report(RAW_REVIEWS.load(spark, data_dir))


HAS_NON_DIGIT_SQL = f"""
    SELECT (SELECT count(*) FROM ({DIGIT_ONLY_ROWS_SQL})) AS digit_only_rows,
           count(*) AS text_rating_rows, count(*) > 0 AS has_text_ratings
    FROM ({FIND_TEXT_RATINGS_SQL})"""


def raw_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, digit-only and other values in each column of the raw export."""
    return cleaning.profile_column_quality(RAW_REVIEWS.load(spark, data_dir))


RAW_COLUMN_QUALITY_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
           count(*) FILTER ({name} = '') AS empty_rows,
           count(*) FILTER (regexp_full_match({name}, '[0-9]+')) AS digit_rows,
           count(*) FILTER (NOT regexp_full_match({name}, '[0-9]*')) AS other_rows,
           max(length({name}))::INT AS max_length
    FROM raw_interactions""" for name in RAW_REVIEWS.schema.names)


def diff_export_against_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per recipe that overwriting the log with the cleaned export would retain, remove and add."""
    logged_ratings = filter_valid_ratings(RATINGS.load(spark, data_dir))
    return diff_ratings(
        logged_ratings, cleaning.clean_ratings(RAW_REVIEWS.load(spark, data_dir))
    )


DIFF_EXPORT_AGAINST_LOG_SQL = f"""
    WITH logged AS {USABLE_RATINGS}, cleaned AS ({CLEAN_REVIEWS_TO_LOG_SQL})
    SELECT recipe_id, count(*) FILTER (fate = 'kept') AS kept_rows,
           count(*) FILTER (fate = 'lost') AS lost_rows, count(*) FILTER (fate = 'gained') AS gained_rows
    FROM (SELECT recipe_id, 'kept' AS fate FROM (FROM logged INTERSECT ALL FROM cleaned)
          UNION ALL SELECT recipe_id, 'lost' FROM (FROM logged EXCEPT ALL FROM cleaned)
          UNION ALL SELECT recipe_id, 'gained' FROM (FROM cleaned EXCEPT ALL FROM logged))
    GROUP BY recipe_id"""


def _prepare_delivery_folder(spark: SparkSession, data_dir: str) -> str:
    delivery_dir, _ = unpack_deliveries(REVIEW_FILES.load(spark, data_dir))
    return delivery_dir


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered files with multiline record support, keeping values as raw strings."""
    files_df = read_deliveries(spark, _prepare_delivery_folder(spark, data_dir))
    return deliveries.parse_multiline_reviews(
        restore_archived_names(files_df, REVIEW_FILES.load(spark, data_dir))
    )


def clean_review_files_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered files line by line, write a scratch rating log and read it back."""
    log_path = new_scratch_path(spark, "log")
    ingest.clean_deliveries_by_line(
        spark, _prepare_delivery_folder(spark, data_dir), log_path
    )
    return read_ratings(spark, log_path)


def audit_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered file for field count mismatches and multiline records that break line-based parsing."""
    return deliveries.audit_files(REVIEW_FILES.load(spark, data_dir))


def infer_review_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per delivered file to show where malformed rows would change the inferred schema."""
    return deliveries.infer_column_types(REVIEW_FILES.load(spark, data_dir))
