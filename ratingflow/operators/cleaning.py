"""Clean the raw review export into typed ratings, and report on the rejected rows.

Cleaning is row-wise, so it never shuffles and reads only the columns that it needs.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from ratingflow.functions.text import (
    has_non_digit,
    parse_export_id,
    parse_rating,
    parse_review_date,
)

RATING_COLUMNS = ("user_id", "recipe_id", "rating")
DIGIT_CHECKED_COLUMNS = ("user_id", "recipe_id", "review_date")

_PARSERS = {
    "user_id": parse_export_id,
    "recipe_id": parse_export_id,
    "review_date": parse_review_date,
    "rating": parse_rating,
}


def _parse_column(name: str) -> Column:
    return _PARSERS[name](col(name).cast("string"))


def coerce_ratings(
    raw: DataFrame, columns: Sequence[str] = RATING_COLUMNS
) -> DataFrame:
    """Select the given columns and parse each to its type. Malformed values become null."""
    parsed = struct(*[_parse_column(name).alias(name) for name in columns])
    # Filters are not pushed down through a generator, so each value is parsed once rather than again per filter.
    return raw.select(inline(array(parsed)))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop the rows that have a null or NaN in any column."""
    return df.dropna(how="any")


def drop_unrated(ratings: DataFrame) -> DataFrame:
    """Drop unrated reviews, which the export marks with 0. Other out-of-range values are kept."""
    return ratings.filter(col("rating") != 0)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """The ``(user_id, recipe_id, rating)`` of every raw review with valid ids and stars. Repeats stay."""
    return drop_unrated(drop_incomplete(coerce_ratings(raw)))


def clean_dated_ratings(raw: DataFrame) -> DataFrame:
    """Return the rows of ``clean_ratings`` that have a valid ``review_date``, including that column."""
    return drop_unrated(drop_incomplete(coerce_ratings(raw, list(_PARSERS))))


def get_reviewed_pairs(raw: DataFrame) -> DataFrame:
    """Return ``(user_id, recipe_id)`` for every raw review with valid ids, regardless of its rating."""
    return drop_incomplete(coerce_ratings(raw, ("user_id", "recipe_id")))


def get_rejected_reviews(raw: DataFrame) -> DataFrame:
    """Return the raw reviews that ``clean_ratings`` drops, unchanged, each with the first applicable ``reason``."""
    rating = _parse_column("rating")
    reason = (
        when(_parse_column("user_id").isNull(), "bad_user_id")
        .when(_parse_column("recipe_id").isNull(), "bad_recipe_id")
        .when(rating.isNull(), "bad_rating")
        .when(rating == 0, "unrated")
    )
    return raw.withColumn("reason", reason).filter(col("reason").isNotNull())


def digit_only_rows(
    raw: DataFrame, columns: Sequence[str] = DIGIT_CHECKED_COLUMNS
) -> DataFrame:
    """Return the rows where the given columns contain only digits. Nulls fail and empty strings pass."""
    return raw.filter(reduce(and_, [~has_non_digit(col(name)) for name in columns]))


def find_non_digit_rows(raw: DataFrame, column: str = "rating") -> DataFrame:
    """Return the rows where the column contains any non-digit character, including a decimal point or sign."""
    return raw.filter(has_non_digit(col(column)))


def find_non_digit_ratings(raw: DataFrame) -> DataFrame:
    """Return the reviews whose ids and date contain only digits but whose rating does not."""
    return find_non_digit_rows(digit_only_rows(raw)).select(*RATING_COLUMNS)


def build_digit_check_report(raw: DataFrame) -> DataFrame:
    """Return one row reporting how many reviews pass the digit check and whether any of them has a non-digit rating."""
    text_rating_count = count_if(has_non_digit(col("rating")))
    return digit_only_rows(raw).agg(
        count("*").alias("digit_only_rows"),
        text_rating_count.alias("text_rating_rows"),
        (text_rating_count > 0).alias("has_text_ratings"),
    )


def profile_column_quality(raw: DataFrame) -> DataFrame:
    """Count the null, empty, digit-only and other values in each string column, in a single pass."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count_if(raw[name].isNull()).alias("null_rows"),
            count_if(raw[name] == "").alias("empty_rows"),
            count_if((raw[name] != "") & ~has_non_digit(raw[name])).alias("digit_rows"),
            count_if(has_non_digit(raw[name])).alias("other_rows"),
            F.max(length(raw[name])).alias("max_length"),
        )
        for name in raw.columns
    ]
    return raw.agg(array(*summaries).alias("columns")).select(inline("columns"))


def preview(df: DataFrame, n: int = 40, order_by: Sequence[str] = ()) -> DataFrame:
    """Return up to ``n`` rows for manual inspection: the first by ``order_by`` if given, otherwise arbitrary rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
