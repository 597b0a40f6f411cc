"""Parse, audit and infer column types for delivered CSV files, given as ``(file_name, csv_text)`` rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    transform,
    when,
)

from ratingflow.functions import csv_text
from ratingflow.functions.text import DECIMAL, INTEGER, matches, parse_dashed_date
from ratingflow.sources.tables import RAW_REVIEWS

_COLUMNS = RAW_REVIEWS.schema.names


def _drop_header(records: Column) -> Column:
    return F.filter(records, lambda _, index: index > 0)


def _parse_review_fields(records: DataFrame) -> DataFrame:
    """Split each ``record`` into review columns by position. Missing fields are null and extra fields are dropped."""
    fields_df = records.select(
        "file_name", csv_text.fields(col("record")).alias("fields")
    )
    review_cols = [
        csv_text.unquote(get("fields", i)).alias(name)
        for i, name in enumerate(_COLUMNS)
    ]
    return fields_df.select("file_name", *review_cols)


def parse_multiline_reviews(files: DataFrame) -> DataFrame:
    """Parse each CSV record into a row of raw strings, preserving reviews that contain line breaks."""
    records = _drop_header(csv_text.records(col("csv_text")))
    return _parse_review_fields(
        files.select("file_name", explode(records).alias("record"))
    )


def parse_reviews_by_line(files: DataFrame) -> DataFrame:
    """Parse each physical line into a row of raw strings. Continuation lines can be misread as separate reviews."""
    lines = _drop_header(csv_text.split_physical_lines(col("csv_text")))
    return _parse_review_fields(
        files.select("file_name", explode(lines).alias("record"))
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Count each file's lines, records, multiline records and records with too few or too many fields."""
    parsed_df = files.select(
        "file_name",
        greatest(csv_text.count_non_empty_lines(col("csv_text")) - 1, lit(0)).alias(
            "lines"
        ),
        _drop_header(csv_text.records(col("csv_text"))).alias("records"),
    ).withColumn(
        "widths",
        transform("records", lambda record: array_size(csv_text.fields(record))),
    )
    counts = {
        "line_count": col("lines"),
        "record_count": array_size("records"),
        "multiline_records": array_size(
            F.filter("records", lambda record: record.contains("\n"))
        ),
        "short_records": array_size(
            F.filter("widths", lambda field_count: field_count < len(_COLUMNS))
        ),
        "long_records": array_size(
            F.filter("widths", lambda field_count: field_count > len(_COLUMNS))
        ),
    }
    return parsed_df.select(
        "file_name",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the narrowest type that fits all values and the non-null count for each file and column."""
    records = _drop_header(csv_text.records(col("csv_text")))
    reviews = _parse_review_fields(
        files.select("file_name", explode_outer(records).alias("record"))
    )
    value = col("value")
    type_checks = {
        "int": matches(value, INTEGER) & value.try_cast("int").isNotNull(),
        "bigint": matches(value, INTEGER) & value.try_cast("bigint").isNotNull(),
        "double": matches(value, f"{DECIMAL}|NaN"),
        "date": parse_dashed_date(value).isNotNull(),
    }
    count = F.count(value)
    candidate_types = [
        when((count > 0) & (count_if(check) == count), name)
        for name, check in type_checks.items()
    ]
    return (
        reviews.unpivot("file_name", _COLUMNS, "column_name", "value")
        .groupBy("file_name", "column_name")
        .agg(
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
            count.alias("value_count"),
        )
    )
