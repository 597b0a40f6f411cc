"""Strict parsers for user input and exported text.

Each parser returns null for invalid input, whether or not the session is in ANSI mode.
Only ASCII digits and whitespace are recognised.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, substring_index, when

from ratingflow.functions.ratings import is_finite

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DASHED_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
COMPACT_DATE = r"(?!0000)[0-9]{8}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def equals_ignore_case(text: Column, word: str) -> Column:
    """Check whether the text equals ``word``, ignoring case."""
    return matches(text, rf"(?i)\Q{word}\E")


def has_non_digit(text: Column) -> Column:
    """Check whether the text contains a character other than 0-9. False for an empty string."""
    return text.rlike("[^0-9]")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a signed integer that fits ``data_type``, ignoring surrounding whitespace."""
    return when(matches(text, rf"\s*+{INTEGER}\s*+"), text.try_cast(data_type))


def parse_export_id(text: Column) -> Column:
    """Parse a 64-bit id that may have been exported as a decimal: ``7.0`` and ``7.9`` both truncate to 7."""
    well_formed = matches(text, rf"\s*+{INTEGER}(?:\.[0-9]*+)?\s*+")
    return when(well_formed, substring_index(text, ".", 1).try_cast("bigint"))


def parse_rating(text: Column) -> Column:
    """Parse a decimal number as a finite float. Values such as ``NaN``, ``inf``, ``4,5`` and ``5f`` are invalid."""
    value = text.try_cast("float")
    return when(matches(text, rf"\s*+{DECIMAL}\s*+") & is_finite(value), value)


def parse_dashed_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-mm-dd format."""
    return when(matches(text, DASHED_DATE), text.try_cast("date"))


def parse_review_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-mm-dd or yyyymmdd format."""
    with_dashes = concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    compact_date = when(matches(text, COMPACT_DATE), with_dashes.try_cast("date"))
    return coalesce(parse_dashed_date(text), compact_date)
