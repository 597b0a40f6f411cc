"""Expressions for questionnaire preferences. Answers are columns, so one query plan handles any mix of users."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    lit,
    map_from_arrays,
    regexp_extract_all,
    transform,
    try_element_at,
    when,
)

from ratingflow.config import CUISINES, MILD_LABEL, NO_SPICE_ANSWER, COOK_TIME_LABELS


def decode_cuisines(codes: Column) -> Column:
    """Map comma-separated menu codes to an array of cuisines, preserving order and duplicates.

    Unknown codes are dropped. If none are valid, the result is an empty array, never null.
    """
    cuisine_map = map_from_arrays(lit(list(CUISINES)), lit(list(CUISINES.values())))
    parsed_codes = regexp_extract_all(
        coalesce(codes, lit("")), lit(r"(?:\A|,)\s*+([0-9]++)\s*+(?=,|\z)")
    )
    return array_compact(
        transform(parsed_codes, lambda code: try_element_at(cuisine_map, code))
    )


def matches_cook_time(cook_time: Column, time_label: Column) -> Column:
    """Check whether a catalog time label satisfies a cooking-time answer.

    Labels are matched exactly rather than as ranges, so a 15-minute recipe matches neither limit.
    """
    is_match = lit(True)
    for answer, labels in COOK_TIME_LABELS.items():
        is_match = when(cook_time == answer, time_label.isin(*labels)).otherwise(
            is_match
        )
    return is_match.eqNullSafe(True)


def matches_spice_preference(spicy_pref: Column, spice_label: Column) -> Column:
    """Check whether a catalog spice label satisfies a spice answer. A null label is treated as spicy."""
    return (spicy_pref != NO_SPICE_ANSWER) | spice_label.eqNullSafe(MILD_LABEL)


def label_class_columns() -> list[Column]:
    """Return the time and spice label columns, replacing labels that no filter references with null.

    This groups catalog rows into a few equivalence classes, each matching exactly the same filters.
    """
    filter_labels = sorted(
        {label for labels in COOK_TIME_LABELS.values() for label in labels}
    )
    time_label = col("time_to_cook")
    spice_label = col("spicy_or_no")
    return [
        when(time_label.isin(filter_labels), time_label).alias("time_to_cook"),
        when(spice_label == MILD_LABEL, spice_label).alias("spicy_or_no"),
    ]


def build_preference_predicates() -> list[tuple[Column, Column]]:
    """Return a (request predicate, catalog predicate) pair for each distinct combination of filters.

    Each request satisfies exactly one of the request predicates.
    """
    no_filter = 0
    cook_time = col("cook_time")
    spicy_pref = col("spicy_pref")
    time_class = when(cook_time.isin(*COOK_TIME_LABELS), cook_time).otherwise(no_filter)
    spice_class = when(spicy_pref == NO_SPICE_ANSWER, spicy_pref).otherwise(no_filter)
    return [
        (
            (time_class == time) & (spice_class == spice),
            matches_cook_time(lit(time), col("time_to_cook"))
            & matches_spice_preference(lit(spice), col("spicy_or_no")),
        )
        for time in (*COOK_TIME_LABELS, no_filter)
        for spice in (NO_SPICE_ANSWER, no_filter)
    ]
