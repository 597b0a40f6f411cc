"""Event-time operators."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_dt_interval,
    sequence,
    struct,
    to_date,
    unix_date,
)

from ratingflow.operators.skew import join_lookup
from ratingflow.sources.scratch import materialize

# Maximum delay after a request for a review to count as a follow-up.
FOLLOW_UP_HOURS = 24


def _timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would interpret the value in the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def time_span(
    df: DataFrame, time_col: Column
) -> tuple[datetime | None, datetime | None]:
    """Return the minimum and maximum timestamps in ``time_col``."""
    return tuple(df.agg(F.min(time_col), F.max(time_col)).first())


def is_within_time_span(
    time_col: Column, start: datetime | None, end: datetime | None, margin_hours: int
) -> Column:
    """Check whether a timestamp falls within a ``time_span`` extended by ``margin_hours`` on each side."""
    margin = make_dt_interval(hours=lit(margin_hours))
    return time_col.between(
        _timestamp_ntz_literal(start) - margin, _timestamp_ntz_literal(end) + margin
    )


def split_by_time(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split rows into ``num_splits`` equal intervals of a non-null timestamp column, oldest first."""
    min_time, max_time = time_span(df, col(column))
    if min_time is None:
        return [df] * num_splits
    boundaries = [
        min_time + (max_time - min_time) * i / num_splits for i in range(num_splits)
    ]
    boundary_filters = [
        col(column) >= _timestamp_ntz_literal(boundary) for boundary in boundaries
    ]
    return [
        df.filter(start & ~end)
        for start, end in pairwise([*boundary_filters, lit(False)])
    ]


def join_follow_up_reviews(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each parsed request to the same user's accepted reviews in the next 24 hours, bounds inclusive.

    The day is part of the join key, so a highly active user's rows are only compared with rows close in time.
    """
    window_end = col("requested_at") + make_dt_interval(hours=lit(FOLLOW_UP_HOURS))
    days = sequence(to_date("requested_at"), to_date(window_end))
    requests_by_day = requests.select(
        "request_id", "requested_at", "user_id", explode(days).alias("day")
    )
    reviews_by_day = reviews.withColumn("day", to_date("submitted_at"))
    delay = (col("submitted_at") - col("requested_at")).cast("bigint")
    return (
        join_lookup(reviews_by_day, requests_by_day, "user_id", also_on=["day"])
        .filter(col("submitted_at").between(col("requested_at"), window_end))
        .select(
            "request_id",
            "submission_id",
            "user_id",
            "recipe_id",
            "rating",
            delay.alias("delay_seconds"),
        )
    )


def attribute_reviews(impressions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Attribute each accepted review to its recipe's last impression, adding ``request_id, pos, delay_seconds``.

    ``impressions`` has columns ``(request_id, pos, requested_at, user_id, recipe_id)``. Only impressions for the same
    user at or before the review count. Ties go to the higher request id, then the lower position. If there is no
    match, all three added columns are null.

    To avoid skew from hot user-recipe pairs, events are sorted within hourly buckets and only each hour's last
    impression is carried forward.
    """
    impression = struct("requested_at", "request_id", (-col("pos")).alias("prominence"))
    shown = impressions.select(
        "user_id",
        "recipe_id",
        col("requested_at").alias("time"),
        impression.alias("showing"),
    )
    events = shown.unionByName(
        reviews.withColumnRenamed("submitted_at", "time"), allowMissingColumns=True
    )
    hour = unix_date(to_date("time")) * 24 + F.hour("time")
    events = materialize(events.withColumn("hour", hour))
    keys = ["user_id", "recipe_id", "hour"]

    pair_window = Window.partitionBy("user_id", "recipe_id").orderBy("hour")
    preceding_hours = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    hourly_latest = events.groupBy(*keys).agg(F.max("showing").alias("showing"))
    carried_forward = hourly_latest.select(
        *keys, F.max("showing").over(preceding_hours).alias("handed_on")
    )
    latest = coalesce(
        F.max("showing").over(Window.partitionBy(*keys).orderBy("time")), "handed_on"
    )
    attributed = (
        events.join(carried_forward, keys)
        .withColumn("last", latest)
        .filter(col("submission_id").isNotNull())
    )
    delay = (
        (col("time") - col("last.requested_at")).cast("bigint").alias("delay_seconds")
    )
    pos = (-col("last.prominence")).alias("pos")
    return attributed.select(
        "submission_id", "user_id", "recipe_id", "rating", "last.request_id", pos, delay
    )
