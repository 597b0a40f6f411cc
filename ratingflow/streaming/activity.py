"""Streaming jobs that track user request and review activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    lit,
    make_dt_interval,
    row_number,
    to_date,
)

from ratingflow.config import RECOMMENDATION_COUNT, MIN_REVIEWS
from ratingflow.operators.intake import accepted_submissions, parse_requests
from ratingflow.operators.selection import (
    count_reviews_per_recipe,
    filter_valid_ratings,
)
from ratingflow.operators.timeline import (
    FOLLOW_UP_HOURS,
    is_within_time_span,
    join_follow_up_reviews,
    time_span,
)
from ratingflow.plans import Results
from ratingflow.sources.keyed_table import KeyedTable, read_table, upsert
from ratingflow.sources.rating_log import read_ratings
from ratingflow.sources.store import CommitMetadata, Store
from ratingflow.sources.tables import REQUESTS, SUBMISSIONS
from ratingflow.streaming.runner import (
    FILES_PER_BATCH,
    union_event_streams,
    run_stream,
    split_events,
    read_parquet_stream,
)

# Submissions that arrive more than this many hours late are excluded from the daily chart.
LATE_AFTER_HOURS = 24

_LATEST_REQUEST = "max(struct(requested_at, request_id, cook_time, spicy_pref))"
_PREFERENCES = KeyedTable(
    "preferences",
    ["user_id"],
    {
        **{
            name: f"{_LATEST_REQUEST}.{name}"
            for name in ("request_id", "requested_at", "cook_time", "spicy_pref")
        },
        "request_count": "sum(request_count)",
    },
)
_REVIEW_COUNTS = KeyedTable(
    "review_counts",
    ["recipe_id", "logged_reviews"],
    {
        "new_reviews": "sum(new_reviews)",
        "earliest": f"slice(sort_array(flatten(collect_list(earliest))), 1, {MIN_REVIEWS})",
    },
)
# New submissions can only increase a recipe's count and move its popular_at timestamp earlier.
_NEWLY_POPULAR = KeyedTable(
    "newly_popular",
    ["recipe_id", "logged_reviews"],
    {"new_reviews": "max(new_reviews)", "popular_at": "min(popular_at)"},
)
_DAILY_COUNTS = KeyedTable(
    "daily_counts",
    ["review_day", "recipe_id"],
    {"review_count": "sum(review_count)", "stars": "sum(stars)"},
)
# A day's chart never shrinks, so a newer revision overwrites every rank of an older one.
_CHART = KeyedTable(
    "chart",
    ["review_day", "pos"],
    {
        name: f"max_by({name}, revision)"
        for name in ("recipe_id", "review_count", "mean_rating", "revision")
    },
)


def stream_preferences(
    spark: SparkSession,
    requests: str,
    out: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> Results:
    """Upsert each user's latest cook time and spice preferences. A late request never overwrites a newer one."""

    def upsert_preferences(
        batch_df: DataFrame, store: Store, metadata: CommitMetadata
    ) -> None:
        upsert(
            store,
            [
                (
                    _PREFERENCES,
                    _PREFERENCES.fold(batch_df.withColumn("request_count", lit(1))),
                )
            ],
            metadata,
        )

    run_stream(
        parse_requests(read_parquet_stream(spark, REQUESTS, requests, files_per_batch)),
        "preferences",
        out,
        upsert_preferences,
        every,
    )
    return {"preferences": read_table(Store(spark, out), _PREFERENCES.name)}


def stream_newly_popular(
    spark: SparkSession,
    submissions: str,
    log: str,
    out: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> Results:
    """Track the recipes that reach the minimum review count for training.

    Baseline counts are read from the log on the first run only, so submissions appended to the log later
    are not double-counted. Only the earliest ``MIN_REVIEWS`` submission timestamps are retained per recipe.
    """
    initial_store = Store(spark, out)
    if "logged" not in initial_store.tables:
        baseline_df = count_reviews_per_recipe(
            filter_valid_ratings(read_ratings(spark, log))
        )
        initial_store.commit(
            replace={
                "logged": baseline_df.withColumnRenamed("num_reviews", "logged_reviews")
            }
        )

    def update_review_counts(
        batch_df: DataFrame, store: Store, metadata: CommitMetadata
    ) -> None:
        row_num = row_number().over(
            Window.partitionBy("recipe_id").orderBy("submitted_at")
        )
        earliest_df = batch_df.withColumn("place", row_num).filter(
            col("place") <= MIN_REVIEWS
        )
        baseline_df = store.read("logged").join(
            batch_df.select("recipe_id").distinct(), "recipe_id", "left_semi"
        )
        staged_delta = store.stage(
            batch_df.groupBy("recipe_id")
            .agg(count("*").alias("new_reviews"))
            .join(
                earliest_df.groupBy("recipe_id").agg(
                    collect_list("submitted_at").alias("earliest")
                ),
                "recipe_id",
            )
            .join(baseline_df, "recipe_id", "left")
            .fillna({"logged_reviews": 0})
            .filter(col("logged_reviews") < MIN_REVIEWS)
        )
        reviews_needed = (MIN_REVIEWS - col("logged_reviews")).cast("int")
        eligible_df = _REVIEW_COUNTS.after(
            store, staged_delta.rows, "recipe_id"
        ).filter(col("new_reviews") >= reviews_needed)
        popular_df = eligible_df.withColumn(
            "popular_at", element_at("earliest", reviews_needed)
        ).drop("earliest")
        upsert(
            store,
            [(_REVIEW_COUNTS, staged_delta), (_NEWLY_POPULAR, popular_df)],
            metadata,
        )

    reviews_df = accepted_submissions(
        read_parquet_stream(spark, SUBMISSIONS, submissions, files_per_batch)
    )
    run_stream(reviews_df, "newly_popular", out, update_review_counts, every)
    return {"newly_popular": read_table(Store(spark, out), _NEWLY_POPULAR.name)}


def stream_daily_chart(
    spark: SparkSession,
    submissions: str,
    out: str,
    n: int = RECOMMENDATION_COUNT,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> Results:
    """Maintain each day's top ``n`` recipes by review count, routing late reviews to a separate table.

    Only the days present in a micro-batch are re-ranked.
    """

    def update_chart(
        batch_df: DataFrame, store: Store, metadata: CommitMetadata
    ) -> None:
        is_late = col("received_at") > col("submitted_at") + make_dt_interval(
            hours=lit(LATE_AFTER_HOURS)
        )
        on_time_df = batch_df.filter(~is_late).select(
            to_date("submitted_at").alias("review_day"),
            "recipe_id",
            lit(1).alias("review_count"),
            col("rating").alias("stars"),
        )
        staged_delta = store.stage(_DAILY_COUNTS.fold(on_time_df))
        rank = row_number().over(
            Window.partitionBy("review_day").orderBy(desc("review_count"), "recipe_id")
        )
        mean_rating = col("stars") / col("review_count")
        top_n_df = (
            _DAILY_COUNTS.after(store, staged_delta.rows, "review_day")
            .select(
                "review_day",
                rank.alias("pos"),
                "recipe_id",
                "review_count",
                mean_rating.alias("mean_rating"),
            )
            .filter(col("pos") <= n)
        )
        chart_df = top_n_df.withColumn("revision", lit(store.version))
        upsert(
            store,
            [(_DAILY_COUNTS, staged_delta), (_CHART, chart_df)],
            metadata,
            append={"late": batch_df.filter(is_late)},
        )

    reviews_df = accepted_submissions(
        read_parquet_stream(spark, SUBMISSIONS, submissions, files_per_batch)
    )
    run_stream(reviews_df, "daily_chart", out, update_chart, every)
    final_store = Store(spark, out)
    return {
        "chart": read_table(final_store, _CHART.name).drop("revision"),
        "late": final_store.read("late"),
    }


def stream_follow_ups(
    spark: SparkSession,
    requests: str,
    submissions: str,
    out: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> Results:
    """Join requests to the reviews the same user submits within a day, regardless of arrival order.

    A matching event can arrive arbitrarily late, so no row can be evicted. History is therefore stored in
    a table, where a skewed user key can be spread across tasks, rather than in stream-stream join state.
    """

    def join_batch(batch_df: DataFrame, store: Store, metadata: CommitMetadata) -> None:
        new_requests_df, new_reviews_df = split_events(batch_df)
        old_requests_df, old_reviews_df = split_events(
            store.read("events", if_missing=batch_df.schema)
        )
        # Filter the history by time so only row groups within a day of this batch are scanned.
        min_ts, max_ts = time_span(
            batch_df, coalesce("request.requested_at", "submission.submitted_at")
        )
        old_requests_df = old_requests_df.filter(
            is_within_time_span(col("requested_at"), min_ts, max_ts, FOLLOW_UP_HOURS)
        )
        old_reviews_df = old_reviews_df.filter(
            is_within_time_span(col("submitted_at"), min_ts, max_ts, FOLLOW_UP_HOURS)
        )
        new_request_matches_df = join_follow_up_reviews(
            new_requests_df, old_reviews_df.union(new_reviews_df)
        )
        matches_df = new_request_matches_df.union(
            join_follow_up_reviews(old_requests_df, new_reviews_df)
        )
        store.commit(append={"events": batch_df, "matches": matches_df}, marks=metadata)

    requests_df = parse_requests(
        read_parquet_stream(spark, REQUESTS, requests, files_per_batch)
    )
    reviews_df = accepted_submissions(
        read_parquet_stream(spark, SUBMISSIONS, submissions, files_per_batch)
    )
    events_df = union_event_streams(
        requests_df.select("request_id", "requested_at", "user_id"),
        reviews_df.drop("received_at"),
    )
    run_stream(events_df, "follow_ups", out, join_batch, every)
    return {"matches": Store(spark, out).read("matches")}
