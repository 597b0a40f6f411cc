"""Tests that streaming jobs match batch results despite out-of-order input and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from ratingflow.config import ModelSettings
from ratingflow.queries import streams
from ratingflow.queries.common import ACCEPTED_REVIEWS, PARSED_REQUESTS, create_log_copy
from ratingflow.queries.serving import SERVE_FROM_STORED_MODEL_SQL
from ratingflow.sources import rating_log
from ratingflow.sources.keyed_table import MAX_PARTS, KeyedTable, read_table, upsert
from ratingflow.sources.models import load_model
from ratingflow.sources.rating_log import RatingLog, read_ratings
from ratingflow.sources.store import Store
from ratingflow.sources.tables import (
    CATALOG,
    ONBOARDING,
    RATINGS,
    REQUESTS,
    SUBMISSIONS,
)
from ratingflow.streaming import activity, log_feeds, serving
from ratingflow.streaming.runner import run_stream, read_parquet_stream
from tests.awkward_tables import HEADER, write_table
from tests.brute_force import fit_nonnegative_vectors, fetch
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_log_as_plain_parquet,
    session_settings,
    stop_at_commit,
)


@pytest.fixture
def rough_run(spark, awkward_dir, tmp_path):
    """Run a job on out-of-order, overlapping batches, injecting one crash after a commit and one before."""

    def run_with_crashes(job, input_tables, setup_commits=0, **job_kwargs):
        def write_batch(batch_id):
            for table in input_tables:
                rows = fetch(awkward_dir, f"FROM {table.name}")
                write_table(
                    tmp_path / table.name,
                    table,
                    rows[batch_id::2] + rows[:20],
                    f"delivery-{batch_id}",
                )

        def run_job():
            return job(
                spark,
                **{table.name: str(tmp_path / table.name) for table in input_tables},
                **job_kwargs,
            )

        write_batch(0)
        with stop_at_commit(setup_commits + 1, after=True), pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            run_job()
        write_batch(1)
        with stop_at_commit(1), pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            run_job()
        return run_job()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_with_crashes


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_stream_intake_matches_batch(spark, rough_run, awkward_dir):
    log = create_log_copy(spark, awkward_dir)
    onboarding = ONBOARDING.path(awkward_dir)
    results = rough_run(
        log_feeds.stream_intake, [REQUESTS, SUBMISSIONS], onboarding=onboarding, log=log
    )
    appended_count = assert_matches_sql(
        results["appended"], streams.STREAM_INTAKE_TO_LOG_SQL, awkward_dir
    )
    assert (
        read_ratings(spark, log).count()
        == RATINGS.load(spark, awkward_dir).count() + appended_count
    )
    assert read_log_as_plain_parquet(spark, log) == to_multiset(
        read_ratings(spark, log)
    )


def test_stream_preferences_matches_batch(rough_run, awkward_dir, out):
    table = rough_run(activity.stream_preferences, [REQUESTS], out=out)["preferences"]
    assert_matches_sql(table, streams.STREAM_USER_PREFERENCES_SQL, awkward_dir)


def test_stream_newly_popular_matches_batch(rough_run, awkward_dir, out):
    results = rough_run(
        activity.stream_newly_popular,
        [SUBMISSIONS],
        1,
        log=RATINGS.path(awkward_dir),
        out=out,
    )
    assert_matches_sql(
        results["newly_popular"], streams.STREAM_NEWLY_POPULAR_RECIPES_SQL, awkward_dir
    )


def test_stream_daily_chart_matches_batch(rough_run, awkward_dir, out):
    results = rough_run(activity.stream_daily_chart, [SUBMISSIONS], out=out)
    assert_matches_sql(
        results["chart"], streams.STREAM_DAILY_TOP_RECIPES_SQL, awkward_dir
    )
    late_sql = f"SELECT * EXCLUDE (has_review) FROM {ACCEPTED_REVIEWS} WHERE received_at > submitted_at + INTERVAL 1 DAY"
    assert assert_matches_sql(results["late"], late_sql, awkward_dir) > 0


def test_stream_follow_ups_matches_batch(rough_run, awkward_dir, out):
    matches = rough_run(activity.stream_follow_ups, [REQUESTS, SUBMISSIONS], out=out)[
        "matches"
    ]
    assert_matches_sql(matches, streams.STREAM_REVIEWS_AFTER_REQUESTS_SQL, awkward_dir)


def test_stream_answers_matches_batch(rough_run, awkward_dir, out):
    catalog = CATALOG.path(awkward_dir)
    results = rough_run(
        serving.stream_answers, [REQUESTS], catalog=catalog, model=awkward_dir, out=out
    )
    assert_matches_sql(
        results["answers"].drop("user_kind"), SERVE_FROM_STORED_MODEL_SQL, awkward_dir
    )


def test_stream_user_vectors_matches_uninterrupted_run(
    spark, rough_run, awkward_dir, out
):
    job_kwargs = {"log": RATINGS.path(awkward_dir), "model": awkward_dir, "out": out}
    actual = sorted(
        rough_run(serving.stream_user_vectors, [SUBMISSIONS], 1, **job_kwargs)[
            "user_vectors"
        ].collect()
    )
    expected = sorted(streams.stream_refresh_user_vectors(spark, awkward_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert np.allclose([row.features for row in actual], [row[2:] for row in expected])


def test_stream_service_ingests_and_serves_exactly_once(
    spark, rough_run, awkward_dir, out
):
    log = create_log_copy(spark, awkward_dir)
    job_kwargs = {
        "onboarding": ONBOARDING.path(awkward_dir),
        "catalog": CATALOG.path(awkward_dir),
        "log": log,
    }
    fast_settings = ModelSettings(iterations=2)
    results = rough_run(
        serving.stream_service,
        [REQUESTS, SUBMISSIONS],
        2,
        out=out,
        settings=fast_settings,
        **job_kwargs,
    )
    assert_matches_sql(
        RatingLog(spark, log).appended(), streams.STREAM_INTAKE_TO_LOG_SQL, awkward_dir
    )

    position_counts = to_multiset(results["answers"].select("request_id", "pos"))
    assert set(position_counts.values()) == {1}
    model_users = {row.id for row in load_model(spark, out).users.collect()} - {999}
    no_preferences_sql = f"SELECT request_id, user_id FROM {PARSED_REQUESTS} WHERE cook_time NOT IN (1, 2) AND spicy_pref <> 2"
    expected_requests = [
        request
        for request, user in fetch(awkward_dir, no_preferences_sql)
        if user in model_users
    ]
    assert expected_requests and all(
        (request, 1) in position_counts for request in expected_requests
    )


def test_new_user_is_served_from_model_including_their_starter_ratings(
    spark, tiny_dir, tmp_path, out
):
    requested_at = fetch(tiny_dir, "SELECT min(requested_at) FROM requests")[0][0]
    write_table(
        tmp_path / "requests",
        REQUESTS,
        [(1, requested_at, 2**50, "new", "3", "1", "1,2,3")],
    )
    (tmp_path / "submissions").mkdir()
    input_dirs = str(tmp_path / "requests"), str(tmp_path / "submissions")
    table_paths = (
        ONBOARDING.path(tiny_dir),
        CATALOG.path(tiny_dir),
        create_log_copy(spark, tiny_dir),
    )
    recommendations = serving.stream_service(
        spark, *input_dirs, *table_paths, out, ModelSettings(iterations=2)
    )["answers"]
    assert to_multiset(recommendations.select("user_id")) == {(2**50,): 20}


def test_single_review_updates_user_recommendations_without_retraining(
    spark, tiny_dir, tmp_path, out
):
    event_time = datetime(2024, 3, 1)
    log = create_log_copy(spark, tiny_dir)

    def submit_and_serve(event_id):
        write_table(
            tmp_path / "requests",
            REQUESTS,
            [(event_id, event_time, 7, "returning", "3", "1", None)],
            f"r{event_id}",
        )
        review = event_id, event_time, event_time, "7", "yes", "27208", "90"
        write_table(tmp_path / "submissions", SUBMISSIONS, [review], f"s{event_id}")
        input_dirs = str(tmp_path / "requests"), str(tmp_path / "submissions")
        table_paths = ONBOARDING.path(tiny_dir), CATALOG.path(tiny_dir), log
        recommendations = serving.stream_service(
            spark, *input_dirs, *table_paths, out, ModelSettings(iterations=2)
        )["answers"]
        return recommendations.filter(recommendations.request_id == event_id).collect()

    submit_and_serve(1)
    with mock.patch.object(
        serving, "fit_als", side_effect=AssertionError("one review is no reason to fit")
    ):
        rows = submit_and_serve(2)
    recipe_vectors = {
        row.id: np.array(row.features)
        for row in load_model(spark, out).recipes.collect()
    }
    ratings = (
        read_ratings(spark, log).filter("user_id = 7 AND abs(rating) < 1000").collect()
    )
    _, user_vector = fit_nonnegative_vectors(ratings, recipe_vectors)[7]
    assert rows and all(
        row.rating
        == pytest.approx(user_vector @ recipe_vectors[row.recipe_id], rel=1e-4)
        for row in rows
    )


def test_part_and_file_counts_stay_bounded_across_micro_batches(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(rating_log, "MAX_SMALL_FILES", MAX_PARTS)
    counts_table = KeyedTable("counts", ["user_id"], {"count": "sum(count)"})
    log = str(tmp_path / "log")
    ratings = [(i % 5, i, 1.0) for i in range(50)]
    for row in ratings:
        write_table(tmp_path / "inbox", RATINGS, [row], f"batch{row[1]}")

    def process_batch(batch_df, store, marks):
        target_log = RatingLog(spark, log, create=True)
        target_log.limit_small_files()
        target_log.append(batch_df)
        upsert(
            store,
            [(counts_table, batch_df.selectExpr("user_id", "1L AS count"))],
            marks,
            append={"rows": batch_df},
        )

    run_stream(
        read_parquet_stream(spark, RATINGS, str(tmp_path / "inbox"), 1),
        "copy",
        out,
        process_batch,
        every=None,
    )
    store = Store(spark, out)
    assert (
        to_multiset(store.read("rows"))
        == read_log_as_plain_parquet(spark, log)
        == to_multiset(ratings)
    )
    assert to_multiset(read_table(store, "counts")) == to_multiset(
        (user, 10) for user in range(5)
    )
    assert (
        max(
            map(
                len,
                [
                    store.parts("rows"),
                    store.parts("counts"),
                    list(Path(log).glob("*.parquet")),
                ],
            )
        )
        <= MAX_PARTS
    )
    assert len(list(Path(out, "_parts").iterdir())) <= 4 * MAX_PARTS


def test_allowed_lateness_is_inclusive_and_state_uses_rocksdb(spark, tmp_path, out):
    submitted_at = datetime(2024, 3, 1)
    delays = {1: timedelta(days=1), 2: timedelta(days=1, microseconds=1)}
    reviews = [
        (n, submitted_at, submitted_at + delay, "1", "yes", str(n), "5")
        for n, delay in delays.items()
    ]
    write_table(tmp_path / "inbox", SUBMISSIONS, reviews)
    results = activity.stream_daily_chart(spark, str(tmp_path / "inbox"), out)
    assert [
        [row.recipe_id for row in results[name].collect()] for name in ("chart", "late")
    ] == [[1], [2]]
    assert list(Path(out).rglob("*.changelog")) and not list(Path(out).rglob("*.delta"))


def test_each_input_file_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "deliveries"
    log = str(tmp_path / "log")
    input_dir.mkdir()
    for name, after_commit in (("a.csv", True), ("b.csv", False)):
        (input_dir / name).write_text(
            f'{HEADER}\n1,2,,5,"feeds\n3,4,or,5,guests"\n1,2,,0,\n'
        )
        with stop_at_commit(1, after_commit), pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            log_feeds.stream_deliveries(spark, str(input_dir), log)
    for _ in range(2):
        assert to_multiset(
            log_feeds.stream_deliveries(spark, str(input_dir), log)["log"]
        ) == {(1, 2, 5.0): 2}
    assert read_log_as_plain_parquet(spark, log) == {(1, 2, 5.0): 2}


def test_micro_batch_is_retried_on_commit_conflict(spark, awkward_dir, tmp_path, out):
    write_table(
        tmp_path / "inbox", REQUESTS, fetch(awkward_dir, "FROM requests LIMIT 3")
    )

    def append_with_conflict(batch_df, store, marks):
        if store.version == 0:
            Store(spark, out).commit(append={"requests": batch_df.limit(1)})
        store.commit(append={"requests": batch_df}, marks=marks)

    run_stream(
        read_parquet_stream(spark, REQUESTS, str(tmp_path / "inbox"), 1),
        "copy",
        out,
        append_with_conflict,
        every=None,
    )
    assert Store(spark, out).read("requests").count() == 4


def test_processing_time_trigger_keeps_ingesting_new_files(spark, tmp_path):
    input_dir = tmp_path / "deliveries"
    log = str(tmp_path / "log")
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            log_feeds.stream_deliveries,
            spark,
            str(input_dir),
            log,
            every="200 milliseconds",
        )
        try:
            for file_number in (1, 2):
                (input_dir / ".draft").write_text(f"{HEADER}\n{file_number},2,,5,\n")
                (input_dir / ".draft").rename(input_dir / f"{file_number}.csv")
                deadline = time.monotonic() + 120
                while (
                    Store(spark, log).version < file_number
                    and time.monotonic() < deadline
                    and not future.done()
                ):
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert to_multiset(future.result()["log"]) == to_multiset(
        [(1, 2, 5.0), (2, 2, 5.0)]
    )


def test_stream_with_no_input_returns_empty_results(spark, tmp_path, out):
    (tmp_path / "inbox").mkdir()
    results = activity.stream_daily_chart(spark, str(tmp_path / "inbox"), out)
    assert [df.count() for df in results.values()] == [0, 0]
