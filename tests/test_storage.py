"""Tests for atomic table commits, crash recovery and idempotent job reruns."""

from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from ratingflow.plans import catalog, ingest, intake
from ratingflow.queries.cleaning import CLEAN_REVIEWS_TO_LOG_SQL
from ratingflow.queries.common import STARTER_RATINGS, create_log_copy
from ratingflow.queries.intake import (
    APPEND_SUBMITTED_REVIEWS_SQL,
    UPSERT_CURRENT_RATINGS_SQL,
)
from ratingflow.sources import keyed_table, rating_log, scratch
from ratingflow.sources.files import Location
from ratingflow.sources.rating_log import RatingLog, ratings_from_rows, read_ratings
from ratingflow.sources.store import ConcurrentCommitError, Store
from ratingflow.sources.tables import (
    CATALOG,
    ONBOARDING,
    RATINGS,
    RAW_RECIPES,
    RAW_REVIEWS,
    REQUESTS,
    SUBMISSIONS,
)
from tests.awkward_tables import write_table
from tests.brute_force import fetch
from tests.support import (
    NAN,
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    read_log_as_plain_parquet,
    stop_at_commit,
)


def parquet_files(directory):
    return set(Path(directory).glob("*.parquet"))


def fetch_table_rows(table, data_dir):
    return fetch(data_dir, f"FROM {table.name}")


def test_commit_updates_tables_and_marks_atomically(spark, tmp_path):
    commit_kwargs = {
        "replace": {"a": spark.range(3)},
        "append": {"b": spark.range(2)},
        "marks": {"batch": 1},
    }
    Store(spark, str(tmp_path)).commit(
        replace={"a": spark.range(1), "b": spark.range(1)}
    )

    def read_state():
        store = Store(spark, str(tmp_path))
        return store.read("a").count(), store.read("b").count(), store.mark("batch")

    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        Store(spark, str(tmp_path)).commit(**commit_kwargs)
    assert read_state() == (1, 1, None)
    Store(spark, str(tmp_path)).commit(**commit_kwargs)
    assert read_state() == (3, 3, 1)


def test_store_loads_latest_commit(spark, tmp_path):
    for version in range(1, 40):
        Store(spark, str(tmp_path)).commit(marks={"number": version})
        assert Store(spark, str(tmp_path)).mark("number") == version


def test_stale_writer_cannot_overwrite_concurrent_append(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    writer.commit(append={"a": spark.range(1)})
    with pytest.raises(ConcurrentCommitError):
        stale_writer.commit(replace={"a": spark.range(5)})
    assert Store(spark, str(tmp_path)).read("a").count() == 1


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(append={"a": spark.range(1)})
    with pytest.raises(ValueError, match="Cannot append"):
        store.commit(append={"a": spark.range(1).select(col("id").cast("double"))})
    with pytest.raises(FileNotFoundError, match="no table 'b'"):
        store.read("b")


@pytest.mark.parametrize("job", [ingest.clean_export, ingest.reclean_export])
def test_crash_during_cleaning_leaves_log_unchanged(spark, awkward_dir, job):
    log = create_log_copy(spark, awkward_dir)
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        job(spark, RAW_REVIEWS.path(awkward_dir), log)
    assert to_multiset(read_ratings(spark, log)) == to_multiset(
        fetch_table_rows(RATINGS, awkward_dir)
    )


def test_overwrite_drops_appended_rows_but_replace_import_keeps_them(spark, tmp_path):
    log = RatingLog(spark, str(tmp_path), create=True)
    log.append(
        spark.createDataFrame(
            [(1, 1, 1.0)], "user_id int, recipe_id int, rating double"
        )
    )
    log.replace_import(ratings_from_rows(spark, [(2, 2, 2)]))
    assert to_multiset(log.read_with_source()) == to_multiset(
        [(1, 1, 1.0, "review"), (2, 2, 2.0, "import")]
    )
    log.overwrite(ratings_from_rows(spark, [(3, 3, 3)]))
    assert to_multiset(log.read()) == to_multiset([(3, 3, 3.0)])


def test_reclean_is_idempotent_and_preserves_appended_rows(spark, awkward_dir):
    log = create_log_copy(spark, awkward_dir)
    intake.add_review(spark, log, 1, 2, 3)
    for _ in range(2):
        results = ingest.reclean_export(spark, RAW_REVIEWS.path(awkward_dir), log)
    imported = [
        (*row, "import") for row in fetch(awkward_dir, CLEAN_REVIEWS_TO_LOG_SQL)
    ]
    assert to_multiset(results["log"]) == to_multiset(
        [*imported, (1, 2, 3.0, "review")]
    )


def test_intake_deduplicates_overlapping_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    log = create_log_copy(spark, awkward_dir)
    submissions_subset = write_table(
        tmp_path, SUBMISSIONS, fetch_table_rows(SUBMISSIONS, awkward_dir)[::2]
    )
    requests_subset = write_table(
        tmp_path, REQUESTS, fetch_table_rows(REQUESTS, awkward_dir)[::2]
    )
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        intake.add_submitted_reviews(spark, SUBMISSIONS.path(awkward_dir), log)
    full_inputs = REQUESTS.path(awkward_dir), SUBMISSIONS.path(awkward_dir)
    for requests, submissions in [
        (requests_subset, submissions_subset),
        full_inputs,
        full_inputs,
    ]:
        intake.add_starter_ratings(spark, requests, ONBOARDING.path(awkward_dir), log)
        intake.add_submitted_reviews(spark, submissions, log)
    expected_sql = f"{APPEND_SUBMITTED_REVIEWS_SQL} UNION ALL SELECT user_id, recipe_id, rating FROM {STARTER_RATINGS}"
    assert_matches_sql(read_ratings(spark, log), expected_sql, awkward_dir)
    assert Store(spark, log).version == 5


def test_add_review_appends_to_plain_parquet_directory(spark, tmp_path):
    log = str(tmp_path / "log")
    spark.createDataFrame(
        [(1, 2, 3.0)], "user_id int, recipe_id int, rating float"
    ).write.parquet(log)
    for _ in range(2):
        intake.add_review(spark, log, 1, 2, 4.5)
        intake.add_review(spark, log, 2**40, 2, 9, submission_id=77)
    with pytest.raises(ValueError, match="finite"):
        intake.add_review(spark, log, 1, 2, NAN)
    assert to_multiset(read_ratings(spark, log)) == to_multiset(
        [(1, 2, 3.0), (1, 2, 4.5), (1, 2, 4.5), (2**40, 2, 9.0)]
    )
    assert ingest.profile_log(spark, log)["profile"].first().review_count == 4


def test_add_review_raises_on_nonexistent_log_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rating log"):
        intake.add_review(spark, str(tmp_path / "lgo"), 1, 2, 3)


def test_partitioned_log_is_read_only(spark, tmp_path):
    log = str(tmp_path / "log")
    ratings_from_rows(spark, [(1, 2, 3)]).withColumn(
        "year", lit(2024)
    ).write.partitionBy("year").parquet(log)
    with pytest.raises(ValueError, match="partition folders"):
        intake.add_review(spark, log, 1, 2, 4)
    assert to_multiset(read_ratings(spark, log)) == to_multiset([(1, 2, 3.0)])


def test_plain_parquet_read_matches_log_after_every_write(spark, awkward_dir, tmp_path):
    export = RAW_REVIEWS.path(awkward_dir)
    onboarding = ONBOARDING.path(awkward_dir)
    external_log = str(tmp_path / "foreign")
    new_log = str(tmp_path / "new")
    RATINGS.load(spark, awkward_dir).write.parquet(external_log)
    for log, update_log in [
        (
            external_log,
            partial(intake.add_submitted_reviews, spark, SUBMISSIONS.path(awkward_dir)),
        ),
        (external_log, partial(ingest.reclean_export, spark, export)),
        (external_log, partial(ingest.clean_export, spark, export)),
        (new_log, partial(ingest.clean_export, spark, export)),
        (
            new_log,
            partial(
                intake.add_starter_ratings,
                spark,
                REQUESTS.path(awkward_dir),
                onboarding,
            ),
        ),
    ]:
        update_log(log)
        assert read_log_as_plain_parquet(spark, log) == to_multiset(
            read_ratings(spark, log)
        )
    assert read_log_as_plain_parquet(spark, external_log) == to_multiset(
        fetch(awkward_dir, CLEAN_REVIEWS_TO_LOG_SQL)
    )


@pytest.mark.parametrize("moves_done", [0, 2, 4])
def test_next_reader_completes_interrupted_file_renames(spark, tmp_path, moves_done):
    old_rows, new_rows = (
        [(user, recipe, 1.0) for user in range(9)] for recipe in (1, 2)
    )
    log = RatingLog(spark, str(tmp_path), create=True)
    log.overwrite(ratings_from_rows(spark, old_rows).repartitionByRange(3, "user_id"))
    side_effects = iter(
        [Location.move_once] * moves_done + [mock.Mock(side_effect=SimulatedCrash)]
    )
    with mock.patch.object(
        Location, "move_once", lambda *paths: next(side_effects)(*paths)
    ), pytest.raises(SimulatedCrash):
        log.overwrite(
            ratings_from_rows(spark, new_rows).repartitionByRange(3, "user_id")
        )
    assert (
        to_multiset(read_ratings(spark, str(tmp_path)))
        == to_multiset(new_rows)
        == read_log_as_plain_parquet(spark, str(tmp_path))
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, awkward_dir, tmp_path):
    log = str(tmp_path / "log")
    RATINGS.load(spark, awkward_dir).repartition(20).write.parquet(log)
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        ingest.compact_log(spark, log)
    assert read_log_as_plain_parquet(spark, log) == to_multiset(
        fetch_table_rows(RATINGS, awkward_dir)
    )
    ingest.compact_log(spark, log)
    assert len(parquet_files(log)) == 1
    for user in (1, 2):
        intake.add_review(spark, log, user, 2, 3, submission_id=user)
    ingest.compact_log(spark, log)
    intake.add_review(spark, log, 1, 2, 3, submission_id=1)
    assert read_log_as_plain_parquet(spark, log) == to_multiset(
        [*fetch_table_rows(RATINGS, awkward_dir), (1, 2, 3.0), (2, 2, 3.0)]
    )


def test_compaction_archives_files_from_other_runs(spark, awkward_dir, tmp_path):
    log = str(tmp_path / "log")
    RATINGS.load(spark, awkward_dir).repartition(8).write.parquet(log)
    original_files = {path.name: path.read_bytes() for path in parquet_files(log)}
    ingest.compact_log(
        spark, log, target_bytes=sum(map(len, original_files.values())) * 2 // 3
    )
    assert len(parquet_files(log)) == 2
    assert {
        path.name: path.read_bytes()
        for path in Path(log, "_retired").rglob("*.parquet")
    } == original_files


def test_compaction_skips_large_files(spark, data_dir):
    log = create_log_copy(spark, data_dir)
    large_files = parquet_files(log)
    for user in range(3):
        intake.add_review(spark, log, user, 1, 5)
    for _ in range(2):
        ingest.compact_log(spark, log, target_bytes=20_000)
    assert (
        large_files < parquet_files(log) and len(parquet_files(log) - large_files) == 1
    )
    assert Store(spark, log).version == 5


def test_compaction_aborts_on_checksum_mismatch(spark, tmp_path):
    log = RatingLog(spark, str(tmp_path), create=True)
    log.overwrite(
        ratings_from_rows(spark, [(user, 1, 1) for user in range(9)]).repartition(3)
    )
    with mock.patch.object(rating_log, "_checksum", side_effect=[1, 2]), pytest.raises(
        RuntimeError
    ):
        log.compact()
    assert Store(spark, str(tmp_path)).version == 1


def test_add_starter_ratings_returns_only_current_batch(spark, awkward_dir, tmp_path):
    log = create_log_copy(spark, awkward_dir)
    requests = fetch_table_rows(REQUESTS, awkward_dir)
    for parity in (0, 1):
        batch = write_table(
            tmp_path,
            REQUESTS,
            [row for row in requests if row[0] % 2 == parity],
            f"batch{parity}",
        )
        added = intake.add_starter_ratings(
            spark, batch, ONBOARDING.path(awkward_dir), log
        )["starter_ratings"]
        assert (
            assert_matches_sql(
                added,
                f"FROM {STARTER_RATINGS} WHERE request_id % 2 = {parity}",
                awkward_dir,
            )
            > 0
        )


def test_merge_recipe_export_is_idempotent(spark, awkward_dir, tmp_path):
    export = RAW_RECIPES.path(awkward_dir)
    out = str(tmp_path)
    first_run = catalog.merge_recipe_export(
        spark, export, CATALOG.path(awkward_dir), out
    )
    second_run = catalog.merge_recipe_export(spark, export, out, out)
    assert to_multiset(second_run["catalog"]) == to_multiset(
        first_run["catalog"].withColumn("action", lit("unchanged"))
    )


def test_current_ratings_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 3)
    log = RATINGS.path(awkward_dir)
    out = str(tmp_path / "out")
    sorted_submissions = sorted(
        fetch_table_rows(SUBMISSIONS, awkward_dir), key=lambda row: row[1]
    )
    newer_batch = write_table(tmp_path, SUBMISSIONS, sorted_submissions[100:], "newer")
    older_batch = write_table(tmp_path, SUBMISSIONS, sorted_submissions[:200])
    with stop_at_commit(3), pytest.raises(SimulatedCrash):
        intake.update_current_ratings(spark, log, newer_batch, out, batches=2)
    intake.update_current_ratings(spark, log, newer_batch, out, batches=2)
    table = intake.update_current_ratings(spark, log, older_batch, out, batches=1)[
        "current_ratings"
    ]
    assert_matches_sql(table, UPSERT_CURRENT_RATINGS_SQL, awkward_dir)
    assert len(Store(spark, out).parts("current_ratings")) < 3


def test_new_user_ids_are_unique_and_stable_across_runs(spark, awkward_dir, tmp_path):
    def assign_ids(requests, log, out):
        assignments = intake.assign_newcomer_ids(
            spark, requests, log, awkward_dir, str(tmp_path / out)
        )["assignments"]
        return assignments.collect()

    # Seed the log with the first candidate IDs to force a collision and a retry for every new user.
    colliding_ids = {
        row.new_user_id
        for row in assign_ids(
            REQUESTS.path(awkward_dir), RATINGS.path(awkward_dir), "trial"
        )
    }
    log = write_table(tmp_path, RATINGS, [(user, 1, 5.0) for user in colliding_ids])
    previous_rows = assign_ids(
        write_table(tmp_path, REQUESTS, fetch_table_rows(REQUESTS, awkward_dir)[::2]),
        log,
        "ids",
    )
    rows = assign_ids(REQUESTS.path(awkward_dir), log, "ids")

    new_users_sql = (
        "FROM requests WHERE lower(user_kind) = 'new' AND coalesce(user_id, 7) = 7"
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        fetch(awkward_dir, f"SELECT DISTINCT request_id, user_id {new_users_sql}")
    )
    assigned_ids = {row.new_user_id for row in rows}
    assert (
        len(assigned_ids) == len(rows)
        and min(assigned_ids) > 7
        and not assigned_ids & colliding_ids
    )
    assert previous_rows and set(previous_rows) < set(rows)


def test_scratch_tables_are_written_to_checkpoint_directory(spark):
    checkpoint_dir = scratch.checkpoint_folder(spark).removeprefix("file:")
    checkpoint = scratch.IterationCheckpoint(spark)
    first_df = checkpoint.save(spark.range(3).coalesce(1))
    (first_file,) = [Path(uri.removeprefix("file://")) for uri in first_df.inputFiles()]
    assert first_file.is_relative_to(checkpoint_dir) and first_file.exists()
    assert checkpoint.save(first_df.union(first_df)).count() == 6
    assert not first_file.exists()


def test_scratch_scope_cleans_up_only_its_own_resources(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope():
        (scoped_file,) = scratch.materialize(outer_df.coalesce(1)).inputFiles()
        broadcast = scratch.share(spark, [1])
    assert not Path(scoped_file.removeprefix("file://")).exists()
    with pytest.raises(FileNotFoundError):
        assert broadcast.value
    assert outer_df.count() == scratch.materialize(outer_df).count() == 2


def test_cluster_requires_explicit_checkpoint_directory():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_folder(mock_spark)
