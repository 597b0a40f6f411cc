"""Tests for the disk usage of retraining jobs. The input tables are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratingflow.config import ModelSettings
from ratingflow.plans import serving
from ratingflow.sources.rating_log import RatingLog
from ratingflow.sources.scratch import new_scratch_path
from ratingflow.sources.store import publish
from ratingflow.sources.tables import (
    CATALOG,
    ONBOARDING,
    RATINGS,
    REQUESTS,
    SUBMISSIONS,
)
from tests.awkward_tables import write_table
from tests.support import to_multiset, physical_plan

FAST_SETTINGS = ModelSettings(iterations=1)


@pytest.fixture
def scratch_rows(spark):
    """Return a function that counts rows in scratch files created during the test that have a given column."""
    scratch_dir = Path(new_scratch_path(spark, "table").removeprefix("file:")).parent
    existing_files = set(scratch_dir.rglob("*.parquet"))

    def count_rows(column):
        files = map(
            pq.ParquetFile, set(scratch_dir.rglob("*.parquet")) - existing_files
        )
        return sum(
            file.metadata.num_rows
            for file in files
            if column in file.schema_arrow.names
        )

    return count_rows


@pytest.fixture
def log(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "log")
    RatingLog(spark, path, create=True).overwrite(RATINGS.load(spark, awkward_dir))
    return path


def test_serve_newcomers_retains_original_user_ids_without_extra_join(
    spark, awkward_dir, log, tmp_path, monkeypatch
):
    inputs = [table.path(awkward_dir) for table in (REQUESTS, ONBOARDING, CATALOG)]
    plans = {}

    def publish_spy(df, path, name):
        plans[name] = physical_plan(df)
        return publish(df, path, name)

    monkeypatch.setattr(serving, "publish", publish_spy)
    results = serving.serve_newcomers(
        spark, *inputs, log, awkward_dir, str(tmp_path / "out"), settings=FAST_SETTINGS
    )
    old_ids = to_multiset(results["answers"].select("request_id", "old_user_id"))
    assert (
        old_ids
        and old_ids.keys()
        <= to_multiset(
            REQUESTS.load(spark, awkward_dir).select("request_id", "user_id")
        ).keys()
    )
    assert "Join [request_id" not in plans["answers"]


def test_serving_leaves_no_model_copy_or_candidates_in_scratch(
    spark, awkward_dir, log, tmp_path, scratch_rows, nothing_is_small
):
    paths = (
        REQUESTS.path(awkward_dir),
        CATALOG.path(awkward_dir),
        log,
        str(tmp_path / "out"),
    )
    options = {
        "submissions": SUBMISSIONS.path(awkward_dir),
        "user_kind": "returning",
        "settings": FAST_SETTINGS,
    }
    assert serving.retrain_and_serve(spark, *paths, **options)["answers"].count() > 0
    assert scratch_rows("features") == scratch_rows("recipe_id") == 0


def test_answer_visitor_keeps_recommendations_but_not_model_in_scratch(
    spark, awkward_dir, log, scratch_rows
):
    results = serving.answer_visitor(
        spark,
        log,
        CATALOG.path(awkward_dir),
        "returning",
        7,
        3,
        1,
        settings=FAST_SETTINGS,
    )
    assert scratch_rows("features") == 0
    assert len(results["answer"].collect()) == scratch_rows("recipe_id") > 0
