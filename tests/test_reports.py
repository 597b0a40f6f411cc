"""Tests for the secondary outputs that jobs store and report alongside their main table."""

from ratingflow.plans import ingest, intake
from ratingflow.queries.intake import VALIDATE_SUBMISSIONS_SQL
from ratingflow.queries.scoring import RANKING_QUALITY_SQL, RECOMMENDATION_EXPOSURE_SQL
from ratingflow.sources.tables import CATALOG, RATINGS, SUBMISSIONS
from tests.awkward_tables import HEADER
from tests.support import assert_matches_sql, to_multiset


def test_screening_stores_typed_ratings_and_raw_rejected_rows(
    spark, awkward_dir, tmp_path
):
    results = intake.screen_submissions(
        spark, SUBMISSIONS.path(awkward_dir), CATALOG.path(awkward_dir), str(tmp_path)
    )
    accepted_sql = f"SELECT user_id, recipe_id, rating FROM ({VALIDATE_SUBMISSIONS_SQL}) WHERE status = 'accepted'"
    rejected_sql = f"""
        SELECT DISTINCT submissions.*, status
        FROM submissions JOIN ({VALIDATE_SUBMISSIONS_SQL}) USING (submission_id) WHERE status <> 'accepted'"""
    assert assert_matches_sql(results["accepted"], accepted_sql, awkward_dir) > 0
    assert assert_matches_sql(results["quarantine"], rejected_sql, awkward_dir) > 0


def test_inspect_deliveries_returns_audit_reviews_and_column_types(spark, tmp_path):
    (tmp_path / "monday morning.csv").write_text(f'{HEADER}\n1,2,,5,"two\nlines"\n3\n')
    results = ingest.inspect_deliveries(spark, str(tmp_path))
    assert to_multiset(results["audit"]) == to_multiset(
        [("monday morning.csv", 3, 2, 1, 1, 0)]
    )
    assert (results["reviews"].count(), results["column_types"].count()) == (2, 5)
