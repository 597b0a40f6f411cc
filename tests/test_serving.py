"""Tests for serving recommendation requests with pretrained and newly trained models."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from ratingflow.config import ModelSettings
from ratingflow.functions.preferences import decode_cuisines
from ratingflow.model import FactorModel
from ratingflow.operators.scoring import flatten_recommendations
from ratingflow.operators.serving import answer_requests
from ratingflow.operators.timeline import attribute_reviews
from ratingflow.plans import serving as jobs
from ratingflow.queries import serving
from ratingflow.queries.common import (
    ACCEPTED_REVIEWS,
    CLEAN_EXPORT,
    ELIGIBLE_RATINGS,
    PAIR_HASH,
    PARSED_REQUESTS,
    STARTER_RATINGS,
    TYPED_EXPORT,
    create_log_copy,
)
from ratingflow.sources import tables
from ratingflow.sources.csv_files import write_csv
from ratingflow.sources.models import load_model
from ratingflow.sources.rating_log import read_ratings
from ratingflow.sources.store import Store
from tests.awkward_tables import write_table
from tests.brute_force import fit_nonnegative_vectors, fetch, load_vectors
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    stop_at_commit,
)

FAST_SETTINGS = ModelSettings(iterations=2)


def mean_rating_by_recipe(ratings):
    ratings_by_recipe = defaultdict(list)
    for _, recipe, value, *_ in ratings:
        ratings_by_recipe[recipe].append(value)
    return {recipe: np.mean(values) for recipe, values in ratings_by_recipe.items()}


def ranked_lists(rows, group_col, score_col):
    """Group rows into ranked recipe lists, asserting consecutive positions and descending scores."""
    lists = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["pos"]):
        lists[row[group_col]].append((-row[score_col], row["recipe_id"]))
        assert row["pos"] == len(lists[row[group_col]]) <= 20
    assert all(entries == sorted(entries) for entries in lists.values())
    return {
        key: tuple(recipe for _, recipe in entries) for key, entries in lists.items()
    }


def assert_lists_differ_and_favour_good_recipes(lists, ratings):
    means = mean_rating_by_recipe(ratings)
    assert len(set(lists.values())) > 1
    recommended_means = [
        means[recipe]
        for entries in lists.values()
        for recipe in entries
        if recipe in means
    ]
    assert np.mean(recommended_means) > np.mean(list(means.values()))


def test_decode_cuisines_preserves_order_and_duplicates(spark):
    cases = {
        "1,4,6": ["american", "mexican", "indian"],
        " 2 ,\t2,12": ["asian", "asian", "middle-eastern"],
        "11,x,13,01,1 2,,+3": ["thai"],
        "": [],
        None: [],
    }
    codes_df = spark.createDataFrame([(codes,) for codes in cases], "codes string")
    assert (
        dict(codes_df.select("codes", decode_cuisines(col("codes"))).collect()) == cases
    )


def test_preferences_filter_ranked_candidates(spark):
    labels = [
        (15, "not spicy"),
        (30, "spicy"),
        (30, "not spicy"),
        (60, "not spicy"),
        (60, None),
        (None, "not spicy"),
    ]
    catalog = spark.createDataFrame(
        [
            (i, None, None, time and f"{time}-minutes-or-less", spice)
            for i, (time, spice) in enumerate(labels, 1)
        ],
        tables.CATALOG.schema,
    )
    scores = [5.5, 5.0, 4.5, 4.5, 4.0, 3.5, 3.0]
    model = FactorModel(
        spark.createDataFrame([(1, [1.0])], tables.USER_FACTORS.schema),
        spark.createDataFrame(
            [(i, [score]) for i, score in enumerate(scores, 1)],
            tables.USER_FACTORS.schema,
        ),
        rank=1,
    )
    # Map each request's (user_id, cook_time, spicy_pref, k) to the expected recipe IDs.
    cases = {
        (1, 1, 1, 20): (2, 3),
        (1, 1, 2, 20): (3,),
        (1, 2, 1, 20): (2, 3, 4, 5),
        (1, 2, 2, 20): (3, 4),
        (1, 3, 1, 20): (1, 2, 3, 4, 5, 6),
        (1, -9, 2, 20): (1, 3, 4, 6),
        (1, 1, 2, 2): (),
        (2, 3, 1, 20): (),
    }
    requests = spark.createDataFrame(
        [(request_id, "new", *case) for request_id, case in enumerate(cases)],
        "request_id bigint, user_kind string, user_id bigint, cook_time int, spicy_pref int, k int",
    )
    lists = ranked_lists(
        answer_requests(requests, model, catalog).collect(), "request_id", "rating"
    )
    assert [lists.get(request_id, ()) for request_id in range(len(cases))] == list(
        cases.values()
    )


def test_flattening_skips_empty_and_null_lists(spark):
    recommendations = spark.createDataFrame(
        [(1, [(9, 2.0), (8, 1.0)]), (2, []), (3, None)],
        "user_id bigint, recommendations array<struct<recipe_id: bigint, rating: float>>",
    )
    assert to_multiset(flatten_recommendations(recommendations)) == to_multiset(
        [(1, 1, 9, 2.0), (1, 2, 8, 1.0)]
    )


def test_new_users_with_starter_ratings_get_highly_rated_recipes(spark, data_dir):
    lists = ranked_lists(
        serving.recommend_new_users(spark, data_dir).collect(), "request_id", "rating"
    )
    request_ids = {
        row[0]
        for row in fetch(data_dir, f"FROM {PARSED_REQUESTS} WHERE user_kind = 'new'")
    }
    seeded_ids = {row[0] for row in fetch(data_dir, f"FROM {STARTER_RATINGS}")}
    assert lists.keys() <= request_ids and len(lists.keys() & seeded_ids) >= 0.8 * len(
        seeded_ids
    )
    assert_lists_differ_and_favour_good_recipes(
        lists, fetch(data_dir, f"FROM {ELIGIBLE_RATINGS}")
    )


def test_returning_users_with_ratings_get_highly_rated_recipes(spark, data_dir):
    lists = ranked_lists(
        serving.recommend_returning_users(spark, data_dir).collect(),
        "request_id",
        "rating",
    )
    user_by_request = dict(
        fetch(
            data_dir,
            f"SELECT request_id, user_id FROM {PARSED_REQUESTS} WHERE user_kind = 'returning'",
        )
    )
    ratings = fetch(data_dir, f"FROM {ELIGIBLE_RATINGS}")
    known_users = {row[0] for row in ratings}
    known_user_requests = {
        request for request, user in user_by_request.items() if user in known_users
    }
    assert lists.keys() <= user_by_request.keys() and len(
        lists.keys() & known_user_requests
    ) >= 0.6 * len(known_user_requests)
    assert_lists_differ_and_favour_good_recipes(lists, ratings)


def test_new_user_fold_in_matches_serving_from_stored_vectors(
    spark, either_dir, tmp_path
):
    starter_ratings = fetch(
        either_dir, f"SELECT request_id, recipe_id, rating FROM {STARTER_RATINGS}"
    )
    fits = fit_nonnegative_vectors(
        starter_ratings, load_vectors(either_dir, "item_factors")
    )
    # Treat each request as a separate user and store the brute-force solution as its factor vector.
    vectors = [(request, vector.tolist()) for request, (_, vector) in fits.items()]
    inputs = {
        "user_factors": spark.createDataFrame(vectors, ["id", "features"]),
        "requests": tables.REQUESTS.load(spark, either_dir).withColumn(
            "user_id", col("request_id")
        ),
        **{
            table.name: table.load(spark, either_dir)
            for table in (tables.RECIPE_FACTORS, tables.CATALOG)
        },
    }
    for name, df in inputs.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    recommendations = serving.serve_newcomers_by_fold_in(spark, either_dir).withColumn(
        "user_id", col("request_id")
    )
    assert (
        assert_matches_sql(
            recommendations, serving.SERVE_FROM_STORED_MODEL_SQL, str(tmp_path)
        )
        > 0
    )


def test_new_users_sharing_an_id_get_distinct_ids_and_recommendations(
    spark, tiny_dir, tmp_path
):
    new_users = [
        (1, 7, "1,2"),
        (2, 7, "6,11"),
        (3, None, "3,4"),
        (4, 2**50, "5,9"),
        (5, 7, "none"),
    ]
    requests = [
        (request_id, datetime(2024, 3, 1), user, "New", "3", "1", codes)
        for request_id, user, codes in new_users
    ]
    log = create_log_copy(spark, tiny_dir)
    inputs = (tables.ONBOARDING.path(tiny_dir), tables.CATALOG.path(tiny_dir))
    requests = write_table(tmp_path, tables.REQUESTS, requests)
    out = str(tmp_path / "out")
    args = requests, *inputs, log, tiny_dir, out, 1.0, FAST_SETTINGS
    with stop_at_commit(2, after=True), pytest.raises(SimulatedCrash):
        jobs.serve_newcomers(spark, *args)
    ratings_after_crash = to_multiset(read_ratings(spark, log))
    results = jobs.serve_newcomers(spark, *args)

    assigned_ids = {
        row.request_id: row.new_user_id for row in results["assignments"].collect()
    }
    assert (
        assigned_ids.keys() == {1, 2, 3, 5}
        and len(set(assigned_ids.values()) - {7}) == 4
    )
    expected_counts = {
        (request_id, user, assigned_ids.get(request_id, user)): 20
        for request_id, user, _ in new_users[:4]
    }
    assert (
        to_multiset(results["answers"].select("request_id", "old_user_id", "user_id"))
        == expected_counts
    )
    assert results["answers"].filter("pos = 1").select("rating").distinct().count() == 4
    assert to_multiset(read_ratings(spark, log)) == ratings_after_crash
    added = ratings_after_crash - to_multiset(tables.RATINGS.load(spark, tiny_dir))
    assert {user for user, _, _ in added} == {user for _, _, user in expected_counts}


def test_serves_single_request_from_scalar_arguments(spark, tiny_dir):
    log = create_log_copy(spark, tiny_dir)
    catalog = tables.CATALOG.path(tiny_dir)
    options = {
        "train_fraction": 1.0,
        "settings": FAST_SETTINGS,
        "onboarding": tables.ONBOARDING.path(tiny_dir),
    }
    new_user_results = jobs.answer_visitor(
        spark, log, catalog, "NEW", -1, 3, 1, cuisine_codes="3", **options
    )
    assert new_user_results["answer"].count() == 20
    rows = jobs.answer_visitor(
        spark, log, catalog, "returning", -2, 2, 2, 27208, 4.5, **options
    )["answer"].collect()
    assert sorted(row.pos for row in rows) == list(range(1, len(rows) + 1))
    assert {(row.user_id, row.spicy_or_no) for row in rows} == {(-2, "not spicy")}

    italian_filter = "cuisine = 'italian' AND recipe_id IS NOT NULL AND isfinite(sum_of_average_rating)"
    starter_ratings = fetch(
        tiny_dir,
        f"SELECT -1, recipe_id, sum_of_average_rating FROM onboarding_recipes WHERE {italian_filter}",
    )
    assert to_multiset(read_ratings(spark, log)) == to_multiset(
        [*fetch(tiny_dir, "FROM interactions"), *starter_ratings, (-2, 27208, 4.5)]
    )
    with pytest.raises(ValueError, match="kind"):
        jobs.answer_visitor(spark, log, catalog, "old", 1, 1, 1)


def test_review_is_attributed_to_latest_impression_as_of_submission(spark):
    times = [
        datetime(2024, 3, 1) + timedelta(seconds=s)
        for s in (0, 10, 10.000001, 20, 900_000.7)
    ]
    impressions = [
        (1, 4, times[1], 7, 5),
        (2, 9, times[1], 7, 5),
        (2, 3, times[1], 7, 5),
        (0, 1, times[2], 7, 5),
        (9, 1, times[3], 7, 6),
    ]
    schema = "request_id long, pos int, requested_at timestamp_ntz, user_id long, recipe_id long"
    impressions = spark.createDataFrame(impressions, schema)
    reviews = [(n, times[n], 7, 5, 4.0) for n in (0, 1, 4)] + [(5, times[4], 8, 5, 4.0)]
    schema = "submission_id long, submitted_at timestamp_ntz, user_id long, recipe_id long, rating float"
    attributions = attribute_reviews(
        impressions, spark.createDataFrame(reviews, schema)
    ).drop("user_id", "recipe_id", "rating")
    assert to_multiset(attributions) == to_multiset(
        [(0, None, None, None), (1, 2, 3, 0), (4, 0, 1, 899_990), (5, None, None, None)]
    )


def test_serves_at_least_half_of_mixed_request_batch(spark, tiny_dir):
    rows = serving.serve_request_batch(spark, tiny_dir).collect()
    assert {row.user_kind for row in rows} == {"new", "returning"}
    assert (
        len(ranked_lists(rows, "request_id", "rating"))
        >= len(fetch(tiny_dir, f"FROM {PARSED_REQUESTS}")) / 2
    )


def test_restarted_batch_appends_once_and_reuses_saved_model(
    spark, awkward_dir, tmp_path
):
    log = create_log_copy(spark, awkward_dir)
    out = str(tmp_path / "out")
    reference_dir = str(tmp_path / "used")
    for table in (tables.CATALOG, tables.ONBOARDING):
        write_csv(
            table.load(spark, awkward_dir),
            str(tmp_path / table.name),
            table.csv_headers,
        )
    catalog, onboarding = (
        str(tmp_path / table.name) for table in (tables.CATALOG, tables.ONBOARDING)
    )
    paths = (
        tables.REQUESTS.path(awkward_dir),
        catalog,
        log,
        out,
        onboarding,
        tables.SUBMISSIONS.path(awkward_dir),
    )

    with stop_at_commit(3), pytest.raises(SimulatedCrash):
        jobs.retrain_and_serve(spark, *paths, settings=FAST_SETTINGS)
    with mock.patch.object(
        jobs, "fit_als", side_effect=AssertionError("the saved model should be reused")
    ):
        recommendations = jobs.retrain_and_serve(spark, *paths, settings=FAST_SETTINGS)[
            "answers"
        ]

    sources = "interactions", STARTER_RATINGS, ACCEPTED_REVIEWS
    all_ratings_sql = " UNION ALL ".join(
        f"SELECT user_id, recipe_id, rating FROM {source}" for source in sources
    )
    assert to_multiset(read_ratings(spark, log)) == to_multiset(
        fetch(awkward_dir, all_ratings_sql)
    )

    model = load_model(spark, out)
    model.users.write.parquet(tables.USER_FACTORS.path(reference_dir))
    model.recipes.write.parquet(tables.RECIPE_FACTORS.path(reference_dir))
    tables.CATALOG.read(spark, catalog).write.parquet(
        tables.CATALOG.path(reference_dir)
    )
    tables.REQUESTS.load(spark, awkward_dir).write.parquet(
        tables.REQUESTS.path(reference_dir)
    )
    float_rating_sql = serving.SERVE_FROM_STORED_MODEL_SQL.replace(
        "DOUBLE[]) AS rating", "DOUBLE[])::FLOAT AS rating"
    )
    assert (
        assert_matches_sql(
            recommendations.drop("user_kind"), float_rating_sql, reference_dir
        )
        > 0
    )


def test_every_training_user_gets_full_recommendation_list(
    spark, either_dir, has_tastes
):
    ratings = fetch(either_dir, f"FROM {ELIGIBLE_RATINGS}")
    scores = {
        user: dict(entries)
        for user, entries in serving.recommend_all_users(spark, either_dir).collect()
    }
    assert scores.keys() == {row[0] for row in ratings}
    for entries in scores.values():
        assert len(entries) == 20 and list(entries) == sorted(
            entries, key=lambda recipe: (-entries[recipe], recipe)
        )
    if has_tastes:
        assert_lists_differ_and_favour_good_recipes(
            {user: tuple(user_scores) for user, user_scores in scores.items()}, ratings
        )
        errors = [
            scores[user][recipe] - rating
            for user, recipe, rating, _ in ratings
            if recipe in scores[user]
        ]
        assert np.mean(np.square(errors)) < 1


def test_implicit_feedback_beats_random_baseline_on_held_out_reviews(
    spark, either_dir, has_tastes
):
    pairs = fetch(
        either_dir,
        f"SELECT user_id, recipe_id, {PAIR_HASH} % 100 < 80 AS trains FROM {TYPED_EXPORT} WHERE trains IS NOT NULL",
    )
    recipes = {
        recipe
        for recipe, n in Counter(row[1] for row in pairs if row[2]).items()
        if n >= 5
    }
    seen = defaultdict(set)
    held_out = defaultdict(set)
    for user, recipe, is_train in pairs:
        if recipe in recipes:
            (seen if is_train else held_out)[user].add(recipe)
    lists = ranked_lists(
        serving.recommend_from_implicit_feedback(spark, either_dir).collect(),
        "user_id",
        "score",
    )
    assert lists.keys() == {user for user in seen if seen[user] != recipes}
    hits = baseline_hits = 0
    for user, entries in lists.items():
        candidates = recipes - seen[user]
        assert (
            len(set(entries) & candidates) == len(entries) == min(20, len(candidates))
        )
        hits += len(held_out[user] & set(entries))
        baseline_hits += len(held_out[user]) * len(entries) / len(candidates)
    if has_tastes:
        assert len(set(lists.values())) > 1 and hits > baseline_hits


def test_rebuild_recommends_highly_rated_recipes_for_every_training_user(
    spark, data_dir
):
    popular_sql = (
        f"(FROM {CLEAN_EXPORT} QUALIFY count(*) OVER (PARTITION BY recipe_id) >= 5)"
    )
    train = fetch(data_dir, f"FROM {popular_sql} WHERE {PAIR_HASH} % 100 < 80")
    names = dict(
        fetch(data_dir, "SELECT recipe_id, min(name) FROM recipes GROUP BY recipe_id")
    )
    rows = serving.rebuild_from_raw_export(spark, data_dir).collect()
    lists = ranked_lists(rows, "user_id", "rating")
    recipes = {row[1] for row in train}
    assert lists.keys() == {row[0] for row in train}
    assert all(len(set(entries) & recipes) == 20 for entries in lists.values())
    assert all(row.name == names.get(row.recipe_id) for row in rows)
    assert_lists_differ_and_favour_good_recipes(lists, train)


def test_rebuild_resumes_from_last_completed_stage(spark, awkward_dir, tmp_path):
    log = str(tmp_path / "log")
    out = str(tmp_path / "out")
    args = (
        spark,
        tables.RAW_REVIEWS.path(awkward_dir),
        tables.CATALOG.path(awkward_dir),
        log,
        out,
        "monday",
    )
    for _ in range(3):
        with stop_at_commit(1, after=True), pytest.raises(SimulatedCrash):
            jobs.rebuild(*args, settings=FAST_SETTINGS)
    results = jobs.rebuild(*args, settings=FAST_SETTINGS)
    assert (Store(spark, log).version, Store(spark, out).version) == (1, 3)
    assert results["profile"].first().review_count == len(
        fetch(awkward_dir, f"FROM {CLEAN_EXPORT}")
    )
    assert results["lists"].count() == 20 * load_model(spark, out).users.count() > 0
