"""Queries that serve recommendation requests from the stored model or a retrained one."""

from pyspark.sql import DataFrame, SparkSession

from ratingflow.config import RECOMMENDATION_COUNT
from ratingflow.operators import selection, serving
from ratingflow.operators.factorization import fit_als
from ratingflow.operators.newcomers import answer_new_user_requests
from ratingflow.operators.scoring import recommend
from ratingflow.plans import serving as jobs
from ratingflow.queries.common import (
    ACCEPTED_REVIEWS,
    ALL_SCORES,
    ELIGIBLE_RATINGS,
    PARSED_REQUESTS,
    RANKED_SCORES,
    load_valid_requests,
    create_log_copy,
)
from ratingflow.sources.models import load_model
from ratingflow.sources.scratch import new_scratch_path
from ratingflow.sources.tables import (
    CATALOG,
    ONBOARDING,
    RATINGS,
    RAW_REVIEWS,
    REQUESTS,
    SUBMISSIONS,
)

_SUITS_TIME = """
    CASE cook_time WHEN 1 THEN time_to_cook = '30-minutes-or-less'
                   WHEN 2 THEN time_to_cook IN ('30-minutes-or-less', '60-minutes-or-less') ELSE true END"""
_SUITS_BOTH = f"{_SUITS_TIME} AND (spicy_pref <> 2 OR spicy_or_no = 'not spicy')"


def _retrain_and_serve(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    input_paths = (
        REQUESTS.path(data_dir),
        CATALOG.path(data_dir),
        create_log_copy(spark, data_dir),
    )
    return jobs.retrain_and_serve(
        spark, *input_paths, new_scratch_path(spark, "served"), **options
    )["answers"]


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed cold-start users with starter ratings for their cuisines, retrain, and serve their requests."""
    recommendations = _retrain_and_serve(
        spark, data_dir, user_kind="new", onboarding=ONBOARDING.path(data_dir)
    )
    return recommendations.drop("user_kind")


def recommend_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest submitted reviews, retrain, and serve requests from returning users."""
    recommendations = _retrain_and_serve(
        spark, data_dir, user_kind="returning", submissions=SUBMISSIONS.path(data_dir)
    )
    return recommendations.drop("user_kind")


def serve_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest starter ratings and reviews, train a single model, and serve both new and returning users."""
    return _retrain_and_serve(
        spark,
        data_dir,
        onboarding=ONBOARDING.path(data_dir),
        submissions=SUBMISSIONS.path(data_dir),
    )


def serve_newcomers_under_own_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve cold-start requests with a separate profile per new user, whose ID would otherwise be shared or missing."""
    input_paths = (
        REQUESTS.path(data_dir),
        ONBOARDING.path(data_dir),
        CATALOG.path(data_dir),
        create_log_copy(spark, data_dir),
    )
    return jobs.serve_newcomers(
        spark, *input_paths, data_dir, new_scratch_path(spark, "served")
    )["answers"]


def answer_one_user(
    spark: SparkSession, data_dir: str, user_id: int = 7, recipe_id: int = 27208
) -> DataFrame:
    """Record a returning user's 4.5-star rating and recommend non-spicy recipes that take at most an hour."""
    request_params = {
        "user_kind": "returning",
        "user_id": user_id,
        "cook_time": 2,
        "spicy_pref": 2,
    }
    log_path = create_log_copy(spark, data_dir)
    return jobs.answer_visitor(
        spark,
        log_path,
        CATALOG.path(data_dir),
        **request_params,
        recipe_id=recipe_id,
        rating=4.5,
    )["answer"]


def recommend_all_users(
    spark: SparkSession, data_dir: str, k: int = RECOMMENDATION_COUNT
) -> DataFrame:
    """Train on the rating log and return the top ``k`` recipes for every user in the model."""
    return recommend(
        fit_als(selection.filter_eligible_ratings(RATINGS.load(spark, data_dir))), k
    )


def recommend_from_implicit_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 unreviewed recipes per user, treating reviews as implicit feedback and ignoring star ratings."""
    return jobs.suggest_from_interest(
        spark, RAW_REVIEWS.path(data_dir), new_scratch_path(spark, "lists")
    )["lists"]


def rebuild_from_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, profile and train on the raw export, then return the top recipes for every user in the model."""
    input_paths = RAW_REVIEWS.path(data_dir), CATALOG.path(data_dir)
    return jobs.rebuild(
        spark,
        *input_paths,
        new_scratch_path(spark, "log"),
        new_scratch_path(spark, "rebuilt"),
        "rebuild",
    )["lists"]


def serve_from_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests without retraining: select the top recipes, join the catalog, then filter by cook time and spice."""
    requests = load_valid_requests(spark, data_dir)
    catalog = CATALOG.load(spark, data_dir)
    return serving.answer_requests(requests, load_model(spark, data_dir), catalog).drop(
        "user_kind"
    )


SERVE_FROM_STORED_MODEL_SQL = f"""
    SELECT * FROM (
        SELECT request_id,
               row_number() OVER (PARTITION BY request_id
                                  ORDER BY rating DESC, recipe_id, name NULLS FIRST, recipe_url NULLS FIRST,
                                           time_to_cook NULLS FIRST, spicy_or_no NULLS FIRST)::INT AS pos,
               user_id, recipe_id, rating, name, recipe_url, time_to_cook, spicy_or_no
        FROM {PARSED_REQUESTS} JOIN {RANKED_SCORES} ranked USING (user_id) JOIN recipes USING (recipe_id)
        WHERE ranked.pos <= k AND {_SUITS_BOTH})
    WHERE pos <= 20"""


def credit_reviews_to_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each submitted review to the latest request, if any, that recommended the recipe to the reviewer."""
    input_paths = (
        REQUESTS.path(data_dir),
        SUBMISSIONS.path(data_dir),
        CATALOG.path(data_dir),
    )
    return jobs.credit_suggestions(
        spark, *input_paths, data_dir, new_scratch_path(spark, "credits")
    )["credits"]


CREDIT_REVIEWS_TO_SUGGESTIONS_SQL = f"""
    SELECT submission_id, review.user_id, review.recipe_id, rating, request_id, pos,
           (epoch_us(submitted_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
    FROM {ACCEPTED_REVIEWS} review
    LEFT JOIN (SELECT request_id, pos, requested_at, user_id, recipe_id
               FROM ({SERVE_FROM_STORED_MODEL_SQL}) JOIN {PARSED_REQUESTS} USING (request_id, user_id)) shown
           ON shown.user_id = review.user_id AND shown.recipe_id = review.recipe_id AND requested_at <= submitted_at
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY requested_at DESC, request_id DESC, pos) = 1"""


def serve_newcomers_by_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve cold-start requests without retraining by fitting user vectors to the starter ratings."""
    requests = load_valid_requests(spark, data_dir)
    onboarding = ONBOARDING.load(spark, data_dir)
    recommendations = answer_new_user_requests(
        requests, onboarding, load_model(spark, data_dir), CATALOG.load(spark, data_dir)
    )
    return recommendations.drop("user_kind")


def serve_filter_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests with preference filters applied before ranking, so that each gets a full recommendation list."""
    requests = load_valid_requests(spark, data_dir)
    catalog = CATALOG.load(spark, data_dir)
    return serving.answer_filter_first(
        requests, load_model(spark, data_dir), catalog
    ).drop("user_kind")


SERVE_FILTER_FIRST_SQL = f"""
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY rating DESC, recipe_id)::INT AS pos,
           user_id, recipe_id, rating
    FROM (SELECT DISTINCT request_id, user_id, recipe_id FROM {PARSED_REQUESTS} JOIN recipes ON {_SUITS_BOTH})
    JOIN {ALL_SCORES} USING (user_id, recipe_id) QUALIFY pos <= 20"""


def serve_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users missing from the model, fall back to the most reviewed recipes that match their preferences."""
    requests = serving.filter_unknown_user_requests(
        load_valid_requests(spark, data_dir), load_model(spark, data_dir)
    )
    popular_recipes = selection.popular_recipes(
        selection.filter_valid_ratings(RATINGS.load(spark, data_dir))
    )
    return serving.answer_with_popular(
        requests, popular_recipes, CATALOG.load(spark, data_dir)
    ).drop("user_kind")


SERVE_POPULAR_FALLBACK_SQL = f"""
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY num_reviews DESC, recipe_id)::INT AS pos,
           user_id, recipe_id, num_reviews
    FROM (SELECT DISTINCT request_id, user_id, recipe_id FROM {PARSED_REQUESTS} JOIN recipes ON {_SUITS_BOTH})
    JOIN (SELECT DISTINCT recipe_id, num_reviews FROM {ELIGIBLE_RATINGS}) USING (recipe_id)
    WHERE user_id NOT IN (SELECT id FROM user_factors) QUALIFY pos <= 20"""


def request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's candidates after ranking, the catalog join and each filter, to diagnose short result lists."""
    requests = load_valid_requests(spark, data_dir)
    catalog = CATALOG.load(spark, data_dir)
    return serving.request_funnel(requests, load_model(spark, data_dir), catalog)


REQUEST_FUNNEL_SQL = f"""
    SELECT request_id, asked.user_id, count(DISTINCT pos) AS candidates,
           count(recipes.recipe_id) AS catalog_rows,
           count(recipes.recipe_id) FILTER ({_SUITS_TIME}) AS after_time,
           count(recipes.recipe_id) FILTER ({_SUITS_BOTH}) AS after_spice, least(after_spice, 20) AS shown
    FROM {PARSED_REQUESTS} asked
    LEFT JOIN {RANKED_SCORES} ranked ON ranked.user_id = asked.user_id AND pos <= k
    LEFT JOIN recipes ON recipes.recipe_id = ranked.recipe_id
    GROUP BY request_id, asked.user_id"""
