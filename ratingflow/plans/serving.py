"""Jobs that generate recommendations."""

from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from ratingflow.config import (
    CANDIDATES_BY_KIND,
    DEFAULT_MODEL,
    RECOMMENDATION_COUNT,
    TRAIN_FRACTION,
    ModelSettings,
)
from ratingflow.model import FactorModel
from ratingflow.operators import cleaning, intake, scoring, selection, serving
from ratingflow.operators.catalog import display_names
from ratingflow.operators.factorization import fit_als
from ratingflow.operators.profiling import profile_ratings
from ratingflow.operators.timeline import attribute_reviews
from ratingflow.plans import Results
from ratingflow.plans.intake import add_review, assign_newcomer_ids
from ratingflow.sources.models import load_model, save_model
from ratingflow.sources.rating_log import RatingLog, read_ratings
from ratingflow.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_and_read,
)
from ratingflow.sources.store import Store, publish
from ratingflow.sources.tables import (
    CATALOG,
    ONBOARDING,
    RAW_REVIEWS,
    REQUESTS,
    SUBMISSIONS,
)


def load_or_retrain_model(
    log: RatingLog, path: str, train_fraction: float, settings: ModelSettings
) -> FactorModel:
    """Load the model at ``path`` if its log fingerprint and training settings match; otherwise retrain and save it."""
    spark = log.store.spark
    inputs = {
        "log": log.fingerprint(),
        "train_fraction": train_fraction,
        **asdict(settings),
    }
    if Store(spark, path).mark("trained_on") == inputs:
        return load_model(spark, path)
    with scratch_scope():
        return save_model(
            _fit_on_random_split(log.read(), train_fraction, settings),
            path,
            {"trained_on": inputs},
        )


def _fit_on_random_split(
    ratings: DataFrame, train_fraction: float, settings: ModelSettings
) -> FactorModel:
    split_df = selection.split_at_random(
        selection.filter_eligible_ratings(ratings), train_fraction, settings.seed
    )
    return fit_als(selection.get_train_test_sets(split_df)[0], settings)


def retrain_and_serve(
    spark: SparkSession,
    requests: str,
    catalog: str,
    log: str,
    out: str,
    onboarding: str | None = None,
    submissions: str | None = None,
    user_kind: str | None = None,
    train_fraction: float = TRAIN_FRACTION,
    settings: ModelSettings = DEFAULT_MODEL,
) -> Results:
    """Update the log, train one model on it, and serve a batch of requests from new and returning users.

    With ``onboarding``, new users get starter ratings; with ``submissions``, reviews are appended to the log.
    ``user_kind`` filters the batch to one kind. The model and recommendations are saved in ``out``. Training uses
    a random ``train_fraction`` of the ratings, so set it to 1 for every new rating to count.
    """
    requests_df = intake.parse_requests(REQUESTS.read(spark, requests))
    if user_kind is not None:
        if user_kind not in CANDIDATES_BY_KIND:
            raise ValueError(
                f"user_kind must be one of {list(CANDIDATES_BY_KIND)}, not {user_kind!r}"
            )
        requests_df = requests_df.filter(col("user_kind") == user_kind)
    requests_df = materialize(requests_df)
    recipes = CATALOG.read(spark, catalog)

    rating_log, entries = RatingLog(spark, log), []
    if onboarding is not None:
        entries.append(
            intake.build_starter_entries(
                requests_df, ONBOARDING.read(spark, onboarding)
            )
        )
    if submissions is not None:
        entries.append(
            intake.build_review_entries(SUBMISSIONS.read(spark, submissions))
        )
    if entries:
        rating_log.append_once(reduce(DataFrame.union, entries))

    model = load_or_retrain_model(rating_log, out, train_fraction, settings)
    with scratch_scope():
        recs = serving.answer_requests(
            requests_df, model, recipes, single_precision=True
        )
        return {"answers": publish(recs, out, "answers")}


def serve_newcomers(
    spark: SparkSession,
    requests: str,
    onboarding: str,
    catalog: str,
    log: str,
    model: str,
    out: str,
    train_fraction: float = TRAIN_FRACTION,
    settings: ModelSettings = DEFAULT_MODEL,
) -> Results:
    """Assign ids to new users who lack one, log their starter ratings, retrain, and serve all new users.

    Assigned ids do not collide with any in the log, the requests or the stored ``model``. The assignments, the new
    model and the recommendations are saved in ``out``, and ids are stable across reruns.
    """
    assignments = assign_newcomer_ids(spark, requests, log, model, out)["assignments"]
    joined = REQUESTS.read(spark, requests).join(
        assignments.drop("old_user_id"), "request_id", "left"
    )
    id_columns = {
        "old_user_id": col("user_id"),
        "user_id": coalesce("new_user_id", "user_id"),
    }
    requests_df = materialize(
        intake.parse_requests(joined.withColumns(id_columns)).filter(
            col("user_kind") == "new"
        )
    )

    rating_log = RatingLog(spark, log)
    rating_log.append_once(
        intake.build_starter_entries(requests_df, ONBOARDING.read(spark, onboarding))
    )
    trained_model = load_or_retrain_model(rating_log, out, train_fraction, settings)
    requests_df = requests_df.dropna(subset="request_id")
    recipes = CATALOG.read(spark, catalog)
    recs = serving.answer_requests(
        requests_df,
        trained_model,
        recipes,
        single_precision=True,
        carry=["old_user_id"],
    )
    return {"assignments": assignments, "answers": publish(recs, out, "answers")}


def answer_visitor(
    spark: SparkSession,
    log: str,
    catalog: str,
    user_kind: str,
    user_id: int,
    cook_time: int,
    spicy_pref: int,
    recipe_id: int | None = None,
    rating: float | None = None,
    cuisine_codes: str | None = None,
    onboarding: str | None = None,
    train_fraction: float = TRAIN_FRACTION,
    settings: ModelSettings = DEFAULT_MODEL,
) -> Results:
    """Serve one user from scalar arguments: log their ratings, retrain, and return their top matching recipes.

    A review is optional and requires both ``recipe_id`` and ``rating``. A new user's ``cuisine_codes`` are converted
    to starter ratings, which requires ``onboarding``. Not idempotent: every call appends its ratings again.
    """
    if (recipe_id is None) != (rating is None) or (
        cuisine_codes and onboarding is None
    ):
        raise ValueError(
            "A review needs both a recipe and a rating, and cuisine codes need the onboarding list."
        )
    values = None, None, user_id, user_kind, cook_time, spicy_pref, cuisine_codes
    raw_df = REQUESTS.conform(
        spark.range(1, numPartitions=1)
        .select(*map(lit, values))
        .toDF(*REQUESTS.schema.names)
    )
    request_df = materialize(intake.parse_requests(raw_df))
    recipes = CATALOG.read(spark, catalog)
    if request_df.isEmpty():
        raise ValueError(
            f"A visitor needs an id, whole numbers as answers and a kind among {list(CANDIDATES_BY_KIND)}"
        )

    if recipe_id is not None:
        add_review(spark, log, user_id, recipe_id, rating)
    if cuisine_codes:
        RatingLog(spark, log).append_once(
            intake.build_starter_entries(request_df, ONBOARDING.read(spark, onboarding))
        )
    result_path = new_scratch_path(spark, "table")
    with scratch_scope():
        model = _fit_on_random_split(read_ratings(spark, log), train_fraction, settings)
        recs = serving.answer_requests(
            request_df, model, recipes, single_precision=True
        )
        return {
            "answer": write_and_read(
                spark, recs.drop("request_id", "user_kind"), result_path
            )
        }


def credit_suggestions(
    spark: SparkSession,
    requests: str,
    submissions: str,
    catalog: str,
    model: str,
    out: str,
) -> Results:
    """Attribute each submitted review to the latest prior request that recommended its recipe to its user.

    The saved model's recommendations and the attributions are written to ``out``. The report counts both by position.
    """
    requests_df = materialize(intake.parse_requests(REQUESTS.read(spark, requests)))
    recs = serving.answer_requests(
        requests_df, load_model(spark, model), CATALOG.read(spark, catalog)
    ).hint("merge")
    timestamped = recs.join(
        requests_df.select("request_id", "requested_at"), "request_id"
    )
    impressions = publish(
        timestamped.select("request_id", "pos", "requested_at", "user_id", "recipe_id"),
        out,
        "shown",
    )
    reviews = intake.accepted_submissions(SUBMISSIONS.read(spark, submissions))
    attributions = publish(attribute_reviews(impressions, reviews), out, "credits")
    impression_counts = impressions.groupBy("pos").agg(count("*").alias("suggestions"))
    review_counts = attributions.groupBy("pos").agg(
        count("*").alias("credited_reviews")
    )
    return {
        "credits": attributions,
        "by_position": impression_counts.join(review_counts, "pos", "left").fillna(0),
    }


def serve_from_model(
    spark: SparkSession,
    requests: str,
    catalog: str,
    model: str,
    out: str,
    filter_first: bool = False,
) -> Results:
    """Serve a batch of requests from a saved model. Filters apply after ranking unless ``filter_first`` is set."""
    serve = serving.answer_filter_first if filter_first else serving.answer_requests
    parsed = intake.parse_requests(REQUESTS.read(spark, requests))
    return {
        "answers": publish(
            serve(parsed, load_model(spark, model), CATALOG.read(spark, catalog)),
            out,
            "answers",
        )
    }


def publish_top_recipes(
    spark: SparkSession,
    model: str,
    out: str,
    k: int = RECOMMENDATION_COUNT,
    unrated_in: str | None = None,
) -> Results:
    """Write each user's top ``k`` recipes, excluding those they rated in the log at ``unrated_in``, if given."""
    rated = None if unrated_in is None else read_ratings(spark, unrated_in)
    return {
        "lists": publish(
            scoring.top_recipes(load_model(spark, model), k, rated), out, "lists"
        )
    }


def suggest_from_interest(
    spark: SparkSession,
    export: str,
    out: str,
    k: int = RECOMMENDATION_COUNT,
    train_fraction: float = TRAIN_FRACTION,
    settings: ModelSettings = DEFAULT_MODEL,
) -> Results:
    """Recommend new recipes using review counts as implicit feedback, so reviews without a rating count too."""
    pairs = cleaning.get_reviewed_pairs(RAW_REVIEWS.read(spark, export))
    train, _ = selection.get_train_test_sets(
        selection.split_by_pair(pairs, train_fraction, settings.seed)
    )
    interactions = materialize(
        selection.filter_popular(materialize(train))
        .groupBy("user_id", "recipe_id")
        .agg(count("*").cast("float").alias("rating"))
    )
    model = fit_als(interactions, replace(settings, implicit=True, nonnegative=False))
    recs = scoring.flatten_recommendations(
        scoring.recommend(model, k, rated=interactions)
    )
    return {"lists": publish(recs.withColumnRenamed("rating", "score"), out, "lists")}


def rebuild(
    spark: SparkSession,
    export: str,
    catalog: str,
    log: str,
    out: str,
    run_id: str,
    k: int = RECOMMENDATION_COUNT,
    train_fraction: float = TRAIN_FRACTION,
    settings: ModelSettings = DEFAULT_MODEL,
) -> Results:
    """Clean the export into a new log, profile it, train a model, and publish top recipes for each user in the model.

    The profile, model and recommendations are saved in ``out``. Each stage commits ``run_id`` together
    with its output, so a rerun with the same id skips completed stages.
    """
    rating_log = RatingLog(spark, log, create=True)
    if rating_log.store.mark("cleaned") != run_id:
        rating_log.overwrite(
            cleaning.clean_ratings(RAW_REVIEWS.read(spark, export)), {"cleaned": run_id}
        )

    checkpoint_store = Store(spark, out)
    if checkpoint_store.mark("profiled") != run_id:
        publish(
            profile_ratings(rating_log.read()), out, "profile", {"profiled": run_id}
        )
    if checkpoint_store.mark("trained") != run_id:
        split_df = selection.split_by_pair(
            selection.filter_eligible_ratings(rating_log.read()),
            train_fraction,
            settings.seed,
        )
        save_model(
            fit_als(selection.get_train_test_sets(split_df)[0], settings),
            out,
            {"trained": run_id},
        )
    if checkpoint_store.mark("published") != run_id:
        recs = scoring.flatten_recommendations(
            scoring.recommend(load_model(spark, out), k)
        )
        recs_with_names = serving.attach_catalog(
            recs, CATALOG.read(spark, catalog), display_names, "left"
        )
        publish(
            recs_with_names.select(*recs.columns, "name"),
            out,
            "lists",
            {"published": run_id},
        )

    output_store = Store(spark, out)
    return {
        "profile": output_store.read("profile"),
        "lists": output_store.read("lists"),
    }
