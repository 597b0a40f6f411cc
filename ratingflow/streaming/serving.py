"""Streaming jobs that serve recommendations and keep the model up to date."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratingflow.config import DEFAULT_MODEL, REGULARISATION, ModelSettings
from ratingflow.model import FactorModel
from ratingflow.operators import intake, refit
from ratingflow.operators.factorization import fit_als
from ratingflow.operators.selection import filter_eligible_ratings, filter_valid_ratings
from ratingflow.operators.serving import answer_requests
from ratingflow.operators.skew import filter_by_keys
from ratingflow.plans import Results
from ratingflow.sources.keyed_table import KeyedTable, read_table, upsert
from ratingflow.sources.models import load_model, model_to_tables
from ratingflow.sources.rating_log import RatingLog, read_ratings
from ratingflow.sources.scratch import materialize
from ratingflow.sources.store import CommitMetadata, Store
from ratingflow.sources.tables import (
    CATALOG,
    ONBOARDING,
    RECIPE_FACTORS,
    REQUESTS,
    SUBMISSIONS,
)
from ratingflow.streaming.runner import (
    FILES_PER_BATCH,
    union_event_streams,
    run_stream,
    split_events,
    read_parquet_stream,
)

# Ratings are append-only, so a user's latest vector is the one with the highest rating count.
_USER_VECTORS = KeyedTable(
    "user_vectors",
    ["user_id"],
    {"rating_count": "max(rating_count)", "features": "max_by(features, rating_count)"},
)


def stream_answers(
    spark: SparkSession,
    requests: str,
    catalog: str,
    model: str,
    out: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> Results:
    """Serve recommendations exactly once per request, reloading the model and catalog for each micro-batch."""

    def serve_batch(
        batch_df: DataFrame, store: Store, metadata: CommitMetadata
    ) -> None:
        recommendations_df = answer_requests(
            batch_df, load_model(spark, model), CATALOG.read(spark, catalog)
        )
        store.commit(append={"answers": recommendations_df}, marks=metadata)

    run_stream(
        intake.parse_requests(
            read_parquet_stream(spark, REQUESTS, requests, files_per_batch)
        ),
        "answers",
        out,
        serve_batch,
        every,
    )
    return {"answers": Store(spark, out).read("answers")}


def stream_user_vectors(
    spark: SparkSession,
    submissions: str,
    log: str,
    model: str,
    out: str,
    reg: float = REGULARISATION,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> Results:
    """Refit a user's vector against fixed recipe factors whenever they submit a review.

    The first run snapshots the recipe factors and aggregates the log into per-user normal equations.
    Each micro-batch then incrementally updates only its own users' equations, so the log is never rescanned.
    """
    initial_store = Store(spark, out)
    base_model = load_model(spark, model)
    settings = ModelSettings(rank=initial_store.mark("rank", base_model.rank), reg=reg)
    recipe_factors_df = (
        initial_store.read(RECIPE_FACTORS.name)
        if "equations" in initial_store.tables
        else base_model.recipes
    )
    equations_table = KeyedTable(
        "equations", ["user_id"], refit.equation_merge_exprs(settings)
    )

    def build_equations(ratings_df: DataFrame) -> DataFrame:
        return refit.normal_equations(
            refit.join_fixed_factors(ratings_df, recipe_factors_df, "recipe_id"),
            "user_id",
            settings,
        )

    if equations_table.name not in initial_store.tables:
        initial_equations_df = build_equations(
            filter_valid_ratings(read_ratings(spark, log))
        )
        initial_store.commit(
            replace={
                RECIPE_FACTORS.name: recipe_factors_df,
                equations_table.name: initial_equations_df,
            },
            marks={"rank": settings.rank},
        )

    def update_user_vectors(
        batch_df: DataFrame, store: Store, metadata: CommitMetadata
    ) -> None:
        staged_delta = store.stage(build_equations(batch_df))
        vectors_df = refit.solve_equations(
            equations_table.after(store, staged_delta.rows, "user_id"), settings
        )
        upsert(
            store,
            [(equations_table, staged_delta), (_USER_VECTORS, vectors_df)],
            metadata,
        )

    reviews_df = intake.accepted_submissions(
        read_parquet_stream(spark, SUBMISSIONS, submissions, files_per_batch)
    )
    run_stream(reviews_df, "user_vectors", out, update_user_vectors, every)
    return {"user_vectors": read_table(Store(spark, out), _USER_VECTORS.name)}


def stream_service(
    spark: SparkSession,
    requests: str,
    submissions: str,
    onboarding: str,
    catalog: str,
    log: str,
    out: str,
    settings: ModelSettings = DEFAULT_MODEL,
    refit_share: float = 0.1,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> Results:
    """Run the end-to-end service: ingest each micro-batch's ratings, update the model and serve its requests.

    The model is retrained and saved to ``out`` whenever the log grows by more than ``refit_share`` or is reimported.
    In between, requesting users are refitted on all their ratings against the fixed recipe factors. This needs only
    their saved normal equations and the ratings appended since training, avoiding a full scan of the log.
    """
    equations_table = KeyedTable(
        "equations", ["user_id"], refit.equation_merge_exprs(settings)
    )

    def build_equations(
        ratings_df: DataFrame, recipe_factors_df: DataFrame
    ) -> DataFrame:
        joined_df = refit.join_fixed_factors(
            filter_valid_ratings(ratings_df), recipe_factors_df, "recipe_id"
        )
        return refit.normal_equations(joined_df, "user_id", settings)

    def retrain_if_stale(rating_log: RatingLog, store: Store) -> None:
        training_info = store.mark("trained_on") or {}
        fingerprint = {
            "import": rating_log.fingerprint(appends=False),
            **asdict(settings),
        }
        if (
            training_info.get("basis") != fingerprint
            or rating_log.appended(training_info["version"]).count()
            > refit_share * training_info["rows"]
        ):
            ratings_df = rating_log.read()
            eligible_df = filter_eligible_ratings(ratings_df)
            model = fit_als(eligible_df, settings)
            training_info = {
                "basis": fingerprint,
                "version": rating_log.store.version,
                "rows": ratings_df.count(),
            }
            # A join would shuffle a row of partial sums for nearly every rating in the log.
            with refit.AlternatingLeastSquares(eligible_df, settings) as als:
                staged_equations = store.stage(
                    als.user_equations(model.recipes).sortWithinPartitions("user_id")
                )
            tables = {**model_to_tables(model), equations_table.name: staged_equations}
            store.commit(
                replace=tables, marks={"rank": model.rank, "trained_on": training_info}
            )

    def serve_batch(
        batch_df: DataFrame, store: Store, metadata: CommitMetadata
    ) -> None:
        requests_df, submissions_df = split_events(batch_df)
        rating_log = RatingLog(spark, log)
        rating_log.limit_small_files()
        starter_ratings_df = intake.build_starter_entries(
            requests_df, ONBOARDING.read(spark, onboarding)
        )
        rating_log.append_once(
            starter_ratings_df.union(intake.build_review_entries(submissions_df))
        )
        retrain_if_stale(rating_log, store)

        recipe_factors_df = store.read(RECIPE_FACTORS.name)
        new_ratings_df = filter_by_keys(
            rating_log.appended(store.mark("trained_on")["version"]),
            requests_df,
            "user_id",
        )
        equations_df = filter_by_keys(
            store.read(equations_table.name), requests_df, "user_id"
        ).union(build_equations(new_ratings_df, recipe_factors_df))
        user_factors_df = refit.solve_equations(
            equations_table.fold(equations_df), settings
        ).select(col("user_id").alias("id"), "features")
        model = FactorModel(
            materialize(user_factors_df), recipe_factors_df, settings.rank
        )
        recommendations_df = answer_requests(
            requests_df, model, CATALOG.read(spark, catalog), single_precision=True
        )
        store.commit(append={"answers": recommendations_df}, marks=metadata)

    requests_df = intake.parse_requests(
        read_parquet_stream(spark, REQUESTS, requests, files_per_batch)
    )
    run_stream(
        union_event_streams(
            requests_df,
            read_parquet_stream(spark, SUBMISSIONS, submissions, files_per_batch),
        ),
        "service",
        out,
        serve_batch,
        every,
    )
    return {"answers": Store(spark, out).read("answers")}
