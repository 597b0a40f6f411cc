"""Monitor a deployed model's coverage, prediction error, ranking quality and recipe exposure."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    inline,
    least,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    when,
)

from ratingflow.config import MIN_LIKED_RATING, RECOMMENDATION_COUNT
from ratingflow.functions.ratings import total
from ratingflow.model import FactorModel
from ratingflow.operators.profiling import count_rows_per_id
from ratingflow.operators.scoring import filter_model_to_users, predict, top_recipes
from ratingflow.operators.selection import (
    filter_eligible_ratings,
    popular_recipes,
    count_reviews_per_recipe,
    filter_valid_ratings,
)

# Minimum rating count for each user activity band.
ACTIVITY_BANDS = {"100+": 100, "20-99": 20, "5-19": 5, "2-4": 2, "1": 1}


def model_coverage(log: DataFrame, model: FactorModel) -> DataFrame:
    """Count the user and recipe ids that retraining would keep (covered), add (missing) and drop (stale)."""
    is_eligible = col("rows").isNotNull()
    has_vector = col("has_vector").isNotNull()
    status_conditions = {
        "covered": is_eligible & has_vector,
        "missing": ~has_vector,
        "stale": ~is_eligible,
    }

    def compute_coverage(side: str, counts: DataFrame, vectors: DataFrame) -> DataFrame:
        ids = counts.join(
            vectors.select("id", lit(True).alias("has_vector")), "id", "full"
        )
        metrics = [
            struct(
                lit(side).alias("side"),
                lit(status).alias("status"),
                count_if(condition).alias("id_count"),
                total(when(condition, col("rows"))).alias("rating_count"),
            )
            for status, condition in status_conditions.items()
        ]
        return ids.agg(array(*metrics).alias("figures")).select(inline("figures"))

    users = compute_coverage(
        "user", count_rows_per_id(filter_eligible_ratings(log), "user_id"), model.users
    )
    return users.union(
        compute_coverage(
            "recipe",
            popular_recipes(filter_valid_ratings(log)).toDF("id", "rows"),
            model.recipes,
        )
    )


def error_by_activity(log: DataFrame, model: FactorModel) -> DataFrame:
    """Compute model coverage and prediction error on valid ratings, per activity ``band`` and overall."""
    error = col("prediction") - col("rating")
    aggregates = {
        "rows": count("*"),
        "scored": count(error),
        "squares": F.sum(error * error),
        "distances": F.sum(F.abs(error)),
        "scores": F.sum("prediction"),
        "stars": F.sum(when(error.isNotNull(), col("rating"))),
    }
    user_totals = (
        predict(filter_valid_ratings(log), model, keep_unknown=True)
        .groupBy("user_id")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    band = coalesce(
        *[
            when(col("rows") >= min_ratings, name)
            for name, min_ratings in ACTIVITY_BANDS.items()
        ]
    )
    overall_placeholder = log.sparkSession.range(1).select(lit("all").alias("band"))
    return (
        user_totals.withColumn("band", explode(array(band, lit("all"))))
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            total("rows").alias("row_count"),
            total("scored").alias("scored_rows"),
            sqrt(try_divide(F.sum("squares"), F.sum("scored"))).alias("rmse"),
            try_divide(F.sum("distances"), F.sum("scored")).alias("mae"),
            try_divide(F.sum("scores"), F.sum("scored")).alias("mean_score"),
            try_divide(F.sum("stars"), F.sum("scored")).alias("mean_rating"),
        )
    )


def ranking_quality(
    reviews: DataFrame, model: FactorModel, k: int = RECOMMENDATION_COUNT
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` per user, treating the recipes they later liked as relevant."""
    liked = (
        reviews.filter(col("rating") >= MIN_LIKED_RATING)
        .select("user_id", "recipe_id")
        .distinct()
    )
    recommendations = top_recipes(filter_model_to_users(model, liked), k)
    user_metrics = (
        liked.join(recommendations.hint("merge"), ["user_id", "recipe_id"], "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("liked"),
            count("pos").alias("hits"),
            total(1 / log2(col("pos") + 1)).alias("gain"),
        )
        .join(model.users.select(col("id").alias("user_id")), "user_id")
    )
    ideal_dcg_values = lit(
        list(accumulate(1 / math.log2(pos + 1) for pos in range(1, k + 1)))
    )
    ideal_dcg = element_at(ideal_dcg_values, least("liked", lit(k)).cast("int"))
    return user_metrics.select(
        "user_id",
        "liked",
        "hits",
        (col("hits") / k).alias(f"precision_at_{k}"),
        (col("hits") / col("liked")).alias(f"recall_at_{k}"),
        (col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def mean_ranking_quality(user_metrics: DataFrame) -> DataFrame:
    """Aggregate ``ranking_quality`` output into one row with the user count and mean precision, recall and NDCG."""
    means = [avg(name).alias(f"mean_{name}") for name in user_metrics.columns[-3:]]
    return user_metrics.agg(count("*").alias("user_count"), *means)


def compute_recipe_exposure(
    log: DataFrame, model: FactorModel, k: int = RECOMMENDATION_COUNT
) -> DataFrame:
    """Return recommendation counts, mean position and review count for every recipe in the model."""
    exposure = (
        top_recipes(model, k)
        .groupBy("recipe_id")
        .agg(
            count("*").alias("list_count"),
            count_if(col("pos") == 1).alias("first_count"),
            avg("pos").alias("mean_pos"),
        )
    )
    return (
        model.recipes.select(col("id").alias("recipe_id"))
        .join(exposure, "recipe_id", "left")
        .join(count_reviews_per_recipe(filter_valid_ratings(log)), "recipe_id", "left")
        .fillna(0, ["list_count", "first_count", "num_reviews"])
    )


def listed_share(recipe_exposure: DataFrame) -> DataFrame:
    """Return one row with the count and share of recipes in ``recipe_exposure`` recommended at least once."""
    listed_count = count_if(col("list_count") > 0)
    return recipe_exposure.agg(
        count("*").alias("recipe_count"),
        listed_count.alias("listed_recipes"),
        try_divide(listed_count, count("*")).alias("listed_share"),
    )
