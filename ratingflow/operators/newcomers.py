"""Serve cold-start recommendations for new users from a stored model, without retraining it.

A new user's starter ratings depend only on their selected cuisines, encoded as a bitmask in ``taste``. There are
4,096 possible combinations, so at most that many vectors and rankings are computed for any number of requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    col,
    sort_array,
    when,
)

from ratingflow.config import CUISINES, REGULARISATION, ModelSettings
from ratingflow.model import FactorModel
from ratingflow.operators.intake import match_cuisines
from ratingflow.operators.refit import fold_in
from ratingflow.operators.serving import answer_requests


def _with_cuisine_mask(requests: DataFrame) -> DataFrame:
    bits = [
        when(array_contains("cuisines", name), 1 << i).otherwise(0)
        for i, name in enumerate(CUISINES.values())
    ]
    return requests.filter(col("user_kind") == "new").withColumn(
        "taste", sum(bits).cast("bigint")
    )


def _fit_cuisine_vectors(
    requests: DataFrame, onboarding: DataFrame, model: FactorModel, reg: float
) -> DataFrame:
    cuisine_sets = requests.select(
        "taste", sort_array(array_distinct("cuisines")).alias("cuisines")
    ).distinct()
    starter_ratings = match_cuisines(cuisine_sets, onboarding)
    return fold_in(
        starter_ratings,
        "taste",
        model.recipes,
        "recipe_id",
        ModelSettings(model.rank, reg=reg),
    )


def fold_in_new_users(
    requests: DataFrame,
    onboarding: DataFrame,
    model: FactorModel,
    reg: float = REGULARISATION,
) -> DataFrame:
    """``(request_id, user_id, rating_count, features)``: the best vector for a request's starter ratings.

    Each parsed request stands alone. One without a starter recipe that the model knows gets no row.
    """
    requests = _with_cuisine_mask(requests)
    vectors = broadcast(_fit_cuisine_vectors(requests, onboarding, model, reg))
    return requests.join(vectors, "taste").select(
        "request_id", "user_id", "rating_count", "features"
    )


def answer_new_user_requests(
    requests: DataFrame,
    onboarding: DataFrame,
    model: FactorModel,
    catalog: DataFrame,
    reg: float = REGULARISATION,
) -> DataFrame:
    """Run ``answer_requests`` on new users' parsed requests, using the same vectors as ``fold_in_new_users``."""
    requests = _with_cuisine_mask(requests)
    vectors = _fit_cuisine_vectors(requests, onboarding, model, reg).select(
        col("taste").alias("id"), "features"
    )
    return answer_requests(
        requests,
        FactorModel(vectors, model.recipes, model.rank),
        catalog,
        vector_key="taste",
    )
