"""What a factor model predicts: scores of given pairs, top lists, and neighbours in taste."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    explode_outer,
    posexplode,
    rint,
    sqrt,
    struct,
)

from ratingflow.config import MIN_LIKED_RATING, RECOMMENDATION_COUNT, NEIGHBOUR_COUNT
from ratingflow.functions.ratings import dot_product
from ratingflow.kernels.search import COSINE_STEPS, Ranking
from ratingflow.model import FactorModel
from ratingflow.operators.skew import join_lookup, estimate_task_count
from ratingflow.operators.top_k import flatten_matches, top_matches
from ratingflow.sources.scratch import materialize


def predict(
    pairs: DataFrame, model: FactorModel, keep_unknown: bool = False
) -> DataFrame:
    """Add the ``prediction`` for each row's ``user_id`` and ``recipe_id``.

    Rows with an id that the model does not know are dropped, or get null with ``keep_unknown``.
    """
    joined = pairs
    for key, vectors in (("user_id", model.users), ("recipe_id", model.recipes)):
        lookup = vectors.select(
            col("id").alias(key), col("features").alias(f"{key}_vector")
        )
        joined = join_lookup(
            joined, lookup, key, "left" if keep_unknown else "inner", like=pairs
        )
    prediction = dot_product("user_id_vector", "recipe_id_vector", model.rank)
    return joined.select(*pairs.columns, prediction.alias("prediction"))


def filter_model_to_users(model: FactorModel, users: DataFrame) -> FactorModel:
    """The model cut down to the given ``user_id`` values, so that nobody else is scored."""
    wanted = users.select(col("user_id").alias("id")).distinct()
    return FactorModel(
        model.users.join(wanted, "id", "left_semi"), model.recipes, model.rank
    )


def top_recipes(
    model: FactorModel, k: int = RECOMMENDATION_COUNT, rated: DataFrame | None = None
) -> DataFrame:
    """``(user_id, pos, recipe_id, rating)``: each user's ``k`` best recipes, ties to the lower id.

    Pairs in ``rated`` are ruled out before ranking.
    """
    lists = top_matches(
        model.users,
        model.recipes,
        Ranking(k),
        _to_exclusion_pairs(rated, "user_id", "recipe_id"),
    )
    return flatten_matches(lists, "user_id", "recipe_id", "rating")


def top_users(
    model: FactorModel, k: int = RECOMMENDATION_COUNT, rated: DataFrame | None = None
) -> DataFrame:
    """``(recipe_id, pos, user_id, rating)``: each recipe's ``k`` keenest users outside ``rated``."""
    lists = top_matches(
        model.recipes,
        model.users,
        Ranking(k),
        _to_exclusion_pairs(rated, "recipe_id", "user_id"),
    )
    return flatten_matches(lists, "recipe_id", "user_id", "rating")


def recommend(
    model: FactorModel, k: int = RECOMMENDATION_COUNT, rated: DataFrame | None = None
) -> DataFrame:
    """Each user's ``recommendations``: ``k`` entries of ``(recipe_id, rating)``, ranked as floats."""
    ranking = Ranking(k, single_precision=True)
    lists = top_matches(
        model.users,
        model.recipes,
        ranking,
        _to_exclusion_pairs(rated, "user_id", "recipe_id"),
    )
    entries = col("matches").cast("array<struct<recipe_id: bigint, rating: float>>")
    return lists.select(col("id").alias("user_id"), entries.alias("recommendations"))


def flatten_recommendations(lists: DataFrame) -> DataFrame:
    """One ``(user_id, pos, recipe_id, rating)`` row per entry. An empty or null list gives none."""
    entries = lists.select("user_id", posexplode("recommendations"))
    return entries.select("user_id", (col("pos") + 1).alias("pos"), "col.*")


def nearest_neighbours(
    vectors: DataFrame, key: str, k: int = NEIGHBOUR_COUNT
) -> DataFrame:
    """``(key, pos, similar_id, similarity)``: each vector's ``k`` nearest others by cosine.

    Zero vectors have no direction and take no part.
    """
    directed = _drop_zero_vectors(vectors)
    lists = top_matches(directed, directed, Ranking(k + 1, cosine=True))
    others = F.slice(F.filter("matches", lambda match: match["id"] != col("id")), 1, k)
    return flatten_matches(
        lists.withColumn("matches", others), key, "similar_id", "similarity"
    )


def explain_suggestions(
    suggestions: DataFrame, ratings: DataFrame, model: FactorModel
) -> DataFrame:
    """For each suggested ``(user_id, recipe_id)``, the recipe most like it among those the user liked.

    Adds ``because_of`` and the cosine ``similarity``, with ties going to the lower id. Both are null if
    the user liked no recipe with a direction in the model. A user should have only a few suggestions.
    """
    vectors = _drop_zero_vectors(model.recipes).withColumn(
        "length", sqrt(dot_product("features", "features", model.rank))
    )
    stored = materialize(suggestions)
    by_recipe = vectors.withColumnRenamed("id", "recipe_id")
    likes = ratings.filter(col("rating") >= MIN_LIKED_RATING).select(
        "user_id", col("recipe_id").alias("because_of")
    )
    tasks = max(estimate_task_count(likes), estimate_task_count(stored))
    pair = ["user_id", "recipe_id"]
    suggested = materialize(
        join_lookup(stored, by_recipe, "recipe_id", "left", tasks=tasks)
    )
    liked_vectors = vectors.toDF("because_of", "liked_features", "liked_length")
    reasons = join_lookup(likes, liked_vectors, "because_of", tasks=tasks)
    cosine = dot_product("features", "liked_features", model.rank) / (
        col("length") * col("liked_length")
    )
    closest = F.min(
        struct(-rint(col("similarity") * COSINE_STEPS), "because_of", "similarity")
    )
    # The aggregate sorts its input. A generator is not merged into it, so the vectors are dropped before that sort.
    best = (
        join_lookup(
            reasons,
            suggested.dropna(subset=["length"]),
            "user_id",
            like=likes,
            tasks=tasks,
        )
        .select(*pair, "because_of", explode_outer(array(cosine)).alias("similarity"))
        .groupBy(*pair)
        .agg(closest.alias("best"))
    )
    explained = stored.repartition(estimate_task_count(stored), *pair).join(
        best, pair, "left"
    )
    return explained.select(*suggestions.columns, "best.because_of", "best.similarity")


def _drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter((array_max("features") != 0) | (array_min("features") != 0))


def _to_exclusion_pairs(
    rated: DataFrame | None, owner: str, match: str
) -> DataFrame | None:
    return (
        None
        if rated is None
        else rated.select(col(owner).alias("id"), col(match).alias("match_id"))
    )
