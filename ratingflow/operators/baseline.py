"""The standard baseline for a factor model: the global mean plus a bias per user and per recipe."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from ratingflow.config import REGULARISATION
from ratingflow.operators.selection import materialize_ratings
from ratingflow.operators.skew import CachedSkewJoiner
from ratingflow.sources.scratch import IterationCheckpoint, materialize

BIAS_ITERATIONS = 10


def fit_biases(
    ratings: DataFrame, iterations: int = BIAS_ITERATIONS, reg: float = REGULARISATION
) -> DataFrame:
    """Fit user and recipe biases on valid ratings and return ``(side, id, rating_count, global_mean, bias)``.

    Biases start at zero. Each iteration sets the recipe biases and then the user biases to the mean residual
    after subtracting the global mean and the other side's biases, divided by ``1 + reg``.
    """
    ratings = materialize_ratings(ratings)
    global_mean = lit(ratings.agg(avg("rating")).first()[0]).cast("double")
    agg_exprs = [
        count("*").alias("rating_count"),
        (avg(col("rating") - global_mean - col("bias")) / (1 + reg)).alias("bias"),
    ]
    checkpoint = IterationCheckpoint(ratings.sparkSession)
    with CachedSkewJoiner(ratings) as joiner:
        users = None
        for iteration in range(1, iterations + 1):
            with_user_bias = (
                ratings.withColumn("bias", lit(0.0))
                if users is None
                else joiner.join(users, "user_id")
            )
            recipes = with_user_bias.groupBy("recipe_id").agg(*agg_exprs)
            if iteration == iterations:
                recipes = materialize(recipes)
            users = checkpoint.save(
                joiner.join(recipes, "recipe_id").groupBy("user_id").agg(*agg_exprs)
            )
    biases = users.select(lit("user"), "*").union(recipes.select(lit("recipe"), "*"))
    return biases.toDF("side", "id", "rating_count", "bias").select(
        "side", "id", "rating_count", global_mean.alias("global_mean"), "bias"
    )
