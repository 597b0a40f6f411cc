"""Approximate aggregations using fixed-size sketches, for when exact counts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    trunc,
)

from ratingflow.config import SIDE_KEYS
from ratingflow.operators.profiling import summarise_users_and_recipes

PERCENTILES = (10, 25, 50, 75, 90, 95)
HEAVY_HITTER_SHARE = 0.005

# 2^14 HyperLogLog registers take 8 kB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def review_count_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the row counts per user and per recipe.

    Each estimate is an observed count with a rank error of at most 0.1%.
    """
    estimates = percentile_approx("rows", [pct / 100 for pct in percentiles], 1000)
    return (
        summarise_users_and_recipes(ratings, estimates.alias("estimates"))
        .select(
            "side",
            "estimates",
            posexplode(lit(list(percentiles))).alias("place", "pct"),
        )
        .select("side", "pct", get("estimates", "place").alias("review_count"))
    )


def monthly_summaries(dated_ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by month into a count and mergeable HyperLogLog sketches of user and recipe ids."""
    return dated_ratings.groupBy(trunc("review_date", "month").alias("month")).agg(
        count("*").alias("review_count"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        hll_sketch_agg("recipe_id", _SKETCH_BITS).alias("recipes"),
    )


def distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Merge monthly summaries into approximate distinct counts for each month, each year and ``all``."""
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("review_count").alias("review_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
            hll_sketch_estimate(hll_union_agg("recipes")).alias("recipe_estimate"),
        )
    )


def find_heavy_hitters(
    ratings: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find users and recipes that account for at least ``min_share`` of the non-null ids in their column.

    The first pass finds a small candidate set with no false negatives, and the second counts only those candidates.
    Each pass shuffles at most about ``1 / min_share`` rows per task, regardless of id cardinality.
    """

    def find_for_side(side: str, key: str) -> DataFrame:
        ids = ratings.select(col(key).alias("id")).dropna()
        candidates = ids.stat.freqItems(["id"], 0.9 * min_share).select(
            explode("id_freqItems").alias("id")
        )
        flagged = ids.join(
            broadcast(candidates.withColumn("suspect", col("id"))), "id", "left"
        )
        counts = flagged.groupBy(col("suspect").alias("id")).agg(
            count("*").alias("row_estimate")
        )
        return (
            counts.agg(
                collect_list(struct("*")).alias("counts"),
                F.sum("row_estimate").alias("all_rows"),
            )
            .select(inline("counts"), "all_rows")
            .filter(
                col("id").isNotNull()
                & (col("row_estimate") / col("all_rows") >= min_share)
            )
            .select(lit(side).alias("side"), "id", "row_estimate")
        )

    users, recipes = (find_for_side(side, key) for side, key in SIDE_KEYS.items())
    return users.union(recipes)
