"""Item-item co-occurrence of liked recipes, computed directly from the ratings log without a model.

A user's recipe pairs are never exploded into rows. Recipes are hashed into groups, and a task counts the *tile* of
pairs between two groups and keeps each recipe's top neighbours in it. A like is packed into a few bytes and shuffled
once for each group in which its user likes another recipe. Skew is handled without dropping any data:

* A recipe with too many fans (users who like it) for one task is split by user, and its partial counts are summed.
* The likes of the few heaviest users are not sent to tiles at all. Each recipe gets a bitmask *signature* with one
  bit per heavy user, and the heavy users that two recipes share are counted by intersecting their signatures.
"""

import math
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from ratingflow.config import MIN_LIKED_RATING, MIN_REVIEWS, NEIGHBOUR_COUNT
from ratingflow.kernels.shared_fans import (
    RECIPE_COLUMNS,
    count_cooccurrences,
    partition_likes,
)
from ratingflow.operators.skew import join_lookup
from ratingflow.sources.scratch import materialize

MIN_SHARED_FANS = 2

# A user who likes at most this many recipes is never treated as a heavy user.
BAND_RECIPES = 1000

# Likes per recipe group; a task holds two groups. A quarter as many are partitioned into tiles at a time.
ENTRIES_PER_TASK = 4_000_000

_SIGNATURE_BITS = 16
_TILES_PER_CORE = 2


def also_liked(
    ratings: DataFrame,
    k: int = NEIGHBOUR_COUNT,
    min_fans: int = MIN_REVIEWS,
    band_recipes: int = BAND_RECIPES,
    task_entries: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return each recipe's top ``k`` neighbours by the Jaccard similarity of their fan sets, given valid ratings."""
    liked = ratings.filter(col("rating") >= MIN_LIKED_RATING).select(
        "user_id", col("recipe_id").cast("bigint")
    )
    likes = materialize(liked.distinct())

    heavy_users = _find_heavy_users(likes, band_recipes)
    user_bit = coalesce(
        *[when(col("user_id") == user, 1 << i) for i, user in enumerate(heavy_users)],
        lit(0),
    )
    agg_exprs = count("*").alias("fans"), bit_or(user_bit).alias("signature")
    recipes = materialize(
        likes.groupBy("recipe_id").agg(*agg_exprs).filter(col("fans") >= min_fans)
    )
    pairs = _compute_cooccurrences(
        likes.filter(user_bit == 0), recipes, k, task_entries
    )
    if len(heavy_users) >= MIN_SHARED_FANS:
        pairs = pairs.union(_find_signature_candidates(recipes, k))
    counts = pairs.groupBy("recipe_id", "other_id", "overlap", "all_fans").agg(
        F.sum("shared_fans").alias("tallied")
    )

    shared_fans = col("shared_fans")
    rank_window = Window.partitionBy("recipe_id").orderBy(desc("jaccard"), "other_id")
    return (
        counts.withColumn("shared_fans", col("tallied") + col("overlap"))
        .filter(shared_fans >= MIN_SHARED_FANS)
        .withColumn("jaccard", shared_fans / (col("all_fans") - shared_fans))
        .select(
            "recipe_id",
            F.row_number().over(rank_window).alias("pos"),
            "other_id",
            "shared_fans",
            "jaccard",
        )
        .filter(col("pos") <= k)
    )


def _find_heavy_users(likes: DataFrame, band_recipes: int) -> list[int]:
    """Return the most active users, stopping once another signature bit is no cheaper than counting the user's pairs."""
    active_users = (
        likes.groupBy("user_id")
        .agg(count("*").alias("likes"))
        .filter(col("likes") > band_recipes)
    )
    ranked_users = enumerate(active_users.orderBy(desc("likes")).take(_SIGNATURE_BITS))
    heavy_users = takewhile(
        lambda entry: entry[1]["likes"] > (band_recipes << entry[0]) / 8, ranked_users
    )
    return [row["user_id"] for _, row in heavy_users]


def _alias_as_other(recipes: DataFrame) -> DataFrame:
    return recipes.select("recipe_id", "fans", "signature").toDF(
        "other_id", "other_fans", "other_signature"
    )


def _signature_overlap() -> Column:
    return bit_count(col("signature").bitwiseAND(col("other_signature")))


def _compute_cooccurrences(
    likes: DataFrame, recipes: DataFrame, k: int, task_entries: int
) -> DataFrame:
    """Run ``count_cooccurrences`` on each tile of the given likes and return the candidate top-``k`` pairs."""
    num_cores = likes.sparkSession.sparkContext.defaultParallelism
    total_likes = recipes.agg(F.sum("fans")).first()[0] or 0
    num_groups = math.ceil(
        max(math.sqrt(_TILES_PER_CORE * 2 * num_cores), total_likes / task_entries)
    )
    num_buckets = max(num_cores, math.ceil(4 * total_likes / task_entries))
    num_salts = ceil(col("fans") / task_entries)
    bucketed_likes = join_lookup(likes, recipes, "recipe_id").withColumn(
        "bucket", pmod(F.hash("user_id"), lit(num_buckets))
    )
    group_columns = {
        "group": pmod(
            F.hash("recipe_id", pmod(xxhash64("user_id"), num_salts)), lit(num_groups)
        ),
        "whole": num_salts == 1,
    }
    packed_fields = ", ".join(
        f"{name} binary" for name in ("user_gaps", *RECIPE_COLUMNS)
    )
    tile_chunks = (
        bucketed_likes.repartitionById(num_buckets, "bucket")
        .withColumns(group_columns)
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: partition_likes(bucket, num_groups),
            f"tile bigint, group bigint, bucket bigint, {packed_fields}",
        )
    )
    counts_schema = "recipe_id bigint, other_id bigint, shared_fans bigint, overlap int, all_fans bigint"
    tiles = tile_chunks.repartition(num_groups * num_groups, "tile").groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: count_cooccurrences(tile, k, MIN_SHARED_FANS), counts_schema
    )


def _find_signature_candidates(recipes: DataFrame, k: int) -> DataFrame:
    """Return the candidate pairs that could reach the top ``k`` through heavy users alone.

    Among neighbours that share the same number of fans with a recipe, those with the fewest fans are the
    most similar. So ``k + 1`` per signature and overlap are enough, allowing for the recipe itself.
    """

    def keep_least_popular(
        df: DataFrame, *partition_columns: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy("other_fans", "other_id")
        )
        return (
            df.withColumn("place", row_number)
            .filter(col("place") <= k + 1)
            .drop("place")
        )

    def explode_set_bits(df: DataFrame, signature_column: str) -> DataFrame:
        bits = explode(lit([1 << i for i in range(_SIGNATURE_BITS)]))
        return df.withColumn("bit", bits).filter(
            col(signature_column).bitwiseAND(col("bit")) != 0
        )

    eligible_recipes = recipes.filter(bit_count("signature") >= MIN_SHARED_FANS)
    candidates = explode_set_bits(
        keep_least_popular(_alias_as_other(eligible_recipes), "other_signature"),
        "other_signature",
    )
    bit_matches = join_lookup(
        explode_set_bits(eligible_recipes.select("signature").distinct(), "signature"),
        candidates,
        "bit",
    )
    neighbours = keep_least_popular(
        bit_matches.filter(_signature_overlap() >= MIN_SHARED_FANS)
        .drop("bit")
        .distinct(),
        "signature",
        _signature_overlap(),
    )
    pairs = join_lookup(eligible_recipes, neighbours, "signature")
    count_columns = lit(0), _signature_overlap(), col("fans") + col("other_fans")
    return pairs.filter(col("recipe_id") != col("other_id")).select(
        "recipe_id", "other_id", *count_columns
    )
