"""Graph algorithms on the bipartite user-recipe graph formed by the rating log."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ratingflow.config import MIN_REVIEWS, SIDE_KEYS
from ratingflow.operators.skew import (
    aggregate_small_groups,
    join_lookup,
    join_aggregate,
    filter_by_keys,
    estimate_task_count,
)
from ratingflow.sources.scratch import IterationCheckpoint, materialize

# Reuse each hash for a few iterations so that a high-degree node's label propagates to all its neighbours.
_PASSES_PER_HASH = 3


def dense_core(ratings: DataFrame, min_ratings: int = MIN_REVIEWS) -> DataFrame:
    """Return the k-core: the largest subset of valid ratings with at least ``min_ratings`` rows per user and recipe.

    Ratings are aggregated once into weighted edges, stored in both directions and sorted by id. A table tracks each
    node's remaining degree. Each iteration removes the nodes below the minimum and reads only their edges.
    """

    def select_ids(nodes: DataFrame, side: str) -> DataFrame:
        return nodes.filter(col("side") == side).select(
            col("id").alias(SIDE_KEYS[side])
        )

    def sum_degrees(weights: DataFrame) -> DataFrame:
        # Drop nodes that were already removed (negative sum) and isolated nodes, which cannot affect any others.
        return (
            weights.groupBy("side", "id")
            .agg(F.sum("rows").alias("rows"))
            .filter(col("rows") > 0)
        )

    pairs = materialize(
        aggregate_small_groups(
            ratings, ["user_id", "recipe_id"], F.count("*").alias("count")
        )
    )
    edges = pairs.select(lit("user"), "user_id", lit("recipe"), "recipe_id", "count")
    edges = edges.union(
        pairs.select(lit("recipe"), "recipe_id", lit("user"), "user_id", "count")
    )
    edges = edges.toDF("side", "id", "other_side", "other_id", "rows")
    num_tasks = estimate_task_count(ratings)
    edges = materialize(
        edges.repartitionByRange(num_tasks, "id", "other_id").sortWithinPartitions("id")
    )

    checkpoint = IterationCheckpoint(ratings.sparkSession)
    nodes = checkpoint.save(sum_degrees(edges))
    meets_min = col("rows") >= min_ratings
    while not (pruned := nodes.filter(~meets_min)).isEmpty():
        cut = join_lookup(
            filter_by_keys(edges, pruned, "id", num_tasks),
            pruned,
            "id",
            "left_semi",
            also_on=["side"],
        )
        nodes = checkpoint.save(
            sum_degrees(
                nodes.filter(meets_min).union(
                    cut.select("other_side", "other_id", -col("rows"))
                )
            )
        )
    core = ratings
    for side, key in SIDE_KEYS.items():
        core = join_lookup(
            core,
            select_ids(nodes, side),
            key,
            "left_semi",
            like=ratings,
            tasks=num_tasks,
        )
    return core.select(*ratings.columns)


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return the component id (its lowest recipe id) and component size for each user and recipe in valid ratings."""
    # Contracting each user into one of their recipes gives a recipe-only graph with the same components.
    user_nodes = materialize(
        ratings.groupBy("user_id").agg(F.min("recipe_id").alias("node"))
    )
    edges = join_lookup(ratings, user_nodes, "user_id").select(
        "node", col("recipe_id").alias("other")
    )
    users = user_nodes.select(
        lit("user").alias("side"), col("user_id").alias("id"), "node"
    )
    recipes = (
        ratings.select("recipe_id")
        .distinct()
        .select(lit("recipe"), "recipe_id", "recipe_id")
    )
    members = materialize(
        _relabel_nodes(users.union(recipes), "node", component_labels(edges))
    )
    is_recipe = col("side") == "recipe"
    components = members.groupBy("node").agg(
        F.min(when(is_recipe, col("id"))).alias("component_id"),
        count_if(~is_recipe).alias("component_users"),
        count_if(is_recipe).alias("component_recipes"),
    )
    return join_aggregate(members, components, "node").drop("node")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for all non-isolated nodes, with one label per connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the id that has
    the lowest hash among itself and its neighbours. Each new hash merges a constant fraction of the nodes,
    so the number of iterations is logarithmic even if a component is one long path.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession)
    label_maps = []
    for iteration in count():
        edges = edges.filter(col("node") != col("other"))
        canonical = edges.select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        edges = checkpoint.save(canonical.distinct())
        if edges.isEmpty():
            break
        candidates = edges.union(edges.select("other", "node")).select(
            "node", explode(array("node", "other")).alias("choice")
        )
        min_hash_label = min_by(
            "choice", xxhash64(lit(iteration // _PASSES_PER_HASH), "choice")
        )
        label_maps.append(
            materialize(candidates.groupBy("node").agg(min_hash_label.alias("label")))
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", label_maps[-1]),
            "other",
            label_maps[-1],
            like=edges,
        )

    labels = label_maps.pop() if label_maps else edges.toDF("node", "label")
    for label_map in reversed(label_maps):
        labels = _relabel_nodes(label_map, "label", labels)
    return materialize(labels)


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("new_name"))
    joined = join_lookup(df, lookup, column, "left", like)
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)
