"""Serve a batch of parsed requests with recipes that match their cook time and spice preferences.

Each user is scored once regardless of request count. Their candidates are joined as one small array, so even a
user or recipe that accounts for a third of all rows never ends up in a single window partition or task.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from ratingflow.config import RECOMMENDATION_COUNT
from ratingflow.functions.preferences import (
    label_class_columns,
    build_preference_predicates,
    matches_cook_time,
    matches_spice_preference,
)
from ratingflow.kernels.search import Ranking
from ratingflow.model import FactorModel
from ratingflow.operators.catalog import DETAIL_COLUMNS
from ratingflow.operators.skew import (
    fits_broadcast,
    join_lookup,
    join_aggregate,
    repartition_small_input,
)
from ratingflow.operators.top_k import flatten_matches, top_matches
from ratingflow.sources.scratch import materialize


def _generate_candidates(
    requests: DataFrame, model: FactorModel, key: str, single_precision: bool = False
) -> DataFrame:
    """Return ``(key, pos, recipe_id, rating)`` candidates for each requested user vector, up to its largest ``k``."""
    ranking = Ranking(
        requests.agg(F.max("k")).first()[0] or 1, single_precision=single_precision
    )
    max_k_by_id = requests.groupBy(col(key).alias("id")).agg(F.max("k").alias("k"))
    matches = top_matches(
        repartition_small_input(model.users, "id").join(max_k_by_id, "id"),
        model.recipes,
        ranking,
        carry=["k"],
    )
    truncated = matches.withColumn("matches", F.slice("matches", 1, col("k")))
    candidates = flatten_matches(truncated, key, "recipe_id", "rating")
    return candidates.withColumn(
        "rating", col("rating").cast("float" if single_precision else "double")
    )


def attach_catalog(
    candidates: DataFrame,
    catalog: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Join scored candidates to the catalog after ``aggregate_fn`` reduces it to a few rows per recipe."""
    candidates, catalog = _prune_catalog(candidates, catalog)
    return join_aggregate(candidates, aggregate_fn(catalog), "recipe_id", how)


def _prune_catalog(
    candidates: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates and the catalog, pruned to the candidate recipes if it is too large to broadcast.

    Most users share the same candidate recipes. That makes this the most skewed join in the pipeline, but it
    also means that the pruned catalog is usually small enough to broadcast.
    """
    if fits_broadcast(catalog):
        return candidates, catalog
    candidates = materialize(candidates)
    return candidates, join_aggregate(
        catalog, candidates.select("recipe_id").distinct(), "recipe_id", "left_semi"
    )


def _rank_catalog_rows(catalog: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` catalog rows per recipe and label class, numbered by ``listing`` within each recipe.

    Rows in a label class pass the same filters, so later rows can never appear in a response.
    """
    class_window = Window.partitionBy("recipe_id", *label_class_columns()).orderBy(
        *DETAIL_COLUMNS
    )
    top_rows = catalog.withColumn("listing", row_number().over(class_window)).filter(
        col("listing") <= limit
    )
    return top_rows.withColumn(
        "listing",
        row_number().over(Window.partitionBy("recipe_id").orderBy(*DETAIL_COLUMNS)),
    )


def _attach_candidates(
    requests: DataFrame, candidates: DataFrame, key: str, columns: list[str], how: str
) -> DataFrame:
    """Add each request's top ``k`` candidates as an ``offers`` array, sorted by ``pos`` and then ``columns``."""
    sorted_candidates = sort_array(collect_list(struct("pos", *columns)))
    joined = join_lookup(
        requests,
        candidates.groupBy(key).agg(sorted_candidates.alias("offers")),
        key,
        how,
    )
    return joined.withColumn(
        "offers", F.filter("offers", lambda offer: offer["pos"] <= col("k"))
    )


def _matches_cook_time(offer: Column) -> Column:
    return matches_cook_time(col("cook_time"), offer["time_to_cook"])


def _matches_preferences(offer: Column) -> Column:
    return _matches_cook_time(offer) & matches_spice_preference(
        col("spicy_pref"), offer["spicy_or_no"]
    )


def _explode_entries(
    requests: DataFrame, entries: Column, carry: Sequence[str] = ("user_kind",)
) -> DataFrame:
    exploded = requests.select("request_id", *carry, "user_id", posexplode(entries))
    return exploded.select(
        "request_id", (col("pos") + 1).alias("pos"), *carry, "user_id", "col.*"
    )


def answer_requests(
    requests: DataFrame,
    model: FactorModel,
    catalog: DataFrame,
    limit: int = RECOMMENDATION_COUNT,
    single_precision: bool = False,
    vector_key: str = "user_id",
    carry: Sequence[str] = ("user_kind",),
) -> DataFrame:
    """Join each request's top ``k`` recipes to the catalog, filter by preference, and return the first ``limit``.

    Ranking precedes filtering, so a response can be short or empty. Recipes missing from the catalog are dropped,
    duplicate catalog rows produce duplicate results, and users missing from the model get no results.
    ``vector_key`` is the request column used to look up the user vector, and ``carry`` lists pass-through columns.

    Candidates are joined to catalog labels only. Names and URLs are joined to the final results.
    """
    candidates, catalog = _prune_catalog(
        _generate_candidates(requests, model, vector_key, single_precision), catalog
    )
    listings = materialize(_rank_catalog_rows(catalog, limit))
    with_labels = join_lookup(
        candidates,
        listings.select("recipe_id", "listing", *label_class_columns()),
        "recipe_id",
    )
    candidate_columns = [
        "recipe_id",
        "rating",
        "listing",
        "time_to_cook",
        "spicy_or_no",
    ]
    with_candidates = _attach_candidates(
        requests, with_labels, vector_key, candidate_columns, "inner"
    )
    top_candidates = F.slice(F.filter("offers", _matches_preferences), 1, limit)
    entries = transform(
        top_candidates,
        lambda offer: offer.dropFields("pos", "time_to_cook", "spicy_or_no"),
    )
    results = _explode_entries(with_candidates, entries, carry)
    enriched = join_lookup(
        results, listings, "recipe_id", like=candidates, also_on=["listing"]
    )
    return enriched.select(*results.drop("listing").columns, *DETAIL_COLUMNS)


def request_funnel(
    requests: DataFrame,
    model: FactorModel,
    catalog: DataFrame,
    limit: int = RECOMMENDATION_COUNT,
) -> DataFrame:
    """Count the rows remaining per request after each step of ``answer_requests``."""

    def count_by_label_class(df: DataFrame) -> DataFrame:
        return df.groupBy("recipe_id", *label_class_columns()).agg(
            count("*").alias("rows")
        )

    candidates = attach_catalog(
        _generate_candidates(requests, model, "user_id"),
        catalog,
        count_by_label_class,
        "left",
    ).fillna({"rows": 0})
    with_candidates = _attach_candidates(
        requests, candidates, "user_id", ["time_to_cook", "spicy_or_no", "rows"], "left"
    )

    def sum_row_counts(entries: Column) -> Column:
        return aggregate(
            entries, lit(0).cast("bigint"), lambda acc, offer: acc + offer["rows"]
        )

    counts = with_candidates.select(
        "request_id",
        "user_id",
        array_max("offers.pos").cast("bigint").alias("candidates"),
        sum_row_counts(col("offers")).alias("catalog_rows"),
        sum_row_counts(F.filter("offers", _matches_cook_time)).alias("after_time"),
        sum_row_counts(F.filter("offers", _matches_preferences)).alias("after_spice"),
    )
    return counts.fillna(0).withColumn("shown", least("after_spice", lit(limit)))


def answer_filter_first(
    requests: DataFrame,
    model: FactorModel,
    catalog: DataFrame,
    limit: int = RECOMMENDATION_COUNT,
) -> DataFrame:
    """Filter recipes before ranking, so that requests with restrictive preferences still get a full list.

    There are only a few preference combinations, and each runs one top-k search over its matching recipes.
    """
    request_predicates, recipe_predicates = zip(*build_preference_predicates())
    requests = materialize(
        requests.select(
            "request_id", "user_kind", "user_id", _preference_index(request_predicates)
        )
    )
    recipes = materialize(
        model.recipes.join(
            _recipe_filter_flags(catalog, recipe_predicates).withColumnRenamed(
                "recipe_id", "id"
            ),
            "id",
        )
    )
    user_preferences = requests.select(
        col("user_id").alias("id"), "preference"
    ).distinct()
    users = materialize(model.users.join(user_preferences, "id"))
    matches_by_preference = [
        top_matches(
            users.filter(col("preference") == index),
            recipes.filter(col("suits")[index]),
            Ranking(limit),
        ).withColumn("preference", lit(index))
        for index in range(len(request_predicates))
    ]
    matches = materialize(
        reduce(DataFrame.union, matches_by_preference)
    ).withColumnRenamed("id", "user_id")
    responses = join_lookup(requests, matches, "user_id", also_on=["preference"])
    return _explode_entries(
        responses,
        col("matches").cast("array<struct<recipe_id: bigint, rating: double>>"),
    )


def answer_with_popular(
    requests: DataFrame,
    popular_recipes: DataFrame,
    catalog: DataFrame,
    limit: int = RECOMMENDATION_COUNT,
) -> DataFrame:
    """Return the most reviewed ``(recipe_id, num_reviews)`` rows that match each request's preferences."""
    request_predicates, recipe_predicates = zip(*build_preference_predicates())
    popularity_window = Window.partitionBy("preference").orderBy(
        desc("num_reviews"), "recipe_id"
    )
    entry = struct("place", struct("recipe_id", "num_reviews").alias("entry"))
    top_by_preference = (
        popular_recipes.join(
            _recipe_filter_flags(catalog, recipe_predicates), "recipe_id"
        )
        .select(
            "recipe_id",
            "num_reviews",
            posexplode("suits").alias("preference", "suitable"),
        )
        .filter("suitable")
        .withColumn("place", row_number().over(popularity_window))
        .filter(col("place") <= limit)
        .groupBy("preference")
        .agg(sort_array(collect_list(entry))["entry"].alias("chart"))
    )
    # Each task applies the limit before the window, and the broadcast has only one row per preference combination.
    responses = requests.select("*", _preference_index(request_predicates)).join(
        broadcast(top_by_preference), "preference"
    )
    return _explode_entries(responses, col("chart"))


def filter_unknown_user_requests(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Return the requests from users who have no factor vector in the model."""
    return join_lookup(
        requests, model.users.select(col("id").alias("user_id")), "user_id", "left_anti"
    )


def _preference_index(predicates: tuple[Column, ...]) -> Column:
    return coalesce(
        *[when(predicate, index) for index, predicate in enumerate(predicates)]
    ).alias("preference")


def _recipe_filter_flags(
    catalog: DataFrame, predicates: tuple[Column, ...]
) -> DataFrame:
    """Return one flag per predicate for each recipe, true if any of its catalog rows matches."""
    return catalog.groupBy("recipe_id").agg(
        array(*map(bool_or, predicates)).alias("suits")
    )
