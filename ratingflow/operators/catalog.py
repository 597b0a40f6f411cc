"""Maintenance of the manually curated recipe catalog and onboarding list."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    trim,
    when,
)

from ratingflow.config import (
    MAX_RATING,
    RECOMMENDATION_COUNT,
    MIN_RATING,
    MILD_LABEL,
    MIN_REVIEWS,
    SHARED_NEW_USER_ID,
    COOK_TIME_LABELS,
)
from ratingflow.functions.ratings import is_finite, total
from ratingflow.functions.text import equals_ignore_case, parse_integer
from ratingflow.operators.selection import filter_valid_ratings
from ratingflow.operators.skew import join_lookup

DETAIL_COLUMNS = ("name", "recipe_url", "time_to_cook", "spicy_or_no")


def lookup_recipe_name(raw_recipes: DataFrame, recipe_id: str) -> DataFrame:
    """Return the ``(id, name)`` rows of the raw recipe export whose id string equals ``recipe_id`` exactly."""
    return raw_recipes.filter(col("id") == recipe_id).select("id", "name")


def recipe_name_sql(spark: SparkSession, view: str, recipe_id: str) -> DataFrame:
    """Run the SQL equivalent of ``lookup_recipe_name`` on a table or view. Both arguments are bound as parameters."""
    return spark.sql(
        "SELECT id, name FROM IDENTIFIER(:source) WHERE id = :id",
        {"source": view, "id": recipe_id},
    )


def display_names(catalog: DataFrame) -> DataFrame:
    """Return one ``name`` per recipe, resolving conflicts to the smallest by code point."""
    return catalog.groupBy("recipe_id").agg(F.min("name").alias("name"))


def merge_names(catalog: DataFrame, raw_recipes: DataFrame) -> DataFrame:
    """Upsert the export's names into the catalog, recording the ``action`` applied to each row.

    All catalog rows are retained. Recipes found only in the export are inserted without URL or labels.
    """
    exported = raw_recipes.select(parse_integer(col("id")).alias("recipe_id"), "name")
    names = display_names(
        exported.filter(col("recipe_id").isNotNull() & (col("name") != ""))
    )
    name_changed = col("new_name").isNotNull() & ~col("new_name").eqNullSafe(
        col("name")
    )
    existing = (
        join_lookup(
            catalog, names.withColumnRenamed("name", "new_name"), "recipe_id", "left"
        )
        .withColumn("action", when(name_changed, "updated").otherwise("unchanged"))
        .withColumn("name", coalesce("new_name", "name"))
        .select(*catalog.columns, "action")
    )
    inserted = names.join(
        catalog.select("recipe_id").distinct(), "recipe_id", "left_anti"
    )
    return existing.unionByName(
        inserted.withColumn("action", lit("inserted")), allowMissingColumns=True
    )


def _is_label_variant(column: str, label: str) -> Column:
    return equals_ignore_case(trim(column), label) & (col(column) != label)


def audit_catalog(
    catalog: DataFrame, ratings: DataFrame, onboarding: DataFrame
) -> DataFrame:
    """Return ``(recipe_id, issue, log_rows)`` for each issue that silently drops or duplicates recommendations."""
    has_mistyped_label = _is_label_variant("spicy_or_no", MILD_LABEL)
    for label in sorted(
        {label for labels in COOK_TIME_LABELS.values() for label in labels}
    ):
        has_mistyped_label |= _is_label_variant("time_to_cook", label)
    has_labels = ((col("time_to_cook") != "") & (col("spicy_or_no") != "")).eqNullSafe(
        True
    )
    has_id = col("recipe_id").isNotNull()
    issue_flags = (
        catalog.filter(has_id)
        .groupBy("recipe_id", *DETAIL_COLUMNS)
        .count()
        .groupBy("recipe_id")
        .agg(
            (F.sum("count") > 1).alias("repeated_id"),
            (count("*") > 1).alias("conflicting_rows"),
            bool_or(~has_labels).alias("missing_label"),
            bool_or(has_mistyped_label).alias("mistyped_label"),
        )
    )
    references = ratings.select("recipe_id", lit(1).alias("rows")).union(
        onboarding.select("recipe_id", lit(0))
    )
    referenced_recipes = (
        references.filter(has_id)
        .groupBy("recipe_id")
        .agg(F.sum("rows").alias("log_rows"))
    )
    return (
        issue_flags.join(referenced_recipes, "recipe_id", "full")
        .fillna({"log_rows": 0})
        .withColumn("not_in_catalog", col("repeated_id").isNull())
        .unpivot(["recipe_id", "log_rows"], None, "issue", "applies")
        .filter("applies")
        .select("recipe_id", "issue", "log_rows")
    )


def summarize_ratings_by_label(
    catalog: DataFrame, ratings: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Aggregate recipe counts and ratings per label pair. A recipe listed under two pairs counts under both."""
    label_columns = ["time_to_cook", "spicy_or_no"]
    recipe_labels = (
        catalog.filter(col("recipe_id").isNotNull())
        .select("recipe_id", *label_columns)
        .distinct()
    )
    rating_totals = (
        filter_valid_ratings(ratings)
        .groupBy("recipe_id")
        .agg(count("*").alias("rows"), F.sum("rating").alias("stars"))
    )
    return (
        join_lookup(recipe_labels, rating_totals, "recipe_id", "left")
        .groupBy(*label_columns)
        .agg(
            count("*").alias("recipe_count"),
            count_if(col("rows") >= min_reviews).alias("popular_recipes"),
            total("rows").alias("review_count"),
            (F.sum("stars") / F.sum("rows")).alias("mean_rating"),
        )
    )


def get_top_rated_recipes(
    catalog: DataFrame,
    ratings: DataFrame,
    n: int = RECOMMENDATION_COUNT,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return the ``n`` top-rated popular recipes per cooking-time label, breaking ties by lowest id.

    Each user counts once, with the mean of their in-range ratings. ``score`` is a Bayesian average with a prior of
    ``min_reviews`` mid-scale ratings, so that a few very high ratings do not outrank many consistently good ones.
    """
    in_range_ratings = filter_valid_ratings(ratings).filter(
        col("rating").between(MIN_RATING, MAX_RATING)
    )
    user_recipe_means = in_range_ratings.groupBy("recipe_id", "user_id").agg(
        avg("rating").alias("stars")
    )
    score = (F.sum("stars") + min_reviews * (MIN_RATING + MAX_RATING) / 2) / (
        count("*") + min_reviews
    )
    scored = user_recipe_means.groupBy("recipe_id").agg(
        count("*").alias("num_users"), score.alias("score")
    )
    recipe_labels = catalog.select("recipe_id", "time_to_cook").dropna().distinct()
    rank_window = Window.partitionBy("time_to_cook").orderBy(
        F.round("score", 9).desc(), "recipe_id"
    )
    return (
        join_lookup(
            recipe_labels, scored.filter(col("num_users") >= min_reviews), "recipe_id"
        )
        .select(
            "time_to_cook",
            row_number().over(rank_window).alias("pos"),
            "recipe_id",
            "num_users",
            "score",
        )
        .filter(col("pos") <= n)
    )


def refresh_onboarding(onboarding: DataFrame, ratings: DataFrame) -> DataFrame:
    """Update each onboarding entry with its recipe's average rating, keeping the old value if it is unrated.

    The shared new-user id is excluded, since its ratings are themselves copies of the old values.
    """
    old_value = col("sum_of_average_rating")
    entries = (
        onboarding.dropna(subset=["cuisine", "recipe_id"])
        .groupBy("cuisine", "recipe_id")
        .agg(F.max(when(is_finite(old_value), old_value)).alias("old_value"))
    )
    user_ratings = filter_valid_ratings(ratings).filter(
        col("user_id") != SHARED_NEW_USER_ID
    )
    averages = (
        join_lookup(
            user_ratings, onboarding.select("recipe_id"), "recipe_id", "left_semi"
        )
        .groupBy("recipe_id")
        .agg(count("*").alias("num_reviews"), avg("rating").alias("average"))
    )
    return (
        entries.join(averages, "recipe_id", "left")
        .fillna({"num_reviews": 0})
        .select(
            "cuisine",
            "recipe_id",
            "num_reviews",
            coalesce("average", "old_value").alias("average_rating"),
        )
    )
