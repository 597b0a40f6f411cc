"""Queries on the catalog, the recipe export and the onboarding list."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import catalog
from ratingflow.plans.catalog import (
    look_up_recipe,
    merge_recipe_export,
    refresh_onboarding_list,
)
from ratingflow.queries.common import USABLE_RATINGS, integer_sql
from ratingflow.sources.scratch import new_scratch_path
from ratingflow.sources.store import publish
from ratingflow.sources.tables import CATALOG, ONBOARDING, RATINGS, RAW_RECIPES

# ID of the service's most reviewed recipe, used as the default for name lookups.
BEST_KNOWN_RECIPE = "27208"


def recipe_name_lookup(
    spark: SparkSession, data_dir: str, recipe_id: str = BEST_KNOWN_RECIPE
) -> DataFrame:
    """Look up a recipe's name by ID in the raw recipe export."""
    return look_up_recipe(spark, RAW_RECIPES.path(data_dir), recipe_id)["names"]


def recipe_name_sql(
    spark: SparkSession, data_dir: str, recipe_id: str = BEST_KNOWN_RECIPE
) -> DataFrame:
    """Look up a recipe's name with Spark SQL, using a temporary view of the raw export."""
    view_name = f"recipe_export_{uuid.uuid4().hex}"
    RAW_RECIPES.load(spark, data_dir).createTempView(view_name)
    try:
        return catalog.recipe_name_sql(spark, view_name, recipe_id)
    finally:
        spark.catalog.dropTempView(view_name)


RECIPE_NAME_LOOKUP_SQL = (
    f"SELECT id, name FROM raw_recipes WHERE id = '{BEST_KNOWN_RECIPE}'"
)


def merge_recipe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exported recipe names into a scratch copy of the catalog and return the result."""
    catalog_path = new_scratch_path(spark, "catalog")
    publish(CATALOG.load(spark, data_dir), catalog_path, CATALOG.name)
    return merge_recipe_export(
        spark, RAW_RECIPES.path(data_dir), catalog_path, catalog_path
    )["catalog"]


MERGE_RECIPE_NAMES_SQL = f"""
    WITH exported AS (SELECT {integer_sql("id")} AS recipe_id, min(name) AS new_name FROM raw_recipes
                      WHERE recipe_id IS NOT NULL AND name <> '' GROUP BY recipe_id)
    SELECT recipe_id, coalesce(new_name, name) AS name, recipe_url, time_to_cook, spicy_or_no,
           CASE WHEN listed IS NULL THEN 'inserted'
                WHEN new_name IS NULL OR new_name = catalog.name THEN 'unchanged' ELSE 'updated' END AS action
    FROM (SELECT *, true AS listed FROM recipes) catalog FULL JOIN exported USING (recipe_id)"""


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog issues that drop or duplicate recommendations: missing recipes, duplicate IDs and invalid labels."""
    return catalog.audit_catalog(
        *[table.load(spark, data_dir) for table in (CATALOG, RATINGS, ONBOARDING)]
    )


AUDIT_CATALOG_SQL = """
    WITH issues AS (
        SELECT recipe_id, 'not_in_catalog' AS issue
        FROM (SELECT recipe_id FROM interactions UNION SELECT recipe_id FROM onboarding_recipes
              EXCEPT SELECT recipe_id FROM recipes)
        UNION SELECT recipe_id, 'repeated_id' FROM recipes GROUP BY recipe_id HAVING count(*) > 1
        UNION SELECT recipe_id, 'conflicting_rows' FROM (SELECT DISTINCT * FROM recipes)
              GROUP BY recipe_id HAVING count(*) > 1
        UNION SELECT recipe_id, 'missing_label' FROM recipes
              WHERE coalesce(time_to_cook, '') = '' OR coalesce(spicy_or_no, '') = ''
        UNION SELECT recipe_id, 'mistyped_label' FROM recipes
              WHERE lower(trim(time_to_cook, ' ')) IN ('30-minutes-or-less', '60-minutes-or-less')
                    AND time_to_cook NOT IN ('30-minutes-or-less', '60-minutes-or-less')
                 OR lower(trim(spicy_or_no, ' ')) = 'not spicy' AND spicy_or_no <> 'not spicy')
    SELECT *, (SELECT count(*) FROM interactions i WHERE i.recipe_id = issues.recipe_id) AS log_rows
    FROM issues WHERE recipe_id IS NOT NULL"""


def ratings_by_recipe_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recipe counts and ratings by the cooking-time and spice labels that users filter on."""
    return catalog.summarize_ratings_by_label(
        CATALOG.load(spark, data_dir), RATINGS.load(spark, data_dir)
    )


RATINGS_BY_RECIPE_LABEL_SQL = f"""
    SELECT time_to_cook, spicy_or_no, count(DISTINCT recipe_id) AS recipe_count,
           count(DISTINCT recipe_id) FILTER (n >= 5) AS popular_recipes,
           count(rating) AS review_count, avg(rating) AS mean_rating
    FROM (SELECT DISTINCT recipe_id, time_to_cook, spicy_or_no FROM recipes WHERE recipe_id IS NOT NULL)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY recipe_id) AS n FROM {USABLE_RATINGS}) USING (recipe_id)
    GROUP BY time_to_cook, spicy_or_no"""


def best_rated_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-rated recipes per cooking-time label as candidates for the onboarding list."""
    return catalog.get_top_rated_recipes(
        CATALOG.load(spark, data_dir), RATINGS.load(spark, data_dir)
    )


BEST_RATED_RECIPES_SQL = f"""
    SELECT time_to_cook,
           row_number() OVER (PARTITION BY time_to_cook ORDER BY round(score, 9) DESC, recipe_id)::INT AS pos,
           recipe_id, num_users, score
    FROM (SELECT recipe_id, count(*) AS num_users, (sum(stars) + 5 * 3) / (count(*) + 5) AS score
          FROM (SELECT recipe_id, avg(rating) AS stars FROM {USABLE_RATINGS}
                WHERE rating BETWEEN 1 AND 5 GROUP BY recipe_id, user_id)
          GROUP BY recipe_id HAVING count(*) >= 5)
    JOIN (SELECT DISTINCT recipe_id, time_to_cook FROM recipes WHERE time_to_cook IS NOT NULL) USING (recipe_id)
    QUALIFY pos <= 20"""


def refresh_onboarding_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the onboarding list with average ratings recomputed from the rating log."""
    output_path = new_scratch_path(spark, "onboarding")
    return refresh_onboarding_list(
        spark, ONBOARDING.path(data_dir), RATINGS.path(data_dir), output_path
    )["onboarding"]


REFRESH_ONBOARDING_RATINGS_SQL = f"""
    SELECT cuisine, recipe_id, count(rating) AS num_reviews,
           coalesce(avg(rating), max(old_value)) AS average_rating
    FROM (SELECT cuisine, recipe_id,
                 max(sum_of_average_rating) FILTER (isfinite(sum_of_average_rating)) AS old_value
          FROM onboarding_recipes WHERE cuisine IS NOT NULL AND recipe_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN (FROM {USABLE_RATINGS} WHERE user_id <> 7) USING (recipe_id)
    GROUP BY cuisine, recipe_id"""
