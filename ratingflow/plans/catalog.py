"""Jobs that load and update the catalog and the onboarding list."""

from pyspark.sql import SparkSession

from ratingflow.operators.catalog import (
    merge_names,
    lookup_recipe_name,
    refresh_onboarding,
)
from ratingflow.plans import Results
from ratingflow.sources.csv_files import write_csv
from ratingflow.sources.plain_folder import PlainFolder
from ratingflow.sources.rating_log import read_ratings
from ratingflow.sources.scratch import materialize
from ratingflow.sources.store import Store, publish
from ratingflow.sources.tables import CATALOG, ONBOARDING, RAW_RECIPES


def load_master_tables(
    spark: SparkSession, catalog: str, onboarding: str, out: str
) -> Results:
    """Load the manually maintained catalog and onboarding CSV files as typed tables, overwriting existing ones."""
    tables = {
        CATALOG.name: CATALOG.read(spark, catalog),
        ONBOARDING.name: ONBOARDING.read(spark, onboarding),
    }
    store = Store(spark, out)
    store.commit(replace=tables)
    return {name: store.read(name) for name in tables}


def merge_recipe_export(
    spark: SparkSession, recipe_export: str, catalog: str, out: str
) -> Results:
    """Upsert the recipe export into the catalog, updating changed names and inserting new recipes.

    The result is written to ``out``, which may be the stored catalog's own directory.
    """
    merged = merge_names(
        CATALOG.read(spark, catalog), RAW_RECIPES.read(spark, recipe_export)
    )
    return {"catalog": publish(merged, out, CATALOG.name)}


def refresh_onboarding_list(
    spark: SparkSession, onboarding: str, log: str, out: str
) -> Results:
    """Recompute the starter ratings from the log and write the list as CSV to ``out``, replacing previous output."""
    refreshed = materialize(
        refresh_onboarding(ONBOARDING.read(spark, onboarding), read_ratings(spark, log))
    )
    output_df = refreshed.withColumnRenamed("average_rating", "sum_of_average_rating")
    folder = PlainFolder(spark, out)
    staging_dir = folder.store.new_part()
    write_csv(ONBOARDING.conform(output_df), staging_dir.uri, ONBOARDING.csv_headers)
    folder.change(
        staging_dir, ONBOARDING.name, retire=folder.root.names(f"{ONBOARDING.name}-*")
    )
    return {"onboarding": refreshed}


def look_up_recipe(spark: SparkSession, recipe_export: str, recipe_id: str) -> Results:
    """Look up a recipe's name in the untyped recipe export."""
    return {
        "names": lookup_recipe_name(RAW_RECIPES.read(spark, recipe_export), recipe_id)
    }
