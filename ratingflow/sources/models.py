"""Saving and loading factor models."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import array_size

from ratingflow.config import DEFAULT_MODEL
from ratingflow.model import FactorModel
from ratingflow.sources.store import CommitMetadata, Store, Tables
from ratingflow.sources.tables import RECIPE_FACTORS, USER_FACTORS


def model_to_tables(model: FactorModel) -> Tables:
    """Return the user and recipe factor tables. Callers must record ``rank`` in the same commit's metadata."""
    return {USER_FACTORS.name: model.users, RECIPE_FACTORS.name: model.recipes}


def save_model(
    model: FactorModel, path: str, metadata: CommitMetadata | None = None
) -> FactorModel:
    """Atomically overwrite both factor tables at ``path`` and return the reloaded model."""
    spark = model.users.sparkSession
    metadata = {"rank": model.rank, "trained_on": None, **(metadata or {})}
    Store(spark, path).commit(replace=model_to_tables(model), marks=metadata)
    return load_model(spark, path)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model from a store, or from the two factor tables in a data directory."""
    store = Store(spark, path)
    if store.version:
        return FactorModel(
            store.read(USER_FACTORS.name),
            store.read(RECIPE_FACTORS.name),
            store.mark("rank"),
        )
    user_factors = USER_FACTORS.load(spark, path)
    recipe_factors = RECIPE_FACTORS.load(spark, path)
    rank_row = user_factors.union(recipe_factors).select(array_size("features")).first()
    return FactorModel(
        user_factors, recipe_factors, rank_row[0] if rank_row else DEFAULT_MODEL.rank
    )
