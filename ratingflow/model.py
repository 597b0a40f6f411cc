"""The factor model: one latent factor vector per user and per recipe."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class FactorModel:
    """User and recipe factors as ``(id, features)`` tables, with one row per id and ``rank`` finite values per row.

    A user's predicted rating of a recipe is the dot product of their vectors, unclipped.
    """

    users: DataFrame
    recipes: DataFrame
    rank: int

    def vectors(self) -> DataFrame:
        """Return the union of the user and recipe factors as ``(side, id, features)``."""
        users = self.users.select(lit("user").alias("side"), "id", "features")
        return users.union(self.recipes.select(lit("recipe"), "id", "features"))


def features_as_columns(vectors: DataFrame, rank: int) -> DataFrame:
    """Replace the ``features`` array with the columns ``f1``, ``f2`` and so on."""
    feature_columns = {
        f"f{i + 1}": col("features")[i].cast("double") for i in range(rank)
    }
    return vectors.withColumns(feature_columns).drop("features")
