"""Column expressions for the rating log."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, concat_ws, conv, expr, lit, md5, sqrt

from ratingflow.config import SEED


def is_finite(value: Column) -> Column:
    """Check whether a value is finite, propagating nulls. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def pair_bucket(num_buckets: int, seed: int = SEED) -> Column:
    """Return a deterministic, zero-based hash bucket for the seed, ``user_id`` and ``recipe_id``.

    The bucket is the first eight hex digits of the MD5 of ``seed:user:recipe``, modulo ``num_buckets``,
    so it can be reproduced outside Spark.
    """
    digest = md5(concat_ws(":", lit(str(seed)), "user_id", "recipe_id"))
    return (conv(digest.substr(1, 8), 16, 10).cast("bigint") % num_buckets).cast("int")


def dot_product(left: str, right: str, length: int) -> Column:
    """Return the double-precision dot product of two array columns, or null if either is null.

    The sum is unrolled to benefit from Spark's codegen, whereas ``zip_with`` is interpreted.
    """
    return expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(length))
    )


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def root_mean_square(value: Column) -> Column:
    """Return the root mean square of the non-null values."""
    return sqrt(avg(value * value))
