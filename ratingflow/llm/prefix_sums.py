"""Distributed prefix sums over groups of any size, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from ratingflow.llm.staging import stage


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add an exclusive prefix sum column for each of ``amounts``, grouped by ``group_by`` and sorted by ``order_by``.

    A plain window would process an entire group in one task. Instead, rows are range-partitioned, each range is
    summed independently, and only the range totals are combined. Null forms its own group, and ties in
    ``order_by`` are broken by a row hash, so the result does not depend on the input partitioning.
    """
    keyed = df.withColumns(
        {
            "_group": struct(lit(0).alias("_all"), *group_by),
            "_tie": xxhash64(*df.columns),
            "_origin": spark_partition_id(),
            **amounts,
        }
    )
    # Include the source partition id so that even identical rows can be split across ranges.
    partitioned = keyed.repartitionByRange(
        *group_by, *order_by, "_tie", "_origin"
    ).drop("_origin")
    partitioned = stage(partitioned.withColumn("_range", spark_partition_id()))
    keys = ["_group", "_range"]

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    group_window = Window.partitionBy("_group").orderBy("_range")
    range_window = Window.partitionBy(*keys).orderBy(*order_by, "_tie")
    totals = partitioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = totals.select(
        *keys,
        *(sum_preceding(name, group_window).alias(f"_{name}") for name in amounts),
    )
    prefix_sums = (
        (col(f"_{name}") + sum_preceding(name, range_window)).alias(name)
        for name in amounts
    )
    return partitioned.join(offsets, keys).select(*df.columns, *prefix_sums)
