"""Staging tables for the corpus operators, stored in the shared checkpoint directory only while they are needed."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from ratingflow.session import default_settings
from ratingflow.sources.scratch import new_scratch_path, scratch_scope

# Delete shuffle files when a write ends, not when its plan is garbage collected. Small batches limit worker memory.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Rows can be megabytes in size, so check the writer's buffer size after every row and keep row groups small.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def stage(
    df: DataFrame,
    path: str | None = None,
    options: Mapping[str, str] = LARGE_ROW_OPTIONS,
) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with default_settings(spark, WRITE_SETTINGS):
        df.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables staged within the context on exit. Yields a function to stage the result, which is retained."""
    result_path = new_scratch_path(spark, "corpus")
    with scratch_scope():
        yield lambda df: stage(df, result_path)


@contextmanager
def shared(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy the broadcast on exit."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
