"""Sources and the exactly-once micro-batch runner shared by all streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ratingflow.operators.timeline import split_by_time
from ratingflow.session import default_settings
from ratingflow.sources.keyed_table import compact_parts
from ratingflow.sources.scratch import IterationCheckpoint, scratch_scope
from ratingflow.sources.store import (
    ConcurrentCommitError,
    CommitMetadata,
    Store,
    empty_table,
)
from ratingflow.sources.tables import Table

FILES_PER_BATCH = 1000

# Maximum attempts per micro-batch when its commit conflicts with other writers to the same store.
_MAX_ATTEMPTS = 10

# Deduplication state is unbounded, so keep it on disk and checkpoint only each batch's changes.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Receives a micro-batch, the output store, and the metadata it must include in its commit to that store.
BatchHandler = Callable[[DataFrame, Store, CommitMetadata], None]


def read_parquet_stream(
    spark: SparkSession, table: Table, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(source_dir)


def union_event_streams(requests_df: DataFrame, submissions_df: DataFrame) -> DataFrame:
    """Union the request and submission streams so each micro-batch reads from both."""
    left_df = requests_df.select(struct("*").alias("request"))
    right_df = submissions_df.select(struct("*").alias("submission"))
    return left_df.unionByName(right_df, allowMissingColumns=True)


def split_events(events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split unioned events back into requests and submissions."""
    requests_df, submissions_df = (
        events_df.filter(col(f"{kind}.{kind}_id").isNotNull()).select(f"{kind}.*")
        for kind in ("request", "submission")
    )
    return requests_df, submissions_df


def run_stream(
    stream_df: DataFrame,
    name: str,
    output_dir: str,
    handler: BatchHandler,
    every: str | None,
) -> None:
    """Run ``handler`` on each micro-batch with exactly-once commits to ``output_dir``, retrying on conflicts.

    Spark may replay the last batch after a restart. The batch ID is committed atomically with the data, so
    replays are skipped. The checkpoint is stored under ``output_dir`` because the two must stay in sync.
    """
    spark = stream_df.sparkSession
    batch_checkpoint = IterationCheckpoint(spark)
    initial_store = Store(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be fully evaluated for Spark to update the state store.
        materialized_df = batch_checkpoint.save(batch_df)
        for attempt in range(1, _MAX_ATTEMPTS + 1):
            store = initial_store.reopened()
            try:
                if batch_id > store.mark(name, -1):
                    compact_parts(store)
                    with scratch_scope():
                        handler(materialized_df, store, {name: batch_id})
                return
            except ConcurrentCommitError:
                if attempt == _MAX_ATTEMPTS:
                    raise

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_dir}/_streams/{name}"
    )
    with default_settings(spark, _ROCKSDB_STATE_CONF):
        query = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    store = Store(spark, output_dir)
    if not (store.root / f"_streams/{name}/commits").holds("[0-9]*"):
        # No data has arrived yet. Process an empty batch to create the output tables so they can be read.
        handler(empty_table(spark, stream_df.schema), store, {})


def replay(
    df: DataFrame, arrival_column: str, landing_dir: str, num_batches: int
) -> int:
    """Write ``df`` to ``landing_dir`` in arrival order to backfill a stream from historical data.

    Returns the ``files_per_batch`` value that makes a stream consume it in ``num_batches`` micro-batches.
    """
    for batch_df in split_by_time(df, arrival_column, num_batches):
        batch_df.write.mode("append").parquet(landing_dir)
    files = df.sparkSession.read.schema(df.schema).parquet(landing_dir).inputFiles()
    return math.ceil(len(files) / num_batches)
