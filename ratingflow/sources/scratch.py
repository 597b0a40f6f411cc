"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives the optimizer accurate size
statistics for join planning. All scratch data lives in one directory that is deleted on application exit.
"""

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ratingflow.session import default_settings
from ratingflow.sources.files import ManagedFolder

# Delete shuffle files as soon as a write finishes instead of when its plan is garbage collected.
SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratingflow-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Like ``new_scratch_path``, but return a ``ManagedFolder`` that the caller can delete early."""
    checkpoint_dir = checkpoint_folder(spark)
    app_key = spark.sparkContext.applicationId, checkpoint_dir
    if app_key not in _application_folders:
        root = ManagedFolder(spark, checkpoint_dir, "ratingflow")
        root.remove_at_exit()
        _application_folders.setdefault(app_key, root.uri)
    folder = ManagedFolder(spark, _application_folders[app_key], prefix)
    if cleanup := _scope.get():
        cleanup.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data this thread creates in the block on block exit instead of application exit."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in shared storage for this application's temporary output."""
    return new_scratch_folder(spark, prefix).uri


def share(spark: SparkSession, value: object) -> Broadcast:
    """Create a broadcast variable with the same lifetime as a scratch table.

    Executors unpickle it without this library, so it must contain only arrays, tables and built-in types.
    """
    broadcast = spark.sparkContext.broadcast(value)
    if cleanup := _scope.get():
        cleanup.callback(broadcast.destroy)
    return broadcast


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a path that does not exist yet and read it back with ``spark``."""
    with default_settings(df.sparkSession, SHUFFLE_CLEANUP):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that scans the result."""
    spark = df.sparkSession
    return write_and_read(spark, df, new_scratch_path(spark, "table"))


def cache_on_disk(df: DataFrame) -> DataFrame:
    """Eagerly cache ``df`` on disk and delete its upstream shuffle files, which Spark would otherwise retain.

    Lost cache partitions can still be recomputed by rerunning the shuffles.
    """
    cached_df = df.persist(StorageLevel.DISK_ONLY)
    cached_rdd = (
        cached_df._jdf.queryExecution()
        .withCachedData()
        .cacheBuilder()
        .cachedColumnBuffers()
    )
    cached_rdd.count()
    cached_rdd.cleanShuffleDependencies(True)
    return cached_df


class IterationCheckpoint:
    """A checkpoint for a DataFrame that changes on each iteration. Only the latest version is retained."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder: ManagedFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the previous checkpoint, invalidating the previous call's result."""
        previous_folder, self._folder = self._folder, new_scratch_folder(
            self._spark, "step"
        )
        checkpoint_df = write_and_read(self._spark, df, self._folder.uri)
        if previous_folder:
            previous_folder.remove()
        return checkpoint_df

    def clear(self) -> None:
        """Delete the latest checkpoint."""
        if self._folder:
            self._folder.remove()
