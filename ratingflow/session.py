"""Spark session setup for the CLI. Library functions use the session passed by the caller."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def start_session(app_name: str) -> SparkSession:
    """Get or create a session. The master, memory and checkpoint directory are configured by the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, without overriding keys that are already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings``, without affecting queries in ``spark``."""
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # A builder can leave application-level configs in a session, and those cannot be set at runtime.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    for key, value in settings.items():
        isolated_session.conf.set(key, value)
    return isolated_session
