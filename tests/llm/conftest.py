from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import session_settings


@pytest.fixture
def many_partitions(spark: SparkSession, nothing_is_small: None) -> Iterator[None]:
    """Force large-table query plans: no automatic broadcast joins, and multiple partitions after every shuffle."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with session_settings(spark, settings):
        yield
