import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import make_edge_case_rows, write_table
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so small tables get the same query plans as large ones."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in make_edge_case_rows():
        write_table(output_dir, table, rows)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for table, _ in make_edge_case_rows():
        write_table(output_dir, table, [])
    return str(output_dir)


@pytest.fixture(params=["usual", "awkward"])
def either_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield the standard data directory, then the edge-case one with auto-broadcast disabled and a DST time zone."""
    if request.param == "usual":
        yield request.getfixturevalue("data_dir")
    else:
        request.getfixturevalue("nothing_is_small")
        with session_settings(
            spark, {"spark.sql.session.timeZone": "America/New_York"}
        ):
            yield request.getfixturevalue("awkward_dir")


@pytest.fixture
def has_tastes(either_dir: str, data_dir: str) -> bool:
    """Return whether the ratings in ``either_dir`` have a learnable signal. The edge-case ratings are random."""
    return either_dir == data_dir
