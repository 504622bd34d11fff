import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward_tables import write_edge_case_tables
from tests.support.brute_force import ReferenceTables

# The tests run thousands of tiny jobs, all too short-lived to benefit from full JIT optimization.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this subfolder of TEST_DATA_DIR instead of on built tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with task retries enabled and partition coalescing disabled.

    Without coalescing, even small series span several partitions. The session time zone observes
    daylight saving time, which must not affect ``timestamp_ntz`` values.
    """
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> ReferenceTables:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return ReferenceTables(str(folder))


@pytest.fixture(scope="session")
def tables(request) -> ReferenceTables:
    """Return the input tables used to test the predefined queries."""
    subfolder = request.config.getoption("--tables", None)
    if subfolder:
        return ReferenceTables(str(request.getfixturevalue("data_root") / subfolder))
    return request.getfixturevalue("awkward")
