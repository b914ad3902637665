import os
from pathlib import Path

import pytest

from stewardry.session import build_session
from tests import catalogs
from tests.support import CLUSTER_SETTINGS, session_settings

# Queries on a few rows finish long before the optimising JIT compiler would pay off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the path to the sample catalog with the smallest scale factor."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write a small catalog with edge-case values, ties and hot keys, and return its path."""
    return catalogs.write_sources(
        tmp_path_factory.mktemp("awkward"), **catalogs.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write empty source tables and return their directory."""
    return catalogs.write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, CLUSTER_SETTINGS):
        yield
