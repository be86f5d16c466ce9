from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfproof import build_session
from tests.awkward import make_edge_case_tables
from tests.support import CLUSTER_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "shelfproof-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests are too short-lived to benefit from the JVM's optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_SETTINGS):
        yield


def get_test_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the generated data sets"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """The smallest of the generated data sets: 800 products."""
    return get_test_data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_folder() -> str:
    """Return the path of a generated dataset ten times the size of the sample."""
    return get_test_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(make_edge_case_tables(), [])
    )
