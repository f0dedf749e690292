"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.helpers import write_exports
from tests.messy_company import generate_messy_company

# The tests run thousands of tiny jobs. These settings reduce per-job overhead without affecting query plans.
LOW_OVERHEAD_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=LOW_OVERHEAD_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001/ and sf0.01/.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def medium_sample(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("messy"), **generate_messy_company(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def exports(tmp_path):
    """Return a function that appends one file per table to this test's export directory and returns its path."""
    return lambda **tables: write_exports(tmp_path / "exports", **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
