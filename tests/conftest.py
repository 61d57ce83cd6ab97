"""Shared fixtures: a local Spark session and test tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import write_tables
from textsieve.sources.workspace import Workspace

# Settings that reduce query startup time without changing query plans.
SMALL_QUERY_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Retry a failed task once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a large UTC offset so that jobs relying on the session time zone fail.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .config(map=SMALL_QUERY_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, large enough to train a model on."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return odd_tables.build()


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    """Write small edge-case tables with nulls, duplicates, ties and late-arriving rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)
