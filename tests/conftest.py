"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from validtime.session import scratch_path
from validtime.sources.store import TableStore


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("validtime-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="validtime-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture
def store(spark) -> TableStore:
    return TableStore(spark, scratch_path(spark, "test-store"))
