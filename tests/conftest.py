"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01, sf0.1 and
odd table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from caskcast.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="caskcast-tests-")
    session = build_session(
        "caskcast-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": work, "spark.driver.memory": "8g",
               # One machine lists date folders faster itself than through a job.
               "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
               "spark.sql.warehouse.dir": os.path.join(work, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")
