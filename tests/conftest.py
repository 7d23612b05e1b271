"""Shared fixtures: one local Spark session and the test-data folders.

The folder that holds the sf0.001, sf0.01 and sf0.1 table sets is taken from
the TEST_DATA_DIR environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from marketlake.session import DEFAULT_CONF


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("marketlake-tests")
    conf = {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8"}
    for key, value in conf.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests name their own shared work area only because none is configured.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
