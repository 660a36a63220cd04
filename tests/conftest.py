"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from mendframe.session import RECOMMENDED_CONF


def _builder() -> SparkSession.Builder:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("mendframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = _builder().getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # The cluster names no shared folder here, so the tests use their own.
        session.stop()
        session = _builder().config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="mendframe-ckpt-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return f"{data_root}/odd"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="mendframe-test-")
