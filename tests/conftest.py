"""Shared fixtures: one local Spark session and access to the test tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` data sets
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("reelstat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
