"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("lineforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return str(data_dir() / "odd")


@pytest.fixture()
def scratch(tmp_path: Path) -> Path:
    """A fresh folder for one test's outputs."""
    return tmp_path
