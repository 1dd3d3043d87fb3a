"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedmart.session import configure


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("feedmart-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedmart-test-ckpt-"))
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def medium_root() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    """The small copy with NULLs, repeated rows and repeated keys, beside the scale folders."""
    odd = data_dir() / "odd"
    if not odd.exists():
        odd = data_dir().parent / "odd"
    if not odd.exists():
        pytest.skip("no odd table folder next to the scale folders")
    return str(odd)


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="feedmart-test-")
