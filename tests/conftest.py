"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 (and the small ``odd`` copy
with NULLs, repeated rows and repeated keys beside them) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from retailflow.session import apply_recommended_conf


def data_dir(name: str) -> str:
    """Folder of one set of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    root = Path(os.environ["TEST_DATA_DIR"])
    candidate = root / name
    if not candidate.exists():
        candidate = root.parent / name
    return str(candidate)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("retailflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    apply_recommended_conf(session)
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
