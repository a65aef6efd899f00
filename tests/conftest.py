"""Shared fixtures: one local Spark session and the folder of test tables.

The test tables live in ``$TEST_DATA_DIR/sf0.001``, ``sf0.01`` and ``sf0.1`` (plus ``odd``, a small copy with
nulls and repeated rows and keys).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    import weft

    # Python-side operators travel with their code, so workers need not find the package on their path.
    cloudpickle.register_pickle_by_value(weft)
    session = (
        SparkSession.builder.master("local[4]")
        .appName("weft-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    for q in session.streams.active:
        q.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
