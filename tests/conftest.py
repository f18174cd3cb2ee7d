"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    # The model stand-ins live beside the tests, which executors cannot import: ship them
    # inside the pickled functions instead.
    from pyspark import cloudpickle

    import doubles
    cloudpickle.register_pickle_by_value(doubles)
    session = (SparkSession.builder.master("local[4]")
               .appName("enrichflow-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    # The small copy of the tables with nulls, repeated rows and repeated keys sits beside
    # the scale folders.
    return os.path.join(data_root, "odd")


@pytest.fixture()
def workdir(spark) -> str:
    from enrichflow.session import new_work_dir
    return new_work_dir(spark, "test")
