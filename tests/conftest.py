"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from brandtally.operators import skew
from brandtally.queries.agency import CATALOG
from brandtally.sources.tables import Tables
from brandtally.storage.warehouse import Warehouse
from tests.support import TableBuilder, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        # Use a zone with DST to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(spark, data_dir):
    return Tables(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def make(spark):
    return TableBuilder(spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), CATALOG)


@pytest.fixture
def busy_keys_are_hot(monkeypatch):
    """Force skew handling for the three most frequent keys, even in a small table."""
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "task_rows", lambda _: 1)
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", 3)


@pytest.fixture(params=["no hot keys", "hot keys"])
def with_and_without_hot_keys(request):
    if request.param == "hot keys":
        request.getfixturevalue("busy_keys_are_hot")


@pytest.fixture
def no_broadcast(spark):
    """Disable auto broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
