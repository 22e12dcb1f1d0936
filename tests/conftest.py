import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deedmill.operators.skew import HOT_KEY_ROWS_CONF
from deedmill.session import build_session
from deedmill.sources.locations import Location
from tests.made_up import make_edge_case_tables, write_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with DST transitions to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*]", TEST_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_hot_keys(spark) -> Iterator[None]:
    """Lower the hot-key threshold to five rows so that small inputs exercise skew handling."""
    spark.conf.set(HOT_KEY_ROWS_CONF, "5")
    yield
    spark.conf.unset(HOT_KEY_ROWS_CONF)


@pytest.fixture(scope="session")
def unbroadcast(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Return an output directory that does not exist yet."""
    return Location(spark, str(tmp_path / "output"))
