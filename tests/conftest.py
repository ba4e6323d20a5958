"""Fixtures for a local Spark session and input table directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from shelfcast.operators.joins import BROADCAST_LIMIT_SETTING
from shelfcast.session import build_session
from shelfcast.sources.schemas import TABLE_SCHEMAS
from tests.tables import EDGE_CASE_TABLES, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture
def session_setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config default for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def without_broadcasts(session_setting: Callable[[str, str], None]) -> None:
    """Treat every lookup as too large to broadcast, as the client table would be on a large cluster."""
    session_setting(BROADCAST_LIMIT_SETTING, "0")
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
