"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pytest
from pyspark.sql import DataFrame, SparkSession

from starwright.operators.rows import create_local_df
from starwright.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.recording import QueryRecording, record

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        # The classes generated for thousands of small jobs would fill the default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose timestamps converted through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("starwright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a small table: ``table("id long, name string", (1, "a"), (2, None))``."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture
def recorded(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[], AbstractContextManager[QueryRecording]]:
    """Record the queries Spark executes: ``with recorded() as recording: ...``."""
    return lambda: record(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request: pytest.FixtureRequest) -> str:
    """Run a test against both the sample tables and the small edge-case tables."""
    return request.getfixturevalue(request.param)
