"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from hoopledger.session import build_session
from tests.support import (
    Tables,
    to_export_format,
    read_tables,
    with_corrupted_rows,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use multiple partitions even for small inputs, to catch results that depend on a single partition.
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Use a non-UTC time zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample data folders sf0.001, sf0.01 and sf0.1.",
            4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Sample data large enough to train models."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Sample data large enough to measure model accuracy or search recall."""
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(small_dir) -> Tables:
    return with_corrupted_rows(read_tables(small_dir))


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory) -> str:
    """The small sample tables with duplicate keys, nulls and malformed values added."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on raw tables given as lists of rows."""
    return lambda job, **tables: job(
        spark, write_tables(tmp_path / "tables", to_export_format(tables))
    )
