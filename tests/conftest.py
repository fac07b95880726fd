"""Shared fixtures: a local SparkSession and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pagetide.session import build_session
from tests.awkward_data import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session with a large, fractional UTC offset, since no result may depend on the time zone.

    Failed tasks are retried once to mimic a cluster.
    """
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.log.level": "ERROR",
    }
    session = build_session("pagetide-tests", "local[*, 2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return an edge-case data directory (ties, nulls and malformed messages) with two files per table."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=2
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
