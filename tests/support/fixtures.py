"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import write_edge_case_tables
from tests.support.tables import SCHEMAS, append_rows
from wardline import execution
from wardline.operators.ordered import MIN_SLICE_ROWS_SETTING
from wardline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Path:
    """Return the directory of a realistic dataset with 12,000 encounters."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Create a dataset whose tables are all empty, except for an intercept-only model."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_rows(
            data_dir,
            table,
            [("__INTERCEPT__", "__VALUE__", 0.0)] if table == "model_weights" else [],
        )
    return data_dir


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-table code paths on small inputs: slice skewed groups and disable size-based broadcasts."""
    settings = {
        MIN_SLICE_ROWS_SETTING: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 0)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request: pytest.FixtureRequest) -> Path:
    """Parametrize a test over all three datasets. The edge-case dataset uses the large-table code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
