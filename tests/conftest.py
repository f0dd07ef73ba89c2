from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from secweave.session import build_session, temporary_settings
from tests.support import LOW_BROADCAST_THRESHOLD_SETTINGS, NO_BROADCAST_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("secweave-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def large_plans(spark: SparkSession) -> Iterator[None]:
    """Force small test inputs to use the query plans for very large, skewed tables."""
    with temporary_settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture
def few_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Lower the broadcast threshold so that a thousand-row table is too large to broadcast."""
    with temporary_settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test once with small-table query plans and once with large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("large_plans")


@pytest.fixture
def fixed_plans(spark: SparkSession) -> Iterator[None]:
    """Disable adaptive query execution (AQE) so that plans can be inspected node by node."""
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield
