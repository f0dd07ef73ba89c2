from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from secweave.session import temporary_settings


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs stay in multiple partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
