"""Tests for decoded size estimation and the Spark jobs it triggers or avoids."""

from __future__ import annotations

import pytest

from secweave.operators.skew import mark_subset_of, is_broadcastable
from secweave.session import create_local_df
from secweave.sources.scratch import materialize
from secweave.sources.sizes import SizeEstimate, get_cached_size, measure_size
from tests.support import jobs_started

# Each case is one row. Sizes exclude the 24-byte row overhead and the value's 8-byte fixed-width slot.
EXPECTED_VARIABLE_LENGTH_BYTES = {
    "1L": 0,
    "DATE '2026-03-02'": 0,
    "CAST(NULL AS STRING)": 0,
    "CAST(1 AS DECIMAL(20, 2))": 16,
    "'né'": 3,
    "X'000000'": 3,
    "array(1, 2, 3)": 16 + 3 * 8,
    "array('ab', NULL, 'c')": 16 + 3 * 8 + 3,
    "named_struct('a.`b', 'xyz', 'c', 1)": 2 * 8 + 3,
    "array(array('ab'), NULL)": 16 + 2 * 8 + (16 + 8 + 2),
    "map('k', named_struct('v', 'long'))": 2 * 8 + (16 + 8 + 1) + (16 + 8 + 8 + 4),
}


@pytest.mark.parametrize("value", EXPECTED_VARIABLE_LENGTH_BYTES)
def test_size_includes_values_at_any_nesting_depth(spark, value):
    assert measure_size(spark.sql(f"SELECT {value} AS `odd.``name`")) == SizeEstimate(
        1, 32 + EXPECTED_VARIABLE_LENGTH_BYTES[value]
    )


def test_measuring_materialized_and_local_dataframes_triggers_no_jobs(spark):
    materialized_df = materialize(
        spark.range(1000).selectExpr("repeat('x', 100) AS text")
    )
    with jobs_started(spark) as jobs:
        assert measure_size(materialized_df) == SizeEstimate(1000, 132_000)
        assert is_broadcastable(
            mark_subset_of(materialized_df, materialized_df.distinct())
        )
        assert not is_broadcastable(
            create_local_df(spark, [("x" * 2**20,)] * 11, "text string")
        )
    assert not jobs
    assert get_cached_size(materialize(materialized_df.limit(0))) == SizeEstimate(0, 0)


def test_broadcast_check_measures_once_and_skips_obviously_large_dataframes(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**12)
    with jobs_started(spark) as jobs:
        assert (
            is_broadcastable(small_df)
            and is_broadcastable(small_df)
            and not is_broadcastable(large_df)
        )
    assert len(jobs) == 1


def test_subset_of_large_dataframe_is_measured_independently(spark):
    parent_df = materialize(
        spark.range(2000).selectExpr("id", "repeat('x', 10000) AS text")
    )
    assert not is_broadcastable(
        mark_subset_of(parent_df, parent_df.filter("id > 0"))
    ) and is_broadcastable(mark_subset_of(parent_df, parent_df.select("id")))
