"""Tests that filtering by a large key set is exact despite Bloom filter false positives."""

from __future__ import annotations

import pytest

from secweave.operators import filters
from secweave.operators.filters import drop_matched, keep_matched
from secweave.session import create_local_df
from tests.support import to_multiset, count_shuffled_rows


@pytest.mark.parametrize(
    ("blocks", "key_type"), [(1, "int"), (filters.MAX_BLOCKS, "int"), (64, "bigint")]
)
def test_key_filters_return_exact_results(
    spark, few_broadcasts, monkeypatch, blocks, key_type
):
    monkeypatch.setattr(filters, "MAX_BLOCKS", blocks)
    rows = [(key,) for key in [None, *range(3000)] * 2]
    lookup_keys = range(0, 4000, 3)
    df = create_local_df(spark, rows, "key int")
    lookup_df = create_local_df(
        spark, [(key,) for key in [None, *lookup_keys] * 2], f"key {key_type}"
    )
    assert to_multiset(keep_matched(df, lookup_df, ["key"])) == to_multiset(
        row for row in rows if row[0] in lookup_keys
    )
    assert to_multiset(drop_matched(df, lookup_df, ["key"])) == to_multiset(
        row for row in rows if row[0] not in lookup_keys
    )


def test_drop_matched_shuffles_only_keys(spark, few_broadcasts, fixed_plans):
    df = spark.range(5000).selectExpr("id", "string(id) AS payload")
    unmatched_df = drop_matched(df, spark.range(1000), ["id"])
    assert (
        count_shuffled_rows(unmatched_df, "payload") == 0
        and unmatched_df.count() == 4000
    )
