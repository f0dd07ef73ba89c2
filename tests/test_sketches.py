"""Tests that sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from secweave.quality import sketches
from secweave.queries import diagnostics
from secweave.queries.specs import load_sql_spec
from secweave.session import create_local_df
from tests.support import to_multiset, connect_duckdb


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def exact(folder):
    with connect_duckdb(folder) as connection:
        connection.execute(
            f"CREATE TABLE staged AS {load_sql_spec('stage_securities')}"
        )
        yield lambda query: connection.sql(query).fetchall()


def test_distinct_counts_are_within_five_percent(spark, folder, exact):
    count_exprs = ", ".join(
        f"count(DISTINCT nullif({column}, ''))"
        for column in ("security_id", "cusip", "isin", "issuer")
    )
    expected_rows = sorted(
        exact(
            f"SELECT ifnull(security_type_code, ''), count(*), {count_exprs} FROM staged GROUP BY 1"
        )
    )
    estimates = sorted(
        diagnostics.approx_distinct_profile(spark, str(folder)).collect()
    )
    for estimated, expected in zip(estimates, expected_rows, strict=True):
        assert estimated[:2] == expected[:2] and estimated[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_low_cardinality_counts_are_exact_and_exclude_null_and_empty_values(spark):
    rows = [(None, "a"), ("", "a"), ("", "\t"), ("none", ""), ("none", None)]
    df = create_local_df(spark, rows, "kind string, name string")
    assert to_multiset(
        sketches.distinct_profile(df, "kind", {"names": "name"})
    ) == to_multiset([("", 3, 2), ("none", 2, 0)])
    assert to_multiset(sketches.heavy_values(df, ["name"])) == to_multiset(
        [("name", "a", 2), ("name", "\t", 1)]
    )


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, folder, exact):
    group_exprs = "ifnull(ASSET_CLASS_CODE, ''), ifnull(BASE_CURRENCY, '')"
    mart_sql = load_sql_spec("securities_mart")
    expected_rows = sorted(
        exact(
            f"SELECT {group_exprs}, list(PRICE ORDER BY PRICE) FROM ({mart_sql}) WHERE PRICE > 0 GROUP BY 1, 2"
        )
    )
    estimates = sorted(diagnostics.approx_price_quantiles(spark, str(folder)).collect())
    for estimated, (*group_key, prices) in zip(estimates, expected_rows, strict=True):
        assert estimated[:3] == (*group_key, len(prices))
        tolerance = 0.002 * len(prices) + 1
        for quantile, price in zip((0.01, 0.5, 0.99), estimated[3:]):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(prices)
                <= max_rank + tolerance
            )


def test_quantiles_of_large_group_preserve_eighteen_digit_precision(spark, monkeypatch):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_BUNDLE", 3)
    base_price = Decimal("999999999990.000001")
    row_count = 500_000
    price_col = (F.col("id") * Decimal("0.00001") + base_price).cast("decimal(18,6)")
    prices_df = spark.range(0, row_count, numPartitions=8).select(price_col)
    count, median = sketches.decimal_quantiles(
        prices_df.toDF("price"), [], "price", {"p50": 0.5}
    ).first()
    median_index = (median - base_price) * 100_000
    assert (
        count == row_count
        and median_index % 1 == 0
        and abs(median_index - row_count // 2) <= 0.002 * row_count
    )


def test_heavy_hitters_include_all_frequent_values_and_no_infrequent_values(
    spark, folder, exact
):
    ((row_count,),) = exact("SELECT count(*) FROM staged")
    frequency_rows = exact(
        "SELECT name, value, count(*) FROM staged "
        "UNPIVOT (value FOR name IN (asset_class_code, sub_asset_class_code, issuer)) WHERE value <> '' GROUP BY ALL"
    )
    exact_counts = {(column, value): count for column, value, count in frequency_rows}
    estimates = diagnostics.approx_heavy_codes(spark, str(folder)).collect()
    estimated_counts = {(column, value): count for column, value, count in estimates}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * row_count
    } <= estimated_counts.keys()
    assert all(
        exact_counts[key] >= 0.004 * row_count
        and abs(count - exact_counts[key]) <= 0.001 * row_count
        for key, count in estimated_counts.items()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "PARTITIONS_PER_BUNDLE", 3)
    bucket = F.col("id") % 1000
    value_col = (
        F.when(bucket < 5, "heavy")
        .when(bucket < 8, "light")
        .when(bucket < 700, F.col("id").cast("string"))
    )
    (heavy_hitter,) = sketches.heavy_values(
        spark.range(0, 400_000, numPartitions=8).select(value_col.alias("v")), ["v"]
    ).collect()
    assert (
        heavy_hitter.value == "heavy"
        and heavy_hitter.estimated_rows == pytest.approx(2000, abs=400)
    )


def test_key_overlap_of_the_sample_tables(spark, folder, exact):
    def get_distinct_ids(table_name: str) -> set:
        key_column = "security_id" if table_name == "legacy_securities" else "sec_id"
        return set(
            exact(
                f"SELECT {key_column} FROM {table_name} WHERE {key_column} IS NOT NULL"
            )
        )

    overlaps = diagnostics.approx_key_overlap(spark, str(folder)).collect()
    assert len(overlaps) == 6
    for row in overlaps:
        left_ids = get_distinct_ids(row.left_table)
        right_ids = get_distinct_ids(row.right_table)
        assert (row.left_ids, row.right_ids) == pytest.approx(
            (len(left_ids), len(right_ids)), rel=0.03, abs=2
        )
        assert row.shared_ids == pytest.approx(
            len(left_ids & right_ids), abs=0.05 * len(left_ids | right_ids)
        )


def test_key_overlap_of_large_and_empty_sets(spark):
    null_key_df = create_local_df(spark, [(None,)], "id string")
    overlaps_df = sketches.key_overlap(
        {
            "a": spark.range(400_000),
            "b": spark.range(300_000, 600_000),
            "none": null_key_df,
        }
    )
    large_overlap, *empty_overlaps = overlaps_df.collect()
    assert large_overlap[2:] == pytest.approx((400_000, 300_000, 100_000), rel=0.03)
    assert to_multiset(row[3:] for row in empty_overlaps) == {(0, 0): 2}
