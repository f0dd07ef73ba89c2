"""Approximate aggregations using mergeable sketches: the input is scanned once and only sketches are shuffled.

Sketches are merged in two stages, first within bundles of input partitions. Otherwise the final
aggregation task for a group would have to read a sketch from every partition of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.text import empty_to_null, fill_null
from secweave.operators.columns import stack_columns
from secweave.operators.lookups import union_tiers

PARTITIONS_PER_BUNDLE = 512

# 2^16 registers or samples give a standard error of 0.4 percent.
DISTINCT_PRECISION = 16

# Keeps the quantile rank error within about 0.04 percent of the group size.
QUANTILE_SKETCH_SIZE = 8192


def _sketch_in_bundles(
    rows: DataFrame, keys: Sequence[str], sketches: Mapping[str, Column]
) -> DataFrame:
    bundled_df = rows.withColumn(
        "_bundle", F.floor(F.spark_partition_id() / PARTITIONS_PER_BUNDLE)
    )
    return bundled_df.groupBy(*keys, "_bundle").agg(
        F.count("*").alias("row_count"),
        *(sketch.alias(name) for name, sketch in sketches.items()),
    )


def distinct_profile(
    rows: DataFrame, group_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return the exact row count and approximate distinct counts of non-empty values per group.

    `columns` maps output names to string columns. A null group key is treated as an empty string.
    """
    sketches = {
        name: F.hll_sketch_agg(empty_to_null(column), DISTINCT_PRECISION)
        for name, column in columns.items()
    }
    return (
        _sketch_in_bundles(
            rows.withColumn(group_col, fill_null(group_col, "")), [group_col], sketches
        )
        .groupBy(group_col)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in columns
            ),
        )
    )


def decimal_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the row count and approximate quantiles per group, specified as {name: rank from 0 to 1}.

    `value_col` must be a non-null decimal of up to 18 digits. It is sketched as an unscaled integer,
    so each estimate is an actual input value, with no floating-point conversion.
    """
    data_type = rows.select(value_col).schema[0].dataType
    scale_factor = 10**data_type.scale
    sketch = F.kll_sketch_agg_bigint(
        (F.col(value_col) * scale_factor).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.array(*map(F.lit, quantiles.values()))
    )
    return (
        _sketch_in_bundles(rows, keys, {"sketch": sketch})
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"), estimates.alias("estimates"))
        .select(
            *keys,
            "row_count",
            *(
                (F.col("estimates")[index].cast("decimal(18,0)") / scale_factor)
                .cast(data_type)
                .alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def heavy_values(
    rows: DataFrame,
    columns: Sequence[str],
    share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Return the heavy hitters of each string column: non-empty values found in at least `share` of all rows.

    Counts are accurate to `max_error` times the row count, and no value below `share - max_error` is reported.
    """
    # The sketch error is at most 3.5 / max_tracked of the rows, which must stay under half of max_error.
    max_tracked = int(8 / max_error)
    top_k = int(1 / (share - max_error)) + 1
    values_df = stack_columns(
        rows,
        [],
        {name: fill_null(name, "") for name in columns},
        "column_name",
        "value",
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), F.lit(max_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    return (
        _sketch_in_bundles(values_df, ["column_name"], {"sketch": sketch})
        .groupBy("column_name")
        .agg(F.sum("row_count").alias("row_count"), merged_sketch.alias("sketch"))
        .select(
            "*",
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
            ),
        )
        .filter(
            (F.col("item") != "")
            & (F.col("count") >= F.col("row_count") * (share - max_error / 2))
        )
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def key_overlap(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct and shared key counts for each pair of named single-column DataFrames."""
    # Hash the keys first, because the sketch ignores empty strings.
    hashed_df = union_tiers(
        *(
            df.dropna().select(
                F.lit(index).alias("table"),
                F.xxhash64(df[0].cast("string")).alias("key"),
            )
            for index, df in enumerate(keys.values())
        )
    )
    partials_df = _sketch_in_bundles(
        hashed_df, ["table"], {"sketch": F.theta_sketch_agg("key", DISTINCT_PRECISION)}
    )
    sketches_df = partials_df.agg(
        *(
            F.theta_union_agg(
                F.when(F.col("table") == index, F.col("sketch")), DISTINCT_PRECISION
            ).alias(f"_{index}")
            for index in range(len(keys))
        )
    )
    sketch_cols = dict(zip(keys, sketches_df.columns))

    def estimate_overlap(left: str, right: str) -> Column:
        left_count = F.theta_sketch_estimate(sketch_cols[left])
        right_count = F.theta_sketch_estimate(sketch_cols[right])
        shared_count = F.theta_sketch_estimate(
            F.theta_intersection(sketch_cols[left], sketch_cols[right])
        )
        return F.struct(
            F.lit(left).alias("left_table"),
            F.lit(right).alias("right_table"),
            left_count.alias("left_ids"),
            right_count.alias("right_ids"),
            F.least(shared_count, left_count, right_count).alias("shared_ids"),
        )

    return sketches_df.select(
        F.inline(F.array(*(estimate_overlap(*pair) for pair in combinations(keys, 2))))
    )
