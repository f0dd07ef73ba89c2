"""Exact profiling of string columns, used to choose mappings and check thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.text import is_blank
from secweave.session import create_local_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank and distinct counts, length range and most frequent value.

    All statistics are derived from (column, value) counts computed in a single scan.
    """
    strings_df = df.select(
        *(df[index].cast("string") for index in range(len(df.columns)))
    )
    counts_df = (
        strings_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count null row per column so that every column is profiled even when the table is empty.
    placeholders_df = create_local_df(
        df.sparkSession, [(name, None, 0) for name in df.columns], counts_df.schema
    )

    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    return (
        counts_df.unionByName(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.sum(F.when(is_blank(value), count).otherwise(0)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
