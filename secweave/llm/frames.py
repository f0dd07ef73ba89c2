"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secweave.operators.lookups import lookup, find_duplicate_keys


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def attach(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Add the other columns of `findings` where its first column equals the key, and nulls elsewhere."""
    key_col = temp_column_name()
    added_cols = lookup_df.columns[1:]
    keyed_df = df.withColumn(key_col, key).drop(*added_cols)
    input_cols = keyed_df.columns[:-1]
    renamed_df = keyed_df.toDF(
        *(f"{key_col}_{index}" for index in range(len(input_cols))), key_col
    )
    return (
        lookup(renamed_df, lookup_df.toDF(key_col, *added_cols), key_col)
        .drop(key_col)
        .toDF(*input_cols, *added_cols)
    )


def split_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) against a single-column DataFrame of distinct keys."""
    match_col = temp_column_name()
    flagged_df = attach(df, key, keys_df.withColumn(match_col, F.lit(True)))
    return flagged_df.filter(F.col(match_col)).drop(match_col), flagged_df.filter(
        F.col(match_col).isNull()
    ).drop(match_col)


def deduplicate_by_key(df: DataFrame, key: Column, all_keys: DataFrame) -> DataFrame:
    """Deterministically deduplicate rows that share a non-null key.

    `all_keys` holds the key of every row and is used to rank only the rows with duplicate keys.
    """
    duplicate_keys = find_duplicate_keys(all_keys.toDF("key"), "key").select("key")
    if duplicate_keys.isEmpty():
        return df
    duplicates_df, unique_df = split_by_keys(df, key, duplicate_keys)
    rank_col = temp_column_name()
    window = Window.partitionBy(key).orderBy(F.xxhash64(F.to_json(F.struct("*"))))
    return unique_df.union(
        duplicates_df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
