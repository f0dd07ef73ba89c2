"""Change data capture (CDC) between two mart snapshots, so downstream systems can avoid a full reload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from secweave.operators.filters import split_by_keys
from secweave.operators.hierarchy import explode_copies
from secweave.operators.lookups import lookup
from secweave.plans.target import MART_LAYOUT
from secweave.sources.scratch import materialize, scratch_scope
from secweave.sources.tables import materialize_table

TARGET_COLUMNS = tuple(column.name for column in MART_LAYOUT)

INSERT = "insert"
DELETE = "delete"
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"


def change_extract(
    old_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str] = TARGET_COLUMNS,
    key: str = "SECURITY_ID",
) -> DataFrame:
    """Return one change record per combination of `columns` values whose row count differs between the tables.

    `copies` is the absolute difference. `change` is update_before or update_after if the key occurs exactly once in
    each table, and delete or insert otherwise. Comparison is null-safe, but a null key never produces an update.
    Other columns are ignored.

    For the full tables, only keys and 64-bit checksums are shuffled. Rows with changed keys are then
    compared on all columns, so neither hot keys nor heavily duplicated rows cause task skew.
    """
    signed_df = _with_sign(old_df, columns, -1).union(_with_sign(new_df, columns, 1))
    if old_df.isEmpty():
        return _initial_extract(signed_df, columns, key)
    changed_keys = _changed_keys(signed_df, columns, key)
    candidates, _ = split_by_keys(signed_df, changed_keys.select(key))
    diff_df = _sum_copies(
        lookup(candidates, changed_keys, key), [*columns, "_is_update"]
    ).filter(F.col("copies") != 0)
    is_addition = F.col("copies") > 0
    update_type = F.when(is_addition, UPDATE_AFTER).otherwise(UPDATE_BEFORE)
    change_type = (
        F.when(F.col("_is_update"), update_type)
        .when(is_addition, INSERT)
        .otherwise(DELETE)
    )
    return diff_df.select(
        change_type.alias("change"), F.abs("copies").alias("copies"), *columns
    )


def publish_change_extract(
    old_df: DataFrame, new_df: DataFrame, target_path: str
) -> DataFrame:
    """Write the changes between two marts to `target_path`, replacing any earlier extract, and return the table."""
    with scratch_scope():
        return materialize_table(change_extract(old_df, new_df), target_path)


def apply_change_extract(old_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change extract to a replica of the old table. Removing a row that does not exist fails the job."""
    columns = [name for name in changes.columns if name not in ("change", "copies")]
    net_counts = _sum_copies(
        _with_sign(old_df, columns, 1).union(changes.select(*columns, signed_copies())),
        columns,
    )
    missing_row_error = F.raise_error(
        F.concat(
            F.lit("The table lacks a row to remove: "), F.to_json(F.struct(*columns))
        )
    )
    return explode_copies(
        net_counts.filter(
            F.when(F.col("copies") < 0, missing_row_error).otherwise(
                F.col("copies") > 0
            )
        )
    )


def signed_copies() -> Column:
    """Return a change record's row count delta: positive for added rows, negative for removed rows."""
    return F.when(F.col("change").isin(DELETE, UPDATE_BEFORE), -1).otherwise(1) * F.col(
        "copies"
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Hash `columns`, prefixing each value with a null flag because Spark's hash skips nulls."""
    return F.xxhash64(
        *(expr for name in columns for expr in (F.col(name).isNull(), F.col(name)))
    )


def _initial_extract(
    signed_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Build the initial-load extract. Only rows that share a key can be duplicates, so no others are shuffled."""
    duplicate_keys = materialize(
        signed_df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(key)
    )
    duplicate_key_df, unique_key_df = split_by_keys(signed_df, duplicate_keys)
    return unique_key_df.unionByName(_sum_copies(duplicate_key_df, columns)).select(
        F.lit(INSERT).alias("change"), "copies", *columns
    )


def _changed_keys(signed_df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return the keys whose row count or checksum differs, flagging those with one row in each table as updates."""
    # The hash ignores nulls inside nested values, so treat every key as changed if the schema has nested types.
    is_flat = all(isinstance(field.dataType, AtomicType) for field in signed_df.schema)
    signed_hash = F.col("copies").cast("decimal(1,0)") * row_hash(columns).cast(
        "decimal(19,0)"
    )
    totals = signed_df.groupBy(key).agg(
        F.count_if(F.col("copies") < 0).alias("_before"),
        F.count_if(F.col("copies") > 0).alias("_after"),
        (F.sum(signed_hash) != 0 if is_flat else F.lit(True)).alias("_differs"),
    )
    changed_keys = totals.filter("_before != _after OR _differs")
    return materialize(
        changed_keys.select(
            key, F.expr("_before = 1 AND _after = 1").alias("_is_update")
        )
    )


def _with_sign(df: DataFrame, columns: Sequence[str], sign: int) -> DataFrame:
    return df.select(*columns, F.lit(sign).cast("bigint").alias("copies"))


def _sum_copies(signed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return signed_df.groupBy(*columns).agg(F.sum("copies").alias("copies"))
