"""Data profiling and data quality diagnostic jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.plans.target import MART_LAYOUT
from secweave.quality import diagnostics, freshness, identifiers, profiling, sketches
from secweave.queries.context import TODAY, open_conversion, read


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw value that would fail a strict build, so they can all be fixed at once."""
    return diagnostics.conversion_failures(read(spark, data_dir, "securities"))


def duplicate_security_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate IDs in the raw security master and the columns with conflicting values."""
    return diagnostics.duplicate_keys(read(spark, data_dir, "securities"), "sec_id")


def invalid_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that fail the accepted-value and length checks, with their frequencies."""
    layers = open_conversion(spark, data_dir)
    layers["securities_mart"] = layers.mart_columns(
        *diagnostics.VIOLATION_RULES["securities_mart"]
    )
    return diagnostics.invalid_value_report(layers)


def mart_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mart values that the target platform would truncate or reject as too long."""
    return diagnostics.width_violations(
        read(spark, data_dir, "securities_mart"), MART_LAYOUT
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes and IDs in the source tables that violate referential integrity."""
    tables = open_conversion(spark, data_dir)
    return diagnostics.dangling_references(
        tables["securities"],
        tables["asset_classes"],
        tables["security_classifications"],
    )


def identifier_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CUSIPs, ISINs and SEDOLs with an invalid format or check digit."""
    return identifiers.find_invalid_identifiers(
        read(spark, data_dir, "stage_securities")
    )


def repair_cusips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the CUSIPs that lost their leading zeros or were converted to scientific notation."""
    return identifiers.repair_cusips(read(spark, data_dir, "stage_securities"))


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact profile statistics for every column of the raw security master."""
    return profiling.profile_columns(read(spark, data_dir, "securities"))


def price_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active securities by target security type and price age."""
    mart_df = open_conversion(spark, data_dir).mart_columns(
        "SECURITY_TYPE", "STATUS", "PRICE", "PRICE_DATE"
    )
    return freshness.price_staleness(mart_df, TODAY)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of IDs, CUSIPs, ISINs and issuers per source security type."""
    columns = {
        "distinct_ids": "security_id",
        "distinct_cusips": "cusip",
        "distinct_isins": "isin",
        "distinct_issuers": "issuer",
    }
    return sketches.distinct_profile(
        read(spark, data_dir, "stage_securities"), "security_type_code", columns
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of positive prices per target class and currency."""
    group_cols = ["asset_class_code", "base_currency"]
    mart_df = open_conversion(spark, data_dir).mart_columns(
        "ASSET_CLASS_CODE", "BASE_CURRENCY", "PRICE"
    )
    priced_df = (
        mart_df.toDF(*group_cols, "price")
        .filter(F.col("price") > 0)
        .fillna("", group_cols)
    )
    return sketches.decimal_quantiles(
        priced_df, group_cols, "price", {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    )


def approx_heavy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: classes, strategies and issuers that each account for at least 0.5% of securities."""
    columns = ["asset_class_code", "sub_asset_class_code", "issuer"]
    return sketches.heavy_values(read(spark, data_dir, "stage_securities"), columns)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise overlap of security IDs across the four tables that contain them."""
    tables = open_conversion(spark, data_dir)
    key_by_table = {
        "legacy_securities": "security_id",
        "securities": "sec_id",
        "security_classifications": "sec_id",
        "security_updates": "sec_id",
    }
    return sketches.key_overlap(
        {name: tables[name].select(key) for name, key in key_by_table.items()}
    )
