"""Jobs that reconcile the mart with the legacy platform and find duplicate securities and issuers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secweave.analysis import identity, issuers, parallel_run
from secweave.queries.context import open_conversion, read


def _mart_and_legacy(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    layers = open_conversion(spark, data_dir)
    return (
        layers.mart_columns(*map(str.upper, columns)).toDF(*columns),
        layers["legacy_securities"],
    )


def legacy_key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the security IDs whose row counts differ between the mart and the legacy platform."""
    return parallel_run.reconcile_keys(
        *_mart_and_legacy(spark, data_dir, "security_id")
    )


def legacy_field_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user-visible field differences between the mart and the legacy platform."""
    columns = ("security_id", *parallel_run.TEXT_FIELDS, "maturity_date", "price")
    return parallel_run.find_field_breaks(*_mart_and_legacy(spark, data_dir, *columns))


def legacy_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts and price totals of the mart and the legacy platform."""
    return parallel_run.compute_control_totals(
        *_mart_and_legacy(spark, data_dir, "asset_class_code", "base_currency", "price")
    )


def legacy_class_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source classes whose mapping conflicts with most manual classifications on the legacy platform."""
    columns = (
        "security_id",
        "_src_asset_class_code",
        "_l1_mapping_method",
        "asset_class_code",
    )
    return parallel_run.find_class_mismatches(
        *_mart_and_legacy(spark, data_dir, *columns)
    )


def legacy_identifier_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each legacy record to a security by ID, then ISIN, then CUSIP."""
    layers = open_conversion(spark, data_dir)
    return parallel_run.match_by_identifier(
        layers["legacy_securities"], layers["stage_securities"]
    )


def security_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the security IDs of each instrument, linked directly or transitively by shared identifiers."""
    return identity.build_identity_clusters(read(spark, data_dir, "stage_securities"))


def golden_security_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each instrument's duplicates into one golden record."""
    return identity.build_golden_records(read(spark, data_dir, "stage_securities"))


def similar_issuer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of issuer names with an edit distance of at most two."""
    return issuers.find_similar_issuer_names(read(spark, data_dir, "securities"))


def resolve_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the issuer master, mapping each name variant to an issuer ID and canonical name."""
    return issuers.resolve_issuers(read(spark, data_dir, "securities"))


def match_issuer_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each statement line to an issuer and report whether that issuer exists in the master."""
    tables = open_conversion(spark, data_dir)
    return issuers.match_issuer_mentions(
        tables["issuer_mentions"], tables["securities"]
    )
