"""Publish mart rows that satisfy the target's constraints and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import first_matching_label
from secweave.operators.lookups import lookup, find_duplicate_keys
from secweave.plans.target import ASSET_CLASS_CODES
from secweave.session import run_concurrently
from secweave.sources.tables import materialize_table


def with_quarantine_reason(mart: DataFrame) -> DataFrame:
    """Add `reason`: the first constraint that the row violates, or null if the row is valid."""
    with_duplicate_counts = lookup(
        mart, find_duplicate_keys(mart, "SECURITY_ID"), "SECURITY_ID", stored=True
    )
    reason = first_matching_label(
        {
            "null_id": F.col("SECURITY_ID").isNull(),
            "repeated_id": F.col("row_count").isNotNull(),
            "null_name": F.col("SECURITY_NAME").isNull(),
            "null_class": F.col("ASSET_CLASS_CODE").isNull()
            | F.col("ASSET_CLASS").isNull(),
            "invalid_class": ~F.col("ASSET_CLASS_CODE").isin(*ASSET_CLASS_CODES),
            "empty_cusip": F.col("CUSIP") == "",
        }
    )
    return with_duplicate_counts.withColumn("reason", reason).drop("row_count")


def publish_with_quarantine(
    mart: DataFrame, destination: str
) -> tuple[DataFrame, DataFrame]:
    """Split a stored mart into the tables `published` and `quarantine`, and return both as written.

    Every row is written to exactly one of them. Quarantined rows keep all their columns, plus `reason`.
    """
    validated = with_quarantine_reason(mart)
    is_invalid = F.col("reason").isNotNull()
    published, quarantine = run_concurrently(
        mart.sparkSession,
        [
            lambda: materialize_table(
                validated.filter(~is_invalid).drop("reason"), f"{destination}/published"
            ),
            lambda: materialize_table(
                validated.filter(is_invalid), f"{destination}/quarantine"
            ),
        ],
    )
    return published, quarantine
