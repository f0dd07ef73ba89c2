"""Jobs that track changes to securities and their classifications over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secweave.analysis import changes, classifications
from secweave.plans.staging import stage_updates
from secweave.queries.context import LAST_YEAR_END, read


def _periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifications.stage_periods(
        read(spark, data_dir, "security_classifications")
    )


def security_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each security's class, strategy and status."""
    updates_df = stage_updates(read(spark, data_dir, "security_updates"))
    return changes.build_attribute_history(
        read(spark, data_dir, "stage_securities"), updates_df
    )


def price_jump_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag change messages with a price jump of 50% or more, which suggests a unit or data entry error."""
    return changes.find_price_jumps(
        stage_updates(read(spark, data_dir, "security_updates"))
    )


def classifications_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's classification in every scheme as of the last year end."""
    return classifications.classifications_as_of(
        _periods(spark, data_dir), LAST_YEAR_END
    )


def classification_period_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps and inverted periods in the effective-dated classifications."""
    return classifications.find_period_violations(_periods(spark, data_dir))


def classify_updates_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each change message to the classifications in effect on its change date."""
    return classifications.classify_updates(
        read(spark, data_dir, "security_updates"), _periods(spark, data_dir)
    )


def derive_scheme_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive crosswalks between pairs of schemes from the securities classified in both as of the last year end."""
    return classifications.derive_scheme_crosswalk(
        classifications_as_of(spark, data_dir)
    )
