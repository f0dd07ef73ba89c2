"""Jobs that each run one check type on tables not covered by the standard suites."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from secweave.plans import target
from secweave.quality import checks, freshness, runner, suites
from secweave.queries.context import LATER_RUN_TIME, open_conversion, read

LEGACY = "legacy_securities"
UPDATES = "security_updates"
CLASSIFICATIONS = "security_classifications"
CROSSWALK = "class_crosswalk"

_MASTER_TO_LEGACY = ("securities", "sec_id", LEGACY, "security_id")
_ROW_COUNT_COLUMNS = ("left_rows", "right_rows")


def _run_checks(
    spark: SparkSession,
    data_dir: str,
    suite: Iterable[checks.Check],
    *extra_cols: str,
    tags: list[str] | None = None,
) -> DataFrame:
    results_df = runner.run_suite(open_conversion(spark, data_dir), suite, tags)
    return results_df.select(
        "relation",
        "kind",
        "subject",
        "status",
        "failures",
        *extra_cols,
        "observed",
        "details",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every change message has the non-null ID and timestamps required for a merge."""
    columns = ("sec_id", "modify_ts", "_loaded_at")
    return _run_checks(
        spark, data_dir, (checks.check_not_null(UPDATES, column) for column in columns)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered change messages and duplicate legacy security IDs."""
    suite = [
        checks.check_unique(UPDATES, "update_id", "surplus"),
        checks.check_unique(LEGACY, "security_id", "keys"),
    ]
    return _run_checks(spark, data_dir, suite)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that legacy records use only the target's class codes and statuses."""
    accepted_values = {
        "asset_class_code": target.ASSET_CLASS_CODES,
        "status": target.STATUSES,
    }
    return _run_checks(
        spark,
        data_dir,
        (
            checks.check_accepted_values(LEGACY, *rule)
            for rule in accepted_values.items()
        ),
    )


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no change message has a blank ID, name or CUSIP."""
    columns = ("sec_id", "sec_name", "cusip_num")
    return _run_checks(
        spark, data_dir, (checks.check_not_empty(UPDATES, column) for column in columns)
    )


def check_row_count_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the legacy securities row count is within the expected range."""
    return _run_checks(
        spark,
        data_dir,
        [checks.check_row_count_between(LEGACY, *suites.EXPECTED_VOLUME)],
    )


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lengths of legacy identifiers and currency codes."""
    lengths = {"cusip": 9, "isin": 12, "base_currency": 3}
    return _run_checks(
        spark,
        data_dir,
        (checks.check_length(LEGACY, *rule) for rule in lengths.items()),
    )


def check_uppercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that classification schemes and codes are uppercase."""
    columns = ("classification_scheme", "classification_code")
    return _run_checks(
        spark,
        data_dir,
        (checks.check_uppercase(CLASSIFICATIONS, column) for column in columns),
    )


def check_no_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the class crosswalk's labels for source-system terms that would leak into the mart."""
    patterns = suites.SOURCE_LEAKAGE_PATTERNS["ASSET_CLASS"]
    return _run_checks(
        spark,
        data_dir,
        [checks.check_no_leakage(CROSSWALK, "tgt_asset_class", patterns)],
    )


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that active legacy securities have positive prices."""
    check = checks.check_expression(LEGACY, "status <> 'A' OR price > 0", "price")
    return _run_checks(
        spark, data_dir, [check.described("An active security has a positive price.")]
    )


def check_max_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at most 5% of legacy records have a null source ID."""
    check = checks.check_max_ratio(LEGACY, "security_id IS NULL", 0.05, "security_id")
    return _run_checks(
        spark,
        data_dir,
        [check.described("At most one record in twenty lacks a source id.")],
        "share",
    )


def check_custom_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check with custom SQL that each security has at most one open period per classification scheme."""
    query = f"""
        SELECT count(*) FROM (
            SELECT 1 FROM {CLASSIFICATIONS} WHERE end_dt IS NULL AND sec_id IS NOT NULL
            GROUP BY sec_id, classification_scheme HAVING count(*) > 1
        )
    """
    description = "A security has at most one open period in a scheme."
    return _run_checks(
        spark,
        data_dir,
        [checks.check_custom_sql(query, CLASSIFICATIONS, description=description)],
    )


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts of the legacy platform and the raw security master."""
    return _run_checks(
        spark,
        data_dir,
        [checks.reconcile_row_counts(LEGACY, "securities")],
        *_ROW_COUNT_COLUMNS,
    )


def reconcile_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw security master rows whose ID is missing from the legacy platform."""
    return _run_checks(
        spark,
        data_dir,
        [checks.reconcile_missing_keys(*_MASTER_TO_LEGACY)],
        *_ROW_COUNT_COLUMNS,
    )


def reconcile_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy records whose ID is missing from the raw security master."""
    return _run_checks(
        spark,
        data_dir,
        [checks.reconcile_orphan_keys(*_MASTER_TO_LEGACY)],
        *_ROW_COUNT_COLUMNS,
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the age of the latest change message as of the run that follows the feed load."""
    return freshness.check_freshness(
        read(spark, data_dir, UPDATES), "_loaded_at", LATER_RUN_TIME
    )


def run_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the declared tests tagged `source`, which do not require building any layer."""
    return _run_checks(spark, data_dir, suites.declared_tests(), tags=["source"])
