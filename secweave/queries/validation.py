"""Jobs that run the standard suites and user-defined checks on the conversion layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.plans.build import build, open_build, publish_layers
from secweave.plans.options import Options
from secweave.quality import checks, freshness, rules, suites
from secweave.quality.runner import CheckRun, run_suite
from secweave.quality.suites import MART, RAW_SECURITIES, STAGED_SECURITIES
from secweave.quality.summaries import summarize_run
from secweave.quality.validation import (
    Run,
    append_results,
    get_checks_for_mode,
    validate,
)
from secweave.queries.context import (
    LATER_RUN_TIME,
    RUN_TIME,
    TODAY,
    load_updates,
    new_namespace,
    new_warehouse,
    open_conversion,
    copy_raw_tables,
    reopen_warehouse,
)
from secweave.session import create_local_df
from secweave.sources.csv_feeds import FEEDS
from secweave.sources.raw import FolderSource
from secweave.sources.scratch import create_scratch_folder

EXPECTATION_COLUMNS = ["kind", "subject", "category", "status", "failures", "observed"]

# Column types that a downstream consumer expects in the staged securities.
EXPECTED_TYPES = {
    "security_id": "varchar",
    "LATEST_PRICE": "decimal",
    "market_cap": "DECIMAL(20,2)",
    "coupon_rate": "double",
    "price_date": "date",
    "maturity_date": "timestamp",
    "is_active": "bool",
    "loaded_at": "timestamp",
    "rating": "varchar",
}

# User-defined checks on the staged securities: row-level rules and queries that must return 0.
ROW_RULES = {
    "price_not_negative": "latest_price >= 0",
    "created_before_updated": "created_at <= updated_at",
    "coupon_has_maturity": "coupon_rate IS NULL OR maturity_date IS NOT NULL",
}
ZERO_QUERIES = {
    "matured_but_active": f"SELECT count(*) FROM stage_securities WHERE is_active AND maturity_date < DATE '{TODAY}'",
    "shared_isins": """
        SELECT count(*) FROM (
            SELECT isin FROM stage_securities WHERE isin <> '' GROUP BY isin HAVING min(security_id) <> max(security_id)
        )
    """,
    "days_priced_ahead": f"""
        SELECT max(greatest(datediff(price_date, DATE '{TODAY}'), 0)) FROM stage_securities WHERE price_date IS NOT NULL
    """,
    "missing_column": "SELECT count(*) FROM stage_securities WHERE rating IS NULL",
}


def _run_expectations(
    spark: SparkSession, data_dir: str, suite: list[checks.Check], *extra_cols: str
) -> DataFrame:
    return run_suite(open_conversion(spark, data_dir), suite).select(
        *EXPECTATION_COLUMNS, *extra_cols
    )


def _publish_mart_with_checks(
    spark: SparkSession, data_dir: str, suite: list[checks.Check]
) -> DataFrame:
    """Run the suite, publishing the mart once since several jobs read it. Its row checks run during the write."""
    layers = open_conversion(spark, data_dir)
    check_run = CheckRun(suite)
    layers[MART] = new_warehouse(spark).publish(
        MART, layers[MART], inspection=check_run
    )
    return check_run.results(layers)


def run_declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 30 declared key and code tests on the sources, staging, the class map and the mart."""
    results_df = _publish_mart_with_checks(spark, data_dir, suites.declared_tests())
    return results_df.select("relation", "kind", "subject", "status", "failures")


def validate_raw_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw security master's columns, key, row count and status flags."""
    return _run_expectations(spark, data_dir, suites.raw_securities_checks())


def validate_raw_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw taxonomy's columns, key and active flags."""
    return _run_expectations(spark, data_dir, suites.raw_classes_checks())


def validate_staged_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the staged securities' key, codes and row count."""
    return _run_expectations(spark, data_dir, suites.staged_securities_checks())


def validate_class_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the class map and report the share of classes that use the fallback mapping."""
    return _run_expectations(spark, data_dir, suites.class_map_checks(), "share")


def validate_strategy_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every security has one populated strategy, assigned by a known mapping method."""
    return _run_expectations(spark, data_dir, suites.strategy_map_checks())


def validate_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the mart uses the target's columns and codes, with no leakage from the source system."""
    return _publish_mart_with_checks(spark, data_dir, suites.mart_checks()).select(
        EXPECTATION_COLUMNS
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart, then reconcile its row counts and IDs with the source and staging layers."""
    results_df = _publish_mart_with_checks(
        spark, data_dir, suites.reconciliation_checks()
    )
    return results_df.select(
        "check_name", "left_rows", "right_rows", "failures", "status"
    )


def validate_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a build with all 89 checks, store the results and return the per-suite and overall status."""
    results_df = build(
        FolderSource(spark, data_dir),
        new_warehouse(spark),
        Options(RUN_TIME),
        checks=get_checks_for_mode(),
    )
    return summarize_run(
        append_results(
            results_df, create_scratch_folder(spark), Run("master", RUN_TIME)
        )
    )


def validate_published_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a build, update its source, then run all 89 checks from a new session without rebuilding."""
    raw_source = copy_raw_tables(spark, data_dir, *FEEDS)
    warehouse = new_warehouse(spark, new_namespace())
    publish_layers(raw_source, warehouse, Options(RUN_TIME))
    load_updates(raw_source, data_dir)

    reopened = reopen_warehouse(warehouse)
    results_df = validate(
        reopened.spark,
        open_build(reopened),
        create_scratch_folder(spark),
        Run("master", LATER_RUN_TIME),
    )
    observed = F.col("message").alias("observed")
    report_df = results_df.select(
        "suite", "check_name", "category", "status", "failures", observed, "details"
    )
    return create_local_df(spark, report_df.collect(), report_df.schema)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the age of each source table's latest load: warn after one day and fail after two."""
    return freshness.source_freshness(open_conversion(spark, data_dir), RUN_TIME)


def run_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules tagged `nightly` in the `check_rules` table to the raw security master."""
    tables = open_conversion(spark, data_dir)
    return rules.run_rule_catalog(
        tables["check_rules"], tables[RAW_SECURITIES], tag="nightly"
    ).drop("observed")


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the SQL types of the staged securities with those that a downstream consumer expects."""
    suite = [
        checks.check_column_type(STAGED_SECURITIES, column, expected_type).named(
            expected_type
        )
        for column, expected_type in EXPECTED_TYPES.items()
    ]
    results_df = run_suite(open_conversion(spark, data_dir), suite).select(
        "subject", "check_name", "observed", "status"
    )
    return results_df.toDF("column_name", "expected_type", "actual_type", "status")


def custom_sql_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run custom SQL checks on the staged securities. Checks that cannot execute are reported as errors."""
    suite = [
        *(
            checks.check_expression(STAGED_SECURITIES, rule).named(name)
            for name, rule in ROW_RULES.items()
        ),
        *(
            checks.check_custom_sql(query, STAGED_SECURITIES).named(name)
            for name, query in ZERO_QUERIES.items()
        ),
    ]
    return run_suite(open_conversion(spark, data_dir), suite).select(
        "check_name", "status", "failures"
    )
