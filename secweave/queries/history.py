"""Jobs that store and summarize past validation results from the `check_results` table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.functions.conversions import timestamp_ntz_literal
from secweave.quality import summaries
from secweave.session import create_local_df
from secweave.sources import history
from secweave.sources.raw import FolderSource
from secweave.sources.schemas import CHECK_RESULTS
from secweave.sources.scratch import create_scratch_folder

ARCHIVE_CUTOFF = datetime(2026, 2, 1)


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored results, or return an empty DataFrame if there are none, as expected before the first run."""
    source = FolderSource(spark, data_dir)
    return (
        source["check_results"]
        if "check_results" in source
        else create_local_df(spark, [], CHECK_RESULTS)
    )


def _write_history(spark: SparkSession, *batches: DataFrame) -> str:
    path = create_scratch_folder(spark)
    for batch_df in batches:
        history.results_write(batch_df, path)
    return path


def results_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results to a JSON history and return the result count per run."""
    history_df = history.read_results(
        spark, _write_history(spark, _read_results(spark, data_dir))
    )
    return history_df.groupBy(history.RUN_KEY_COLUMNS).agg(
        F.count("*").alias("result_count")
    )


def results_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archived results, then the recent ones twice to simulate a retry, and read the history back."""
    results_df = _read_results(spark, data_dir)
    is_archived = F.col("run_ts") < timestamp_ntz_literal(ARCHIVE_CUTOFF)
    recent_df = results_df.filter(~is_archived)
    return history.read_results(
        spark,
        _write_history(spark, results_df.filter(is_archived), recent_df, recent_df),
    ).drop("details")


def results_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results to a JSON history and read back each book's latest run."""
    return history.results_latest(
        spark, _write_history(spark, _read_results(spark, data_dir))
    ).drop("details")


def report_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result counts and overall status of each book's latest run, without rerunning any checks."""
    return summaries.report_latest_run(_read_results(spark, data_dir))


def categorize_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a data quality category to each stored result."""
    return summaries.categorize_checks(_read_results(spark, data_dir))


def summarize_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result counts, pass rate and overall status of each run."""
    return summaries.summarize_overall(
        _read_results(spark, data_dir), history.RUN_KEY_COLUMNS
    )


def summarize_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result counts and status of each suite in each run."""
    return summaries.summarize_suites(_read_results(spark, data_dir))


def summarize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass rate of each data quality category in each run."""
    return summaries.summarize_categories(_read_results(spark, data_dir))


def pass_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's pass rate trend across runs."""
    return summaries.pass_rate_trend(_read_results(spark, data_dir))


def check_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the checks that regressed, recovered, or were added or removed in each book's latest run."""
    return summaries.check_regressions(_read_results(spark, data_dir))


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each check's consecutive failures into incidents with a start time, run count and resolution time."""
    return summaries.check_failure_streaks(_read_results(spark, data_dir))
