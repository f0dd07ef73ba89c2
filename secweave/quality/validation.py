"""Run data quality checks on every layer and persist the results for reporting."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.functions.conversions import timestamp_ntz_literal
from secweave.quality import suites
from secweave.quality.checks import Check
from secweave.quality.metrics import Relations
from secweave.quality.runner import run_suite
from secweave.quality.summaries import categorize_checks
from secweave.sources.history import ResultHistory, results_latest, results_write


class Mode(StrEnum):
    """Which checks to run. `report` runs none and loads the book's latest stored results."""

    ALL = "all"
    DECLARED = "declared"
    EXPECTATIONS = "expectations"
    REPORT = "report"


RUNNERS = {
    Mode.ALL: {"declared", "expectation"},
    Mode.DECLARED: {"declared"},
    Mode.EXPECTATIONS: {"expectation"},
}


@dataclass(frozen=True)
class Run:
    """The key of a validation run in the result history. Naive datetimes are treated as UTC."""

    book: str
    time: datetime

    @property
    def run_id(self) -> int:
        """A deterministic ID hashed from the book and time, so it is stable across retries of a run."""
        return int.from_bytes(
            sha256(f"{self.book} {self.time.isoformat()}".encode()).digest()[:7]
        )


def validate(
    spark: SparkSession,
    layers: Relations,
    history_path: str,
    run: Run,
    mode: Mode = Mode.ALL,
    volume: tuple[int, int] = suites.EXPECTED_VOLUME,
) -> DataFrame:
    """Validate the layers, append the results to the history, and return them in the history schema.

    The validated data is not modified, and failed checks are returned as results rather than raised.
    Use `summaries.summarize_run` to compute the verdict from the results.
    """
    mode = Mode(mode)
    if mode is Mode.REPORT:
        return results_latest(spark, history_path, run.book)
    return append_results(
        run_suite(layers, get_checks_for_mode(mode, volume)), history_path, run, mode
    )


def get_checks_for_mode(
    mode: Mode = Mode.ALL, volume: tuple[int, int] = suites.EXPECTED_VOLUME
) -> list[Check]:
    """Return the checks for a mode, named as they appear in the result history."""
    declared = suites.declared_tests() if mode is not Mode.EXPECTATIONS else ()
    expectations = suites.expectations(volume) if mode is not Mode.DECLARED else ()
    return [
        *(
            check.named(f"{check.relation}:{check.kind}:{check.subject}")
            for check in declared
        ),
        *(
            check.named(check.title or f"{check.kind}:{check.subject}")
            for check in expectations
        ),
    ]


def append_results(
    results_df: DataFrame, history_path: str, run: Run, mode: Mode = Mode.ALL
) -> DataFrame:
    """Append the results of the `get_checks_for_mode` checks to the history, and return them in its schema."""
    history_df = to_history_rows(results_df, run)
    record(history_df, history_path, run, mode)
    return history_df


def record(
    results_df: DataFrame, history_path: str, run: Run, mode: Mode = Mode.ALL
) -> None:
    """Append a run's results to the history idempotently: a rerun in any mode writes no duplicate checks."""
    history = ResultHistory(results_df.sparkSession, history_path)
    recorded_runners = {
        runner
        for prior_mode in RUNNERS
        if history.has(f"{run.run_id} {prior_mode}")
        for runner in RUNNERS[prior_mode]
    }
    if not recorded_runners.issuperset(RUNNERS[mode]):
        results_write(
            results_df.filter(~F.col("runner").isin(*recorded_runners)),
            history_path,
            f"{run.run_id} {mode}",
        )


def to_history_rows(results_df: DataFrame, run: Run) -> DataFrame:
    """Convert `run_suite` results to the history schema, categorizing declared tests by name."""
    is_declared = F.col("suite") == suites.DECLARED_SUITE
    history_df = results_df.select(
        F.lit(run.run_id).cast("bigint").alias("run_id"),
        F.lit(run.book).alias("book"),
        timestamp_ntz_literal(run.time).alias("run_ts"),
        F.when(is_declared, "declared").otherwise("expectation").alias("runner"),
        "suite",
        "check_name",
        F.when(~is_declared, F.col("category")).alias("category"),
        "status",
        "failures",
        "execution_time",
        F.col("observed").alias("message"),
        "details",
    )
    return categorize_checks(history_df)
