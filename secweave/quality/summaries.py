"""Summaries of check results: status counts, verdicts and trends across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import first_matching_label
from secweave.operators.lookups import lookup
from secweave.operators.ranking import first_per_key, top_per_key
from secweave.operators.sequences import max_before, previous, with_sequence
from secweave.sources.history import RUN_KEY_COLUMNS

# Stored results use either spelling of these two statuses, depending on the runner.
PASSED = ("pass", "passed")
FAILED = ("fail", "failed")

# A declared test gets the first category with a keyword that appears in the test name.
CATEGORY_KEYWORDS = {
    "Uniqueness": ("unique",),
    "Completeness": ("not_null",),
    "Validity": ("accepted_values",),
    "Reconciliation": ("equal_rowcount", "reconciliation"),
    "Referential Integrity": ("relationship",),
    "Business Rule": ("expression",),
}

_CHECK_KEYS = ["book", "suite", "check_name"]
_RUN_ORDER = ["run_ts", "run_id"]


def _passed() -> Column:
    return F.col("status").isin(*PASSED).eqNullSafe(True)


def _pass_rate() -> Column:
    """Return the pass percentage, rounded half to even to one decimal place. Decimal arithmetic keeps ties exact."""
    percent = (
        F.col("passed").cast("decimal(20,0)") * 100 / F.greatest("total", F.lit(1))
    )
    return F.bround(percent, 1).cast("decimal(4,1)")


def categorize_checks(results_df: DataFrame) -> DataFrame:
    """Fill null categories, inferring them from the name for declared tests and defaulting to Other."""
    test_name = F.when(F.col("runner") == "declared", F.lower("check_name"))
    inferred = first_matching_label(
        {
            category: test_name.rlike("|".join(keywords))
            for category, keywords in CATEGORY_KEYWORDS.items()
        }
    )
    return results_df.withColumn(
        "category", F.coalesce("category", inferred, F.lit("Other"))
    )


def summarize_overall(
    results_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return status counts, the pass rate and the verdict, for all results or per group.

    An unknown status counts as an error. Failures and errors make the verdict FAILED; warnings do not.
    """
    status = F.col("status")
    counts_df = results_df.groupBy(*group_cols).agg(
        F.count_if(status.isin(*PASSED)).alias("passed"),
        F.count_if(status.isin(*FAILED)).alias("failed"),
        F.count_if(status == "warn").alias("warned"),
        F.count_if(status.isNull() | ~status.isin(*PASSED, *FAILED, "warn")).alias(
            "errored"
        ),
        F.count("*").alias("total"),
    )
    verdict = F.when(F.col("failed") + F.col("errored") > 0, "FAILED").otherwise(
        "PASSED"
    )
    return counts_df.withColumns({"pass_rate": _pass_rate(), "verdict": verdict})


def summarize_suites(results_df: DataFrame) -> DataFrame:
    """Return status counts and the verdict per run and suite."""
    return summarize_overall(results_df, ["run_id", "suite"]).drop("pass_rate")


def summarize_run(results_df: DataFrame) -> DataFrame:
    """Summarize a run as one row per suite plus an `overall` row. Empty input returns no rows."""
    exploded_df = results_df.withColumn(
        "suite", F.explode(F.array("suite", F.lit("overall")))
    )
    return summarize_overall(exploded_df, ["suite"])


def summarize_categories(results_df: DataFrame) -> DataFrame:
    """Return the pass rate per run and category, sorted by both. Any non-passing status counts as failed."""
    counts_df = summarize_overall(categorize_checks(results_df), ["run_id", "category"])
    not_passed = (F.col("total") - F.col("passed")).alias("failed")
    return counts_df.select(
        "run_id", "category", "passed", not_passed, "total", "pass_rate"
    ).sort("run_id", "category")


def report_latest_run(results_df: DataFrame) -> DataFrame:
    """Return status counts and the verdict for each book's latest run."""
    runs_df = summarize_overall(results_df, ["book", "run_id", "run_ts"])
    return first_per_key(runs_df, ["book"], [F.desc(name) for name in _RUN_ORDER])


def pass_rate_trend(results_df: DataFrame) -> DataFrame:
    """Return each run's pass rate and its change since the book's previous run."""
    runs_df = summarize_overall(results_df, RUN_KEY_COLUMNS).select(
        *RUN_KEY_COLUMNS, "passed", "total", "pass_rate"
    )
    lagged_df = with_sequence(
        runs_df, ["book"], _RUN_ORDER, rate_change=previous("pass_rate")
    )
    return lagged_df.withColumn(
        "rate_change", (F.col("pass_rate") - F.col("rate_change")).cast("decimal(4,1)")
    )


def check_regressions(results_df: DataFrame) -> DataFrame:
    """Return the checks whose state (`good`, `bad` or `absent`) changed between a book's last two runs."""
    run_ranks = {"previous": 2, "latest": 1}
    run_key = F.struct(*_RUN_ORDER)
    last_two_runs_df = (
        top_per_key(
            results_df.select(RUN_KEY_COLUMNS).distinct(),
            ["book"],
            [F.desc(name) for name in _RUN_ORDER],
            2,
            "age",
        )
        .groupBy("book")
        .agg(
            *(
                F.max(F.when(F.col("age") == rank, run_key)).alias(run_col)
                for run_col, rank in run_ranks.items()
            )
        )
        .dropna()
    )

    def aggregate_state(run_col: str) -> Column:
        all_passed = F.bool_and(F.when(run_key == F.col(run_col), _passed()))
        return first_matching_label(
            {"good": all_passed, "bad": ~all_passed}, "absent"
        ).alias(f"{run_col}_state")

    return (
        lookup(results_df, last_two_runs_df, "book", "inner")
        .filter((run_key == F.col("previous")) | (run_key == F.col("latest")))
        .groupBy(
            *_CHECK_KEYS,
            *(
                F.col(run_col)["run_id"].alias(f"{run_col}_run_id")
                for run_col in run_ranks
            ),
        )
        .agg(*map(aggregate_state, run_ranks))
        .filter(F.col("previous_state") != F.col("latest_state"))
    )


def check_failure_streaks(results_df: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive non-passing runs of a check, with the time it was fixed."""
    run_key = F.struct(*_RUN_ORDER)
    passed = F.col("good")
    runs_df = results_df.groupBy(*_CHECK_KEYS, *_RUN_ORDER).agg(
        F.bool_and(_passed()).alias("good")
    )
    # Gaps and islands: a streak's failing runs and the pass that ends it share the same previous passing run.
    return (
        with_sequence(
            runs_df,
            _CHECK_KEYS,
            _RUN_ORDER,
            last_good=max_before(F.when(passed, run_key)),
        )
        .groupBy(*_CHECK_KEYS, "last_good")
        .agg(
            F.min(run_key).alias("first"),
            F.count_if(~passed).alias("bad_runs"),
            F.max(F.when(passed, F.col("run_ts"))).alias("fixed_at"),
        )
        .filter(F.col("bad_runs") > 0)
        .select(
            *_CHECK_KEYS,
            F.col("first.run_ts").alias("started_at"),
            F.col("first.run_id").alias("first_run_id"),
            "bad_runs",
            "fixed_at",
        )
    )
