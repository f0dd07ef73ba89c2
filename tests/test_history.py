"""Tests for the JSON check result history, validation runs, and their reports."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from secweave.plans.conversion import Conversion
from secweave.quality import summaries
from secweave.quality.validation import Mode, Run, record, validate
from secweave.queries.history import report_latest_run
from secweave.sources.history import (
    ResultHistory,
    results_latest,
    read_results,
    results_write,
)
from secweave.sources.schemas import CHECK_RESULTS
from tests import book
from tests.support import to_multiset, iter_plan_nodes, make_df

START = datetime(2026, 3, 8, 2, 30, 0, 123456)


def result(run_id: int, status: str | None = "pass", **overrides: object) -> dict:
    check_key = {"book": "b", "runner": "declared", "suite": "s", "check_name": "c"}
    return {
        **check_key,
        "run_id": run_id,
        "run_ts": START + timedelta(run_id),
        "status": status,
        **overrides,
    }


def test_history_round_trips_values_and_appends_are_idempotent(spark, tmp_path):
    first_batch = [
        result(0, message=""),
        result(0, message=""),
        result(0, None, message='é "x"\r\n\u2028😀', failures=2**62),
    ]
    second_batch = [
        result(1, execution_time=float("inf")),
        result(0, book="other", execution_time=0.1),
    ]
    results_write(make_df(spark, CHECK_RESULTS, *first_batch), tmp_path)
    original_files = {file: file.read_bytes() for file in tmp_path.rglob("*.json")}
    for batch in (second_batch, second_batch, first_batch[::-1]):
        results_write(make_df(spark, CHECK_RESULTS, *batch), tmp_path)

    assert to_multiset(read_results(spark, tmp_path).drop("details")) == to_multiset(
        make_df(spark, CHECK_RESULTS, *first_batch, *second_batch)
    )
    assert all(
        file.parent.name == "run_date=2026-03-08" and file.read_bytes() == content
        for file, content in original_files.items()
    )
    assert len(list(tmp_path.glob("[0-9]*"))) == 2
    assert to_multiset(
        results_latest(spark, tmp_path), "book", "run_id"
    ) == to_multiset([("b", 1), ("other", 0)])


def test_run_can_be_written_in_overlapping_batches(spark, tmp_path):
    batches = [
        [result(0), result(0, check_name=name)]
        for name in ("tagged source", "tagged mart")
    ]
    for batch in batches * 2:
        results_write(make_df(spark, CHECK_RESULTS, *batch), tmp_path)
    for append_id in ("again on purpose", "again on purpose"):
        results_write(make_df(spark, CHECK_RESULTS, *batches[0]), tmp_path, append_id)
    assert to_multiset(read_results(spark, tmp_path), "check_name") == {
        ("c",): 3,
        ("tagged source",): 2,
        ("tagged mart",): 1,
    }


def test_latest_results_do_not_read_older_partitions(spark, tmp_path, monkeypatch):
    results_write(
        make_df(spark, CHECK_RESULTS, result(0), result(1), result(2, book="other")),
        tmp_path,
    )
    with monkeypatch.context() as patch:
        patch.setattr(ResultHistory, "update_index", lambda history: None)
        results_write(make_df(spark, CHECK_RESULTS, result(3, book="other")), tmp_path)
    # Corrupt the oldest partition so that reading it fails checksum verification.
    (oldest_file,) = tmp_path.glob("*/run_date=2026-03-08/*.json")
    oldest_file.write_text("damaged")

    assert to_multiset(
        results_latest(spark, tmp_path), "book", "run_id"
    ) == to_multiset([("b", 1), ("other", 3)])
    assert to_multiset(results_latest(spark, tmp_path, "b"), "run_id") == to_multiset(
        [(1,)]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_results(spark, tmp_path).collect()


def test_latest_results_prune_older_partitions_and_batches(
    spark, tmp_path, fixed_plans
):
    batches = [
        [result(0), result(1)],
        [result(2), result(3)],
        [result(3, check_name="d")],
        [result(1, book="other")],
    ]
    for batch in batches:
        results_write(make_df(spark, CHECK_RESULTS, *batch), tmp_path / "odd=name")
    latest_df = results_latest(spark, tmp_path / "odd=name")
    assert to_multiset(latest_df, "book", "run_id", "check_name") == to_multiset(
        [("b", 3, "c"), ("b", 3, "d"), ("other", 1, "c")]
    )

    (scan,) = (
        node
        for node in iter_plan_nodes(latest_df)
        if node.nodeName().startswith("Scan json")
    )
    assert "run_date" in scan.partitionFilters().toString()
    input_dirs = [
        file.split("/")[-3:-1]
        for file in latest_df.inputFiles()
        if file.endswith(".json")
    ]
    assert {
        (int(batch_dir[:10]), day_dir[-2:]) for batch_dir, day_dir in input_dirs
    } == {(2, "11"), (3, "11"), (4, "09")}


def test_missing_history_is_not_an_error(spark, tmp_path):
    assert results_latest(spark, tmp_path / "absent").isEmpty()
    assert report_latest_run(spark, str(tmp_path)).isEmpty()
    assert summaries.summarize_run(
        validate(spark, {}, tmp_path, Run("b", START), Mode.REPORT)
    ).isEmpty()


def test_each_mode_runs_its_checks_and_report_mode_reloads_latest_run(spark, tmp_path):
    layers = Conversion(book.tables(spark, book.make_security("a", "HOME")))
    declared_df = validate(spark, layers, tmp_path, Run("b", START), Mode.DECLARED)
    expectations_df = validate(
        spark, layers, tmp_path, Run("b", START + timedelta(1)), Mode.EXPECTATIONS
    )
    assert to_multiset(declared_df, "runner") == {("declared",): 30} and to_multiset(
        expectations_df, "runner"
    ) == {("expectation",): 59}
    assert sorted(to_multiset(read_results(spark, tmp_path), "run_id").values()) == [
        30,
        59,
    ]
    assert to_multiset(
        validate(spark, {}, tmp_path, Run("b", START), Mode.REPORT)
    ) == to_multiset(expectations_df)

    for mode in (Mode.DECLARED, Mode.ALL, Mode.EXPECTATIONS):
        record(declared_df.union(expectations_df), tmp_path, Run("b", START), mode)
    assert read_results(spark, tmp_path).count() == 30 + 2 * 59


def test_pass_rates_round_half_to_even_and_warnings_do_not_fail_run(spark):
    statuses_by_run = {
        0: ["pass"] + ["warn"] * 15,
        1: ["passed"] * 3 + ["failed"] * 13,
        2: ["pass", "skipped", None],
    }
    results_df = make_df(
        spark,
        CHECK_RESULTS,
        *(
            result(run_id, status)
            for run_id in statuses_by_run
            for status in statuses_by_run[run_id]
        ),
    )
    assert to_multiset(
        summaries.summarize_overall(results_df, ["run_id"]),
        "run_id",
        "errored",
        "pass_rate",
        "verdict",
    ) == to_multiset(
        [
            (0, 0, Decimal("6.2"), "PASSED"),
            (1, 0, Decimal("18.8"), "FAILED"),
            (2, 2, Decimal("33.3"), "FAILED"),
        ]
    )


def test_failure_streaks_skip_runs_without_the_check_and_end_on_pass(spark):
    statuses = [
        (0, "fail"),
        (2, "pass"),
        (2, None),
        (3, "pass"),
        (4, "passed"),
        (5, "warn"),
    ]
    streaks_df = summaries.check_failure_streaks(
        make_df(spark, CHECK_RESULTS, *(result(*entry) for entry in statuses))
    )
    assert to_multiset(
        streaks_df, "first_run_id", "bad_runs", "fixed_at"
    ) == to_multiset([(0, 2, START + timedelta(3)), (5, 1, None)])
