"""Tests for each data quality check type on passing and failing input, and for the check runner."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from secweave.quality import checks, metrics, runner, suites
from secweave.quality.freshness import check_freshness
from secweave.quality.rules import run_rule_catalog
from secweave.quality.runner import run_suite, select_checks
from secweave.session import create_local_df
from tests.support import to_multiset


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (1, "a", "secX"),
        (2, "a", "Securities"),
        (3, "a", "\u3000"),
        (4, None, None),
        (5, "BB", "OK"),
    ]
    return {
        "t": create_local_df(spark, rows, "id int, code string, label string"),
        "swapped": create_local_df(spark, [(key,) for key in "12346"], "key string"),
        "nulls": create_local_df(spark, [(None,), (None,)], "key string"),
        "none": create_local_df(spark, [], "id int"),
    }


def assert_outcomes(tables, *cases):
    results = run_suite(tables, [check for check, *_ in cases]).collect()
    expected = [(check.name, status, failures) for check, status, failures in cases]
    assert [(row.check_name, row.status, row.failures) for row in results] == expected


def test_schema_checks(tables):
    assert_outcomes(
        tables,
        (checks.check_column_exists("t", "ID"), "pass", 0),
        (checks.check_column_exists("t", "rating"), "fail", 1),
        (checks.check_column_type("t", "Code", "varchar"), "pass", 0),
        (checks.check_column_type("t", "id", "int"), "pass", 0),
        (checks.check_column_type("t", "id", "bigint"), "fail", 1),
        (checks.check_column_type("t", "rating", "varchar"), "fail", 1),
    )


def test_column_checks(tables):
    assert_outcomes(
        tables,
        (checks.check_not_null("t", "id"), "pass", 0),
        (checks.check_not_null("t", "code"), "fail", 1),
        (checks.check_not_empty("t", "code"), "pass", 0),
        (checks.check_not_empty("t", "label"), "fail", 1),
        (checks.check_unique("t", "id"), "pass", 0),
        (checks.check_unique("t", "code", "surplus"), "fail", 3),
        (checks.check_unique("t", "code", "keys"), "fail", 1),
        (checks.check_unique("nulls", "key", "keys"), "pass", 0),
        (checks.check_accepted_values("t", "code", ["a", "BB"]), "pass", 0),
        (checks.check_accepted_values("t", "code", ["A"]), "fail", 2),
        (checks.check_accepted_values("t", "code", [], mode="rows"), "fail", 4),
        (checks.check_length("swapped", "key", 1), "pass", 0),
        (checks.check_length("t", "code", 2), "fail", 3),
        (checks.check_uppercase("nulls", "key"), "pass", 0),
        (checks.check_uppercase("t", "code"), "fail", 3),
        (checks.check_no_leakage("t", "label", ["sec_"], allowed=["secX"]), "pass", 0),
        (checks.check_no_leakage("t", "label", ["sec_"]), "fail", 1),
    )


def test_table_checks(tables):
    matching_keys_sql = (
        "WITH j AS (FROM t JOIN swapped ON id = key) SELECT count(*) FROM j"
    )
    assert_outcomes(
        tables,
        (checks.check_row_count_between("t", 5, 5), "pass", 0),
        (checks.check_row_count_between("none", 1, 9), "fail", 1),
        (checks.check_expression("t", "code <> 'x'"), "pass", 0),
        (checks.check_expression("t", F.col("id") < 4), "fail", 2),
        (checks.check_aggregate("t", F.max("id") - 5), "pass", 0),
        (checks.check_aggregate("t", "avg(id) / 10"), "fail", 1),
        (checks.check_max_ratio("t", "id <= 1", 0.2), "pass", 0),
        (checks.check_max_ratio("t", "id <= 2", 0.2), "fail", 1),
        (checks.check_max_ratio("none", "id <= 2", 0.2), "pass", 0),
        (
            checks.check_custom_sql(
                "SELECT count(*) FROM t WHERE code RLIKE 'a{2}';", "t"
            ),
            "pass",
            0,
        ),
        (checks.check_custom_sql(matching_keys_sql, "t", "swapped"), "fail", 4),
        (
            checks.check_custom_sql("SELECT max(id) FROM none -- no rows", "none"),
            "fail",
            None,
        ),
    )


def test_reconciliation_detects_key_mismatch_when_row_counts_match(tables):
    assert_outcomes(
        tables,
        (checks.reconcile_row_counts("t", "swapped"), "pass", 0),
        (checks.reconcile_row_counts("nulls", "t"), "fail", 3),
        (checks.reconcile_missing_keys("t", "id", "swapped", "key"), "fail", 1),
        (checks.reconcile_orphan_keys("t", "id", "swapped", "key"), "fail", 1),
        (checks.reconcile_missing_keys("none", "id", "t", "id"), "pass", 0),
        (checks.reconcile_orphan_keys("none", "id", "t", "id"), "fail", 5),
        (checks.reconcile_missing_keys("nulls", "key", "nulls", "key"), "fail", 2),
    )


def test_invalid_checks_report_errors_without_blocking_other_checks(tables):
    assert_outcomes(
        tables,
        (checks.check_not_null("t", "rating"), "error", None),
        (checks.check_not_null("t", "current_date"), "error", None),
        (checks.check_not_null("absent", "id"), "error", None),
        (checks.check_expression("t", "id >"), "error", None),
        (checks.check_expression("t", "1 / (id - 3) < 9"), "error", None),
        (checks.check_custom_sql("DROP TABLE t"), "error", None),
        (checks.check_custom_sql("SELECT 'many'"), "error", None),
        (checks.check_unique("t", "rating"), "error", None),
        (checks.check_unique("t", "id"), "pass", 0),
        (checks.check_not_null("t", "code").as_warning(), "warn", 1),
        (checks.check_not_null("t", "code").tolerating(0.2), "pass", 1),
        (checks.check_not_null("t", "code").tolerating(0.19), "fail", 1),
    )


def test_row_checks_on_one_table_share_a_scan(tables, monkeypatch):
    batch_sizes = []
    original_measure = metrics.Aggregate.measure

    def measure_spy(batch, relations):
        batch_sizes.append(len(batch))
        return original_measure(batch, relations)

    monkeypatch.setattr(metrics.Aggregate, "measure", staticmethod(measure_spy))
    check_factories = (
        checks.check_not_null,
        checks.check_not_empty,
        checks.check_uppercase,
    )
    run_suite(
        tables,
        [
            make_check("t", column)
            for make_check in check_factories
            for column in ("code", "label")
        ],
    )
    assert batch_sizes == [6]


def test_unreadable_table_is_scanned_twice_regardless_of_check_count(spark):
    table_accesses = []

    class AccessTrackingDict(dict):
        def __getitem__(self, name):
            table_accesses.append(name)
            return super().__getitem__(name)

    unreadable_df = spark.range(5).select(
        F.when(F.col("id") < 4, F.col("id"))
        .otherwise(F.raise_error("torn"))
        .alias("id")
    )
    batch = [
        metrics.row_count_where("t", "id", lambda value, limit=limit: value > limit)
        for limit in range(8)
    ]
    measurements = runner._measure_batch(batch, AccessTrackingDict(t=unreadable_df))
    assert all(
        "torn" in str(measurement.value) for measurement in measurements.values()
    )
    # In addition to the scans, each metric accesses the table once to read its schema.
    assert len(table_accesses) - len(batch) == 2


def test_results_include_invalid_values_and_descriptions(tables):
    suite = [
        checks.check_accepted_values("t", "id", [1], examples=2).described(
            "Only the first."
        ),
        checks.check_custom_sql(
            "SELECT nothing FROM t", "t", description=" Kept\nas written "
        ),
        checks.reconcile_row_counts("t", "nulls"),
    ]
    values_result, sql_result, row_count_result = run_suite(tables, suite).collect()
    assert (values_result.observed, values_result.details) == (
        "4 other values: [2], [3] and 2 more",
        "Only the first.",
    )
    assert (sql_result.status, sql_result.details) == ("error", " Kept\nas written ")
    assert (row_count_result.observed, row_count_result.details) == (
        "5 rows against 2 in nulls",
        "",
    )


def test_built_in_checks_have_unique_names_and_can_be_selected():
    declared_tests = suites.declared_tests()
    expectations = suites.expectations()
    assert (len(declared_tests), len(expectations)) == (30, 59)
    assert (
        len({(check.suite, check.name) for check in declared_tests + expectations})
        == 89
    )
    assert len(select_checks(declared_tests, tags=["data_quality"])) == 3
    assert (
        len(
            select_checks(
                declared_tests,
                tags=["data_quality", "source"],
                relations=["securities"],
            )
        )
        == 2
    )


def test_rule_catalog_isolates_incomplete_rules(spark, tables):
    schema = """
        rule_id bigint, column_name string, kind string, texts array<string>, expected_length int, max_share double,
        severity string, tags array<string>
    """
    rules = [
        (1, "CODE", "accepted", ["a", None], None, None, "warn", ["nightly"]),
        (2, "code", "forbidden", [], None, None, None, ["nightly"]),
        (3, "code", "length", None, None, None, None, ["nightly"]),
        (4, "code", None, None, None, None, None, ["nightly"]),
        (5, "code IS NULL OR code", "not_null", None, None, None, None, ["nightly"]),
        (6, "code", "unique", None, None, 0.6, None, [None, "nightly"]),
        (7, "code", "unique", None, None, None, None, None),
    ]
    results_df = run_rule_catalog(
        create_local_df(spark, rules, schema), tables["t"], "nightly"
    )
    assert to_multiset(results_df, "rule_id", "status", "failures") == to_multiset(
        [
            (1, "warn", 1),
            (2, "pass", 0),
            (3, "error", None),
            (4, "error", None),
            (5, "error", None),
            (6, "pass", 3),
        ]
    )


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (-60, "pass"),
        (24 * 3600, "pass"),
        (24 * 3600 + 1, "warn"),
        (48 * 3600, "warn"),
        (48 * 3600 + 1, "fail"),
    ],
)
def test_freshness_applies_thresholds_to_parsed_timestamps(spark, age, status):
    loads_df = create_local_df(
        spark,
        [("2026-03-02 9:00:00",), ("2026-03-02 10:00:00",), ("unknown",), (None,)],
        "at string",
    )
    latest_load_ts = datetime(2026, 3, 2, 10)
    assert to_multiset(
        check_freshness(loads_df, "at", latest_load_ts + timedelta(seconds=age))
    ) == to_multiset([(latest_load_ts, age, status)])


def test_freshness_fails_without_load_timestamp(spark):
    loads_df = create_local_df(spark, [], "at timestamp_ntz")
    assert to_multiset(
        check_freshness(loads_df, "at", datetime(2026, 3, 2))
    ) == to_multiset([(None, None, "fail")])
