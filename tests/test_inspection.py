"""Tests for all 89 built-in data quality checks on synthetic invalid data, against hand-calculated failure counts."""

from __future__ import annotations

import pytest

from secweave.plans.build import build, open_build, publish_layers
from secweave.plans.options import Options
from secweave.plans.warehouse import Warehouse
from secweave.quality import checks
from secweave.quality.runner import CheckRun, run_suite
from secweave.quality.suites import CLASS_MAP, MART, STRATEGY_MAP
from secweave.quality.validation import get_checks_for_mode
from secweave.session import create_local_df
from secweave.sources import schemas
from secweave.sources.scratch import materialize
from tests.support import to_multiset, jobs_started, make_df

SECURITY_COLUMNS = """
    sec_id sec_name asset_cls_code sub_asset_cls_code sec_type_code status_flag cusip_num currency_code country_code
"""
SECURITIES = [
    ("a", "A", "HOME", "GROWTH", "EQ", "A", "123456782", "USD", "US"),
    ("a", "A again", "HOME", "GROWTH", "EQ", "a", None, "usd", "USA"),
    ("b", None, "JUNK", None, "BOND", "I", " ", "EURO", "DE"),
    ("c", "C", "BLANK", "MUTE", "OPT", "X", None, None, None),
    ("d", "D", "ORPHAN", "GROWTH", "FUT", "A", None, "US", None),
    ("e", "E", "shares", None, "ALT", "A", None, None, None),
    (None, "No id", None, None, "MM", None, None, None, None),
]

CLASS_COLUMNS = "asset_cls_code asset_cls_name parent_cls_code is_active"
CLASSES = [
    ("SHARES", "Shares", None, "Y"),
    ("HOME", "Home", "SHARES", "Y"),
    ("home ", None, "SHARES", "yes"),
    ("BLANK", "Blank", "SHARES", "Y"),
    ("DEBT", "Debt", "", "N"),
    ("DEBT", "Debt", "", "N"),
    ("JUNK", "Junk", "DEBT", "?"),
    ("ORPHAN", "Orphan", "GONE", "Y"),
    (None, "No code", None, None),
]

CLASS_CROSSWALK_ROWS = [
    ("SHARES", None, "World shares", "EQI", 1),
    ("HOME", None, "EQ_DOM shares", "EQD", 1),
    ("JUNK", None, "High yield", "HY", 1),
    ("BLANK", None, None, None, 1),
]
STRATEGY_CROSSWALK_ROWS = [
    ("GROWTH", None, "EQD", "T2", "Growth", 1),
    ("MUTE", None, "EQI", None, None, 1),
]

EXPECTED_FAILURES = {
    "run_declared_tests": {
        "securities:not_null:sec_id": 1,
        "securities:unique:sec_id": 1,
        "asset_classes:not_null:asset_cls_code": 1,
        "asset_classes:unique:asset_cls_code": 1,
        "security_classifications:not_null:sec_id": 2,
        "stage_securities:not_null:security_id": 1,
        "stage_securities:unique:security_id": 1,
        "stage_securities:not_null:asset_class_code": 1,
        "stage_asset_classes:not_null:asset_class_code": 1,
        # HOME has two spellings, DEBT is duplicated, and JUNK appears once under each DEBT row.
        "stage_asset_classes:unique:asset_class_code": 3,
        "stage_asset_classes:not_null:asset_class_name": 1,
        "map_asset_classes:not_null:src_asset_class_code": 1,
        "map_asset_classes:unique:src_asset_class_code": 0,
        "map_asset_classes:not_null:tgt_asset_class": 1,
        "map_asset_classes:not_null:tgt_asset_class_code": 1,
        "map_asset_classes:accepted_values:mapping_method": 0,
        # DEBT and the class with a null code use the fallback mapping.
        "map_asset_classes:expression:mapping_method": 2,
        "securities_mart:not_null:SECURITY_ID": 1,
        "securities_mart:unique:SECURITY_ID": 1,
        "securities_mart:not_null:SECURITY_NAME": 1,
        # A crosswalk entry with a null target, a class unreachable from any root, and a null class code.
        "securities_mart:not_null:ASSET_CLASS_CODE": 3,
        "securities_mart:not_null:ASSET_CLASS": 3,
        "securities_mart:expression:ASSET_CLASS_CODE": 3,
        "securities_mart:not_null:SECURITY_TYPE": 0,
        "securities_mart:accepted_values:ASSET_CLASS_CODE": 1,
        "securities_mart:accepted_values:SECURITY_TYPE": 0,
        "securities_mart:accepted_values:STATUS": 0,
        "securities_mart:accepted_values:_L1_MAPPING_METHOD": 0,
        "securities_mart:not_empty:CUSIP": 1,
        "securities_mart:equal_rowcount:*": 0,
    },
    "validate_raw_securities": {
        "exists:sec_id": 0,
        "exists:sec_name": 0,
        "exists:asset_cls_code": 0,
        "exists:cusip_num": 0,
        "exists:isin_code": 0,
        "exists:sub_asset_cls_code": 0,
        "exists:status_flag": 0,
        "not_null:sec_id": 1,
        "unique:sec_id": 2,
        "row_count:*": 0,
        "accepted_values:status_flag": 2,
    },
    "validate_raw_classes": {
        "exists:asset_cls_code": 0,
        "exists:asset_cls_name": 0,
        "exists:parent_cls_code": 0,
        "exists:hierarchy_level": 0,
        "not_null:asset_cls_code": 1,
        "unique:asset_cls_code": 2,
        "accepted_values:is_active": 2,
    },
    "validate_staged_securities": {
        "not_null:security_id": 1,
        "unique:security_id": 2,
        "not_null:asset_class_code": 1,
        "length:currency_iso": 2,
        "length:country_iso": 1,
        "uppercase:asset_class_code": 0,
        "equal_rowcount:*": 0,
    },
    "validate_class_map": {
        "not_null:src_asset_class_code": 1,
        "unique:src_asset_class_code": 1,
        "not_null:tgt_asset_class": 1,
        "not_null:tgt_asset_class_code": 1,
        "accepted_values:mapping_method": 0,
        # Two of the six classes use the fallback mapping.
        "max_share:mapping_method": 1,
    },
    "validate_strategy_map": {
        "not_null:security_id": 1,
        "unique:security_id": 1,
        "not_null:tgt_strategy_code": 1,
        "not_null:tgt_strategy_desc": 1,
        "accepted_values:strategy_mapping_method": 0,
    },
    "validate_mart": {
        "exists:SECURITY_ID": 0,
        "exists:CUSIP": 0,
        "exists:ISIN": 0,
        "exists:ASSET_CLASS_CODE": 0,
        "exists:ASSET_CLASS": 0,
        "exists:STRATEGY_CODE": 0,
        "exists:STRATEGY_DESCRIPTION": 0,
        "exists:SECURITY_TYPE": 0,
        "exists:STATUS": 0,
        "not_null:SECURITY_ID": 1,
        "unique:SECURITY_ID": 2,
        "not_null:SECURITY_NAME": 1,
        "not_null:ASSET_CLASS_CODE": 3,
        "not_null:SECURITY_TYPE": 0,
        "accepted_values:ASSET_CLASS_CODE": 1,
        "accepted_values:SECURITY_TYPE": 0,
        "accepted_values:STATUS": 0,
        "no_leakage:ASSET_CLASS": 2,
        # EQUITY twice, FIXED_INCOME, CASH_EQUIV and ALTERNATIVE.
        "no_leakage:SECURITY_TYPE": 5,
    },
    "reconcile_layers": {
        "mart_count_vs_source": 0,
        "mart_count_vs_staging": 0,
        "missing_in_mart": 1,
        "orphans_in_mart": 1,
    },
}
WARN_ONLY_CHECK = "map_asset_classes:expression:mapping_method"


@pytest.fixture
def faulty_book(spark):
    def make_table(schema, columns: str, rows: list[tuple]):
        return make_df(
            spark,
            schema,
            *(dict(zip(columns.split(), row, strict=True)) for row in rows),
        )

    return {
        "securities": make_table(schemas.SECURITIES, SECURITY_COLUMNS, SECURITIES),
        "asset_classes": make_table(schemas.ASSET_CLASSES, CLASS_COLUMNS, CLASSES),
        "security_classifications": make_table(
            schemas.SECURITY_CLASSIFICATIONS, "sec_id", [("a",), (None,), (None,)]
        ),
        "class_crosswalk": create_local_df(
            spark, CLASS_CROSSWALK_ROWS, schemas.CLASS_CROSSWALK
        ),
        "strategy_crosswalk": create_local_df(
            spark, STRATEGY_CROSSWALK_ROWS, schemas.STRATEGY_CROSSWALK
        ),
    }


def test_check_results_match_expected_during_and_after_build(
    spark, tmp_path, faulty_book
):
    expected = to_multiset(
        (
            suite,
            name,
            failures,
            "warn" if name == WARN_ONLY_CHECK else "fail" if failures else "pass",
        )
        for suite, counts in EXPECTED_FAILURES.items()
        for name, failures in counts.items()
    )
    assert expected.total() == 89
    in_build_df = build(
        faulty_book, Warehouse(spark, tmp_path), Options(), checks=get_checks_for_mode()
    )
    post_build_df = run_suite(
        open_build(Warehouse(spark, tmp_path)), get_checks_for_mode()
    )
    for results_df in (in_build_df, post_build_df):
        assert (
            to_multiset(results_df, "suite", "check_name", "failures", "status")
            == expected
        )


def test_row_checks_do_not_rescan_written_layers(
    spark, tmp_path, faulty_book, monkeypatch
):
    written_layers = (CLASS_MAP, STRATEGY_MAP, MART)
    shuffle_check_kinds = ("unique", "equal_rowcount", "orphan_keys")
    suite = [
        check
        for check in get_checks_for_mode()
        if check.relation in written_layers and check.kind not in shuffle_check_kinds
        # This check needs another scan to count and report its invalid values.
        if (check.kind, check.subject) != ("accepted_values", "ASSET_CLASS_CODE")
    ]
    check_run = CheckRun(suite)
    with monkeypatch.context() as patch:
        patch.setattr(check_run, "measure", lambda *_: None)
        layers = publish_layers(
            faulty_book, Warehouse(spark, tmp_path), Options(), inspection=check_run
        )
    with jobs_started(spark) as jobs:
        results_df = check_run.results(layers)
    assert not jobs and len(suite) == 41
    assert all(
        row.failures == EXPECTED_FAILURES[row.suite][row.check_name]
        for row in results_df.collect()
    )


@pytest.mark.parametrize("fails_on_the_data", [False, True])
def test_check_error_does_not_affect_write_or_other_checks(spark, fails_on_the_data):
    check_run = CheckRun(
        [
            checks.check_not_null("table", "code").named("sound"),
            checks.check_not_null("table", "absent").named("no such column"),
            checks.check_aggregate("table", "count(DISTINCT code)").named(
                "cannot be observed"
            ),
            checks.check_expression(
                "table", "int(code) > 0" if fails_on_the_data else "code >"
            ).named("broken"),
        ]
    )
    materialized_df = check_run.watch(
        "table",
        create_local_df(spark, [("x",), ("x",), (None,)], "code string"),
        materialize,
    )
    assert to_multiset(
        check_run.results({"table": materialized_df}),
        "check_name",
        "status",
        "failures",
    ) == to_multiset(
        [
            ("sound", "fail", 1),
            ("no such column", "error", None),
            ("cannot be observed", "fail", 1),
            ("broken", "error", None),
        ]
    )
