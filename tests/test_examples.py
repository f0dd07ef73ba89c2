"""Tests for the built-in jobs, using small synthetic inputs and hand-computed expected results.

Tables omitted from an example default to those in `tests.book`, or are empty. Each job's SQL spec is checked
against the same expected results, to catch mistakes shared by the job and its spec.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from secweave.queries.specs import load_sql_spec
from secweave.sources import schemas
from tests import book
from tests.book import timestamp_at_hour, message, make_security
from tests.support import to_multiset, connect_duckdb, find_job


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str
    where: str


EXAMPLES: dict[str, Example] = {}


def example(
    job: str,
    expected: list[tuple],
    columns: str = "*",
    where: str = "true",
    **tables: list[dict],
) -> None:
    EXAMPLES[job] = Example(tables, expected, columns, where)


def rows(columns: str | list[str], *values: tuple) -> list[dict]:
    column_names = columns.split() if isinstance(columns, str) else columns
    return [dict(zip(column_names, row, strict=True)) for row in values]


def datetime_at_hour(hour: int) -> datetime:
    return datetime(2026, 3, 1) + timedelta(hours=hour)


def make_class_crosswalk_rows(*entries: tuple) -> list[dict]:
    return rows(
        "src_asset_class_code tgt_asset_class tgt_asset_class_code mapping_priority",
        *entries,
    )


def make_taxonomy_rows(*edges: tuple) -> list[dict]:
    return rows("asset_cls_code parent_cls_code", *edges)


def make_classification_periods(*values: tuple) -> list[dict]:
    return rows(
        "sec_id classification_scheme classification_code effective_dt end_dt", *values
    )


def legacy(columns: str, *values: tuple) -> list[dict]:
    return [
        {"legacy_id": legacy_id, **row}
        for legacy_id, row in enumerate(rows(columns, *values), 1)
    ]


def results(columns: str, *values: tuple) -> list[dict]:
    defaults = {
        "run_id": 1,
        "book": "b",
        "run_ts": datetime_at_hour(0),
        "runner": "declared",
        "suite": "s",
        "check_name": "c",
    }
    return [defaults | row for row in rows(columns, *values)]


BOOK = {
    "asset_classes": [
        {**row, "asset_cls_name": row["asset_cls_code"]}
        for row in make_taxonomy_rows(*book.CLASSES)
    ],
    "class_crosswalk": rows(schemas.CLASS_CROSSWALK.names, *book.CLASS_CROSSWALK_ROWS),
    "strategy_crosswalk": rows(
        schemas.STRATEGY_CROSSWALK.names, *book.STRATEGY_CROSSWALK_ROWS
    ),
}

# Data quality reports.

NAMED_CHECKS = results(
    "runner check_name category status",
    ("declared", "not_null_then_UNIQUE", None, "pass"),
    ("declared", "unique_id", None, "warn"),
    ("declared", "unique_code", None, None),
    ("declared", "notXnull", None, "passed"),
    ("declared", "expression_reconciliation", None, "passed"),
    ("declared", "unique_kept", "Own", "PASS"),
    ("expectation", "unique_other", None, "failed"),
)
example(
    "categorize_checks",
    [("Uniqueness",)] * 3 + [("Other",), ("Reconciliation",), ("Own",), ("Other",)],
    "category",
    check_results=NAMED_CHECKS,
)
example(
    "summarize_categories",
    [
        (1, "Other", 1, 1, 2, 50),
        (1, "Own", 0, 1, 1, 0),
        (1, "Reconciliation", 1, 0, 1, 100),
        (1, "Uniqueness", 1, 2, 3, Decimal("33.3")),
    ],
    check_results=NAMED_CHECKS,
)
example(
    "summarize_suites",
    [
        (1, "s", 2, 0, 1, 0, 3, "PASSED"),
        (1, "S", 0, 2, 0, 0, 2, "FAILED"),
        (2, "s", 0, 0, 0, 2, 2, "FAILED"),
    ],
    check_results=results(
        "run_id suite status",
        *((1, "s", status) for status in ("pass", "passed", "warn")),
        *((1, "S", status) for status in ("fail", "failed")),
        *((2, "s", status) for status in ("skipped", None)),
    ),
)
example(
    "pass_rate_trend",
    [
        (9, Decimal("33.3"), None),
        (2, Decimal("66.7"), Decimal("33.4")),
        (3, 0, Decimal("-66.7")),
        (4, 100, None),
    ],
    "run_id, pass_rate, rate_change",
    check_results=results(
        "book run_ts run_id status",
        *(("b", datetime_at_hour(0), 9, status) for status in ("pass", "fail", None)),
        *(("b", datetime_at_hour(1), 2, status) for status in ("pass", "pass", "warn")),
        ("b", datetime_at_hour(1), 3, "error"),
        ("other", datetime_at_hour(2), 4, "passed"),
    ),
)
example(
    "check_regressions",
    [
        ("broke", 2, 3, "good", "bad"),
        ("gone", 2, 3, "bad", "absent"),
        ("new", 2, 3, "absent", "good"),
    ],
    "* EXCLUDE (book, suite)",
    check_results=results(
        "book run_id check_name status",
        ("b", 1, "steady", "fail"),
        *(
            ("b", 2, *check)
            for check in [("steady", "pass"), ("broke", "pass"), ("gone", "warn")]
        ),
        *(
            ("b", 3, *check)
            for check in [
                ("steady", "passed"),
                ("broke", "pass"),
                ("broke", None),
                ("new", "pass"),
            ]
        ),
        ("once", 4, "broke", "fail"),
    ),
)

# Crosswalks.

example(
    "class_mapping_candidates",
    [
        ("HOME", 1, "SHARES", "DIRECT", "EQD", "Home shares", 50),
        ("HOME", 2, "SHARES", "DIRECT", "EQLG", "Large shares", None),
        ("TWICE", 1, "SHARES", "PARENT_ROLLUP", "EQI", "World shares", 1),
        ("TWICE", 2, "DEBT", "FALLBACK", "OTHR", "Other / Unclassified", 99),
        ("BLANK", 1, "SHARES", "DIRECT", None, None, 1),
    ],
    where="src_asset_class_code IN ('HOME', 'TWICE', 'BLANK', 'ORPHAN')",
)
example(
    "rank_default_strategies",
    [
        ("EQD", 1, "T1", 2),
        ("EQD", 2, "T2", 0),
        ("EQD", 3, "T9", 0),
        ("EQI", 1, "T3", 0),
        ("OTHR", 1, "T8", 1),
    ],
    "tgt_asset_class_code, default_rank, tgt_strategy_code, securities_defaulted",
    securities=[
        *(make_security(sec_id, "HOME") for sec_id in "aab"),
        make_security("c", "HOME", "VALUE"),
        make_security("d", "DEBT"),
    ],
)
example(
    "unmapped_code_worklist",
    [
        ("class", "DEBT", 2, 1, 3, True),
        ("class", None, 1, 0, None, False),
        ("strategy", "", 1, 0, None, False),
    ],
    securities=[
        make_security("a", "debt", "VALUE", mkt_cap_amt="1", status_flag="A"),
        make_security("a", "DEBT", "value", mkt_cap_amt="2"),
        make_security("b", None, " "),
    ],
)
example(
    "mapping_coverage",
    [("DIRECT", 3, 6, 0.75), ("NONE", 1, None, 0.25), ("ALL", 4, 6, 1.0)],
    "l1_method, row_count, market_cap, share",
    "security_type = 'ALL' AND l2_method = 'ALL'",
    securities=[
        *(make_security(sec_id, "HOME", mkt_cap_amt="2") for sec_id in "aab"),
        make_security("c", "?", sec_type_code="EQ"),
    ],
)
MANY_IDS = [f"id{i}" for i in range(30)]
example(
    "mapping_audit_sample",
    [
        ("NONE", "NONE", "FALLBACK", 1, "alone", 1),
        *(
            ("EQD", "DIRECT", "ASSET_CLASS_DEFAULT", rank, sec_id, 30)
            for rank, sec_id in enumerate(
                sorted(MANY_IDS, key=lambda sec_id: sha256(sec_id.encode()).digest())[
                    :25
                ],
                1,
            )
        ),
    ],
    securities=[
        *(make_security(sec_id, "HOME") for sec_id in [*MANY_IDS, *MANY_IDS, None]),
        make_security("alone", "?"),
    ],
)
example(
    "crosswalk_audit",
    [
        ("home", "bad_key", 1),
        (None, "bad_key", 1),
        ("NOWHERE", "unused", 1),
        ("NOWHERE", "invalid_class", 1),
        ("JUNK", "tie", 2),
        *(
            ("BLANK", fault, 2)
            for fault in ("null_target", "null_priority", "repeated")
        ),
    ],
    "* EXCLUDE (crosswalk)",
    class_crosswalk=make_class_crosswalk_rows(
        *((code, "x", "EQD", 1) for code in ("home", None, "JUNK", "HOME")),
        *(("HOME", label, "EQD", 2) for label in "yz"),
        ("NOWHERE", "x", "eqd", 1),
        ("JUNK", "y", "EQD", 1),
        *[("BLANK", None, None, None)] * 2,
    ),
    strategy_crosswalk=[],
)
REVISED_CLASS_CROSSWALK = make_class_crosswalk_rows(
    ("SHARES", "Renamed", "EQI", 1),
    ("SMALL", "Small", "EQI", 1),
    ("JUNK", "Bonds", "FIC", 1),
)
example(
    "crosswalk_change_impact",
    [
        ("a", "HOME", "EQD", "EQI", "T1", "T3", "DIRECT", "PARENT_ROLLUP"),
        ("c", "JUNK", "FIHY", "FIC", "T2", "T2", "DIRECT", "DIRECT"),
    ],
    securities=[
        *(make_security(sec_id, "HOME") for sec_id in ("a", "a", None)),
        make_security("b", "SMALL"),
    ]
    + [make_security("c", "JUNK", "GROWTH")],
    class_crosswalk_revised=REVISED_CLASS_CROSSWALK,
)
example(
    "crosswalk_revision_diff",
    [("SHARES", "relabelled"), ("SMALL", "added"), ("JUNK", "retargeted")]
    + [(code, "removed") for code in ("HOME", "BLANK", "debt", "ORPHAN")],
    "src_asset_class_code, change",
    class_crosswalk_revised=REVISED_CLASS_CROSSWALK,
)
example(
    "strategy_class_conflicts",
    [("b", "GROWTH", "FIHY", "T2", "EQD")],
    securities=[
        make_security(*row, "GROWTH")
        for row in [("a", "HOME"), ("b", "JUNK"), (None, "JUNK"), ("c", "BLANK")]
    ],
)

# Asset class taxonomy.

MALFORMED_TAXONOMY = make_taxonomy_rows(
    ("R", None),
    ("a ", "r"),
    ("B", "A"),
    ("B", "R"),
    ("B", "R"),
    ("X", "Y"),
    ("Y", "X"),
    (" ", "R"),
)
example(
    "taxonomy_closure",
    [
        *((code, code, 0) for code in "RABXY"),
        *((*pair, 1) for pair in ("AR", "BA", "BR", "XY", "YX")),
    ],
    asset_classes=MALFORMED_TAXONOMY,
)
example(
    "taxonomy_subtree_totals",
    [
        ("R", 3, 0, 2, 10),
        ("A", 2, 0, 2, 10),
        ("B", 1, 2, 2, 10),
        ("X", 2, 1, 1, None),
        ("Y", 2, 0, 1, None),
    ],
    asset_classes=MALFORMED_TAXONOMY,
    securities=[make_security("a", "b", mkt_cap_amt="5")] * 2
    + [make_security("c", "X")],
)
example(
    "taxonomy_unreachable",
    [
        ("X", "in_cycle", 0),
        ("U", "below_cycle", 2),
        ("M", "missing_parent", 0),
        ("N", "below_missing_parent", 0),
    ],
    asset_classes=make_taxonomy_rows(
        ("R", None),
        ("X", "X"),
        ("X", "GONE"),
        ("U", "X"),
        ("U", "M"),
        ("M", "GONE"),
        ("N", "M"),
    ),
    securities=[make_security("a", "u")] * 2,
)
example(
    "taxonomy_consistency_check",
    [("A", "active_under_inactive", 2, 2), ("S", "null_path", 1, 1)]
    + [
        ("B", fault, 2, 3) for fault in ("level_mismatch", "several_roots", "null_path")
    ],
    asset_classes=rows(
        "asset_cls_code parent_cls_code asset_cls_name hierarchy_level is_active",
        ("R", None, "r", "1", "N"),
        ("S", "", None, "1", "Y"),
        ("A", "R", "a", "2", "Y"),
        ("B", "A", "b", "3", "Y"),
        ("B", "S", "b", "3", "Y"),
    ),
)
example(
    "map_nearest_ancestor",
    [
        ("SMALL", "EQD", "ANCESTOR", "HOME", 1),
        ("BLANK", None, "DIRECT", "BLANK", 0),
        ("ORPHAN", "CASH", "DIRECT", "ORPHAN", 0),
        ("DEBT", "OTHR", "FALLBACK", None, None),
    ],
    where="asset_class_code IN ('SMALL', 'BLANK', 'ORPHAN', 'DEBT')",
)

# Change history and point-in-time lookups.

example(
    "security_attribute_history",
    [
        (1, "HOME", datetime_at_hour(1), datetime_at_hour(4)),
        (2, "JUNK", datetime_at_hour(4), datetime_at_hour(6)),
        (3, "HOME", datetime_at_hour(6), None),
    ],
    "version, asset_class_code, valid_from, valid_to",
    securities=[make_security("a", "home", modify_ts=timestamp_at_hour(2))],
    security_updates=[
        message(9, "a", 1),
        message(1, "a", 4, "DEBT"),
        *[message(2, "a", 4, "JUNK")] * 2,
    ]
    + [message(3, "a", 6), message(4, "a", None, "DEBT"), message(5, None, 7)],
)
example(
    "price_jump_check",
    [(3, 10, 15, 1.5), (5, 20, 10, 0.5)],
    "update_id, previous_price, latest_price, ratio",
    security_updates=[
        message(update_id, "a", hour, price_amt=price)
        for update_id, hour, price in [
            (9, 1, "10"),
            (2, 2, "0"),
            (3, 3, "15"),
            (3, 3, "15"),
            (4, 3, "20"),
            (5, 4, "10"),
        ]
    ],
)
OVERLAPPING_PERIODS = make_classification_periods(
    ("a", "house ", "old", "2025-01-01", None),
    ("a", "HOUSE", "z", "2025-06-01", "junk"),
    ("a", "HOUSE", "b", "2025-06-01", "2026-03-02"),
    ("a", "TRADE5", "007", "2025-12-31", None),
    ("a", "RISKBAND", "ended", "2025-01-01", "2025-12-31"),
    (None, "HOUSE", "nobody", "2025-01-01", None),
)
example(
    "classifications_as_of",
    [
        ("a", "HOUSE", "B", date(2025, 6, 1), date(2026, 3, 2)),
        ("a", "TRADE5", "007", date(2025, 12, 31), None),
    ],
    security_classifications=OVERLAPPING_PERIODS,
)
example(
    "classify_updates_as_of",
    [
        (1, "B", "007", None),
        (2, "Z", "007", None),
        (3, None, None, None),
        (4, None, None, None),
    ],
    "update_id, house_code, trade_code, risk_code",
    security_classifications=OVERLAPPING_PERIODS * 2,
    security_updates=[
        *[message(1, "a", 23)] * 2,
        message(2, "a", 24),
        message(3, "a", None),
        message(4, None, 1),
    ],
)
example(
    "classification_period_faults",
    [
        ("INSIDE", "overlap", None),
        ("LATE", "gap", 3),
        ("EMPTY", "inverted", None),
        ("AFTER_OPEN", "overlap", None),
    ],
    "classification_code, fault, gap_days",
    security_classifications=make_classification_periods(
        *[("a", "S", "LONG", "2025-01-01", "2025-01-20")] * 2,
        ("a", "S", "INSIDE", "2025-01-02", "2025-01-05"),
        ("a", "S", "NEXT", "2025-01-20", "2025-01-25"),
        ("a", "S", "EMPTY", "2025-01-26", "2025-01-26"),
        ("a", "S", "LATE", "2025-01-28", None),
        ("a", "S", "AFTER_OPEN", "2025-09-01", "2025-09-02"),
    ),
)
example(
    "derive_scheme_crosswalk",
    [
        ("P", "1", "Q", "X", 1, 2, 0.5),
        ("Q", "X", "P", "1", 1, 1, 1.0),
        ("Q", "Y", "P", "1", 1, 1, 1.0),
    ],
    security_classifications=make_classification_periods(
        *((*entry, "2025-01-01", None) for entry in ("aP1", "aQY", "bP1", "bQX", "cP1"))
    ),
)

# Legacy platform reconciliation and deduplication.

example(
    "legacy_key_reconciliation",
    [
        ("b", "count_differs", 2, 1),
        ("c", "missing_in_legacy", 1, 0),
        ("C", "missing_in_mart", 0, 1),
    ]
    + [(None, "null_id", 1, 1)],
    securities=[make_security(sec_id) for sec_id in [*"abbc", None]],
    legacy_securities=legacy("security_id", ("a",), ("b",), ("C",), (None,)),
)
example(
    "legacy_field_breaks",
    [
        ("a", "isin", "only_legacy", None, "X"),
        ("b", "price", "differs", "1.000000", "1.010001"),
        ("b", "maturity_date", "only_mart", "2030-01-02", None),
    ],
    securities=[
        make_security("a", cusip_num="ab ", price_amt="1"),
        make_security("b", price_amt="1", maturity_dt="2030-01-02"),
    ]
    + [make_security("twice")] * 2,
    legacy_securities=legacy(
        "security_id cusip isin price status",
        ("a", " Ab", "x", Decimal("1.01"), "u"),
        ("b", " ", None, Decimal("1.010001"), "U"),
        ("twice", "differs", None, None, "A"),
    ),
)
example(
    "legacy_control_totals",
    [
        ("EQD", "USD", 2, 2, 2, Decimal("2.02"), True),
        ("", "", 1, 1, 0, Decimal("0.02"), False),
    ]
    + [("CASH", "", 0, 1, 0, 0, False)],
    securities=[make_security("a", "HOME", currency_code="usd", price_amt="1")] * 2
    + [make_security("b")],
    legacy_securities=legacy(
        "asset_class_code base_currency price",
        ("eqd", "USD ", Decimal("2.02")),
        ("EQD", "USD", None),
        (" ", None, Decimal("0.02")),
        ("CASH", None, None),
    ),
)
example(
    "legacy_class_disagreements",
    [("HOME", "DIRECT", "EQD", "CASH", 2, 3)],
    securities=[
        *(make_security(sec_id, "HOME") for sec_id in "aabc"),
        *(make_security(sec_id, "JUNK") for sec_id in "de"),
    ],
    legacy_securities=legacy(
        "security_id asset_class_code",
        *zip("abcde", ["cash", "CASH", "EQD", "CASH", "FIHY"]),
    ),
)
RELATED_SECURITIES = rows(
    "sec_id cusip_num isin_code sec_name issuer_name modify_ts",
    ("c", "CUSIP0001", None, "Old name", "Zed", timestamp_at_hour(1)),
    ("b", "cusip0001", "ISIN00000001", "", "Abe", timestamp_at_hour(1)),
    ("a", "999999999", "ISIN00000001", "New name", None, timestamp_at_hour(2)),
    ("a", "999999999", "ISIN00000001", "Undated", None, None),
    ("d", "999999999", "ISIN00000002", None, None, None),
    ("e", "CUSIP0002", None, None, None, None),
    (None, "CUSIP0002", "ISIN00000002", None, None, None),
)
example(
    "legacy_identifier_match",
    [
        (1, "c", "ID"),
        (2, "d", "ISIN"),
        (3, "e", "CUSIP"),
        (4, None, "AMBIGUOUS"),
        (5, None, "NONE"),
    ],
    securities=RELATED_SECURITIES,
    legacy_securities=legacy(
        "security_id isin cusip",
        ("c", "ISIN00000002", None),
        ("C", " isin00000002", "CUSIP0002"),
        (None, "ISIN00000001", "CUSIP0002"),
        (None, None, "CUSIP0001"),
        (None, None, "999999999"),
    ),
)
example(
    "security_identity_clusters",
    [*((sec_id, "a", 3) for sec_id in "abc"), ("d", "d", 1), ("e", "e", 1)],
    securities=RELATED_SECURITIES,
)
example(
    "golden_security_records",
    [
        ("a", 3, 4, "CUSIP0001", "ISIN00000001", None, "New name", "Abe", None),
        ("d", 1, 1, None, "ISIN00000002", None, None, None, None),
        ("e", 1, 1, "CUSIP0002", None, None, None, None, None),
    ],
    securities=RELATED_SECURITIES,
)

# Diagnostics.

example(
    "publish_with_quarantine",
    [
        ("good", "published", None),
        (None, "quarantine", "null_id"),
        *[("twice", "quarantine", "repeated_id")] * 2,
    ]
    + [
        (reason, "quarantine", reason)
        for reason in ("null_name", "null_class", "invalid_class", "empty_cusip")
    ],
    "security_id, destination, reason",
    securities=rows(
        "sec_id sec_name asset_cls_code cusip_num",
        ("good", "", "HOME", None),
        (None, None, "HOME", None),
        ("twice", "n", "HOME", None),
        ("twice", None, "HOME", None),
        ("null_name", None, "?", " "),
        ("null_class", "n", "BLANK", " "),
        ("invalid_class", "n", "JUNK", " "),
        ("empty_cusip", "n", "HOME", " "),
    ),
    class_crosswalk=make_class_crosswalk_rows(
        ("HOME", "Home", "EQD", 1),
        ("BLANK", None, "bad", 1),
        ("JUNK", "Junk", "bad", 1),
    ),
)
example(
    "duplicate_security_ids",
    [("a", 2, 1, ""), ("b", 3, 2, "sec_name,asset_cls_code")],
    securities=[make_security(sec_id, "X") for sec_id in [*"aAabb", None, None]]
    + [make_security("b", "x", sec_name="")],
)
example(
    "invalid_value_report",
    [
        ("securities", "status_flag", "a", 2),
        ("asset_classes", "is_active", "", 1),
        ("stage_securities", "country_iso", "USA", 2),
        ("securities_mart", "ASSET_CLASS_CODE", "eqd", 2),
    ],
    securities=[
        make_security(
            "a", "R", status_flag="a", currency_code=" us😀", country_code="usa"
        )
    ]
    * 2
    + [make_security("b")],
    asset_classes=rows("asset_cls_code is_active", ("R", "")),
    class_crosswalk=make_class_crosswalk_rows(("R", "x", "eqd", 1)),
)
example(
    "mart_width_violations",
    [
        ("SECURITY_ID", 50, 51, 1, 0),
        ("COUNTRY_CODE", 2, 3, 1, 1),
        ("ISIN", 12, None, 0, 0),
    ],
    where="column_name IN ('SECURITY_ID', 'COUNTRY_CODE', 'ISIN')",
    securities=rows(
        "sec_id country_code", ("x" * 51, "USA"), ("😀" * 50, "😀😀"), ("", " ")
    ),
)
example(
    "dangling_references",
    [
        ("security_class", "LOST", 2),
        ("class_parent", "GONE", 1),
        ("classified_security", "A", 1),
    ],
    securities=[
        make_security("a", code) for code in ("lost", " LOST", "orphan", " ", None)
    ],
    security_classifications=rows("sec_id", ("a",), ("A",), (None,)),
)
example(
    "repair_cusips",
    [
        ("short", "1234566", "001234566", "zero_padded"),
        (None, "1.23E+06", "001234566", "from_isin"),
        ("bad", "1234567", None, "unrepaired"),
        ("zero", "0", None, "unrepaired"),
    ],
    securities=rows(
        "sec_id cusip_num isin_code",
        ("valid", "001234566", None),
        ("blank", " ", "US0012345668"),
        ("short", "1234566", "US0012345668"),
        (None, "1.23e+06", "US0012345668"),
        ("bad", "1234567", "US0012345669"),
        ("zero", "0", None),
    ),
)
example(
    "profile_source_columns",
    [
        ("sec_id", 7, 1, 2, 4, 0, 2, "B", 2),
        ("sec_name", 7, 7, 0, 0, None, None, None, None),
    ],
    where="column_name IN ('sec_id', 'sec_name')",
    securities=[
        make_security(sec_id) for sec_id in ("a😀", "a😀", "B", "B", "", "\u3000", None)
    ],
)
example(
    "price_staleness",
    [
        ("future", 1, -1),
        ("fresh", 2, 5),
        ("stale", 2, 30),
        ("very_stale", 1, 31),
        ("unpriced", 1, 1),
    ]
    + [("undated", 1, None)],
    "bucket, row_count, max_age_days",
    securities=rows(
        "status_flag price_amt price_dt",
        *(
            ("A", "1", str(date(2026, 3, 2) - timedelta(age_days)))
            for age_days in (-1, 0, 5, 6, 30, 31)
        ),
        ("A", "0", "2026-03-01"),
        ("A", "1", "junk"),
        ("I", "1", "2026-03-01"),
    ),
)
example(
    "resent_feed_files",
    [("a", "z"), ("b", "z")],
    "file_name, first_file_name",
    feed_files=rows(
        "file_name feed delivered_at content",
        *(
            (file_name, "securities", datetime_at_hour(hour), "h\n1")
            for file_name, hour in [("z", 1), ("a", 2), ("b", 2)]
        ),
        ("other_feed", "asset_classes", datetime_at_hour(3), "h\n1"),
        *(
            (file_name, "securities", datetime_at_hour(4), "h")
            for file_name in ("bare", "bare_again")
        ),
    ),
)


def write_tables(job: str, sample_dir: Path, data_dir: Path) -> Path:
    tables = BOOK | EXAMPLES[job].tables
    for sample_path in sample_dir.glob("*.parquet"):
        pq.write_table(
            pa.Table.from_pylist(
                tables.get(sample_path.stem, []), pq.read_schema(sample_path)
            ),
            data_dir / sample_path.name,
        )
    return data_dir


def assert_matches_example(job: str, data_dir: Path, result: pa.Table) -> None:
    with connect_duckdb(data_dir) as connection:
        actual = (
            connection.from_arrow(result)
            .filter(EXAMPLES[job].where)
            .project(EXAMPLES[job].columns)
        )
        assert to_multiset(actual.fetchall()) == to_multiset(EXAMPLES[job].expected)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Return a future per selected job. Jobs run concurrently because one small job cannot saturate the cores."""

    def run_and_verify(job: str, data_dir: Path) -> None:
        write_tables(job, data_root / "sf0.001", data_dir)
        assert_matches_example(
            job, data_dir, find_job(job)(spark, str(data_dir)).toArrow()
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(run_and_verify, job, tmp_path_factory.mktemp(job))
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(outcomes, job):
    outcomes[job].result()


@pytest.mark.parametrize("job", EXAMPLES)
def test_sql_spec_returns_expected_rows(data_root, tmp_path, job):
    with connect_duckdb(
        write_tables(job, data_root / "sf0.001", tmp_path)
    ) as connection:
        assert_matches_example(
            job, tmp_path, connection.sql(load_sql_spec(job)).to_arrow_table()
        )
