"""Standard data quality checks for the conversion: 30 declared tests, and 59 expectations in seven suites.

Declared tests validate keys and codes on every build. Expectations validate each layer in more detail.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from secweave.plans import target
from secweave.quality.checks import (
    Check,
    check_accepted_values,
    check_column_exists,
    check_expression,
    check_length,
    check_max_ratio,
    check_no_leakage,
    check_not_empty,
    check_not_null,
    check_row_count_between,
    check_unique,
    check_uppercase,
    reconcile_missing_keys,
    reconcile_orphan_keys,
    reconcile_row_counts,
)

DECLARED_SUITE = "run_declared_tests"

RAW_SECURITIES = "securities"
RAW_CLASSES = "asset_classes"
RAW_CLASSIFICATIONS = "security_classifications"
STAGED_SECURITIES = "stage_securities"
STAGED_CLASSES = "stage_asset_classes"
CLASS_MAP = "map_asset_classes"
STRATEGY_MAP = "map_strategies"
MART = "securities_mart"

# Tags used to select the checks on each relation.
RELATION_TAGS = {
    RAW_SECURITIES: ("source",),
    RAW_CLASSES: ("source",),
    RAW_CLASSIFICATIONS: ("source",),
    STAGED_SECURITIES: ("staging",),
    STAGED_CLASSES: ("staging",),
    CLASS_MAP: ("mapping", "crosswalk"),
    STRATEGY_MAP: ("mapping", "crosswalk"),
    MART: ("mart", "critical"),
}

KEYS = {
    RAW_SECURITIES: "sec_id",
    RAW_CLASSES: "asset_cls_code",
    STAGED_SECURITIES: "security_id",
    STAGED_CLASSES: "asset_class_code",
    CLASS_MAP: "src_asset_class_code",
    STRATEGY_MAP: "security_id",
    MART: "SECURITY_ID",
}

# Substrings of source codes and column names that must not leak into the mart, keyed by mart column.
SOURCE_LEAKAGE_PATTERNS = {
    "ASSET_CLASS": ("EQ_DOM", "FI_GOV", "ALT_HF", "sec_", "cls_"),
    "SECURITY_TYPE": ("EQ", "FI", "ALT", "BOND", "STK"),
}

# Minimum and maximum expected row count of the security master.
EXPECTED_VOLUME = (1, 100_000)
MAX_FALLBACK_SHARE = 0.2


def _build_suite(name: str, *checks: Check | Iterable[Check]) -> list[Check]:
    flat_checks = [
        check
        for entry in checks
        for check in ([entry] if isinstance(entry, Check) else entry)
    ]
    return [
        replace(check, suite=name).tagged(*RELATION_TAGS[check.relation])
        for check in flat_checks
    ]


def _column_exists_checks(relation: str, columns: str) -> list[Check]:
    return [check_column_exists(relation, column) for column in columns.split()]


def _not_null_checks(relation: str, columns: str) -> list[Check]:
    return [check_not_null(relation, column) for column in columns.split()]


def _primary_key_checks(relation: str, mode: str = "surplus") -> list[Check]:
    return [
        check_not_null(relation, KEYS[relation]),
        check_unique(relation, KEYS[relation], mode),
    ]


def _target_code_checks() -> list[Check]:
    return [
        check_accepted_values(MART, "ASSET_CLASS_CODE", target.ASSET_CLASS_CODES),
        check_accepted_values(MART, "SECURITY_TYPE", target.SECURITY_TYPES),
        check_accepted_values(MART, "STATUS", target.STATUSES),
    ]


def declared_tests() -> list[Check]:
    """Return the tests that run after every build."""
    cross_layer_checks = {
        "referential": check_expression(
            MART, "ASSET_CLASS_CODE IS NOT NULL", "ASSET_CLASS_CODE"
        ),
        "completeness": check_expression(
            CLASS_MAP, f"mapping_method <> '{target.FALLBACK}'", "mapping_method"
        ).as_warning(),
        "reconciliation": reconcile_row_counts(MART, STAGED_SECURITIES),
    }
    return _build_suite(
        DECLARED_SUITE,
        *(
            _primary_key_checks(relation, "keys")
            for relation in KEYS
            if relation != STRATEGY_MAP
        ),
        _not_null_checks(RAW_CLASSIFICATIONS, "sec_id"),
        _not_null_checks(STAGED_SECURITIES, "asset_class_code"),
        _not_null_checks(STAGED_CLASSES, "asset_class_name"),
        _not_null_checks(CLASS_MAP, "tgt_asset_class tgt_asset_class_code"),
        _not_null_checks(
            MART, "SECURITY_NAME ASSET_CLASS_CODE ASSET_CLASS SECURITY_TYPE"
        ),
        _target_code_checks(),
        check_accepted_values(CLASS_MAP, "mapping_method", target.CLASS_METHODS),
        check_accepted_values(MART, "_L1_MAPPING_METHOD", target.CLASS_METHODS),
        check_not_empty(MART, "CUSIP"),
        (
            check.tagged("data_quality", tag)
            for tag, check in cross_layer_checks.items()
        ),
    )


def raw_securities_checks(
    row_count_range: tuple[int, int] = EXPECTED_VOLUME,
) -> list[Check]:
    """Return checks on the raw security master's columns, primary key, row count and status flags."""
    return _build_suite(
        "validate_raw_securities",
        _column_exists_checks(
            RAW_SECURITIES,
            "sec_id sec_name asset_cls_code cusip_num isin_code sub_asset_cls_code status_flag",
        ),
        _primary_key_checks(RAW_SECURITIES),
        check_row_count_between(RAW_SECURITIES, *row_count_range),
        check_accepted_values(RAW_SECURITIES, "status_flag", ("A", "I")),
    )


def raw_classes_checks() -> list[Check]:
    """Return checks on the raw taxonomy's columns, primary key and active flags."""
    return _build_suite(
        "validate_raw_classes",
        _column_exists_checks(
            RAW_CLASSES, "asset_cls_code asset_cls_name parent_cls_code hierarchy_level"
        ),
        _primary_key_checks(RAW_CLASSES),
        check_accepted_values(RAW_CLASSES, "is_active", ("Y", "N")),
    )


def staged_securities_checks() -> list[Check]:
    """Return checks on the staged securities' primary key, asset class, code formats and row count."""
    return _build_suite(
        "validate_staged_securities",
        _primary_key_checks(STAGED_SECURITIES),
        _not_null_checks(STAGED_SECURITIES, "asset_class_code"),
        check_length(STAGED_SECURITIES, "currency_iso", 3).described(
            "A currency is a three-letter ISO 4217 code."
        ),
        check_length(STAGED_SECURITIES, "country_iso", 2).described(
            "A country is a two-letter ISO 3166 code."
        ),
        check_uppercase(STAGED_SECURITIES, "asset_class_code").described(
            "Class codes are matched in upper case."
        ),
        reconcile_row_counts(STAGED_SECURITIES, RAW_SECURITIES),
    )


def class_map_checks() -> list[Check]:
    """Return checks that each class maps to one non-null target and the fallback rate is within its threshold."""
    return _build_suite(
        "validate_class_map",
        _primary_key_checks(CLASS_MAP),
        _not_null_checks(CLASS_MAP, "tgt_asset_class tgt_asset_class_code"),
        check_accepted_values(CLASS_MAP, "mapping_method", target.CLASS_METHODS),
        check_max_ratio(
            CLASS_MAP,
            f"mapping_method = '{target.FALLBACK}'",
            MAX_FALLBACK_SHARE,
            "mapping_method",
        ).described(
            f"At most {MAX_FALLBACK_SHARE:.0%} of the classes fall back; more means gaps in the crosswalk."
        ),
    )


def strategy_map_checks() -> list[Check]:
    """Return checks that each security has one non-null strategy and a valid mapping method."""
    return _build_suite(
        "validate_strategy_map",
        _primary_key_checks(STRATEGY_MAP),
        _not_null_checks(STRATEGY_MAP, "tgt_strategy_code tgt_strategy_desc"),
        check_accepted_values(
            STRATEGY_MAP, "strategy_mapping_method", target.STRATEGY_METHODS
        ),
    )


def mart_checks() -> list[Check]:
    """Return checks that the mart has the target columns and codes, with no leaked source codes."""
    return _build_suite(
        "validate_mart",
        _column_exists_checks(
            MART,
            "SECURITY_ID CUSIP ISIN ASSET_CLASS_CODE ASSET_CLASS STRATEGY_CODE STRATEGY_DESCRIPTION "
            "SECURITY_TYPE STATUS",
        ),
        _primary_key_checks(MART),
        _not_null_checks(MART, "SECURITY_NAME ASSET_CLASS_CODE SECURITY_TYPE"),
        _target_code_checks(),
        (
            check_no_leakage(MART, column, patterns)
            for column, patterns in SOURCE_LEAKAGE_PATTERNS.items()
        ),
    )


def reconciliation_checks() -> list[Check]:
    """Return checks that the mart has no missing, duplicated or orphaned securities."""
    key_args = (RAW_SECURITIES, KEYS[RAW_SECURITIES], MART, KEYS[MART])
    return _build_suite(
        "reconcile_layers",
        reconcile_row_counts(MART, RAW_SECURITIES).named("mart_count_vs_source"),
        reconcile_row_counts(MART, STAGED_SECURITIES).named("mart_count_vs_staging"),
        reconcile_missing_keys(*key_args)
        .named("missing_in_mart")
        .described("Every source security is in the mart."),
        reconcile_orphan_keys(*key_args)
        .named("orphans_in_mart")
        .described("Every mart row has a source security."),
    )


def expectations(row_count_range: tuple[int, int] = EXPECTED_VOLUME) -> list[Check]:
    """Return the checks from all seven expectation suites."""
    return [
        *raw_securities_checks(row_count_range),
        *raw_classes_checks(),
        *staged_securities_checks(),
        *class_map_checks(),
        *strategy_map_checks(),
        *mart_checks(),
        *reconciliation_checks(),
    ]
