"""Run checks from a user-maintained rule catalog table with one rule per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from secweave.quality import checks
from secweave.quality.checks import Check, Outcome
from secweave.quality.runner import run_suite

_CHECKED_RELATION = "checked"


def _required(rule: Row, field: str) -> object:
    if rule[field] is None:
        raise ValueError(f"The rule has no {field}")
    return rule[field]


def _texts(rule: Row) -> list[str]:
    return [text for text in _required(rule, "texts") if text is not None]


RULE_KINDS: dict[str, Callable[[str, Row], Check]] = {
    "not_null": lambda column, _: checks.check_not_null(_CHECKED_RELATION, column),
    "unique": lambda column, _: checks.check_unique(_CHECKED_RELATION, column),
    "not_empty": lambda column, _: checks.check_not_empty(_CHECKED_RELATION, column),
    "uppercase": lambda column, _: checks.check_uppercase(_CHECKED_RELATION, column),
    "length": lambda column, rule: checks.check_length(
        _CHECKED_RELATION, column, _required(rule, "expected_length")
    ),
    "accepted": lambda column, rule: checks.check_accepted_values(
        _CHECKED_RELATION, column, _texts(rule), mode="rows"
    ),
    "forbidden": lambda column, rule: checks.check_no_leakage(
        _CHECKED_RELATION, column, _texts(rule)
    ),
}


def run_rule_catalog(
    rules: DataFrame, df: DataFrame, tag: str | None = None
) -> DataFrame:
    """Apply the rules to `df`, optionally filtered by `tag`, and return each rule's status and failure count.

    A rule passes when its ratio of failures to rows is at most `max_share`. Rules that are incomplete
    or reference an unknown column or kind get the status `error`. Rules are hand-written configuration,
    so they are collected to the driver and compiled into expressions that share a scan.
    """
    selected_df = rules if tag is None else rules.filter(F.array_contains("tags", tag))
    results_df = run_suite(
        {_CHECKED_RELATION: df},
        [
            _rule_to_check(rule).named(str(rule.rule_id))
            for rule in selected_df.collect()
        ],
    )
    return results_df.select(
        F.col("check_name").cast("bigint").alias("rule_id"),
        "status",
        "failures",
        "observed",
    )


def _rule_to_check(rule: Row) -> Check:
    try:
        if rule.kind not in RULE_KINDS:
            raise ValueError(f"There is no kind of rule called {rule.kind!r}")
        check = RULE_KINDS[rule.kind](_required(rule, "column_name"), rule).tolerating(
            rule.max_share or 0.0
        )
    except ValueError as error:
        return _broken_rule_check(error)
    return check.as_warning() if rule.severity == "warn" else check


def _broken_rule_check(error: ValueError) -> Check:
    def evaluate() -> Outcome:
        raise error

    return Check(_CHECKED_RELATION, "broken_rule", "*", "Other", (), evaluate)
