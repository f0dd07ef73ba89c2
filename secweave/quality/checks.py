"""Data quality check definitions. Each check declares its metrics and how to evaluate them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from secweave.functions.text import contains_any, is_blank
from secweave.quality.metrics import (
    Aggregate,
    Metric,
    Scalar,
    Schema,
    UnmatchedRows,
    ColumnValues,
    ValueSummary,
    row_count,
    row_count_where,
)

# Maps Spark type names to their standard SQL names where the two differ.
SQL_TYPE_NAMES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}

# Default number of invalid values listed in a result. The failure count is always exact.
MAX_EXAMPLES = 10


class Outcome(NamedTuple):
    """The result of evaluating a check: a failure count and a description.

    Threshold checks also report the measured ratio in `share`, and reconciliation checks report both row counts.
    """

    failures: int | None
    observed: str | None
    share: float | None = None
    left_rows: int | None = None
    right_rows: int | None = None


@dataclass(frozen=True)
class Check:
    """A data quality check on a relation. `judge` is called with the values of `metrics`, in order.

    A violated check fails unless its severity is `warn`. Its `description` is included in every result.
    """

    relation: str
    kind: str
    subject: str
    category: str
    metrics: tuple[Metric, ...]
    judge: Callable[..., Outcome]
    severity: str = "error"
    tags: frozenset[str] = frozenset()
    suite: str = "custom"
    title: str | None = None
    tolerated_share: float | None = None
    description: str = ""

    @property
    def name(self) -> str:
        return self.title or f"{self.kind} {self.relation}.{self.subject}"

    def named(self, name: str) -> Check:
        return replace(self, title=name)

    def described(self, description: str) -> Check:
        return replace(self, description=description)

    def tagged(self, *tags: str) -> Check:
        return replace(self, tags=self.tags.union(tags))

    def as_warning(self) -> Check:
        return replace(self, severity="warn")

    def tolerating(self, max_ratio: float) -> Check:
        """Return a copy of this check that passes when the ratio of failures to rows is at most `max_ratio`."""

        def evaluate(total: int, *values: object) -> Outcome:
            outcome = self.judge(*values)
            return outcome._replace(
                share=(
                    outcome.failures / total
                    if total and outcome.failures is not None
                    else None
                )
            )

        return replace(
            self,
            metrics=(row_count(self.relation), *self.metrics),
            judge=evaluate,
            tolerated_share=max_ratio,
        )

    def tolerates(self, outcome: Outcome) -> bool:
        """Return whether the outcome passes this check."""
        if self.tolerated_share is None or outcome.share is None:
            return outcome.failures == 0
        return not outcome.share > self.tolerated_share


def _make_count_check(
    relation: str, kind: str, subject: str, category: str, metric: Metric, message: str
) -> Check:
    return Check(
        relation,
        kind,
        subject,
        category,
        (metric,),
        lambda count: Outcome(count, f"{count} {message}"),
    )


def _as_condition(predicate: Column | str) -> Column:
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def check_column_exists(relation: str, column: str) -> Check:
    """Check that the column exists (case-insensitive)."""

    def evaluate(column_types: dict[str, DataType]) -> Outcome:
        if column.lower() in column_types:
            return Outcome(0, "present")
        return Outcome(1, f"absent; the columns are {', '.join(column_types)}")

    return Check(relation, "exists", column, "Schema", (Schema(relation),), evaluate)


def check_column_type(relation: str, column: str, expected: str) -> Check:
    """Check that the column's SQL type name, reported as `observed`, contains `expected` (case-insensitive)."""

    def evaluate(column_types: dict[str, DataType]) -> Outcome:
        if column.lower() not in column_types:
            return Outcome(1, None)
        spark_type = column_types[column.lower()].simpleString()
        actual = SQL_TYPE_NAMES.get(spark_type, spark_type.upper())
        return Outcome(int(expected.upper() not in actual), actual)

    return Check(
        relation, "column_type", column, "Schema", (Schema(relation),), evaluate
    )


def check_not_null(relation: str, column: str) -> Check:
    """Check that the column has no nulls."""
    null_count = row_count_where(relation, column, lambda value: value.isNull())
    return _make_count_check(
        relation, "not_null", column, "Completeness", null_count, "rows have no value"
    )


def check_not_empty(relation: str, column: str) -> Check:
    """Check that no value is empty or all spaces. Nulls pass."""
    blank_count = row_count_where(relation, column, is_blank)
    return _make_count_check(
        relation, "not_empty", column, "Completeness", blank_count, "rows are blank"
    )


def check_unique(relation: str, column: str, mode: str = "surplus") -> Check:
    """Check that the column's values are unique.

    Mode `surplus` reports the row count minus the distinct count, so every null is a failure. Mode `keys`
    counts the non-null values that occur more than once.
    """
    values = ColumnValues(relation, column)

    def evaluate_surplus(summary: ValueSummary, total: int) -> Outcome:
        return Outcome(
            total - summary.distinct,
            f"{total} rows hold {summary.distinct} different values",
        )

    def evaluate_keys(summary: ValueSummary) -> Outcome:
        return Outcome(
            summary.repeated, f"{summary.repeated} values occur more than once"
        )

    metrics, evaluate = {
        "surplus": ((values, row_count(relation)), evaluate_surplus),
        "keys": ((values,), evaluate_keys),
    }[mode]
    return Check(relation, "unique", column, "Uniqueness", metrics, evaluate)


def check_accepted_values(
    relation: str,
    column: str,
    accepted: Iterable,
    mode: str = "values",
    examples: int = MAX_EXAMPLES,
) -> Check:
    """Check that every non-null value exactly matches an accepted one. `mode` counts invalid `values` or `rows`.

    In `values` mode, the result lists up to `examples` distinct invalid values and how many more there are.
    """
    accepted = tuple(accepted)
    if mode == "rows":
        invalid_count = row_count_where(
            relation, column, lambda value: value.isNotNull() & ~value.isin(*accepted)
        )
        return _make_count_check(
            relation,
            "accepted_values",
            column,
            "Validity",
            invalid_count,
            "rows hold another value",
        )
    if mode != "values":
        raise ValueError(f"Unknown mode {mode!r}")

    def evaluate(summary: ValueSummary) -> Outcome:
        examples_text = (
            ": " + ", ".join(f"[{value}]" for value in summary.examples)
            if summary.examples
            else ""
        )
        suffix = (
            f" and {summary.distinct - examples} more"
            if summary.distinct > examples > 0
            else ""
        )
        return Outcome(
            summary.distinct, f"{summary.distinct} other values{examples_text}{suffix}"
        )

    invalid_values = ColumnValues(relation, column, ignored=accepted, examples=examples)
    return Check(
        relation, "accepted_values", column, "Validity", (invalid_values,), evaluate
    )


def check_row_count_between(relation: str, min_rows: int, max_rows: int) -> Check:
    """Check that the row count is between `min_rows` and `max_rows`, inclusive."""

    def evaluate(total: int) -> Outcome:
        return Outcome(
            int(not min_rows <= total <= max_rows),
            f"{total} rows; {min_rows} to {max_rows} are expected",
        )

    return Check(relation, "row_count", "*", "Volume", (row_count(relation),), evaluate)


def check_length(relation: str, column: str, length: int) -> Check:
    """Check that every non-null value has exactly `length` characters."""
    invalid_count = row_count_where(
        relation, column, lambda value: F.length(value) != length
    )
    return _make_count_check(
        relation,
        "length",
        column,
        "Format",
        invalid_count,
        f"rows do not have {length} characters",
    )


def check_uppercase(relation: str, column: str) -> Check:
    """Check that every non-null value is uppercase."""
    invalid_count = row_count_where(
        relation, column, lambda value: value != F.upper(value)
    )
    return _make_count_check(
        relation,
        "uppercase",
        column,
        "Standardization",
        invalid_count,
        "rows are not in upper case",
    )


def check_no_leakage(
    relation: str, column: str, patterns: Sequence[str], allowed: Sequence[str] = ()
) -> Check:
    """Check that no value outside `allowed` contains any of the patterns. `_` and `%` are SQL LIKE wildcards."""
    leak_count = row_count_where(
        relation,
        column,
        lambda value: contains_any(value, patterns) & ~value.isin(*allowed),
    )
    return _make_count_check(
        relation,
        "no_leakage",
        column,
        "Business Rule",
        leak_count,
        f"rows contain {' or '.join(patterns)}",
    )


def check_expression(
    relation: str, predicate: Column | str, subject: str = "*"
) -> Check:
    """Check that no row violates the predicate (a Column or SQL string). Rows where it is null pass."""
    violation_count = Aggregate(
        relation, lambda _: F.count_if(~_as_condition(predicate))
    )
    return _make_count_check(
        relation,
        "expression",
        subject,
        "Business Rule",
        violation_count,
        "rows break the rule",
    )


def check_aggregate(
    relation: str, failures_expr: Column | str, subject: str = "*"
) -> Check:
    """Check that a custom aggregate (a Column or SQL string) evaluates to 0."""
    metric = Aggregate(relation, lambda _: _as_condition(failures_expr))
    return Check(
        relation, "aggregate", subject, "Business Rule", (metric,), _evaluate_number
    )


def check_max_ratio(
    relation: str, predicate: Column | str, max_ratio: float, subject: str = "*"
) -> Check:
    """Check that the fraction of rows matching the predicate is at most `max_ratio`. An empty relation passes."""

    def evaluate(match_count: int, total: int) -> Outcome:
        ratio = match_count / total if total else None
        return Outcome(
            int(total > 0 and ratio > max_ratio),
            f"{match_count} of {total} rows; the limit is {max_ratio}",
            ratio,
        )

    metric = Aggregate(relation, lambda _: F.count_if(_as_condition(predicate)))
    return Check(
        relation,
        "max_share",
        subject,
        "Business Rule",
        (metric, row_count(relation)),
        evaluate,
    )


def _evaluate_number(number: object) -> Outcome:
    if number is None:
        return Outcome(None, "the result is null")
    if abs(number) >= 2**63:
        raise OverflowError(f"{number} is not a count of failures")
    # A non-zero value that truncates to 0 still counts as one failure.
    return Outcome(int(number) or int(number != 0), f"the result is {number}")


def check_custom_sql(query: str, *relations: str, description: str = "") -> Check:
    """Check that a SQL query's first cell is 0; null fails. The query may read catalog tables and `relations`."""
    relation = relations[0] if relations else "catalog"
    metric = Scalar(query, relations)
    return Check(
        relation,
        "custom_sql",
        "*",
        "Business Rule",
        (metric,),
        _evaluate_number,
        description=description,
    )


def reconcile_row_counts(relation: str, other: str) -> Check:
    """Check that two relations have the same row count."""

    def evaluate(left_count: int, right_count: int) -> Outcome:
        observed = f"{left_count} rows against {right_count} in {other}"
        return Outcome(
            abs(left_count - right_count),
            observed,
            left_rows=left_count,
            right_rows=right_count,
        )

    return Check(
        relation,
        "equal_rowcount",
        "*",
        "Reconciliation",
        (row_count(relation), row_count(other)),
        evaluate,
    )


def _reconcile_keys(
    kind: str, relation: str, key: str, other: str, other_key: str
) -> Check:
    def evaluate(unmatched: int, left_count: int, right_count: int) -> Outcome:
        return Outcome(
            unmatched,
            f"{unmatched} rows are not in {other}",
            left_rows=left_count,
            right_rows=right_count,
        )

    metrics = (
        UnmatchedRows((relation, key), (other, other_key)),
        row_count(relation),
        row_count(other),
    )
    return Check(relation, kind, key, "Reconciliation", metrics, evaluate)


def reconcile_missing_keys(
    source: str, source_key: str, target: str, target_key: str
) -> Check:
    """Check that every source key exists in the target, compared as strings. Null keys count as missing."""
    return _reconcile_keys("missing_keys", source, source_key, target, target_key)


def reconcile_orphan_keys(
    source: str, source_key: str, target: str, target_key: str
) -> Check:
    """Check that every target key exists in the source, compared as strings. Null keys count as orphans."""
    return _reconcile_keys("orphan_keys", target, target_key, source, source_key)
