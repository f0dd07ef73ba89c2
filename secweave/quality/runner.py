"""Run checks with as few scans as possible, isolating errors so that one check cannot affect the others."""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from secweave.quality.checks import Check, Outcome
from secweave.quality.metrics import UNRESOLVED, Metric, Relations, Scalar
from secweave.session import create_local_df, run_concurrently

RESULT_SCHEMA = """
    suite string, check_name string, relation string, kind string, subject string, category string,
    severity string, status string, failures bigint, observed string, share double, left_rows bigint,
    right_rows bigint, execution_time double, details string
"""

# Generated code slows down sharply for aggregations much wider than this, so larger batches take extra scans.
METRICS_PER_JOB = 96


class Measurement(NamedTuple):
    """A metric's value (or the exception raised while computing it) and its job's duration in seconds."""

    value: object
    seconds: float = 0.0


def run_suite(
    tables: Relations,
    checks: Iterable[Check],
    tags: Iterable[str] | None = None,
    relations: Iterable[str] | None = None,
) -> DataFrame:
    """Run the checks, optionally filtered by `tags` and `relations`, and return one row per check.

    `status` is pass, fail, warn, or error if the check could not run. Only a few numbers per
    check are collected to the driver.
    """
    return CheckRun(select_checks(checks, tags, relations)).results(tables)


class CheckRun:
    """A single run of a set of checks, whose metrics can be computed incrementally during a build.

    `watch` observes metrics while a table is written, `measure` computes them for finished tables, and
    `results` computes any that remain.
    """

    def __init__(self, checks: Iterable[Check] = ()):
        self.checks = list(checks)
        self._measurements: dict[Metric, Measurement] = {}
        self._spark: SparkSession | None = None

    def outstanding(self, relations: Collection[str] | None = None) -> list[Metric]:
        """Return the metrics not yet computed, optionally limited to those that read only `relations`."""
        required = dict.fromkeys(
            metric for check in self.checks for metric in check.metrics
        )
        pending = [metric for metric in required if metric not in self._measurements]
        if relations is None:
            return pending
        # SQL queries may read any catalog table, so defer them to the end of the run.
        return [
            metric
            for metric in pending
            if not isinstance(metric, Scalar)
            and set(metric.relations) <= set(relations)
        ]

    def watch[T](
        self, relation: str, df: DataFrame, write: Callable[[DataFrame], T]
    ) -> T:
        """Write `df` using `write`, observing the relation's metrics in the same pass.

        `write` must not add a shuffle: final-stage tasks are counted once even when retried, which keeps the
        metrics exact after executor loss. A faulty check never fails the write; it is deferred instead.
        """
        aggregates = _observable_aggregates(self.outstanding([relation]), df)
        if not aggregates:
            return write(df)
        self._spark, observation = df.sparkSession, Observation()
        write_result = _try_call(
            partial(
                write, df.observe(observation, *_alias_by_position(aggregates.values()))
            )
        )
        if isinstance(write_result, Exception):
            return write(df)
        observed = observation.get
        for index, metric in enumerate(aggregates):
            if (value := metric.value_from(observed[str(index)])) is not UNRESOLVED:
                self._measurements[metric] = Measurement(value)
        return write_result

    def measure(
        self, tables: Relations, relations: Collection[str] | None = None
    ) -> None:
        """Compute the outstanding metrics, optionally limited to those that read only `relations`."""
        metrics = self.outstanding(relations)
        names = dict.fromkeys(name for metric in metrics for name in metric.relations)
        load_results = {
            name: _try_call(partial(tables.__getitem__, name)) for name in names
        }
        loaded_tables = {
            name: df for name, df in load_results.items() if isinstance(df, DataFrame)
        }
        self._spark = (
            next((df.sparkSession for df in loaded_tables.values()), self._spark)
            or SparkSession.active()
        )

        for metric in metrics:
            if errors := [
                load_results[name]
                for name in metric.relations
                if name not in loaded_tables
            ]:
                self._measurements[metric] = Measurement(errors[0])
        measurable = [metric for metric in metrics if metric not in self._measurements]
        self._measurements.update(
            _measure_in_batches(self._spark, measurable, loaded_tables)
        )

    def results(self, tables: Relations) -> DataFrame:
        """Compute any remaining metrics and return one row per check. See `run_suite`."""
        self.measure(tables)
        return create_local_df(
            self._spark,
            (_build_result_row(check, self._measurements) for check in self.checks),
            RESULT_SCHEMA,
        )


def measure_all(metrics: Collection[Metric], tables: Mapping[str, DataFrame]) -> list:
    """Compute the metrics with as few scans as possible and return their values in order. Raise if any fails."""
    measurements = _measure_in_batches(
        next(iter(tables.values())).sparkSession, metrics, tables
    )
    values = [measurements[metric].value for metric in metrics]
    if errors := [value for value in values if isinstance(value, Exception)]:
        raise errors[0]
    return values


def _measure_in_batches(
    spark: SparkSession, metrics: Iterable[Metric], tables: Relations
) -> dict[Metric, Measurement]:
    batches = defaultdict(list)
    for metric in metrics:
        batches[metric.batch].append(metric)
    jobs = [
        partial(_measure_batch, batch[start : start + METRICS_PER_JOB], tables)
        for batch in batches.values()
        for start in range(0, len(batch), METRICS_PER_JOB)
    ]
    return {
        metric: measurement
        for result in run_concurrently(spark, jobs)
        for metric, measurement in result.items()
    }


def _observable_aggregates(
    metrics: Iterable[Metric], df: DataFrame
) -> dict[Metric, Column]:
    """Return the metric aggregates that `df.observe` supports. Spark rejects some, such as distinct counts."""

    def can_observe(*exprs: Column) -> bool:
        return isinstance(
            _try_call(lambda: df.observe("trial", *_alias_by_position(exprs))),
            DataFrame,
        )

    candidates = {metric: _try_call(partial(metric.tally, df)) for metric in metrics}
    candidates = {
        metric: expr for metric, expr in candidates.items() if isinstance(expr, Column)
    }
    if can_observe(*candidates.values()):
        return candidates
    return {metric: expr for metric, expr in candidates.items() if can_observe(expr)}


def _alias_by_position(columns: Iterable[Column]) -> list[Column]:
    return [column.alias(str(index)) for index, column in enumerate(columns)]


def select_checks(
    checks: Iterable[Check],
    tags: Iterable[str] | None = None,
    relations: Iterable[str] | None = None,
) -> list[Check]:
    """Return the checks that have any of `tags` and target one of `relations`. None disables a filter."""
    tags, relations = (
        None if values is None else set(values) for values in (tags, relations)
    )
    return [
        check
        for check in checks
        if (tags is None or check.tags & tags)
        and (relations is None or check.relation in relations)
    ]


def _try_call[T](func: Callable[[], T]) -> T | Exception:
    try:
        return func()
    except Exception as error:
        return error


def _measure_batch(
    batch: Sequence[Metric], tables: Relations, readable: bool = False
) -> dict[Metric, Measurement]:
    """Compute a batch of metrics in one job. On failure, isolate the table or metrics that caused it."""
    start_time = time.perf_counter()
    values = _try_call(partial(batch[0].measure, batch, tables))
    seconds = round(time.perf_counter() - start_time, 3)
    if not isinstance(values, Exception):
        return {
            metric: Measurement(value, seconds) for metric, value in zip(batch, values)
        }
    if len(batch) == 1:
        return {batch[0]: Measurement(values, seconds)}

    analysis_errors = {
        metric: _try_call(partial(metric.analyze, tables)) for metric in batch
    }
    if malformed := {
        metric: Measurement(error)
        for metric, error in analysis_errors.items()
        if error is not None
    }:
        valid_metrics = [metric for metric in batch if metric not in malformed]
        return malformed | (
            _measure_batch(valid_metrics, tables, readable) if valid_metrics else {}
        )
    # The error only occurs at execution time. Scan once to rule out an unreadable table before bisecting the batch.
    if not readable and isinstance(
        _try_call(partial(_scan, batch[0].relations, tables)), Exception
    ):
        return dict.fromkeys(batch, Measurement(values, seconds))
    return _measure_batch(batch[::2], tables, readable=True) | _measure_batch(
        batch[1::2], tables, readable=True
    )


def _scan(relations: Iterable[str], tables: Relations) -> None:
    for relation in relations:
        tables[relation].write.format("noop").mode("append").save()


def _build_result_row(check: Check, measurements: dict[Metric, Measurement]) -> tuple:
    check_measurements = [measurements[metric] for metric in check.metrics]
    values = [measurement.value for measurement in check_measurements]
    errors = [value for value in values if isinstance(value, Exception)]
    outcome = errors[0] if errors else _try_call(partial(check.judge, *values))
    if isinstance(outcome, Exception):
        status = "error"
        outcome = Outcome(None, f"{type(outcome).__name__}: {outcome}".splitlines()[0])
    elif check.tolerates(outcome):
        status = "pass"
    else:
        status = "warn" if check.severity == "warn" else "fail"
    seconds = max(
        (measurement.seconds for measurement in check_measurements), default=0.0
    )
    metadata = (
        check.suite,
        check.name,
        check.relation,
        check.kind,
        check.subject,
        check.category,
        check.severity,
    )
    return *metadata, status, *outcome, seconds, check.description
