"""Metrics used to evaluate data quality checks.

A metric aggregates whole tables to a few numbers. Metrics with the same `batch` key are computed in one
Spark job, so a table is scanned once regardless of how many checks count its rows. Metrics that define
a `tally` can also be observed while the table is being written, which avoids a separate scan.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.operators.columns import stack_columns
from secweave.operators.ranking import top_per_key
from secweave.sources.catalog import qualified

type Relations = Mapping[str, DataFrame]

# Sentinel for a metric that cannot be derived from its observed aggregate and must be computed separately.
UNRESOLVED = object()


def find_column(df: DataFrame, name: str) -> Column:
    """Resolve a column by name (case-insensitive). The name is never parsed as SQL."""
    for column_name in df.columns:
        if column_name.lower() == name.lower():
            return F.col(qualified(column_name))
    raise LookupError(f"There is no column {name!r}")


class Metric(ABC):
    """Base class for metrics. Metrics that compare equal are computed only once."""

    @property
    @abstractmethod
    def relations(self) -> tuple[str, ...]:
        """The names of the relations this metric reads."""

    @property
    def batch(self) -> Hashable:
        """The grouping key shared by metrics that can be computed in one job."""
        return type(self), self.relations

    def analyze(self, tables: Relations) -> None:
        """Validate the metric without reading any rows, raising if it cannot be computed."""

    def tally(self, df: DataFrame) -> Column | None:
        """Return a shuffle-free aggregate to observe that may resolve the metric, or None if there is none."""
        return None

    def value_from(self, observed: object) -> object:
        """Derive the metric's value from its observed aggregate, or return `UNRESOLVED`."""
        return observed

    @classmethod
    @abstractmethod
    def measure(cls, metrics: Sequence[Self], tables: Relations) -> Sequence:
        """Compute one batch of metrics and return their values in order."""


@dataclass(frozen=True)
class RelationMetric(Metric, ABC):
    """A metric computed over a single relation."""

    relation: str

    @property
    def relations(self) -> tuple[str, ...]:
        return (self.relation,)


@dataclass(frozen=True)
class Schema(RelationMetric):
    """The relation's column types, keyed by lowercase column name. No rows are read."""

    @classmethod
    def measure(cls, metrics: Sequence[Self], tables: Relations) -> Sequence:
        return [
            {
                field.name.lower(): field.dataType
                for field in tables[metric.relation].schema
            }
            for metric in metrics
        ]


@dataclass(frozen=True)
class Aggregate(RelationMetric):
    """The value of an aggregate expression over all rows."""

    expression: Callable[[DataFrame], Column]

    def analyze(self, tables: Relations) -> None:
        df = tables[self.relation]
        df.agg(self.expression(df))

    def tally(self, df: DataFrame) -> Column:
        return self.expression(df)

    @classmethod
    def measure(cls, metrics: Sequence[Self], tables: Relations) -> Sequence:
        df = tables[metrics[0].relation]
        return df.agg(*(metric.expression(df) for metric in metrics)).collect()[0]


def _count_rows(_: DataFrame) -> Column:
    return F.count("*")


def row_count(relation: str) -> Aggregate:
    """Return a metric that counts the relation's rows."""
    return Aggregate(relation, _count_rows)


def row_count_where(
    relation: str, column: str, condition: Callable[[Column], Column]
) -> Aggregate:
    """Return a metric that counts the rows where `column` satisfies `condition`."""
    return Aggregate(
        relation, lambda df: F.count_if(condition(find_column(df, column)))
    )


class ValueSummary(NamedTuple):
    """The number of distinct values, the number of duplicated values, and the first few values in sort order."""

    distinct: int = 0
    repeated: int = 0
    examples: tuple[str, ...] = ()


@dataclass(frozen=True)
class ColumnValues(RelationMetric):
    """The exact `ValueSummary` of a column's non-null values, excluding those in `ignored`."""

    column: str
    ignored: tuple = ()
    examples: int = 0

    @property
    def batch(self) -> Hashable:
        return type(self), self.relation, self.examples

    def _expression(self, df: DataFrame) -> Column:
        value = find_column(df, self.column)
        return (
            F.when(~value.isin(*self.ignored), value) if self.ignored else value
        ).cast("string")

    def analyze(self, tables: Relations) -> None:
        df = tables[self.relation]
        df.select(self._expression(df))

    def tally(self, df: DataFrame) -> Column:
        return F.count(self._expression(df))

    def value_from(self, observed: object) -> object:
        return UNRESOLVED if observed else ValueSummary()

    @classmethod
    def measure(cls, metrics: Sequence[Self], tables: Relations) -> Sequence:
        df = tables[metrics[0].relation]
        max_examples = metrics[0].examples
        columns = {
            str(index): metric._expression(df) for index, metric in enumerate(metrics)
        }
        counts_df = (
            stack_columns(df, [], columns, "metric", "value")
            .groupBy("metric", "value")
            .count()
        )
        summary_df = counts_df.groupBy("metric").agg(
            F.lit(0).alias("rank"),
            F.count("*").alias("distinct"),
            F.count_if(F.col("count") > 1).alias("repeated"),
        )
        if max_examples:
            examples_df = top_per_key(
                counts_df, ["metric"], ["value"], max_examples, "rank"
            )
            summary_df = summary_df.unionByName(examples_df, allowMissingColumns=True)

        summaries = dict.fromkeys(columns, ValueSummary())
        for name, group in groupby(
            sorted(summary_df.collect()), key=attrgetter("metric")
        ):
            totals, *example_rows = group
            summaries[name] = ValueSummary(
                totals.distinct,
                totals.repeated,
                tuple(row.value for row in example_rows),
            )
        return list(summaries.values())


@dataclass(frozen=True)
class UnmatchedRows(Metric):
    """The number of rows in one (relation, key) with no matching key in another. Keys are compared as strings."""

    side: tuple[str, str]
    other: tuple[str, str]

    @property
    def relations(self) -> tuple[str, ...]:
        return self.side[0], self.other[0]

    @property
    def batch(self) -> Hashable:
        return type(self), frozenset((self.side, self.other))

    @classmethod
    def measure(cls, metrics: Sequence[Self], tables: Relations) -> Sequence:
        # Counting both sides per key covers both directions in one shuffle and avoids skew from hot keys.
        left_df, right_df = (
            tables[relation].select(
                find_column(tables[relation], key).cast("string").alias("key")
            )
            for relation, key in (metrics[0].side, metrics[0].other)
        )
        keys_df = left_df.withColumn("is_first", F.lit(True)).unionByName(
            right_df.withColumn("is_first", F.lit(False))
        )
        counts_df = keys_df.groupBy("key").agg(
            F.count_if("is_first").alias("first"),
            F.count_if(~F.col("is_first")).alias("second"),
        )
        left_only, right_only = counts_df.agg(
            *(
                F.sum(F.when(F.col("key").isNull() | (F.col(other) == 0), F.col(side)))
                for side, other in (("first", "second"), ("second", "first"))
            )
        ).collect()[0]
        return [
            (left_only if metric.side == metrics[0].side else right_only) or 0
            for metric in metrics
        ]


@dataclass(frozen=True)
class Scalar(Metric):
    """The first cell of a SQL query's result. The query can reference the relations in `reading` by name."""

    query: str
    reading: tuple[str, ...] = ()

    @property
    def relations(self) -> tuple[str, ...]:
        return self.reading

    @property
    def batch(self) -> Hashable:
        return self

    @classmethod
    def measure(cls, metrics: Sequence[Self], tables: Relations) -> Sequence:
        (metric,) = metrics
        # Wrapping the SQL in a subquery keeps it read-only, and the CTE names do not leak into the session.
        statement = f"SELECT * FROM (\n{metric.query.strip().rstrip(';')}\n)"
        dfs = {
            f"table{index}": tables[name] for index, name in enumerate(metric.reading)
        }
        if dfs:
            ctes = ", ".join(
                f"{qualified(name)} AS (TABLE {{{placeholder}}})"
                for name, placeholder in zip(metric.reading, dfs)
            )
            statement = f"WITH {ctes} " + statement.replace("{", "{{").replace(
                "}", "}}"
            )
        spark = dfs["table0"].sparkSession if dfs else SparkSession.active()
        row = spark.sql(statement, **dfs).first()
        return [None if row is None else row[0]]
