"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from secweave.operators.skew import HOT_KEY_ROWS_SETTING
from secweave.queries.specs import SQL_FILES, load_sql_spec
from secweave.session import create_local_df

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "3",
}

# Allows broadcasting a few hundred keys, but not a thousand.
LOW_BROADCAST_THRESHOLD_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "16k"}

JOBS_WITH_SQL_SPEC = [
    name for name, path in SQL_FILES.items() if path.parent.name != "shared"
]

# Jobs that add a processing timestamp to their rows, which a SQL spec cannot reproduce.
CLOCK_DEPENDENT_JOBS = {"mart_incremental_merge", "stream_conform_updates"}


def make_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Create a DataFrame from row dicts, filling omitted columns with null."""
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_local_df(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, so comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def stop(*_: object, **__: object) -> None:
    """Raise InterruptedError to simulate the job being killed during a patched step."""
    raise InterruptedError


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Yield the nodes of the physical plan. The plan must be built with adaptive query execution (AQE) disabled."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        stack += map(node.children().apply, range(node.children().size()))


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the plan and count the rows written by shuffles that include the column. AQE must be disabled."""
    df._jdf.queryExecution().toRdd().count()
    shuffles = (node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange")
    shuffles_with_column = (
        node for node in shuffles if column.lower() in node.schema().toDDL().lower()
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in shuffles_with_column
    )


@contextmanager
def shuffled_by_writes(column: str) -> Iterator[list[int]]:
    """Yield a list that records `count_shuffled_rows` for each DataFrame written in the block."""
    counts = []
    original_init = DataFrameWriter.__init__

    def counting_init(writer: DataFrameWriter, df: DataFrame) -> None:
        counts.append(count_shuffled_rows(df, column))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", counting_init):
        yield counts


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in folder.glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    return getattr(
        import_module(f"secweave.queries.{SQL_FILES[name].parent.name}"), name
    )


def assert_meets_specification(spark: SparkSession, name: str, folder: Path) -> None:
    """Assert that a built-in job returns the same columns and rows as its SQL spec."""
    actual = find_job(name)(spark, str(folder)).toArrow()
    with connect_duckdb(folder) as connection:
        expected = connection.sql(load_sql_spec(name)).to_arrow_table()
    if name in CLOCK_DEPENDENT_JOBS:
        assert actual["_TRANSFORMATION_TS"].null_count == 0
        actual = actual.drop_columns("_TRANSFORMATION_TS")
    if (
        SQL_FILES[name].parent.name == "spot_checks"
        and "observed" in actual.column_names
    ):
        # The contents of these free-text columns are covered by `test_checks`.
        assert actual["observed"].null_count == actual["details"].null_count == 0
        actual = actual.drop_columns(["observed", "details"])
    assert actual.column_names == expected.column_names
    actual_rows = _arrow_to_multiset(actual)
    expected_rows = _arrow_to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def _arrow_to_multiset(table: pa.Table) -> Counter:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
