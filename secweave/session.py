"""SparkSession creation and session utilities for jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from secweave.sources.sizes import ROW_BYTES, WORD_BYTES, SizeEstimate, cache_size

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build generates more classes than the default cache size of 100, so many would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With the stage ID in the class name, identical code elsewhere in a plan is compiled and warmed up again.
    "spark.sql.codegen.useIdInClassName": "false",
    # Artifact isolation recompiles identical code per session and sends every compiler class lookup to the driver.
    "spark.sql.artifact.isolation.enabled": "false",
    # HotSpot never JIT-compiles methods above this size, so a wide projection fused into one would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression doubles the JVM calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "secweave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also work with a user-provided session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings and catalog, but no inherited temporary views or cached file listings."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if defaults.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows and cache its size estimate. Reading it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    size = SizeEstimate(
        len(table), table.nbytes + len(table) * (ROW_BYTES + WORD_BYTES * len(schema))
    )
    return cache_size(spark.createDataFrame(table, schema), size)
