"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet. This truncates the lineage, tolerates executor loss, enables column
pruning in later steps, and collects size metrics during the write.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from secweave.sources.files import TemporaryFolder
from secweave.sources.sizes import SizeEstimate, size_metrics, cache_size

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_application_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a shared folder that lasts until the application ends."""
    return TemporaryFolder(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/secweave-{uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that lasts until the active `scratch_scope` or the application ends."""
    return _create_scoped_folder(spark).path


def _create_scoped_folder(spark: SparkSession) -> TemporaryFolder:
    folder = create_application_folder(spark)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. Long-running jobs need this cleanup."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage and return a DataFrame that reads them back, with its size cached."""
    return IterationCheckpointer().store(rows)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize and count the rows in one pass. If `condition` is given, count only matching rows."""
    return IterationCheckpointer().store_counting(
        rows, F.lit(True) if condition is None else condition
    )


def materialize_compressed(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` with minimal storage, for data that is retained across later steps.

    Uses stronger compression than the default and deletes any scratch folders that `build_df` creates.
    """
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(
            IterationCheckpointer(compression="zstd").store, build_df()
        )


class IterationCheckpointer:
    """Checkpoints for a loop that needs only its latest result. Each write deletes the previous checkpoint."""

    def __init__(self, compression: str | None = None) -> None:
        self._compression = compression
        self._latest: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        return self.store_counting(rows)[0]

    def store_counting(
        self, rows: DataFrame, *conditions: Column
    ) -> tuple[DataFrame, *tuple[int, ...]]:
        """Checkpoint the rows and count those matching each condition in the same pass."""
        spark = rows.sparkSession
        observation = Observation()
        folder = _create_scoped_folder(spark)
        count_exprs = (
            F.count_if(condition).alias(str(index))
            for index, condition in enumerate(conditions)
        )
        writer = rows.observe(
            observation, *size_metrics(rows.schema), *count_exprs
        ).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(folder.path, mode="append", compression=self._compression)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        df = spark.read.schema(rows.schema).parquet(folder.path)
        metrics = observation.get
        return cache_size(df, SizeEstimate.observed(metrics)), *(
            metrics[str(i)] for i in range(len(conditions))
        )
