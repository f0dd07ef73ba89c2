"""The business date and input helpers shared by the predefined jobs."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from secweave.plans.conversion import Conversion
from secweave.plans.options import Options
from secweave.plans.warehouse import Warehouse
from secweave.session import new_session, run_concurrently
from secweave.sources.raw import FolderSource
from secweave.sources.scratch import create_scratch_folder

# Fixed rather than read from the system clock, so that job results are reproducible.
RUN_TIME = datetime(2026, 3, 2, 12, tzinfo=UTC)
TODAY = RUN_TIME.date()
LAST_YEAR_END = date(TODAY.year - 1, 12, 31)

# A run time after the last file delivery and change message.
LATER_RUN_TIME = datetime(2026, 4, 6, 12, tzinfo=UTC)


def open_conversion(
    spark: SparkSession, data_dir: str, **options: object
) -> Conversion:
    """Return a Conversion that exposes the tables in `data_dir` and the layers derived from them."""
    return Conversion(FolderSource(spark, data_dir), Options(RUN_TIME, **options))


def read(spark: SparkSession, data_dir: str, relation: str) -> DataFrame:
    """Read a source table or derived layer by name."""
    return open_conversion(spark, data_dir)[relation]


def copy_raw_tables(
    spark: SparkSession, data_dir: str, *tables: str, to: str | None = None
) -> FolderSource:
    """Copy the given tables from `data_dir` to new raw tables that a job can append to."""
    source = FolderSource(spark, data_dir)
    raw_source = FolderSource(spark, to or create_scratch_folder(spark))
    run_concurrently(
        spark, [partial(raw_source.append, table, source[table]) for table in tables]
    )
    return raw_source


def load_updates(raw_source: FolderSource, data_dir: str) -> None:
    """Append the change messages in `data_dir` to the raw security master, as a regular load would."""
    raw_source.append(
        "securities",
        FolderSource(raw_source.spark, data_dir)["security_updates"].drop("update_id"),
    )


def new_namespace() -> str:
    """Generate a unique prefix for a job's catalog names."""
    return f"secweave_{uuid4().hex[:12]}"


def new_warehouse(spark: SparkSession, namespace: str | None = None) -> Warehouse:
    """Create an empty warehouse on shared storage."""
    return Warehouse(spark, create_scratch_folder(spark), namespace)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen a warehouse in a new session, using only its root path."""
    return Warehouse(new_session(warehouse.spark), warehouse.root)
