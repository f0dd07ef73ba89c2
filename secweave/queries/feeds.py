"""Jobs that load and validate the CSV deliveries in the inbox table `feed_files`."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.operators.lookups import union_tiers
from secweave.quality.deliveries import detect_header_drift, find_redelivered_files
from secweave.queries.context import read
from secweave.session import run_concurrently
from secweave.sources import csv_feeds, schemas
from secweave.sources.csv_feeds import CROSSWALK_FEEDS, SOURCE_FEEDS, Feed
from secweave.sources.deliveries import land_deliveries
from secweave.sources.loading import FeedTables
from secweave.sources.scratch import create_scratch_folder


def _land_feeds(spark: SparkSession, data_dir: str, *feed_names: str) -> str:
    landing_dir = create_scratch_folder(spark)
    land_deliveries(read(spark, data_dir, "feed_files"), landing_dir, feed_names)
    return landing_dir


def _load(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    load_fn: Callable[[FeedTables, str], None],
) -> list[FeedTables]:
    landing_dir = _land_feeds(spark, data_dir, *(feed.name for feed in feeds))
    root_dir = create_scratch_folder(spark)
    feed_tables = [FeedTables(spark, root_dir, feed) for feed in feeds]
    run_concurrently(
        spark, [partial(load_fn, tables, landing_dir) for tables in feed_tables]
    )
    return feed_tables


def load_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three source feeds into their raw tables and return the manifest of line counts per file."""
    feed_tables = _load(spark, data_dir, SOURCE_FEEDS, FeedTables.load_new)
    return union_tiers(*(tables.manifest.read() for tables in feed_tables))


def load_security_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the securities files and return their raw rows with all values unmodified."""
    (tables,) = _load(
        spark, data_dir, [csv_feeds.FEEDS["securities"]], FeedTables.load_new
    )
    return tables.rows.read()


def load_crosswalk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload both crosswalk tables from their files and return their entries in a common schema."""
    classes_df, strategies_df = (
        tables.rows.read()
        .withColumnsRenamed(
            dict(zip(tables.feed.schema.names, ["src_code", "src_desc"]))
        )
        .withColumn("feed", F.lit(tables.feed.name))
        for tables in _load(spark, data_dir, CROSSWALK_FEEDS, FeedTables.load_in_full)
    )
    target_cols = [
        "tgt_asset_class",
        "tgt_asset_class_code",
        "tgt_strategy_code",
        "tgt_strategy_desc",
    ]
    crosswalk_df = classes_df.unionByName(strategies_df, allowMissingColumns=True)
    return crosswalk_df.select(
        "file_name", "feed", "src_code", "src_desc", *target_cols, "mapping_priority"
    )


def csv_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered classification files as strings to preserve leading zeros in codes."""
    feed_dir = f"{_land_feeds(spark, data_dir, 'security_classifications')}/security_classifications"
    return csv_feeds.load_csv_feed(
        spark, feed_dir, schemas.SECURITY_CLASSIFICATIONS.names
    ).rows()


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered strategy crosswalk files using their declared schema."""
    feed_dir = (
        f"{_land_feeds(spark, data_dir, 'strategy_crosswalk')}/strategy_crosswalk"
    )
    return csv_feeds.load_seed(spark, feed_dir, schemas.STRATEGY_CROSSWALK).rows()


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, added and reordered columns in each delivered file."""
    return detect_header_drift(read(spark, data_dir, "feed_files"))


def resent_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files redelivered under a new name, which would create duplicate rows if loaded."""
    return find_redelivered_files(read(spark, data_dir, "feed_files"))
