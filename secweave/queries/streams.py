"""Streaming jobs, backfilled from archived deliveries and messages with a restart halfway through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secweave.queries.context import open_conversion, read
from secweave.sources.scratch import create_scratch_folder
from secweave.streaming import messages
from secweave.streaming.ingest import FeedIngest
from secweave.streaming.replay import replay_deliveries, replay_messages


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job_cls: type[messages.MessageJob],
    *lookup_names: str,
) -> DataFrame:
    layers = open_conversion(spark, data_dir)
    root_dir = create_scratch_folder(spark)
    job = job_cls(
        spark, f"{root_dir}/inbox", root_dir, *(layers[name] for name in lookup_names)
    )
    return replay_messages(job, layers["security_updates"])


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and append each securities file to a staging table as it lands."""
    root_dir = create_scratch_folder(spark)
    return replay_deliveries(
        FeedIngest(spark, f"{root_dir}/landing", root_dir),
        read(spark, data_dir, "feed_files"),
    )


def stream_conform_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform change messages to the target schema as they arrive, dropping redeliveries."""
    return _backfill(
        spark,
        data_dir,
        messages.ConformUpdates,
        "map_asset_classes",
        "strategy_crosswalk",
    )


def stream_latest_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each security's latest class, price and status."""
    return _backfill(spark, data_dir, messages.LatestSecurity)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor message quality in hourly windows and alert when too many messages cannot be mapped."""
    return _backfill(spark, data_dir, messages.QualityWindows, "map_asset_classes")


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect load gaps longer than one day in each country's feed."""
    return _backfill(spark, data_dir, messages.FeedGaps)


def stream_reclassification_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each message that changes a security's target class, correcting for late-arriving messages."""
    return _backfill(
        spark, data_dir, messages.ReclassificationAlerts, "map_asset_classes"
    )
