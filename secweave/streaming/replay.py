"""Backfill a streaming job by replaying an archive table in its original arrival order."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.conversions import try_convert, timestamp_ntz_literal
from secweave.functions.text import fill_null
from secweave.sources.deliveries import land_deliveries
from secweave.streaming.ingest import SECURITIES_FEED, FeedIngest
from secweave.streaming.job import StreamingJob
from secweave.streaming.messages import MessageJob


def split_by_time(
    df: DataFrame, timestamp_col: Column, n_batches: int
) -> list[DataFrame]:
    """Split rows into equal-length intervals of a `timestamp_ntz` column. Null timestamps go in the first batch."""
    min_ts, max_ts = df.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    bounds = (
        []
        if min_ts is None
        else [
            min_ts + (max_ts - min_ts) * index / n_batches
            for index in range(1, n_batches)
        ]
    )
    batch_index = sum(
        (
            fill_null(timestamp_col > timestamp_ntz_literal(bound), False).cast("int")
            for bound in bounds
        ),
        F.lit(0),
    )
    return [df.filter(batch_index == index) for index in range(n_batches)]


def split_messages_by_load_time(
    updates_df: DataFrame, n_batches: int = 2
) -> list[DataFrame]:
    """Split raw change messages into batches by load timestamp."""
    return split_by_time(
        updates_df, try_convert("_loaded_at", "timestamp_ntz"), n_batches
    )


def replay_messages(
    job: MessageJob, updates_df: DataFrame, n_batches: int = 2
) -> DataFrame:
    """Replay archived messages through a job's inbox and return the job's result."""
    return _replay(
        job,
        split_messages_by_load_time(updates_df, n_batches),
        lambda batch_df: batch_df.write.mode("append").parquet(job.inbox),
    )


def replay_deliveries(
    job: FeedIngest, deliveries_df: DataFrame, n_batches: int = 2
) -> DataFrame:
    """Replay archived securities files through an ingest job's landing directory and return the job's result."""
    batches = split_by_time(
        deliveries_df, F.col("delivered_at").cast("timestamp_ntz"), n_batches
    )
    return _replay(
        job,
        batches,
        lambda batch_df: land_deliveries(batch_df, job.landing, [SECURITIES_FEED.name]),
    )


def _replay(
    job: StreamingJob,
    batches: Iterable[DataFrame],
    write_batch: Callable[[DataFrame], None],
) -> DataFrame:
    """Write and process each batch in turn, restarting the job from its checkpoint between batches."""
    for batch_df in batches:
        write_batch(batch_df)
        job.catch_up()
    return job.result()
