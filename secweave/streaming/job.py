"""Base class for streaming jobs, providing checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from secweave.session import temporary_settings
from secweave.sources.scratch import scratch_scope

# Caps the micro-batch size after an outage, which also limits the rows a single key can send to one task.
MAX_BYTES_PER_BATCH = 4 * 2**30

# Arbitrarily late messages must be processed, so no watermark can evict state. Keep it on disk in RocksDB instead.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A streaming query copies the session config on start, so jobs that share a session must start one at a time.
_START_LOCK = Lock()


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables under `root`.

    When restarted with the same root, it resumes from the checkpoint. Spark may then replay the last
    micro-batch, which `write` detects by its tag.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `write`."""

    @abstractmethod
    def write(self, batch_df: DataFrame, tag: str) -> None:
        """Write one micro-batch. It must be evaluated exactly once, since evaluation updates the streaming state."""

    @abstractmethod
    def is_written(self, tag: str) -> bool:
        """Return whether `write` has completed for the micro-batch with this tag."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute". If omitted, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._write_once)
        )
        with _START_LOCK, temporary_settings(self.spark, STATE_SETTINGS):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.root}/checkpoint")
                .start()
            )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        if self.is_written(tag):
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            self.write(batch_df, tag)
