"""Stage securities files as they arrive in the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secweave.plans.staging import stage_securities
from secweave.session import create_local_df
from secweave.sources.csv_feeds import FEEDS, REJECTS_SCHEMA, ParsedFiles
from secweave.sources.deliveries import stream_lines
from secweave.sources.schemas import build_string_schema
from secweave.sources.tables import AppendOnlyTable
from secweave.streaming.job import MAX_BYTES_PER_BATCH, StreamingJob

SECURITIES_FEED = FEEDS["securities"]


class FeedIngest(StreamingJob):
    """Clean and cast the rows of each new securities file, and append them to `staged` exactly once.

    Invalid files and lines are written to `rejects` and never fail the stream.
    """

    def __init__(self, spark: SparkSession, landing: str, root: str):
        super().__init__(spark, root)
        self.landing = str(landing)
        self._folder = f"{self.landing}/{SECURITIES_FEED.name}"
        empty_df = create_local_df(
            spark, [], build_string_schema(["file_name", *SECURITIES_FEED.schema.names])
        )
        self.staged = AppendOnlyTable(
            spark, f"{self.root}/staged", self._stage(empty_df).schema
        )
        self.rejects = AppendOnlyTable(spark, f"{self.root}/rejects", REJECTS_SCHEMA)

    def stream(self) -> DataFrame:
        return stream_lines(self.spark, self._folder, MAX_BYTES_PER_BATCH)

    def write(self, batch_df: DataFrame, tag: str) -> None:
        parsed = ParsedFiles(batch_df, SECURITIES_FEED, self._folder)
        self.rejects.append(parsed.rejects(), tag)
        self.staged.append(self._stage(parsed.rows()), tag)

    def is_written(self, tag: str) -> bool:
        return self.staged.has(tag)

    def result(self) -> DataFrame:
        return self.staged.read()

    @staticmethod
    def _stage(df: DataFrame) -> DataFrame:
        return stage_securities(df, keep=["file_name"])
