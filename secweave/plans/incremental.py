"""Incrementally update the security master and the mart from change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.operators.lookups import distinct_keys, lookup
from secweave.operators.ranking import first_per_key
from secweave.plans.mart import convert_by_id
from secweave.plans.options import Options
from secweave.plans.staging import STAGED_SECURITY_COLUMNS
from secweave.sources.keyed import KeyedTable
from secweave.sources.scratch import materialize, scratch_scope
from secweave.sources.tables import AppendOnlyTable

# Columns that order a security's row images by recency. Null sorts as oldest in each.
RECENCY_ORDER = ["updated_at", "loaded_at", "update_id"]

INITIAL_LOAD = "initial"


def to_row_images(securities: DataFrame) -> DataFrame:
    """Add a null `update_id` so staged master rows have the same columns as staged messages."""
    return securities.withColumn("update_id", F.lit(None).cast("bigint"))


def get_latest_images(images: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest row image per key, breaking ties deterministically on the remaining columns."""
    order = [
        *map(F.desc_nulls_last, RECENCY_ORDER),
        *(name for name in STAGED_SECURITY_COLUMNS if name not in RECENCY_ORDER),
    ]
    return first_per_key(
        images.select(*STAGED_SECURITY_COLUMNS, "update_id"), keys, order
    )


class SecurityMaster:
    """A persisted table of the latest row image per security, regardless of arrival order.

    `action` records the image's origin: `kept` from the initial load, `updated` by a message, or `inserted`
    for a security missing from the initial load. Rows with a null id cannot be merged and are written to
    `unidentified`. `changes` logs the images that each batch upserted, for use by downstream tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.images = KeyedTable(spark, f"{root}/master", ["security_id"])
        self.changes = AppendOnlyTable(spark, f"{root}/changes")
        self.unidentified = AppendOnlyTable(spark, f"{root}/unidentified")

    def load(self, securities: DataFrame) -> None:
        """Run the initial load from the staged master, unless the table is already loaded."""
        if self.images.last_tag() is None:
            images = to_row_images(securities)
            self._set_aside(images, INITIAL_LOAD)
            self.images.upsert(
                self._newest(images).withColumn("action", F.lit("kept")),
                "0",
                shuffled=True,
            )

    def merge(self, messages: DataFrame, batch_id: str) -> None:
        """Merge staged messages, writing only images newer than the stored ones. Idempotent per batch."""
        self.catch_up()
        tag = f"batch {batch_id}"
        if self.changes.has(tag):
            return
        with scratch_scope():
            batch_keys = materialize(distinct_keys(messages, "security_id"))
            stored_images = self.images.read_keys(batch_keys)
            stored_versions = stored_images.select(
                "security_id", F.struct(*RECENCY_ORDER).alias("stored"), "action"
            )
            newer_images = (
                lookup(
                    self._newest(messages),
                    stored_versions,
                    "security_id",
                    origin=batch_keys,
                )
                .filter(
                    F.col("stored").isNull()
                    | (F.struct(*RECENCY_ORDER) > F.col("stored"))
                )
                .withColumn(
                    "action",
                    F.when(F.col("action") != "inserted", "updated").otherwise(
                        "inserted"
                    ),
                )
                .drop("stored")
            )
            self._set_aside(messages, tag)
            self.changes.append(newer_images, tag)
        self.catch_up()

    def catch_up(self) -> int:
        """Upsert pending `changes` commits into `images` and return the last applied commit number."""
        # Each write to `images` is tagged with the number of the `changes` commit that it applies.
        if (last_applied := self.images.last_tag()) is None:
            raise RuntimeError(
                "The master must be loaded before messages are merged into it."
            )
        for commit in self.changes.since(int(last_applied)):
            last_applied = str(commit.number)
            self.images.upsert(
                self.changes.read_commits(commit),
                last_applied,
                shuffled=True,
                stored=True,
            )
        return int(last_applied)

    @staticmethod
    def _newest(images: DataFrame) -> DataFrame:
        return get_latest_images(
            images.filter(F.col("security_id").isNotNull()), ["security_id"]
        )

    def _set_aside(self, images: DataFrame, tag: str) -> None:
        null_id_rows = images.filter(F.col("security_id").isNull())
        self.unidentified.append(
            null_id_rows.select(*STAGED_SECURITY_COLUMNS, "update_id"), tag
        )


class IncrementalMart:
    """A persisted mart with one row per id, synced with a `SecurityMaster` by converting only changed rows."""

    def __init__(
        self,
        master: SecurityMaster,
        path: str,
        class_map: DataFrame,
        strategy_crosswalk: DataFrame,
    ):
        self.master = master
        self.table = KeyedTable(master.spark, path, ["SECURITY_ID"])
        self.class_map = class_map
        self.strategy_crosswalk = strategy_crosswalk

    def merge(self, messages: DataFrame, batch_id: str, options: Options) -> None:
        """Merge staged messages into the master and propagate its changes to the mart."""
        self.master.merge(messages, batch_id)
        self.catch_up(options)

    def catch_up(self, options: Options) -> None:
        """Apply the master's pending changes to the mart in order, including any left by an interrupted run."""
        latest_commit_number = self.master.catch_up()
        last_applied = self.table.last_tag()
        if last_applied is None:
            self._convert(self.master.images.read(), latest_commit_number, options)
            return
        for commit in self.master.changes.since(int(last_applied)):
            self._convert(
                self.master.changes.read_commits(commit), commit.number, options
            )

    def _convert(
        self, changed_rows: DataFrame, commit_number: int, options: Options
    ) -> None:
        with scratch_scope():
            converted = convert_by_id(
                changed_rows, self.class_map, self.strategy_crosswalk, options
            )
            self.table.upsert(converted, str(commit_number), shuffled=True)
