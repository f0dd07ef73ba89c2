"""Streaming jobs that consume change messages from Parquet files in an inbox directory.

Every job counts each message once, even if it is late or redelivered, so results are independent
of arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from abc import ABC
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from secweave.functions.conversions import seconds_between
from secweave.operators.columns import TargetColumn
from secweave.operators.lookups import lookup
from secweave.operators.sequences import previous, with_sequence
from secweave.plans import target
from secweave.plans.class_map import with_target_class
from secweave.plans.incremental import RECENCY_ORDER
from secweave.plans.mart import FULL_LAYOUT, convert_independently
from secweave.plans.options import Options
from secweave.plans.staging import stage_updates
from secweave.quality.freshness import FreshnessLimits
from secweave.quality.suites import MAX_FALLBACK_SHARE
from secweave.sources.keyed import KeyedTable
from secweave.sources.schemas import SECURITY_UPDATES
from secweave.sources.scratch import materialize
from secweave.sources.tables import AppendOnlyTable
from secweave.streaming.job import MAX_BYTES_PER_BATCH, StreamingJob

LATENESS_THRESHOLD = timedelta(hours=24)


class MessageJob(StreamingJob, ABC):
    """Base class for jobs that upsert the output of `stream` into `table` on `keys`."""

    keys: list[str]

    def __init__(self, spark: SparkSession, inbox: str, root: str):
        super().__init__(spark, root)
        self.inbox = str(inbox)

    @cached_property
    def table(self) -> KeyedTable | AppendOnlyTable:
        return KeyedTable(
            self.spark, f"{self.root}/table", self.keys, self.stream().schema
        )

    @cached_property
    def arrivals(self) -> DataFrame:
        """The stream of staged messages, including redelivered duplicates."""
        reader = self.spark.readStream.schema(SECURITY_UPDATES).option(
            "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
        )
        return stage_updates(reader.parquet(self.inbox))

    def messages(self, *columns: str) -> DataFrame:
        """Select `columns` from the staged messages and deduplicate on `update_id`. Only the IDs are kept in state."""
        return self.arrivals.select("update_id", *columns).dropDuplicates(["update_id"])

    def write(self, batch_df: DataFrame, tag: str) -> None:
        self.table.upsert(batch_df, tag)

    def is_written(self, tag: str) -> bool:
        return self.table.has(tag)

    def result(self) -> DataFrame:
        return self.table.read()


class ConformUpdates(MessageJob):
    """Convert each message to the mart schema independently and append it to a table."""

    LAYOUT = (TargetColumn("update_id", "update_id", "bigint"), *FULL_LAYOUT)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        class_map: DataFrame,
        strategy_crosswalk: DataFrame,
    ):
        super().__init__(spark, inbox, root)
        self.class_map = class_map
        self.strategy_crosswalk = strategy_crosswalk

    @cached_property
    def table(self) -> AppendOnlyTable:
        schema = StructType.fromDDL(
            ", ".join(f"{column.name} {column.data_type}" for column in self.LAYOUT)
        )
        return AppendOnlyTable(self.spark, f"{self.root}/table", schema)

    def stream(self) -> DataFrame:
        return self.arrivals.dropDuplicates(["update_id"])

    def write(self, batch_df: DataFrame, tag: str) -> None:
        messages_df = materialize(batch_df)
        converted_df = convert_independently(
            messages_df, self.class_map, self.strategy_crosswalk, Options(), self.LAYOUT
        )
        self.table.append(converted_df, tag)


class LatestSecurity(MessageJob):
    """Track the latest class, price and status of each security, along with its message count."""

    keys = ["security_id"]
    output_mode = "update"

    SHOWN = (
        "asset_class_code",
        "sub_asset_class_code",
        "latest_price",
        "price_date",
        "is_active",
    )

    def stream(self) -> DataFrame:
        latest_record = F.max(F.struct(*RECENCY_ORDER, *self.SHOWN))
        return (
            self.messages("security_id", "updated_at", "loaded_at", *self.SHOWN)
            .dropna(subset="security_id")
            .groupBy("security_id")
            .agg(
                *(
                    latest_record[name].alias(name)
                    for name in ("update_id", *self.SHOWN, "updated_at")
                ),
                F.count("*").alias("message_count"),
            )
        )


class QualityWindows(MessageJob):
    """Count data quality failures per hourly event-time window and alert when the unmapped rate is too high."""

    keys = ["window_start"]
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, class_map: DataFrame
    ):
        super().__init__(spark, inbox, root)
        self.class_map = class_map

    def stream(self) -> DataFrame:
        messages_df = self.messages(
            "security_id", "asset_class_code", "currency_iso", "updated_at", "loaded_at"
        )
        mapping_method = F.col("mapping_method")
        failure_conditions = {
            "null_ids": F.isnull("security_id"),
            "bad_currencies": F.length("currency_iso") != 3,
            "late_messages": seconds_between("updated_at", "loaded_at")
            > LATENESS_THRESHOLD.total_seconds(),
            "unmapped": mapping_method.isNull() | (mapping_method == target.FALLBACK),
        }
        return (
            with_target_class(messages_df.dropna(subset="updated_at"), self.class_map)
            .groupBy(F.window("updated_at", "1 hour"))
            .agg(
                F.count("*").alias("message_count"),
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in failure_conditions.items()
                ),
            )
            .select(
                F.col("window.start").alias("window_start"),
                "message_count",
                *failure_conditions,
                (F.col("unmapped") / F.col("message_count") > MAX_FALLBACK_SHARE).alias(
                    "alert"
                ),
            )
        )


class FeedGaps(MessageJob):
    """Detect gaps between loads of a country's feed that exceed the freshness limits.

    Loads are grouped into tumbling windows as long as the warning threshold. A longer gap cannot fit inside
    one window, so only each window's first and last load times are stored. Redeliveries affect neither.
    """

    keys = ["country_iso", "window_start"]
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        limits: FreshnessLimits = FreshnessLimits(),
    ):
        super().__init__(spark, inbox, root)
        self.limits = limits

    def stream(self) -> DataFrame:
        window_duration = f"{int(self.limits.warn_after.total_seconds())} seconds"
        return (
            self.arrivals.filter(
                (F.col("country_iso") != "") & F.col("loaded_at").isNotNull()
            )
            .groupBy("country_iso", F.window("loaded_at", window_duration))
            .agg(
                F.min("loaded_at").alias("first_load"),
                F.max("loaded_at").alias("last_load"),
            )
            .select(
                "country_iso",
                F.col("window.start").alias("window_start"),
                "first_load",
                "last_load",
            )
        )

    def result(self) -> DataFrame:
        # Each country has one row per time window, regardless of message volume.
        previous_load = F.lag("last_load").over(
            Window.partitionBy("country_iso").orderBy("window_start")
        )
        windows_df = self.table.read()
        gaps_df = windows_df.select(
            "country_iso",
            previous_load.alias("silent_from"),
            F.col("first_load").alias("resumed_at"),
        )
        gap_seconds = seconds_between("silent_from", "resumed_at")
        status_df = gaps_df.dropna().withColumns(
            {"gap_seconds": gap_seconds, "status": self.limits.status(gap_seconds)}
        )
        return status_df.filter(F.col("status") != "pass")


class ReclassificationAlerts(MessageJob):
    """Alert on each message that changes a security's target class.

    The table stores every mapped message with the security's previous class. A late message also updates
    the next row in event-time order, which may add, correct or retract that row's alert.
    """

    keys = ["update_id"]

    ORDER = ["updated_at", "update_id"]
    SCHEMA = """
        update_id bigint, security_id string, updated_at timestamp_ntz, old_class_code string, new_class_code string
    """

    def __init__(
        self, spark: SparkSession, inbox: str, root: str, class_map: DataFrame
    ):
        super().__init__(spark, inbox, root)
        self.class_map = class_map

    @cached_property
    def table(self) -> KeyedTable:
        schema = StructType.fromDDL(self.SCHEMA)
        return KeyedTable(
            self.spark,
            f"{self.root}/table",
            self.keys,
            schema,
            bucketed_by=["security_id"],
        )

    def stream(self) -> DataFrame:
        return self.messages("security_id", "updated_at", "asset_class_code").dropna()

    def write(self, batch_df: DataFrame, tag: str) -> None:
        mapped_df = with_target_class(materialize(batch_df), self.class_map)
        mapped_df = mapped_df.select(
            "security_id",
            *self.ORDER,
            F.col("tgt_asset_class_code").alias("new_class_code"),
        )
        incoming_df = materialize(mapped_df.dropna().withColumn("is_new", F.lit(True)))
        history_df = incoming_df.unionByName(
            self._neighbours(incoming_df), allowMissingColumns=True
        )
        previous_row = previous(F.struct("new_class_code", "is_new"))
        history_df = with_sequence(
            history_df, ["security_id"], self.ORDER, before=previous_row
        )
        changed_df = history_df.filter(F.col("is_new") | F.col("before.is_new"))
        upserts_df = changed_df.withColumn(
            "old_class_code", F.col("before.new_class_code")
        ).select(self.table.schema.names)
        self.table.upsert(upserts_df, tag)

    def _neighbours(self, incoming_df: DataFrame) -> DataFrame:
        """For each incoming security, return the last stored message before its earliest new one, and all later ones."""
        sort_key = F.struct(*self.ORDER)
        earliest_df = incoming_df.groupBy("security_id").agg(
            F.min(sort_key).alias("earliest")
        )
        stored_df = lookup(
            self.table.read_keys(earliest_df), earliest_df, "security_id", "inner"
        )
        # Each later message gets its own group. Earlier messages share a null key, so only their latest is kept.
        grouped = stored_df.groupBy(
            "security_id", F.when(sort_key > F.col("earliest"), F.col("update_id"))
        )
        return grouped.agg(
            F.max(F.struct(*self.ORDER, "new_class_code")).alias("last")
        ).select("security_id", "last.*")

    def result(self) -> DataFrame:
        return self.table.read().filter(
            F.col("old_class_code") != F.col("new_class_code")
        )
