"""A change data feed: numbered batches of mart changes that keep downstream replicas in sync.

A single extract is valid only for a replica that exactly matches the previous mart. Skipping an extract or applying
one twice silently corrupts the replica. Each batch therefore records the control total of the mart it produces.
A replica's own total then identifies its position in the feed, or shows that it has diverged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.operators.filters import split_by_keys
from secweave.operators.hierarchy import explode_copies
from secweave.operators.lookups import union_tiers
from secweave.plans.extract import (
    TARGET_COLUMNS,
    apply_change_extract,
    change_extract,
    row_hash,
    signed_copies,
)
from secweave.sources.scratch import materialize, scratch_scope
from secweave.sources.tables import Commit, PublishedTable, AppendOnlyTable

ROW_HASH = "_row_hash"


class OutOfStep(ValueError):
    """Raised when a table is inconsistent with the feed. The table is left unchanged."""


@dataclass(frozen=True)
class ControlTotal:
    """A table's row count and sum of row hashes. Includes duplicates and is independent of row order."""

    rows: int = 0
    checksum: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], copies: Column | int = 1
    ) -> ControlTotal:
        """Compute the total over `columns` in one scan. Each row is weighted by `copies`, which may be negative."""
        weight = F.lit(copies).cast("decimal(18,0)")
        sums = df.agg(
            F.sum(weight), F.sum(weight * row_hash(columns).cast("decimal(19,0)"))
        ).first()
        return cls(*(int(value or 0) for value in sums))

    @classmethod
    def after(cls, batch: Commit) -> ControlTotal:
        """Return the expected total after applying `batch`, parsed from its tag."""
        return cls(*map(int, batch.tag.split("_")[1:]))

    def __add__(self, other: ControlTotal) -> ControlTotal:
        return ControlTotal(self.rows + other.rows, self.checksum + other.checksum)


class ChangeFeed:
    """The change feed of one table, stored in batches under `<path>/batches`. The first batch is a full load.

    The producer diffs against its own snapshot, `<path>/sent`, so any number of builds may run between two batches.
    A feed has one producer and any number of read-only consumers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = TARGET_COLUMNS,
        key: str = "SECURITY_ID",
    ):
        self.spark = spark
        self.columns = list(columns)
        self.key = key
        self.batches = AppendOnlyTable(spark, f"{path}/batches")
        self._sent = f"{path}/sent"

    def send(self, df: DataFrame) -> DataFrame:
        """Append a stored table's changes since the last batch as a new batch, and return them.

        An unchanged table adds no batch, so an interrupted job is safe to rerun. Type changes raise `OutOfStep`.
        """
        df = df.select(self.columns)
        latest_batch = self.batches.latest()
        snapshot_df = self.receive(self._sent) if latest_batch else df.limit(0)
        if snapshot_df.dtypes != df.dtypes:
            raise OutOfStep(
                f"The column types differ from those in {self.batches.path}; start a new feed"
            )
        total = ControlTotal.of(df, self.columns)
        if latest_batch and total == ControlTotal.after(latest_batch):
            return self.batches.read_commits(latest_batch).limit(0)
        # A table may revert to an earlier state, so the total alone does not uniquely identify a batch.
        tag = f"{latest_batch.number if latest_batch else 0}_{total.rows}_{total.checksum}"
        with scratch_scope():
            self.batches.append(
                change_extract(snapshot_df, df, self.columns, self.key), tag
            )
        return self.batches.read_commits(self.batches.latest())

    def receive(self, target_path: str) -> DataFrame:
        """Sync the `PublishedTable` at `target_path` to the latest batch, and return its rows.

        The replica may be missing, empty, or equal to any previously sent snapshot, regardless of how it was loaded.
        All pending batches are applied in one write, and older ones are not read. Raises `OutOfStep` before
        writing anything if the replica was modified or the batches do not reconcile with their control total.
        """
        if (latest_batch := self.batches.latest()) is None:
            raise FileNotFoundError(f"Nothing has been sent to {self.batches.path}")
        replica = PublishedTable(
            self.spark,
            target_path,
            self.batches.read_commits(latest_batch).select(self.columns).schema,
        )
        if (current_df := replica.read()).columns != self.columns:
            raise OutOfStep(f"{replica.path} has other columns than the feed")
        total = ControlTotal.of(current_df, self.columns)
        if pending := self._batches_after(total, replica.path):
            changes = self.batches.read_commits(*pending)
            if total + ControlTotal.of(
                changes, self.columns, signed_copies()
            ) != ControlTotal.after(pending[-1]):
                raise OutOfStep(
                    f"Batches up to {pending[-1].path} are missing or damaged"
                )
            with scratch_scope():
                replica.replace(apply_changes(current_df, changes))
        elif not replica.exists():
            replica.replace(current_df)
        return replica.read()

    def _batches_after(self, total: ControlTotal, path: str) -> list[Commit]:
        """Return the batches committed since the table last had this control total, oldest first."""
        pending = []
        for batch in self.batches.history():
            if ControlTotal.after(batch) == total:
                return pending[::-1]
            pending.append(batch)
        if total.rows:
            raise OutOfStep(
                f"The {total.rows} rows of {path} are no table that was sent to {self.batches.path}"
            )
        return pending[::-1]


def apply_changes(target_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply any number of consecutive change extracts, given in any order, and return the resulting table.

    Only rows whose hash may match a removed row are compared on all columns. The remaining
    rows, whether existing or inserted, are not shuffled.
    """
    hash_col = row_hash(target_df.columns).alias(ROW_HASH)
    removed_hashes = materialize(changes.filter(signed_copies() < 0).select(hash_col))

    def split_by_removed_hashes(df: DataFrame) -> list[DataFrame]:
        return [
            part.drop(ROW_HASH)
            for part in split_by_keys(df.select("*", hash_col), removed_hashes)
        ]

    (affected_df, unaffected_df), (matched_changes, inserts) = split_by_removed_hashes(
        target_df
    ), split_by_removed_hashes(changes)
    inserts = explode_copies(
        inserts.select(*target_df.columns, signed_copies().alias("copies")).filter(
            "copies > 0"
        )
    )
    return union_tiers(
        unaffected_df, inserts, apply_change_extract(affected_df, matched_changes)
    )
