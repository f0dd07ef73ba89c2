"""Load a landing folder into tables, recording every file and every rejected line."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.operators.lookups import lookup
from secweave.session import run_concurrently
from secweave.sources.csv_feeds import CROSSWALK_FEEDS, FEEDS, Feed, ParsedFiles
from secweave.sources.deliveries import HASHED_SUFFIX, Delivery, FeedFolder
from secweave.sources.files import VersionedRecord
from secweave.sources.raw import (
    CompositeSource,
    StoredTableLocation,
    PublishedTableLocation,
)
from secweave.sources.scratch import materialize, materialize_and_count, scratch_scope
from secweave.sources.tables import PublishedTable, AppendOnlyTable

# Larger backlogs are loaded in batches to limit the number of file names held at once.
DAYS_PER_LOAD = 64

INITIAL_LOAD_TAG = "opening rows"


class FeedTables:
    """The three tables of one feed under `<root>/<feed>`: `rows`, `rejects` and `manifest`.

    Source feeds are loaded incrementally by `load_new`. Hand-edited crosswalks are fully refreshed by `load_in_full`.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        self.spark = spark
        self.feed = feed
        self.is_replaced = feed in CROSSWALK_FEEDS
        table_cls = PublishedTable if self.is_replaced else AppendOnlyTable
        self.rows, self.rejects, self.manifest = (
            table_cls(spark, f"{root}/{feed.name}/{name}")
            for name in ("rows", "rejects", "manifest")
        )
        self.address = (
            PublishedTableLocation if self.is_replaced else StoredTableLocation
        )(self.rows.path)
        self._finished_days = VersionedRecord(
            spark, f"{root}/{feed.name}/finished_days"
        )
        self._listed_days = VersionedRecord(spark, f"{root}/{feed.name}/listed_days")

    def start_with(self, rows: DataFrame) -> None:
        """Seed a source feed's table with initial rows that have no source file. Repeated calls are no-ops."""
        null_file_name = F.lit(None).cast("string").alias("file_name")
        self.rows.append(
            rows.select(null_file_name, *self.feed.schema.names), INITIAL_LOAD_TAG
        )

    def load_new(self, landing: str, recheck: bool = False) -> None:
        """Append files whose names are not yet in the manifest, keeping the earliest day's file for duplicate names.

        Days that were already complete when previously loaded are not listed again unless `recheck` is set.
        Files are recorded in the manifest before their lines are written. If a load is interrupted in between,
        the next load completes those files first, so each is loaded exactly once. If any of them are missing
        from the landing folder by then, it raises `FileNotFoundError` until they are redelivered.
        """
        folder = FeedFolder(self.spark, f"{landing}/{self.feed.name}")
        self._finish_stopped_load(folder)
        completed_days = set(self._finished_days.read() or ())
        pending_days = [
            day for day in folder.days() if recheck or day not in completed_days
        ]
        for batch_index, days in enumerate(
            list(batched(pending_days, DAYS_PER_LOAD)) or [()]
        ):
            # Check completeness before listing files, since a day may complete while it is being loaded.
            completed_days.update(filter(folder.is_finished, days))
            self._listed_days.write(days)
            with scratch_scope():
                self._append_new(folder.open(days, undated=batch_index == 0))
            self._finished_days.write(sorted(completed_days))

    def load_in_full(self, landing: str) -> None:
        """Overwrite the tables with the current contents of the landing folder."""
        delivery = FeedFolder(self.spark, f"{landing}/{self.feed.name}").open()
        with scratch_scope():
            files = materialize(_deduplicate_files_by_name(delivery))
            parsed = self._parse(delivery, files)
            writes = [
                lambda: self.rows.replace(parsed.rows()),
                lambda: self.rejects.replace(parsed.rejects()),
                lambda: self.manifest.replace(parsed.manifest(files)),
            ]
            run_concurrently(self.spark, writes)

    def _append_new(self, delivery: Delivery) -> None:
        files = _deduplicate_files_by_name(delivery)
        last_commit = self.manifest.latest()
        if last_commit:
            files = lookup(
                files,
                self.manifest.read().select("file_name"),
                "file_name",
                "left_anti",
                stored=True,
            )
        files, file_count = materialize_and_count(files)
        if file_count or not last_commit:
            tag = f"load {last_commit.number + 1 if last_commit else 1}"
            parsed = self._parse(delivery, files, among_others=last_commit is not None)
            self.manifest.append(parsed.manifest(files), tag)
            self._append_lines(parsed, tag)

    def _finish_stopped_load(self, folder: FeedFolder) -> None:
        if (commit := self.manifest.latest()) and not (
            self.rows.has(commit.tag) and self.rejects.has(commit.tag)
        ):
            with scratch_scope():
                delivery, files = self._find_again(
                    folder, self.manifest.read_commits(commit)
                )
                self._append_lines(
                    self._parse(delivery, files, among_others=True), commit.tag
                )

    def _find_again(
        self, folder: FeedFolder, manifest_df: DataFrame
    ) -> tuple[Delivery, DataFrame]:
        """Locate an interrupted load's files, scanning all days only if some are missing from the days it listed."""
        listed_days = set(self._listed_days.read() or ())
        expected = manifest_df.count()
        for days in (sorted(listed_days.intersection(folder.days())), None):
            delivery = folder.open(days)
            matched_df = lookup(
                _deduplicate_files_by_name(delivery),
                manifest_df,
                "file_name",
                "left_semi",
            )
            files, actual = materialize_and_count(matched_df)
            if actual == expected:
                return delivery, files
        raise FileNotFoundError(
            f"{folder.path} lacks {expected - actual} of the {expected} files of a stopped load"
        )

    def _parse(
        self, delivery: Delivery, files: DataFrame, among_others: bool = False
    ) -> ParsedFiles:
        lines = delivery.lines()
        if among_others:
            # Prune files outside the name range without opening them. With dated names, this skips all earlier loads.
            first, last = files.agg(F.min("file_name"), F.max("file_name")).first()
            lines = lines.filter(
                F.col("file_name").between(first, last)
                | F.col("file_name").endswith(HASHED_SUFFIX)
            )
        return ParsedFiles(lines, self.feed, delivery.folder.path, only=files)

    def _append_lines(self, parsed: ParsedFiles, tag: str) -> None:
        writes = [
            lambda: self.rows.append(parsed.rows(), tag),
            lambda: self.rejects.append(parsed.rejects(), tag),
        ]
        run_concurrently(self.spark, writes)


def _deduplicate_files_by_name(delivery: Delivery) -> DataFrame:
    return (
        delivery.files()
        .groupBy("file_name")
        .agg(F.min("day_folder").alias("day_folder"))
    )


class LoadedSource(CompositeSource):
    """A conversion source backed by the `FeedTables` under a root. Views over these tables reflect later loads."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            {
                name: FeedTables(spark, root, feed).address
                for name, feed in FEEDS.items()
            },
        )
