"""Upsert batches of changed rows into a Parquet table that is hash-partitioned by key."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from secweave.operators.filters import drop_matched, keep_matched
from secweave.operators.skew import estimated_bytes
from secweave.session import create_local_df, new_session
from secweave.sources.files import Folder, VersionedRecord
from secweave.sources.scratch import materialize, scratch_scope
from secweave.sources.tables import (
    FILE_OPTIONS,
    ROW_GROUP_BYTES,
    PublishedTable,
    Version,
)

BUCKET_COLUMN = "key_bucket"
APPLIED = "_applied"

# Merges add files to a partition. Above this average small-file count, a merge compacts the partitions it rewrites.
SMALL_FILES_PER_BUCKET = 6
SMALL_FILE_BYTES = 8 * 2**20


class KeyedTable:
    """A table with one row per non-null key. `<path>/rows` is plain partitioned Parquet that any reader can query.

    A merge removes the batch's keys from the affected partitions, without shuffling their rows, and overwrites only
    those partitions. Their new content is staged first, so a merge interrupted during the overwrite is completed by
    the next call to `has` or `upsert`. A merge invalidates any DataFrame read from the table before it.

    Rows are hashed on `bucketed_by`, which defaults to the keys; these columns must never change for a key. The
    number of `buckets` is fixed by the first write and defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        schema: StructType | None = None,
        bucketed_by: list[str] | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.keys = keys
        self.schema = schema
        self.bucketed_by = bucketed_by or keys
        self._folder = Folder(spark, str(path))
        self._rows = Folder(spark, f"{path}/rows")
        self._staged = PublishedTable(spark, f"{path}/staged")
        self._buckets = VersionedRecord(spark, f"{path}/_buckets")
        self._shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._wanted_buckets = buckets or self._shuffle_partitions

    def exists(self) -> bool:
        return self._staged.exists()

    def last_tag(self) -> str | None:
        """Return the tag of the latest merge, first completing that merge if it was interrupted."""
        if (staged_version := self._staged.latest()) is None:
            return None
        folder = Folder(self.spark, staged_version.path)
        if not folder.holds(APPLIED):
            if staged_version.size.rows:
                self._overwrite_partitions(self._read_staged(staged_version))
            folder.write(APPLIED, b"")
        return staged_version.tag

    def has(self, tag: str) -> bool:
        """Return whether the latest merge has this tag. A restarted job only ever replays the latest merge."""
        return self.last_tag() == tag

    def read(self) -> DataFrame:
        """Read the table. Returns an empty DataFrame before the first write if a schema was declared."""
        return self._partitions().drop(BUCKET_COLUMN)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match any row of `keys_df` on the bucketing columns."""
        if not self.exists():
            return self.read()
        return keep_matched(self._touched_by(keys_df), keys_df, self.bucketed_by)

    def upsert(
        self,
        rows: DataFrame,
        tag: str = "",
        *,
        shuffled: bool = False,
        stored: bool = False,
    ) -> None:
        """Insert `rows`, which must be unique by key, replacing any existing rows with the same keys.

        The input is evaluated once, unless `stored` marks it as a plain scan that is not worth materializing again.
        Set `shuffled` if the input was last shuffled by the bucketing columns and those columns are strings.
        """
        if (previous_tag := self.last_tag()) == tag and tag:
            return
        with scratch_scope():
            if previous_tag is None:
                staged_df = self._start(rows, shuffled).limit(0)
            else:
                staged_df = self._merged(
                    rows if stored else materialize(rows), shuffled
                )
            self._staged.replace(staged_df, tag)
        self.last_tag()

    def _start(self, rows: DataFrame, shuffled: bool) -> DataFrame:
        """Write and return the initial load. No existing data is at risk, so only the tag needs staging."""
        if self._buckets.read() is not None and self._rows.exists():
            # Keep the output of an interrupted initial load for inspection, under a name that queries ignore.
            self._folder.rename(self._rows.name, f"_unfinished-rows-{uuid4().hex}")
        # Use Spark's shuffle hash function, so that a shuffle by key puts each bucket in a single task.
        self._buckets.write([self._wanted_buckets, "hash"])
        self._rows.create()
        self._overwrite_partitions(rows := self._clustered(rows, shuffled))
        return self.spark.read.schema(rows.schema).parquet(self._rows.absolute)

    def _merged(self, batch_df: DataFrame, shuffled: bool) -> DataFrame:
        """Return the merged content of the partitions affected by the batch."""
        unchanged_df = drop_matched(self._touched_by(batch_df), batch_df, self.keys)
        if self._is_fragmented():
            return self._clustered(unchanged_df.unionByName(batch_df))
        return unchanged_df.withColumn(BUCKET_COLUMN, self._bucket()).unionByName(
            self._clustered(batch_df, shuffled)
        )

    def _is_fragmented(self) -> bool:
        df, (num_buckets, _) = self._partitions(), self._layout()
        return (
            len(df.inputFiles())
            > SMALL_FILES_PER_BUCKET * num_buckets
            + estimated_bytes(df) // SMALL_FILE_BYTES
        )

    def _clustered(self, rows: DataFrame, shuffled: bool = False) -> DataFrame:
        """Add the bucket column and cluster the rows by it to reduce the number of output files."""
        rows, (num_buckets, hash_function) = (
            rows.withColumn(BUCKET_COLUMN, self._bucket()),
            self._layout(),
        )
        is_clustered = shuffled and (num_buckets, hash_function) == (
            self._shuffle_partitions,
            "hash",
        )
        return rows if is_clustered else rows.hint("rebalance", BUCKET_COLUMN)

    def _read_staged(self, staged_version: Version) -> DataFrame:
        """Read the staged rows in splits small enough for a task to sort by partition without spilling."""
        session = self.spark
        if (
            min(staged_version.size.bytes, session._jconf.filesMaxPartitionBytes())
            > ROW_GROUP_BYTES
        ):
            session = new_session(session)
            session.conf.set("spark.sql.files.maxPartitionBytes", ROW_GROUP_BYTES)
        return session.read.schema(staged_version.schema).parquet(staged_version.path)

    def _overwrite_partitions(self, rows: DataFrame) -> None:
        writer = rows.write.options(**FILE_OPTIONS, partitionOverwriteMode="dynamic")
        writer.parquet(self._rows.absolute, mode="overwrite", partitionBy=BUCKET_COLUMN)

    def _layout(self) -> tuple[int, str]:
        """Return the bucket count and hash function. Tables that record only the count use xxhash64."""
        bucket_spec = self._buckets.read()
        return (
            (bucket_spec, "xxhash64")
            if isinstance(bucket_spec, int)
            else tuple(bucket_spec)
        )

    def _bucket(self) -> Column:
        columns, (num_buckets, hash_function) = (
            F.col(name).cast("string") for name in self.bucketed_by
        ), self._layout()
        return F.pmod(
            F.call_function(hash_function, *columns), F.lit(num_buckets)
        ).cast("int")

    def _partitions(self) -> DataFrame:
        if staged_version := self._staged.latest():
            return self.spark.read.schema(staged_version.schema).parquet(
                self._rows.absolute
            )
        if self.schema is None:
            raise FileNotFoundError(
                f"No table has been published at {self._rows.absolute}"
            )
        return create_local_df(self.spark, [], self.schema)

    def _touched_by(self, batch_df: DataFrame) -> DataFrame:
        bucket_ids = [
            bucket for (bucket,) in batch_df.select(self._bucket()).distinct().collect()
        ]
        return (
            self._partitions()
            .filter(f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids or [-1]))})")
            .drop(BUCKET_COLUMN)
        )
