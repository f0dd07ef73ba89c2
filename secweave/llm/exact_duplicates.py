"""Incremental exact deduplication using an extendible hash index on shared storage.

A text's key is a prefix of its SHA-256. A directory maps the key's leading bits to a bucket: a Parquet folder with
one entry per distinct text. Adding a batch takes three steps:

1. Count the incoming bytes per key range and split overflowing buckets. Splitting a bucket that has only one slot
   doubles the directory.
2. Assign each affected bucket to one task, which reads its existing and new entries in key order. Key collisions
   are resolved by chaining, and entries are merged only if their texts are byte-identical.
3. Commit the new directory. The index is unchanged until then, so an interrupted job can safely be rerun.

Heavily duplicated texts (hot keys) are pre-aggregated per partition, then by salted key, before the final merge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from itertools import groupby
from operator import attrgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from secweave.llm.frames import (
    attach,
    deduplicate_by_key,
    temp_column_name,
    text_or_empty,
)
from secweave.llm.hash_directory import MAX_DEPTH, Bucket, HashDirectory
from secweave.llm.tasks import CHUNK_BYTES, ship_package
from secweave.operators.lookups import lookup
from secweave.session import create_local_df
from secweave.sources.files import VersionedRecord
from secweave.sources.scratch import (
    materialize,
    materialize_and_count,
    create_scratch_folder,
)

BUCKET_BYTES = 64 << 20
KEY_BITS = 60

# Per-entry overhead, excluding the text.
ENTRY_BYTES = 100

# Cap on the number of hot keys. Any key beyond the cap accounts for under 1/100,000 of a batch's bytes.
MAX_HOT_KEYS = 100_000
SALTS_PER_HOT_KEY = 512

ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "digest": pa.binary(),
        "text": pa.binary(),
        "keep_id": pa.int64(),
        "keep_chars": pa.int64(),
        "group_size": pa.int64(),
        "first_batch": pa.int32(),
    }
)

type Normaliser = Callable[[Column], Column]


def as_written(text: Column) -> Column:
    return text


def without_white_space(text: Column) -> Column:
    """Remove all spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    for char in " \t\n\v\f\r":
        text = F.replace(text, F.lit(char))
    return text


def group_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = as_written
) -> DataFrame:
    """Return the per-row duplicate report from `HashIndex.add`, using a new temporary index."""
    return (
        HashIndex(
            docs.sparkSession, create_scratch_folder(docs.sparkSession), normalise
        )
        .add(docs)
        .drop("seen_before")
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = as_written
) -> DataFrame:
    """Deduplicate by text, keeping all columns of the survivor that `group_exact_duplicates` selects per group."""
    index = HashIndex(
        docs.sparkSession, create_scratch_folder(docs.sparkSession), normalise
    )
    survivor_col = temp_column_name()
    report = index.add(docs)
    digest = _digest(normalise(text_or_empty()))
    survivors = (
        index.entries()
        .where(F.col("group_size") > 1)
        .select("digest", F.struct(*_SURVIVOR_FIELDS).alias(survivor_col))
    )
    is_survivor = F.isnull(survivor_col) | (
        F.col(survivor_col) == F.struct(*_survivor_columns())
    )
    surviving_docs = (
        attach(docs, digest, survivors).where(is_survivor).drop(survivor_col)
    )
    return deduplicate_by_key(
        surviving_docs, digest, report.where("kept").select(F.unhex("text_sha256"))
    )


class HashIndex:
    """A single-writer index of the distinct texts across all ingested batches, persisted in `folder`.

    Texts are duplicates if they are byte-identical after `normalise`. Neither `normalise` nor `key_bits` may change
    once the index exists. Superseded bucket files are no longer read; cleanup is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        normalise: Normaliser = as_written,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.normalise = normalise
        self.bucket_bytes = bucket_bytes
        self.key_bits = key_bits
        self._record = VersionedRecord(spark, f"{self.folder}/directory")
        self._state = self._record.read() or {
            "key_bits": key_bits,
            "batches": [],
            "files": {"1": None},
        }
        if not 0 < key_bits <= KEY_BITS or key_bits != self._state["key_bits"]:
            raise ValueError(
                f"Keys have 1 to {KEY_BITS} bits, and as many as when the index was begun"
            )

    def directory(self) -> HashDirectory:
        return HashDirectory(self.files())

    def files(self) -> dict[Bucket, str | None]:
        """Map each bucket to its subfolder, or to None if the bucket is empty."""
        return {
            Bucket.numbered(int(number)): name
            for number, name in self._state["files"].items()
        }

    def entries(self, buckets: Iterable[Bucket] | None = None) -> DataFrame:
        """Read one row per distinct text from the given buckets (all by default); see `ENTRY_SCHEMA`."""
        files = self.files()
        paths = [
            f"{self.folder}/{files[bucket]}"
            for bucket in (files if buckets is None else buckets)
            if files[bucket]
        ]
        schema = from_arrow_schema(ENTRY_SCHEMA)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Index each row's full `text`, unless the named batch is already committed, and return a per-row report.

        Among duplicates across all batches, the survivor is the row with the most code points before normalisation,
        with ties broken by lowest id. The report has each row's `doc_id`, the survivor's id as `keep_id`, the
        `group_size`, whether the row is `kept`, the `text_sha256` of its normalised text, and whether that text was
        `seen_before` this batch.

        Null text is treated as empty, and texts are compared as bytes even if they are invalid UTF-8. Null ids sort
        last in ties. Identical rows are all counted and share the same `kept` value. Empty input adds no entries and
        returns no rows. No other columns are read.
        """
        batches = self._state["batches"]
        batch_number = (
            batches.index(batch)
            if batch is not None and batch in batches
            else len(batches)
        )
        new_entries = self._as_entries(docs, batch_number)
        entry_metadata = materialize(
            new_entries.select("key", "digest", *_SURVIVOR_FIELDS, _entry_bytes())
        )
        if batch_number == len(batches):
            self._commit(self._insert(new_entries, entry_metadata), batch)

        duplicates = self.entries().where(F.col("group_size") > 1)
        groups = duplicates.select(
            "digest",
            F.struct(*_SURVIVOR_FIELDS).alias("keeper"),
            "group_size",
            "first_batch",
        )
        survivor = F.coalesce("keeper", F.struct(*_SURVIVOR_FIELDS))
        return lookup(entry_metadata, groups, "digest").select(
            F.col("keep_id").alias("doc_id"),
            survivor["keep_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (survivor == F.struct(*_SURVIVOR_FIELDS)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            F.coalesce(F.col("first_batch") < batch_number, F.lit(False)).alias(
                "seen_before"
            ),
        )

    def _as_entries(self, docs: DataFrame, batch_number: int) -> DataFrame:
        texts = docs.select(
            self.normalise(text_or_empty()).cast("binary").alias("text"),
            *_survivor_columns(),
        )
        digest_prefix = F.conv(
            F.hex(F.substring("digest", 1, 8)).substr(1, KEY_BITS // 4), 16, 10
        ).cast("long")
        entry_columns = {
            "key": F.shiftright(digest_prefix, KEY_BITS - self.key_bits),
            "group_size": F.lit(1).cast("long"),
            "first_batch": F.lit(batch_number),
        }
        # Exploding a one-element array stops downstream filters from recomputing the normalisation and hash.
        hashed = texts.withColumn("digest", F.explode(F.array(_digest(F.col("text")))))
        return hashed.withColumns(entry_columns).select(ENTRY_SCHEMA.names)

    def _insert(
        self, new_entries: DataFrame, entry_metadata: DataFrame
    ) -> dict[Bucket, str | None]:
        """Rewrite the buckets affected by the new entries and return the subfolders of all buckets."""
        key_sizes = materialize(
            entry_metadata.groupBy("key").agg(
                F.sum("bytes").alias("bytes"), F.max("bytes").alias("one_copy")
            )
        )
        if (batch_bytes := key_sizes.agg(F.sum("bytes")).first()[0]) is None:
            return self.files()
        ship_package(self.spark)
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        is_hot = (
            F.col("bytes") - F.col("one_copy")
            > min(self.bucket_bytes, batch_bytes / n_partitions) / 2
        )
        hot_keys, n_hot_keys = materialize_and_count(
            key_sizes.where(is_hot).orderBy(F.desc("bytes")).limit(MAX_HOT_KEYS)
        )
        if n_hot_keys:
            new_entries = _preaggregate_hot_keys(new_entries, hot_keys.select("key"))
        key_sizes = key_sizes.select(
            "key",
            F.when(is_hot, F.col("one_copy")).otherwise(F.col("bytes")).alias("bytes"),
        )

        directory, files = self.directory(), self.files()
        incoming_bytes = self._bytes_by_prefix(key_sizes, directory.depth)
        affected = [
            bucket
            for bucket in directory.buckets()
            if incoming_bytes[bucket.span(directory.depth)].any()
        ]
        existing = self.entries(affected)
        target_buckets = self._make_room(
            directory,
            affected,
            key_sizes.union(existing.select("key", _entry_bytes())),
            incoming_bytes,
            n_partitions,
        )

        generation = uuid4().hex
        self._by_owner(
            new_entries.union(existing), directory, target_buckets
        ).write.parquet(f"{self.folder}/{generation}", partitionBy="bucket")
        new_files = {
            bucket: f"{generation}/bucket={bucket.number}" for bucket in target_buckets
        }
        return {
            bucket: new_files.get(bucket, files.get(bucket))
            for bucket in directory.buckets()
        }

    def _make_room(
        self,
        directory: HashDirectory,
        affected: list[Bucket],
        key_sizes: DataFrame,
        incoming_bytes: np.ndarray,
        n_partitions: int,
    ) -> list[Bucket]:
        """Split the affected buckets to meet the size and parallelism targets, and return the non-empty ones."""
        min_depth = (n_partitions - 1).bit_length()
        # Measure sizes at a depth that can split the largest slot into parts a quarter of the bucket size.
        required_depth = (
            directory.depth
            + (4 * (int(incoming_bytes.max()) // self.bucket_bytes + 2)).bit_length()
        )
        depth = min(max(required_depth, min_depth), self.key_bits, MAX_DEPTH)
        prefix_sizes = self._bytes_by_prefix(key_sizes, depth)

        def should_split(bucket: Bucket) -> bool:
            n_bytes = prefix_sizes[bucket.span(depth)].sum()
            return bucket.depth < depth and n_bytes > (
                self.bucket_bytes if bucket.depth >= min_depth else 0
            )

        leaves = (
            leaf
            for bucket in affected
            for leaf in directory.split_while(bucket, should_split)
        )
        return [leaf for leaf in leaves if prefix_sizes[leaf.span(depth)].any()]

    def _prefix(self, depth: int) -> Column:
        return F.shiftright("key", self.key_bits - depth)

    def _bytes_by_prefix(self, key_sizes: DataFrame, depth: int) -> np.ndarray:
        prefixes, sums = (
            key_sizes.groupBy(self._prefix(depth)).agg(F.sum("bytes")).toArrow().columns
        )
        prefix_sizes = np.zeros(1 << depth, np.int64)
        prefix_sizes[prefixes.to_numpy()] = sums.to_numpy()
        return prefix_sizes

    def _by_owner(
        self, entries: DataFrame, directory: HashDirectory, target_buckets: list[Bucket]
    ) -> DataFrame:
        """Repartition entries into one partition per bucket using the directory, then merge duplicates."""
        partition_ids = {
            bucket: partition_id for partition_id, bucket in enumerate(target_buckets)
        }
        slots = (
            (slot, partition_ids[bucket], bucket.number)
            for slot, bucket in enumerate(directory.slots)
            if bucket in partition_ids
        )
        routing_table = F.broadcast(
            create_local_df(self.spark, slots, "slot long, owner int, bucket int")
        )
        in_slot = self._prefix(directory.depth) == F.col("slot")
        merged = _merged(
            entries.join(routing_table, in_slot, "left").repartitionById(
                len(target_buckets), "owner"
            )
        )
        return merged.join(routing_table, in_slot, "left").drop("slot", "owner")

    def _commit(self, files: dict[Bucket, str | None], batch: str | None) -> None:
        files_by_number = {str(bucket.number): name for bucket, name in files.items()}
        state = {
            **self._state,
            "batches": [*self._state["batches"], batch],
            "files": files_by_number,
        }
        self._record.write(state)
        self._state = state


_SURVIVOR_FIELDS = ("keep_id", "keep_chars")


def _survivor_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("keep_id"),
        F.length(text_or_empty()).cast("long").alias("keep_chars"),
    ]


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _entry_bytes() -> Column:
    return (F.octet_length("text").cast("long") + ENTRY_BYTES).alias("bytes")


def _preaggregate_hot_keys(new_entries: DataFrame, hot_keys: DataFrame) -> DataFrame:
    hot_entries, other_entries = (
        new_entries.join(F.broadcast(hot_keys), "key", how)
        for how in ("left_semi", "left_anti")
    )
    salted = _merged(hot_entries).withColumn(
        "helper", F.spark_partition_id() % SALTS_PER_HOT_KEY
    )
    return other_entries.union(_merged(salted.repartition("key", "helper")))


def _merged(entries: DataFrame) -> DataFrame:
    """Merge entries with identical texts within each partition, processing one collision chain at a time."""
    sorted_entries = entries.select(ENTRY_SCHEMA.names).sortWithinPartitions("key")
    return sorted_entries.mapInArrow(_merge_chains, from_arrow_schema(ENTRY_SCHEMA))


@dataclass(slots=True)
class _Entry:
    key: int
    digest: bytes
    text: bytes
    keep_id: int | None
    keep_chars: int
    group_size: int
    first_batch: int

    def absorb(self, other: _Entry) -> None:
        survivor = min(
            self,
            other,
            key=lambda entry: (
                -entry.keep_chars,
                entry.keep_id is None,
                entry.keep_id or 0,
            ),
        )
        self.keep_id, self.keep_chars = survivor.keep_id, survivor.keep_chars
        self.group_size += other.group_size
        self.first_batch = min(self.first_batch, other.first_batch)


def _merge_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        _Entry(*values)
        for batch in batches
        for values in zip(*batch.to_pydict().values())
    )
    buffer, n_bytes = [], 0
    for _, key_group in groupby(entries, attrgetter("key")):
        for entry in _merge_entries_by_text(key_group):
            buffer.append(entry)
            n_bytes += len(entry.text) + ENTRY_BYTES
        if n_bytes > CHUNK_BYTES:
            yield _to_record_batch(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _merge_entries_by_text(key_group: Iterable[_Entry]) -> list[_Entry]:
    """Merge entries that share a key into one entry per distinct text."""
    chain = []
    for entry in key_group:
        for existing in chain:
            if existing.text == entry.text:
                existing.absorb(entry)
                break
            # The digest is the join key between rows and entries, so it must identify a single text.
            if existing.digest == entry.digest:
                raise RuntimeError(
                    f"Two different texts have the SHA-256 {entry.digest.hex()}"
                )
        else:
            chain.append(entry)
    return chain


def _to_record_batch(entries: list[_Entry]) -> pa.RecordBatch:
    columns = {
        field.name: [getattr(entry, field.name) for entry in entries]
        for field in fields(_Entry)
    }
    return pa.record_batch(columns, schema=ENTRY_SCHEMA)
