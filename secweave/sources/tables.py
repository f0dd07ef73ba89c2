"""Parquet tables with atomic overwrites or appends, so an interrupted job never leaves them partially written.

A write can carry a tag, such as a batch ID, which lets a restarted job detect that it was already committed.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from secweave.session import create_local_df
from secweave.sources.bucketing import Bucketing
from secweave.sources.catalog import (
    create_schema,
    quote_literal,
    parquet_table_identifier,
    qualified,
)
from secweave.sources.files import Folder
from secweave.sources.sizes import SizeEstimate, write_and_measure_size, cache_size

NUMBER_DIGITS = 10

# Use much stronger compression than Spark's default, and row groups that allow small input splits.
ROW_GROUP_BYTES = 32 * 2**20
FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(ROW_GROUP_BYTES)}


class Version(NamedTuple):
    """A committed version of a `PublishedTable`."""

    number: int
    tag: str
    path: str
    schema: StructType
    size: SizeEstimate
    bucketing: Bucketing | None


class PublishedTable:
    """A full-refresh table, double-buffered across two Spark catalog tables.

    Spark empties a table before overwriting it, so each write targets the older copy. It commits once the
    metadata file is written next to the data files. A failed write therefore leaves the table unchanged, readers
    of a version are safe until the second subsequent write, and there are never more than two copies.

    The copies are stored in the subfolders `copy-0` and `copy-1`; nothing else at the path is modified. They are
    registered in `catalog_schema`, which defaults to the session's current schema.
    """

    DESCRIPTION = "_version"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        catalog_schema: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.catalog_schema = catalog_schema
        self._folder = Folder(spark, str(path))
        self.path = self._folder.absolute

    def versions(self) -> list[Version]:
        """Return the committed versions on disk, newest first."""
        candidates = (self._described(copy_dir) for copy_dir in map(self._copy, (0, 1)))
        return sorted(filter(None, candidates), key=lambda version: -version.number)

    def latest(self) -> Version | None:
        return next(iter(self.versions()), None)

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self) -> DataFrame:
        """Read the latest version. A table with a declared schema reads as empty before its first write."""
        if self.schema is not None and not self.exists():
            return create_local_df(self.spark, [], self.schema)
        return self.read_version(self._required())

    def read_version(self, version: Version) -> DataFrame:
        """Read a version and cache its size. Spark only picks up bucketing when reading through the catalog."""
        if version.bucketing:
            return cache_size(self.spark.table(self._entered(version)), version.size)
        return cache_size(
            self.spark.read.schema(version.schema).parquet(version.path), version.size
        )

    def sql_name(self) -> str:
        """Return the SQL identifier of the latest version."""
        return self._entered(self._required())

    def replace(
        self, df: DataFrame, tag: str = "", bucketing: Bucketing | None = None
    ) -> Version:
        """Overwrite the table with `df`, which may be derived from the table's current version."""
        number = latest.number + 1 if (latest := self.latest()) else 1
        path = f"{self.path}/{self._copy(number)}"

        def write_version(observed_df: DataFrame) -> None:
            writer = (
                observed_df.write.format("parquet")
                .mode("overwrite")
                .options(**FILE_OPTIONS, path=path)
            )
            if bucketing:
                writer = writer.bucketBy(bucketing.count, bucketing.column).sortBy(
                    bucketing.column
                )
            writer.saveAsTable(self._name(number))

        self._create_schema()
        if number > 2:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._name(number - 2)}")
        size = write_and_measure_size(df, write_version)
        schema = df.schema.toNullable()
        meta = {
            "number": number,
            "tag": tag,
            "schema": schema.jsonValue(),
            "size": size,
            "bucketing": bucketing,
        }
        Folder(self.spark, path).write(self.DESCRIPTION, json.dumps(meta).encode())
        return Version(number, tag, path, schema, size, bucketing)

    @staticmethod
    def _copy(number: int) -> str:
        return f"copy-{number % 2}"

    def _described(self, copy_dir: str) -> Version | None:
        if not self._folder.holds(f"{copy_dir}/{self.DESCRIPTION}"):
            return None
        meta = json.loads(self._folder.read(f"{copy_dir}/{self.DESCRIPTION}"))
        schema = StructType.fromJson(meta["schema"])
        bucketing = meta["bucketing"] and Bucketing(*meta["bucketing"])
        return Version(
            meta["number"],
            meta["tag"],
            f"{self.path}/{copy_dir}",
            schema,
            SizeEstimate(*meta["size"]),
            bucketing,
        )

    def _required(self) -> Version:
        if (version := self.latest()) is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return version

    def _name(self, number: int) -> str:
        """Return a table name unique to the version, since sessions cache file listings by table name."""
        stem = re.sub(r"\W", "_", self._folder.name, flags=re.ASCII)[:64]
        name = f"{stem}_{sha256(self.path.encode()).hexdigest()[:12]}_v{number}"
        return (
            qualified(self.catalog_schema, name)
            if self.catalog_schema
            else qualified(name)
        )

    def _entered(self, version: Version) -> str:
        """Return the version's table name, re-registering it if the catalog did not outlive the writing process."""
        name = self._name(version.number)
        if not self.spark.catalog.tableExists(name):
            column, count = version.bucketing or (None, None)
            bucket_clause = (
                f"CLUSTERED BY ({qualified(column)}) INTO {count} BUCKETS"
                if version.bucketing
                else ""
            )
            self._create_schema()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({version.schema.toDDL()}) "
                f"USING parquet {bucket_clause} LOCATION {quote_literal(version.path)}"
            )
        return name

    def _create_schema(self) -> None:
        if self.catalog_schema:
            create_schema(self.spark, self.catalog_schema, self.path.rpartition("/")[0])


class Commit(NamedTuple):
    """A committed append to an `AppendOnlyTable`."""

    number: int
    tag: str
    path: str


def _commit_folder_name(number: str, tag: str) -> str:
    """Build a commit's folder name. The tag is percent-encoded using `@`, which neither globs nor URIs interpret."""
    return f"{number}-{quote(tag, safe='').replace('%', '@')}"


class AppendOnlyTable:
    """An append-only table. Each append is a numbered subfolder, committed once Spark writes its `_SUCCESS` marker."""

    MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, str(path))
        self.path = self._folder.absolute

    def history(self) -> Iterator[Commit]:
        """Yield commits, newest first. Commit folders are checked lazily as the caller iterates."""
        for name in self._folder.last_first("[0-9]*"):
            if self._folder.holds(f"{name}/_SUCCESS"):
                number, _, tag = name.partition("-")
                yield Commit(
                    int(number), unquote(tag.replace("@", "%")), f"{self.path}/{name}"
                )

    def since(self, number: int) -> list[Commit]:
        """Return the commits after the given commit number, oldest first."""
        return list(takewhile(lambda commit: commit.number > number, self.history()))[
            ::-1
        ]

    def latest(self) -> Commit | None:
        return next(self.history(), None)

    def exists(self) -> bool:
        return self.latest() is not None

    def has(self, tag: str) -> bool:
        """Return whether an append with this tag has been committed."""
        return any(
            self._folder.last_first(
                _commit_folder_name("[0-9]" * NUMBER_DIGITS, tag), holding="_SUCCESS"
            )
        )

    def read(self) -> DataFrame:
        """Read all committed rows. A table with a declared schema reads as empty before its first write."""
        return self.read_commits(*self.since(0))

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Read the rows written by the given commits."""
        if commits:
            return self._load([commit.path for commit in commits])
        if self.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return create_local_df(self.spark, [], self.schema)

    def sql_name(self) -> str:
        """Return the table's SQL identifier. Queries see each later append as Spark commits its files."""
        return parquet_table_identifier(f"{self.path}/[0-9]*")

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append `df`, unless an append with this tag has already been committed."""
        if tag and self.has(tag):
            return
        latest_dir = next(self._folder.last_first("[0-9]*"), None)
        if latest_dir and not self._folder.holds(f"{latest_dir}/_SUCCESS"):
            # Keep the incomplete write for inspection, under a name that queries ignore.
            self._folder.rename(latest_dir, f"_unfinished-{latest_dir}-{uuid4().hex}")
        number = 1 + int(latest_dir.partition("-")[0]) if latest_dir else 1
        self._save(
            df,
            f"{self.path}/{_commit_folder_name(str(number).zfill(NUMBER_DIGITS), tag)}",
        )

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.options(**FILE_OPTIONS, **self.MARK_SUCCESS).parquet(path)
        self.schema = df.schema

    def _load(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*paths)


def materialize_table(
    df: DataFrame, path: str, bucketing: Bucketing | None = None
) -> DataFrame:
    """Overwrite the `PublishedTable` at `path` and return its new contents."""
    table = PublishedTable(df.sparkSession, path)
    return table.read_version(
        table.replace(bucketing.cluster(df) if bucketing else df, bucketing=bucketing)
    )


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view, without persisting it, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
