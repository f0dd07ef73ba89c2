"""Input table sources: a folder of Parquet tables, a catalog schema, or tables managed by this library."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from secweave.sources.bucketing import Bucketing
from secweave.sources.catalog import (
    create_schema,
    create_view,
    parquet_table_identifier,
    qualified,
)
from secweave.sources.files import Folder
from secweave.sources.tables import PublishedTable, AppendOnlyTable

DEFAULT_DATABASE = "spark_catalog"
DEFAULT_SCHEMA = "raw"


def scan_source(
    spark: SparkSession,
    table: str,
    database: str = DEFAULT_DATABASE,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Read a raw table from the catalog."""
    return spark.read.table(qualified(database, schema, table))


@dataclass(frozen=True)
class TableLocation(ABC):
    """The serializable, session-independent location of a raw table."""

    kind: ClassVar[str]
    place: str

    def __str__(self) -> str:
        return f"{self.kind} {self.place}"

    @staticmethod
    def parse(text: str) -> TableLocation:
        kind, _, location = text.partition(" ")
        return {subclass.kind: subclass for subclass in TableLocation.__subclasses__()}[
            kind
        ](location)

    @abstractmethod
    def exists(self, spark: SparkSession) -> bool: ...

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame: ...

    @abstractmethod
    def sql_name(self, spark: SparkSession) -> str:
        """Return the table's SQL identifier."""

    def bucketing(self, spark: SparkSession) -> Bucketing | None:
        return None


class ParquetLocation(TableLocation):
    """A Parquet file or a folder of Parquet files."""

    kind = "parquet"

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.place).exists()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.place)

    def sql_name(self, spark: SparkSession) -> str:
        return parquet_table_identifier(self.place)


class CatalogLocation(TableLocation):
    """A catalog table or view, identified by its fully qualified name."""

    kind = "catalog"

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.place)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.table(self.place)

    def sql_name(self, spark: SparkSession) -> str:
        return self.place

    def bucketing(self, spark: SparkSession) -> Bucketing | None:
        return Bucketing.of_table(spark, self.place)


class StoredTableLocation(TableLocation):
    """An incrementally loaded `AppendOnlyTable`. The `file_name` column is not part of the raw table."""

    kind = "loaded"

    def exists(self, spark: SparkSession) -> bool:
        return AppendOnlyTable(spark, self.place).exists()

    def read(self, spark: SparkSession) -> DataFrame:
        return AppendOnlyTable(spark, self.place).read().drop("file_name")

    def sql_name(self, spark: SparkSession) -> str:
        return AppendOnlyTable(spark, self.place).sql_name()


class PublishedTableLocation(TableLocation):
    """A `PublishedTable`, resolved to its latest version at read time."""

    kind = "published"

    def exists(self, spark: SparkSession) -> bool:
        return PublishedTable(spark, self.place).exists()

    def read(self, spark: SparkSession) -> DataFrame:
        df = PublishedTable(spark, self.place).read()
        return df.drop("file_name") if "file_name" in df.columns else df

    def sql_name(self, spark: SparkSession) -> str:
        return PublishedTable(spark, self.place).sql_name()

    def bucketing(self, spark: SparkSession) -> Bucketing | None:
        version = PublishedTable(spark, self.place).latest()
        return version and version.bucketing


class Source(ABC):
    """A set of input tables, looked up by name: `source["securities"]`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        # Reusing the DataFrame pins the table's file listing, so all steps of a job see the same rows.
        if table not in self._opened:
            self._opened.setdefault(table, self.address(table).read(self.spark))
        return self._opened[table]

    def __contains__(self, table: str) -> bool:
        return self.address(table).exists(self.spark)

    @abstractmethod
    def address(self, table: str) -> TableLocation: ...

    def addresses(self, tables: Iterable[str]) -> dict[str, TableLocation]:
        """Return the locations of the given tables that this source contains, or may contain after a later load."""
        return {table: self.address(table) for table in tables}

    def sql_name(self, table: str) -> str:
        """Return a SQL identifier for the table that is valid in any session."""
        return self.address(table).sql_name(self.spark)

    def buckets(self, table: str, column: str) -> int | None:
        """Return the table's bucket count, or None if it is not bucketed by `column`."""
        bucketing = self.address(table).bucketing(self.spark)
        return (
            bucketing.count
            if bucketing and bucketing.column.lower() == column.lower()
            else None
        )


class CatalogSource(Source):
    """The tables of one schema in one database (a Spark catalog)."""

    def __init__(
        self,
        spark: SparkSession,
        database: str = DEFAULT_DATABASE,
        schema: str = DEFAULT_SCHEMA,
    ):
        super().__init__(spark)
        self.database = database
        self.schema = schema

    def address(self, table: str) -> TableLocation:
        return CatalogLocation(qualified(self.database, self.schema, table))


class FolderSource(Source):
    """The tables in a folder, each stored as a file or subfolder named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def address(self, table: str) -> TableLocation:
        return ParquetLocation(
            Folder(self.spark, f"{self.folder}/{table}.parquet").absolute
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table in the folder, creating the table if it does not exist."""
        df.write.parquet(self.address(table).place, mode="append")
        self._opened.pop(table, None)

    def attach(
        self, schema: str, tables: Iterable[str], location: str
    ) -> CatalogSource:
        """Register the tables as views in a catalog schema at `location`, without copying data."""
        create_schema(self.spark, schema, location)
        for table in tables:
            create_view(
                self.spark, schema, table, f"SELECT * FROM {self.sql_name(table)}"
            )
        return CatalogSource(self.spark, self.spark.catalog.currentCatalog(), schema)


class CompositeSource(Source):
    """A source that maps each table name to its own location."""

    def __init__(self, spark: SparkSession, locations: Mapping[str, TableLocation]):
        super().__init__(spark)
        self._listed = locations

    def __contains__(self, table: str) -> bool:
        return table in self._listed and super().__contains__(table)

    def address(self, table: str) -> TableLocation:
        if table not in self._listed:
            raise FileNotFoundError(
                f"There is no raw table {table} among {', '.join(self._listed)}"
            )
        return self._listed[table]

    def addresses(self, tables: Iterable[str]) -> dict[str, TableLocation]:
        return {table: self._listed[table] for table in tables if table in self._listed}


type Tables = Source | Mapping[str, DataFrame]
