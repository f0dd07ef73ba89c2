"""The destination of a build: one folder, and optionally one catalog schema, per layer."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.operators.lookups import union_tiers
from secweave.plans import staging
from secweave.quality.runner import CheckRun
from secweave.session import run_concurrently
from secweave.sources.bucketing import Bucketing
from secweave.sources.catalog import create_schema, create_view, qualified
from secweave.sources.csv_feeds import FEEDS
from secweave.sources.files import Folder, VersionedRecord
from secweave.sources.raw import (
    TableLocation,
    CompositeSource,
    PublishedTableLocation,
    Source,
    Tables,
)
from secweave.sources.tables import PublishedTable

# The layer of each published relation, in build order.
LAYER_BY_RELATION = {
    "class_crosswalk": "crosswalks",
    "strategy_crosswalk": "crosswalks",
    "stage_securities": "staging",
    "stage_asset_classes": "staging",
    "map_asset_classes": "mappings",
    "map_strategies": "mappings",
    "securities_mart": "marts",
}
LAYERS = tuple(dict.fromkeys(LAYER_BY_RELATION.values()))

# Relations that are never materialized, each mapped to (raw table, staging function, SQL builder).
VIEWS = {
    "stage_securities": (
        "securities",
        staging.stage_securities,
        staging.securities_view,
    ),
    "stage_asset_classes": (
        "asset_classes",
        staging.stage_asset_classes,
        staging.asset_classes_view,
    ),
}

RAW_TABLES = tuple(FEEDS)


def key_counts(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count and the first column's distinct and null counts."""
    key = df[0]
    return [
        F.count("*").alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(key.isNull()).alias("null_keys"),
    ]


class Warehouse:
    """Provides access to published relations by name: `warehouse["securities_mart"]`.

    Tables are stored under `<root>/<layer>/<relation>`. The two staging relations are views over their raw tables.
    With a `namespace`, later sessions can query each relation through the view `<namespace>_<layer>.<relation>`,
    which switches to new data only once it is fully written. `staging_schema` overrides the staging layer's schema.

    The build metadata under the root records the raw table locations and these catalog names, so a later
    session needs only the root to refresh, rebuild or validate the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        staging_schema: str | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, str(root)).absolute
        self._record = VersionedRecord(spark, f"{self.root}/_build")
        metadata = self._record.read() or {}
        self.namespace = namespace or metadata.get("namespace")
        self.staging_schema = staging_schema or metadata.get("staging_schema")
        self._schemas = {
            layer: f"{self.namespace}_{layer}" for layer in LAYERS if self.namespace
        }
        if self.staging_schema:
            self._schemas["staging"] = self.staging_schema

    def __contains__(self, relation: str) -> bool:
        if relation in VIEWS:
            return self.has_view(relation) or self.knows_source()
        return relation in LAYER_BY_RELATION and self.table(relation).exists()

    def __getitem__(self, relation: str) -> DataFrame:
        if relation not in VIEWS:
            return self.table(relation).read()
        if self.has_view(relation):
            return self.spark.table(qualified(self._schemas["staging"], relation))
        raw_table, stage, _ = VIEWS[relation]
        return stage(self.source()[raw_table])

    def table(self, relation: str) -> PublishedTable:
        """Return the table that stores a relation."""
        layer = LAYER_BY_RELATION[relation]
        return PublishedTable(
            self.spark,
            f"{self.root}/{layer}/{relation}",
            catalog_schema=self._schemas.get(layer),
        )

    def has_view(self, relation: str) -> bool:
        """Return whether the relation is registered in this session's catalog."""
        schema = self._schemas.get(LAYER_BY_RELATION[relation])
        return schema is not None and self.spark.catalog.tableExists(
            qualified(schema, relation)
        )

    def holds(self, relation: str, run_tag: str) -> bool:
        """Return whether the relation is a table whose latest version was published by the given run."""
        latest_version = None if relation in VIEWS else self.table(relation).latest()
        return latest_version is not None and latest_version.tag == run_tag

    def knows_source(self) -> bool:
        return self._record.read() is not None

    def source(self) -> Source:
        """Return a source that reads the current contents of the build's raw tables."""
        if (metadata := self._record.read()) is None:
            raise FileNotFoundError(f"Nothing has been built in {self.root}")
        return CompositeSource(
            self.spark,
            {
                table: TableLocation.parse(location)
                for table, location in metadata["raw_tables"].items()
            },
        )

    def keep_raw(
        self, tables: Mapping[str, DataFrame], beside: Tables | None = None
    ) -> Source:
        """Write raw tables under `<root>/raw`, bucketing the master by id, and return them as a source.

        The source also includes the other tables in `beside`, referenced in place or, if they are plain DataFrames, written too.
        """
        locations = {}
        if isinstance(beside, Source):
            locations = beside.addresses(RAW_TABLES)
        elif beside is not None:
            tables = {
                **{table: beside[table] for table in RAW_TABLES if table in beside},
                **tables,
            }
        written_locations = run_concurrently(
            self.spark,
            [partial(self._keep_raw_table, *entry) for entry in tables.items()],
        )
        return CompositeSource(
            self.spark, locations | dict(zip(tables, written_locations))
        )

    def publish_staging(self, source: Source, strict: bool = False) -> None:
        """Record the raw table locations in the build metadata and, if there is a staging schema, create its views."""
        raw_tables = {
            table: str(location)
            for table, location in source.addresses(RAW_TABLES).items()
        }
        catalog_names = {
            "namespace": self.namespace,
            "staging_schema": self.staging_schema,
        }
        self._record.write({**catalog_names, "raw_tables": raw_tables})
        if "staging" in self._schemas:
            for relation, (raw_table, _, build_query) in VIEWS.items():
                if raw_table in source:
                    self._create_view(relation, build_query(source, strict))

    def publish(
        self,
        relation: str,
        df: DataFrame,
        run_tag: str = "",
        bucketing: Bucketing | None = None,
        inspection: CheckRun | None = None,
    ) -> DataFrame:
        """Overwrite a stored relation and return the published version. If given, `inspection` observes the write."""
        table = self.table(relation)
        version = (inspection or CheckRun()).watch(
            relation,
            df,
            lambda observed_df: table.replace(observed_df, run_tag, bucketing),
        )
        self.announce(relation)
        return table.read_version(version)

    def announce(self, relation: str) -> None:
        """Point the relation's view, if it has one, at the current version of its table."""
        if LAYER_BY_RELATION[relation] in self._schemas:
            self._create_view(
                relation, f"SELECT * FROM {self.table(relation).sql_name()}"
            )

    def inventory(self) -> DataFrame:
        """Return one row per published relation, with its row count and its first column's distinct and null counts."""
        return union_tiers(
            *(
                self._describe(relation)
                for relation in LAYER_BY_RELATION
                if relation in self
            )
        )

    def _describe(self, relation: str) -> DataFrame:
        df = self[relation]
        return df.agg(
            F.lit(LAYER_BY_RELATION[relation]).alias("layer"),
            F.lit(relation).alias("relation"),
            *key_counts(df),
        )

    def _keep_raw_table(self, name: str, df: DataFrame) -> TableLocation:
        table = PublishedTable(self.spark, f"{self.root}/raw/{name}/table")
        bucketing = (
            Bucketing.like_shuffles(self.spark, "sec_id")
            if name == "securities"
            else None
        )
        table.replace(bucketing.cluster(df) if bucketing else df, bucketing=bucketing)
        return PublishedTableLocation(table.path)

    def _create_view(self, relation: str, query: str) -> None:
        layer = LAYER_BY_RELATION[relation]
        create_schema(self.spark, self._schemas[layer], f"{self.root}/{layer}")
        create_view(self.spark, self._schemas[layer], relation, query)
