"""Jobs that convert the security master and publish its layers."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.functions.conversions import timestamp_ntz_literal
from secweave.operators.lookups import lookup, union_tiers
from secweave.plans import build, extract, nightly, quarantine, staging
from secweave.plans.change_feed import ChangeFeed
from secweave.plans.conversion import Conversion
from secweave.plans.incremental import IncrementalMart, SecurityMaster
from secweave.plans.options import Options
from secweave.plans.status import build_status
from secweave.plans.warehouse import VIEWS, Warehouse, key_counts
from secweave.quality.validation import Run, validate
from secweave.queries.context import (
    LATER_RUN_TIME,
    RUN_TIME,
    load_updates,
    new_namespace,
    new_warehouse,
    open_conversion,
    copy_raw_tables,
    reopen_warehouse,
)
from secweave.session import create_local_df, new_session, run_concurrently
from secweave.sources.csv_feeds import FEEDS
from secweave.sources.deliveries import land_deliveries
from secweave.sources.loading import FeedTables, LoadedSource
from secweave.sources.raw import FolderSource
from secweave.sources.scratch import create_scratch_folder
from secweave.sources.tables import AppendOnlyTable
from secweave.streaming.replay import split_messages_by_load_time

# Cutoff that splits the delivered files into two loads.
SECOND_LOAD_FROM = datetime(2026, 3, 16)

logger = logging.getLogger(__name__)


def _publish(
    spark: SparkSession, data_dir: str, relation: str, **options: object
) -> DataFrame:
    return build.publish_relation(
        open_conversion(spark, data_dir, **options), new_warehouse(spark), relation
    )


def _log_results(results_df: DataFrame) -> None:
    for result in results_df.collect():
        level = logging.INFO if result.status == "pass" else logging.WARNING
        logger.log(
            level, "%s: %s (%s)", result.check_name, result.status, result.observed
        )


def _publish_view(
    spark: SparkSession, data_dir: str, relation: str, raw_table: str
) -> DataFrame:
    warehouse = new_warehouse(spark, new_namespace())
    source = FolderSource(spark, data_dir).attach(
        f"{warehouse.namespace}_raw", [raw_table], f"{warehouse.root}/raw"
    )
    warehouse.publish_staging(source)
    return warehouse[relation]


def stage_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw security master from the catalog, clean and cast every row, and publish it as a view."""
    return _publish_view(spark, data_dir, "stage_securities", "securities")


def stage_asset_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned taxonomy as a recursive view with each class's root, name path and depth."""
    return _publish_view(spark, data_dir, "stage_asset_classes", "asset_classes")


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both staging views, and profile them from new sessions before and after a raw security master load.

    The views must outlive the job, so their tables are stored in a new directory under `spark.sql.warehouse.dir`.
    """
    schema = f"{new_namespace()}_staging"
    root = f"{spark.conf.get('spark.sql.warehouse.dir')}/{schema}"
    raw_source = copy_raw_tables(
        spark, data_dir, "securities", "asset_classes", to=f"{root}/raw"
    )
    build.publish_staging(
        raw_source, Warehouse(spark, root, staging_schema=schema), Options(RUN_TIME)
    )

    def profile_views(phase: str) -> DataFrame:
        session = new_session(spark)
        latest_load = F.max("loaded_at").alias("newest_loaded_at")
        views = {name: session.table(f"{schema}.{name}") for name in VIEWS}
        profile_df = union_tiers(
            *(
                view.agg(
                    F.lit(phase).alias("phase"),
                    F.lit(name).alias("relation"),
                    *key_counts(view),
                    latest_load,
                )
                for name, view in views.items()
            )
        )
        return create_local_df(spark, profile_df.collect(), profile_df.schema)

    before_load_df = profile_views("published")
    load_updates(raw_source, data_dir)
    return before_load_df.union(profile_views("after_load"))


def staging_follows_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views once, load the deliveries in two batches, and query the views after each.

    Returns the rows of the class view for each `phase`, with the number of staged securities in each class.
    """
    source = FolderSource(spark, data_dir)
    root = create_scratch_folder(spark)
    schema = f"{new_namespace()}_staging"
    feeds = [
        FeedTables(spark, f"{root}/raw", FEEDS[name])
        for name in ("securities", "asset_classes")
    ]
    run_concurrently(
        spark,
        [partial(tables.start_with, source[tables.feed.name]) for tables in feeds],
    )
    warehouse = Warehouse(spark, f"{root}/built", staging_schema=schema)
    build.publish_staging(
        LoadedSource(spark, f"{root}/raw"), warehouse, Options(RUN_TIME)
    )

    snapshots = AppendOnlyTable(spark, f"{root}/seen")
    is_first_load = F.col("delivered_at") < timestamp_ntz_literal(SECOND_LOAD_FROM)
    for phase, predicate in {
        "first_load": is_first_load,
        "second_load": ~is_first_load,
    }.items():
        land_deliveries(
            source["feed_files"].filter(predicate),
            f"{root}/landing",
            [tables.feed.name for tables in feeds],
        )
        run_concurrently(
            spark, [partial(tables.load_new, f"{root}/landing") for tables in feeds]
        )
        securities_df, classes_df = map(
            new_session(spark).table, (f"{schema}.{name}" for name in VIEWS)
        )
        counts_df = securities_df.groupBy("asset_class_code").agg(
            F.count("*").alias("security_count")
        )
        hierarchy_df = classes_df.select(
            "asset_class_code", "top_level_code", "hierarchy_path", "resolved_depth"
        )
        snapshot_df = lookup(hierarchy_df, counts_df, "asset_class_code").fillna(
            {"security_count": 0}
        )
        snapshots.append(snapshot_df.select(F.lit(phase).alias("phase"), "*"), phase)
    return snapshots.read()


def map_asset_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the target class and mapping method for each source class."""
    return _publish(spark, data_dir, "map_asset_classes")


def map_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the target strategy and mapping method for each security."""
    return _publish(spark, data_dir, "map_strategies")


def securities_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw security master to the target platform's schema, and publish it."""
    return _publish(spark, data_dir, "securities_mart")


def mart_fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart with securities of an unknown class sent to the fallback rather than left null."""
    return _publish(spark, data_dir, "securities_mart", fill_unknown=True)


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build through the mapping layer, resume to publish and test the mart, and return the warehouse inventory."""
    warehouse = new_warehouse(spark, new_namespace())
    options = Options(RUN_TIME)
    build.publish_layers(
        FolderSource(spark, data_dir), warehouse, options, last_layer="mappings"
    )
    resumed_warehouse = Warehouse(spark, warehouse.root, warehouse.namespace)
    _log_results(
        build.build(
            FolderSource(spark, data_dir), resumed_warehouse, options, resume=True
        )
    )
    return resumed_warehouse.inventory()


def build_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered securities and taxonomy files, rebuild and test every layer, and return the mart."""
    source = FolderSource(spark, data_dir)
    warehouse = new_warehouse(spark)
    _log_results(
        nightly.build_from_deliveries(
            source, source["feed_files"], warehouse, Options(LATER_RUN_TIME)
        )
    )
    return warehouse["securities_mart"]


def operate_delivered_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a day's commands on one warehouse, each in a new session, and return the build status after each `phase`.

    The commands are the nightly build, a refresh with the revised class crosswalk, and a mart rebuild. Only the first
    is given the raw table location. Finally, all 89 checks run on the stored build and their results are logged.
    """
    target_warehouse = new_warehouse(spark, new_namespace())
    options = Options(LATER_RUN_TIME)

    def run_nightly_build(warehouse: Warehouse) -> None:
        source = FolderSource(warehouse.spark, data_dir)
        _log_results(
            nightly.build_from_deliveries(
                source, source["feed_files"], warehouse, options
            )
        )

    def refresh_crosswalk(warehouse: Warehouse) -> None:
        revised_df = FolderSource(warehouse.spark, data_dir)["class_crosswalk_revised"]
        _log_results(
            build.refresh_crosswalk(warehouse, "class_crosswalk", revised_df, options)
        )

    status_dfs = []
    commands = {
        "nightly": run_nightly_build,
        "refresh": refresh_crosswalk,
        "mart": partial(build.rebuild_mart, options=options),
    }
    for phase, command in commands.items():
        command(reopen_warehouse(target_warehouse))
        status_df = build_status(reopen_warehouse(target_warehouse)).select(
            F.lit(phase).alias("phase"), "*"
        )
        status_dfs.append(create_local_df(spark, status_df.collect(), status_df.schema))

    final_warehouse = reopen_warehouse(target_warehouse)
    run = Run("master", LATER_RUN_TIME)
    results_df = validate(
        final_warehouse.spark,
        build.open_build(final_warehouse),
        f"{final_warehouse.root}/results",
        run,
    )
    _log_results(results_df.withColumnRenamed("message", "observed"))
    return union_tiers(*status_dfs)


def mart_from_published_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both mappings, load the change messages into the raw master, and build only the mart using those mappings."""
    raw_source = copy_raw_tables(
        spark, data_dir, "securities", "asset_classes", *build.CROSSWALK_SCHEMAS
    )
    warehouse = new_warehouse(spark)
    build.publish_layers(
        raw_source, warehouse, Options(RUN_TIME), last_layer="mappings"
    )
    load_updates(raw_source, data_dir)
    return build.rebuild_mart(warehouse, Options(LATER_RUN_TIME))["securities_mart"]


def crosswalk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a build, switch to the revised class crosswalk a day later, and return the refreshed mart."""
    source = FolderSource(spark, data_dir)
    warehouse = new_warehouse(spark)
    build.publish_layers(source, warehouse, Options(RUN_TIME))
    refresh_options = Options(RUN_TIME + timedelta(days=1))
    _log_results(
        build.refresh_crosswalk(
            warehouse,
            "class_crosswalk",
            source["class_crosswalk_revised"],
            refresh_options,
        )
    )
    return warehouse["securities_mart"]


def publish_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish mart rows that satisfy the target constraints, quarantine the rest, and return each row's destination."""
    mart_df = _publish(spark, data_dir, "securities_mart")
    published_df, quarantined_df = quarantine.publish_with_quarantine(
        mart_df, create_scratch_folder(spark)
    )
    combined_df = published_df.withColumn(
        "destination", F.lit("published")
    ).unionByName(
        quarantined_df.withColumn("destination", F.lit("quarantine")),
        allowMissingColumns=True,
    )
    return combined_df.select(
        "security_id", "asset_class_code", "strategy_code", "destination", "reason"
    )


def upsert_security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the security master, upsert the change messages in batches, and return the result."""
    conversion = open_conversion(spark, data_dir)
    master = SecurityMaster(spark, create_scratch_folder(spark))
    master.load(conversion["stage_securities"])
    for batch_id, batch_df in enumerate(
        split_messages_by_load_time(conversion["security_updates"])
    ):
        master.merge(staging.stage_updates(batch_df), str(batch_id))
    return master.images.read()


def mart_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a mart with one row per ID, incrementally merge the change messages, and return it."""
    return _merged_mart(open_conversion(spark, data_dir), create_scratch_folder(spark))


def mart_change_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the inserts, updates and deletes that turn the initial mart into the incrementally merged mart."""
    conversion = open_conversion(spark, data_dir)
    root = create_scratch_folder(spark)
    baseline_df = build.publish_relation(
        conversion, new_warehouse(spark), "securities_mart"
    )
    return extract.publish_change_extract(
        baseline_df, _merged_mart(conversion, root), f"{root}/extract"
    )


def downstream_mart_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three builds to a change feed, and return the replica of a downstream consumer that missed the second.

    The builds are the initial mart, a trial that fills unknown classes, and a refresh with the revised class crosswalk.
    The replica is built from the feed alone, and matches the final mart on the target columns.
    """
    source = FolderSource(spark, data_dir)
    warehouse = new_warehouse(spark)
    root = create_scratch_folder(spark)
    feed = ChangeFeed(spark, f"{root}/feed")
    replica_path = f"{root}/copy"
    # Bucket the security master by ID once to avoid shuffling it in each of the three builds.
    raw_source = warehouse.keep_raw({"securities": source["securities"]}, beside=source)
    build.publish_layers(raw_source, warehouse, Options(RUN_TIME))
    feed.send(warehouse["securities_mart"])
    feed.receive(replica_path)

    build.rebuild_mart(
        warehouse, Options(RUN_TIME + timedelta(days=1), fill_unknown=True)
    )
    feed.send(warehouse["securities_mart"])
    refresh_options = Options(RUN_TIME + timedelta(days=2))
    _log_results(
        build.refresh_crosswalk(
            warehouse,
            "class_crosswalk",
            source["class_crosswalk_revised"],
            refresh_options,
        )
    )
    feed.send(warehouse["securities_mart"])
    return feed.receive(replica_path)


def _merged_mart(conversion: Conversion, root: str) -> DataFrame:
    master = SecurityMaster(conversion.source.spark, root)
    master.load(conversion["stage_securities"])
    mart = IncrementalMart(
        master,
        f"{root}/mart",
        conversion["map_asset_classes"],
        conversion["strategy_crosswalk"],
    )
    mart.catch_up(Options())
    for batch_id, batch_df in enumerate(
        split_messages_by_load_time(conversion["security_updates"])
    ):
        mart.merge(staging.stage_updates(batch_df), str(batch_id), Options())
    return mart.table.read()
