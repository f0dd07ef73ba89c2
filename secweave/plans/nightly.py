"""The nightly job: ingest delivered files, rebuild the mart and run its data-quality checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.text import normalize
from secweave.operators.filters import drop_matched
from secweave.operators.lookups import lookup
from secweave.plans.build import build
from secweave.plans.options import Options
from secweave.plans.warehouse import Warehouse
from secweave.session import run_concurrently
from secweave.sources.csv_feeds import FEEDS
from secweave.sources.deliveries import land_deliveries
from secweave.sources.loading import FeedTables
from secweave.sources.raw import Tables
from secweave.sources.scratch import materialize, scratch_scope
from secweave.sources.tables import PublishedTable, AppendOnlyTable

# For each feed, the function that derives a row's merge key from its first column.
KEY_RULES: dict[str, Callable[[str], Column]] = {
    "securities": F.col,
    "asset_classes": normalize,
}


def build_from_deliveries(
    source: Tables, deliveries: DataFrame, warehouse: Warehouse, options: Options
) -> DataFrame:
    """Apply delivered files to the raw master and taxonomy, rebuild every layer, and return the check results.

    `deliveries` has the columns `feed`, `file_name`, `delivered_at` and `content`. The warehouse retains every
    file it receives, so order and batching do not matter, and redeliveries and restarts are idempotent.
    The updated `table`, the `rejects` and the `unkeyed` rows are stored under `raw/<feed>`.
    The updated tables are recorded as the build's source, so every later command reads them.
    """
    root = f"{warehouse.root}/raw"
    with scratch_scope():
        # Record delivery times before landing the files, so every loaded row has one.
        arrivals = _record_arrivals(
            deliveries.filter(F.col("feed").isin(*KEY_RULES)), f"{root}/arrivals"
        )
        land_deliveries(deliveries, f"{root}/landing", KEY_RULES)
        merge_tasks = [
            partial(_merge_feed, source[feed], feed, arrivals, root)
            for feed in KEY_RULES
        ]
        updated_source = warehouse.keep_raw(
            dict(zip(KEY_RULES, run_concurrently(warehouse.spark, merge_tasks))),
            beside=source,
        )
    return build(updated_source, warehouse, options)


def latest_deliveries(delivered_rows: DataFrame, key: Column) -> DataFrame:
    """Return each non-null key's rows from the latest file containing it, by `delivered_at` and then `file_name`."""
    keyed_rows = delivered_rows.withColumns(
        {"_key": key, "_file": F.struct("delivered_at", "file_name")}
    ).dropna(subset="_key")
    latest_files = materialize(
        keyed_rows.groupBy("_key").agg(F.max("_file").alias("_file"))
    )
    return lookup(keyed_rows, latest_files, ["_key", "_file"], "left_semi").select(
        delivered_rows.columns
    )


def apply_deliveries(table: DataFrame, updates: DataFrame, key: Column) -> DataFrame:
    """Upsert the output of `latest_deliveries`, replacing all rows of each key. Unmatched and null-key rows are kept."""
    unchanged_rows = drop_matched(
        table.withColumn("_key", key), updates.withColumn("_key", key), ["_key"]
    )
    return unchanged_rows.select(table.columns).union(updates.select(table.columns))


def _record_arrivals(deliveries: DataFrame, path: str) -> DataFrame:
    delivery_times = deliveries.select("feed", "file_name", "delivered_at")
    file_keys = ["feed", "file_name"]
    arrival_log = AppendOnlyTable(deliveries.sparkSession, path, delivery_times.schema)
    arrival_log.append(
        lookup(
            delivery_times, arrival_log.read(), file_keys, "left_anti", stored=True
        ).dropDuplicates(file_keys)
    )
    return arrival_log.read()


def _merge_feed(
    table: DataFrame, feed: str, arrivals: DataFrame, root: str
) -> DataFrame:
    """Load a feed's new files, merge them with the latest rows from earlier runs, and upsert the result into `table`."""
    spark = table.sparkSession
    columns = FEEDS[feed].schema.names
    feed_tables = FeedTables(spark, root, FEEDS[feed])
    key = KEY_RULES[feed](columns[0])
    feed_tables.load_new(f"{root}/landing")

    # The snapshot's tag is a high-water mark: the number of the last load merged into it.
    snapshot_table = PublishedTable(spark, f"{root}/{feed}/winners")
    last_version = snapshot_table.latest()
    if new_loads := feed_tables.rows.since(
        int(last_version.tag) if last_version else 0
    ):
        unkeyed_table = AppendOnlyTable(spark, f"{root}/{feed}/unkeyed")
        for load in new_loads:
            unkeyed_table.append(
                feed_tables.rows.read_commits(load).filter(key.isNull()), load.tag
            )
        delivery_times = arrivals.filter(F.col("feed") == feed).drop("feed")
        candidates = lookup(
            feed_tables.rows.read_commits(*new_loads),
            delivery_times,
            "file_name",
            stored=True,
        )
        if last_version:
            candidates = candidates.unionByName(snapshot_table.read())
        snapshot_table.replace(
            latest_deliveries(candidates, key), str(new_loads[-1].number)
        )
    return apply_deliveries(table.select(columns), snapshot_table.read(), key)
