"""Tests for builds and merges, focusing on failure recovery and idempotent reruns."""

from __future__ import annotations

from datetime import timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from secweave.plans import build, nightly
from secweave.plans.conversion import Conversion
from secweave.plans.incremental import IncrementalMart, SecurityMaster
from secweave.plans.mart import mart_from_maps
from secweave.plans.options import Options
from secweave.plans.staging import stage_securities, stage_updates
from secweave.plans.status import build_status
from secweave.plans.warehouse import LAYER_BY_RELATION, VIEWS, Warehouse
from secweave.queries.validation import validate_published_build
from secweave.session import create_local_df, temporary_settings
from secweave.sources import schemas
from secweave.sources.csv_feeds import FEEDS
from secweave.sources.deliveries import land_deliveries
from secweave.sources.loading import FeedTables, LoadedSource
from secweave.sources.raw import CatalogSource, FolderSource
from secweave.sources.scratch import materialize, scratch_scope
from secweave.sources.tables import AppendOnlyTable
from tests import book
from tests.book import message, make_security
from tests.support import (
    to_multiset,
    iter_plan_nodes,
    make_df,
    count_shuffled_rows,
    shuffled_by_writes,
    stop,
)


def count_writes_per_table(warehouse: Warehouse) -> dict[str, int]:
    versions = {
        name: warehouse.table(name).latest()
        for name in LAYER_BY_RELATION
        if name not in VIEWS
    }
    return {name: version.number for name, version in versions.items() if version}


def test_staging_views_survive_scratch_cleanup_and_reflect_raw_appends(spark, tmp_path):
    raw = FolderSource(spark, tmp_path / "it's raw")
    tables = book.tables(spark, make_security("a", "\u3000home"))
    for name in ("securities", "asset_classes"):
        raw.append(name, tables[name])
    for _ in range(2):
        with scratch_scope():
            build.publish_staging(
                raw,
                Warehouse(spark, tmp_path / "built", staging_schema="lasting"),
                Options(),
            )
    raw.append(
        "securities",
        make_df(
            spark,
            schemas.SECURITIES,
            make_security("b", price_amt=" 1e2", price_dt="2026"),
        ),
    )

    new_session = spark.newSession()
    staged = new_session.table("lasting.stage_securities").select(
        "asset_class_code", "latest_price", "price_date"
    )
    assert to_multiset(staged) == to_multiset([("HOME", None, None), (None, 100, None)])
    assert to_multiset(new_session.table("lasting.stage_asset_classes")) == to_multiset(
        Conversion(tables)["stage_asset_classes"]
    )


def test_both_staging_views_reflect_new_loads_without_republishing(spark, tmp_path):
    tables = book.tables(spark, make_security("a", "HOME"))
    landing = tmp_path / "landing"
    feeds = {
        name: FeedTables(spark, tmp_path / "raw", FEEDS[name])
        for name in ("securities", "asset_classes")
    }
    for name, feed in feeds.items():
        feed.start_with(tables[name])
    warehouse = Warehouse(spark, tmp_path / "built", staging_schema="followed")
    build.publish_staging(LoadedSource(spark, tmp_path / "raw"), warehouse, Options())
    subtree_query = "SELECT asset_class_code, hierarchy_path FROM followed.stage_asset_classes WHERE top_level_code = 'GONE'"
    assert not to_multiset(spark.newSession().sql(subtree_query))

    missing_parent = book.make_delivery("asset_classes", "c.csv", 1, ["gone", "Back"])
    land_deliveries(
        book.inbox(
            spark, book.make_delivery("securities", "s.csv", 1, ["b"]), missing_parent
        ),
        landing,
        feeds,
    )
    for feed in feeds.values():
        feed.load_new(landing)
    new_session = spark.newSession()
    assert to_multiset(new_session.sql(subtree_query)) == to_multiset(
        [("GONE", "Back"), ("ORPHAN", "Back > ORPHAN")]
    )
    assert to_multiset(
        new_session.table("followed.stage_securities"), "security_id"
    ) == to_multiset("ab")
    assert not list((tmp_path / "built").rglob("*.parquet"))


def test_commands_after_nightly_build_preserve_deliveries_given_only_warehouse_path(
    spark, tmp_path
):
    source = book.tables(spark, make_security("x", "HOME"))
    inbox = book.inbox(
        spark, book.make_delivery("securities", "new.csv", 1, ["y", *[""] * 7, "home"])
    )
    nightly.build_from_deliveries(
        source, inbox, Warehouse(spark, tmp_path, "overnight"), Options()
    )

    def reopen_warehouse() -> Warehouse:
        return Warehouse(spark.newSession(), tmp_path)

    warehouse = reopen_warehouse()
    revised = create_local_df(
        warehouse.spark, [("HOME", None, "Cash", "CASH", 1)], schemas.CLASS_CROSSWALK
    )
    build.refresh_crosswalk(warehouse, "class_crosswalk", revised, Options())
    for _ in range(2):
        mart = spark.table("overnight_marts.securities_mart")
        assert to_multiset(mart, "SECURITY_ID", "ASSET_CLASS_CODE") == to_multiset(
            [("x", "CASH"), ("y", "CASH")]
        )
        build.rebuild_mart(reopen_warehouse(), Options())
    assert to_multiset(build_status(reopen_warehouse())) == to_multiset(
        [(2, 2, 2, 0, 0, 2, 2, None)]
    )


def count_exchanges_below_id_join(mart) -> int:
    joins = (
        node for node in iter_plan_nodes(mart) if node.nodeName() == "SortMergeJoin"
    )
    (join,) = (node for node in joins if "security_id" in node.leftKeys().toString())
    return join.toString().count("Exchange")


@pytest.mark.parametrize("kept_in", ["warehouse", "catalog"])
def test_master_and_strategy_map_bucketed_by_id_join_without_shuffle(
    spark, data_root, tmp_path, fixed_plans, kept_in
):
    raw = FolderSource(spark, data_root / "sf0.001")
    warehouse = Warehouse(spark, tmp_path / "built")
    if kept_in == "warehouse":
        source = warehouse.keep_raw({"securities": raw["securities"]}, beside=raw)
    else:
        raw.attach(
            "bucketed_raw",
            ["asset_classes", *build.CROSSWALK_SCHEMAS],
            str(tmp_path / "raw"),
        )
        raw["securities"].write.bucketBy(5, "sec_id").saveAsTable(
            "bucketed_raw.securities"
        )
        source = CatalogSource(spark, schema="bucketed_raw")
    build.publish_layers(source, warehouse, Options(book.NOON), last_layer="mappings")

    layers = Conversion(Warehouse(spark, warehouse.root).source(), Options(book.NOON))
    for relation in ("map_asset_classes", "map_strategies"):
        layers[relation] = warehouse[relation]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mart = layers["securities_mart"]
        assert count_exchanges_below_id_join(mart) == 0
        actual = to_multiset(mart)
    assert actual == to_multiset(Conversion(raw, Options(book.NOON))["securities_mart"])


def test_nightly_build_uses_latest_file_per_key_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_delivery(name: str, day: int, *lines: str) -> tuple:
        content = "\n".join(
            [
                ",".join(schemas.SECURITIES.names),
                *(line + "," * 21 for line in lines),
                "cut short",
            ]
        )
        return "securities", name, book.NOON + timedelta(day), content

    latest_file = make_delivery("a.csv", 2, "x,New", "x,New", ",No id")
    older_file = make_delivery("z.csv", 1, "x,Late", "y,Added")
    source = book.tables(
        spark, make_security("x"), make_security("x "), make_security(None)
    )
    warehouse = Warehouse(spark, tmp_path)
    for files in ([latest_file], [older_file, latest_file]):
        inbox = create_local_df(
            spark,
            files,
            "feed string, file_name string, delivered_at timestamp, content string",
        )
        assert (
            nightly.build_from_deliveries(
                source, inbox, warehouse, Options(book.NOON)
            ).count()
            == 30
        )

    assert to_multiset(
        warehouse["securities_mart"], "SECURITY_ID", "SECURITY_NAME"
    ) == to_multiset(
        [("x", "New"), ("x", "New"), ("y", "Added"), ("x ", None), (None, None)]
    )
    feed_dir = tmp_path / "raw" / "securities"
    unkeyed, rejects = (
        AppendOnlyTable(spark, feed_dir / name).read()
        for name in ("unkeyed", "rejects")
    )
    assert to_multiset(unkeyed, "file_name", "sec_name") == to_multiset(
        [("a.csv", "No id")]
    )
    assert to_multiset(rejects, "file_name", "line") == to_multiset(
        [("a.csv", "cut short"), ("z.csv", "cut short")]
    )


def test_validation_detects_stale_build_without_rebuilding(spark, data_root):
    source = FolderSource(spark, data_root / "sf0.001")
    built_count = source["securities"].count()
    update_count = source["security_updates"].count()
    results = {
        (row.suite, row.check_name): row
        for row in validate_published_build(spark, source.folder).collect()
    }
    assert len(results) == 89 and all(
        row.status != "error" and row.details is not None for row in results.values()
    )

    rowcount_check = results["run_declared_tests", "securities_mart:equal_rowcount:*"]
    assert (
        rowcount_check.category,
        rowcount_check.status,
        rowcount_check.failures,
    ) == ("Reconciliation", "fail", update_count)
    assert (
        str(built_count) in rowcount_check.observed
        and str(built_count + update_count) in rowcount_check.observed
    )
    assert results["validate_staged_securities", "equal_rowcount:*"].status == "pass"
    assert (
        results["run_declared_tests", "securities_mart:not_empty:CUSIP"].category
        == "Other"
    )
    assert sum(bool(row.details) for row in results.values()) == 6


def test_interrupted_build_resumes_and_refresh_rebuilds_only_downstream_tables(
    spark, tmp_path
):
    source = book.tables(
        spark, make_security("a", "HOME"), make_security("b", "SMALL", "VALUE")
    )
    build.publish_layers(
        source,
        Warehouse(spark, tmp_path, "resumed"),
        Options(book.NOON),
        last_layer="mappings",
    )
    warehouse = Warehouse(spark, tmp_path, "resumed")
    assert "map_strategies" in warehouse and "securities_mart" not in warehouse

    results = build.build(source, warehouse, Options(book.NOON), resume=True)
    statuses = to_multiset(results, "status")
    assert statuses.total() == 30 and statuses["fail",] and not statuses["error",]
    assert list(count_writes_per_table(warehouse).values()) == [1] * 5
    mart_query = "SELECT SECURITY_ID, ASSET_CLASS_CODE, STRATEGY_CODE FROM resumed_marts.securities_mart"
    assert to_multiset(spark.sql(mart_query)) == to_multiset(
        [("a", "EQD", "T1"), ("b", "EQI", "T1")]
    )
    assert warehouse["stage_securities"].count() == 2
    assert (
        spark.newSession()
        .catalog.getTable("resumed_staging.stage_asset_classes")
        .tableType
        == "VIEW"
    )

    revised = source["class_crosswalk"].filter("src_asset_class_code <> 'HOME'")
    results = build.refresh_crosswalk(
        warehouse, "class_crosswalk", revised, Options(book.NOON + timedelta(1))
    )
    assert set(to_multiset(results, "relation")) == {("securities_mart",)}
    assert to_multiset(spark.sql(mart_query)) == to_multiset(
        [("a", "EQI", "T3"), ("b", "EQI", "T1")]
    )
    unchanged_tables = {
        name
        for name, writes in count_writes_per_table(warehouse).items()
        if writes == 1
    }
    assert unchanged_tables == {"strategy_crosswalk"}

    revised = source["strategy_crosswalk"].filter("src_strategy_code <> 'VALUE'")
    build.refresh_crosswalk(
        warehouse, "strategy_crosswalk", revised, Options(book.NOON + timedelta(2))
    )
    assert to_multiset(spark.sql(mart_query)) == to_multiset(
        [("a", "EQI", "T3"), ("b", "EQI", "T3")]
    )
    assert [
        count_writes_per_table(warehouse)[name]
        for name in ("map_asset_classes", "map_strategies")
    ] == [2, 3]


def test_refresh_without_existing_build_raises_and_writes_nothing(spark, tmp_path):
    crosswalk = book.tables(spark)["class_crosswalk"]
    with pytest.raises(FileNotFoundError):
        build.refresh_crosswalk(
            Warehouse(spark, tmp_path), "class_crosswalk", crosswalk, Options()
        )
    assert not list(tmp_path.iterdir())


def test_strict_build_fails_before_mart_on_cast_error_in_unused_column(spark, tmp_path):
    source = book.tables(spark, make_security("a", create_ts="unknown"))
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(Exception, match="create_ts: 'unknown' does not convert"):
        build.build(source, warehouse, Options(strict=True))
    assert "securities_mart" not in warehouse


MASTER = [
    make_security("old", "HOME", modify_ts=book.timestamp_at_hour(5), sec_name="Named"),
    make_security("still", "JUNK"),
    make_security(None),
]
BATCHES = {
    "late": [
        message(1, "old", 4, "JUNK"),
        message(2, "new", 1, "JUNK"),
        message(3, None, 9),
    ],
    "fresh": [
        message(4, "old", 6, "DEBT"),
        message(5, "old", 6, "SMALL"),
        message(6, "new", 2),
        message(6, "new", 2),
    ],
}


def staged(spark, batch: str):
    return stage_updates(make_df(spark, schemas.SECURITY_UPDATES, *BATCHES[batch]))


@pytest.mark.parametrize("order", list(permutations(BATCHES)), ids="-".join)
def test_master_keeps_latest_records_regardless_of_batch_order(spark, tmp_path, order):
    master = SecurityMaster(spark, tmp_path)
    master.load(Conversion(book.tables(spark, *MASTER))["stage_securities"])
    for batch in order * 2:
        master.merge(staged(spark, batch), batch)
    master.merge(staged(spark, "fresh"), "sent again")

    assert to_multiset(
        master.images.read(), "security_id", "update_id", "security_name", "action"
    ) == to_multiset(
        [
            ("old", 5, None, "updated"),
            ("new", 6, None, "inserted"),
            ("still", None, None, "kept"),
        ]
    )
    assert master.changes.read_commits(master.changes.latest()).isEmpty()
    assert to_multiset(master.unidentified.read(), "update_id") == to_multiset(
        [(None,), (3,)]
    )


def test_batch_interrupted_before_upsert_is_replayed_before_next_batch(
    spark, tmp_path, monkeypatch
):
    master = SecurityMaster(spark, tmp_path)
    master.load(Conversion(book.tables(spark, *MASTER))["stage_securities"])
    monkeypatch.setattr(master.images, "upsert", stop)
    with pytest.raises(InterruptedError):
        master.merge(staged(spark, "fresh"), "fresh")

    restarted = SecurityMaster(spark, tmp_path)
    restarted.merge(staged(spark, "late"), "late")
    assert to_multiset(
        restarted.images.read(), "security_id", "update_id"
    ) == to_multiset([("old", 5), ("new", 6), ("still", None)])


def test_mart_catches_up_after_interruption_and_rewrites_only_changed_rows(
    spark, tmp_path
):
    layers = Conversion(book.tables(spark, *MASTER))
    master = SecurityMaster(spark, tmp_path)
    master.load(layers["stage_securities"])
    mart = IncrementalMart(
        master,
        tmp_path / "mart",
        layers["map_asset_classes"],
        layers["strategy_crosswalk"],
    )
    mart.catch_up(Options(book.NOON))
    # Simulate a failure after this batch is merged into the master but before the mart is updated.
    master.merge(staged(spark, "fresh"), "fresh")
    for day, batch in enumerate(["late", "fresh"], 1):
        mart.merge(staged(spark, batch), batch, Options(book.NOON + timedelta(day)))

    actual = mart.table.read().select(
        "SECURITY_ID", "ASSET_CLASS_CODE", "STRATEGY_CODE", F.day("_TRANSFORMATION_TS")
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("old", "EQI", "T3", 3),
            ("new", "EQD", "T1", 3),
            ("still", "FIHY", "OTHR_DEF", 2),
        ]
    )


def make_bulk_securities(spark):
    raw = (make_security(f"S{i}", "HOME", sec_desc="As loaded") for i in range(4000))
    return stage_securities(make_df(spark, schemas.SECURITIES, *raw))


def make_bulk_messages(spark):
    raw = (message(i, f"S{i}", 6, "JUNK") for i in range(3500, 4500))
    return stage_updates(make_df(spark, schemas.SECURITY_UPDATES, *raw))


def test_master_shuffles_only_incoming_records(
    spark, tmp_path, few_broadcasts, fixed_plans
):
    master = SecurityMaster(spark, tmp_path)
    with shuffled_by_writes("security_description") as shuffle_counts:
        master.load(make_bulk_securities(spark))
        master.merge(make_bulk_messages(spark), "1")
    assert sum(shuffle_counts) == 4000 + 1000
    assert to_multiset(master.images.read(), "action") == {
        ("kept",): 3500,
        ("updated",): 500,
        ("inserted",): 500,
    }


def test_mart_shuffles_only_rows_being_converted(
    spark, tmp_path, few_broadcasts, fixed_plans
):
    layers = Conversion(book.tables(spark))
    master = SecurityMaster(spark, tmp_path)
    class_map = with_unused_classes(layers["map_asset_classes"])
    mart = IncrementalMart(
        master, tmp_path / "mart", class_map, layers["strategy_crosswalk"]
    )
    master.load(make_bulk_securities(spark))
    with shuffled_by_writes("security_description") as initial_counts:
        mart.catch_up(Options())
    master.merge(make_bulk_messages(spark), "1")
    with shuffled_by_writes("security_description") as incremental_counts:
        mart.catch_up(Options())
    assert (sum(initial_counts), sum(incremental_counts)) == (4000, 1000)
    assert to_multiset(mart.table.read(), "ASSET_CLASS_CODE") == {
        ("EQD",): 3500,
        ("FIHY",): 1000,
    }


def with_unused_classes(class_map):
    unused = class_map.sparkSession.range(1000).selectExpr(
        "concat('UNUSED', id) AS src_asset_class_code"
    )
    return materialize(class_map.unionByName(unused, allowMissingColumns=True))


def test_deliveries_replace_rows_without_shuffling_the_table(
    spark, few_broadcasts, fixed_plans
):
    def make_range_df(start: int, end: int, origin: str):
        return spark.range(start, end).withColumn("origin", F.lit(origin))

    updated = nightly.apply_deliveries(
        make_range_df(0, 4000, "table"), make_range_df(3500, 4500, "file"), F.col("id")
    )
    assert count_shuffled_rows(updated, "origin") == 0 and to_multiset(
        updated, "origin"
    ) == {("table",): 3500, ("file",): 1000}


@pytest.mark.parametrize("fill_unknown", [False, True])
def test_large_class_map_join_avoids_full_shuffle_of_bucketed_master(
    spark, tmp_path, few_broadcasts, fixed_plans, fill_unknown
):
    codes = ["HOME", "HOME", "JUNK", "UNKNOWN", None]
    source = book.tables(
        spark,
        *(make_security("x", code) for code in codes),
        make_security("y", "SMALL"),
        make_security(None, "JUNK"),
    )
    layers = Conversion(source, Options(book.NOON, fill_unknown=fill_unknown))
    master = stage_securities(
        Warehouse(spark, tmp_path).keep_raw({"securities": source["securities"]})[
            "securities"
        ]
    )
    maps = with_unused_classes(layers["map_asset_classes"]), layers["map_strategies"]
    mart = mart_from_maps(master, *maps, layers.options, bucketed=True)
    assert count_shuffled_rows(mart, "security_description") == 1 and to_multiset(
        mart
    ) == to_multiset(layers["securities_mart"])
