"""Tests for table replace, append and upsert operations, focusing on interrupted writes and retries."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from secweave.plans.warehouse import Warehouse
from secweave.session import create_local_df
from secweave.sources import keyed
from secweave.sources.bucketing import Bucketing
from secweave.sources.files import VersionedRecord
from secweave.sources.keyed import KeyedTable
from secweave.sources.sizes import SizeEstimate, get_cached_size
from secweave.sources.tables import PublishedTable, AppendOnlyTable, materialize_table
from tests.support import to_multiset, iter_plan_nodes, get_physical_plan, stop


def make_df_failing_on_last_row(spark):
    return spark.range(9).select(
        F.when(F.col("id") < 8, F.col("id"))
        .otherwise(F.raise_error("disk full"))
        .alias("id")
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(make_df_failing_on_last_row(spark))
    assert to_multiset(PublishedTable(spark, tmp_path).read()) == to_multiset(
        [(0,), (1,)]
    )
    table.replace(table.read().filter("id = 1"))
    assert to_multiset(table.read()) == to_multiset([(1,)])


def test_publish_retains_two_versions_and_latest_stays_readable_after_failures(
    spark, tmp_path
):
    table_dir = tmp_path / "marts" / "securities_mart"
    table_dir.mkdir(parents=True)
    (table_dir / "notes.txt").write_text("someone else's")
    for build_number in range(1, 11):
        Warehouse(spark, tmp_path, "tenfold").publish(
            "securities_mart", spark.range(build_number, numPartitions=1)
        )
    assert (
        len(list(table_dir.rglob("*.parquet"))) == 2
        and (table_dir / "notes.txt").exists()
    )
    catalog_tables = spark.newSession().catalog.listTables("tenfold_marts")
    assert sorted(table.tableType for table in catalog_tables) == [
        "EXTERNAL",
        "EXTERNAL",
        "VIEW",
    ]

    for _ in range(2):
        with pytest.raises(Exception, match="disk full"):
            Warehouse(spark, tmp_path, "tenfold").publish(
                "securities_mart", make_df_failing_on_last_row(spark)
            )
        assert spark.newSession().table("tenfold_marts.securities_mart").count() == 10


def test_existing_reader_is_isolated_from_next_version(spark, tmp_path):
    previous_df = materialize_table(spark.range(3), tmp_path)
    assert (
        materialize_table(spark.range(5), tmp_path).count() == 5
        and previous_df.count() == 3
    )


def test_size_and_bucketing_metadata_are_restored_without_catalog_entry(
    spark, tmp_path
):
    materialize_table(spark.range(100), tmp_path / "it's", Bucketing("id", 4))
    table = PublishedTable(spark, tmp_path / "it's")
    spark.sql(f"DROP TABLE {table.sql_name()}")
    df = table.read()
    assert get_cached_size(df) == SizeEstimate(100, 3200) and Bucketing.of_table(
        spark, table.sql_name()
    ) == ("id", 4)
    assert (
        "Exchange" not in get_physical_plan(df.distinct())
        and df.distinct().count() == 100
    )


def test_tagged_append_is_idempotent(spark, tmp_path):
    for tag in (
        "run 2026-03-02T12:00:00+00:00/a",
        "run 2026-03-02T12:00:00+00:00/a",
        "other",
    ):
        AppendOnlyTable(spark, tmp_path).append(spark.range(1), tag)
    assert AppendOnlyTable(spark, tmp_path).read().count() == 2


def test_retrying_uncommitted_append_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    table = AppendOnlyTable(spark, tmp_path)
    table.append(spark.range(1), "first")
    with monkeypatch.context() as patch:
        patch.setattr(table, "MARK_SUCCESS", dict.fromkeys(table.MARK_SUCCESS, "false"))
        table.append(spark.range(1, 3), "second")
    assert table.read().count() == 1
    table.append(spark.range(1, 3), "second")
    assert (
        to_multiset(table.read())
        == to_multiset(spark.sql(f"SELECT * FROM {table.sql_name()}"))
        == to_multiset([(0,), (1,), (2,)])
    )


@pytest.mark.parametrize(
    "table", [AppendOnlyTable, PublishedTable, lambda *args: KeyedTable(*args, ["key"])]
)
def test_unpublished_table_cannot_be_read(spark, tmp_path, table):
    with pytest.raises(FileNotFoundError):
        table(spark, tmp_path / "absent").read()


def versions(spark, keys: str, version: int):
    return create_local_df(
        spark, [(key, version) for key in keys], "key string, version int"
    )


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], buckets=3)
    expected = {}
    for version, keys in enumerate(["", "abc", "b", "", "bd", "a", "d"]):
        table.upsert(versions(spark, keys, version), str(version))
        expected |= dict.fromkeys(keys, version)
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "rows")), "key", "version"
    ) == to_multiset(expected.items())


def test_small_batch_reads_and_rewrites_only_its_partition(
    spark, tmp_path, fixed_plans
):
    KeyedTable(spark, tmp_path, ["id"], buckets=32).upsert(
        spark.range(1_000_000).withColumn("version", F.lit(0))
    )
    files_before = set(tmp_path.glob("rows/*/*.parquet"))
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(spark.range(8, 9).withColumn("version", F.lit(1)), "1")
    assert (
        len(
            {
                file.parent
                for file in files_before ^ set(tmp_path.glob("rows/*/*.parquet"))
            }
        )
        == 1
    )
    assert table.read().count() == 1_000_000 and to_multiset(
        table.read().filter("version > 0")
    ) == to_multiset([(8, 1)])

    matched_df = table.read_keys(spark.range(8, 9))
    assert matched_df.collect() == [(8, 1)]
    scans = [
        node
        for node in iter_plan_nodes(matched_df)
        if node.nodeName().startswith("Scan parquet")
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 50_000
    )


def test_restart_completes_upsert_interrupted_during_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, tmp_path, ["key"], buckets=1)
    original_write = DataFrameWriter.parquet
    table.upsert(versions(spark, "ab", 0), "0")

    def fail_on_overwrite(writer, path, mode=None, **options):
        return (
            stop()
            if mode == "overwrite"
            else original_write(writer, path, mode, **options)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", fail_on_overwrite)
        table.upsert(versions(spark, "bc", 1), "1")
    # Corrupt the partition to simulate a job killed partway through overwriting it.
    for file in tmp_path.glob("rows/*/*.parquet"):
        file.write_text("damaged")

    recovered_table = KeyedTable(spark, tmp_path, ["key"])
    assert recovered_table.has("1") and to_multiset(
        recovered_table.read()
    ) == to_multiset([("a", 0), ("b", 1), ("c", 1)])


def test_rows_from_interrupted_initial_write_are_not_visible(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, tmp_path, ["key"], buckets=4)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PublishedTable, "replace", stop)
        table.upsert(versions(spark, "abcdefgh", 0), "0")
    assert not table.exists()
    table.upsert(versions(spark, "a", 1), "0")
    assert to_multiset(table.read()) == to_multiset([("a", 1)])


def test_upsert_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "SMALL_FILES_PER_BUCKET", 1)
    monkeypatch.setattr(keyed, "ROW_GROUP_BYTES", 128)
    table = KeyedTable(spark, tmp_path, ["key"], buckets=1)
    for key in "abcd":
        table.upsert(versions(spark, key, 0))
        assert len(list(tmp_path.glob("rows/*/*.parquet"))) <= 2
    assert to_multiset(table.read()) == to_multiset(versions(spark, "abcd", 0))


def test_table_with_only_bucket_count_metadata_keeps_its_hash_function(spark, tmp_path):
    bucketed_df = versions(spark, "abcdefgh", 0).withColumn(
        keyed.BUCKET_COLUMN, F.expr("int(pmod(xxhash64(key), 64))")
    )
    VersionedRecord(spark, f"{tmp_path}/_buckets").write(64)
    PublishedTable(spark, tmp_path / "staged").replace(bucketed_df, "0")
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(versions(spark, "ab", 1), "1")
    assert to_multiset(table.read()) == to_multiset(
        versions(spark, "ab", 1)
    ) + to_multiset(versions(spark, "cdefgh", 0))
