"""Tests for lookups and ranking: results and physical plans for small, large and skewed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from secweave.operators import columns, lookups, ranking
from secweave.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from secweave.session import create_local_df, temporary_settings
from secweave.sources.scratch import materialize
from tests.support import to_multiset, iter_plan_nodes, get_physical_plan


@pytest.fixture
def rows(spark):
    codes = ["hot"] * 12 + [None] * 5 + ["twice", "absent", ""]
    return create_local_df(spark, enumerate(codes), "id int, code string")


@pytest.fixture
def table(spark):
    return create_local_df(
        spark,
        [("hot", 1), ("twice", 2), ("twice", 3), (None, 4), ("", None)],
        "key string, target int",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(rows, table, either_plan, how):
    expected = rows.join(table, F.col("code") == F.col("key"), how).drop("key")
    assert to_multiset(
        lookups.lookup(rows, table, {"code": "key"}, how)
    ) == to_multiset(expected)


def test_small_table_is_broadcast_without_shuffle(rows, table):
    plan = get_physical_plan(lookups.lookup(rows, table, {"code": "key"}))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_large_table_is_not_broadcast(spark):
    large_df = spark.range(5_000_000).withColumn("target", F.col("id"))
    assert "Broadcast" not in get_physical_plan(
        lookups.lookup(spark.range(10), large_df, "id", stored=True)
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, large_plans):
    duplicates = (
        spark.range(0, 8000, numPartitions=8)
        .select(F.lit(7).cast("bigint").alias("id"))
        .checkpoint()
    )
    settings = {HOT_KEY_ROWS_SETTING: "1000", "spark.sql.adaptive.enabled": "false"}
    with temporary_settings(spark, settings):
        joined = lookups.lookup(
            duplicates, spark.range(100).withColumn("target", -F.col("id")), "id"
        )
        partition_counts = to_multiset(joined.select(F.spark_partition_id(), "target"))
    assert partition_counts.total() == 8000 and max(partition_counts.values()) <= 3000


def test_root_rollup_applies_only_to_rows_without_direct_match(spark, table):
    classes = create_local_df(
        spark,
        [("hot", "twice"), ("leaf", "twice"), ("leaf", "bare")],
        "code string, root string",
    )
    actual = lookups.lookup_root_rollup(classes, table, "code", "root", "key")
    assert to_multiset(actual) == to_multiset(
        [("leaf", "twice", 2), ("leaf", "twice", 3)]
    )


def test_dedupe_keeps_lowest_priority_with_nulls_last_and_target_as_tiebreaker(spark):
    entries = [
        ("a", None, "A"),
        ("a", 5, "B"),
        ("b", 1, "Z"),
        ("b", 1, "Y"),
        ("b", 1, None),
        (None, 2, "N"),
    ]
    crosswalk = create_local_df(
        spark, entries, "code string, priority int, target string"
    )
    deduped = ranking.dedupe_by_priority(crosswalk, ["code"], "priority", ["target"])
    assert to_multiset(deduped) == to_multiset(
        [("a", 5, "B"), ("b", 1, "Y"), (None, 2, "N")]
    )


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("code", F.col("id") % 2)
    plan = get_physical_plan(ranking.top_per_key(df, ["code"], ["id"], 25, "rank"))
    assert plan.index("Exchange") < plan.index("row_number(), 25, Partial")


def test_group_default_lookup_keeps_unmatched_rows(spark):
    entries = [("g", None, "A"), ("g", 2, "B"), (None, 1, "C")]
    crosswalk = create_local_df(
        spark, entries, "group string, priority int, code string"
    )
    ranked = ranking.rank_group_defaults(crosswalk, "group", ["priority"])
    members = create_local_df(spark, [("g",), ("h",), (None,)], "group string")
    actual = lookups.lookup_group_default(members, ranked, "group")
    assert to_multiset(actual, "group", "code") == to_multiset(
        [("g", "B"), ("h", None), (None, None)]
    )


def test_highly_compressible_table_with_many_rows_is_not_broadcast(spark):
    lookup_df = spark.range(1_000_000).select(
        (F.col("id") * 0).alias("key"), F.lit("x" * 100).alias("value")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = get_physical_plan(
            lookups.lookup(create_local_df(spark, [(1,)], "key long"), lookup_df, "key")
        )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.fixture(scope="module")
def copies_on_disk(spark, tmp_path_factory):
    """Write 8,000 copies of a 20 KB string to Parquet (160 MB in memory, tiny on disk) and return the path."""
    path = tmp_path_factory.mktemp("copies") / "table"
    exprs = [
        "id AS key",
        "repeat('a made-up sentence. ', 1000) AS note",
        "1 AS default_rank",
    ]
    spark.range(8000, numPartitions=1).selectExpr(*exprs).write.parquet(str(path))
    assert sum(file.stat().st_size for file in path.iterdir()) < 200_000
    return str(path)


LOOKUP_FUNCTIONS = {
    "direct": lambda df, lookup_df: lookups.lookup_direct(df, lookup_df, {"id": "key"}),
    "root_rollup": lambda df, lookup_df: lookups.lookup_root_rollup(
        df, lookup_df, "own", "id", "key"
    ),
    "multi": lambda df, lookup_df: lookups.lookup_multi(
        df, [(lookup_df, {"id": "key"})]
    ),
    "group_default": lambda df, lookup_df: lookups.lookup_group_default(
        df, lookup_df, {"id": "key"}
    ),
    "enrich_left": lambda df, lookup_df: lookups.enrich_left(
        df, [(lookup_df, {"id": "key"})]
    ),
    "stored": lambda df, lookup_df: lookups.lookup(
        df, lookup_df, {"id": "key"}, stored=True
    ),
    "materialized": lambda df, lookup_df: lookups.lookup(
        df, materialize(lookup_df), {"id": "key"}
    ),
}


def get_broadcast_columns(df) -> set[str]:
    broadcast_fields = (
        node.schema().fieldNames()
        for node in iter_plan_nodes(df)
        if node.nodeName() == "BroadcastExchange"
    )
    return {name for names in broadcast_fields for name in names}


@pytest.mark.parametrize("kind", LOOKUP_FUNCTIONS)
def test_table_small_on_disk_but_large_in_memory_is_not_broadcast(
    spark, copies_on_disk, fixed_plans, kind
):
    df = create_local_df(spark, [(7, -1)], "id long, own long")
    actual = LOOKUP_FUNCTIONS[kind](df, spark.read.parquet(copies_on_disk))
    assert "note" not in get_broadcast_columns(
        actual
    ) and "SortMergeJoin" in get_physical_plan(actual)
    assert to_multiset(actual.select("id", F.length("note"))) == to_multiset(
        [(7, 20_000)]
    )


def test_left_side_small_on_disk_is_not_broadcast_when_lookup_table_is_large(
    spark, copies_on_disk, fixed_plans
):
    wide_df = spark.read.parquet(copies_on_disk)
    assert not get_broadcast_columns(
        lookups.lookup_direct(
            wide_df, wide_df.selectExpr("key", "note AS other"), "key"
        )
    )


def test_size_estimate_counts_only_required_columns(spark, copies_on_disk, fixed_plans):
    actual = lookups.lookup(
        spark.range(3), spark.read.parquet(copies_on_disk), {"id": "key"}, "left_semi"
    )
    assert get_broadcast_columns(actual) == {"id"}


def test_hot_key_threshold_is_lower_for_wide_rows(spark, copies_on_disk):
    wide_df = materialize(spark.read.parquet(copies_on_disk))
    assert find_hot_keys(wide_df, ["default_rank"]) is not None
    assert find_hot_keys(materialize(wide_df.drop("note")), ["default_rank"]) is None


def test_hot_key_matches_when_join_key_types_differ(spark, large_plans):
    df = spark.range(0, 80, numPartitions=8).select(F.lit(7).alias("key"))
    actual = lookups.lookup(
        df,
        create_local_df(spark, [(7, "x"), (2**40, "y")], "key long, target string"),
        "key",
    )
    assert to_multiset(actual) == {(7, "x"): 80}


def test_multi_lookup_requires_both_matches_and_returns_their_cross_product(
    spark, either_plan
):
    securities = [
        ("a", "EQ", "G"),
        ("b", "EQ", None),
        ("c", None, "G"),
        ("d", "", ""),
        ("e", "FI", "G"),
        ("f", "EQ", "g"),
    ]
    classes = create_local_df(
        spark,
        [("EQ", "E1"), ("EQ", "E2"), ("", "blank"), (None, "none")],
        "class string, c string",
    )
    strategies = create_local_df(
        spark,
        [("G", "T1"), ("G", None), ("", "T0"), (None, "T9")],
        "code string, s string",
    )
    df = create_local_df(spark, securities, "id string, class string, strategy string")
    actual = lookups.lookup_multi(
        df, [(classes, "class"), (strategies, {"strategy": "code"})]
    )
    assert actual.columns == ["id", "class", "strategy", "c", "s"]
    assert to_multiset(actual, "id", "c", "s") == to_multiset(
        [
            ("a", "E1", "T1"),
            ("a", "E1", None),
            ("a", "E2", "T1"),
            ("a", "E2", None),
            ("d", "blank", "T0"),
        ]
    )


def test_coalesce_text_trims_and_does_not_fall_back_on_blank(spark):
    expected = {
        (" Bond\u00a0", "Name"): "Bond",
        (None, "\u3000Name "): "Name",
        ("  ", "Name"): "",
        ("", None): "",
        ("\tTab ", "Name"): "\tTab",
        (None, None): None,
    }
    df = create_local_df(spark, expected, "description string, name string")
    actual = columns.coalesce_text(df, "text", ["description", "name"])
    assert to_multiset(actual) == to_multiset(
        (*sources, text) for sources, text in expected.items()
    )
