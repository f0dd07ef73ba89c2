"""Tests for the mapping rules and the mart's physical plan."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from secweave.plans.conversion import Conversion
from secweave.plans.mart import securities_mart
from secweave.plans.options import Options
from secweave.plans.staging import stage_asset_classes, stage_securities
from secweave.quality.diagnostics import conversion_failures
from secweave.sources import schemas
from secweave.sources.raw import FolderSource
from tests import book
from tests.book import make_security
from tests.support import to_multiset, iter_plan_nodes, get_physical_plan, make_df

SECURITIES = [
    make_security("direct", "home", " growth"),
    make_security("default", "HOME", "UNHEARD_OF"),
    make_security("unnamed default", "SMALL"),
    make_security("no default", "JUNK"),
    make_security("fallback class", "DEBT"),
    make_security("null target", "BLANK", "VALUE"),
    make_security("unknown class", "ORPHAN"),
    make_security("only strategy known", None, "VALUE"),
    make_security("repeated", "JUNK"),
    make_security("repeated", "HOME", "VALUE"),
    make_security("repeated", "NOWHERE", "GROWTH"),
    make_security(None, "HOME", "VALUE"),
]

OUTCOME_COLUMNS = (
    "SECURITY_ID",
    "ASSET_CLASS_CODE",
    "_L1_MAPPING_METHOD",
    "STRATEGY_CODE",
    "_L2_MAPPING_METHOD",
)


@pytest.fixture(scope="module")
def conversion(spark):
    return Conversion(
        book.tables(spark, *SECURITIES), Options(book.NOON, fallback_label="Unsorted")
    )


def test_asset_class_mapping_precedence(conversion):
    columns = (
        "src_asset_class_code",
        "tgt_asset_class_code",
        "tgt_asset_class",
        "mapping_method",
        "mapping_priority",
    )
    assert to_multiset(conversion["map_asset_classes"], *columns) == to_multiset(
        [
            ("SHARES", "EQI", "World shares", "DIRECT", 1),
            # A direct mapping takes precedence over the root's mapping, regardless of priority.
            ("HOME", "EQD", "Home shares", "DIRECT", 50),
            ("BLANK", None, None, "DIRECT", 1),
            ("JUNK", "FIHY", "High yield", "DIRECT", 1),
            # The rollup uses the root's mapping even when the immediate parent is mapped.
            ("SMALL", "EQI", "World shares", "PARENT_ROLLUP", 1),
            ("DISTRESSED", "OTHR", "Unsorted", "FALLBACK", 99),
            ("TWICE", "EQI", "World shares", "PARENT_ROLLUP", 1),
            # Crosswalk join keys are not normalized.
            ("DEBT", "OTHR", "Unsorted", "FALLBACK", 99),
        ]
    )


def test_strategy_mapping_precedence(conversion):
    columns = "security_id tgt_asset_class_code tgt_strategy_desc strategy_mapping_method mapping_priority".split()
    assert to_multiset(conversion["map_strategies"], *columns) == to_multiset(
        [
            ("direct", "EQD", "Growth", "DIRECT", 1),
            ("default", "EQD", "Value", "ASSET_CLASS_DEFAULT", 99),
            (
                "unnamed default",
                "EQI",
                "Other - Unclassified",
                "ASSET_CLASS_DEFAULT",
                99,
            ),
            ("no default", "FIHY", "Other - Unclassified", "FALLBACK", 99),
            ("fallback class", "OTHR", "Sundry", "ASSET_CLASS_DEFAULT", 99),
            ("null target", None, "Value", "DIRECT", 1),
            ("unknown class", "OTHR", "Other - Unclassified", "FALLBACK", 99),
            ("repeated", "EQD", "Value", "DIRECT", 1),
            (None, "EQD", "Value", "DIRECT", 1),
        ]
    )


def test_mart_preserves_all_rows_and_assigns_one_strategy_per_id(conversion):
    mart_df = conversion["securities_mart"]
    assert to_multiset(mart_df, *OUTCOME_COLUMNS) == to_multiset(
        [
            ("direct", "EQD", "DIRECT", "T2", "DIRECT"),
            ("default", "EQD", "DIRECT", "T1", "ASSET_CLASS_DEFAULT"),
            ("unnamed default", "EQI", "PARENT_ROLLUP", "T3", "ASSET_CLASS_DEFAULT"),
            ("no default", "FIHY", "DIRECT", "OTHR_DEF", "FALLBACK"),
            ("fallback class", "OTHR", "FALLBACK", "T8", "ASSET_CLASS_DEFAULT"),
            ("null target", None, "DIRECT", "T1", "DIRECT"),
            ("unknown class", None, None, "OTHR_DEF", "FALLBACK"),
            ("only strategy known", None, None, None, None),
            ("repeated", "FIHY", "DIRECT", "T1", "DIRECT"),
            ("repeated", "EQD", "DIRECT", "T1", "DIRECT"),
            ("repeated", None, None, "T1", "DIRECT"),
            (None, "EQD", "DIRECT", None, None),
        ]
    )
    assert set(to_multiset(mart_df.select(F.unix_seconds("_TRANSFORMATION_TS")))) == {
        (book.NOON.timestamp(),)
    }


def test_fill_unknown_only_affects_rows_with_unknown_class(conversion):
    input_dfs = (
        conversion[name]
        for name in ("stage_securities", "map_asset_classes", "strategy_crosswalk")
    )
    filled_rows = to_multiset(
        securities_mart(*input_dfs, Options(fill_unknown=True)), *OUTCOME_COLUMNS
    )
    assert filled_rows.total() == len(SECURITIES)
    assert filled_rows - to_multiset(
        conversion["securities_mart"], *OUTCOME_COLUMNS
    ) == to_multiset(
        [
            ("unknown class", "OTHR", "FALLBACK", "OTHR_DEF", "FALLBACK"),
            ("only strategy known", "OTHR", "FALLBACK", "T1", "DIRECT"),
            ("repeated", "OTHR", "FALLBACK", "T1", "DIRECT"),
        ]
    )


def test_duplicate_classes_do_not_cause_join_explosion_in_class_map(spark):
    # Without deduplication, flattening the hierarchy would produce 200^6 rows for the leaf class.
    edges = pairwise([None, "SHARES", *"ABCDE"])
    class_rows = [
        {"asset_cls_code": code, "parent_cls_code": parent} for parent, code in edges
    ]
    layers = Conversion(book.tables(spark))
    layers["asset_classes"] = make_df(spark, schemas.ASSET_CLASSES, *class_rows * 200)
    assert to_multiset(layers["map_asset_classes"], "tgt_asset_class_code") == {
        ("EQI",): 6
    }


def test_staging_preserves_raw_id_and_blank_description(spark):
    rows = [
        make_security(" a ", sec_name=" Name "),
        make_security("b", sec_name="N", sec_desc=" "),
    ]
    raw_df = make_df(spark, schemas.SECURITIES, *rows)
    assert to_multiset(
        stage_securities(raw_df), "security_id", "security_description"
    ) == to_multiset([(" a ", "Name"), ("b", "")])


def test_strict_staging_is_consistent_with_conversion_failures(spark):
    valid_df = make_df(
        spark, schemas.SECURITIES, make_security("a", coupon_rate="1.23456789")
    )
    assert (
        conversion_failures(valid_df).isEmpty()
        and stage_securities(valid_df, strict=True).collect()
    )

    invalid_df = make_df(
        spark, schemas.SECURITIES, make_security("a", coupon_rate="12345.5")
    )
    assert to_multiset(conversion_failures(invalid_df)) == to_multiset(
        [("a", "coupon_rate", "12345.5")]
    )
    with pytest.raises(Exception, match="coupon_rate: '12345.5' does not convert"):
        stage_securities(invalid_df, strict=True).collect()


def test_strict_taxonomy_staging_raises_on_invalid_value_in_unreachable_class(spark):
    orphan_row = {
        "asset_cls_code": "A",
        "parent_cls_code": "GONE",
        "hierarchy_level": "L2",
    }
    raw_df = make_df(spark, schemas.ASSET_CLASSES, orphan_row)
    assert stage_asset_classes(raw_df).isEmpty()
    with pytest.raises(Exception, match="hierarchy_level: 'L2' does not convert"):
        stage_asset_classes(raw_df, strict=True)


def test_layer_overrides_propagate_downstream(spark):
    source = book.tables(spark, make_security("a", "SMALL"))
    original = Conversion(source)
    revised = Conversion(source)
    revised["stage_asset_classes"] = original["stage_asset_classes"].replace(
        "SHARES", "JUNK", "top_level_code"
    )
    revised["map_strategies"] = original["map_strategies"].replace("T3", "BY HAND")
    assert to_multiset(
        revised["securities_mart"], "ASSET_CLASS_CODE", "STRATEGY_CODE"
    ) == to_multiset([("FIHY", "BY HAND")])


@pytest.mark.parametrize("from_strategy_map", [False, True])
def test_mart_shuffles_wide_rows_once_when_all_inputs_are_large(
    spark, data_root, large_plans, fixed_plans, from_strategy_map
):
    layers = Conversion(FolderSource(spark, data_root / "sf0.001"))
    if from_strategy_map:
        layers["map_strategies"] = layers["map_strategies"]
    shuffles = [
        node
        for node in iter_plan_nodes(layers["securities_mart"])
        if node.nodeName() == "Exchange"
    ]
    assert (
        sum("security_description" in node.schema().toDDL() for node in shuffles) == 1
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_mart_avoids_wide_row_shuffles_and_python_udfs(spark, data_root, size):
    plan = get_physical_plan(
        Conversion(FolderSource(spark, data_root / size))["securities_mart"]
    )
    plan_above_wide_scan = plan[: plan.index("FileScan")]
    assert "sec_desc" in plan_above_wide_scan and "Exchange" not in plan_above_wide_scan
    assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_selecting_unmapped_mart_columns_skips_joins_and_prunes_columns(
    spark, data_root
):
    plan = get_physical_plan(
        Conversion(FolderSource(spark, data_root / "sf0.01")).mart_columns(
            "PRICE", "STATUS"
        )
    )
    assert (
        "Join" not in plan
        and "ReadSchema: struct<price_amt:string,status_flag:string>" in plan
    )
