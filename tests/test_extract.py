"""Tests for extracting changes between two tables and applying them to a downstream replica."""

from __future__ import annotations

from random import Random

import pytest

from secweave.plans.conversion import Conversion
from secweave.plans.extract import (
    apply_change_extract,
    change_extract,
    publish_change_extract,
)
from secweave.plans.options import Options
from secweave.session import create_local_df
from secweave.sources.scratch import materialize
from tests import book
from tests.support import to_multiset, shuffled_by_writes

ROW_SCHEMA = "id string, name string"


def extract(spark, old_rows: list[tuple], new_rows: list[tuple]):
    return change_extract(
        create_local_df(spark, old_rows, ROW_SCHEMA),
        create_local_df(spark, new_rows, ROW_SCHEMA),
        ["id", "name"],
        "id",
    )


def test_emits_updates_only_for_ids_unique_in_both_tables(spark, either_plan):
    old_rows = [
        ("same", None),
        ("one", "a"),
        ("gone", "a"),
        ("two", "a"),
        ("two", "b"),
        (None, "a"),
        *[("many", "a")] * 5,
    ]
    new_rows = [
        ("same", None),
        ("one", "A"),
        ("come", "a"),
        ("two", "b"),
        ("two", "c"),
        (None, "b"),
        *[("many", "a")] * 2,
    ]
    assert to_multiset(
        extract(
            spark,
            [*old_rows, ("split", "a")],
            [*new_rows, ("split", "b"), ("split", "b")],
        )
    ) == to_multiset(
        [
            ("update_before", 1, "one", "a"),
            ("update_after", 1, "one", "A"),
            ("delete", 1, "gone", "a"),
            ("insert", 1, "come", "a"),
            ("delete", 1, "two", "a"),
            ("insert", 1, "two", "c"),
            ("delete", 1, None, "a"),
            ("insert", 1, None, "b"),
            ("delete", 3, "many", "a"),
            ("delete", 1, "split", "a"),
            ("insert", 2, "split", "b"),
        ]
    )


def test_applying_extract_to_old_table_reproduces_new_table(spark):
    rng, ids = Random(0), [None, *map(str, range(80))]
    old_rows, new_rows = (
        [(rng.choice(ids), rng.choice([None, "", "a"])) for _ in range(150)]
        for _ in range(2)
    )
    changes_df = extract(spark, old_rows, new_rows)
    assert to_multiset(
        apply_change_extract(create_local_df(spark, old_rows, ROW_SCHEMA), changes_df)
    ) == to_multiset(new_rows)
    with pytest.raises(Exception, match="lacks a row to remove"):
        apply_change_extract(
            create_local_df(spark, [], ROW_SCHEMA), changes_df
        ).collect()


def test_publish_extract_ignores_audit_columns_and_overwrites_on_rerun(spark, tmp_path):
    mart_df = materialize(
        Conversion(book.tables(spark, book.make_security("a", "HOME")), Options())[
            "securities_mart"
        ]
    )
    for _ in range(2):
        assert to_multiset(
            publish_change_extract(mart_df.limit(0), mart_df, tmp_path),
            "change",
            "copies",
        ) == to_multiset([("insert", 1)])
    assert publish_change_extract(
        mart_df, mart_df.replace("DIRECT", "FALLBACK"), tmp_path
    ).isEmpty()


def test_unchanged_rows_are_not_shuffled(spark, few_broadcasts, fixed_plans):
    old_rows = [(str(i), "a") for i in range(10_000)]
    new_rows = [*((key, "b") for key, _ in old_rows[:1000]), *old_rows[1000:]]
    with shuffled_by_writes("name") as shuffled_row_counts:
        changes_df = materialize(extract(spark, old_rows, new_rows))
    assert sum(shuffled_row_counts) < 2100
    assert to_multiset(changes_df, "change", "name") == {
        ("update_before", "a"): 1000,
        ("update_after", "b"): 1000,
    }


@pytest.mark.parametrize(
    ("data_type", "old", "new"),
    [
        ("string", ("a", None), (None, "a")),
        ("array<string>", (["a", None], []), ([None, "a"], [])),
    ],
)
def test_detects_change_in_null_position(spark, data_type, old, new):
    dfs = (
        create_local_df(
            spark, [("x", *row)], f"id string, one {data_type}, two {data_type}"
        )
        for row in (old, new)
    )
    changes_df = change_extract(*dfs, ["id", "one", "two"], "id")
    assert to_multiset(changes_df, "change") == to_multiset(
        [("update_before",), ("update_after",)]
    )
