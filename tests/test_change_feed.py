"""Tests for downstream replicas that consume a change feed at arbitrary intervals."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from secweave.plans.change_feed import (
    ChangeFeed,
    ControlTotal,
    OutOfStep,
    apply_changes,
)
from secweave.session import create_local_df
from secweave.sources.scratch import materialize
from secweave.sources.tables import PublishedTable, AppendOnlyTable
from tests.support import to_multiset, iter_plan_nodes, shuffled_by_writes

COLUMNS = ["id", "name"]


@pytest.fixture
def table(spark):
    return lambda *rows: create_local_df(
        spark, rows, "id string, name string"
    ).coalesce(1)


@pytest.fixture
def feed(spark, tmp_path):
    return ChangeFeed(spark, f"{tmp_path}/feed", COLUMNS, "id")


@pytest.fixture
def copy(spark, tmp_path):
    return PublishedTable(spark, tmp_path / "copy")


def test_control_total_distinguishes_nulls_blanks_and_duplicates_but_ignores_order(
    table,
):
    datasets = [
        [],
        [(None, "a")],
        [("a", None)],
        [("a", "")],
        [("", "a")],
        [("a", "")] * 2,
        [("b", "")] * 2,
    ]
    totals = [ControlTotal.of(table(*rows), COLUMNS) for rows in datasets]
    assert len(set(totals)) == len(datasets) and totals[0] == ControlTotal()
    assert (
        ControlTotal.of(table(("a", None), (None, "a")), COLUMNS)
        == totals[1] + totals[2]
    )


def test_replica_catches_up_to_latest_version_after_missed_batches(
    feed, copy, table, tmp_path, either_plan
):
    rng = Random(0)
    ids = [None, *["hot"] * 10, *map(str, range(20))]
    versions = [
        [(rng.choice(ids), rng.choice([None, "", "a"])) for _ in range(60)]
        for _ in range(3)
    ]
    feed.send(table(*versions[0]))
    assert to_multiset(feed.receive(copy.path)) == to_multiset(versions[0])
    for rows in versions[1:]:
        feed.send(table(*rows))
    assert (
        to_multiset(feed.receive(copy.path))
        == to_multiset(feed.receive(f"{tmp_path}/newcomer"))
        == to_multiset(versions[-1])
    )
    assert copy.latest().number == 2


def test_send_and_receive_are_idempotent_but_reverting_emits_changes(feed, copy, table):
    initial_rows = [("x", "a")]
    updated_rows = [("x", "a"), ("y", "b")]
    sent_changes = [
        to_multiset(feed.send(table(*rows)), "change", "id")
        for rows in (initial_rows, initial_rows, updated_rows, initial_rows)
    ]
    assert sent_changes == [
        to_multiset([("insert", "x")]),
        to_multiset([]),
        to_multiset([("insert", "y")]),
        to_multiset([("delete", "y")]),
    ]
    assert (
        to_multiset(feed.receive(copy.path))
        == to_multiset(feed.receive(copy.path))
        == to_multiset(initial_rows)
    )
    assert (feed.batches.latest().number, copy.latest().number) == (3, 1)


def test_resumes_from_snapshot_without_older_batches_and_rejects_mismatched_replicas(
    spark, feed, copy, table, tmp_path
):
    for rows in ([("x", "a")], [("x", "a"), ("y", "b")], [("x", "A"), ("y", "b")]):
        feed.send(table(*rows))
    truncated_feed = ChangeFeed(spark, f"{tmp_path}/recent", COLUMNS, "id")
    for batch in feed.batches.since(1):
        truncated_feed.batches.append(feed.batches.read_commits(batch), batch.tag)
    with pytest.raises(OutOfStep, match="missing or damaged"):
        truncated_feed.receive(copy.path)
    assert not copy.exists()

    snapshot_df = table(("y", "b"), ("x", "a"))
    mismatched_replicas = {
        "no table that was sent": snapshot_df.replace("b", "edited"),
        "other columns": snapshot_df.drop("name"),
    }
    for expected_error, mismatched_df in mismatched_replicas.items():
        version = copy.replace(mismatched_df)
        with pytest.raises(OutOfStep, match=expected_error):
            truncated_feed.receive(copy.path)
        assert copy.latest() == version
    copy.replace(snapshot_df)
    assert to_multiset(truncated_feed.receive(copy.path)) == to_multiset(
        [("x", "A"), ("y", "b")]
    )


def test_uncommitted_batch_is_never_received(feed, copy, table, monkeypatch):
    feed.send(table(("x", "a")))
    with monkeypatch.context() as patch:
        patch.setattr(
            AppendOnlyTable,
            "MARK_SUCCESS",
            dict.fromkeys(AppendOnlyTable.MARK_SUCCESS, "false"),
        )
        feed.send(table(("x", "unfinished")))
    assert to_multiset(feed.receive(copy.path)) == to_multiset([("x", "a")])
    feed.send(table(("x", "b")))
    assert to_multiset(feed.receive(copy.path)) == to_multiset([("x", "b")])


def test_empty_table_establishes_feed_schema(feed, copy, table):
    with pytest.raises(FileNotFoundError):
        feed.receive(copy.path)
    assert feed.send(table()).isEmpty() and feed.receive(copy.path).isEmpty()
    assert copy.read().columns == COLUMNS
    with pytest.raises(OutOfStep, match="column types"):
        feed.send(table(("x", "a")).withColumn("name", F.lit(1)))


def test_unchanged_rows_are_not_shuffled(spark, table, fixed_plans):
    changes_df = create_local_df(
        spark,
        [("delete", 1, "x", "a")],
        "change string, copies long, id string, name string",
    )
    updated_df = apply_changes(
        materialize(table(("x", "a"), ("x", "a"), ("y", "b"))), changes_df
    )
    unchanged_rows_plan = (
        next(node for node in iter_plan_nodes(updated_df) if node.nodeName() == "Union")
        .children()
        .head()
        .toString()
    )
    assert (
        "LeftAnti" in unchanged_rows_plan
        and "hashpartitioning" not in unchanged_rows_plan
    )
    assert to_multiset(updated_df) == to_multiset([("x", "a"), ("y", "b")])


def test_large_batches_shuffle_only_duplicate_and_deleted_rows(
    feed, copy, table, few_broadcasts, fixed_plans
):
    initial_rows = [(str(number), "a") for number in range(5000)] + [(None, "a")] * 2
    updated_rows = [
        *((key, "b") for key, _ in initial_rows[:1000]),
        *initial_rows[1000:],
    ]
    with shuffled_by_writes("name") as initial_shuffle_counts:
        assert feed.send(table(*initial_rows)).count() == 5001
        feed.receive(copy.path)
    feed.send(table(*updated_rows))
    with shuffled_by_writes("name") as incremental_shuffle_counts:
        assert to_multiset(feed.receive(copy.path)) == to_multiset(updated_rows)
    assert sum(initial_shuffle_counts) < 20 and sum(incremental_shuffle_counts) < 2020
