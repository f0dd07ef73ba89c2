"""Tests for source mixing: per-source targets, epoch limits and training order."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from secweave.llm.mixing import mix_sources, build_linear_schedules
from secweave.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    spark_xxhash64,
)
from tests.support import to_multiset

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def make_corpus_df(spark, sizes: dict[str | None, list[int]]):
    rows = [
        (source, "w " * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    return create_local_df(
        spark, ((doc_id, *row) for doc_id, row in enumerate(rows)), DOCUMENTS_SCHEMA
    )


def make_schedules_df(spark, weights: dict[str | None, list[float] | None]):
    return create_local_df(
        spark, weights.items(), "source string, weights array<double>"
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(
    spark, many_partitions
):
    docs = make_corpus_df(spark, {source: [1] for source in (None, "é", "a", "Z", "b")})
    mean_weights = {
        source: sum(weights) / 2
        for source, weights in build_linear_schedules(docs, (5, 2, 1)).collect()
    }
    assert mean_weights == {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_budget_over_epoch_limit_is_fully_redistributed(
    spark, large_plans, many_partitions
):
    rng = random.Random(0)
    sizes = {
        "tiny": [10],
        "small": [10] * 50,
        "large": [rng.randint(1, 19) for _ in range(300)],
        None: [10] * 150,
    }
    weights = {"tiny": [5.0], "small": [2.0], "large": [1.0], None: [0.0, 4.0]}
    plan = mix_sources(
        make_corpus_df(spark, sizes), make_schedules_df(spark, weights)
    ).plan.collect()
    remaining_budget = sum(map(sum, sizes.values())) - 30 - 1500
    targets = {
        "tiny": 30,
        "small": 1500,
        "large": remaining_budget / 3,
        None: 2 * remaining_budget / 3,
    }
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        sizes_and_epochs = [
            (row["size"], len(row.positions)) for row in plan if row.source == source
        ]
        assert (
            abs(sum(size * n_epochs for size, n_epochs in sizes_and_epochs) - target)
            <= max(sizes[source]) / 2
        )
        assert max(n_epochs for _, n_epochs in sizes_and_epochs) <= min(
            3, min(n_epochs for _, n_epochs in sizes_and_epochs) + 1
        )


def test_stream_follows_schedules_regardless_of_partitioning(spark, many_partitions):
    docs = make_corpus_df(
        spark, {"fading": [5] * 400, "rising": [5] * 400, "midway": [5] * 200}
    )
    schedules_df = make_schedules_df(
        spark,
        {
            "fading": [2.0, 0.0],
            "rising": [0.0, 2.0],
            "midway": [0.0, 0.0, 2.0, 0.0, 0.0],
        },
    )
    mix = mix_sources(docs, schedules_df)
    stream = mix.documents().collect()
    draws = mix.draws().sort("start").collect()
    assert [row.doc_id for row in stream] == [row.doc_id for row in draws]
    assert [row.start for row in draws] == list(accumulate([0] + [5] * 999))
    assert Counter(row.source for row in stream if row.position < 0.25) == {
        "fading": 175,
        "rising": 25,
    }
    assert Counter(row.source for row in stream if row.position < 0.5) == {
        "fading": 300,
        "rising": 100,
        "midway": 100,
    }
    assert (
        mix_sources(docs.repartition(5), schedules_df).documents().collect() == stream
    )
    assert mix_sources(docs, schedules_df, seed=1).documents().collect() != stream


def test_handles_edge_case_rows_and_schedules(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z " * 100_000),
        (2, "a", None),
        (3, "empty", ""),
    ]
    rows += [(4, "unplanned", "x"), (5, "unwanted", "x")]
    schedules_df = make_schedules_df(
        spark,
        {
            "a": [1.0],
            "empty": [1.0],
            "unwanted": [-1.0, None],
            "absent": [9.0],
            None: None,
        },
    )
    mix = mix_sources(
        add_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA)),
        schedules_df,
        budget=9,
        max_epochs=2,
    )
    assert mix.plan.count() == len(rows)
    assert to_multiset(mix.documents(), "doc_id", "epoch") == to_multiset(
        [(1, 0), (1, 0), (1, 1), (1, 1), (None, 0), (None, 1)]
    )
    assert_conflicting_columns_preserved(mix.documents())


@pytest.mark.parametrize("sizes", [{}, {"a": [0]}])
def test_corpus_without_words_returns_empty_mix(spark, sizes):
    docs = make_corpus_df(spark, sizes)
    assert (
        mix_sources(docs, build_linear_schedules(docs, (5, 2, 1))).documents().isEmpty()
    )


def test_positions_match_discrete_time_queue_simulation(spark, many_partitions):
    rng = random.Random(9)
    time_steps = np.linspace(0, 1, 200_001)
    sizes = {
        source: [rng.randint(1, 30) for _ in range(n_docs)]
        for source, n_docs in {"a": 40, "b": 90}.items()
    }
    weights = {"a": [1.0, 9.0, 2.0], "b": [4.0, 0.5]}
    docs = make_corpus_df(spark, sizes)
    cumulative_weights = {
        source: np.interp(
            time_steps, np.linspace(0, 1, len(schedule)), schedule
        ).cumsum()
        for source, schedule in weights.items()
    }
    words_per_unit_weight = sum(map(sum, sizes.values())) / sum(
        running_totals[-1] for running_totals in cumulative_weights.values()
    )

    def compute_sort_key(row) -> int:
        false_bytes, seed = bytes(4), bytes(4)
        return spark_xxhash64(
            row.doc_id,
            spark_xxhash64(false_bytes, row.source.encode(), row.text.encode()),
            seed,
        )

    rows = sorted(docs.collect(), key=compute_sort_key)
    consumed_words = Counter()
    expected = {row.doc_id: [] for row in rows}
    for row in rows * 3:
        size = len(row.text.split())
        cumulative_targets = cumulative_weights[row.source] * words_per_unit_weight
        if consumed_words[row.source] + size / 2 < cumulative_targets[-1]:
            expected[row.doc_id].append(
                time_steps[
                    np.searchsorted(
                        cumulative_targets, consumed_words[row.source] + size / 2
                    )
                ]
            )
        consumed_words[row.source] += size
    for row in mix_sources(docs, make_schedules_df(spark, weights)).plan.collect():
        assert row.positions == pytest.approx(expected.pop(row.doc_id), abs=1e-3)
    assert not expected
