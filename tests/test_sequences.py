"""Tests for per-key window computations and as-of interval lookups, checked against brute force."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from pyspark.sql import functions as F

from secweave.operators.intervals import min_as_of
from secweave.operators.sequences import (
    following,
    max_before,
    position,
    previous,
    with_sequence,
)
from secweave.session import create_local_df, temporary_settings
from tests.support import to_multiset


def test_with_sequence_matches_brute_force(spark, either_plan):
    rng = Random(4)
    keys = ["hot"] * 150 + [None] * 40 + ["a", "a", "b"]
    rows = [
        (key, rng.choice([None, 1, 2]), tiebreaker, rng.choice([None, *range(9)]))
        for tiebreaker, key in enumerate(keys)
    ]
    expected = []
    for key in set(keys):
        ordered = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is None, row[1], row[2]),
        )
        for index, row in enumerate(ordered):
            preceding_rows, following_rows = ordered[:index], ordered[index + 1 :]
            expected.append(
                (
                    *row,
                    index + 1,
                    preceding_rows[-1][3] if preceding_rows else None,
                    following_rows[0][3] if following_rows else None,
                    next(
                        (
                            other[2]
                            for other in reversed(preceding_rows)
                            if other[3] == 0
                        ),
                        None,
                    ),
                    max(
                        (other[3] for other in preceding_rows if other[3] is not None),
                        default=None,
                    ),
                )
            )
    actual = with_sequence(
        create_local_df(spark, rows, "key string, time int, tie int, value int"),
        ["key"],
        ["time", "tie"],
        place=position(),
        before=previous("value"),
        after=following("value"),
        last_zero=previous("tie", among=F.col("value") == 0),
        peak=max_before("value"),
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_duplicate_rows_are_numbered_without_gaps(spark, either_plan):
    duplicates = create_local_df(
        spark, [("k", 1)] * 30 + [("k", 2)] * 5, "key string, time int"
    )
    numbered = with_sequence(duplicates, ["key"], ["time"], place=position())
    assert to_multiset(numbered, "place", "time") == to_multiset(
        (row_number, 1 + (row_number > 30)) for row_number in range(1, 36)
    )


def test_hot_key_is_spread_across_partitions_even_with_identical_rows(
    spark, large_plans
):
    # Use far more partitions than slices so the slices stay balanced whichever rows Spark samples for range boundaries.
    df = (
        spark.range(0, 8000, numPartitions=80)
        .select(F.lit("hot").alias("key"), F.lit(1).alias("time"))
        .checkpoint()
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered = with_sequence(df, ["key"], ["time"], place=position())
        actual = numbered.select(
            F.spark_partition_id().alias("task"), "place"
        ).collect()
    assert sorted(row.place for row in actual) == list(range(1, 8001))
    assert max(to_multiset((row.task,) for row in actual).values()) < 4000


def test_min_as_of_matches_brute_force(spark, either_plan):
    rng = Random(5)

    def random_date(span: int) -> date:
        return date(1969, 12, 1) + timedelta(rng.randrange(span))

    spans = {
        f"key{span}.{i}": span for span in (1, 2, 3, 8, 9, 70, 40_000) for i in range(4)
    } | {None: 5}
    days = [
        (key, random_date(span))
        for key, span in spans.items()
        for _ in range(rng.randrange(1, 25))
    ]
    periods = [
        (
            key,
            random_date(span + 2),
            rng.choice([None, *(random_date(span + 2) for _ in range(4))]),
            rng.randrange(99),
        )
        for key, span in spans.items()
        for _ in range(10)
    ]
    expected = []
    for key, day in set(days):
        values = [
            value
            for period_key, start, end, value in periods
            if key and period_key == key and start <= day < (end or date.max)
        ]
        expected += [(key, day, min(values))] if values else []
    actual = min_as_of(
        create_local_df(spark, [*days, ("key1.0", None)], "key string, day date"),
        create_local_df(
            spark,
            [*periods, ("key1.0", None, None, -1)],
            "key string, start date, end date, value int",
        ),
        *("key", "day", "start", "end"),
        least=F.col("value"),
    )
    assert to_multiset(actual) == to_multiset(expected)
