"""Skew-tolerant window functions: row number, lag, lead and running maximum.

A standard window function sorts all rows of a key in one task. Here, hot keys are instead range-partitioned
into slices by sort order. Each slice is windowed independently, and one partial aggregate per slice
propagates the result to subsequent slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secweave.functions.text import as_column, fill_null
from secweave.operators.skew import (
    SPLITS,
    find_hot_keys,
    may_have_hot_keys,
    with_splits,
)
from secweave.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class Fold:
    """A window aggregate of `item` over all preceding rows of a key, or all following rows if `backwards`.

    running: aggregates items that are already sorted.
    summary: computes the same aggregate over unsorted items, given their sort key.
    merge: combines the aggregate of the other slices in the frame with that of the row's own slice.
    """

    item: Column
    running: Callable[[Column], Column]
    summary: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(self, items: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        direction = F.desc_nulls_first if self.backwards else F.asc_nulls_last
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.running(items).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def position() -> Fold:
    """Return a fold for the 1-based row number within each key."""
    return Fold(
        F.lit(1),
        F.sum,
        lambda _: F.count("*"),
        lambda carry, local: (fill_null(carry, 0) + fill_null(local, 0) + 1).cast(
            "int"
        ),
    )


def max_before(value: Column | str) -> Fold:
    """Return a fold for the maximum non-null value among the preceding rows."""
    return Fold(as_column(value), F.max, lambda _: F.max(value), F.greatest)


def _neighbour_fold(value: Column | str, among: Column | None, backwards: bool) -> Fold:
    among = F.lit(True) if among is None else among
    # Wrap the value in a struct to distinguish a null value from a missing neighbour.
    item = F.when(among, F.struct(as_column(value).alias("value")))
    nearest_by = F.min_by if backwards else F.max_by
    return Fold(
        item,
        lambda items: F.last(items, ignorenulls=True),
        lambda sort_key: nearest_by(item, F.when(among, sort_key)),
        lambda carry, local: F.coalesce(local, carry)["value"],
        backwards,
    )


def previous(value: Column | str, among: Column | None = None) -> Fold:
    """Return a lag fold: the value from the nearest preceding row, optionally restricted to rows matching `among`."""
    return _neighbour_fold(value, among, backwards=False)


def following(value: Column | str, among: Column | None = None) -> Fold:
    """Return a lead fold: the value from the nearest following row, optionally restricted to rows matching `among`."""
    return _neighbour_fold(value, among, backwards=True)


def with_sequence(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **folds: Fold
) -> DataFrame:
    """Add one column per fold, partitioning by `keys` and sorting by `order` ascending with nulls last.

    For `previous` and `following`, `order` must break all ties between rows with different values.
    """
    window_cols = {
        name: fold.merge(F.lit(None), fold.over(fold.item, keys, order))
        for name, fold in folds.items()
    }
    hot_keys = None
    if may_have_hot_keys(rows):
        rows = materialize(rows)
        hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.withColumns(window_cols)
    flagged_df = with_splits(rows, hot_keys)
    unskewed_df = flagged_df.filter(F.col(SPLITS).isNull()).drop(SPLITS)
    skewed_df = flagged_df.filter(F.col(SPLITS).isNotNull()).drop(SPLITS)
    return unskewed_df.withColumns(window_cols).unionByName(
        _fold_in_slices(skewed_df, keys, order, folds)
    )


def _fold_in_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], folds: dict[str, Fold]
) -> DataFrame:
    # The input partition ID is the last sort column, so even identical rows can be split across slices. Range
    # bounds are estimated, so materialize the slice IDs to keep them consistent across both uses.
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced_df = materialize(
        rows.withColumn(_SLICE, F.spark_partition_id())
        .repartitionByRange(num_slices, *keys, *map(F.asc_nulls_last, order), _SLICE)
        .withColumn(_SLICE, F.spark_partition_id())
    )
    sort_exprs = (expr for name in order for expr in (F.isnull(name), F.col(name)))
    sort_key = F.struct(
        *(expr.alias(f"_{index}") for index, expr in enumerate(sort_exprs))
    )
    summary_df = sliced_df.groupBy(*keys, _SLICE).agg(
        *(fold.summary(sort_key).alias(name) for name, fold in folds.items())
    )

    # Safe to broadcast: at most one summary per hot key plus one per slice. The struct makes the join null-safe.
    slice_key = F.struct(*keys, _SLICE).alias("_slice_key")
    carry = F.struct(
        *(
            fold.over(F.col(name), keys, [_SLICE]).alias(name)
            for name, fold in folds.items()
        )
    )
    carry_df = F.broadcast(summary_df.select(slice_key, carry.alias("_farther")))
    result_cols = (
        fold.merge(
            F.col("_farther")[name], fold.over(fold.item, [*keys, _SLICE], order)
        ).alias(name)
        for name, fold in folds.items()
    )
    return (
        sliced_df.select("*", slice_key)
        .join(carry_df, "_slice_key")
        .select(*rows.columns, *result_cols)
    )
