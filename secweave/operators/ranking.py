"""Ranking and deduplication of rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secweave.operators.sequences import position, with_sequence


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, ranked from 1. Null keys are grouped like any other value.

    Column names in `order` sort ascending with nulls last. Spark applies the limit in every input partition
    before the shuffle, so even a heavily skewed key shuffles only `n` rows per partition.
    """
    sort_cols = [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key; see `top_per_key`."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def dedupe_by_priority(
    df: DataFrame,
    keys: Sequence[str],
    priority_col: str,
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest priority number. Null priorities sort last.

    Ties are broken by `tiebreak_cols` and then by all other columns, so the result never depends on row order.
    """
    sort_cols = [priority_col, *tiebreak_cols]
    remaining_cols = [name for name in df.columns if name not in (*keys, *sort_cols)]
    return first_per_key(df, keys, [*sort_cols, *remaining_cols])


def rank_group_defaults(
    crosswalk: DataFrame,
    group_col: str,
    order: Sequence[str],
    rank_col: str = "default_rank",
) -> DataFrame:
    """Rank the entries of each non-null group, ascending with nulls last. Rank 1 is the group's default."""
    return with_sequence(
        crosswalk.filter(F.col(group_col).isNotNull()),
        [group_col],
        order,
        **{rank_col: position()},
    )
