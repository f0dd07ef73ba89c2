"""Lookup joins against crosswalks and other tables. Null keys never match."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.text import fill_null
from secweave.operators.skew import (
    SPLITS,
    mark_subset_of,
    find_hot_keys,
    is_broadcastable,
    ensure_size_known,
    with_splits,
)
from secweave.sources.catalog import qualified
from secweave.sources.scratch import materialize

# Join keys: one or more shared column names, or a mapping from input columns to lookup table columns.
type On = str | Sequence[str] | Mapping[str, str]

STREAM_SPLITS = 16


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: On,
    how: str = "left",
    *,
    stored: bool = False,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table of any size.

    The table is broadcast if its decoded size is small enough, which avoids shuffling `rows`. Otherwise
    a sort-merge join is used, regardless of either side's file size, and hot keys in `rows` are salted
    across several tasks. Hot keys cannot be detected in a stream, so all of its keys are salted. Inputs
    with matching bucketing and no hot keys are not shuffled.

    `how` is left, inner, left_semi or left_anti. The result has the columns of `rows`, followed by the
    table's non-key columns. `stored` marks the table as a plain scan that is not worth materializing again.
    `origin` is `rows` before any upstream joins, so hot keys can be detected without recomputing those joins.
    """
    key_map = _key_pairs(on)
    keys = list(key_map)
    value_cols = [name for name in table.columns if name not in key_map.values()]
    if value_cols and how not in ("left", "inner"):
        table, value_cols = mark_subset_of(table, table.select(*key_map.values())), []
    if not stored:
        table = ensure_size_known(table)
    can_broadcast = is_broadcastable(table)
    if keys != list(key_map.values()):
        key_aliases = (
            f"{qualified(table_key)} AS {qualified(key)}"
            for key, table_key in key_map.items()
        )
        table = table.selectExpr(*key_aliases, *map(qualified, value_cols))
    if origin is None or not set(keys) <= set(origin.columns):
        origin = rows

    if can_broadcast:
        joined = rows.join(F.broadcast(table), keys, how)
    elif rows.isStreaming:
        joined = _salted_join(
            *(side.withColumn(SPLITS, F.lit(STREAM_SPLITS)) for side in (rows, table)),
            keys,
            how,
        )
    elif (hot_keys := find_hot_keys(origin, keys)) is not None:
        joined = _salted_join(
            with_splits(rows, hot_keys), with_splits(table, hot_keys), keys, how
        )
    else:
        joined = rows.join(table.hint("merge"), keys, how)
    output_cols = [*rows.columns, *value_cols]
    return (
        joined
        if joined.columns == output_cols
        else joined.selectExpr(*map(qualified, output_cols))
    )


def _key_pairs(on: On) -> dict[str, str]:
    """Map each input join key to its column in the lookup table."""
    return (
        dict(on)
        if isinstance(on, Mapping)
        else {key: key for key in ([on] if isinstance(on, str) else on)}
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on salted keys, spreading each key's rows across its splits and replicating its table rows to each.

    The salt is derived from the input partition ID. Unlike a row hash, it separates exact duplicates,
    and unlike a random number, it is deterministic across task retries.
    """
    num_splits = fill_null(SPLITS, 1)
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_splits)
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return salted.drop(SPLITS).join(
        replicated.drop(SPLITS).hint("merge"), [*keys, "_salt"], how
    )


def enrich_by_keys(
    rows: DataFrame, keys: Sequence[str], enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `enrich` to the distinct keys and join the result back to `rows`.

    Equivalent to `enrich(rows)` if `enrich` only adds columns and reads only the keys. The wide rows
    are shuffled at most once, however many joins `enrich` performs.
    """
    enriched = enrich(materialize(rows.select(*keys).distinct()))
    key = F.struct(*keys)
    return lookup(
        rows.withColumn("_keys", key),
        enriched.withColumn("_keys", key).drop(*keys),
        "_keys",
    ).drop("_keys")


def distinct_keys(table: DataFrame, on: On) -> DataFrame:
    """Return the lookup table's distinct, non-null join keys."""
    return table.select(*_key_pairs(on).values()).dropna().distinct()


def _select_join_keys(table: DataFrame, on: On) -> DataFrame:
    """Select the table's join keys. Deduplication costs a shuffle, so skip it if they can already be broadcast."""
    keys = table.select(*_key_pairs(on).values())
    return keys if is_broadcastable(keys) else distinct_keys(table, on)


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null keys with their `row_count`. Only the keys are shuffled."""
    counts = rows.select(key).dropna().groupBy(key).agg(F.count("*").alias("row_count"))
    return materialize(counts.filter(F.col("row_count") > 1))


def lookup_direct(rows: DataFrame, crosswalk: DataFrame, on: On) -> DataFrame:
    """Inner join rows to the crosswalk on their own code, returning one row per match."""
    return lookup(rows, crosswalk, on, "inner")


def lookup_matched(rows: DataFrame, table: DataFrame, on: On) -> DataFrame:
    """Return rows with at least one match in `table` (semi join)."""
    return lookup(rows, _select_join_keys(table, on), on, "left_semi")


def lookup_unmatched(rows: DataFrame, table: DataFrame, on: On) -> DataFrame:
    """Return rows with no match in `table` (anti join), including rows with a null key."""
    return lookup(rows, _select_join_keys(table, on), on, "left_anti")


def lookup_flag(rows: DataFrame, table: DataFrame, on: On, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in `table`."""
    flagged = lookup(
        rows, distinct_keys(table, on).withColumn(flag_col, F.lit(True)), on
    )
    return flagged.withColumn(flag_col, F.col(flag_col).isNotNull())


def lookup_root_rollup(
    rows: DataFrame, crosswalk: DataFrame, key: str, root_key: str, crosswalk_key: str
) -> DataFrame:
    """Inner join rows that have no direct crosswalk match to the crosswalk on their root's code."""
    unmatched = lookup_unmatched(rows, crosswalk, {key: crosswalk_key})
    return lookup_direct(unmatched, crosswalk, {root_key: crosswalk_key})


def lookup_multi(rows: DataFrame, tables: Iterable[tuple[DataFrame, On]]) -> DataFrame:
    """Inner join rows to every lookup table, each on its own join keys."""
    return reduce(
        lambda acc, join_spec: lookup(acc, *join_spec, "inner", origin=rows),
        tables,
        rows,
    )


def enrich_left(rows: DataFrame, tables: Iterable[tuple[DataFrame, On]]) -> DataFrame:
    """Left join rows to every lookup table, leaving nulls where there is no match."""
    return reduce(
        lambda acc, join_spec: lookup(acc, *join_spec, "left", origin=rows),
        tables,
        rows,
    )


def lookup_group_default(
    rows: DataFrame, ranked: DataFrame, on: On, rank_col: str = "default_rank"
) -> DataFrame:
    """Left join rows to the top-ranked entry in their group."""
    return lookup(rows, ranked.filter(F.col(rank_col) == 1).drop(rank_col), on)


def union_tiers(*tiers: DataFrame) -> DataFrame:
    """Union the tiers by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tiers)
