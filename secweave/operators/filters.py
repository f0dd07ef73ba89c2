"""Filter a wide table by a key set that is too large to broadcast, without shuffling the table.

A Bloom filter takes four bytes per key and prunes nearly all non-matching rows map-side. It only selects the
candidates for an exact check, so false positives never affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.operators.lookups import distinct_keys, lookup
from secweave.operators.skew import mark_subset_of, is_broadcastable
from secweave.sources.scratch import materialize
from secweave.sources.sizes import measure_size

# Each key sets one bit in every word of one block. At this load, the false positive rate is about 1 in 4,000.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 24

# Caps the broadcast at about 50 MB. Additional keys only raise the false positive rate.
MAX_BLOCKS = 2**19


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter. Neither output is shuffled.

    `keys` must contain a subset of the columns in `rows`, with the same types. Null is treated as a regular key.
    """
    num_blocks = min(MAX_BLOCKS, measure_size(keys).rows // KEYS_PER_BLOCK + 1)
    words = range(WORDS_PER_BLOCK)
    block = F.pmod(F.xxhash64("_key_hash"), F.lit(num_blocks))
    masks = [
        f"shiftleft(1L, int(shiftright(_key_hash, {6 * word}) & 63))" for word in words
    ]
    # The single-element explode stops the optimizer from recomputing the key and its hash for every bit.
    key_hash = F.explode(F.array(F.xxhash64(*keys.columns))).alias("_key_hash")
    bloom = materialize(
        keys.select(key_hash)
        .groupBy(block.alias("_block"))
        .agg(*(F.expr(f"bit_or({masks[word]}) AS _word{word}") for word in words))
    )
    is_hit = (block == F.col("_block")) & F.expr(
        " AND ".join(f"(_word{word} & {masks[word]}) != 0" for word in words)
    )
    hashed = rows.select("*", key_hash)
    return tuple(
        hashed.join(F.broadcast(bloom), is_hit, how).drop("_key_hash")
        for how in ("left_semi", "left_anti")
    )


def keep_matched(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a match in `table` (semi join). Very few unmatched rows are shuffled."""
    filter_keys = _prepare_filter_keys(table, keys)
    if _needs_filter(rows, filter_keys):
        rows, _ = split_by_keys(rows, filter_keys)
    return lookup(rows, filter_keys, keys, "left_semi")


def drop_matched(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with no match in `table` (anti join), including rows with a null key.

    False positives are identified from the key columns alone. As long as they are few enough to broadcast, no full
    rows are shuffled. `rows` is scanned several times, so it should be materialized.
    """
    key_set = _prepare_filter_keys(table, keys)
    if not _needs_filter(rows, key_set):
        return lookup(rows, key_set, keys, "left_anti")
    hits, misses = split_by_keys(rows, key_set)
    null_safe_key = F.struct(*keys).alias("_keys")
    false_hits = materialize(
        lookup(hits.select(*keys), key_set, keys, "left_anti")
        .select(null_safe_key)
        .distinct()
    )
    return misses.unionByName(
        lookup(hits.select("*", null_safe_key), false_hits, "_keys", "left_semi").drop(
            "_keys"
        )
    )


def _prepare_filter_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    filter_keys = mark_subset_of(table, table.select(*keys))
    return (
        filter_keys
        if is_broadcastable(filter_keys)
        else materialize(distinct_keys(table, keys))
    )


def _needs_filter(rows: DataFrame, listed: DataFrame) -> bool:
    """Return whether to use a Bloom filter. Mismatched key types hash differently, so they fall back to a join."""
    return (
        not is_broadcastable(listed)
        and rows.select(listed.columns).dtypes == listed.dtypes
    )
