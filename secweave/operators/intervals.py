"""Point-in-time lookups against effective periods that may overlap.

Joining on the key alone would compare each of its dates with each of its periods. Instead, each key's
as-of date range is covered by aligned blocks of 1, 2, 4, ... days (dyadic intervals). A period splits into
at most two blocks of each size and a date falls in one of each size, so plain aggregations and an equi-join
on the block are enough. The cost grows with the sum of dates and periods rather than their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.operators.lookups import lookup
from secweave.operators.skew import ensure_size_known


def min_as_of(
    days: DataFrame,
    periods: DataFrame,
    key: str,
    date_col: str,
    start: str,
    end: str,
    **choices: Column,
) -> DataFrame:
    """Return the minimum of each expression in `choices` over the active periods, per distinct key and date.

    A period is active from `start` (inclusive) to `end` (exclusive); a null end is open-ended. `choices`
    are evaluated against `periods`. Dates with no active period are omitted.
    """
    days = ensure_size_known(days.select(key, date_col).dropna().distinct())
    # Offsets are relative to each key's first date. Its `_top` level has a single block covering all its dates.
    date_ranges = days.groupBy(key).agg(
        F.min(date_col).alias("_first"), F.max(date_col).alias("_last")
    )
    date_ranges = ensure_size_known(
        date_ranges.withColumn("_top", F.length(F.bin(F.datediff("_last", "_first"))))
    )
    block_keys = [key, "_level", "_block"]

    periods = periods.withColumns(choices).select(key, start, end, *choices)
    block_minimums = (
        _split_into_blocks(
            lookup(periods, date_ranges, key, "inner", stored=True),
            F.col(start),
            F.col(end),
        )
        .groupBy(block_keys)
        .agg(*(F.min(name).alias(name) for name in choices))
    )
    return (
        lookup(days, date_ranges, key, "inner", stored=True)
        .withColumn("_level", F.explode(F.sequence(F.lit(0), "_top")))
        .withColumn("_block", _block_index(F.datediff(date_col, "_first")))
        .join(block_minimums.hint("merge"), block_keys)
        .groupBy(key, date_col)
        .agg(*(F.min(name).alias(name) for name in choices))
    )


def _block_index(offset: Column) -> Column:
    return F.call_function("shiftright", offset, F.col("_level"))


def _split_into_blocks(periods: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each period into its maximal blocks: those it fully covers without covering their parent block."""
    top_block_size = F.call_function("shiftleft", F.lit(1), F.col("_top"))
    clipped = periods.filter(start <= F.col("_last")).withColumns(
        {
            "_low": F.greatest(F.datediff(start, "_first"), F.lit(0)),
            "_high": F.when(end <= F.col("_last"), F.datediff(end, "_first")).otherwise(
                top_block_size
            ),
        }
    )
    low, high = F.col("_low"), F.col("_high")
    # Most periods cover either all of a key's dates, needing only the top block, or none of them.
    min_level = F.when(high - low == top_block_size, F.col("_top")).when(low < high, 0)
    first_block = -_block_index(-low)
    last_block = _block_index(high) - 1
    boundary_blocks = F.array(
        F.when(first_block % 2 == 1, first_block),
        F.when(last_block % 2 == 0, last_block),
    )
    return (
        clipped.withColumn("_level", F.explode(F.sequence(min_level, "_top")))
        .withColumn(
            "_block", F.explode(F.when(first_block <= last_block, boundary_blocks))
        )
        .dropna(subset="_block")
    )
