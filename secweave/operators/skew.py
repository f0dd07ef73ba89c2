"""Size estimation and skew detection for choosing an execution strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.sources.scratch import materialize, materialize_and_count
from secweave.sources.sizes import (
    get_cached_size,
    measure_size,
    row_bytes_sql,
    cache_size,
)

HOT_KEY_ROWS_SETTING = "spark.secweave.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Sampling this many rows of a key at the hot-key threshold estimates its row count to within about 10%.
SAMPLE_ROWS_PER_HOT_KEY = 200

# Approximate minimum size of a row in a Parquet file.
COMPRESSED_ROW_BYTES = 16

# Row size assumed by the hot-key threshold.
TYPICAL_ROW_BYTES = 1024

# Limit the size of the hot-key broadcast. Any key outside the top 50,000 holds under 1/50,000 of the rows, and keys
# over the byte limit are left to the skew handling of adaptive query execution (AQE).
MAX_HOT_KEYS = 50_000
MAX_HOT_KEY_BYTES = 1024

SPLITS = "_splits"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes.

    For stored data this is the file size. For derived data it tends to overestimate,
    because filters and aggregations are assumed to remove no rows.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the decoded rows are proven to be within `spark.sql.autoBroadcastJoinThreshold`.

    The planner's size can only speak against that, which spares large tables a pass to measure them.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if get_cached_size(df) is None and estimated_bytes(df) > threshold:
        return False
    return measure_size(df).bytes <= threshold


def ensure_size_known(df: DataFrame) -> DataFrame:
    """Return `df` with a known size, materializing it if recomputation could be expensive."""
    return (
        df
        if get_cached_size(df) is not None or is_broadcastable(df)
        else materialize(df)
    )


def mark_subset_of(parent_df: DataFrame, subset_df: DataFrame) -> DataFrame:
    """Return `subset_df`, a row and column subset of `parent_df`, reusing the parent's size if it is broadcastable."""
    return (
        cache_size(subset_df, measure_size(parent_df))
        if is_broadcastable(parent_df)
        else subset_df
    )


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def may_have_hot_keys(df: DataFrame) -> bool:
    """Return whether `df` is large enough to justify hot-key detection."""
    size = get_cached_size(df)
    threshold = hot_key_threshold(df.sparkSession)
    return (
        estimated_bytes(df) > threshold * COMPRESSED_ROW_BYTES
        if size is None
        else size.rows > threshold
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task and the number of tasks each needs, or None if there are none.

    Counts are estimated from a sample to avoid shuffling every key. They affect only partitioning,
    so a missed or overestimated key does not change the result. The threshold is lowered
    when the rows are known to be wide.
    """
    spark = df.sparkSession
    threshold = hot_key_threshold(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (size := get_cached_size(df)) is not None:
        threshold = max(
            1,
            min(
                threshold,
                threshold * TYPICAL_ROW_BYTES * size.rows // max(size.bytes, 1),
            ),
        )
        if size.rows <= threshold:
            return None
    sample_fraction = min(1.0, SAMPLE_ROWS_PER_HOT_KEY / threshold)
    keys_df = df.select(*keys)
    hot_keys, num_hot_keys = materialize_and_count(
        keys_df.sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / (sample_fraction * threshold)).alias(SPLITS))
        .filter(
            f"{SPLITS} > 1 AND {row_bytes_sql(keys_df.schema)} <= {MAX_HOT_KEY_BYTES}"
        )
        .orderBy(F.desc(SPLITS))
        .limit(MAX_HOT_KEYS)
        .withColumn(SPLITS, F.least(SPLITS, F.lit(num_partitions)).cast("int"))
    )
    return hot_keys if num_hot_keys else None


def with_splits(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add a column with the number of tasks each row's key needs, or null if the key is not hot."""
    aliases = {key: f"_hot_{key}" for key in hot_keys.columns if key != SPLITS}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(
        F.broadcast(hot_keys.withColumnsRenamed(aliases)), join_conditions, "left"
    ).drop(*aliases.values())
