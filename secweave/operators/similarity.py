"""An exact edit-distance self-join that avoids all-pairs comparison within a group.

If a string is split into k + 1 segments, k edits leave at least one segment intact and near its original position
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings that share such a segment are bucketed together. Common
segments like "HOLDINGS INC" produce oversized buckets; their strings have the shared segment removed and are
rebucketed by the segments of the remainder, until every bucket is small on at least one side of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.operators.lookups import lookup, union_tiers
from secweave.operators.skew import hot_key_threshold
from secweave.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_and_count,
)

# Split a bucket while both join sides have more strings than this. Below it, direct comparison is cheaper.
SMALL_SIDE_THRESHOLD = 64


def similar_pairs(
    df: DataFrame,
    column: str,
    max_edits: int,
    small_side_threshold: int = SMALL_SIDE_THRESHOLD,
) -> DataFrame:
    """Return all pairs (`left` < `right`) of distinct strings within `max_edits` edits, with their `distance`."""
    entries = _bucket_by_length(
        df.select(F.col(column).alias("text")).dropna().distinct(), max_edits
    )
    distance = F.levenshtein("left", "right", max_edits)
    checkpointer = IterationCheckpointer()
    match_dfs = []
    needs_split = True
    while needs_split:
        segments = checkpointer.store(_split_into_segments(entries, max_edits))
        oversized, needs_split = materialize_and_count(
            _find_oversized_buckets(segments, max_edits, small_side_threshold),
            F.col("has_pairs"),
        )
        candidates = _join_candidate_pairs(
            lookup(segments, oversized, "bucket", "left_anti", stored=True)
        )
        match_dfs.append(
            materialize(
                candidates.withColumn("distance", distance).filter(
                    F.col("distance") > 0
                )
            )
        )
        entries = lookup(
            segments, oversized.filter("has_pairs"), "bucket", "left_semi", stored=True
        )
    return union_tiers(*match_dfs).distinct()


def transposed_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return all pairs (`left` < `right`) of strings that differ by one transposition of adjacent characters."""
    distinct_df = (
        df.select(F.col(column).alias("left")).filter(F.length("left") > 1).distinct()
    )
    left = F.col("left")
    pos = F.col("place")
    first_pos = F.lit(1)
    transposed = F.overlay(left, F.reverse(F.substr(left, pos, F.lit(2))), pos)
    variants = distinct_df.withColumn(
        "place", F.explode(F.sequence(first_pos, F.length(left) - 1))
    )
    candidates = variants.select(left, transposed.alias("right")).filter(
        left < F.col("right")
    )
    return candidates.join(
        distinct_df.toDF("right").hint("merge"), "right", "left_semi"
    ).select("left", "right")


def _bucket_by_length(df: DataFrame, max_edits: int) -> DataFrame:
    """Bucket strings by length. Per length difference, each probes for shorter strings and is indexed for longer ones."""
    entries = df.withColumn("surplus", F.explode(F.lit(list(range(max_edits + 1)))))
    entries = entries.withColumn("is_probe", F.explode(F.lit([False, True])))
    shorter_length = F.length("text") - F.when(
        F.col("is_probe"), F.col("surplus")
    ).otherwise(0)
    return entries.filter(shorter_length >= 0).withColumns(
        {"rest": F.col("text"), "bucket": F.xxhash64(shorter_length, "surplus")}
    )


def _split_into_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one bucket per segment of `rest`. Probes get one per possible shift of each segment."""
    remainder, segment_index, shift, length_diff = map(
        F.col, ("rest", "piece", "shift", "surplus")
    )
    # Bound the shifts: at least one intact segment has no more edits than segments on each side of it.
    segments_after = max_edits - segment_index
    shifts = F.sequence(
        F.greatest(-segment_index, length_diff - segments_after),
        F.least(segment_index, length_diff + segments_after),
    )
    length = F.length(remainder) - F.when(F.col("is_probe"), length_diff).otherwise(0)
    start, stop = (
        (length * index / (max_edits + 1)).cast("int") + shift
        for index in (segment_index, segment_index + 1)
    )
    return (
        entries.withColumn("piece", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn(
            "shift", F.explode(F.when(F.col("is_probe"), shifts).otherwise(F.lit([0])))
        )
        .filter((start >= 0) & (stop <= F.length(remainder)))
        .select(
            "text",
            "surplus",
            "is_probe",
            F.xxhash64(
                "bucket", segment_index, remainder.substr(start + 1, stop - start)
            ).alias("bucket"),
            F.concat(F.left(remainder, start), F.substr(remainder, stop + 1)).alias(
                "rest"
            ),
        )
    )


def _find_oversized_buckets(
    segments: DataFrame, max_edits: int, small_side_threshold: int
) -> DataFrame:
    """Return the splittable buckets with too many pairs to compare or too many strings for one task."""
    is_probe = F.col("is_probe")
    small_side_count = F.least(F.count_if(is_probe), F.count_if(~is_probe))
    is_oversized = (small_side_count > small_side_threshold) | (
        F.count("*") > hot_key_threshold(segments.sparkSession)
    )
    # If the remainders are too short to split, the strings in the bucket are already similar.
    is_splittable = F.bool_and(is_probe | (F.length("rest") > max_edits))
    agg_exprs = [
        (is_oversized & is_splittable).alias("crowded"),
        (small_side_count > 0).alias("has_pairs"),
    ]
    return segments.groupBy("bucket").agg(*agg_exprs).filter("crowded")


def _join_candidate_pairs(segments: DataFrame) -> DataFrame:
    probe_df = segments.filter("is_probe").select(
        "bucket", F.col("text").alias("longer")
    )
    index_df = segments.filter(~F.col("is_probe")).select(
        "bucket", F.col("text").alias("shorter")
    )
    return lookup(probe_df, index_df, "bucket", "inner", stored=True).select(
        F.least("longer", "shorter").alias("left"),
        F.greatest("longer", "shorter").alias("right"),
    )
