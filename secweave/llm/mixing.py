"""Mix data sources according to target weights that change during training.

Each source's schedule is integrated to give its share of the words and its cumulative demand over time. Its
documents are put in a seeded random order that repeats every epoch, and each is positioned at the time when the
cumulative demand reaches its word offset. Sorting by position gives a stream that follows all schedules at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.llm.expressions import count_words, let
from secweave.llm.frames import (
    attach,
    deduplicate_by_key,
    temp_column_name,
    text_or_empty,
)
from secweave.llm.ordering import RangePartitionedRows
from secweave.operators.lookups import lookup
from secweave.sources.scratch import materialize

ASCII_WHITE_SPACE = r"\s+"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a set of documents.

    `plan` has one row per input row: its `key`, `doc_id`, `source`, `size` in words, the `source_size` and
    `target` of its source, and its `positions` from 0 to 1, one for each time it is sampled.
    """

    docs: DataFrame
    plan: DataFrame

    def draws(self) -> DataFrame:
        """Return one row per sample of a document, with its `epoch`, `position` and word offset (`start`)."""
        ordered = RangePartitionedRows.of(
            self._uses(), "position", "key", "epoch"
        ).with_total("start", F.col("size"))
        return ordered.rows.withColumn("start", F.col("start") - F.col("size"))

    def documents(
        self, with_positions: bool = True, order_column: str | None = None
    ) -> DataFrame:
        """Return the documents in training order, one row per sample, by default with `epoch` and `position`.

        If `order_column` is set, also add a sort key with that name that can restore the exact order.
        """
        sample_col = temp_column_name()
        samples_df = self._uses().select(
            "key", F.struct("position", "key", "epoch").alias(sample_col)
        )
        deduplicated_docs = deduplicate_by_key(
            self.docs, _row_key(), self.plan.select("key")
        )
        sampled_docs = attach(deduplicated_docs, _row_key(), samples_df).filter(
            F.col(sample_col).isNotNull()
        )
        sort_keys = [F.col(sample_col)[name] for name in ("position", "key", "epoch")]
        output_cols = {
            name: F.col(sample_col)[name]
            for name in ("epoch", "position")
            if with_positions
        }
        if order_column:
            output_cols[order_column] = F.col(sample_col)
        return (
            sampled_docs.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumns(output_cols)
            .drop(sample_col)
        )

    def _uses(self) -> DataFrame:
        return self.plan.select(
            "key",
            "doc_id",
            "source",
            "size",
            F.posexplode("positions").alias("epoch", "position"),
        )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the total word count, without shuffling the document text.

    `schedules` has a `source` and its `weights` at evenly spaced times from the start of training to the end,
    linearly interpolated. The budget is allocated in proportion to the area under each schedule. A target is
    capped at `max_epochs` times its source's size, and the excess is redistributed to the other sources. Each
    source ends within half a document of its target.

    Null is treated as a regular source. Sources without a schedule are excluded, the greatest schedule is used
    if a source has several, and null or negative weights count as 0. Words are split on ASCII whitespace, and
    texts with no words are excluded. Every row is a document, even if its id is null or duplicated. The mix is
    deterministic because ties in position are broken by id and content. Empty input gives an empty mix, and
    other columns pass through.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and a mix needs at least one epoch"
        )
    word_count = count_words(text_or_empty(), ASCII_WHITE_SPACE)
    sizes_df = materialize(
        docs.select(
            _row_key().alias("key"), "doc_id", _source_key(), word_count.alias("size")
        )
    )
    ordered = RangePartitionedRows.of(
        sizes_df, "source", F.xxhash64("key", F.lit(seed)), "key"
    ).with_total("end", F.col("size"))
    offsets_df = materialize(ordered.rows)

    totals = offsets_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.max("end").alias("source_end")
    )
    sources = _with_targets(
        materialize(totals.join(_integrate_schedules(schedules), "source", "left")),
        budget,
        max_epochs,
    )

    # A document is sampled in an epoch if the cumulative demand reaches its midpoint.
    midpoint = (
        F.col("end") - (F.col("source_end") - F.col("source_size")) - F.col("size") / 2
    )
    epoch_midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + midpoint,
    )
    sampled_midpoints = F.filter(
        epoch_midpoints, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_midpoints,
        lambda offset: _invert_cumulative_weight(
            offset / F.col("target") * F.col("area")
        ),
    )
    plan = lookup(offsets_df, sources, "source", stored=True).select(
        "key",
        "doc_id",
        "source.source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )
    return MixPlan(docs, materialize(plan))


def build_linear_schedules(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Build linear schedules that start at the same value and average to the given weights.

    Weights are assigned to the documents' sources in code-point order, nulls last, and cycled as needed.
    """
    sources = materialize(docs.select("source").distinct())
    ranked_df = (
        RangePartitionedRows.of(sources, F.col("source").asc_nulls_last())
        .with_total("rank", F.lit(1))
        .rows
    )
    mean_weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    start_weight = F.lit(float(min(weights)))
    return ranked_df.select(
        "source", F.array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def _row_key() -> Column:
    content_hash = F.xxhash64(F.col("source").isNull(), "source", text_or_empty())
    return F.struct(F.col("doc_id").alias("doc_id"), content_hash.alias("content"))


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("source")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each `source` with at least two `weights` and the cumulative `areas` under its schedule at each one."""
    clamped_weights = F.transform(
        F.max(F.col("weights").cast("array<double>")),
        lambda weight: F.greatest(weight, F.lit(0.0)),
    )
    weights_df = (
        schedules.filter(F.size("weights") > 0)
        .groupBy(_source_key())
        .agg(clamped_weights.alias("weights"))
    )
    weights = F.col("weights")
    weights_df = weights_df.withColumn(
        "weights",
        F.when(F.size(weights) > 1, weights).otherwise(F.concat(weights, weights)),
    )
    n_segments = F.size(weights) - 1
    areas = F.aggregate(
        F.sequence(F.lit(1), n_segments),
        F.array(F.lit(0.0)).cast("array<double>"),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2 / n_segments
        ),
    )
    return weights_df.withColumn("areas", areas)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of `area` until uncapped sources absorb the excess."""
    sources = sources.withColumn(
        "area", F.coalesce(F.element_at("areas", -1), F.lit(0.0))
    )
    area = F.col("area")
    max_words = max_epochs * F.col("source_size")
    words_per_area = 0.0
    while True:
        is_capped = words_per_area * area >= max_words
        total_words, capped_words, uncapped_area = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            # Sum as decimal so that the result does not depend on row order.
            F.sum(F.when(~is_capped, area.cast("decimal(38, 18)"))),
        ).first()
        next_words_per_area = (
            (budget * total_words - capped_words) / float(uncapped_area)
            if uncapped_area
            else words_per_area
        )
        if next_words_per_area <= words_per_area:
            return sources.withColumn(
                "target", F.least(words_per_area * area, max_words.cast("double"))
            )
        words_per_area = next_words_per_area


def _invert_cumulative_weight(target_area: Column) -> Column:
    """Solve a quadratic for the time at which the area under a row's schedule reaches `target_area`."""
    weights, areas = F.col("weights"), F.col("areas")
    n_segments = F.size(weights) - 1

    def solve_in_segment(segment: Column) -> Column:
        start_weight = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        remaining_area = (target_area - areas[segment]) * n_segments
        weight_at_target = F.sqrt(
            F.greatest(
                start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0)
            )
        )
        return F.least(
            (segment + 2 * remaining_area / (start_weight + weight_at_target))
            / n_segments,
            F.lit(1.0),
        )

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_segment
    )
