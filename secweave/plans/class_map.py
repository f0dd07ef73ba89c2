"""The first mapping level: from source asset class to target asset class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import first_matching_label
from secweave.operators.columns import add_audit_columns, fill_defaults
from secweave.operators.lookups import enrich_left, lookup
from secweave.operators.ranking import dedupe_by_priority
from secweave.operators.skew import mark_subset_of
from secweave.plans import target
from secweave.plans.options import Options

CLASS_TARGETS = ["tgt_asset_class", "tgt_asset_class_code", "mapping_priority"]
CLASS_TIEBREAK = ["tgt_asset_class_code", "tgt_asset_class"]

# Class map columns that are joined onto each security.
CLASS_MAP_OUTPUT_COLUMNS = ["tgt_asset_class_code", "tgt_asset_class", "mapping_method"]

_DESCRIPTION_COLUMNS = [
    "asset_class_code",
    "asset_class_name",
    "top_level_code",
    "top_level_name",
    "hierarchy_path",
]


def fallback_targets(options: Options) -> dict[str, object]:
    """Return the default target values for a class with no matching crosswalk entry."""
    values = (
        options.fallback_label,
        target.FALLBACK_CLASS_CODE,
        target.FALLBACK_PRIORITY,
    )
    return dict(zip(CLASS_TARGETS, values))


def best_class_entries(crosswalk: DataFrame) -> DataFrame:
    """Deduplicate the crosswalk by priority, keeping one entry per non-null source code."""
    entries = crosswalk.select("src_asset_class_code", *CLASS_TARGETS).dropna(
        subset="src_asset_class_code"
    )
    return dedupe_by_priority(
        entries, ["src_asset_class_code"], "mapping_priority", CLASS_TIEBREAK
    )


def map_asset_classes(
    classes: DataFrame, crosswalk: DataFrame, options: Options
) -> DataFrame:
    """Map each staged class to one target, trying its own code, then its root's code, then the fallback.

    Priorities apply only within a tier, and an entry with null targets still counts as a match. The
    crosswalk is deduplicated first, so duplicate source codes cannot cause join fan-out.
    """
    entries = best_class_entries(crosswalk).select(
        "src_asset_class_code", F.struct(*CLASS_TARGETS)
    )
    joined_df = enrich_left(
        classes.select(_DESCRIPTION_COLUMNS),
        [
            (
                mark_subset_of(crosswalk, entries.toDF("asset_class_code", "own")),
                "asset_class_code",
            ),
            (
                mark_subset_of(crosswalk, entries.toDF("top_level_code", "root")),
                "top_level_code",
            ),
        ],
    )
    fallback = F.struct(
        *(F.lit(value).alias(name) for name, value in fallback_targets(options).items())
    )
    mapping_method = first_matching_label(
        {
            target.DIRECT: F.col("own").isNotNull(),
            target.PARENT_ROLLUP: F.col("root").isNotNull(),
        },
        target.FALLBACK,
    )
    candidates = joined_df.withColumn(
        "entry", F.coalesce("own", "root", fallback)
    ).select(
        *(F.col(name).alias(f"src_{name}") for name in _DESCRIPTION_COLUMNS),
        "entry.tgt_asset_class",
        "entry.tgt_asset_class_code",
        mapping_method.alias("mapping_method"),
        "entry.mapping_priority",
    )
    deduped_df = dedupe_by_priority(
        candidates, ["src_asset_class_code"], "mapping_priority", CLASS_TIEBREAK
    )
    return add_audit_columns(deduped_df, {}, "mapped_at", options.run_time)


def class_targets(class_map: DataFrame) -> DataFrame:
    """Select the class map's join key and output columns for the securities lookup."""
    return mark_subset_of(
        class_map, class_map.select("src_asset_class_code", *CLASS_MAP_OUTPUT_COLUMNS)
    )


def with_target_class(
    securities: DataFrame, class_map: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Add each staged security's target class and `mapping_method`, all null for an unknown class."""
    return lookup(
        securities,
        class_targets(class_map),
        {"asset_class_code": "src_asset_class_code"},
        origin=origin,
    )


def fill_unknown_class(mapped_df: DataFrame, options: Options) -> DataFrame:
    """Send the rows of an unknown class to the fallback, if the options ask for that."""
    if not options.fill_unknown:
        return mapped_df
    fallback = (target.FALLBACK_CLASS_CODE, options.fallback_label, target.FALLBACK)
    return fill_defaults(
        mapped_df,
        dict(zip(CLASS_MAP_OUTPUT_COLUMNS, fallback)),
        where=F.col("mapping_method").isNull(),
    )
