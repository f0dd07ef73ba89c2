"""The second mapping level: from a security's source strategy to a target strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.text import fill_null
from secweave.operators.columns import add_audit_columns, fill_defaults
from secweave.operators.lookups import enrich_left
from secweave.operators.ranking import (
    dedupe_by_priority,
    first_per_key,
    rank_group_defaults,
)
from secweave.operators.skew import mark_subset_of
from secweave.plans import target
from secweave.plans.class_map import fill_unknown_class, with_target_class
from secweave.plans.options import Options

STRATEGY_TARGETS = ["tgt_strategy_code", "tgt_strategy_desc"]

# The only staged security columns that the mappings depend on.
MAPPING_KEYS = ["security_id", "asset_class_code", "sub_asset_class_code"]

# Crosswalk entry columns, in the sort order used to rank competing entries.
_ENTRY_COLUMNS = ["mapping_priority", *STRATEGY_TARGETS]


def rank_strategies(crosswalk: DataFrame) -> DataFrame:
    """Rank the strategies of each target class. The first is the default for its securities."""
    return rank_group_defaults(
        crosswalk.select("tgt_asset_class_code", *_ENTRY_COLUMNS),
        "tgt_asset_class_code",
        _ENTRY_COLUMNS,
    )


def with_target_strategy(
    classified_rows: DataFrame, crosswalk: DataFrame, options: Options
) -> DataFrame:
    """Add a target strategy to each row from `with_target_class`, based on the row's own codes.

    Use the top-priority entry for its strategy code, then its target class's default, then the
    fallback. Unless `fill_unknown` is set, a known strategy in an unknown class is left unmapped:
    the added columns are null.
    """
    top_by_strategy = dedupe_by_priority(
        crosswalk.select("src_strategy_code", *_ENTRY_COLUMNS),
        ["src_strategy_code"],
        "mapping_priority",
    )
    direct_lookup = mark_subset_of(
        crosswalk,
        top_by_strategy.select(
            "src_strategy_code", F.struct(*_ENTRY_COLUMNS).alias("own")
        ),
    )
    top_by_class = first_per_key(crosswalk, ["tgt_asset_class_code"], _ENTRY_COLUMNS)
    default_lookup = mark_subset_of(
        crosswalk, top_by_class.select("tgt_asset_class_code", *STRATEGY_TARGETS)
    )
    df = enrich_left(
        classified_rows,
        [
            (direct_lookup, {"sub_asset_class_code": "src_strategy_code"}),
            (default_lookup, "tgt_asset_class_code"),
        ],
    )

    has_default = F.col("tgt_strategy_code").isNotNull()
    default_columns = {
        "tgt_strategy_code": fill_null(
            "tgt_strategy_code", target.FALLBACK_STRATEGY_CODE
        ),
        "tgt_strategy_desc": fill_null(
            "tgt_strategy_desc", target.FALLBACK_STRATEGY_LABEL
        ),
        "mapping_priority": F.lit(target.FALLBACK_PRIORITY),
        "strategy_mapping_method": F.when(
            has_default, target.ASSET_CLASS_DEFAULT
        ).otherwise(target.FALLBACK),
    }
    direct_columns = {
        **{name: F.col(f"own.{name}") for name in _ENTRY_COLUMNS},
        "strategy_mapping_method": F.lit(target.DIRECT),
    }
    has_no_entry = F.isnull("own")
    has_class = F.col("mapping_method").isNotNull() | F.lit(options.fill_unknown)
    return df.withColumns(
        {
            name: F.when(has_no_entry, default).when(has_class, direct_columns[name])
            for name, default in default_columns.items()
        }
    ).drop("own")


def map_strategies(
    securities: DataFrame, class_map: DataFrame, crosswalk: DataFrame, options: Options
) -> DataFrame:
    """Map each security id to the top-priority target strategy among its staged rows."""
    classified_rows = with_target_class(securities.select(MAPPING_KEYS), class_map)
    return best_strategies(
        with_target_strategy(classified_rows, crosswalk, options), options
    )


def best_strategies(df: DataFrame, options: Options) -> DataFrame:
    """Build the strategy map from the output of `with_target_strategy`, keeping the top-priority strategy per id."""
    method = F.col("strategy_mapping_method")
    df = fill_unknown_class(df, options)
    df = fill_defaults(
        df,
        {"tgt_asset_class_code": target.FALLBACK_CLASS_CODE},
        where=method != target.DIRECT,
    )
    candidates = df.filter(method.isNotNull()).select(
        "security_id",
        F.col("asset_class_code").alias("src_asset_class_code"),
        F.col("sub_asset_class_code").alias("src_strategy_code"),
        "tgt_asset_class_code",
        *STRATEGY_TARGETS,
        "strategy_mapping_method",
        "mapping_priority",
    )
    deduplicated = dedupe_by_priority(
        candidates, ["security_id"], "mapping_priority", STRATEGY_TARGETS
    )
    return add_audit_columns(deduplicated, {}, "mapped_at", options.run_time)
