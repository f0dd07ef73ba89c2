"""Crosswalk maintenance reports: data quality audits, unmapped codes and change impact analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import all_matching_labels, first_matching_label
from secweave.functions.text import normalize, fill_null
from secweave.operators.lookups import (
    lookup,
    lookup_direct,
    lookup_flag,
    lookup_matched,
    lookup_root_rollup,
    lookup_unmatched,
    union_tiers,
)
from secweave.operators.sequences import position, with_sequence
from secweave.plans import target
from secweave.plans.class_map import (
    CLASS_TARGETS,
    CLASS_TIEBREAK,
    best_class_entries,
    fallback_targets,
    fill_unknown_class,
    with_target_class,
)
from secweave.plans.options import Options
from secweave.plans.strategy_map import (
    STRATEGY_TARGETS,
    map_strategies,
    rank_strategies,
)
from secweave.sources.scratch import materialize


def class_mapping_candidates(
    classes: DataFrame, crosswalk: DataFrame, options: Options
) -> DataFrame:
    """Rank the candidate crosswalk entries for each staged class. Rank 1 is the entry the class map uses."""
    code_col = "src_asset_class_code"
    root_col = "src_top_level_code"
    class_roots = materialize(
        classes.select("asset_class_code", "top_level_code")
        .dropna()
        .distinct()
        .toDF(code_col, root_col)
    )
    entries = crosswalk.select(F.col(code_col).alias("entry_code"), *CLASS_TARGETS)
    unmatched = lookup_unmatched(
        lookup_unmatched(class_roots, entries, {code_col: "entry_code"}),
        entries,
        {root_col: "entry_code"},
    )
    fallback = {name: F.lit(value) for name, value in fallback_targets(options).items()}
    tiers = {
        target.DIRECT: lookup_direct(class_roots, entries, {code_col: "entry_code"}),
        target.PARENT_ROLLUP: lookup_root_rollup(
            class_roots, entries, code_col, root_col, "entry_code"
        ),
        target.FALLBACK: unmatched.withColumns(fallback),
    }
    candidates = union_tiers(
        *(
            df.withColumn("mapping_method", F.lit(method))
            for method, df in tiers.items()
        )
    )
    ranked = with_sequence(
        candidates,
        [code_col],
        ["mapping_priority", *CLASS_TIEBREAK, root_col],
        candidate_rank=position(),
    )
    return ranked.select(
        code_col,
        "candidate_rank",
        root_col,
        "mapping_method",
        *CLASS_TIEBREAK,
        "mapping_priority",
    )


def rank_default_strategies(crosswalk: DataFrame, strategy_map: DataFrame) -> DataFrame:
    """Rank the strategies of each target class and count the securities that default to the top-ranked one."""
    default_counts = (
        strategy_map.filter(
            F.col("strategy_mapping_method") == target.ASSET_CLASS_DEFAULT
        )
        .groupBy("tgt_asset_class_code")
        .count()
    )
    return lookup(
        rank_strategies(crosswalk), default_counts, "tgt_asset_class_code"
    ).select(
        "tgt_asset_class_code",
        "default_rank",
        *STRATEGY_TARGETS,
        "mapping_priority",
        fill_null(F.when(F.col("default_rank") == 1, F.col("count")), 0).alias(
            "securities_defaulted"
        ),
    )


def unmapped_code_worklist(
    securities: DataFrame, class_crosswalk: DataFrame, strategy_crosswalk: DataFrame
) -> DataFrame:
    """Return the class and strategy codes in use that have no direct crosswalk entry, with row counts and market cap.

    `near_miss` flags a code that would match if an existing key were trimmed and upper-cased.
    """
    unpivoted_codes = F.stack(
        F.lit(2),
        F.lit("class"),
        "asset_class_code",
        F.lit("strategy"),
        "sub_asset_class_code",
    )
    code_usage = (
        securities.select(
            unpivoted_codes.alias("level", "code"), "is_active", "market_cap"
        )
        .groupBy("level", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_active").alias("active_rows"),
            F.sum(F.col("market_cap").cast("decimal(38,2)")).alias("market_cap"),
        )
    )
    keys = union_tiers(
        class_crosswalk.select(F.lit("class"), "src_asset_class_code").toDF(
            "level", "code"
        ),
        strategy_crosswalk.select(F.lit("strategy"), "src_strategy_code").toDF(
            "level", "code"
        ),
    )
    unmapped = lookup_unmatched(code_usage, keys, keys.columns)
    return lookup_flag(
        unmapped, keys.withColumn("code", normalize("code")), keys.columns, "near_miss"
    )


def audit_crosswalk(crosswalk: DataFrame, codes_in_use: DataFrame) -> DataFrame:
    """Validate a crosswalk and return one row per source code (its first column) and failed check.

    `codes_in_use` has a single column of normalised source system codes. The checks are
    bad_key, unused, null_target, invalid_class, null_priority, tie and repeated.
    """
    code = F.col("src_code")
    target_columns = [name for name in crosswalk.columns if name.startswith("tgt_")]
    entries = (
        crosswalk.groupBy(crosswalk.columns)
        .count()
        .withColumnRenamed(crosswalk.columns[0], "src_code")
    )
    # Among the top-priority entries, the min and max targets differ only when there is a tie.
    priority = fill_null(F.col("mapping_priority").cast("bigint"), 2**32)
    min_entry = F.min(F.struct(priority, F.array(*target_columns).alias("targets")))
    max_entry = F.max(F.struct(-priority, F.array(*target_columns).alias("targets")))
    entry_checks = {
        "null_target": F.bool_or(
            F.array_size(F.array_compact(F.array(*target_columns)))
            < len(target_columns)
        ),
        "invalid_class": F.bool_or(
            ~F.col("tgt_asset_class_code").isin(*target.ASSET_CLASS_CODES)
        ),
        "null_priority": F.bool_or(F.col("mapping_priority").isNull()),
        "tie": min_entry["targets"] != max_entry["targets"],
        "repeated": F.max("count") > 1,
    }
    per_code = entries.groupBy("src_code").agg(
        F.sum("count").alias("entries"),
        all_matching_labels(entry_checks).alias("faults"),
    )
    per_code = lookup_flag(
        per_code, codes_in_use.toDF("src_code"), "src_code", "in_use"
    )
    is_bad_key = code.isNull() | (code == "") | (code != normalize(code))
    key_violations = all_matching_labels(
        {"bad_key": is_bad_key, "unused": ~is_bad_key & ~F.col("in_use")}
    )
    return per_code.select(
        code, F.explode(F.concat(key_violations, "faults")).alias("fault"), "entries"
    )


def diff_crosswalk_revisions(
    old_crosswalk: DataFrame, new_crosswalk: DataFrame
) -> DataFrame:
    """Return source codes whose top-ranked targets differ between two class crosswalks, with the change type.

    Edits to lower-ranked entries, and priority changes that keep the same top entry, are not reported.
    """
    old_best, new_best = (
        best_class_entries(crosswalk).select(
            "src_asset_class_code", F.struct(*CLASS_TIEBREAK).alias(side)
        )
        for side, crosswalk in (("old", old_crosswalk), ("new", new_crosswalk))
    )
    change_type = first_matching_label(
        {
            "added": F.isnull("old"),
            "removed": F.isnull("new"),
            "relabelled": F.col("old.tgt_asset_class_code").eqNullSafe(
                F.col("new.tgt_asset_class_code")
            ),
        },
        "retargeted",
    )
    joined = old_best.join(new_best, "src_asset_class_code", "full")
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "src_asset_class_code",
        change_type.alias("change"),
        *(
            F.col(f"{side}.tgt_asset_class_code").alias(f"{side}_class_code")
            for side in ("old", "new")
        ),
        *(
            F.col(f"{side}.tgt_asset_class").alias(f"{side}_class")
            for side in ("old", "new")
        ),
    )


def crosswalk_change_impact(
    securities: DataFrame,
    old_map: DataFrame,
    new_map: DataFrame,
    strategy_crosswalk: DataFrame,
    options: Options,
) -> DataFrame:
    """Return each security and source class whose target class or strategy differs between two class maps.

    A strategy can change only for an id with a row in a retargeted class, so only those ids are mapped.
    """
    key_columns = ["security_id", "asset_class_code"]
    mapping_counts = (
        old_map.unionByName(new_map)
        .groupBy("src_asset_class_code", "tgt_asset_class_code")
        .count()
    )
    retargeted = mapping_counts.filter(F.col("count") == 1)
    codes = securities.select(*key_columns, "sub_asset_class_code")
    retargeted_rows = lookup_matched(
        codes, retargeted, {"asset_class_code": "src_asset_class_code"}
    )
    affected = materialize(
        lookup_matched(codes, retargeted_rows, "security_id").distinct()
    )

    comparison = affected.select(key_columns).dropna().distinct()
    for side, class_map in {"old": old_map, "new": new_map}.items():
        strategies = map_strategies(affected, class_map, strategy_crosswalk, options)
        classified = fill_unknown_class(
            with_target_class(comparison, class_map), options
        )
        mapped = lookup(
            classified,
            strategies.select("security_id", "tgt_strategy_code"),
            "security_id",
        )
        comparison = mapped.select(
            *comparison.columns,
            F.col("tgt_asset_class_code").alias(f"{side}_class_code"),
            F.col("tgt_strategy_code").alias(f"{side}_strategy_code"),
            F.col("mapping_method").alias(f"{side}_l1_method"),
        )
    has_changed = F.array("old_class_code", "old_strategy_code") != F.array(
        "new_class_code", "new_strategy_code"
    )
    return comparison.filter(has_changed).select(
        "security_id",
        F.col("asset_class_code").alias("src_asset_class_code"),
        *(
            f"{side}_{name}"
            for name in ("class_code", "strategy_code", "l1_method")
            for side in ("old", "new")
        ),
    )


def strategy_class_conflicts(
    strategy_map: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return securities whose directly mapped strategy is not listed under their target class in the crosswalk."""
    join_keys = ["tgt_asset_class_code", "tgt_strategy_code"]
    direct_mappings = (
        strategy_map.filter(F.col("strategy_mapping_method") == target.DIRECT)
        .select("security_id", "src_strategy_code", *join_keys)
        .dropna(subset=["security_id", *join_keys])
    )
    strategy_classes = crosswalk.groupBy("tgt_strategy_code").agg(
        F.min("tgt_asset_class_code").alias("strategy_class_code")
    )
    return lookup(
        lookup_unmatched(direct_mappings, crosswalk, join_keys),
        strategy_classes,
        "tgt_strategy_code",
    )
