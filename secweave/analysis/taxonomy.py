"""Graph analysis of the source taxonomy: ancestors, subtree totals, and classes dropped by flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import all_matching_labels, first_matching_label
from secweave.functions.text import fill_null
from secweave.operators.hierarchy import find_ancestors, is_root
from secweave.operators.lookups import lookup, lookup_flag, lookup_unmatched
from secweave.operators.ranking import first_per_key
from secweave.plans import target
from secweave.plans.class_map import best_class_entries
from secweave.plans.staging import clean_asset_classes
from secweave.sources.scratch import materialize

CODE = "asset_class_code"
PARENT_COLUMN = "parent_class_code"


def build_class_edges(raw_classes: DataFrame) -> DataFrame:
    """Return distinct (code, parent) edges for non-blank codes. `is_class` flags parents that are known classes."""
    edges = (
        clean_asset_classes(raw_classes)
        .select(CODE, PARENT_COLUMN)
        .filter(F.col(CODE) != "")
        .distinct()
    )
    return materialize(lookup_flag(edges, edges, {PARENT_COLUMN: CODE}, "is_class"))


def build_transitive_closure(
    edges: DataFrame, followed: DataFrame | None = None
) -> DataFrame:
    """Return every (class, ancestor) pair with its shortest distance, including self-pairs at distance 0.

    Pairs are unique even with cycles or multiple paths. `followed` restricts which edges are traversed.
    """
    followed = edges if followed is None else followed
    ancestors = find_ancestors(followed.filter("is_class"), CODE, PARENT_COLUMN).filter(
        F.col("code") != F.col("ancestor")
    )
    self_pairs = edges.select(CODE).distinct().select(CODE, CODE, F.lit(0))
    return self_pairs.union(ancestors).toDF(CODE, "ancestor_code", "distance")


def compute_subtree_totals(edges: DataFrame, securities: DataFrame) -> DataFrame:
    """Aggregate staged securities for each class and its subtree, without double counting."""
    class_totals = securities.groupBy(CODE).agg(
        F.count("*").alias("securities"),
        F.sum(F.col("market_cap").cast("decimal(38,2)")).alias("market_cap"),
    )
    security_count = fill_null("securities", 0)
    return (
        lookup(build_transitive_closure(edges), class_totals, CODE)
        .groupBy(F.col("ancestor_code").alias(CODE))
        .agg(
            F.count("*").alias("subtree_classes"),
            F.sum(F.when(F.col("distance") == 0, security_count)).alias(
                "own_securities"
            ),
            F.sum(security_count).alias("subtree_securities"),
            F.sum("market_cap").alias("subtree_market_cap"),
        )
    )


def find_unreachable_classes(edges: DataFrame, securities: DataFrame) -> DataFrame:
    """Return classes unreachable from any root, with the reason and the number of staged securities affected."""
    ancestors = find_ancestors(edges.filter("is_class"), CODE, PARENT_COLUMN)
    cycle_nodes = ancestors.filter(F.col("code") == F.col("ancestor")).select(
        "code", F.lit("in_cycle").alias("fact")
    )
    top_nodes = edges.filter(~F.col("is_class")).select(
        CODE, F.when(is_root(PARENT_COLUMN), "root").otherwise("missing_parent")
    )
    direct_facts = cycle_nodes.union(top_nodes).distinct()
    inherited_facts = lookup(
        ancestors, direct_facts, {"ancestor": "code"}, "inner"
    ).select("code", F.concat(F.lit("below "), "fact"))

    def has_any_fact(*facts: str) -> Column:
        return F.bool_or(F.col("fact").isin(*facts))

    reason = first_matching_label(
        {
            None: has_any_fact("root", "below root"),
            "in_cycle": has_any_fact("in_cycle"),
            "missing_parent": has_any_fact("missing_parent"),
            "below_cycle": has_any_fact("below in_cycle"),
        },
        "below_missing_parent",
    )
    unreachable = (
        direct_facts.union(inherited_facts)
        .groupBy(F.col("code").alias(CODE))
        .agg(reason.alias("reason"))
        .dropna()
    )
    counts = securities.groupBy(CODE).agg(F.count("*").alias("security_count"))
    return unreachable.join(counts.hint("merge"), CODE, "left").fillna(0)


def find_hierarchy_violations(staged_classes: DataFrame) -> DataFrame:
    """Return flattened classes with a level mismatch, multiple roots, a null path or no active parent."""
    columns = [
        CODE,
        PARENT_COLUMN,
        "hierarchy_level",
        "is_active",
        "top_level_code",
        "resolved_depth",
    ]
    with_code = staged_classes.dropna(subset=CODE)
    classes = materialize(
        with_code.select(*columns, F.isnull("hierarchy_path").alias("null_path"))
    )
    flagged = lookup_flag(
        classes, classes.filter("is_active"), {PARENT_COLUMN: CODE}, "parent_is_active"
    )
    violations = {
        "level_mismatch": F.bool_or(
            ~F.col("hierarchy_level").eqNullSafe(F.col("resolved_depth"))
        ),
        "several_roots": F.min("top_level_code") != F.max("top_level_code"),
        "null_path": F.bool_or("null_path"),
        "active_under_inactive": F.bool_or(
            F.col("is_active") & ~is_root(PARENT_COLUMN) & ~F.col("parent_is_active")
        ),
    }
    return (
        flagged.groupBy(CODE)
        .agg(
            all_matching_labels(violations).alias("faults"),
            F.min("resolved_depth").alias("min_depth"),
            F.max("resolved_depth").alias("max_depth"),
        )
        .select(CODE, F.explode("faults").alias("fault"), "min_depth", "max_depth")
    )


def map_nearest_ancestor(edges: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Map each class using its own crosswalk entry, or that of its nearest mapped ancestor."""
    entries = best_class_entries(crosswalk).withColumnRenamed(
        "src_asset_class_code", "ancestor_code"
    )
    # Stop the traversal at mapped classes, since their ancestors cannot be a closer match.
    closure = build_transitive_closure(
        edges, followed=lookup_unmatched(edges, entries, {CODE: "ancestor_code"})
    )
    candidates = lookup(
        closure, entries.withColumn("mapped", F.lit(True)), "ancestor_code"
    )
    order_by = [
        "mapped",
        "distance",
        "mapping_priority",
        "tgt_asset_class_code",
        "ancestor_code",
    ]
    is_mapped = F.col("mapped").isNotNull()
    target_code = F.when(is_mapped, F.col("tgt_asset_class_code")).otherwise(
        target.FALLBACK_CLASS_CODE
    )
    method = first_matching_label(
        {target.FALLBACK: ~is_mapped, target.DIRECT: F.col("distance") == 0}, "ANCESTOR"
    )
    return first_per_key(candidates, [CODE], order_by).select(
        CODE,
        target_code.alias("tgt_asset_class_code"),
        method.alias("mapping_method"),
        F.when(is_mapped, F.col("ancestor_code")).alias("via_code"),
        F.when(is_mapped, F.col("distance")).alias("distance"),
    )
