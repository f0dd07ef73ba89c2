"""Jobs for auditing the mappings and maintaining the crosswalks and the taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.analysis import coverage, crosswalks, taxonomy
from secweave.functions.text import normalize
from secweave.operators.lookups import union_tiers
from secweave.plans.class_map import map_asset_classes
from secweave.queries.context import open_conversion, read
from secweave.sources.scratch import materialize


def class_mapping_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all candidate crosswalk entries for each class, whether or not they were selected."""
    conversion = open_conversion(spark, data_dir)
    return crosswalks.class_mapping_candidates(
        conversion.placed_classes(), conversion["class_crosswalk"], conversion.options
    )


def rank_default_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the strategies of each target class, and count the securities that use its default."""
    conversion = open_conversion(spark, data_dir)
    return crosswalks.rank_default_strategies(
        conversion["strategy_crosswalk"], conversion["map_strategies"]
    )


def unmapped_code_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes in use that have no crosswalk entry, with the securities and value affected by each."""
    conversion = open_conversion(spark, data_dir)
    return crosswalks.unmapped_code_worklist(
        conversion["stage_securities"],
        conversion["class_crosswalk"],
        conversion["strategy_crosswalk"],
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mart coverage by mapping method and security type, with subtotals."""
    return coverage.mapping_coverage(read(spark, data_dir, "securities_mart"))


def mapping_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 securities per mapping outcome for manual review."""
    return coverage.mapping_audit_sample(read(spark, data_dir, "securities_mart"))


def crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both crosswalks for errors before a build uses them."""
    conversion = open_conversion(spark, data_dir)
    used_codes = {
        "class_crosswalk": conversion["asset_classes"].select(
            normalize("asset_cls_code")
        ),
        "strategy_crosswalk": conversion["securities"].select(
            normalize("sub_asset_cls_code")
        ),
    }
    return union_tiers(
        *(
            crosswalks.audit_crosswalk(conversion[name], codes_df).select(
                F.lit(name).alias("crosswalk"), "*"
            )
            for name, codes_df in used_codes.items()
        )
    )


def crosswalk_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source codes whose selected entry is added, removed or changed in the revised class crosswalk."""
    conversion = open_conversion(spark, data_dir)
    return crosswalks.diff_crosswalk_revisions(
        conversion["class_crosswalk"], conversion["class_crosswalk_revised"]
    )


def crosswalk_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which securities the revised class crosswalk would remap to another class or strategy."""
    conversion = open_conversion(spark, data_dir)
    revised_map_df = map_asset_classes(
        conversion.placed_classes(),
        conversion["class_crosswalk_revised"],
        conversion.options,
    )
    return crosswalks.crosswalk_change_impact(
        conversion["stage_securities"],
        conversion["map_asset_classes"],
        materialize(revised_map_df),
        conversion["strategy_crosswalk"],
        conversion.options,
    )


def strategy_class_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities whose target class differs from the target class of their strategy."""
    conversion = open_conversion(spark, data_dir)
    return crosswalks.strategy_class_conflicts(
        conversion["map_strategies"], conversion["strategy_crosswalk"]
    )


def taxonomy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure table that pairs each class with each of its ancestors."""
    return taxonomy.build_transitive_closure(
        taxonomy.build_class_edges(read(spark, data_dir, "asset_classes"))
    )


def taxonomy_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up security totals for each class, including its descendants."""
    conversion = open_conversion(spark, data_dir)
    return taxonomy.compute_subtree_totals(
        taxonomy.build_class_edges(conversion["asset_classes"]),
        conversion["stage_securities"],
    )


def taxonomy_unreachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classes dropped by hierarchy flattening, with the reason and the number of affected securities."""
    conversion = open_conversion(spark, data_dir)
    return taxonomy.find_unreachable_classes(
        taxonomy.build_class_edges(conversion["asset_classes"]),
        conversion["stage_securities"],
    )


def taxonomy_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incorrect levels, multiple roots, broken paths and active classes under inactive ones."""
    return taxonomy.find_hierarchy_violations(
        open_conversion(spark, data_dir).placed_classes()
    )


def map_nearest_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each class through its nearest mapped ancestor, which is more granular than falling back to its root."""
    conversion = open_conversion(spark, data_dir)
    return taxonomy.map_nearest_ancestor(
        taxonomy.build_class_edges(conversion["asset_classes"]),
        conversion["class_crosswalk"],
    )
