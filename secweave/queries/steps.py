"""Individual conversion steps exposed as standalone jobs for inspection or reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.analysis.classifications import stage_periods
from secweave.functions import codes
from secweave.operators import columns, hierarchy, lookups, ranking
from secweave.plans import staging, target
from secweave.plans.class_map import CLASS_TARGETS, CLASS_TIEBREAK
from secweave.plans.strategy_map import STRATEGY_TARGETS, rank_strategies
from secweave.queries.context import RUN_TIME, new_namespace, open_conversion, read
from secweave.sources import raw, tables
from secweave.sources.scratch import create_scratch_folder

_CLASS_JOIN_KEYS = {"asset_class_code": "src_asset_class_code"}
_STRATEGY_JOIN_KEYS = {"sub_asset_class_code": "src_strategy_code"}


def _security_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "stage_securities").select(
        "security_id", *_CLASS_JOIN_KEYS, *_STRATEGY_JOIN_KEYS
    )


def _class_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "class_crosswalk").select(
        "src_asset_class_code", *CLASS_TARGETS
    )


def _strategy_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "strategy_crosswalk").select(
        "src_strategy_code", *STRATEGY_TARGETS
    )


def _class_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_asset_classes(read(spark, data_dir, "asset_classes")).select(
        *staging.CLASS_TREE
    )


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw security master in the catalog and scan it by database and schema."""
    catalog_source = raw.FolderSource(spark, data_dir).attach(
        new_namespace(), ["securities"], create_scratch_folder(spark)
    )
    return raw.scan_source(
        spark, "securities", catalog_source.database, catalog_source.schema
    )


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed classification periods as a view."""
    periods_df = stage_periods(read(spark, data_dir, "security_classifications"))
    return tables.materialize_view(periods_df, f"{new_namespace()}_periods")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the class crosswalk, overwrite it with the revised version and return the resulting table."""
    table_path = create_scratch_folder(spark)
    tables.materialize_table(read(spark, data_dir, "class_crosswalk"), table_path)
    return tables.materialize_table(
        read(spark, data_dir, "class_crosswalk_revised"), table_path
    )


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the identifiers and codes in the raw security master."""
    df = columns.normalize_codes(
        read(spark, data_dir, "securities"), staging.SECURITY_CODES
    )
    return df.select("sec_id", *staging.SECURITY_CODES)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the security and issuer names in the raw security master."""
    df = columns.clean_text(read(spark, data_dir, "securities"), staging.SECURITY_TEXTS)
    return df.select("sec_id", *staging.SECURITY_TEXTS)


def coalesce_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw security's description, falling back to its name."""
    df = columns.coalesce_text(
        read(spark, data_dir, "securities"),
        "security_description",
        ["sec_desc", "sec_name"],
    )
    return df.select("sec_id", "security_description")


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date, numeric and timestamp columns of the raw security master."""
    df = columns.cast_columns(
        read(spark, data_dir, "securities"), staging.SECURITY_CASTS
    )
    return df.select("sec_id", *staging.SECURITY_CASTS)


def decode_tristate_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw security's status flag as active, inactive or unknown."""
    is_active = codes.decode_tristate_flag("status_flag").alias("is_active")
    return read(spark, data_dir, "securities").select(
        "sec_id", "status_flag", is_active
    )


def decode_binary_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw asset class's active flag as a boolean."""
    in_use = codes.decode_binary_flag("is_active").alias("in_use")
    return read(spark, data_dir, "asset_classes").select(
        "asset_cls_code", "is_active", in_use
    )


def encode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each staged security's active flag as a target status code."""
    status = codes.encode_status("is_active").alias("status")
    return read(spark, data_dir, "stage_securities").select(
        "security_id", "is_active", status
    )


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged security's type code to one of the nine target types."""
    security_type = codes.recode_values(
        "security_type_code", target.SECURITY_TYPE_GROUPS, target.OTHER_SECURITY_TYPE
    )
    staged_df = read(spark, data_dir, "stage_securities")
    return staged_df.select(
        "security_id", "security_type_code", security_type.alias("security_type")
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing classes and statuses in legacy records with the target's codes for unknown values."""
    defaults = {"asset_class_code": target.FALLBACK_CLASS_CODE, "status": "U"}
    return columns.fill_defaults(read(spark, data_dir, "legacy_securities"), defaults)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the staged securities to the target schema, limited to columns that need no mapping."""
    staged_df = read(spark, data_dir, "stage_securities")
    return columns.conform_schema(
        staged_df,
        [column for column in target.MART_LAYOUT if column.source in staged_df.columns],
    )


def add_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add source class and run timestamp audit columns to each security's codes."""
    audit_cols = {"_SRC_ASSET_CLASS_CODE": "asset_class_code"}
    return columns.add_audit_columns(
        _security_codes(spark, data_dir), audit_cols, "_TRANSFORMATION_TS", RUN_TIME
    )


def filter_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the root classes of the taxonomy."""
    return hierarchy.filter_roots(_class_tree(spark, data_dir), "parent_class_code")


def flatten_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root, name path and depth of each class in the taxonomy."""
    return hierarchy.flatten_hierarchy(
        _class_tree(spark, data_dir), *staging.CLASS_TREE
    )


def lookup_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each security to every crosswalk entry for its strategy code."""
    return lookups.lookup_direct(
        _security_codes(spark, data_dir),
        _strategy_entries(spark, data_dir),
        _STRATEGY_JOIN_KEYS,
    )


def lookup_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the securities whose class has no direct match in the crosswalk."""
    return lookups.lookup_unmatched(
        _security_codes(spark, data_dir),
        _class_entries(spark, data_dir),
        _CLASS_JOIN_KEYS,
    )


def lookup_root_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each class that has no crosswalk entry to the entries of its root class."""
    classes_df = read(spark, data_dir, "stage_asset_classes").select(
        "asset_class_code", "top_level_code"
    )
    crosswalk_df = _class_entries(spark, data_dir)
    return lookups.lookup_root_rollup(
        classes_df, crosswalk_df, *classes_df.columns, "src_asset_class_code"
    )


def lookup_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the securities that match both the class map and the strategy crosswalk, with both targets."""
    class_map_df = read(spark, data_dir, "map_asset_classes").select(
        "src_asset_class_code", "tgt_asset_class_code"
    )
    lookup_specs = [
        (class_map_df, _CLASS_JOIN_KEYS),
        (_strategy_entries(spark, data_dir), _STRATEGY_JOIN_KEYS),
    ]
    return lookups.lookup_multi(_security_codes(spark, data_dir), lookup_specs)


def lookup_group_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the default strategy for each legacy record's class."""
    legacy_df = read(spark, data_dir, "legacy_securities").select(
        "legacy_id", "asset_class_code"
    )
    ranked_df = rank_strategies(read(spark, data_dir, "strategy_crosswalk"))
    return lookups.lookup_group_default(
        legacy_df, ranked_df, {"asset_class_code": "tgt_asset_class_code"}
    )


def enrich_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join securities to the class and strategy maps to add the hierarchy path and target strategy."""
    layers = open_conversion(spark, data_dir)
    paths_df = layers["map_asset_classes"].select(
        "src_asset_class_code", "src_hierarchy_path"
    )
    strategies_df = layers["map_strategies"].select("security_id", "tgt_strategy_code")
    securities_df = layers["stage_securities"].select("security_id", "asset_class_code")
    return lookups.enrich_left(
        securities_df, [(paths_df, _CLASS_JOIN_KEYS), (strategies_df, "security_id")]
    )


def dedupe_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the class crosswalk, keeping the top-priority entry per source code."""
    crosswalk_df = _class_entries(spark, data_dir)
    return ranking.dedupe_by_priority(
        crosswalk_df, ["src_asset_class_code"], "mapping_priority", CLASS_TIEBREAK
    )


def rank_group_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the source classes within each target class. The first is the default for reverse mapping."""
    order_cols = ["mapping_priority", "src_asset_class_code"]
    crosswalk_df = _class_entries(spark, data_dir).select(
        "tgt_asset_class_code", *order_cols
    )
    return ranking.rank_group_defaults(crosswalk_df, "tgt_asset_class_code", order_cols)


def union_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the direct strategy matches with fallback rows for unmatched securities."""
    securities_df = _security_codes(spark, data_dir)
    crosswalk_df = _strategy_entries(spark, data_dir)
    fallback = dict(
        zip(
            STRATEGY_TARGETS,
            map(F.lit, (target.FALLBACK_STRATEGY_CODE, target.FALLBACK_STRATEGY_LABEL)),
        )
    )
    return lookups.union_tiers(
        lookups.lookup_direct(securities_df, crosswalk_df, _STRATEGY_JOIN_KEYS),
        lookups.lookup_unmatched(
            securities_df, crosswalk_df, _STRATEGY_JOIN_KEYS
        ).withColumns(fallback),
    )
