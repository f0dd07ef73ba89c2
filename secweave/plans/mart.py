"""The mart layer: staged securities converted to the target platform's schema and codes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import encode_status, recode_values
from secweave.operators.columns import TargetColumn, add_audit_columns, conform_schema
from secweave.operators.lookups import enrich_by_keys, lookup, find_duplicate_keys
from secweave.operators.skew import mark_subset_of, is_broadcastable, ensure_size_known
from secweave.plans import target
from secweave.plans.class_map import (
    CLASS_MAP_OUTPUT_COLUMNS,
    class_targets,
    fill_unknown_class,
    with_target_class,
)
from secweave.plans.options import Options
from secweave.plans.strategy_map import (
    MAPPING_KEYS,
    STRATEGY_TARGETS,
    map_strategies,
    with_target_strategy,
)
from secweave.session import run_concurrently
from secweave.sources.scratch import materialize
from secweave.sources.sizes import get_cached_size

FULL_LAYOUT = (*target.MART_LAYOUT, *target.AUDIT_LAYOUT)

# Columns added to each security from the strategy map.
STRATEGY_MAP_OUTPUT_COLUMNS = [*STRATEGY_TARGETS, "strategy_mapping_method"]

# The bucketed join compares each row of an id with each of that id's codes, which is cheap up to this many rows per id.
ROWS_PER_ID_THRESHOLD = 1000


def securities_mart(
    securities: DataFrame,
    class_map: DataFrame,
    strategy_crosswalk: DataFrame,
    options: Options,
    duplicate_id_codes: DataFrame | None = None,
) -> DataFrame:
    """Convert every staged row. Rows with the same id share a strategy, and rows with a null id get none.

    A unique id takes its strategy from its own row, so only duplicate ids need a strategy map row.
    If those rows and the class map are small enough to broadcast, only the ids are shuffled.
    Otherwise the wide rows are shuffled once; multiple large mappings are first resolved on the key columns.
    Pass `duplicate_id_codes` to reuse a precomputed result of `get_duplicate_id_codes(securities)`.
    """
    duplicate_id_codes = (
        get_duplicate_id_codes(securities)
        if duplicate_id_codes is None
        else duplicate_id_codes
    )
    strategy = F.coalesce("agreed", F.struct(*STRATEGY_MAP_OUTPUT_COLUMNS))

    @cache
    def resolve_duplicate_ids() -> DataFrame:
        strategy_map = map_strategies(
            duplicate_id_codes, class_map, strategy_crosswalk, options
        )
        return materialize(
            strategy_map.select(
                "security_id", F.struct(*STRATEGY_MAP_OUTPUT_COLUMNS).alias("agreed")
            )
        )

    def apply_mappings(df: DataFrame) -> DataFrame:
        add_row_targets = partial(
            with_targets, df, class_map, strategy_crosswalk, options
        )
        joined = lookup(
            *run_concurrently(
                df.sparkSession, [add_row_targets, resolve_duplicate_ids]
            ),
            "security_id",
            origin=df,
        )
        return joined.withColumns(
            {name: strategy[name] for name in STRATEGY_MAP_OUTPUT_COLUMNS}
        ).drop("agreed")

    if is_broadcastable(strategy_crosswalk) and (
        is_broadcastable(class_targets(class_map))
        or is_broadcastable(resolve_duplicate_ids())
    ):
        return to_layout(apply_mappings(securities), options)
    return to_layout(enrich_by_keys(securities, MAPPING_KEYS, apply_mappings), options)


def get_duplicate_id_codes(securities: DataFrame) -> DataFrame:
    """Return the distinct class and sub-class code pairs of each duplicate id. Does not depend on any mapping."""
    codes = securities.select(MAPPING_KEYS)
    return materialize(
        lookup(
            codes, find_duplicate_keys(codes, "security_id"), "security_id", "left_semi"
        ).distinct()
    )


def mart_from_maps(
    securities: DataFrame,
    class_map: DataFrame,
    strategy_map: DataFrame,
    options: Options,
    bucketed: bool = False,
) -> DataFrame:
    """Convert every staged row using the given maps, so the mart matches them even if the source has changed.

    The class is joined on the row's class code and the strategy on its id. The wide rows are shuffled at most once.
    If they are `bucketed` by id like the strategy map, that join shuffles neither side, and the class data moves instead.
    """
    classes = ensure_size_known(class_targets(class_map))
    strategies = mark_subset_of(
        strategy_map, strategy_map.select("security_id", *STRATEGY_MAP_OUTPUT_COLUMNS)
    )
    if get_cached_size(strategy_map) is None:
        strategies = ensure_size_known(strategies)

    def apply_mappings(df: DataFrame) -> DataFrame:
        with_strategy = lookup(df, strategies, "security_id", stored=True)
        return fill_unknown_class(
            with_target_class(with_strategy, classes, origin=df), options
        )

    if (
        bucketed
        and not is_broadcastable(classes)
        and _max_rows_per_id(securities) <= ROWS_PER_ID_THRESHOLD
    ):
        return to_layout(
            fill_unknown_class(
                _join_maps_bucketed(securities, classes, strategies), options
            ),
            options,
        )
    if bucketed or is_broadcastable(classes) or is_broadcastable(strategies):
        return to_layout(apply_mappings(securities), options)
    return to_layout(
        enrich_by_keys(securities, ["security_id", "asset_class_code"], apply_mappings),
        options,
    )


def _max_rows_per_id(securities: DataFrame) -> int:
    return (
        securities.dropna(subset="security_id")
        .groupBy("security_id")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )


def _join_maps_bucketed(
    securities: DataFrame, classes: DataFrame, strategies: DataFrame
) -> DataFrame:
    """Join both maps to rows bucketed by id. Only ids, codes and rows with a null id are shuffled."""
    has_id = F.col("security_id").isNotNull()
    codes = securities.select("security_id", "asset_class_code").dropna().distinct()
    tasks = [
        partial(with_target_class, codes, classes, origin=securities),
        partial(
            lookup, securities.filter(has_id), strategies, "security_id", stored=True
        ),
        partial(with_target_class, securities.filter(~has_id), classes),
    ]
    class_lookup, with_strategy, null_id_rows = run_concurrently(
        securities.sparkSession, tasks
    )
    class_lookup = class_lookup.withColumnsRenamed(
        {"security_id": "_id", "asset_class_code": "_code"}
    )
    # An equality predicate would make the code a join key, and Spark would shuffle both sides by it.
    same_code = F.col("asset_class_code").between(F.col("_code"), F.col("_code"))
    joined = class_lookup.hint("merge").join(
        with_strategy, (F.col("_id") == F.col("security_id")) & same_code, "right"
    )
    return joined.drop("_id", "_code").unionByName(
        null_id_rows, allowMissingColumns=True
    )


def convert_independently(
    securities: DataFrame,
    class_map: DataFrame,
    strategy_crosswalk: DataFrame,
    options: Options,
    layout: Sequence[TargetColumn] = FULL_LAYOUT,
) -> DataFrame:
    """Convert each staged row independently of the others. Equivalent to the mart when ids are unique."""
    return to_layout(
        with_targets(securities, class_map, strategy_crosswalk, options),
        options,
        layout,
    )


def convert_by_id(
    securities: DataFrame,
    class_map: DataFrame,
    strategy_crosswalk: DataFrame,
    options: Options,
) -> DataFrame:
    """Build the mart from stored rows whose ids are unique and non-null.

    The mappings are resolved on the key columns. The wide rows are shuffled at most once, and only by id.
    """
    mapped_keys = with_targets(
        securities.select(MAPPING_KEYS), class_map, strategy_crosswalk, options
    )
    targets = materialize(
        mapped_keys.select(
            "security_id", *CLASS_MAP_OUTPUT_COLUMNS, *STRATEGY_MAP_OUTPUT_COLUMNS
        )
    )
    return to_layout(
        lookup(securities, targets, "security_id", origin=targets), options
    )


def with_targets(
    securities: DataFrame,
    class_map: DataFrame,
    strategy_crosswalk: DataFrame,
    options: Options,
) -> DataFrame:
    """Add the target class and strategy to each row based on its own codes."""
    df = with_target_strategy(
        with_target_class(securities, class_map), strategy_crosswalk, options
    )
    df = fill_unknown_class(df, options)
    has_id = F.col("security_id").isNotNull()
    return df.withColumns(
        {name: F.when(has_id, F.col(name)) for name in STRATEGY_MAP_OUTPUT_COLUMNS}
    )


def to_layout(
    df: DataFrame, options: Options, layout: Sequence[TargetColumn] = FULL_LAYOUT
) -> DataFrame:
    """Recode type and status, add the audit columns, and conform mapped rows to the target schema."""
    security_type = recode_values(
        "security_type_code", target.SECURITY_TYPE_GROUPS, target.OTHER_SECURITY_TYPE
    )
    df = df.withColumns(
        {"tgt_security_type": security_type, "tgt_status": encode_status("is_active")}
    )
    df = add_audit_columns(
        df,
        {"src_asset_class_code": "asset_class_code"},
        "converted_at",
        options.run_time,
    )
    return conform_schema(df, layout)
