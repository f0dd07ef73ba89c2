"""The staging layer: clean, rename and cast raw text columns without adding or dropping rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import decode_binary_flag, decode_tristate_flag
from secweave.functions.conversions import convert_or_raise, try_convert
from secweave.functions.text import normalize, trim
from secweave.operators.hierarchy import (
    build_flatten_query,
    flatten_hierarchy_with_counts,
    explode_copies,
)
from secweave.sources.catalog import projection_to_sql
from secweave.sources.raw import Source
from secweave.sources.scratch import materialize

SECURITY_CODES = {
    "cusip": "cusip_num",
    "isin": "isin_code",
    "sedol": "sedol_code",
    "ticker": "ticker_sym",
    "security_type_code": "sec_type_code",
    "asset_class_code": "asset_cls_code",
    "sub_asset_class_code": "sub_asset_cls_code",
    "sector_code": "sector_code",
    "currency_iso": "currency_code",
    "country_iso": "country_code",
}

SECURITY_TEXTS = {"security_name": "sec_name", "issuer": "issuer_name"}

RECORD_TIMES = {
    "created_at": ("create_ts", "timestamp_ntz"),
    "updated_at": ("modify_ts", "timestamp_ntz"),
    "loaded_at": ("_loaded_at", "timestamp_ntz"),
}

SECURITY_CASTS = {
    "maturity_date": ("maturity_dt", "date"),
    "coupon_rate": ("coupon_rate", "decimal(10,6)"),
    "latest_price": ("price_amt", "decimal(18,6)"),
    "price_date": ("price_dt", "date"),
    "market_cap": ("mkt_cap_amt", "decimal(20,2)"),
    **RECORD_TIMES,
}

STAGED_SECURITY_COLUMNS = """
    security_id cusip isin sedol ticker security_name security_description issuer security_type_code
    asset_class_code sub_asset_class_code sector_code currency_iso country_iso maturity_date coupon_rate
    latest_price price_date market_cap is_active created_at updated_at loaded_at
""".split()

STAGED_CLASS_COLUMNS = """
    asset_class_code asset_class_name asset_class_description parent_class_code hierarchy_level is_active
    top_level_code top_level_name hierarchy_path resolved_depth created_at updated_at loaded_at
""".split()

# The key, parent and name columns of the asset class hierarchy.
CLASS_TREE = ("asset_class_code", "parent_class_code", "asset_class_name")


def stage_securities(
    raw: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean and cast security records. Raw columns listed in `keep` pass through as the leading columns.

    The id is not normalized, since other systems identify the security by it. Values that cannot
    be cast become null or, if `strict`, fail the job.
    """
    return raw.select(*keep, *_security_columns(strict))


@cache
def _security_columns(strict: bool) -> tuple[Column, ...]:
    """Build the staging expressions. Cached so a stream does not repeat roughly a thousand JVM calls per batch."""
    convert = convert_or_raise if strict else try_convert
    columns = {
        "security_id": F.col("sec_id").cast("string"),
        "security_description": trim(F.coalesce("sec_desc", "sec_name")),
        "is_active": decode_tristate_flag("status_flag"),
        **{name: normalize(source) for name, source in SECURITY_CODES.items()},
        **{name: trim(source) for name, source in SECURITY_TEXTS.items()},
        **{name: convert(*conversion) for name, conversion in SECURITY_CASTS.items()},
    }
    return tuple(columns[name].alias(name) for name in STAGED_SECURITY_COLUMNS)


def stage_updates(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Stage change messages, each a full row image of one security with an `update_id`."""
    return stage_securities(raw, strict, keep=["update_id"])


def clean_asset_classes(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Clean and cast each taxonomy row, without flattening the hierarchy."""
    return raw.select(*_class_columns(strict))


@cache
def _class_columns(strict: bool) -> tuple[Column, ...]:
    convert = convert_or_raise if strict else try_convert
    columns = {
        "asset_class_code": normalize("asset_cls_code"),
        "parent_class_code": normalize("parent_cls_code"),
        "asset_class_name": trim("asset_cls_name"),
        "asset_class_description": trim("asset_cls_desc"),
        "hierarchy_level": convert("hierarchy_level", "int"),
        "is_active": decode_binary_flag("is_active"),
        **{name: convert(*conversion) for name, conversion in RECORD_TIMES.items()},
    }
    return tuple(column.alias(name) for name, column in columns.items())


def stage_asset_classes_with_counts(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Stage asset classes with duplicates collapsed into a `copies` count, for callers that do not need duplicate rows.

    If `strict`, fail on an invalid value in any row, reachable or not, or on a cycle reachable from a root.
    """
    if strict:
        classes = materialize(clean_asset_classes(raw, strict=True))
        flattened = materialize(
            flatten_hierarchy_with_counts(classes, *CLASS_TREE, strict=True)
        )
    else:
        flattened = flatten_hierarchy_with_counts(clean_asset_classes(raw), *CLASS_TREE)
    return flattened.select(*STAGED_CLASS_COLUMNS, "copies")


def stage_asset_classes(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Clean and flatten the taxonomy, adding each class's root, name path and depth."""
    return explode_copies(stage_asset_classes_with_counts(raw, strict))


def securities_view(source: Source, strict: bool = False) -> str:
    """Return view SQL that applies `stage_securities` to the raw master at query time."""
    return f"SELECT {projection_to_sql(stage_securities(source['securities'], strict))} FROM {source.sql_name('securities')}"


def asset_classes_view(source: Source, strict: bool = False) -> str:
    """SQL for `stage_asset_classes` over the raw taxonomy, as that stands whenever the query runs."""
    projection = projection_to_sql(clean_asset_classes(source["asset_classes"], strict))
    classes_query = f"SELECT {projection} FROM {source.sql_name('asset_classes')}"
    return build_flatten_query(
        classes_query, STAGED_CLASS_COLUMNS, *CLASS_TREE, strict=strict
    )
