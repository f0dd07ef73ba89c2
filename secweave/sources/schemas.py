"""Schemas for the feeds, the crosswalks and the check result history."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_string_schema(column_names: list[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in column_names])


def _texts(column_names: str) -> StructType:
    return build_string_schema(column_names.split())


_PRIORITY_FIELD = StructField("mapping_priority", IntegerType())

# Raw feed columns are all strings: schema inference would strip leading zeros from identifiers.
SECURITIES = _texts("""
    sec_id sec_name sec_desc cusip_num isin_code sedol_code ticker_sym sec_type_code asset_cls_code
    sub_asset_cls_code currency_code country_code issuer_name maturity_dt coupon_rate price_amt
    price_dt mkt_cap_amt sector_code status_flag create_ts modify_ts _loaded_at
    """)

ASSET_CLASSES = _texts("""
    asset_cls_code asset_cls_name asset_cls_desc parent_cls_code hierarchy_level is_active
    create_ts modify_ts _loaded_at
    """)

SECURITY_CLASSIFICATIONS = _texts(
    "sec_id classification_scheme classification_code classification_name effective_dt end_dt _loaded_at"
)

CLASS_CROSSWALK = StructType(
    [
        *_texts(
            "src_asset_class_code src_asset_class_desc tgt_asset_class tgt_asset_class_code"
        ),
        _PRIORITY_FIELD,
    ]
)

STRATEGY_CROSSWALK = StructType(
    [
        *_texts(
            "src_strategy_code src_strategy_desc tgt_asset_class_code tgt_strategy_code tgt_strategy_desc"
        ),
        _PRIORITY_FIELD,
    ]
)

SECURITY_UPDATES = StructType([StructField("update_id", LongType()), *SECURITIES])

CHECK_RESULTS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("book", StringType()),
        StructField("run_ts", TimestampNTZType()),
        *_texts("runner suite check_name category status"),
        StructField("failures", LongType()),
        StructField("execution_time", DoubleType()),
        StructField("message", StringType()),
    ]
)
