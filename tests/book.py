"""A small synthetic client dataset that exercises every mapping rule."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from secweave.session import create_local_df
from secweave.sources import schemas
from secweave.sources.csv_feeds import FEEDS
from tests.support import make_df

NOON = datetime(2026, 3, 2, 12, tzinfo=UTC)

# (asset class code, parent class code)
CLASSES = [
    ("SHARES", None),
    (" home ", "shares"),
    ("SMALL", "HOME"),
    ("BLANK", "SHARES"),
    ("DEBT", ""),
    ("JUNK", "DEBT"),
    ("DISTRESSED", "JUNK"),
    ("TWICE", "SHARES"),
    ("TWICE", "DEBT"),
    ("ORPHAN", "GONE"),
]

CLASS_CROSSWALK_ROWS = [
    ("SHARES", None, "World shares", "EQI", 1),
    ("HOME", None, "Home shares", "EQD", 50),
    ("HOME", None, "Large shares", "EQLG", None),
    ("BLANK", None, None, None, 1),
    ("JUNK", None, "High yield", "FIHY", 1),
    ("debt", None, "Company debt", "FIC", 1),
    ("ORPHAN", None, "Cash", "CASH", 1),
]

STRATEGY_CROSSWALK_ROWS = [
    ("GROWTH", None, "EQD", "T2", "Growth", 1),
    ("GROWTH", None, "EQD", "T9", "Old growth", 2),
    ("VALUE", None, "EQD", "T1", "Value", 1),
    ("WORLD", None, "EQI", "T3", None, 3),
    ("MISC", None, "OTHR", "T8", "Sundry", 99),
]


def make_security(
    sec_id: str | None,
    asset_class: str | None = None,
    strategy: str | None = None,
    **others: object,
) -> dict:
    return {
        "sec_id": sec_id,
        "asset_cls_code": asset_class,
        "sub_asset_cls_code": strategy,
        **others,
    }


def message(
    update_id: int,
    sec_id: str | None,
    hour_offset: int | None,
    asset_class: str = "HOME",
    **others: str,
) -> dict:
    """Build a change message timestamped `hour_offset` hours after the start of March 2026."""
    modify_ts = None if hour_offset is None else timestamp_at_hour(hour_offset)
    return make_security(
        sec_id, asset_class, update_id=update_id, modify_ts=modify_ts, **others
    )


def timestamp_at_hour(hour_offset: int) -> str:
    return f"2026-03-{1 + hour_offset // 24:02d} {hour_offset % 24}:00:00"


def make_delivery(
    feed: str, file_name: str, day_offset: int, *rows: list[str]
) -> tuple:
    """Build a CSV file delivery dated `day_offset` days after `NOON`, padding short rows with empty fields."""
    columns = FEEDS[feed].schema.names
    content = "\n".join(
        ",".join([*fields, *[""] * (len(columns) - len(fields))])
        for fields in (columns, *rows)
    )
    return feed, file_name, NOON + timedelta(day_offset), content


def inbox(spark: SparkSession, *deliveries: tuple) -> DataFrame:
    return create_local_df(
        spark,
        deliveries,
        "feed string, file_name string, delivered_at timestamp, content string",
    )


def tables(spark: SparkSession, *securities: dict) -> dict[str, DataFrame]:
    """Build the source tables, using `securities` as the raw security master."""
    class_rows = (
        {"asset_cls_code": code, "parent_cls_code": parent, "asset_cls_name": code}
        for code, parent in CLASSES
    )
    return {
        "securities": make_df(spark, schemas.SECURITIES, *securities),
        "asset_classes": make_df(spark, schemas.ASSET_CLASSES, *class_rows),
        "security_classifications": make_df(spark, schemas.SECURITY_CLASSIFICATIONS),
        "class_crosswalk": create_local_df(
            spark, CLASS_CROSSWALK_ROWS, schemas.CLASS_CROSSWALK
        ),
        "strategy_crosswalk": create_local_df(
            spark, STRATEGY_CROSSWALK_ROWS, schemas.STRATEGY_CROSSWALK
        ),
    }
