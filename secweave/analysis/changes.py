"""Attribute history and price jump detection based on security change messages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.operators.lookups import lookup, find_duplicate_keys, union_tiers
from secweave.operators.ranking import first_per_key
from secweave.operators.sequences import following, position, previous, with_sequence
from secweave.plans.incremental import RECENCY_ORDER, to_row_images, get_latest_images

TRACKED_COLUMNS = ["asset_class_code", "sub_asset_class_code", "is_active"]


def build_attribute_history(securities: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each security's class, strategy and status, with versions starting at 1.

    `valid_to` is exclusive, and null for the current version. Row images are ordered by change
    timestamp, so late-arriving and duplicate messages do not affect the result.
    """
    event_key = ["security_id", "updated_at"]
    columns = ["security_id", *RECENCY_ORDER, *TRACKED_COLUMNS]
    # Only master rows with a duplicate id can tie on recency, so only those need a full-row comparison.
    duplicate_ids = find_duplicate_keys(securities, "security_id")
    unique_rows, duplicate_rows = (
        lookup(
            to_row_images(securities), duplicate_ids, "security_id", how, stored=True
        )
        for how in ("left_anti", "left_semi")
    )
    images = union_tiers(
        *(
            df.select(columns)
            for df in (
                unique_rows,
                get_latest_images(duplicate_rows, event_key),
                messages,
            )
        )
    )
    images = first_per_key(
        images, event_key, [*map(F.desc_nulls_last, RECENCY_ORDER)]
    ).dropna(subset=event_key)

    state = F.struct(*TRACKED_COLUMNS)
    with_previous = with_sequence(
        images.select(*event_key, *TRACKED_COLUMNS),
        ["security_id"],
        ["updated_at"],
        before=previous(state),
    )
    state_changes = with_previous.filter(~state.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    periods = with_sequence(
        state_changes,
        ["security_id"],
        ["updated_at"],
        version=position(),
        valid_to=following("updated_at"),
    )
    return periods.select(
        "security_id",
        "version",
        *TRACKED_COLUMNS,
        F.col("updated_at").alias("valid_from"),
        "valid_to",
    )


def find_price_jumps(
    messages: DataFrame, factor: Decimal = Decimal("1.5")
) -> DataFrame:
    """Return staged messages whose price rose or fell by at least `factor` from the security's previous price."""
    price = F.col("latest_price")
    valid_prices = (
        messages.select("update_id", "security_id", "updated_at", price)
        .filter(price > 0)
        .dropna()
        .distinct()
    )
    with_previous = with_sequence(
        valid_prices,
        ["security_id"],
        ["updated_at", "update_id"],
        previous_price=previous(price),
    )
    previous_price = F.col("previous_price")
    return with_previous.filter(
        (price >= previous_price * factor) | (previous_price >= price * factor)
    ).select(
        "update_id",
        "security_id",
        "updated_at",
        previous_price,
        price,
        (price.cast("double") / previous_price.cast("double")).alias("ratio"),
    )
