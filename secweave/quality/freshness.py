"""Freshness checks for table loads and mart prices."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import first_matching_label
from secweave.functions.conversions import (
    seconds_between,
    try_convert,
    timestamp_ntz_literal,
)
from secweave.operators.lookups import union_tiers
from secweave.sources.csv_feeds import SOURCE_FEEDS

# Maximum price age in days (inclusive) for the fresh and stale buckets.
FRESH_PRICE_DAYS = 5
STALE_PRICE_DAYS = 30


@dataclass(frozen=True)
class FreshnessLimits:
    """Thresholds for the time since a feed's last load. An age equal to a threshold does not breach it."""

    warn_after: timedelta = timedelta(hours=24)
    fail_after: timedelta = timedelta(hours=48)

    def status(self, age_seconds: Column) -> Column:
        """Classify an age as pass, warn or fail. A null age fails."""
        thresholds = {"pass": self.warn_after, "warn": self.fail_after}
        return first_matching_label(
            {
                status: age_seconds <= limit.total_seconds()
                for status, limit in thresholds.items()
            },
            "fail",
        )


def check_freshness(
    df: DataFrame,
    loaded_at_col: str,
    now: datetime,
    limits: FreshnessLimits = FreshnessLimits(),
) -> DataFrame:
    """Return one row with the table's latest load time, age and status. Unparseable timestamps are ignored."""
    is_string = (
        dict(df.select(F.col(loaded_at_col).alias("time")).dtypes)["time"] == "string"
    )
    loaded_at = (
        try_convert(loaded_at_col, "timestamp_ntz")
        if is_string
        else F.col(loaded_at_col).cast("timestamp_ntz")
    )
    age_seconds = seconds_between("newest_loaded_at", timestamp_ntz_literal(now))
    return df.agg(F.max(loaded_at).alias("newest_loaded_at")).withColumns(
        {"age_seconds": age_seconds, "status": limits.status(age_seconds)}
    )


def source_freshness(
    tables: Mapping[str, DataFrame],
    now: datetime,
    limits: FreshnessLimits = FreshnessLimits(),
) -> DataFrame:
    """Return the freshness of each of the three source tables."""
    return union_tiers(
        *(
            check_freshness(tables[feed.name], "_loaded_at", now, limits).select(
                F.lit(feed.name).alias("source_table"), "*"
            )
            for feed in SOURCE_FEEDS
        )
    )


def price_staleness(mart_df: DataFrame, today: date) -> DataFrame:
    """Count active securities by security type and price age bucket."""
    age_days = F.datediff(F.lit(today), "PRICE_DATE")
    bucket = first_matching_label(
        {
            "unpriced": F.col("PRICE").isNull() | (F.col("PRICE") <= 0),
            "undated": age_days.isNull(),
            "future": age_days < 0,
            "fresh": age_days <= FRESH_PRICE_DAYS,
            "stale": age_days <= STALE_PRICE_DAYS,
        },
        "very_stale",
    )
    return (
        mart_df.filter(F.col("STATUS") == "A")
        .groupBy(F.col("SECURITY_TYPE").alias("security_type"), bucket.alias("bucket"))
        .agg(F.count("*").alias("row_count"), F.max(age_days).alias("max_age_days"))
    )
