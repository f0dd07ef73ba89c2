"""File-level quality checks for deliveries: header drift and redelivered content."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import first_matching_label
from secweave.operators.lookups import lookup
from secweave.operators.skew import ensure_size_known
from secweave.sources.csv_feeds import FEEDS, Feed

_FIRST_LINE = r"\A\ufeff?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def detect_header_drift(
    deliveries_df: DataFrame, feeds: Iterable[Feed] = FEEDS.values()
) -> DataFrame:
    """Return the missing, unexpected and moved columns of each file in an inbox table, with 1-based positions."""
    expected_columns = F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, F.lit(feed.schema.names))
            for feed in feeds
        )
    )
    headers_df = deliveries_df.select(
        "file_name",
        expected_columns.alias("expected"),
        F.regexp_extract("content", _FIRST_LINE, 1).alias("header"),
    ).filter(F.col("expected").isNotNull() & (F.col("header") != ""))
    columns_df = headers_df.withColumn(
        "found", F.split(F.lower("header"), ",")
    ).withColumn("column_name", F.explode(F.array_union("expected", "found")))
    expected_pos, found_pos = (
        F.nullifzero(F.array_position(array_col, F.col("column_name"))).cast("int")
        for array_col in ("expected", "found")
    )
    finding = first_matching_label(
        {
            "missing": found_pos.isNull(),
            "unexpected": expected_pos.isNull(),
            "moved": expected_pos != found_pos,
        }
    )
    return columns_df.select(
        "file_name",
        "column_name",
        finding.alias("finding"),
        expected_pos.alias("expected_position"),
        found_pos.alias("found_position"),
    ).dropna(subset="finding")


def find_redelivered_files(deliveries_df: DataFrame) -> DataFrame:
    """Return files with data rows that duplicate an earlier file in the same feed, along with the first delivery.

    Loads track files by name, so these rows would be ingested twice. Content is hashed before any shuffle.
    """
    delivery_order = F.struct("delivered_at", "file_name")
    non_empty_df = deliveries_df.filter(
        F.col("content").rlike(r"[^\r\n\x{FEFF}]\r?\n[\r\n]*+[^\r\n]")
    )
    digests_df = ensure_size_known(
        non_empty_df.select(
            "file_name", "feed", "delivered_at", F.sha2("content", 256).alias("digest")
        )
    )
    originals_df = (
        digests_df.groupBy("feed", "digest")
        .agg(F.when(F.count("*") > 1, F.min(delivery_order)).alias("first"))
        .dropna()
    )
    redelivered_df = lookup(
        digests_df, originals_df, ["feed", "digest"], "inner"
    ).filter(delivery_order > F.col("first"))
    return redelivered_df.select(
        "file_name",
        "feed",
        "delivered_at",
        F.col("first.file_name").alias("first_file_name"),
        F.col("first.delivered_at").alias("first_delivered_at"),
    )
