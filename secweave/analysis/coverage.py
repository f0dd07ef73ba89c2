"""Conversion sign-off reports: coverage by mapping method and an audit sample for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.functions.text import fill_null
from secweave.operators.ranking import top_per_key
from secweave.sources.scratch import materialize

_MAPPING_METHOD_COLUMNS = {
    "l1_method": "_L1_MAPPING_METHOD",
    "l2_method": "_L2_MAPPING_METHOD",
}


def mapping_coverage(mart: DataFrame) -> DataFrame:
    """Aggregate row counts and market cap by security type and mapping method, labelling subtotals ALL."""
    dimensions = {"security_type": "SECURITY_TYPE", **_MAPPING_METHOD_COLUMNS}
    # Pre-aggregate the mart, because the cube expands every input row into eight.
    group_totals = mart.groupBy(
        *(fill_null(column, "NONE").alias(name) for name, column in dimensions.items())
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(F.col("MARKET_CAP").cast("decimal(38,2)")).alias("market_cap"),
    )
    group_totals = materialize(group_totals)
    cube = group_totals.cube(*dimensions).agg(
        F.sum("row_count").alias("row_count"), F.sum("market_cap").alias("market_cap")
    )
    total_rows = group_totals.agg(F.sum("row_count")).scalar()
    return cube.fillna("ALL", list(dimensions)).withColumn(
        "share", F.col("row_count") / total_rows
    )


def mapping_audit_sample(mart: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Return a sample of security ids, stratified by target class and mapping methods.

    Ids are selected in SHA-256 hash order, so the sample is deterministic for a given mart.
    """
    stratum_columns = {
        "asset_class_code": "ASSET_CLASS_CODE",
        **_MAPPING_METHOD_COLUMNS,
    }
    labelled = mart.select(
        *(
            fill_null(column, "NONE").alias(name)
            for name, column in stratum_columns.items()
        ),
        F.col("SECURITY_ID").alias("security_id"),
    )
    population = materialize(labelled.dropna().distinct())
    stratum_sizes = population.groupBy(*stratum_columns).agg(
        F.count("*").alias("stratum_size")
    )
    sample = top_per_key(
        population,
        list(stratum_columns),
        [F.sha2("security_id", 256)],
        per_stratum,
        "sample_rank",
    )
    with_sizes = sample.join(stratum_sizes.hint("merge"), list(stratum_columns))
    return with_sizes.select(
        *stratum_columns, "sample_rank", "security_id", "stratum_size"
    )
