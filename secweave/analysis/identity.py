"""Entity resolution for securities that are duplicated under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.identifiers import LENGTHS, matchable_identifier
from secweave.functions.text import empty_to_null, fill_null
from secweave.operators.columns import stack_columns
from secweave.operators.components import connected_components
from secweave.operators.lookups import lookup


def find_duplicate_ids(securities: DataFrame) -> DataFrame:
    """Return each staged `security_id` linked to a lower id by shared identifiers, with the lowest as `cluster_id`."""
    identifiers = {kind: matchable_identifier(kind, kind) for kind in LENGTHS}
    unpivoted = stack_columns(
        securities.dropna(subset="security_id"),
        ["security_id"],
        identifiers,
        "kind",
        "identifier",
    )
    # Linking each security to the minimum id per identifier gives the same components as linking all pairs.
    shared_identifiers = (
        unpivoted.groupBy("kind", "identifier")
        .agg(
            F.min("security_id").alias("least"), F.max("security_id").alias("greatest")
        )
        .filter(F.col("least") != F.col("greatest"))
    )
    edges = lookup(
        unpivoted, shared_identifiers.drop("greatest"), ["kind", "identifier"], "inner"
    )
    return connected_components(edges, "security_id", "least").toDF(
        "security_id", "cluster_id"
    )


def _with_cluster_id(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    joined = lookup(
        df.dropna(subset="security_id"), duplicates, "security_id", stored=True
    )
    return joined.withColumn("cluster_id", F.coalesce("cluster_id", "security_id"))


def build_identity_clusters(securities: DataFrame) -> DataFrame:
    """Return every security id with its cluster id and cluster size. Unlinked ids form singleton clusters."""
    duplicates = find_duplicate_ids(securities)
    sizes = duplicates.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = _with_cluster_id(
        securities.select("security_id").distinct(), duplicates
    )
    return lookup(clustered, sizes, "cluster_id").withColumn(
        "cluster_size", fill_null("cluster_size", 1)
    )


def build_golden_records(securities: DataFrame) -> DataFrame:
    """Build one golden record per cluster, taking each field from the latest row that has a usable value."""
    fields = {kind: matchable_identifier(kind, kind) for kind in LENGTHS}
    fields |= {
        name: empty_to_null(name)
        for name in ("security_name", "issuer", "asset_class_code")
    }
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("updated_at")

    def with_recency_key(value: Column) -> Column:
        return F.when(
            value.isNotNull(), F.struct(age.isNull(), age, value.alias("value"))
        )

    per_id = securities.groupBy("security_id").agg(
        F.count("*").alias("row_count"),
        *(F.min(with_recency_key(value)).alias(name) for name, value in fields.items()),
    )
    return (
        _with_cluster_id(per_id, find_duplicate_ids(securities))
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("id_count"),
            F.sum("row_count").alias("row_count"),
            *(F.min(name)["value"].alias(name) for name in fields),
        )
    )
