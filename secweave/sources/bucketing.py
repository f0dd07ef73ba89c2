"""Hash bucketing for tables, so that joins on the bucket column avoid a shuffle."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Bucketing(NamedTuple):
    """A single-column bucket spec. Two tables join without a shuffle if their bucket counts match."""

    column: str
    count: int

    @classmethod
    def like_shuffles(cls, spark: SparkSession, column: str) -> Bucketing:
        """Use one bucket per shuffle partition, so rows already shuffled by the column need no repartitioning."""
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(column, min(_shuffle_partitions(spark), max_buckets))

    @classmethod
    def of_table(cls, spark: SparkSession, table: str) -> Bucketing | None:
        """Return a table's bucket spec from the catalog, or None if it is not bucketed by exactly one column."""
        metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        }
        columns = metadata.get("Bucket Columns", "").strip("[]").split(", ")
        if "Num Buckets" not in metadata or len(columns) != 1:
            return None
        return cls(columns[0].strip("`"), int(metadata["Num Buckets"]))

    def cluster(self, df: DataFrame, shuffled: bool = False) -> DataFrame:
        """Cluster rows by bucket so that each task writes few files. Skewed buckets are split across tasks.

        Set `shuffled` if the DataFrame was last shuffled by the bucket column.
        """
        if shuffled and self.count == _shuffle_partitions(df.sparkSession):
            return df
        return df.hint("rebalance", self.count, self.column)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
