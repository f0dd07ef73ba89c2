"""Running aggregates over a globally ordered table, without moving it into a single partition.

Each range partition is scanned independently and combined with the aggregate of the preceding partitions. Only
those aggregates, one row per shuffle partition, are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secweave.sources.scratch import materialize

RANGE_COLUMN = "_range"


def implicit_sort_keys(df: DataFrame) -> list[Column]:
    """Return sort keys for a DataFrame that has no explicit ordering column.

    Rows read from a single Parquet table sort in the order Spark wrote them, even after a shuffle: by the numbers
    in the file name, then by row index within the file. Any other input sorts in its current partition order.
    """
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    if plan_leaves.size() != 1 or plan_leaves.head().metadataOutput().isEmpty():
        return [F.monotonically_increasing_id()]
    metadata = df.metadataColumn("_metadata")
    file_numbers = (
        F.regexp_extract(metadata["file_name"], pattern, 1).try_cast("long")
        for pattern in (r"^part-(\d+)", r"c(\d+)\.")
    )
    return [*file_numbers, metadata["file_name"], metadata["row_index"]]


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows that are range-partitioned by their sort keys."""

    ranged: DataFrame
    order: tuple[Column | str, ...]

    @classmethod
    def of(cls, df: DataFrame, *order: Column | str) -> RangePartitionedRows:
        """Range-partition and materialize `df`, as Spark's range bounds vary between runs. Ties may span partitions."""
        partitioned = df.withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        ).repartitionByRange(*order, RANGE_COLUMN)
        return cls(
            materialize(partitioned.withColumn(RANGE_COLUMN, F.spark_partition_id())),
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(RANGE_COLUMN)

    def with_total(self, name: str, value: Column) -> RangePartitionedRows:
        """Add the running total of `value`, including the current row."""
        return self._scan(
            {name: value},
            F.sum,
            lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        )

    def with_latest(self, values: Mapping[str, Column]) -> RangePartitionedRows:
        """Add a forward-filled column for each expression, holding its last non-null value."""
        return self._scan(
            values, lambda value: F.last(value, ignorenulls=True), F.coalesce
        )

    def _scan(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> RangePartitionedRows:
        running_frame = (Window.unboundedPreceding, Window.currentRow)
        range_window = Window.partitionBy(RANGE_COLUMN).orderBy(*self.order)
        running_cols = {
            name: aggregate(value).over(range_window.rowsBetween(*running_frame))
            for name, value in values.items()
        }
        local_scan = self.ranged.withColumns(
            {
                **running_cols,
                "_is_last": F.lead(RANGE_COLUMN).over(range_window).isNull(),
            }
        )

        preceding_window = Window.orderBy(RANGE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        summary = F.struct(
            *(
                aggregate(F.col(name)).over(preceding_window).alias(name)
                for name in values
            )
        )
        preceding_aggs = local_scan.filter("_is_last").select(
            RANGE_COLUMN, summary.alias("_carried")
        )
        global_scan = local_scan.join(
            F.broadcast(preceding_aggs), RANGE_COLUMN
        ).withColumns(
            {name: combine(F.col(name), F.col("_carried")[name]) for name in values}
        )
        return RangePartitionedRows(
            global_scan.drop("_is_last", "_carried"), self.order
        )
