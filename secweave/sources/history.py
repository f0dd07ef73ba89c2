"""Result history for all validation runs, stored as JSON and partitioned by run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from secweave.operators.lookups import lookup
from secweave.operators.ranking import first_per_key
from secweave.operators.skew import mark_subset_of
from secweave.sources.schemas import CHECK_RESULTS
from secweave.sources.tables import Commit, PublishedTable, AppendOnlyTable

RUN_KEY_COLUMNS = ["book", "run_ts", "run_id"]
HISTORY_SCHEMA = StructType([*CHECK_RESULTS, StructField("details", StringType())])

_PARTITIONED_SCHEMA = StructType([*HISTORY_SCHEMA, StructField("run_date", DateType())])
_INDEX_SCHEMA = StructType(
    [
        *(CHECK_RESULTS[name] for name in RUN_KEY_COLUMNS),
        StructField("appends", ArrayType(StringType())),
    ]
)

# Spark's default format would drop the microseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class ResultHistory(AppendOnlyTable):
    """An append-only table of check results in JSON Lines, partitioned by `run_date` and sorted by run time.

    A small index records each book's latest run and the commits that contain it, which together identify its
    partitions. The index is tagged with the number of the last indexed commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HISTORY_SCHEMA)
        self._index = PublishedTable(spark, f"{self.path}/newest_runs", _INDEX_SCHEMA)

    def newest_runs(self) -> DataFrame:
        """Return the latest run per book, from the index and any commits left unindexed by an interrupted write."""
        if not (pending_commits := self._unindexed()):
            return self._index.read()
        commit_folder = F.element_at(F.split("_metadata.file_path", "/"), -3)
        pending_df = self._partitions(
            [commit.path for commit in pending_commits]
        ).select(*RUN_KEY_COLUMNS, commit_folder)
        locations_df = (
            self._index.read()
            .select(*RUN_KEY_COLUMNS, F.explode("appends").alias("append"))
            .union(pending_df)
        )
        runs_df = locations_df.groupBy(RUN_KEY_COLUMNS).agg(
            F.collect_set("append").alias("appends")
        )
        return first_per_key(runs_df, ["book"], [F.desc("run_ts"), F.desc("run_id")])

    def read_runs(self, runs_df: DataFrame) -> DataFrame:
        """Read the results for a subset of `newest_runs`, listing only the matching commits and date partitions."""
        locations = (
            runs_df.select(F.explode("appends"), F.to_date("run_ts"))
            .dropna()
            .distinct()
            .collect()
        )
        if not locations:
            return self.read_commits()
        partitions_df = self._partitions(
            [f"{self.path}/{folder}/run_date={day}" for folder, day in locations]
        )
        filtered_df = partitions_df.filter(
            F.col("run_date").isin(sorted({day for _, day in locations}))
        )
        return lookup(
            filtered_df.drop("run_date"), runs_df, RUN_KEY_COLUMNS, "left_semi"
        )

    def update_index(self) -> None:
        if pending_commits := self._unindexed():
            self._index.replace(self.newest_runs(), str(pending_commits[-1].number))

    def _unindexed(self) -> list[Commit]:
        return self.since(
            int(index_version.tag) if (index_version := self._index.latest()) else 0
        )

    def _save(self, df: DataFrame, path: str) -> None:
        (
            df.withColumn("run_date", F.to_date("run_ts"))
            .hint("rebalance", "run_date")
            .sortWithinPartitions("run_date", "run_ts", "run_id")
            .write.options(**_JSON_OPTIONS, **self.MARK_SUCCESS)
            .partitionBy("run_date")
            .json(path)
        )

    def _load(self, paths: list[str]) -> DataFrame:
        return self._partitions(paths).drop("run_date")

    def _partitions(self, paths: list[str]) -> DataFrame:
        # Each commit has its own partition folders, which Spark would otherwise treat as separate tables.
        reader = self.spark.read.schema(_PARTITIONED_SCHEMA).options(**_JSON_OPTIONS)
        return reader.options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        ).json(paths)


def results_write(
    results_df: DataFrame, path: str, append_id: str | None = None
) -> None:
    """Idempotently append all results to the history, without modifying existing files.

    Duplicate appends are detected by `append_id`, which defaults to an order-independent fingerprint of the rows.
    """
    details = (
        F.col("details")
        if "details" in results_df.columns
        else F.lit(None).cast("string").alias("details")
    )
    results_df = results_df.select(*CHECK_RESULTS.names, details)
    if append_id is None:
        row_hash = F.xxhash64(F.to_json(F.struct("*"), _JSON_OPTIONS)).cast(
            "decimal(38, 0)"
        )
        append_id = "{} rows {}".format(
            *results_df.agg(F.count("*"), F.sum(row_hash)).first()
        )
    history = ResultHistory(results_df.sparkSession, path)
    history.append(results_df, append_id)
    history.update_index()


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Return the full history with its declared schema, or an empty DataFrame if there is no history yet."""
    return ResultHistory(spark, path).read()


def results_latest(
    spark: SparkSession, path: str, book: str | None = None
) -> DataFrame:
    """Return the latest run's results for one book or for every book. Empty if there is no history yet."""
    history = ResultHistory(spark, path)
    runs_df = history.newest_runs()
    return history.read_runs(
        runs_df
        if book is None
        else mark_subset_of(runs_df, runs_df.filter(F.col("book") == book))
    )
