"""Pipeline that turns raw documents into token files for training. This module belongs to `secweave.llm`.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves the input columns. Null and empty texts pass the three filters and are dropped during mixing,
which samples by word count. Empty input produces empty output. Exact duplicates are removed along with near
duplicates, rows are not dropped for a null id or source, and extra columns pass through regardless of name.
Texts are never truncated. The toxicity and similarity thresholds are both inclusive, and ties in training
position are broken by id, then content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secweave.llm.decontamination import drop_contaminated
from secweave.llm.mixing import mix_sources, build_linear_schedules
from secweave.llm.near_duplicates import drop_near_duplicates
from secweave.llm.ordering import implicit_sort_keys
from secweave.llm.queries import (
    END_ID,
    SOURCE_WEIGHTS,
    TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from secweave.llm.token_files import read_token_files, write_token_files
from secweave.llm.toxicity import drop_toxic, fit_toxicity
from secweave.sources.scratch import materialize, create_scratch_folder

ORDER = "_training_order"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80 percent five-word shingle similarity, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str, with_order: bool = False
) -> DataFrame:
    """Sample documents by source weight, up to three times each, and return them in training order.

    `with_order` stores that order in the `ORDER` column, so it no longer depends on physical row order.
    """
    mixed = mix_sources(docs, build_linear_schedules(docs, SOURCE_WEIGHTS))
    return mixed.documents(
        with_positions=False, order_column=ORDER if with_order else None
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the documents as token files and return the rows read back from those files.

    Rows are sorted by the `ORDER` column if present, otherwise by `implicit_sort_keys`. Without a `destination`,
    the files go to a scratch directory that lasts for the lifetime of the application.
    """
    output_dir = destination or create_scratch_folder(spark)
    sort_keys = [ORDER] if ORDER in docs.columns else implicit_sort_keys(docs)
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER), END_ID, sort_keys
    )
    return read_token_files(spark, output_dir, with_ids=False)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, mixer, writer = (stage for _, stage in STAGES)
    for stage in filters:
        docs = materialize(stage(spark, docs, sf_dir))
    return writer(
        spark,
        materialize(mixer(spark, docs, sf_dir, with_order=True)),
        sf_dir,
        destination,
    )
