"""Write a corpus as entropy-coded token ids and read it back in parallel.

A token folder holds two Parquet tables, so Spark can commit, split and filter it on any file system:

- `frequencies`: the frequency table (`token_id`, `frequency`) shared by all blocks. It is written last.
- `segments`: groups of consecutive whole documents, in shards numbered in document order. A segment has
  the global `start` offset of its first id, its `n_tokens`, its `doc_ids` and their `lengths`, and
  its rANS `blocks`, each with a checkpoint and a checksum.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from secweave.llm.rans import Block, RansCoder, checksum, quantize
from secweave.llm.tasks import CHUNK_BYTES, Columns, flat_map_chunks, ship_package
from secweave.llm.text_encoder import TextEncoder
from secweave.llm.words import run_offsets
from secweave.operators.lookups import lookup
from secweave.session import create_local_df
from secweave.sources.scratch import create_scratch_folder, scratch_scope

SEGMENT_TEXT_BYTES = 3 * CHUNK_BYTES
FREQUENCIES_SCHEMA = "token_id int, frequency long"
BLOCKS_SCHEMA = "blocks array<struct<checkpoint: binary, words: binary, crc32: long>>"
SEGMENTS_SCHEMA = f"start long, n_tokens long, doc_ids array<long>, lengths array<long>, {BLOCKS_SCHEMA}"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Multi-megabyte rows need small row groups, with the size checked after every row.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    order: Sequence[Column | str] = ("doc_id",),
) -> None:
    """Tokenize each `text` in full, append `eos_id`, and write the ids to a new folder in ascending `order`.

    All rows are written, including duplicates. Nulls sort first, and ties are broken by a row hash. Null or
    empty text encodes to `eos_id` alone. Empty input produces files with no ids. Other columns are not stored.
    """
    spark = docs.sparkSession
    with scratch_scope():
        tokenized = _tokenize(docs, TextEncoder(tokenizer_path), eos_id, order)
        # Safe to collect: at most one row per token id in the vocabulary.
        counts = (
            tokenized.select(F.inline("uses"))
            .groupBy("token_id")
            .sum("count")
            .toArrow()
            .sort_by("token_id")
        )
        token_ids = counts[0].to_numpy()
        frequencies = quantize(counts[1].to_numpy())
        segments = _compress(
            _with_start_offsets(tokenized.drop("uses")),
            RansCoder(token_ids, frequencies),
        )
        writer = segments.sortWithinPartitions("shard", "start").write.options(
            **LARGE_ROW_WRITE_OPTIONS, compression="none"
        )
        writer.partitionBy("shard").parquet(f"{folder}/segments")
    freq_table = create_local_df(
        spark, zip(token_ids.tolist(), frequencies.tolist()), FREQUENCIES_SCHEMA
    )
    freq_table.coalesce(1).write.parquet(f"{folder}/frequencies")


def read_token_files(
    spark: SparkSession, folder: str, tokens: range | None = None, with_ids: bool = True
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids_crc32`, plus its `ids` if `with_ids` is true.

    If `tokens` is given, only documents that overlap that range of token offsets are returned, and only their
    segments are decoded. A checksum mismatch in a block fails the job.
    """
    ship_package(spark)
    table = (
        spark.read.schema(FREQUENCIES_SCHEMA).parquet(f"{folder}/frequencies").toArrow()
    )
    coder_bc = spark.sparkContext.broadcast(
        RansCoder(table["token_id"].to_numpy(), table["frequency"].to_numpy())
    )
    schema_ddl = f"{DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else DOCUMENTS_SCHEMA
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            ids = coder_bc.value.decode(
                [Block(**block) for block in segment["blocks"]], segment["n_tokens"]
            )
            offsets = run_offsets(segment["lengths"])
            columns = {
                "doc_id": segment["doc_ids"],
                "start": segment["start"] + offsets[:-1],
                "n_tokens": segment["lengths"],
                "ids_crc32": [
                    checksum(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
                ],
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
            yield pa.record_batch(columns, schema=schema)

    start = F.col("start")
    overlaps = (
        F.lit(True)
        if tokens is None
        else (start < tokens.stop) & (start + F.col("n_tokens") > tokens.start)
    )
    segments = (
        spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{folder}/segments").drop("shard")
    )
    return (
        segments.where(overlaps)
        .mapInArrow(decode_partition, schema_ddl)
        .where(overlaps)
    )


def _tokenize(
    docs: DataFrame, encoder: TextEncoder, eos_id: int, order: Sequence[Column | str]
) -> DataFrame:
    """Materialize sorted documents as segments of raw `ids`, so counting and compression share one tokenization."""
    spark = docs.sparkSession
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def to_segment(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, lengths = encoder_bc.value(batch["text"])
        ids = np.insert(ids, np.cumsum(lengths), eos_id)
        counts = np.bincount(ids)
        used_ids = np.flatnonzero(counts).astype(np.int32)
        yield {
            "n_tokens": [len(ids)],
            "doc_ids": [batch["doc_id"].to_pylist()],
            "lengths": [lengths.astype(np.int64) + 1],
            "ids": [ids.astype("<u2" if len(counts) <= 1 << 16 else "<u4").tobytes()],
            "uses": pa.ListArray.from_arrays(
                [0, len(used_ids)],
                pa.StructArray.from_arrays(
                    [used_ids, counts[used_ids]], ["token_id", "count"]
                ),
            ),
        }

    sort_keys = [f"key_{index}" for index in range(len(order) + 2)]
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        *order,
        F.xxhash64("doc_id", "text"),
        F.spark_partition_id(),
    ).toDF("doc_id", "text", *sort_keys)
    segments = flat_map_chunks(
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*sort_keys),
        to_segment,
        "n_tokens long, doc_ids array<long>, lengths array<long>, ids binary, "
        "uses array<struct<token_id: int, count: long>>",
        SEGMENT_TEXT_BYTES,
    ).withColumns(
        {"shard": F.spark_partition_id(), "segment": F.monotonically_increasing_id()}
    )
    path = create_scratch_folder(spark)
    segments.write.options(**LARGE_ROW_WRITE_OPTIONS, compression="zstd").parquet(
        path, mode="append"
    )
    return spark.read.schema(segments.schema).parquet(path)


def _with_start_offsets(segments: DataFrame) -> DataFrame:
    """Add each segment's global `start` offset. Shard totals, one row per shuffle partition, are broadcast."""
    frame = (Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shards = shards.select(
        "shard",
        F.sum("n_tokens")
        .over(Window.orderBy("shard").rowsBetween(*frame))
        .alias("base"),
    )
    offset_in_shard = F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("segment").rowsBetween(*frame)
    )
    start = F.zeroifnull("base") + F.zeroifnull(offset_in_shard)
    start_offsets = segments.join(F.broadcast(shards), "shard").select(
        "segment", start.alias("start")
    )
    return lookup(segments, start_offsets, "segment").drop("segment")


def _compress(segments: DataFrame, coder: RansCoder) -> DataFrame:
    coder_bc = segments.sparkSession.sparkContext.broadcast(coder)
    schema_ddl = f"shard string, {SEGMENTS_SCHEMA}"
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            ids = np.frombuffer(
                segment["ids"], f"<u{len(segment['ids']) // segment['n_tokens']}"
            )
            segment |= {
                "shard": f"{segment['shard']:07d}",
                "blocks": coder_bc.value.encode(ids),
            }
            yield pa.RecordBatch.from_pylist([segment], schema)

    return segments.mapInArrow(encode_partition, schema_ddl)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()
