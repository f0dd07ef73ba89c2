"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, and returns per-row results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.llm.decontamination import find_contamination
from secweave.llm.exact_duplicates import group_exact_duplicates, without_white_space
from secweave.llm.fill_in_middle import fill_in_middle, restore_text
from secweave.llm.language import fit_languages, identify_languages
from secweave.llm.mixing import mix_sources, build_linear_schedules
from secweave.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from secweave.llm.personal_data import find_personal_data
from secweave.llm.token_counts import PieceCounter, count_tokens
from secweave.llm.token_files import read_token_files, write_token_files
from secweave.llm.toxicity import fit_toxicity, score_toxicity
from secweave.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, judge_urls
from secweave.operators.lookups import lookup
from secweave.session import create_local_df
from secweave.sources.scratch import create_scratch_folder

COUNTED_KINDS = ("email", "ip", "card", "phone")
TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_VOCABULARY = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the four most common kinds."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max(F.col("spans")["score"]), F.lit(0.0)).alias("top_score"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = identify_languages(
        docs, fit_languages(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files in id order, then read back each document's metadata."""
    folder = create_scratch_folder(spark)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, folder, with_ids=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.85)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "margin"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and the word offset of its first use in training."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, build_linear_schedules(docs, SOURCE_WEIGHTS))
    first_offsets = mix.draws().groupBy("key").agg(F.min("start").alias("first_start"))
    n_sampled_words = F.col("size") * F.size("positions")
    return lookup(mix.plan, first_offsets, "key").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "first_start",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page against `URL_RULES`, without normalizing its host."""
    rules = create_local_df(spark, URL_RULES, RULE_SCHEMA)
    verdicts = judge_urls(read_table(spark, data_dir, "pages"), rules, bare_hosts=False)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and tokens, using greedy subword tokenization."""
    counter = PieceCounter.from_sentencepiece(resolve_tokenizer_path(PIECE_VOCABULARY))
    counts = count_tokens(read_table(spark, data_dir, "documents"), counter)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a count and digest of the matched items."""
    overlaps = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and identify the one to keep in each group."""
    return group_exact_duplicates(
        read_table(spark, data_dir, "documents"), without_white_space
    )


def moved_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
