"""Toxicity scoring from the margin between two Kneser-Ney bigram models, trained on toxic and non-toxic text.

The models are implemented in `kneser_ney`. This module selects their training examples and calibrates the margin
into a score. Calibration uses only out-of-fold margins.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.llm.frames import deduplicate_by_key, temp_column_name, text_or_empty
from secweave.llm.kneser_ney import KneserNeyEstimates, Model, with_margin
from secweave.llm.near_duplicates import SimilarityConfig
from secweave.llm.superminhash import LshBanding, factorize_shingles, sign
from secweave.llm.tasks import chunks, ship_package, sanitise_utf8
from secweave.operators.lookups import lookup, union_tiers
from secweave.session import temporary_settings
from secweave.sources.scratch import (
    materialize,
    materialize_compressed,
    materialize_and_count,
    scratch_scope,
)

MAX_EXAMPLES = 2_000_000
THRESHOLD = 0.7

# Maximum number of n-grams to broadcast for scoring. At 24 to 40 bytes each, that is at most 160 MB.
MAX_BROADCAST = 4_000_000

# Maximum calibration sample size. Each example is scored by models trained on the other folds.
MAX_CALIBRATION_EXAMPLES = 6000
NUM_FOLDS = 3

# Margins beyond this many nats per word are compressed before calibration.
MARGIN_SCALE = 0.02

# Near-duplicate examples add no evidence. LSH finds most of them, and each candidate is verified against the text.
COPY_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.6)
COPY_BANDING = LshBanding(bands=8, rows=3)

# Every training step is materialized, so its shuffle files can be removed without waiting for JVM garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_broadcast: int = MAX_BROADCAST,
    max_calibration_examples: int = MAX_CALIBRATION_EXAMPLES,
) -> Model:
    """Train a toxicity model on the full text of documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Labels are downsampled by id hash to at most `max_examples`. Nulls are ignored, and an id with conflicting
    labels is treated as toxic. An example is dropped as a near-duplicate only if its three-word shingles have a
    Jaccard similarity of at least 0.6 with those of a smaller id in the same class. With fewer than two classes,
    every text gets the same score. A model with more than `max_broadcast` n-grams stays a DataFrame and gives the
    same scores. The calibration slope and intercept are fitted on at most `max_calibration_examples` examples.
    """
    with temporary_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        examples = materialize_compressed(
            lambda: _deduplicate_examples(docs, _sample_labels(labels, max_examples))
        )
        sample = _sample_in_folds(examples, max_calibration_examples)
        estimates = KneserNeyEstimates(
            _assign_examples_to_models(examples, sample), NUM_FOLDS + 1
        )
    with scratch_scope():
        slope, intercept = _calibrate(
            _cross_fitted_margins(sample, estimates, max_broadcast)
        )
    return replace(
        estimates.model(NUM_FOLDS, max_broadcast), slope=slope, intercept=intercept
    )


def score_toxicity(
    docs: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the `margin` of the full `text`, its calibrated `score` in [0, 1], and the `predicted` label (0 or 1).

    Text that is null or has no letters is scored as an empty sequence. Rows are scored independently, including
    duplicates, and a score equal to the threshold is classified as toxic.
    Empty input gives empty output, and existing columns with the same names are overwritten.
    """
    scored = with_margin(docs, model, "margin").withColumn(
        "score", _calibrated_score(F.col("margin"), model)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` classifies as non-toxic."""
    tmp_col = temp_column_name()
    return (
        with_margin(docs, model, tmp_col)
        .filter(_calibrated_score(F.col(tmp_col), model) < threshold)
        .drop(tmp_col)
    )


def _compress_margin(margin: Column) -> Column:
    return F.asinh(margin / MARGIN_SCALE)


def _calibrated_score(margin: Column, model: Model) -> Column:
    return 1 / (1 + F.exp(-model.intercept - model.slope * _compress_margin(margin)))


def _sample_in_folds(examples: DataFrame, max_examples: int) -> DataFrame:
    sampled_labels = _sample_labels(
        examples.select("doc_id", F.col("is_toxic").alias("toxic")), max_examples
    )
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(NUM_FOLDS)).cast("int")
    return materialize(
        examples.join(F.broadcast(sampled_labels), "doc_id", "left_semi").withColumn(
            "fold", fold
        )
    )


def _assign_examples_to_models(examples: DataFrame, sample: DataFrame) -> DataFrame:
    """Add a `model` index: model k trains on the sample excluding fold k, and the last model on all examples."""
    other_folds = F.explode(
        F.array_remove(F.lit(list(range(NUM_FOLDS))), F.col("fold"))
    )
    return examples.withColumn("model", F.lit(NUM_FOLDS)).unionByName(
        sample.withColumn("model", other_folds).drop("fold")
    )


def _cross_fitted_margins(
    sample: DataFrame, estimates: KneserNeyEstimates, max_broadcast: int
) -> np.ndarray:
    """Return a histogram of out-of-fold margins as rows of (compressed margin, label, count)."""
    scored = [
        with_margin(
            sample.filter(F.col("fold") == fold),
            estimates.model(fold, max_broadcast),
            "margin",
        )
        for fold in range(NUM_FOLDS)
    ]
    histogram = (
        union_tiers(*scored)
        .groupBy(F.round(_compress_margin(F.col("margin")), 2), "is_toxic")
        .count()
        .collect()
    )
    return np.array(sorted(histogram), float).reshape(-1, 3)


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    non_null = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("is_toxic")
    ).dropna()
    deduped, n_labels = materialize_and_count(
        non_null.groupBy("doc_id").agg(F.max("is_toxic").alias("is_toxic"))
    )
    if n_labels <= max_examples:
        return deduped
    # Pre-filter to roughly the target size, so the task that applies the exact limit receives few extra rows.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(n_labels))
    return materialize(
        deduped.filter(bucket < max_examples)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, label and `text`, dropping near-duplicates of the first example per class and LSH bucket.

    Documents are scanned once. Rows with the same id are distinguished by a `version` hash. Identical shingle
    sets are deduplicated by digest, so only texts that differ are fetched for comparison.
    """
    doc_key = ["doc_id", "version"]
    first_key = ["first_id", "first_version"]
    bucket_key = ["is_toxic", "bucket"]
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(labels), "doc_id"
    )
    versioned = labelled.withColumn("version", F.xxhash64("text"))
    hashed = materialize(sign(versioned, COPY_SIMILARITY.shingle_words, COPY_BANDING))

    by_digest = hashed.groupBy("is_toxic", "digest").agg(
        F.min(F.struct(*doc_key, "buckets")).alias("first")
    )
    canonical = materialize(by_digest.select("is_toxic", "first.*"))
    postings = canonical.select(
        *doc_key, "is_toxic", F.explode("buckets").alias("bucket")
    )
    buckets = postings.groupBy(bucket_key).agg(
        F.min(F.struct(*doc_key)).alias("first"), F.count("*").alias("size")
    )
    hits = lookup(postings, buckets.filter(F.col("size") > 1), bucket_key, "inner")
    candidates = (
        hits.select(*doc_key, "first.*")
        .toDF(*doc_key, *first_key)
        .filter(F.col("doc_id") != F.col("first_id"))
    )
    candidates = materialize(candidates.distinct())

    candidate_ids = (
        candidates.select(doc_key).union(candidates.select(first_key)).distinct()
    )
    texts = materialize(
        lookup(
            hashed.select(*doc_key, "text"), candidate_ids, doc_key, "left_semi"
        ).distinct()
    )
    pairs = lookup(candidates, texts, doc_key, "inner")
    pairs = lookup(
        pairs,
        texts.toDF(*first_key, "first_text"),
        first_key,
        "inner",
        stored=True,
        origin=candidates,
    )
    duplicates = materialize(pairs.filter(_is_copy(docs.sparkSession)).select(doc_key))
    retained = lookup(
        hashed,
        lookup(canonical.select(doc_key), duplicates, doc_key, "left_anti"),
        doc_key,
        "left_semi",
    )
    deduped = deduplicate_by_key(
        retained, F.struct(*doc_key), retained.select(F.struct(*doc_key))
    )
    return deduped.select("doc_id", "is_toxic", "text")


def _is_copy(spark: SparkSession) -> Column:
    """Return a predicate for whether the full shingle sets of `text` and `first_text` meet the Jaccard threshold."""
    ship_package(spark)

    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        left = sanitise_utf8(left)
        right = sanitise_utf8(right)
        results = []
        for chunk in chunks(
            pc.binary_join_element_wise(left, right, pa.scalar("", left.type))
        ):
            sets = factorize_shingles(
                pa.concat_arrays([left[chunk], right[chunk]]),
                COPY_SIMILARITY.shingle_words,
            )
            for left_set, right_set in zip(sets, sets[len(sets) // 2 :]):
                n_common = len(np.intersect1d(left_set, right_set, assume_unique=True))
                results.append(
                    COPY_SIMILARITY.holds(
                        n_common, len(left_set) + len(right_set) - n_common
                    )
                )
        return pa.array(results, pa.bool_())

    return F.arrow_udf(is_near_duplicate, "boolean")("text", "first_text")


def _calibrate(histogram: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to rows of (margin, label, count), with an L2 penalty to keep the weights finite."""
    margin, label, count = histogram.T
    # Small training sets give small margins, so scale the penalty to allow the steep slope they need.
    mean_square = np.clip(count @ margin**2 / max(count.sum(), 1), 1e-4, 1.0)
    features = np.column_stack([margin, np.ones_like(margin)])
    l2_penalty = np.diag([mean_square, 0.05])

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            count @ (np.logaddexp(0, log_odds) - label * log_odds)
            + weights @ l2_penalty @ weights / 2
        )

    coefficients = np.zeros(2)
    for _ in range(100):
        probability = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (
            features.T * (count * probability * (1 - probability)) @ features
            + l2_penalty
        )
        step = np.linalg.solve(
            hessian,
            features.T @ (count * (probability - label)) + l2_penalty @ coefficients,
        )
        coefficients = min(
            (coefficients - step / 2**n_halvings for n_halvings in range(8)), key=loss
        )
    return float(coefficients[0]), float(coefficients[1])
