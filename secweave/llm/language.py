"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over byte n-grams, which gives every word a likelihood. Expectation-
maximisation (EM) then estimates each document's language proportions. A language is assigned to a document only
if it improves the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.llm.frames import with_struct_fields
from secweave.llm.tasks import CHUNK_BYTES, Columns, flat_map_chunks, map_texts
from secweave.llm.words import TokenizedTexts, run_offsets, run_indices
from secweave.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
SMOOTHING = 0.1

# A model takes 1 MiB per language regardless of corpus size. Larger models are rejected rather than truncated.
MAX_MODEL_BYTES = 512 << 20

# Limits how much one word can penalise a language, since any text may contain a name or a loanword.
MIN_RELATIVE_LIKELIHOOD = 1e-6
MAX_ITERATIONS = 200
TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams for each language, with languages in alphabetical order."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit n-gram models on the full `text` of every row with a non-null `lang`. Rows are not deduplicated."""
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"), "text"
    )
    partial_counts = flat_map_chunks(
        labelled_df,
        _count_ngrams,
        "lang string, feature int, count long",
        4 * CHUNK_BYTES,
    )
    counts_df = materialize(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    languages_df = counts_df.select("lang").distinct()
    if (model_bytes := languages_df.count() * 4 << FEATURE_BITS) > MAX_MODEL_BYTES:
        raise ValueError(
            f"`lang` has too many values for a language column: their model would take {model_bytes >> 20} MiB"
        )

    languages = sorted(row.lang for row in languages_df.collect())
    counts = np.zeros((len(languages), 1 << FEATURE_BITS), np.float32)
    table = counts_df.toArrow()
    row = pc.index_in(table["lang"], pa.array(languages, table["lang"].type)).to_numpy()
    counts[row, table["feature"].to_numpy()] = table["count"].to_numpy()
    # Smoothing in proportion to a language's size keeps unseen n-grams from favouring the smallest language.
    totals = counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, np.log(counts / totals + SMOOTHING / totals.max(initial=1))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gain: float = 0.05
) -> DataFrame:
    """Add `languages`, a map from each language detected in the full `text` to its share of the words.

    `lang_pred` is the language with the largest share, with ties broken alphabetically. `score` is that
    share, smoothed towards a uniform prior for short texts. Each additional language must gain `min_gain`
    nats per word on top of the Bayesian information criterion (BIC) penalty.

    A text that is null or has no letters is labelled `und` with score 0, as is every text if the model
    has no languages. Rows are scored independently, including duplicates.
    Empty input gives empty output, and the added columns replace existing columns of the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        docs.sparkSession,
        lambda texts: _predict_languages(texts, broadcast_model.value, min_gain),
        "lang_pred string, score double, languages map<string, double>",
        16 * CHUNK_BYTES // max(len(model.languages), 8),
    )
    return with_struct_fields(docs, prediction)


def _hash_ngrams(tokens: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, n-gram hashes) for each n-gram length, with each word padded by spaces."""
    padded = pc.binary_join_element_wise(" ", tokens, " ", "")
    word_indices = run_indices(pc.binary_length(padded).to_numpy())
    byte_values = np.frombuffer(padded.buffers()[2] or b"", np.uint8, len(word_indices))
    packed = byte_values.astype(np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        if offset:
            packed = packed[:-1] << 8 | byte_values[offset:]
        within_word = word_indices[offset:] == word_indices[: len(packed)]
        yield word_indices[offset:][within_word], (
            packed[within_word] * 0x9E3779B1 >> 32 - FEATURE_BITS
        ).astype(np.intp)


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
    for language in batch["lang"].unique():
        words = TokenizedTexts.of_letters(
            batch["text"].filter(pc.equal(batch["lang"], language))
        )
        term_freqs = np.bincount(words.codes, minlength=len(words.distinct))
        counts = sum(
            np.bincount(features, term_freqs[word_indices], 1 << FEATURE_BITS)
            for word_indices, features in _hash_ngrams(words.distinct)
        )
        seen_features = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(language, len(seen_features)),
            "feature": seen_features,
            "count": counts[seen_features].astype(np.int64),
        }


@dataclass(frozen=True)
class _WordLikelihoods:
    """Counts (`uses`) and per-language `likelihoods` of each text's distinct words. Text i has `sizes[i]` entries."""

    likelihoods: np.ndarray
    uses: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, model: LanguageModel) -> _WordLikelihoods:
        """Compute word likelihoods, skipping texts with no words."""
        vocab_size = len(words.distinct)
        scores = np.zeros((len(model.languages), vocab_size))
        for word_indices, features in _hash_ngrams(words.distinct):
            for language, log_probabilities in enumerate(model.log_probabilities):
                scores[language] += np.bincount(
                    word_indices, log_probabilities[features], vocab_size
                )
        # Every n-gram length covers the same letters, so average the log-likelihoods across lengths.
        relative_likelihoods = (
            np.exp((scores - scores.max(axis=0)) / MAX_NGRAM_LENGTH)
            + MIN_RELATIVE_LIKELIHOOD
        )
        doc_word_keys, term_freqs = np.unique(
            run_indices(words.counts) * vocab_size + words.codes, return_counts=True
        )
        sizes = np.bincount(doc_word_keys // vocab_size)
        return cls(
            relative_likelihoods.take(doc_word_keys % vocab_size, axis=1),
            term_freqs,
            sizes[sizes > 0],
        )

    def only(self, texts: np.ndarray) -> _WordLikelihoods:
        if texts.all():
            return self
        word_mask = np.repeat(texts, self.sizes)
        return _WordLikelihoods(
            self.likelihoods.compress(word_mask, axis=1),
            self.uses[word_mask],
            self.sizes[texts],
        )

    def total(self, per_word: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            per_word * self.uses, run_offsets(self.sizes)[:-1], axis=-1
        )

    def mixed(self, shares: np.ndarray) -> np.ndarray:
        return (self.likelihoods * np.repeat(shares, self.sizes, axis=1)).sum(axis=0)


def _estimate_shares(
    word_likelihoods: _WordLikelihoods, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each text's shares of its allowed languages with EM. Return the shares and log-likelihoods."""
    shares = allowed / allowed.sum(axis=0)
    active_indices = np.arange(len(word_likelihoods.sizes))
    active_words = word_likelihoods
    for _ in range(MAX_ITERATIONS):
        prev_shares = shares[:, active_indices]
        expected_counts = prev_shares * active_words.total(
            active_words.likelihoods / active_words.mixed(prev_shares)
        )
        shares[:, active_indices] = expected_counts / expected_counts.sum(axis=0)
        unconverged = (
            np.abs(shares[:, active_indices] - prev_shares).max(axis=0) > TOLERANCE
        )
        if not unconverged.any():
            break
        active_indices = active_indices[unconverged]
        active_words = active_words.only(unconverged)
    return shares, word_likelihoods.total(np.log(word_likelihoods.mixed(shares)))


def _select_languages(
    word_likelihoods: _WordLikelihoods, min_gain: float
) -> np.ndarray:
    """Fit each text's top-k languages for increasing k, and return the shares with the best penalised likelihood."""
    shape = (len(word_likelihoods.likelihoods), len(word_likelihoods.sizes))
    unconstrained_shares, upper_bound = _estimate_shares(
        word_likelihoods, np.ones(shape)
    )
    ranks = np.argsort(np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0)
    n_words = word_likelihoods.total(1)
    penalty = np.log1p(n_words) / 2 + min_gain * n_words

    best_shares = np.zeros(shape)
    best_scores = np.full(shape[1], -np.inf)
    for n_extra in range(shape[0]):
        can_improve = upper_bound - n_extra * penalty > best_scores
        if not can_improve.any():
            break
        shares, scores = _estimate_shares(
            word_likelihoods.only(can_improve), ranks[:, can_improve] <= n_extra
        )
        scores -= n_extra * penalty[can_improve]
        is_better = scores > best_scores[can_improve]
        improved = np.flatnonzero(can_improve)[is_better]
        best_shares[:, improved], best_scores[improved] = (
            shares[:, is_better],
            scores[is_better],
        )
    return best_shares


def _predict_languages(
    texts: pa.Array, model: LanguageModel, min_gain: float
) -> Columns:
    words = TokenizedTexts.of_letters(texts)
    labels = pa.array([UNDETERMINED, *model.languages])
    shares = np.zeros((len(texts), len(labels)))
    score = np.zeros(len(texts))
    if model.languages and (has_words := words.counts > 0).any():
        shares[has_words, 1:] = _select_languages(
            _WordLikelihoods.of(words, model), min_gain
        ).T
        score = (
            has_words
            * (shares.max(axis=1) * words.counts + 1 / len(model.languages))
            / (words.counts + 1)
        )
    is_present = shares > 0
    mixture = pa.MapArray.from_arrays(
        run_offsets(is_present.sum(axis=1)),
        labels.take(is_present.nonzero()[1]),
        shares[is_present],
    )
    return {
        "lang_pred": labels.take(shares.argmax(axis=1)),
        "score": score,
        "languages": mixture,
    }
