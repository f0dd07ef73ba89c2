"""Two interpolated Kneser-Ney bigram models, for ordinary and toxic text, that back off to pooled counts.

Each class has its own unigram, bigram and context counts. Models fitted on these counts alone differ mostly by
noise, which outweighs the few toxic words in a long text. Every count is therefore scaled to the combined size of
both classes and shrunk towards the pooled count:

    count = trust * class count / the class's share of all counts + (1 - trust) * pooled count

The shrinkage weight `trust` rises smoothly from near 0 to 1 with the evidence that the classes use the n-gram
differently.

The models are estimated in Spark, with multiple training sets sharing the same jobs. Model size determines whether
scoring uses a broadcast or a join, and never limits the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.text import as_column
from secweave.llm.frames import attach, text_or_empty, with_struct_fields
from secweave.llm.tasks import CHUNK_BYTES, Columns, flat_map_chunks, map_texts
from secweave.llm.words import TokenizedTexts, run_offsets, run_indices, run_sums
from secweave.operators.lookups import lookup
from secweave.session import create_local_df
from secweave.sources.scratch import IterationCheckpointer, materialize

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75

# Minimum document frequencies, overall and in toxic texts. An n-gram below both is handled by backoff.
LEAST_TEXTS, LEAST_TOXIC_TEXTS = 3, 2

# Prior log-odds against the classes using an n-gram differently: about 400 to 1.
# With balanced classes, ten texts from one class make a difference more likely than not.
TRUST_LOG_ODDS_PENALTY = 6.0

# Cap on an n-gram's effective sample size in texts, so that small differences never look certain.
MAX_EVIDENCE_TEXTS = 100

# Pseudo-count added to every text's length, so that a single word cannot dominate a very short text.
NEUTRAL_WORDS = 10

# Reserved word ids; all other words are 31-bit hashes. A bigram stores its context in the upper 32 of 64 bits.
RARE_WORD, TEXT_BOUNDARY = 0, 1
WORD_MASK = (1 << 32) - 1

_KEY = ["model", "expression"]
_COUNTS = [f"{name}_{measure}" for measure in ("uses", "texts") for name in CLASSES]


@dataclass(frozen=True)
class ToxicityModel:
    """Both class models as in-memory arrays. The last axis of each probability table is (ordinary, toxic).

    `words` and `pairs` are sorted unigram and bigram keys; the first word represents all rare words. `continuation`
    is each word's lower-order probability, `backoff` its backoff weight as a context, and `discounted` each
    bigram's discounted probability. `slope` and `intercept` convert a margin to log-odds.
    """

    words: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    discounted: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(word | context) for each bigram in both classes."""
        lower_order = (
            self.backoff[_lookup_indices(self.words, bigrams >> 32)]
            * self.continuation[_lookup_indices(self.words, bigrams & WORD_MASK)]
        )
        return self.discounted[_lookup_indices(self.pairs, bigrams)] + lower_order

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio of toxic to ordinary."""
        bigrams, sizes = _extract_bigrams(texts)
        codes, distinct = pd.factorize(bigrams)
        ordinary, toxic = self.probabilities(distinct).T
        return np.bincount(run_indices(sizes), np.log(toxic / ordinary)[codes]) / (
            sizes + NEUTRAL_WORDS
        )


@dataclass(frozen=True)
class StoredToxicityModel:
    """Models too large to broadcast, stored as each n-gram's additive weight in the log-likelihood ratio.

    Every word adds `rare_weight`, and in-vocabulary unigrams and bigrams also add their own weight. `frequent`
    holds the weights of the most frequent n-grams, sorted by key. `others` (`expression`, `weight`) holds the
    rest in scratch storage.
    """

    rare_weight: float
    frequent: pd.Series
    others: DataFrame
    slope: float = 0.0
    intercept: float = 0.0


type Model = ToxicityModel | StoredToxicityModel


class KneserNeyEstimates:
    """Models in scratch storage, each fitted on the examples (`text`, `is_toxic`) with its id in `model`.

    Ids start at 0. The models share Spark jobs but not counts. A model with no examples has an empty vocabulary.
    """

    def __init__(self, examples: DataFrame, n_models: int):
        model_filters = (F.col("model") == model_id for model_id in range(n_models))
        vocab_df, *self._sizes = IterationCheckpointer().store_counting(
            _pool_rare_words(_count(examples), n_models), *model_filters
        )
        unigrams, priors = _shrink_unigram_counts(vocab_df.where(~_is_bigram()))
        self._pairs = materialize(
            _shrink_bigram_counts(vocab_df.where(_is_bigram()), unigrams, priors)
        )
        self._words = materialize(
            _with_backoff(_with_continuation(unigrams), self._pairs)
        )

    def model(self, model_id: int, max_broadcast: int) -> Model:
        """Return one model for scoring. Models with more than `max_broadcast` n-grams stay in a DataFrame."""
        unigrams, bigrams = (
            df.where(F.col("model") == model_id).drop("model")
            for df in (self._words, self._pairs)
        )
        if self._sizes[model_id] > max_broadcast:
            return _build_stored_model(unigrams, bigrams, max_broadcast)
        return _collect_model(unigrams, bigrams)


def with_margin(docs: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Add the per-word log-likelihood ratio of toxic to ordinary, computed over the full `text`."""
    if isinstance(model, StoredToxicityModel):
        digest = F.unhex(F.sha2(text_or_empty(), 256).substr(1, 32))
        return attach(
            docs,
            digest,
            _compute_margins_by_join(
                docs.select(digest.alias("digest"), "text"), model, output_col
            ),
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result = map_texts(
        docs.sparkSession,
        lambda texts: {"margin": broadcast_model.value.margins(texts)},
        "margin double",
    )
    return docs.withColumn(output_col, result["margin"])


def _compute_margins_by_join(
    docs: DataFrame, model: StoredToxicityModel, output_col: str
) -> DataFrame:
    """Compute the margin per `digest`, using a broadcast for frequent n-grams and a salted join for the rest."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.frequent.index.to_numpy(), model.frequent.to_numpy())
    )
    rare_weight = model.rare_weight

    def score_frequent_ngrams(texts: pa.Array) -> Columns:
        (keys, weights), (bigrams, sizes) = broadcast_weights.value, _extract_bigrams(
            texts
        )
        ngrams = np.column_stack([bigrams, bigrams & WORD_MASK]).ravel()
        indices = _lookup_indices(keys, ngrams)
        return {
            "gap": np.bincount(run_indices(2 * sizes), weights[indices])
            + rare_weight * sizes,
            "length": sizes + NEUTRAL_WORDS,
            "others": pa.ListArray.from_arrays(
                run_offsets(run_sums(indices == 0, 2 * sizes)), ngrams[indices == 0]
            ),
        }

    schema = "gap double, length long, others array<long>"
    partial_scores = materialize(
        with_struct_fields(
            docs, map_texts(docs.sparkSession, score_frequent_ngrams, schema)
        ).drop("text")
    )
    remaining_ngrams = partial_scores.select(
        "digest", F.explode("others").alias("expression")
    )
    joined_df = lookup(remaining_ngrams, model.others, "expression", "inner").select(
        "digest", F.col("weight").alias("gap")
    )
    # Duplicate texts scale `gap` and `length` equally, so the ratio is unaffected.
    totals = _sum_by_key(["digest"], partial_scores.drop("others"), joined_df)
    return totals.select("digest", (F.col("gap") / F.col("length")).alias(output_col))


def _extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed bigrams, including those with boundary tokens, and the bigram count per text."""
    words = TokenizedTexts.of_letters(texts)
    word_ids = np.maximum(words.hashes() >> 33, TEXT_BOUNDARY + 1).astype(np.int64)
    sequence = np.insert(word_ids, np.cumsum(words.counts), TEXT_BOUNDARY)
    return np.roll(sequence, 1) << 32 | sequence, words.counts + 1


def _sum_by_key(key_cols: list[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column by key. Missing columns count as zero."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return union_df.groupBy(key_cols).agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in union_df.columns
            if name not in key_cols
        )
    )


def _aggregate_per_model(df: DataFrame, *aggregates: Column) -> dict[str, Column]:
    """Map each aggregate's name to an expression that looks up its value for the row's `model`."""
    totals = df.groupBy("model").agg(*aggregates)
    rows = sorted(totals.collect())
    return {
        name: F.get(F.lit([row[name] for row in rows]), "model")
        for name in totals.columns[1:]
    }


def _class_columns(measure: str) -> list[str]:
    """Return the per-class column names for a measure."""
    return [f"{name}_{measure}" for name in CLASSES]


def _sum_over_classes(measure: str) -> Column:
    return F.expr(" + ".join(_class_columns(measure)))


def _is_bigram() -> Column:
    return F.col("expression") > WORD_MASK


def _unpack_bigrams(bigrams: DataFrame) -> DataFrame:
    bigram = F.col("expression")
    return bigrams.withColumns(
        {"context": F.shiftright(bigram, 32), "word": bigram.bitwiseAND(WORD_MASK)}
    )


def _apply_discount(count: Column | str) -> Column:
    return F.greatest(as_column(count) - DISCOUNT, F.lit(0.0))


def _count(examples: DataFrame) -> DataFrame:
    """Count per-class occurrences and document frequency for each `model` and unigram or bigram (`expression`)."""

    def count_chunk(batch: pa.RecordBatch) -> Iterator[Columns]:
        for model in pc.unique(batch["model"]):
            for counts in count_ngrams(batch.filter(pc.equal(batch["model"], model))):
                yield {"model": pa.repeat(model, len(counts["expression"])), **counts}

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        bigrams, sizes = _extract_bigrams(batch["text"])
        doc_indices = run_indices(sizes)
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
        for ngrams in (bigrams, bigrams & WORD_MASK):
            # Sorting improves shuffle compression.
            codes, distinct = pd.factorize(ngrams, sort=True)
            posting_codes, posting_docs = np.divmod(
                pd.unique(codes * len(sizes) + doc_indices), len(sizes)
            )
            bin_indices = (
                2 * codes + is_toxic[doc_indices],
                2 * posting_codes + is_toxic[posting_docs],
            )
            term_freqs, doc_freqs = (
                np.bincount(bins, minlength=2 * len(distinct)).reshape(-1, 2).T
                for bins in bin_indices
            )
            yield {
                "expression": distinct,
                **dict(zip(_COUNTS, [*term_freqs, *doc_freqs])),
            }

    schema = ", ".join(
        ["model int", *(f"{name} long" for name in ("expression", *_COUNTS))]
    )
    return _sum_by_key(
        _KEY, flat_map_chunks(examples, count_chunk, schema, 2 * CHUNK_BYTES)
    )


def _pool_rare_words(counts: DataFrame, n_models: int) -> DataFrame:
    """Keep in-vocabulary unigrams and bigrams, and pool all other words into `RARE_WORD`.

    Every distinct bigram, rare or not, adds one to its word's `contexts`, the Kneser-Ney continuation count.
    Nothing else is retained for rare bigrams, which are the majority.
    """
    in_vocab = (_sum_over_classes("texts") >= LEAST_TEXTS) | (
        F.col("toxic_texts") >= LEAST_TOXIC_TEXTS
    )
    ngram = F.col("expression")
    is_rare_bigram = _is_bigram() & ~in_vocab
    word = ngram.bitwiseAND(WORD_MASK).alias("expression")
    context_flags = {
        "contexts": F.lit(True),
        **{f"{name}_contexts": F.col(f"{name}_uses") > 0 for name in CLASSES},
    }
    rekeyed_df = counts.select(
        "model",
        F.when(is_rare_bigram, word).otherwise(ngram).alias("expression"),
        *(F.when(~is_rare_bigram, F.col(name)).alias(name) for name in _COUNTS),
        *(
            (_is_bigram() & is_seen).cast("long").alias(name)
            for name, is_seen in context_flags.items()
        ),
    )
    aggregated_df = materialize(_sum_by_key(_KEY, rekeyed_df))

    bigrams = aggregated_df.where(_is_bigram())
    unigrams = _sum_by_key(
        _KEY,
        aggregated_df.where(~_is_bigram()),
        bigrams.select("model", word, *context_flags),
    )
    # A rare-word pseudo-count in both classes keeps every probability above zero.
    pseudo_counts = [1] * (len(unigrams.columns) - len(_KEY))
    smoothing_df = create_local_df(
        counts.sparkSession,
        [[model, RARE_WORD, *pseudo_counts] for model in range(n_models)],
        unigrams.schema,
    )
    pooled_df = unigrams.withColumn(
        "expression", F.when(in_vocab, ngram).otherwise(RARE_WORD)
    )
    return (
        _sum_by_key(_KEY, pooled_df, smoothing_df)
        .unionByName(bigrams)
        .withColumn("uses", _sum_over_classes("uses"))
    )


def _shrinkage_weight(expected_shares: dict[str, Column]) -> Column:
    """Estimate the probability that the class distribution of an n-gram's texts differs from `expected_shares`."""
    n_texts = _sum_over_classes("texts")
    log_ratios = (
        F.col(f"{name}_texts")
        * F.log(F.col(f"{name}_texts") / n_texts / expected_shares[name])
        for name in CLASSES
    )
    evidence = sum(map(F.zeroifnull, log_ratios)) / (1 + n_texts / MAX_EVIDENCE_TEXTS)
    # Keep the weight below 1 so that no expected share reaches 0.
    return 1 / (1 + F.exp(F.greatest(TRUST_LOG_ODDS_PENALTY - evidence, F.lit(-20.0))))


def _apply_shrinkage(class_estimate: Column, pooled_estimate: Column | float) -> Column:
    return F.col("trust") * class_estimate + (1 - F.col("trust")) * pooled_estimate


def _shrink_unigram_counts(unigrams: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return each word's shrunk `contexts`, text `share` and occurrence `scale` by class, and the class priors."""
    measures = {
        "texts": _sum_over_classes("texts"),
        "uses": F.col("uses"),
        "contexts": F.col("contexts"),
    }
    shares = (
        (F.sum(column) / F.sum(total)).alias(column)
        for name, total in measures.items()
        for column in _class_columns(name)
    )
    priors = _aggregate_per_model(unigrams, *shares)
    columns = {}
    for name in CLASSES:
        texts_col, uses_col, contexts_col = (
            f"{name}_{measure}" for measure in measures
        )
        columns[f"{name}_share"] = _apply_shrinkage(
            F.col(texts_col) / _sum_over_classes("texts"), priors[texts_col]
        )
        columns[f"{name}_scale"] = _apply_shrinkage(
            F.col(uses_col) / priors[uses_col] / F.col("uses"), 1.0
        )
        columns[contexts_col] = _apply_shrinkage(
            F.col(contexts_col) / priors[contexts_col], F.col("contexts")
        )
    weighted_df = unigrams.withColumn(
        "trust", _shrinkage_weight({name: priors[f"{name}_texts"] for name in CLASSES})
    )
    return (
        materialize(
            weighted_df.withColumns(columns).select(*_KEY, "uses", "contexts", *columns)
        ),
        priors,
    )


def _shrink_bigram_counts(
    bigrams: DataFrame, unigrams: DataFrame, priors: dict[str, Column]
) -> DataFrame:
    """Compute each bigram's shrunk `count` and discounted count (`kept`) per class.

    A bigram's prior is the class distribution of its word, so only deviations from that need evidence.
    """
    word_priors = unigrams.select(
        "model",
        F.col("expression").alias("word"),
        *_class_columns("share"),
        *_class_columns("scale"),
    )
    joined_df = lookup(
        _unpack_bigrams(bigrams), word_priors, ["model", "word"], stored=True
    )
    columns = {}
    for name in CLASSES:
        count = _apply_shrinkage(
            F.col(f"{name}_uses") / priors[f"{name}_uses"],
            F.col("uses") * F.col(f"{name}_scale"),
        )
        columns |= {f"{name}_count": count, f"{name}_kept": _apply_discount(count)}
    weighted_df = joined_df.withColumn(
        "trust", _shrinkage_weight({name: F.col(f"{name}_share") for name in CLASSES})
    )
    return weighted_df.withColumns(columns).select(*_KEY, "uses", *columns)


def _with_backoff(unigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Return each word's per-class `continuation`, plus its `total` count and `backoff` weight as a context."""
    context_counts = _unpack_bigrams(bigrams).select(
        "model", "context", "uses", *_class_columns("count"), *_class_columns("kept")
    )
    totals = _sum_by_key(
        _KEY,
        unigrams,
        context_counts.withColumnsRenamed(
            {"context": "expression", "uses": "pair_uses"}
        ),
    )
    columns = {}
    for name in CLASSES:
        rare_bigram_count = (F.col("uses") - F.col("pair_uses")) * F.col(
            f"{name}_scale"
        )
        total = F.greatest(F.col(f"{name}_count") + rare_bigram_count, F.lit(DISCOUNT))
        columns |= {
            f"{name}_total": total,
            f"{name}_backoff": 1 - F.col(f"{name}_kept") / total,
        }
    return totals.withColumns(columns).select(
        *_KEY, "uses", *_class_columns("continuation"), *columns
    )


def _with_continuation(unigrams: DataFrame) -> DataFrame:
    sums = _aggregate_per_model(
        unigrams,
        *(
            F.sum(column).alias(column)
            for column in ("contexts", *_class_columns("contexts"))
        ),
        *(
            F.sum(_apply_discount(f"{name}_contexts")).alias(f"{name}_kept")
            for name in CLASSES
        ),
    )
    for name in CLASSES:
        total = sums[f"{name}_contexts"]
        redistributed_mass = (
            (total - sums[f"{name}_kept"]) * F.col("contexts") / sums["contexts"]
        )
        unigrams = unigrams.withColumn(
            f"{name}_continuation",
            (_apply_discount(f"{name}_contexts") + redistributed_mass) / total,
        )
    return unigrams


def _collect_arrays(df: DataFrame, *column_groups: list[str]) -> list[np.ndarray]:
    """Collect the sorted n-gram keys and one matrix per column group, with rows in key order."""
    table = df.select(
        "expression", *(name for group in column_groups for name in group)
    ).toArrow()
    order = np.argsort(keys := _values(table["expression"]))
    return [
        keys[order],
        *(
            np.column_stack([_values(table[name])[order] for name in group])
            for group in column_groups
        ),
    ]


def _values(column: pa.ChunkedArray) -> np.ndarray:
    """Concatenate the chunks with NumPy, because Arrow's allocator would retain the memory afterwards."""
    return np.concatenate(
        [
            np.empty(0, column.type.to_pandas_dtype()),
            *(chunk.to_numpy() for chunk in column.chunks),
        ]
    )


def _collect_model(unigrams: DataFrame, bigrams: DataFrame) -> ToxicityModel:
    unigram_keys, continuation, backoff, totals = _collect_arrays(
        unigrams,
        _class_columns("continuation"),
        _class_columns("backoff"),
        _class_columns("total"),
    )
    sentinel_df = create_local_df(
        bigrams.sparkSession,
        [(RARE_WORD, 0.0, 0.0)],
        "expression long, ordinary double, toxic double",
    )
    bigram_keys, discounted = _collect_arrays(
        bigrams.select("expression", *_class_columns("kept")).union(sentinel_df),
        _class_columns("kept"),
    )
    discounted /= totals[np.searchsorted(unigram_keys, bigram_keys >> 32)]
    return ToxicityModel(unigram_keys, continuation, backoff, bigram_keys, discounted)


def _build_stored_model(
    unigrams: DataFrame, bigrams: DataFrame, max_broadcast: int
) -> StoredToxicityModel:
    # Each word is used once as a target and once as a context. An in-vocabulary bigram corrects its words' weights.
    lower_order = {
        name: F.col(f"{name}_backoff") * F.col(f"{name}_continuation")
        for name in CLASSES
    }
    ordinary, toxic = (F.log(lower_order[name]) for name in CLASSES)
    rare_weight = (
        unigrams.where(F.col("expression") == RARE_WORD)
        .select(toxic - ordinary)
        .first()[0]
    )
    weights = unigrams.select(
        "expression", "uses", (toxic - ordinary - rare_weight).alias("weight")
    )

    unpacked_df = _unpack_bigrams(bigrams)
    bigrams = lookup(
        unpacked_df,
        unigrams.select(
            "expression", *_class_columns("backoff"), *_class_columns("total")
        ),
        {"context": "expression"},
    )
    bigrams = lookup(
        bigrams,
        unigrams.select("expression", *_class_columns("continuation")),
        {"word": "expression"},
        origin=unpacked_df,
    )
    ordinary, toxic = (
        F.log1p(F.col(f"{name}_kept") / F.col(f"{name}_total") / lower_order[name])
        for name in CLASSES
    )
    weights = materialize(
        weights.union(bigrams.select("expression", "uses", toxic - ordinary))
    )

    # Fewer than n n-grams can each exceed 1/n of all occurrences, which bounds the broadcast size.
    is_frequent = (
        F.col("uses") / weights.agg(F.sum("uses")).first()[0] * max_broadcast > 1
    )
    is_frequent |= F.col("expression") == RARE_WORD
    keys, frequent_weights = _collect_arrays(weights.where(is_frequent), ["weight"])
    return StoredToxicityModel(
        rare_weight,
        pd.Series(frequent_weights[:, 0], keys),
        weights.where(~is_frequent).drop("uses"),
    )


def _lookup_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in `sorted_keys`, or 0 if it is missing."""
    codes, distinct = pd.factorize(query_keys, sort=True)
    indices = np.searchsorted(sorted_keys, distinct)
    return np.where(sorted_keys.take(indices, mode="clip") == distinct, indices, 0)[
        codes
    ]
