"""Tests for toxicity models. The "toxic" words and phrase are nonsense made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from secweave.llm import toxicity
from secweave.llm.kneser_ney import KneserNeyEstimates, with_margin
from secweave.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from secweave.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    generate_words,
    make_documents_df,
)

INSULTS = ["grobnik", "snarfle", "wuzzock"]

# Each word is harmless on its own and equally frequent in non-toxic texts.
TOXIC_PHRASE = ("purple", "walrus")


def generate_text_for_label(
    is_toxic: bool,
    rng: random.Random,
    n_words: int = 80,
    marks: list[str] | None = None,
) -> str:
    words = generate_words(rng, n_words)
    for _ in range(n_words // 40):
        term = rng.choice(marks or [*INSULTS, " ".join(TOXIC_PHRASE)])
        for word in [term] if is_toxic else TOXIC_PHRASE if " " in term else []:
            words.insert(rng.randrange(len(words)), word if is_toxic else f"{word} ba")
    return " ".join(words)


def labelled(spark, labels):
    return create_local_df(spark, enumerate(labels), "doc_id long, toxic int")


def make_training_set(rng: random.Random) -> tuple[list[str], list[int]]:
    labels = [int(index % 8 == 0) for index in range(800)]
    return [generate_text_for_label(label, rng) for label in labels], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_training_set(random.Random(0))
    return fit_toxicity(
        add_conflicting_columns(documents(spark, [*texts, None, "unlabelled"])),
        labelled(spark, [*labels, 0, None]),
    )


def test_classifies_held_out_texts_accurately(spark, model):
    rng = random.Random(1)
    true_labels = [index % 2 for index in range(400)]
    texts = [
        generate_text_for_label(label, rng, rng.choice([40, 80, 400]))
        for label in true_labels
    ]
    assert (
        np.mean(
            np.equal(
                collect_by_doc_id(
                    score_toxicity(documents(spark, texts), model), "predicted"
                ),
                true_labels,
            )
        )
        > 0.98
    )


def reference_log_likelihoods(
    examples: list[str], labels: list[int], target_label: int, texts: list[str]
) -> list[float]:
    """Return each text's log-likelihood under a pure-Python bigram model of one class. `None` is the rare-word token."""
    (term_freqs, doc_freqs, context_counts), pooled_context_counts = (
        defaultdict(Counter) for _ in range(3)
    ), Counter()
    for text, label in zip(examples, labels):
        bigrams = list(pairwise(["", *text.split(), ""]))
        for ngram, count in Counter(bigrams + [word for _, word in bigrams]).items():
            term_freqs[ngram][label] += count
            doc_freqs[ngram][label] += 1
    vocabulary = {
        ngram
        for ngram, doc_freq in doc_freqs.items()
        if doc_freq.total() >= 3 or doc_freq[1] >= 2
    }
    for ngram in list(term_freqs):
        if isinstance(ngram, tuple):
            word = ngram[1] if ngram[1] in vocabulary else None
            pooled_context_counts[word] += 1
            context_counts[word].update(set(term_freqs[ngram]))
        elif ngram not in vocabulary:
            term_freqs[None] += term_freqs[ngram]
            doc_freqs[None] += doc_freqs[ngram]
    pooled_context_counts[None] += 1
    for counts in (term_freqs, doc_freqs, context_counts):
        counts[None].update([0, 1])
    words = [None, *(ngram for ngram in vocabulary if isinstance(ngram, str))]

    def compute_prior(counts, label):
        return sum(counts[word][label] for word in words) / sum(
            counts[word].total() for word in words
        )

    def compute_evidence_weight(doc_freq, expected_shares):
        evidence = sum(
            count * math.log(count / doc_freq.total() / expected_shares[label])
            for label, count in doc_freq.items()
        )
        return 1 / (1 + math.exp(max(6 - evidence / (1 + doc_freq.total() / 100), -20)))

    doc_priors = [compute_prior(doc_freqs, label) for label in (0, 1)]
    term_prior = compute_prior(term_freqs, target_label)
    context_prior = (
        sum(context_counts[word][target_label] for word in words)
        / pooled_context_counts.total()
    )
    class_shares = {}
    scale = {}
    continuation_counts = {}
    bigram_counts = defaultdict(dict)
    for word in words:
        doc_freq, weight = doc_freqs[word], compute_evidence_weight(
            doc_freqs[word], doc_priors
        )
        class_shares[word] = [
            weight * doc_freq[label] / doc_freq.total()
            + (1 - weight) * doc_priors[label]
            for label in (0, 1)
        ]
        scale[word] = (
            weight
            * term_freqs[word][target_label]
            / term_prior
            / term_freqs[word].total()
            + 1
            - weight
        )
        continuation_counts[word] = (
            weight * context_counts[word][target_label] / context_prior
            + (1 - weight) * pooled_context_counts[word]
        )
    for context, word in vocabulary.difference(words):
        term_freq, weight = term_freqs[context, word], compute_evidence_weight(
            doc_freqs[context, word], class_shares[word]
        )
        bigram_counts[context][word] = (
            weight * term_freq[target_label] / term_prior
            + (1 - weight) * term_freq.total() * scale[word]
        )
    continuation_total = sum(continuation_counts.values())
    discount_mass = sum(min(count, 0.75) for count in continuation_counts.values())

    def compute_probability(context, word):
        continuation_prob = (
            max(continuation_counts[word] - 0.75, 0)
            + discount_mass
            * pooled_context_counts[word]
            / pooled_context_counts.total()
        ) / continuation_total
        discounted_counts = {
            next_word: max(count - 0.75, 0)
            for next_word, count in bigram_counts[context].items()
        }
        rare_bigram_count = term_freqs[context].total() - sum(
            term_freqs[context, next_word].total() for next_word in discounted_counts
        )
        total = max(
            sum(bigram_counts[context].values()) + rare_bigram_count * scale[context],
            0.75,
        )
        return (
            discounted_counts.get(word, 0)
            + (total - sum(discounted_counts.values())) * continuation_prob
        ) / total

    sequences = (
        [word if word in vocabulary else None for word in ["", *text.split(), ""]]
        for text in texts
    )
    return [
        sum(math.log(compute_probability(*bigram)) for bigram in pairwise(sequence))
        for sequence in sequences
    ]


def test_margins_match_reference_kneser_ney_models(spark, model):
    examples, labels = make_training_set(random.Random(0))
    texts = [
        *examples[:20],
        *make_training_set(random.Random(9))[0][:40],
        "",
        "never heard of",
    ]
    non_toxic_loglik, toxic_loglik = (
        reference_log_likelihoods([*examples, ""], [*labels, 0], label, texts)
        for label in (0, 1)
    )
    expected = np.subtract(toxic_loglik, non_toxic_loglik) / [
        len(text.split()) + 11 for text in texts
    ]
    assert collect_by_doc_id(
        score_toxicity(documents(spark, texts), model), "margin"
    ) == pytest.approx(expected, abs=1e-7)


def test_jointly_estimated_models_do_not_share_counts(spark):
    training_sets = [
        [part[:200] for part in make_training_set(random.Random(seed))]
        for seed in (11, 12)
    ]
    rows = [
        (model_id, text, bool(label))
        for model_id, training_set in enumerate(training_sets)
        for text, label in zip(*training_set)
    ]
    estimates = KneserNeyEstimates(
        create_local_df(
            spark, rows, "model int, text string, is_toxic boolean"
        ).coalesce(1),
        3,
    )
    texts = [*training_sets[0][0][:10], *training_sets[1][0][:10], "never heard of"]
    *trained_margins, untrained_margins = (
        collect_by_doc_id(
            with_margin(
                documents(spark, texts),
                estimates.model(model_id, toxicity.MAX_BROADCAST),
                "margin",
            ),
            "margin",
        )
        for model_id in range(3)
    )
    for margins, (examples, labels) in zip(trained_margins, training_sets, strict=True):
        non_toxic_loglik, toxic_loglik = (
            reference_log_likelihoods(examples, labels, label, texts)
            for label in (0, 1)
        )
        expected = np.subtract(toxic_loglik, non_toxic_loglik) / [
            len(text.split()) + 11 for text in texts
        ]
        assert margins == pytest.approx(expected, abs=1e-7)
    assert untrained_margins == pytest.approx([0] * len(texts))


def test_fits_with_ten_examples_per_class(spark):
    rng, labels = random.Random(10), [0, 1] * 10
    texts = [
        " ".join(
            rng.sample(
                [*generate_words(rng, 30), *["grobnik"] * 5 * label], 30 + 5 * label
            )
        )
        for label in labels * 2
    ]
    fitted_model = fit_toxicity(documents(spark, texts), labelled(spark, labels))
    assert collect_by_doc_id(
        score_toxicity(documents(spark, [*texts, "grobnik"]), fitted_model), "predicted"
    ) == [*labels * 2, 1]


def test_threshold_is_inclusive_and_scoring_overwrites_existing_output_columns(
    spark, model
):
    docs_df = documents(spark, ["ba grobnik be"]).withColumns(
        dict.fromkeys(["margin", "score", "predicted"], F.lit("x"))
    )
    (score,) = collect_by_doc_id(score_toxicity(docs_df, model), "score")
    assert (
        collect_by_doc_id(score_toxicity(docs_df, model, score), "predicted") == [1]
        and drop_toxic(docs_df, model, score).isEmpty()
    )
    assert (
        drop_toxic(docs_df, model, math.nextafter(score, 2)).collect()
        == docs_df.collect()
    )


def test_exact_duplicates_of_long_example_are_removed_without_similarity_check(
    spark, monkeypatch
):
    monkeypatch.setattr(
        toxicity, "_is_copy", lambda _: F.raise_error("first_text").cast("boolean")
    )
    duplicates_df = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("ba be do "), 2000).alias("text")
    )
    labels_df = toxicity._sample_labels(
        duplicates_df.withColumn("toxic", F.lit(1)), toxicity.MAX_EXAMPLES
    )
    assert collect_by_doc_id(
        toxicity._deduplicate_examples(duplicates_df.union(duplicates_df), labels_df),
        "doc_id",
    ) == [0]


def test_detects_toxic_phrase_made_of_harmless_words(spark, model):
    texts = [
        generate_text_for_label(label, random.Random(2), marks=[" ".join(TOXIC_PHRASE)])
        for label in (0, 1)
    ]
    assert collect_by_doc_id(
        score_toxicity(documents(spark, texts), model), "predicted"
    ) == [0, 1]


def test_conditional_probabilities_are_positive_and_sum_to_one(model):
    for context in [*model.words[:40], *model.pairs[-20:] >> 32]:
        probabilities = model.probabilities(context << 32 | model.words)
        assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_margin_is_length_normalized_and_covers_full_text(spark, model):
    rng = random.Random(3)
    toxic_text = generate_text_for_label(True, rng, 800)
    clean_prefix = generate_text_for_label(False, rng, 40_000)
    texts = [
        toxic_text,
        f"{toxic_text} " * 50,
        clean_prefix,
        clean_prefix + " grobnik ba" * 2000,
    ]
    scored_df = score_toxicity(documents(spark, texts), model)
    (
        (single_margin, _),
        (repeated_margin, _),
        (_, clean_prediction),
        (_, toxic_suffix_prediction),
    ) = collect_by_doc_id(scored_df, "margin", "predicted")
    assert repeated_margin == pytest.approx(single_margin, rel=0.05) and (
        clean_prediction,
        toxic_suffix_prediction,
    ) == (0, 1)


def test_near_duplicate_toxic_examples_do_not_bias_harmless_words(spark):
    rng = random.Random(4)
    (texts, labels), harmless_text = make_training_set(rng), " ".join(
        f"plain{word}" for word in generate_words(rng, 80)
    )
    near_duplicates = [
        f"{harmless_text} grobnik snarfle {rng.choice(generate_words(rng, 9))}"
        for _ in range(400)
    ]
    fitted_model = fit_toxicity(
        documents(spark, texts + near_duplicates),
        labelled(spark, labels + [1] * 400),
        max_examples=1000,
    )
    assert collect_by_doc_id(
        score_toxicity(
            documents(spark, [harmless_text, near_duplicates[0]]), fitted_model
        ),
        "predicted",
    ) == [0, 1]


def test_examples_sharing_only_a_passage_are_not_duplicates(spark, either_plan):
    rng = random.Random(8)
    passage = generate_words(rng, 60)
    overlapping_texts = [
        " ".join(passage + generate_words(rng, 25)) for _ in range(100)
    ]
    unrelated_texts = [" ".join(generate_words(rng, 80)) for _ in range(2)]
    texts = [
        *overlapping_texts,
        unrelated_texts[0],
        None,
        *overlapping_texts,
        f"{unrelated_texts[0]} ba",
        "",
        overlapping_texts[0],
        overlapping_texts[1],
    ]
    # The last two are also duplicates, but one has a different label and the other shares its doc_id with a second text.
    docs_df = make_documents_df(spark, [*enumerate(texts), (205, unrelated_texts[1])])
    labels_df = labelled(spark, [1] * 204 + [0, 1])
    deduplicated_df = toxicity._deduplicate_examples(
        docs_df, toxicity._sample_labels(labels_df, toxicity.MAX_EXAMPLES)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        *range(102),
        204,
        205,
    ]


def test_learns_rare_word_from_long_examples(spark):
    rng = random.Random(5)
    texts, labels = make_training_set(rng)
    # Digits are not tokenized as words, so they only add 21 MB of padding to the class.
    padded_texts = [
        f"{generate_text_for_label(True, rng, marks=['blorptang'])} {'7' * 3_000_000}"
        for _ in range(7)
    ]
    fitted_model = fit_toxicity(
        documents(spark, texts + padded_texts), labelled(spark, labels + [1] * 7)
    )
    unseen_df = documents(
        spark, ["ba blorptang be blorptang do", "ba unheard be unheard do"]
    )
    assert collect_by_doc_id(score_toxicity(unseen_df, fitted_model), "predicted") == [
        1,
        0,
    ]


def test_learns_discriminative_ngrams_with_low_document_frequency(spark):
    rng = random.Random(6)
    texts = [
        generate_text_for_label(False, rng, marks=[" ".join(TOXIC_PHRASE)])
        for _ in range(400)
    ]
    texts += [
        " ".join(
            [
                *generate_words(rng, 40),
                "blorptang",
                *generate_words(rng, 20),
                *TOXIC_PHRASE,
                *generate_words(rng, 20),
            ]
        )
        for _ in range(2)
    ]
    fitted_model = fit_toxicity(
        documents(spark, texts), labelled(spark, [0] * 400 + [1] * 2)
    )
    unseen_df = documents(
        spark, ["blorptang", "unheard", "purple walrus", "walrus purple"]
    )
    word_margin, unknown_margin, phrase_margin, reversed_phrase_margin = (
        collect_by_doc_id(score_toxicity(unseen_df, fitted_model), "margin")
    )
    assert (
        word_margin > unknown_margin + 0.1
        and phrase_margin > reversed_phrase_margin + 0.1
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_model_too_large_to_broadcast_gives_the_same_scores(
    spark, model, large_plans, max_broadcast
):
    texts, labels = make_training_set(random.Random(0))
    stored_model = fit_toxicity(
        documents(spark, [*texts, None]),
        labelled(spark, [*labels, 0]),
        max_broadcast=max_broadcast,
    )
    assert len(stored_model.frequent) <= max_broadcast + 1
    assert (
        len(stored_model.frequent) + stored_model.others.count()
        == len(model.words) + len(model.pairs) - 1
    )

    unseen_texts = make_training_set(random.Random(7))[0][:40]
    rows = [
        (None, "grobnik ba"),
        *enumerate([*texts[:40], *unseen_texts, *unseen_texts, *EDGE_CASE_TEXTS]),
        (0, "ba be"),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    join_results, broadcast_results = (
        score_toxicity(docs_df, scoring_model).sort("doc_id", "text").collect()
        for scoring_model in (stored_model, model)
    )
    assert [row[:-3] for row in join_results] == [row[:-3] for row in broadcast_results]
    assert np.array([row[-3:] for row in join_results]) == pytest.approx(
        np.array([row[-3:] for row in broadcast_results]), abs=1e-9
    )
    assert drop_toxic(docs_df, stored_model).sort("doc_id", "text").collect() == [
        row[:-3] for row in broadcast_results if not row.predicted
    ]
    assert drop_toxic(documents(spark, []), stored_model).isEmpty()


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark,
            [
                (None, "ba"),
                (0, None),
                *enumerate(EDGE_CASE_TEXTS),
                (99, "grobnik ba wuzzock"),
            ],
        )
    )
    assert all(
        0 <= score <= 1
        for score in collect_by_doc_id(score_toxicity(docs_df, model), "score")
    )
    assert collect_by_doc_id(drop_toxic(docs_df, model), "text") == [
        "ba",
        None,
        *EDGE_CASE_TEXTS,
    ]
    assert_conflicting_columns_preserved(score_toxicity(docs_df, model))
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [0, 0, 0]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, ["ba be do", "ba be grobnik", "ba be"])
    scores = collect_by_doc_id(
        score_toxicity(docs_df, fit_toxicity(docs_df, labelled(spark, labels))), "score"
    )
    assert scores == pytest.approx([scores[0]] * 3) and scores[0] <= 0.5
