"""Tests for language identification, using three synthetic languages."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from secweave.llm import language
from secweave.llm.language import fit_languages, identify_languages
from secweave.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    generate_words,
    make_documents_df,
)

SYLLABLES = {
    "north": "sch ung ein ber keit ach ü en te".split(),
    "south": "ción os ar mente ñ do la en te".split(),
    "east": "ка ни ов ст ра ло ть".split(),
}


def generate_text_in_language(lang: str, n_words: int, rng: random.Random) -> str:
    return " ".join(generate_words(rng, n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_text_in_language(lang, 80, rng))
        for lang, n_rows in zip(SYLLABLES, (200, 10, 30))
        for _ in range(n_rows)
    ]
    rows += [(None, "ignored"), ("north", None), ("wordless", "123")]
    return fit_languages(create_local_df(spark, rows, "lang string, text string"))


def test_classifies_held_out_texts_despite_class_imbalance(spark, model):
    rng = random.Random(1)
    labels = rng.choices(list(SYLLABLES), k=300)
    texts = [
        generate_text_in_language(lang, rng.randint(6, 200), rng).upper()
        for lang in labels
    ]
    actual = collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "languages"
    )
    assert model.languages == sorted(SYLLABLES)
    assert actual == [(lang, {lang: 1.0}) for lang in labels]


def test_mixture_is_estimated_from_the_whole_text(spark, model):
    rng = random.Random(2)
    word_counts = {"east": 10_000, "south": 30_000, "north": 60_000}
    mixed_text = " ".join(
        generate_text_in_language(lang, n_words, rng)
        for lang, n_words in word_counts.items()
    )
    text_with_foreign_word = generate_text_in_language("north", 2000, rng) + " кани"
    predictions_df = identify_languages(
        documents(spark, [mixed_text, text_with_foreign_word]), model
    )
    (dominant_lang, mixed_proportions), (_, monolingual_proportions) = (
        collect_by_doc_id(predictions_df, "lang_pred", "languages")
    )
    assert dominant_lang == "north" and mixed_proportions == pytest.approx(
        {"east": 0.1, "south": 0.3, "north": 0.6}, abs=0.02
    )
    assert monolingual_proportions == {"north": 1.0}


def test_confidence_increases_with_word_count(spark, model):
    short_text_score, long_text_score = collect_by_doc_id(
        identify_languages(documents(spark, ["schung", "schung " * 50]), model), "score"
    )
    assert 0.5 < short_text_score < long_text_score < 1


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 ?! \u0301"), (3, "日本語")]
    predictions_df = identify_languages(
        add_conflicting_columns(make_documents_df(spark, rows)), model
    )
    *undetermined, (unknown_script_lang, _) = collect_by_doc_id(
        predictions_df, "lang_pred", "score"
    )
    assert undetermined == [("und", 0.0)] * 4 and unknown_script_lang in SYLLABLES
    assert_conflicting_columns_preserved(predictions_df)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_tie_breaking_and_empty_model(spark):
    tied_model = fit_languages(
        create_local_df(
            spark,
            [("b", "same words"), ("a", "same words")],
            "lang string, text string",
        )
    )
    empty_model = fit_languages(create_local_df(spark, [], "lang string, text string"))
    docs = documents(spark, ["same"])
    assert [
        collect_by_doc_id(identify_languages(docs, fitted_model), "lang_pred")
        for fitted_model in (tied_model, empty_model)
    ] == [["a"], ["und"]]


def test_oversized_model_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 1 << 20)
    with pytest.raises(ValueError, match="too many values"):
        fit_languages(
            create_local_df(spark, [("a", "x"), ("b", "y")], "lang string, text string")
        )


def test_mixture_proportions_match_grid_search(spark, model):
    def compute_likelihoods(word: str) -> np.ndarray:
        word_bytes = f" {word} ".encode()
        max_ngram_length = language.MAX_NGRAM_LENGTH
        ngrams = (
            word_bytes[start : start + n]
            for n in range(1, max_ngram_length + 1)
            for start in range(len(word_bytes) - n + 1)
        )
        features = [
            int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 32 - language.FEATURE_BITS
            for ngram in ngrams
        ]
        scores = model.log_probabilities[:, features].sum(axis=1) / max_ngram_length
        return np.exp(scores - scores.max()) + language.MIN_RELATIVE_LIKELIHOOD

    rng = random.Random(11)
    segments_per_doc = (
        [
            generate_text_in_language(lang, rng.choice([0, 1, 25, 60]), rng)
            for lang in SYLLABLES
        ]
        for _ in range(30)
    )
    texts = [" ".join([*segments, "en"]) for segments in segments_per_doc]
    grid = (
        np.array(
            [
                (*pair, 100 - sum(pair))
                for pair in product(range(101), repeat=2)
                if sum(pair) <= 100
            ]
        )
        / 100
    )
    for text, actual in zip(
        texts,
        collect_by_doc_id(
            identify_languages(documents(spark, texts), model), "languages"
        ),
        strict=True,
    ):
        word_likelihoods = np.array(
            [compute_likelihoods(word) for word in text.split()]
        )
        penalty = np.log1p(len(word_likelihoods)) / 2 + 0.05 * len(word_likelihoods)
        expected = grid[
            np.argmax(
                np.log(grid @ word_likelihoods.T).sum(axis=1)
                - penalty * np.count_nonzero(grid, axis=1)
            )
        ]
        assert [actual.get(lang, 0) for lang in model.languages] == pytest.approx(
            expected, abs=0.02
        )
