"""Tests for the longest-match automaton against a quadratic-time greedy reference implementation."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from secweave.llm.queries import PIECE_VOCABULARY, resolve_tokenizer_path
from secweave.llm.token_counts import UNTOKENIZABLE, PieceCounter, count_tokens
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    generate_words,
    make_documents_df,
)


def count_tokens_greedily(
    word: str, pieces: set[str], continuation_prefix: str = "##"
) -> int:
    count = 0
    while word:
        prefix = continuation_prefix if count else ""
        match_length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in pieces), 0
        )
        if not match_length:
            return UNTOKENIZABLE
        word, count = word[match_length:], count + 1
    return count


@given(
    st.sets(
        st.builds(
            str.__add__,
            st.sampled_from(["", "##"]),
            st.text("abé", min_size=1, max_size=4),
        ),
        max_size=25,
    ),
    st.lists(st.text("abé", min_size=1, max_size=12), min_size=1, max_size=20),
)
def test_counts_match_greedy_reference_for_any_vocabulary(pieces, words):
    counter = PieceCounter.from_word_pieces(pieces)
    assert list(map(counter.count, words)) == [
        count_tokens_greedily(word, pieces) for word in words
    ]


def test_sentencepiece_vocabulary_falls_back_to_bytes():
    model_path = resolve_tokenizer_path(PIECE_VOCABULARY)
    model = SentencePieceProcessor(model_file=model_path)
    counter = PieceCounter.from_sentencepiece(model_path)
    pieces = set(map(model.id_to_piece, range(len(model))))
    words = [
        *generate_words(random.Random(0), 2000),
        "Internationalization,",
        "überraschend",
    ]
    assert list(map(counter.count, words)) == [
        count_tokens_greedily(f"▁{word}", pieces, "") for word in words
    ]
    assert counter.count("\U000e0041") == 5


def test_counts_full_texts_and_edge_case_rows(spark):
    counter = PieceCounter.from_word_pieces(["un", "a", "##aff", "##able", "##a"])
    rows = [
        (None, "unaffable"),
        (1, None),
        (1, None),
        (2, " a\tunx\nunable "),
        (3, "a" * 200_000 + " un" * 100_000),
    ]
    counts_df = count_tokens(
        add_conflicting_columns(make_documents_df(spark, rows)), counter
    )
    expected = [(1, 3, 0), (0, 0, 0), (0, 0, 0), (3, 4, 1), (100_001, 300_000, 0)]
    assert collect_by_doc_id(counts_df, "n_words", "n_tokens", "n_unknown") == expected
    assert_conflicting_columns_preserved(counts_df)
    assert count_tokens(documents(spark, []), counter).isEmpty()
