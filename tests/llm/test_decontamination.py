"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from secweave.llm import decontamination
from secweave.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from secweave.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    generate_words,
    make_documents_df,
)
from tests.support import to_multiset


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(
    text: str | None, items: list[tuple[int, str | None]]
) -> tuple[int, int, list[int]]:
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("in_shares_of_colliding_hashes", [False, True])
def test_find_contamination_matches_brute_force_search(
    spark, monkeypatch, large_plans, in_shares_of_colliding_hashes
):
    if in_shares_of_colliding_hashes:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", 20)
        monkeypatch.setattr(
            decontamination, "_window_hash", lambda: F.xxhash64("window") % 30
        )
    rng = random.Random(0)
    passages = [generate_words(rng, n_words) for n_words in (2, 9, 10, 11, 30, 30)] + [
        ["Émile"]
    ]
    items = [
        *enumerate([*map(" ".join, passages), " ".join(passages[4][5:]), None, "?!"]),
        (0, " ".join(passages[0])),
    ]
    texts = [*EDGE_CASE_TEXTS, "émile", "ÉMILE"]
    for _ in range(150):
        excerpts = [
            rng.choice(passages)[rng.choice([0, 0, 1, 12]) :]
            + generate_words(rng, rng.randrange(3))
            for _ in range(3)
        ]
        mixed_case_words = (
            rng.choice([word, word.title()]) for excerpt in excerpts for word in excerpt
        )
        texts.append(
            "".join(word + rng.choice([" ", ",\n", "_"]) for word in mixed_case_words)
        )
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == [
        reference_contamination(text, items) for text in texts
    ]
    assert_no_python_udfs(result_df)


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    texts = [
        "Keep É: one, TWO three; keep! one two three",
        "one two",
        None,
        "x " * 200_000 + "two three four.",
    ]
    cleaned_df = cut_contamination(
        documents(spark, texts),
        benchmark(spark, [(1, "one two three four")]),
        window_words=3,
    )
    assert collect_by_doc_id(cleaned_df, "text") == [
        "Keep É: ; keep! ",
        "one two",
        None,
        "x " * 200_000 + ".",
    ]


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    rows = [
        (1, "the secret"),
        (1, "the secret"),
        (1, "clean"),
        (None, "the secret"),
        (None, "clean"),
        (2, None),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    benchmark_df = add_conflicting_columns(benchmark(spark, [(None, "The secret")]))
    assert to_multiset(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "text"
    ) == to_multiset([(1, "clean"), (None, "clean"), (2, None)])
    result_df = find_contamination(docs_df, benchmark_df)
    assert to_multiset(result_df, "text", "n_hit") == to_multiset(
        (text, 2 * (text == "the secret")) for _, text in rows
    )
    assert_conflicting_columns_preserved(result_df)


def test_empty_tables(spark):
    assert collect_by_doc_id(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [])),
        "contaminated",
    ) == [False]
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
