"""Test I-Match lexicons and fingerprints."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from secweave.llm import fingerprints
from secweave.llm.fingerprints import (
    NUM_SUBSETS,
    add_fingerprints,
    build_lexicon,
    likeness,
)
from secweave.session import create_local_df
from secweave.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    generate_words,
    spark_xxhash64,
    make_documents_df,
)

TEXTS = [
    " ".join(["the", *generate_words(random.Random(seed), 300)]) for seed in range(200)
]
DOCUMENT_FREQUENCIES = Counter(term for text in TEXTS for term in set(text.split()))
MID_FREQUENCY_TERMS = {
    term for term, count in DOCUMENT_FREQUENCIES.items() if 2 <= count <= len(TEXTS) / 5
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS))


def compute_similarities(spark, lexicon, pairs) -> list[float]:
    pairs_df = create_local_df(
        spark,
        ((i, *pair) for i, pair in enumerate(pairs)),
        "doc_id long, one string, other string",
    )
    fingerprinted_df = add_fingerprints(
        add_fingerprints(pairs_df, lexicon, "one", "one"), lexicon, "other", "other"
    )
    return collect_by_doc_id(
        fingerprinted_df.withColumn("likeness", likeness(F.col("one"), F.col("other"))),
        "likeness",
    )


def test_lexicon_contains_terms_within_idf_range(spark, lexicon):
    assert lexicon.size == len(MID_FREQUENCY_TERMS)
    narrow_lexicon = build_lexicon(
        documents(spark, TEXTS), (math.log(10), math.log(20))
    )
    assert narrow_lexicon.size == sum(
        10 <= count <= 20 for count in DOCUMENT_FREQUENCIES.values()
    )


def test_fingerprint_depends_only_on_distinct_lexicon_terms(spark, lexicon):
    text = TEXTS[0]
    lexicon_terms = sorted(MID_FREQUENCY_TERMS.intersection(text.split()))
    variants = [
        " ".join(lexicon_terms),
        f"{text.upper()}, {text}!",
        f"{text} the typoo",
        " ".join(lexicon_terms[1:]),
    ]
    *same_terms_scores, missing_term_score = compute_similarities(
        spark, lexicon, [(text, variant) for variant in variants]
    )
    assert same_terms_scores == [1.0] * 3 and 0.8 < missing_term_score < 1


def test_subsets_partition_terms_and_shrink_geometrically(spark, lexicon):
    term_fingerprints = collect_by_doc_id(
        add_fingerprints(documents(spark, sorted(MID_FREQUENCY_TERMS)), lexicon),
        "fingerprint",
    )
    subsets_per_term = [
        [
            subset
            for subset, signature in enumerate(fingerprint.split(":")[1:])
            if signature
        ]
        for fingerprint in term_fingerprints
    ]
    subset_sizes = Counter(subset for (subset,) in subsets_per_term)
    for first_subset in (1, 4, 12, NUM_SUBSETS - 1):
        fraction = sum(
            subset_sizes[subset] for subset in range(first_subset, NUM_SUBSETS)
        ) / len(MID_FREQUENCY_TERMS)
        assert fraction == pytest.approx(
            fingerprints.SUBSET_SHRINK_FACTOR**first_subset, abs=0.02
        )


def test_near_duplicates_score_higher_than_unrelated_texts(spark, lexicon):
    pairs = list(zip(TEXTS, TEXTS[1:]))
    edited_scores = compute_similarities(
        spark,
        lexicon,
        [
            (text, text[: len(text) * 3 // 4] + other_text[:300])
            for text, other_text in pairs
        ],
    )
    unrelated_scores = compute_similarities(spark, lexicon, pairs)
    assert sum(
        edited > unrelated for edited, unrelated in zip(edited_scores, unrelated_scores)
    ) > 0.97 * len(pairs)


def test_distinguishes_texts_without_lexicon_terms(spark, lexicon):
    pairs = [
        ("qqq", "zzz"),
        ("qqq", "QQQ"),
        (None, ""),
        ("qqq", ""),
        ("x " * 200_000 + "y", "x"),
    ]
    *short_text_scores, long_text_score = compute_similarities(spark, lexicon, pairs)
    assert short_text_scores == [0.0, 1.0, 1.0, 0.0] and long_text_score < 1


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(
    spark, lexicon, monkeypatch, large_plans
):
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark,
            [
                (None, TEXTS[0]),
                (0, TEXTS[0]),
                *enumerate([*TEXTS[:20], *EDGE_CASE_TEXTS]),
            ],
        )
    )
    broadcast_fingerprints = collect_by_doc_id(
        add_fingerprints(docs_df, lexicon), "fingerprint"
    )
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    joined_df = add_fingerprints(docs_df, lexicon)
    assert (
        collect_by_doc_id(joined_df, "fingerprint") == broadcast_fingerprints
        and len(set(broadcast_fingerprints[:3])) == 1
    )
    assert all(
        fingerprint.count(":") == NUM_SUBSETS for fingerprint in broadcast_fingerprints
    )
    assert_conflicting_columns_preserved(joined_df)


def test_fingerprinting_needs_no_shuffle_or_lexicon_join(spark, lexicon):
    fingerprinted_df = add_fingerprints(materialize(documents(spark, TEXTS)), lexicon)
    plan = fingerprinted_df._jdf.queryExecution().optimizedPlan()
    assert (plan.nodeName(), plan.child().nodeName()) == ("Project", "LogicalRelation")
    assert_no_python_udfs(fingerprinted_df)


def test_empty_corpus_has_an_empty_lexicon(spark):
    empty_lexicon = build_lexicon(documents(spark, []))
    assert (
        empty_lexicon.size == 0
        and add_fingerprints(documents(spark, []), empty_lexicon).isEmpty()
    )
    assert compute_similarities(spark, empty_lexicon, [("a b", "b a")]) == [1.0]


def test_fingerprints_match_per_subset_reference(spark):
    def compute_signature(term_hashes) -> str:
        return (
            f"{spark_xxhash64(*sorted(term_hashes, reverse=True)) % 2**64:016x}"
            if term_hashes
            else ""
        )

    expected, docs_df = [], documents(spark, TEXTS)
    for text in TEXTS:
        term_hashes = [
            spark_xxhash64(term.encode()) & fingerprints.MAX_TERM_HASH
            for term in MID_FREQUENCY_TERMS.intersection(text.split())
        ]
        subsets = (
            [term_hash for term_hash in term_hashes if low < term_hash < high]
            for high, low in pairwise(fingerprints.SUBSET_BOUNDARIES)
        )
        expected.append(
            ":".join(
                [
                    compute_signature(term_hashes + fingerprints.SUBSET_BOUNDARIES),
                    *(compute_signature(subset)[:8] for subset in subsets),
                ]
            )
        )
    assert (
        collect_by_doc_id(
            add_fingerprints(docs_df, build_lexicon(docs_df)), "fingerprint"
        )
        == expected
    )
