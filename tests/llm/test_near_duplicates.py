"""Tests for SuperMinHash against a reference implementation, and for grouping against an all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from secweave.llm import near_duplicates
from secweave.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from secweave.llm.superminhash import GOLDEN_RATIO, LshBanding, compute_signatures
from secweave.llm.words import splitmix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    generate_words,
    make_documents_df,
)
from tests.support import to_multiset


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_near_duplicates(
    texts: list[str | None], width: int, threshold_percent: int
) -> list[tuple[int, int, bool]]:
    shingle_sets, component_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            component_ids[i] != component_ids[j]
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            min_label, max_label = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return [
        (len(shingle_sets[i]), label, label == i)
        for i, label in enumerate(component_ids)
    ]


def edited(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.random()}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def generate_near_duplicate_texts(rng: random.Random) -> list[str | None]:
    """Generate a large cluster around the threshold, a chain of edits, exact duplicates, unique texts and edge cases."""
    base_words, chain_words, texts = (
        generate_words(rng, 120),
        generate_words(rng, 120),
        [],
    )
    texts += [edited(base_words, rng.randrange(7), rng) for _ in range(150)]
    texts += [chain_words := edited(chain_words, 2, rng) for _ in range(40)]
    texts += [generate_words(rng, 30)] * 20 + [
        generate_words(rng, rng.randrange(1, 60)) for _ in range(40)
    ]
    all_texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "É",
        "é",
    ]
    return rng.sample(all_texts, len(all_texts))


def test_early_stopping_matches_full_permutation_signatures():
    def reference_signature(elements: np.ndarray, size: int) -> list[int]:
        signature = [2**64 - 1] * size
        for seed in elements.tolist():
            permutation = list(range(size))
            for rank in range(size):
                random_bits = int(
                    splitmix64(
                        np.array(
                            [(seed + (rank + 1) * GOLDEN_RATIO) % 2**64], np.uint64
                        )
                    )[0]
                )
                swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank << 32 | random_bits % 2**32
                )
        return signature

    hash_sets = [
        np.random.default_rng(n).integers(0, 2**64, n, np.uint64)
        for n in (0, 1, 2, 7, 40, 300)
    ]
    assert compute_signatures(hash_sets, 24).tolist() == [
        reference_signature(elements, 24) for elements in hash_sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(0, 2**64, (1500, 60), np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :45]), 128)
        == compute_signatures(list(unions[:, 15:]), 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_banding_maximizes_rows_per_band_within_false_negative_rate():
    assert LshBanding.for_threshold(0.85, 1e-5) == LshBanding(bands=36, rows=7)
    with pytest.raises(ValueError, match="No banding"):
        LshBanding.for_threshold(0.001, 1e-5)


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 12), (5, 80, 256)])
def test_groups_match_all_pairs_reference(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    texts = generate_near_duplicate_texts(random.Random(width))
    groups = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(width, percent / 100)
    )
    assert collect_by_doc_id(
        groups, "n_shingles", "component_id", "kept"
    ) == reference_near_duplicates(texts, width, percent)


def test_large_near_duplicate_group_scales_linearly_with_bounded_tiles(
    spark, monkeypatch
):
    rng = random.Random(0)
    original_compare = near_duplicates._compare
    tile_sizes = []

    def compare_spy(assignments_df, similarity):
        tile_sizes.extend(
            row["count"]
            for row in assignments_df.groupBy("block", "other_block").count().collect()
        )
        return original_compare(assignments_df, similarity)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    base_words = generate_words(rng, 150)
    # The documents with the lowest IDs share LSH buckets with the group but do not belong to it.
    texts = [edited(base_words, n_edits, rng) for n_edits in [6, 6] + [1] * 12_000]
    groups = group_near_duplicates(documents(spark, map(" ".join, texts)))
    assert to_multiset(groups, "component_id") == {(0,): 1, (1,): 1, (2,): 12_000}
    assert max(tile_sizes) < 2 * near_duplicates.BLOCK_DOCUMENTS and sum(
        tile_sizes
    ) < 4 * len(texts)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.85), SimilarityConfig(5, 0.8)]
)
def test_templated_pages_scale_linearly_without_false_negatives(
    spark, monkeypatch, similarity
):
    rng = random.Random(5)
    assignment_counts = []
    original_assign = near_duplicates._seats_across_blocks
    template = generate_words(rng, 160)

    def assign_spy(*args):
        assignments_df = original_assign(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(near_duplicates, "_seats_across_blocks", assign_spy)
    for n_pages in (2000, 4000):
        pages = [
            [*template, *(f"own{rng.random()}" for _ in range(30))]
            for _ in range(n_pages)
        ]
        near_duplicate_pages = [
            [*page[:-1], "changed"] for page in pages[: n_pages // 10]
        ]
        groups = group_near_duplicates(
            documents(spark, map(" ".join, pages + near_duplicate_pages)), similarity
        )
        assert collect_by_doc_id(groups, "component_id") == [
            *range(n_pages),
            *range(len(near_duplicate_pages)),
        ]
    assert 0 < assignment_counts[1] < 2.5 * assignment_counts[0] and assignment_counts[
        1
    ] <= 2 * len(near_duplicate_pages)


@pytest.mark.parametrize("n_ranked", [0, near_duplicates.MAX_RANKED_SHINGLES])
def test_rare_shingle_filter_has_no_false_negatives(spark, monkeypatch, n_ranked):
    monkeypatch.setattr(near_duplicates, "MAX_RANKED_SHINGLES", n_ranked)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 2)
    monkeypatch.setattr(near_duplicates, "FEW_BLOCKS", 0)
    texts = generate_near_duplicate_texts(random.Random(6))
    # Add pairs exactly at the similarity threshold, where one text is a prefix of the other.
    texts += (
        " ".join(f"p{pair}w{index}" for index in range(size))
        for pair in range(40)
        for size in (19, 22, 18)
    )
    groups = group_near_duplicates(documents(spark, texts), SimilarityConfig(3, 0.85))
    assert collect_by_doc_id(
        groups, "n_shingles", "component_id", "kept"
    ) == reference_near_duplicates(texts, 3, 85)


def test_similarity_uses_exact_threshold_and_full_text(spark, large_plans):
    words = [f"w{index}" for index in range(22)]
    long_doc_words = [f"long{index}" for index in range(60_000)]
    other_words = [word.upper() + "x" for word in words]
    texts = [
        words,
        words[:19],
        other_words,
        other_words[:18],
        long_doc_words,
        [*long_doc_words[:-9], "end"],
        long_doc_words[:30_000] + long_doc_words[:29_999:-1],
    ]
    groups = group_near_duplicates(
        documents(spark, map(" ".join, texts)), SimilarityConfig(3, 0.85)
    )
    assert collect_by_doc_id(groups, "component_id") == [0, 0, 2, 3, 4, 4, 6]


def test_deduplication_keeps_one_row_per_group_and_all_null_ids(spark):
    rows = [
        (-5, "a b c"),
        (-5, "a b c"),
        (2**62, "A b c"),
        (None, "a b c"),
        (None, "a b c"),
        (3, None),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        [(-5,), (None,), (None,), (3,), (4,)]
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
