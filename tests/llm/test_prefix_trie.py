"""Tests for the prefix trie against a brute-force enumeration of prefixes. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from secweave.llm.prefix_trie import build_prefix_trie
from secweave.llm.trie_forest import NAME, NODE, TOTALS, Forest, PartialNode
from secweave.session import create_local_df, temporary_settings
from tests.llm.corpus import add_conflicting_columns
from tests.llm.tries import NODE_COLUMNS, build_reference_trie
from tests.support import to_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SAMPLE_TURNS = [
    ("user", "hi"),
    ("user", "héllo"),
    ("assistant", "hi"),
    ("", ""),
    ("use", "rhi"),
]


def make_trie(spark, conversations: dict[int, list[tuple]], **options):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids = create_local_df(
        spark, ([conv_id] for conv_id in conversations), "conv_id long"
    )
    return build_prefix_trie(
        create_local_df(spark, rows, TURNS_SCHEMA), conv_ids, **options
    )


def encode_trie_path(word: str) -> bytes:
    return b"".join(letter.encode() * 16 + (1).to_bytes(4) for letter in word)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("abc", max_size=5), min_size=1, max_size=40),
    st.integers(1, 12),
    st.integers(1, 5),
)
def test_merged_forests_match_reference_regardless_of_partition_boundaries(
    words, range_size, block_size
):
    rows, merged_forest = [], Forest()
    for partition in batched(
        sorted((encode_trie_path(word), conv_id) for conv_id, word in enumerate(words)),
        range_size,
    ):
        forest = Forest()
        for block in batched(partition, block_size):
            rows += forest.add_conversations(*zip(*block))
        partial_nodes = [
            PartialNode(*(record[name] for name in ("path", "conv_id", *TOTALS)), True)
            for record in forest.contract()
        ]
        assert len(partial_nodes) <= 2 * 5 + 3
        rows += merged_forest.add(partial_nodes)
    rows += merged_forest.finish()

    conv_id_by_parent_name = {
        row["parent_name"]: row["conv_id"] for row in rows if row["kind"] == NAME
    }
    actual = to_multiset(
        (
            row["conv_id"],
            row["depth"],
            conv_id_by_parent_name.get(row.get("parent_name"), row["parent_conv_id"]),
            *map(row.get, TOTALS),
        )
        for row in rows
        if row["kind"] == NODE
    )
    expected = build_reference_trie(
        {
            conv_id: [("", letter) for letter in word]
            for conv_id, word in enumerate(words)
        }
    )
    assert actual == to_multiset(node[:-1] for node in expected)


def test_small_trie_matches_hand_computed_result(spark):
    hello = ("user", "héllo")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    trie = make_trie(
        spark, {4: [hello, yes], 2: [hello, no], 7: [hello, yes], 9: [hello], 1: []}
    )
    assert to_multiset(trie.with_turns(), *NODE_COLUMNS[:-1], "text") == to_multiset(
        [
            (1, 0, None, 5, 1, 2, 21, None),
            (2, 1, 1, 4, 2, 2, 21, "héllo"),
            (2, 2, 2, 1, 0, 1, 0, "no"),
            (4, 2, 2, 2, 0, 1, 3, "yes"),
        ]
    )
    assert to_multiset(trie.ends) == to_multiset(
        [(1, 1, 0), (9, 2, 1), (2, 2, 2), (4, 4, 2), (7, 4, 2)]
    )


def test_trie_matches_reference_with_skew_and_multiple_merge_passes(
    spark, either_plan, many_partitions
):
    rng = random.Random(1)
    conversations = {
        conv_id: rng.choices(SAMPLE_TURNS, k=rng.randint(0, 6))
        for conv_id in range(-200, 1300)
    }
    conversations |= dict.fromkeys(range(-200, 1300, 3), SAMPLE_TURNS[:3])
    conversations |= {
        2000: SAMPLE_TURNS * 150,
        2001: SAMPLE_TURNS * 140,
        2002: [("user", "long " * 500_000)],
    }
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = to_multiset(
            make_trie(spark, conversations, fan_in=3).with_end_digests(), *NODE_COLUMNS
        )
    assert actual == to_multiset(build_reference_trie(conversations))


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, None, "first"),
        (1, -5, "user", None),
        (2, 3, "", "first"),
        (2, 4, "user", ""),
    ]
    rows += [(None, 0, "a", "b"), (3, 0, "user", "again"), (3, 0, "user", "again")]
    tied_rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in {4: "xy", 5: "yx"}.items()
        for text in texts
    ]
    turns = add_conflicting_columns(
        create_local_df(spark, rows + tied_rows, TURNS_SCHEMA)
    ).withColumns({"depth": F.lit(9), "turn_key": F.lit(9)})
    normalized_turns = [("", "first"), ("user", "")]
    sorted_tied_turns = [("user", "x"), ("user", "y")]
    expected = {
        1: normalized_turns,
        2: normalized_turns,
        3: [("user", "again")] * 2,
        4: sorted_tied_turns,
        5: sorted_tied_turns,
    }
    assert to_multiset(
        build_prefix_trie(turns).with_end_digests(), *NODE_COLUMNS
    ) == to_multiset(build_reference_trie(expected))


def test_turns_can_be_weighted_by_token_count(spark):
    conversations = dict.fromkeys(range(3), [("user", "one two three four")])
    trie = make_trie(spark, conversations, weight=F.size(F.split("text", " ")))
    assert to_multiset(trie.nodes, "depth", "saved_tokens") == to_multiset(
        [(0, 8), (1, 8)]
    )


@pytest.mark.parametrize("conversations", [{}, {5: []}, {5: SAMPLE_TURNS[:1]}])
def test_handles_empty_and_single_conversation_inputs(spark, conversations):
    assert to_multiset(
        make_trie(spark, conversations).with_end_digests(), *NODE_COLUMNS
    ) == to_multiset(build_reference_trie(conversations))
