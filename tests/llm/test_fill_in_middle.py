"""Test fill-in-the-middle (FIM) against Python slicing, and its skip list against prefix sums."""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from secweave.llm import queries
from secweave.llm.fill_in_middle import (
    LINES,
    WORDS,
    Sentinels,
    code_points,
    fill_in_middle,
    restore_text,
)
from secweave.llm.skip_list import SkipList
from secweave.llm.words import run_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    make_documents_df,
)
from tests.support import to_multiset, get_physical_plan

RESULT_COLUMNS = ("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output")

SPLITTERS = {
    "code points": (code_points, list),
    "words": (WORDS, re.compile(r"\S*\s+|\S+").findall),
    "lines": (LINES, re.compile(r"[^\n]*\n|[^\n]+").findall),
}


def reference_fill_in_middle(
    doc_id: int | None, text: str | None, split: Callable[[str], list[str]] = list
) -> tuple:
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    units = split(text)
    random_values = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or random_values[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    middle_start, middle_end = sorted(
        value % (len(units) + 1) for value in random_values[:2]
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    if random_values[3] % 100 < 20:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 5000))
def test_skip_list_lookup_matches_prefix_sums_at_every_rank(n_units):
    n_chars, n_bytes = np.random.default_rng(n_units).integers(
        1, 250, (2, n_units), np.uint8
    )
    offsets = SkipList(n_chars, n_bytes).before(np.arange(n_units + 1))
    assert np.array_equal(
        offsets, [np.arange(n_units + 1), run_offsets(n_chars), run_offsets(n_bytes)]
    )


def test_skip_list_levels_span_all_units_and_shrink_geometrically():
    levels = SkipList(np.full(100_000, 2), np.full(100_000, 3)).lanes
    assert {tuple(int(width.sum()) for width in level.widths) for level in levels} == {
        (100_000, 200_000, 300_000)
    }
    level_sizes = [len(level.widths.units) for level in levels]
    assert level_sizes[-1] <= 8 and all(
        lower > 3 * upper for lower, upper in zip(level_sizes, level_sizes[1:])
    )


@pytest.mark.parametrize("unit", SPLITTERS)
def test_output_matches_reference_and_round_trips(spark, unit):
    rng, (splitter, reference_splitter) = random.Random(0), SPLITTERS[unit]
    texts = [
        "".join(rng.choices("ab <>PSM\né語😀́", k=rng.randint(1, 40)))
        for _ in range(600)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "has <M> inside",
        "<P",
        *["één lange regel 😀\n" * 150_000] * 2,
    ]
    rows = [
        *enumerate(texts, -5),
        (None, "no id at all"),
        (7, "twice over"),
        (7, "twice over"),
    ]
    fim_df = fill_in_middle(make_documents_df(spark, rows), splitter)
    assert to_multiset(fim_df, *RESULT_COLUMNS) == to_multiset(
        reference_fill_in_middle(*row, reference_splitter) for row in rows
    )
    assert fim_df.filter(
        restore_text(F.col("output"), F.col("form")) != F.coalesce("text", F.lit(""))
    ).isEmpty()
    assert "Exchange" not in get_physical_plan(fim_df)


def test_rates_seed_and_sentinels_are_configurable(spark):
    docs_df = documents(spark, ["def f(x): return x"] * 200)
    sentinels = Sentinels("[pre]", "[suf]", "[mid]")
    fim_df = fill_in_middle(
        docs_df,
        percent_moved=100,
        percent_suffix_first=100,
        seed=2,
        sentinels=sentinels,
    )
    restored_text = restore_text(F.col("output"), F.col("form"), sentinels)
    assert to_multiset(
        fim_df.select("form", F.left("output", F.lit(5)), restored_text)
    ) == {("spm", "[suf]", "def f(x): return x"): 200}
    assert to_multiset(fim_df, "prefix_chars") != to_multiset(
        fill_in_middle(docs_df, percent_moved=100), "prefix_chars"
    )
    assert to_multiset(fill_in_middle(docs_df, percent_moved=0), "form") == {
        ("plain",): 200
    }


@pytest.mark.parametrize(
    "marks",
    [
        ("<a>", "<a>", "<b>"),
        ("", "<a>", "<b>"),
        ("#a#", "<a>", "<b>"),
        ("ab", "bc", "x"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Deliberately malformed UTF-8.
    docs_df = documents(spark, ["61ff62e282"] * 20).withColumn(
        "text", F.unhex("text").cast("string")
    )
    restored_df = fill_in_middle(docs_df).select(
        "n_units", restore_text(F.col("output"), F.col("form"))
    )
    assert to_multiset(restored_df) == {(4, "a�b�"): 20}


def test_preserves_extra_columns_overwrites_output_columns_and_handles_empty_input(
    spark,
):
    docs_df = add_conflicting_columns(documents(spark, ["some text"])).withColumns(
        dict.fromkeys(RESULT_COLUMNS[1:], F.lit("old"))
    )
    assert to_multiset(fill_in_middle(docs_df), *RESULT_COLUMNS) == to_multiset(
        [reference_fill_in_middle(0, "some text")]
    )
    assert_conflicting_columns_preserved(fill_in_middle(docs_df))
    assert fill_in_middle(documents(spark, [])).isEmpty()


def test_fim_query_matches_reference_on_sample_data(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for doc_id, text in (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        *metadata, output = reference_fill_in_middle(doc_id, text)
        expected.append(
            (
                *metadata,
                sha256(output.encode()).hexdigest(),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert to_multiset(queries.moved_middles(spark, data_dir)) == to_multiset(expected)
