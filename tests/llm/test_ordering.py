"""Tests for running totals and the array and word helpers against pure Python equivalents."""

from __future__ import annotations

import itertools
import operator
import random
import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from secweave.llm.expressions import prefix_scan
from secweave.llm.ordering import RANGE_COLUMN, RangePartitionedRows
from secweave.llm.tasks import chunks
from secweave.llm.words import WordCache, TokenizedTexts, run_offsets
from secweave.session import create_local_df


def to_word_lists(tokenized: TokenizedTexts) -> list[list[str]]:
    flat_words = tokenized.distinct.take(tokenized.codes).to_pylist()
    return [
        flat_words[start:end]
        for start, end in itertools.pairwise(run_offsets(tokenized.counts))
    ]


def test_running_total_and_forward_fill_span_range_partitions(spark, many_partitions):
    numbers = random.Random(0).sample(range(500), 500)
    partitioned = RangePartitionedRows.of(
        create_local_df(spark, ((number,) for number in numbers), "n long"), "n"
    )
    assert partitioned.ranged.select(RANGE_COLUMN).distinct().count() > 4
    scanned = partitioned.with_total("total", F.col("n")).with_latest(
        {"mark": F.when(F.col("n").isin(7, 400), F.col("n"))}
    )
    expected = [
        (n, n * (n + 1) // 2, None if n < 7 else 7 if n < 400 else 400)
        for n in range(500)
    ]
    assert sorted(map(tuple, scanned.rows.collect())) == expected


def test_prefix_scan_computes_running_sums_and_maxima(spark):
    rng = random.Random(1)
    arrays = [
        [rng.randrange(50) for _ in range(size)]
        for size in (0, 1, 2, 3, 4, 5, 8, 9, 64, 1000)
    ]
    input_df = create_local_df(spark, ((array,) for array in arrays), "a array<int>")
    result_df = input_df.select(
        "a", prefix_scan(input_df.a, operator.add), prefix_scan(input_df.a, F.greatest)
    )
    for array, sums, maxima in result_df.collect():
        assert (sums, maxima) == (
            list(itertools.accumulate(array)),
            list(itertools.accumulate(array, max)),
        )


@given(
    st.lists(st.text("ab É1.\t\n\x0b\x1c\u00a0", max_size=12), min_size=1, max_size=6)
)
def test_tokenization_matches_regex_reference(texts):
    assert to_word_lists(TokenizedTexts.between_spaces(pa.array(texts))) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]
    assert to_word_lists(TokenizedTexts.of_letters(pa.array(texts))) == [
        re.findall("[abé]+", text.lower()) for text in texts
    ]


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["", "abc", "x" * 50, "de", "f", "", "ghijk"])
    text_chunks = [texts[chunk].to_pylist() for chunk in chunks(texts, 8)]
    assert len(text_chunks) > 1 and sum(text_chunks, []) == texts.to_pylist()


def test_full_cache_recomputes_uncached_words():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words)
        or pa.array(map(len, words), pa.int32()),
        max_bytes=20,
    )
    for words in (["a", "bb"], ["ccc", "a", "dddd"], ["dddd", "bb"]):
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "dddd", "dddd"]
