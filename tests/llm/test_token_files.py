"""Lossless round-trip tests for the rANS coder and token files."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from secweave.llm import token_files
from secweave.llm.queries import TOKENIZER, resolve_tokenizer_path
from secweave.llm.rans import (
    BLOCK_TOKENS,
    NUM_LANES,
    RansCoder,
    CorruptBlockError,
    quantize,
)
from secweave.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    generate_words,
    make_documents_df,
)

END_TOKEN_ID = 2


def make_coder(ids: np.ndarray) -> RansCoder:
    token_ids, counts = np.unique(ids, return_counts=True)
    return RansCoder(token_ids, quantize(counts))


def read_in_stream_order(spark, path, **options) -> list:
    return read_token_files(spark, str(path), **options).sort("start").collect()


@settings(max_examples=25, deadline=None)
@given(
    st.sampled_from(
        [
            1,
            NUM_LANES - 1,
            NUM_LANES + 1,
            BLOCK_TOKENS,
            BLOCK_TOKENS + 1,
            3 * BLOCK_TOKENS - 7,
        ]
    ),
    st.sampled_from([1, 2, 300, 200_000]),
)
def test_coder_round_trips_token_ids(n_tokens, vocab_size):
    ids = np.random.default_rng(n_tokens).zipf(1.2, n_tokens) % vocab_size
    coder = make_coder(ids)
    assert np.array_equal(coder.decode(coder.encode(ids), n_tokens), ids)


def test_blocks_compress_near_entropy_and_decode_independently():
    ids = np.random.default_rng(0).zipf(1.3, 8 * BLOCK_TOKENS) % 5000
    coder = make_coder(ids)
    blocks = coder.encode(ids)
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert (
        sum(len(block.words) + len(block.checkpoint) for block in blocks)
        < 1.03 * entropy_bytes
    )
    assert np.array_equal(
        coder.decode(blocks[5:6], BLOCK_TOKENS),
        ids[5 * BLOCK_TOKENS : 6 * BLOCK_TOKENS],
    )


def test_decode_raises_on_corrupt_or_missing_blocks():
    ids = np.arange(5000) % 700
    coder = make_coder(ids)
    (block,) = coder.encode(ids)
    # Intentionally corrupt the input: flip a bit, truncate the block, or omit it.
    bit_flipped_payload = (
        block.words[:99] + bytes([block.words[99] ^ 1]) + block.words[100:]
    )
    for blocks in (
        [block._replace(words=bit_flipped_payload)],
        [block._replace(words=block.words[:50])],
        [],
    ):
        with pytest.raises(CorruptBlockError):
            coder.decode(blocks, len(ids))


@pytest.mark.parametrize("vocabulary", [TOKENIZER, "byte_bpe_50k.json"])
def test_token_files_match_full_text_tokenization(
    spark, tmp_path, monkeypatch, many_partitions, vocabulary
):
    monkeypatch.setattr(token_files, "SEGMENT_TEXT_BYTES", 2000)
    rng = random.Random(0)
    fragments = [
        "It's",
        "'S",
        "ΟΔΟΣ",
        "İ",
        "e",
        "\u0301",
        "12",
        "...",
        "<|endoftext|>",
        "\u2003",
        "\x1c",
        *" \n\t ",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)] + [
        " ".join(generate_words(rng, 60_000)),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(enumerate(texts))
    write_token_files(
        make_documents_df(spark, rng.sample(rows, len(rows))),
        str(tmp_path),
        resolve_tokenizer_path(vocabulary),
        END_TOKEN_ID,
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    start = 0
    expected = []
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_TOKEN_ID,
        ]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        )
        start += len(ids)
    assert list(map(tuple, read_in_stream_order(spark, tmp_path))) == expected
    assert len(list((tmp_path / "segments").glob("shard=*"))) > 1

    token_range = range(expected[50][1] + 1, expected[53][1])
    assert [
        row.doc_id for row in read_in_stream_order(spark, tmp_path, tokens=token_range)
    ] == [50, 51, 52]


def test_writes_null_and_duplicate_ids_in_requested_order(spark, tmp_path):
    docs = add_conflicting_columns(
        make_documents_df(spark, [(1, "a"), (None, "b c"), (1, "a"), (2**62, None)])
    )
    write_token_files(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        END_TOKEN_ID,
        order=[-F.col("doc_id")],
    )
    stored_rows = [
        (row.doc_id, row.start, row.n_tokens)
        for row in read_in_stream_order(spark, tmp_path)
    ]
    assert stored_rows == [(None, 0, 3), (2**62, 3, 1), (1, 4, 2), (1, 6, 2)]


def test_empty_corpus_writes_empty_files_and_overwrite_raises(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        END_TOKEN_ID,
    )
    assert read_in_stream_order(spark, tmp_path) == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            documents(spark, ["a"]),
            str(tmp_path),
            resolve_tokenizer_path(TOKENIZER),
            END_TOKEN_ID,
        )
