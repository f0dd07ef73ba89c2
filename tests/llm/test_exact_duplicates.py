"""Test exact deduplication and the hash index against a dictionary-based reference implementation."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from secweave.llm import exact_duplicates, queries
from secweave.llm.exact_duplicates import (
    HashIndex,
    drop_exact_duplicates,
    group_exact_duplicates,
    without_white_space,
)
from secweave.llm.hash_directory import Bucket, HashDirectory
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    generate_words,
    make_documents_df,
)
from tests.support import to_multiset, stop

REPORT = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return [
        (
            member[-1],
            min(members)[-1],
            len(members),
            member == min(members),
            sha256(text.encode()).hexdigest(),
        )
        for text, members in groups.items()
        for member in members
    ]


def generate_whitespace_variants(
    seed: int, n_rows: int, first_id: int = 0
) -> list[tuple]:
    """Generate (doc_id, text) rows with varying whitespace, sampled from the same pool of texts for every seed."""
    pool = [generate_words(random.Random(i), 1 + i % 9) for i in range(300)]
    rng = random.Random(seed)
    separators = ["", " ", "\t", "\r\n", " \v\f"]
    return list(
        enumerate(
            (rng.choice(separators).join(rng.choice(pool)) for _ in range(n_rows)),
            first_id,
        )
    )


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = HashDirectory()
    for bucket, expected_depth in [
        (Bucket(0, 0), 1),
        (Bucket(1, 1), 2),
        (Bucket(2, 2), 3),
        (Bucket(1, 0), 3),
    ]:
        directory.split(bucket)
        assert directory.depth == expected_depth
    assert [
        f"{b.number:b}"[1:] for b in directory.slots
    ] == "00 00 01 01 100 101 11 11".split()
    assert (
        HashDirectory(Bucket.numbered(b.number) for b in directory.buckets()).slots
        == directory.slots
    )


@pytest.mark.parametrize("key_bits", [60, 4])
def test_duplicate_groups_match_reference_despite_hash_collisions(
    spark, tmp_path, key_bits
):
    long_text = "é long " * 600_000
    rows = [
        *generate_whitespace_variants(0, 700),
        *enumerate(
            [*EDGE_CASE_TEXTS, "a b", "ab", "AB", long_text, f"{long_text}\n"], -20
        ),
    ]
    rows += [
        (None, "x"),
        (None, "only nulls"),
        (None, "only nulls"),
        (5000, "twice"),
        (5000, "twice"),
        (5000, "other"),
    ]
    index = HashIndex(spark, tmp_path, without_white_space, key_bits=key_bits)
    assert to_multiset(
        index.add(make_documents_df(spark, rows)), *REPORT
    ) == to_multiset(reference_exact_duplicates(rows))
    assert index.entries().count() == len(
        {digest for *_, digest in reference_exact_duplicates(rows)}
    )


def test_index_grows_incrementally_and_rewrites_only_affected_buckets(spark, tmp_path):
    def open_index() -> HashIndex:
        return HashIndex(spark, tmp_path, without_white_space, bucket_bytes=3000)

    first_batch = generate_whitespace_variants(1, 60)
    second_batch = generate_whitespace_variants(2, 500, first_id=1000)
    assert (
        not open_index()
        .add(make_documents_df(spark, first_batch), "first")
        .filter("seen_before")
        .count()
    )
    initial_depth = open_index().directory().depth
    for _ in range(2):
        report_df = open_index().add(make_documents_df(spark, second_batch), "second")
        assert to_multiset(report_df, *REPORT) == to_multiset(
            row
            for row in reference_exact_duplicates(first_batch + second_batch)
            if row[0] >= 1000
        )
    seen_digests = {digest for *_, digest in reference_exact_duplicates(first_batch)}
    assert all(
        row.seen_before == (row.text_sha256 in seen_digests)
        for row in report_df.collect()
    )

    index = open_index()
    bucket_sizes_df = (
        index.entries()
        .groupBy(F.input_file_name())
        .agg(F.sum(F.length("text") + exact_duplicates.ENTRY_BYTES))
    )
    assert (
        index.directory().depth > initial_depth
        and max(size for _, size in bucket_sizes_df.collect()) <= 3000
    )
    files_before = set(index.files().values())
    index.add(documents(spark, ["one more"]))
    assert len(files_before - set(index.files().values())) <= 1


def test_interrupted_batch_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    index = HashIndex(spark, tmp_path)
    index.add(documents(spark, ["a"]))
    monkeypatch.setattr(index, "_commit", stop)
    with pytest.raises(InterruptedError):
        index.add(make_documents_df(spark, [(7, "a")]), "stopped")
    retry_df = HashIndex(spark, tmp_path).add(
        make_documents_df(spark, [(7, "a")]), "stopped"
    )
    assert to_multiset(retry_df, "doc_id", "keep_id", "group_size") == to_multiset(
        [(7, 0, 2)]
    )


def test_skewed_text_is_shuffled_at_most_once_per_partition(
    spark, either_plan, monkeypatch
):
    text = F.when(F.col("id") % 3 == 0, "the same").otherwise(
        F.col("id").cast("string")
    )
    docs_df = spark.range(30_000, numPartitions=10).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    shuffled_counts = []
    original_by_owner = HashIndex._by_owner
    monkeypatch.setattr(
        HashIndex,
        "_by_owner",
        lambda *args: shuffled_counts.append(args[1].count())
        or original_by_owner(*args),
    )
    report_df = group_exact_duplicates(docs_df)
    assert 1 <= sum(shuffled_counts) - 20_000 <= 10
    assert to_multiset(report_df.filter("group_size > 1"), "keep_id", "group_size") == {
        (0, 10_000): 10_000
    }


def test_invalid_utf8_is_compared_as_raw_bytes(spark):
    # Deliberately malformed UTF-8.
    docs_df = documents(spark, ["61ff", "61fe", "61ff"]).withColumn(
        "text", F.unhex("text").cast("string")
    )
    assert to_multiset(
        group_exact_duplicates(docs_df), "doc_id", "keep_id"
    ) == to_multiset([(0, 0), (1, 1), (2, 0)])


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (1, "ab"),
        (2, "a b"),
        (4, None),
        (5, ""),
        *[(None, "c"), (6, "d")] * 2,
        (6, "e"),
    ]
    deduplicated_df = drop_exact_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows)), without_white_space
    )
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(2, "a b"), (4, None), (None, "c"), (6, "d"), (6, "e")]
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_exact_duplicates_query_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report_df = queries.exact_duplicates(spark, data_dir)
    assert tuple(report_df.columns) == REPORT and to_multiset(report_df) == to_multiset(
        reference_exact_duplicates(rows)
    )
