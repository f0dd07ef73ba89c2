"""Tests for the built-in corpus jobs and the pipeline, using sample tables and synthetic data."""

from __future__ import annotations

import random
import zlib
from functools import partial
from hashlib import sha256

import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from secweave.llm import queries
from secweave.llm.decontamination import find_contamination
from secweave.llm.language import fit_languages, identify_languages
from secweave.llm.personal_data import find_personal_data
from secweave.llm.token_counts import PieceCounter, count_tokens
from secweave.llm.token_files import read_token_files
from secweave.llm.urls import RULE_SCHEMA, judge_urls
from secweave.session import create_local_df
from secweave.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_overwrites_existing_output_columns,
    add_conflicting_columns,
    generate_words,
)
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_near_duplicates import reference_near_duplicates
from tests.llm.test_personal_data import plain_spans
from tests.llm.test_toxicity import generate_text_for_label, make_training_set
from tests.llm.test_urls import reference_url_verdict

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


def table(data_dir, name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(data_dir / f"{name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()


def result(job, spark, data_dir) -> pd.DataFrame:
    pdf = job(spark, str(data_dir)).toPandas()
    return pdf.set_index(pdf.columns[0]).sort_index()


def digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


def test_personal_data(spark, folder):
    spans = map(plain_spans, table(folder, "documents").text)
    expected = [
        digest(f"{kind}:{start}:{end}" for kind, start, end in doc_spans)
        for doc_spans in spans
    ]
    assert (
        list(result(queries.personal_data, spark, folder).base_sha256) == expected
        and len(set(expected)) > 1
    )


def test_languages(spark, folder):
    predictions = result(queries.languages, spark, folder).join(
        table(folder, "documents")
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.index
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.95


def test_token_files(spark, folder):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(queries.TOKENIZER))
    start = 0
    expected = []
    for text in table(folder, "documents").text:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_ID]
        expected.append(
            (
                start,
                len(ids),
                zlib.crc32(
                    b"".join(token_id.to_bytes(4, "little") for token_id in ids)
                ),
            )
        )
        start += len(ids)
    assert (
        list(result(queries.token_files, spark, folder).itertuples(index=False))
        == expected
    )


def test_token_counts(spark, folder):
    counts = result(queries.token_counts, spark, folder)
    assert list(counts.n_words) == [
        len(text.encode().split()) for text in table(folder, "documents").text
    ]
    assert (
        counts.n_tokens >= counts.n_words
    ).all() and counts.n_tokens.sum() > counts.n_words.sum()


def test_operators_overwrite_existing_output_columns(spark):
    sample_row = (1, "a@example.org", "en", "http://example.net/es/")
    input_df = create_local_df(
        spark, [sample_row], "doc_id long, text string, lang string, url string"
    )
    operators = [
        find_personal_data,
        partial(identify_languages, model=fit_languages(input_df)),
        partial(
            judge_urls, rules=create_local_df(spark, queries.URL_RULES, RULE_SCHEMA)
        ),
        partial(count_tokens, counter=PieceCounter([b" a"])),
        lambda docs: find_contamination(
            docs, input_df.withColumnRenamed("doc_id", "item_id")
        ),
    ]
    for operator in operators:
        assert_overwrites_existing_output_columns(operator, input_df)


def test_near_duplicates(spark, folder):
    actual = result(queries.near_duplicates, spark, folder)
    assert list(actual.itertuples(index=False)) == reference_near_duplicates(
        list(table(folder, "documents").text), 3, 85
    )


def test_toxicity(spark, data_root):
    largest_dataset_dir = data_root / "sf0.1"
    scored = result(queries.toxicity, spark, largest_dataset_dir).join(
        table(largest_dataset_dir, "labels"), how="inner"
    )
    positive_rate_by_label = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] < 0.005 and positive_rate_by_label[1] > 0.9


def test_source_mix(spark, folder):
    mixed = result(queries.source_mix, spark, folder).join(table(folder, "documents"))
    source_stats = mixed.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(
        sum(len(text.split()) for text in mixed.text)
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_url_verdicts(spark, folder):
    expected = [
        reference_url_verdict(url, queries.URL_RULES)[1:]
        for url in table(folder, "pages").url
    ]
    assert (
        list(result(queries.url_verdicts, spark, folder).itertuples(index=False))
        == expected
    )


def test_contamination(spark, folder):
    benchmark_items = list(table(folder, "benchmark").text.items())
    reference_results = [
        reference_contamination(text, benchmark_items)
        for text in table(folder, "documents").text
    ]
    expected = [
        (n_words, n_matched, len(ids), digest(sorted(map(str, ids))), n_matched > 0)
        for n_words, n_matched, ids in reference_results
    ]
    assert (
        list(result(queries.contamination, spark, folder).itertuples(index=False))
        == expected
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write synthetic tables and return their directory and the IDs each of the three filters must remove."""
    rng = random.Random(0)
    root = tmp_path_factory.mktemp("planted")
    texts, labels = make_training_set(rng)
    question = " ".join(generate_words(rng, 15))
    removed_ids_by_stage = [{*range(0, 800, 8), 800}, {801, 802}, {803}]
    texts += [
        generate_text_for_label(True, rng),
        texts[1],
        f"{texts[2]} more",
        f"{generate_text_for_label(False, rng)} {question}",
    ]
    rows = [
        (doc_id, text, rng.choice(["a", "b", None]))
        for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    tables = {
        "documents": add_conflicting_columns(
            create_local_df(spark, [*rows, (None, "no id", "a")], DOCUMENTS_SCHEMA)
        ),
        "labels": create_local_df(spark, enumerate(labels), "doc_id long, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, question)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(root / f"{name}.parquet"))
    return str(root), removed_ids_by_stage


def test_stages_filter_expected_rows_and_preserve_training_order(
    spark, planted, many_partitions
):
    root, removed_ids_by_stage = planted
    docs = queries.read_table(spark, root, "documents")
    *filters, mix, encode = (stage for _, stage in corpus_pipeline.STAGES)
    for stage, expected in zip(filters, removed_ids_by_stage, strict=True):
        filtered_df = materialize(stage(spark, docs, root))
        assert filtered_df.columns == docs.columns
        assert {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in filtered_df.collect()
        } == expected
        docs = filtered_df
    mixed_df = mix(spark, docs, root)
    order = [row.doc_id for row in mixed_df.collect()]
    assert mixed_df.columns == docs.columns and len(set(order)) < len(order)
    assert [
        row.doc_id
        for row in encode(spark, materialize(mixed_df), root).sort("start").collect()
    ] == order


def encode_and_collect_doc_ids(spark, docs, root) -> list:
    return [
        row.doc_id
        for row in corpus_pipeline.encode(spark, docs, root).sort("start").collect()
    ]


def test_unmaterialized_stages_handle_duplicates_ties_and_long_text(spark, planted):
    root, rng = planted[0], random.Random(1)
    texts = [generate_text_for_label(False, rng) for _ in range(60)] + [
        " ".join(generate_words(rng, 300_000))
    ] * 2
    # Sources b and e have the same weight and one document each, so their positions tie.
    rows = [
        (doc_id, text, "a" if doc_id > 3 else "bcde"[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    docs = create_local_df(spark, rows * 2, DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
    assert sorted(row.doc_id for row in docs.collect()) == list(range(61))

    mixed_df = corpus_pipeline.mix(spark, docs, root, with_order=True)
    order = [row.doc_id for row in mixed_df.collect()]
    no_order_column_df = mixed_df.drop(corpus_pipeline.ORDER)
    assert len(set(order)) > 30 and order != sorted(order)
    for input_df in (
        no_order_column_df,
        materialize(no_order_column_df).repartition(5),
        mixed_df.repartition(5),
    ):
        assert encode_and_collect_doc_ids(spark, input_df, root) == order


def test_encode_orders_part_files_numerically(spark, tmp_path):
    for doc_id, part in enumerate([9, 10_001, 100_000]):
        pd.DataFrame({"doc_id": [-doc_id], "text": "ba"}).to_parquet(
            tmp_path / f"part-{part:05d}-x-c000.parquet"
        )
    assert encode_and_collect_doc_ids(spark, spark.read.parquet(str(tmp_path)), "") == [
        0,
        -1,
        -2,
    ]


def test_run_writes_token_files_matching_source_texts(spark, folder, tmp_path):
    n_rows = corpus_pipeline.run(spark, str(folder), str(tmp_path)).count()
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(queries.TOKENIZER))
    texts = table(folder, "documents").text
    stored_rows = read_token_files(spark, str(tmp_path)).collect()
    assert 0 < n_rows == len(stored_rows)
    assert all(
        row.ids == [*tokenizer.encode(texts[row.doc_id]).ids, queries.END_ID]
        for row in stored_rows
    )


def test_all_stages_handle_empty_input(spark, planted):
    empty_df = create_local_df(spark, [], DOCUMENTS_SCHEMA)
    assert all(
        stage(spark, empty_df, planted[0]).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_all_stages_handle_invalid_utf8(spark, planted):
    # The text is intentionally invalid UTF-8.
    invalid_df = create_local_df(
        spark,
        [(1, b"ba \xff\xfe be \xe6", "a")],
        "doc_id long, text binary, source string",
    )
    docs = materialize(invalid_df.withColumn("text", invalid_df.text.cast("string")))
    assert [
        stage(spark, docs, planted[0]).count() for _, stage in corpus_pipeline.STAGES
    ] == [1] * 5
