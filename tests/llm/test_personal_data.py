"""Tests for personal data (PII) detection and masking. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

from secweave.llm.personal_data import (
    RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    collect_by_doc_id,
    add_conflicting_columns,
    documents,
    make_documents_df,
)
from tests.support import get_physical_plan


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def places(spans: list) -> list[tuple[str, int, int]]:
    return [(span.kind, span.start, span.end) for span in spans]


def test_spans_match_regex_reference(spark):
    fragments = [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-9999",
        "10.0.0.1",
        "1.2.3.999",
        "jo@ex.org",
    ]
    fragments += ["00000000000000000007", "😀", "é", "\n", *"a_@.-+ 07", " ", " "]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ] + ["a@b.c_d@e.f", *EDGE_CASE_TEXTS]
    actual = collect_by_doc_id(
        find_personal_data(documents(spark, texts), RECOGNIZERS[:4]), "spans"
    )
    assert list(map(places, actual)) == list(map(plain_spans, texts))
    assert {span.kind for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_iban_ssn_and_phone_detection_uses_checksums_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay to DE89370400440532013000.": ["iban"],
        "pay to DE89370400440532013001.": [],
        "my SSN is 123-45-6789": ["ssn"],
        "my SSN is 000-45-6789": [],
        "part 123-45-6789": [],
        "call (555) 010-9999": ["tel"],
        "room (555) 010-9999": [],
        "call +1 (555) 010-9999": ["phone"],
    }
    actual = collect_by_doc_id(find_personal_data(documents(spark, cases)), "spans")
    assert [[span.kind for span in spans] for spans in actual] == list(cases.values())


def test_context_increases_or_decreases_score(spark):
    docs = documents(
        spark,
        [
            "version 10.0.0.1",
            "at 10.0.0.1",
            "10.0.0.1 is the Server",
            f"server{' ' * 60}10.0.0.1",
        ],
    )
    assert [
        spans[0].score for spans in collect_by_doc_id(find_personal_data(docs), "spans")
    ] == [0.55, 0.7, 1.0, 0.7]
    assert list(
        map(len, collect_by_doc_id(find_personal_data(docs, min_score=0.6), "spans"))
    ) == [0, 1, 1, 1]


def test_handles_long_repetitive_texts_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "1 " * 100_000,
        "é 10.0.0.1, " * 20_000,
    ]
    actual = collect_by_doc_id(find_personal_data(documents(spark, texts)), "spans")
    assert list(map(len, actual)) == [0, 0, 1, 0, 20_000]
    assert places(actual[-1])[-1] == ("ip", 12 * 19_999 + 2, 12 * 19_999 + 10)


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = ["😀 jo@ex.org, 10.0.0.1", "jo@10.0.0.1.example end", "nothing\nhere", None]
    masked = collect_by_doc_id(mask_personal_data(documents(spark, texts)), "text")
    assert masked == ["😀 <EMAIL>, <IP>", "<EMAIL> end", "nothing\nhere", None]


def test_handles_edge_case_inputs_without_python_udfs_or_shuffle(spark):
    result_df = find_personal_data(
        add_conflicting_columns(
            make_documents_df(spark, [(None, "jo@ex.org"), (1, None), (1, None)])
        )
    )
    assert list(map(len, collect_by_doc_id(result_df, "spans"))) == [1, 0, 0]
    assert_conflicting_columns_preserved(result_df)
    assert find_personal_data(documents(spark, [])).isEmpty()
    range_result_df = find_personal_data(
        spark.range(3).selectExpr("string(id) AS text")
    )
    assert_no_python_udfs(range_result_df)
    assert "Exchange" not in get_physical_plan(range_result_df)


def test_context_keyword_applies_across_numbers_only_within_window(spark):
    cases = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: <SSN>, <SSN>",
        "call 555-123-4567 or 555-987-6543": "call <TEL> or <TEL>",
        "555-123-4567 / 555-987-6543 (fax)": "<TEL> / <TEL> (fax)",
        f"é ssn {'😀' * 35} 123-45-6789": f"é ssn {'😀' * 35} <SSN>",
        f"é ssn {'😀' * 36} 123-45-6789": f"é ssn {'😀' * 36} 123-45-6789",
    }
    assert collect_by_doc_id(
        mask_personal_data(documents(spark, cases)), "text"
    ) == list(cases.values())
