"""Test the range join of URLs and rules against a brute-force reference implementation."""

from __future__ import annotations

import random
import re

import pytest

from secweave.llm.urls import RULE_SCHEMA, judge_urls
from secweave.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    add_conflicting_columns,
)
from tests.support import to_multiset


def reference_url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return url, host, path, rule, verdict


def pages(spark, urls):
    return create_local_df(spark, ((url,) for url in urls), "url string")


def test_verdicts_match_brute_force_reference(spark, large_plans, many_partitions):
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(["/", *rng.choices("x/😀.", k=4)][: rng.randrange(6)])

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    suffixes = rng.choices(["", "?q=/x", "#/x"], k=1500)
    urls = [
        f"http://{rng.choice([generate_host(), generate_host().upper()])}{generate_path()}{suffix}"
        for suffix in suffixes
    ]
    urls += [
        None,
        None,
        "",
        "a/x",
        "http://",
        "://a",
        "http://a?u=ftp://ab/",
        "http://.a/",
        "http://a./",
        *urls[:5],
    ]
    urls += ["http://a/" + "x" * 100_000]
    verdicts_df = judge_urls(
        pages(spark, urls), create_local_df(spark, rules, RULE_SCHEMA), bare_hosts=False
    )
    assert to_multiset(verdicts_df) == to_multiset(
        reference_url_verdict(url, rules) for url in urls
    )
    assert_no_python_udfs(verdicts_df)


def test_handles_obfuscated_hosts_and_edge_case_rules(spark):
    rules = [("Bad.Example.", None, "block"), ("bad.example", "", "allow")]
    rules += [(None, "/", "block"), ("example", "/", None)]
    blocked_urls = [
        "http://bad.example:8080/",
        "http://good.example@x.bad.example./a",
        "http://bad.example",
    ]
    unmatched_urls = [
        "http://notbad.example/",
        "http://bad.example@good.example/",
        None,
    ]
    verdicts_df = judge_urls(
        add_conflicting_columns(pages(spark, blocked_urls + unmatched_urls)),
        create_local_df(spark, rules, RULE_SCHEMA),
        "review",
    )
    expected = [(url, "bad.example", "block") for url in blocked_urls] + [
        (url, None, "review") for url in unmatched_urls
    ]
    assert to_multiset(verdicts_df, "url", "rule", "verdict") == to_multiset(expected)
    assert_conflicting_columns_preserved(verdicts_df)


def test_accepts_empty_tables_and_rejects_unknown_verdicts(spark):
    assert judge_urls(
        pages(spark, []), create_local_df(spark, [], RULE_SCHEMA)
    ).isEmpty()
    with pytest.raises(Exception, match="not 'deny'"):
        judge_urls(
            pages(spark, []), create_local_df(spark, [("a", "/", "deny")], RULE_SCHEMA)
        )
