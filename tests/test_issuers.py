"""Tests for the edit-distance join (checked against brute force) and issuer resolution. All names are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import comb
from random import Random
from string import ascii_lowercase

import pytest

from secweave.analysis.issuers import match_issuer_mentions, resolve_issuers
from secweave.operators.similarity import SMALL_SIDE_THRESHOLD, similar_pairs
from secweave.session import create_local_df
from tests.support import to_multiset


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        diagonal, costs[0] = costs[0], row
        for column, right_char in enumerate(right, 1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (left_char != right_char),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


@pytest.mark.parametrize(
    ("max_edits", "small_side"), [(1, 2), (2, 16), (2, SMALL_SIDE_THRESHOLD)]
)
def test_similar_pairs_matches_brute_force(spark, max_edits, small_side):
    rng = Random(6)

    def random_string(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    # Shared prefixes and suffixes create oversized buckets that must be split.
    texts = [
        *(random_string("abé😀", 5) for _ in range(120)),
        *(random_string("abc", 7) + " HOLDINGS" for _ in range(200)),
        *("FUND " + random_string("ab", 9) + " LP" for _ in range(200)),
    ]
    distances = (
        (*pair, edit_distance(*pair)) for pair in combinations(sorted(set(texts)), 2)
    )
    df = create_local_df(spark, [(text,) for text in [*texts, None]], "text string")
    actual = similar_pairs(df, "text", max_edits, small_side)
    assert to_multiset(actual) == to_multiset(
        pair for pair in distances if pair[2] <= max_edits
    )


def test_issuer_master_groups_spellings_without_merging_distinct_issuers(spark):
    issuers = {
        "Northwind Harbours Corp": {
            " Northwind Harbours Corp": "preferred",
            "NORTHWIND HARBOURS CORPORATION": "variant",
            "Northwind Harbours & Co.": "variant",
            "Northwind Harbours Trust, The": "variant",
            "Northwind Harbors Corp": "misspelling",
            "Nortwind Harbours Inc": "misspelling",
            "Northwind Habrours Inc": "misspelling",
        },
        "Minisoft Corp": {"Minisft Corp": "misspelling", "Imnisoft": "misspelling"},
        "Republic of Aceland": {},
        "Republic of Areland": {},
        "Quill International Holdings Ltd": {"The Quill Intl Hldgs L.P.": "variant"},
        "Lantern Credit Fund II": {},
        "Lantern Credit Fund III": {},
        "Lantern Credit Fund 2024": {},
        "Lantern Credit Fund 2025": {},
        "Abex Inc": {},
        "Apex Inc": {},
        "Trust": {},
        "???": {},
    }
    expected = [
        (spelling, name, match)
        for name, aliases in issuers.items()
        for spelling, match in {name: "preferred", **aliases}.items()
    ]
    spellings = [
        *list(issuers) * 4,
        *(spelling for spelling, _, _ in expected),
        None,
        " ",
    ]
    master = resolve_issuers(
        create_local_df(spark, [(name,) for name in spellings], "issuer_name string")
    ).collect()

    assert to_multiset(
        (row.issuer_name, row.preferred_name, row.match) for row in master
    ) == to_multiset(expected)
    totals = {
        (row.issuer_id, row.issuer_spellings, row.issuer_securities) for row in master
    }
    assert to_multiset(total[1:] for total in totals) == to_multiset(
        (len(aliases) + 1, len(aliases) + 5) for aliases in issuers.values()
    )


def test_ambiguous_typo_resolves_to_more_frequent_name_without_merging_issuers(spark):
    name_counts = {
        "Zambar Bank": 40,
        "Gambar Bank": 50,
        "Xambar Bank": 5,
        "Xambr Bank": 1,
    }
    names = create_local_df(
        spark,
        [(name,) for name, count in name_counts.items() for _ in range(count)],
        "issuer_name string",
    )
    preferred_names = dict(
        resolve_issuers(names).select("issuer_name", "preferred_name").collect()
    )
    assert preferred_names == {
        **dict.fromkeys(name_counts, "Gambar Bank"),
        "Zambar Bank": "Zambar Bank",
    }


def build_issuer_master(spark, name_counts: dict[str, int]):
    return resolve_issuers(
        create_local_df(
            spark,
            [(name,) for name in Counter(name_counts).elements()],
            "issuer_name string",
        )
    )


def test_frequent_names_stay_distinct_and_typos_are_corrected_in_any_token(spark):
    name_counts = {
        "Republic of Areland": 200,
        "Republic of Aceland": 50,
        "Minisoft Corp": 30,
        "Municipality of Nelzox": 30,
    }
    name_counts |= dict.fromkeys(
        ["Upland Trust Corp", "Upland Group Inc", "Upland Ltd", "Lowland Trust"], 40
    )
    corrections = {
        "Minisoft Crop": "Minisoft Corp",
        "Minisoft Corporaton": "Minisoft Corp",
        "MinisoftCorp": "Minisoft Corp",
    }
    corrections |= {
        "Municipality o fNelzox": "Municipality of Nelzox",
        "Upland Grp": "Upland Group Inc",
    }
    master = build_issuer_master(
        spark, {**name_counts, **dict.fromkeys(corrections, 1), "Lowland": 15}
    )
    expected = {
        **{name: name for name in name_counts},
        **corrections,
        "Lowland": "Lowland Trust",
    }
    assert dict(master.select("issuer_name", "preferred_name").collect()) == expected


def test_frequent_typo_is_merged_when_consistent_with_overall_typo_rate(spark):
    rng = Random(2)
    name_counts = {"Giant Pools Inc": 3000, "Giant Pols Inc": 60}
    for _ in range(30):
        name = "".join(rng.choices(ascii_lowercase, k=12))
        name_counts |= {name: 150, name[1:]: rng.randint(2, 4)}
    assert (
        build_issuer_master(spark, name_counts).select("issuer_id").distinct().count()
        == 31
    )


def test_pairwise_precision_and_recall_with_similar_names_across_frequency_ratios(
    spark,
):
    rng = Random(1)
    issuer_by_name = {}
    name_counts = Counter()

    def add_typo(text: str) -> str:
        pos = rng.randrange(len(text) - 1)
        letter = rng.choice(ascii_lowercase)
        suffixes = [
            letter + text[pos + 1 :],
            letter + text[pos:],
            text[pos + 1 :],
            text[pos + 1] + text[pos] + text[pos + 2 :],
        ]
        return text[:pos] + rng.choice(suffixes)

    for ratio in [1, 2, 4, 10, 30, 100] * 3 + [None] * 150:
        stem = " ".join("".join(rng.choices("bdgklmnprstaeiou", k=7)) for _ in range(2))
        legal_form = rng.choice(["Corp", "Inc", "Ltd", "Trust", "Group"])
        issuer_counts = (
            {stem: 20 * ratio, f"{stem[:3]}å{stem[4:]}": 20}
            if ratio
            else {stem: rng.randint(10, 150)}
        )
        for issuer in Counter(issuer_counts).elements():
            name = rng.choices(
                [f"{issuer} {legal_form}", f"{issuer}, {legal_form}.".upper(), issuer],
                [8, 1, 1],
            )[0]
            name = add_typo(name) if rng.random() < 0.08 else name
            issuer_by_name.setdefault(name, issuer)
            name_counts[name] += 1

    assignments = [
        (row.issuer_id, issuer_by_name[row.issuer_name])
        for row in build_issuer_master(spark, name_counts).collect()
    ]
    true_positives, predicted_pairs, true_pairs = (
        sum(comb(n, 2) for n in Counter(labels).values())
        for labels in (assignments, *zip(*assignments))
    )
    assert (
        true_positives / predicted_pairs > 0.98 and true_positives / true_pairs > 0.95
    )


def test_mentions_match_issuers_and_duplicate_deliveries_are_ignored(spark):
    securities = create_local_df(
        spark, [("Quill Mining Ltd",)] * 4, "issuer_name string"
    )
    mentions = [*[(1, "quill minign")] * 9, (2, "Other Works"), (3, "?"), (4, None)]
    matched = match_issuer_mentions(
        create_local_df(spark, mentions, "mention_id long, issuer_name string"),
        securities,
    )
    assert to_multiset(
        matched, "mention_id", "preferred_name", "has_securities"
    ) == to_multiset(
        [
            (1, "Quill Mining Ltd", True),
            (2, "Other Works", False),
            (3, None, None),
            (4, None, None),
        ]
    )
