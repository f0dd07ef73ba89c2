"""Tests for the ML jobs: held-out accuracy and absence of label leakage."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from math import log2
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from secweave.learning.classes import predict_target_class, suggest_crosswalk_entries
from secweave.learning.classifier import classify_held_out, compute_held_out_accuracy
from secweave.learning.linkage import link_by_description, evaluate_links
from secweave.learning.outliers import MART_COLUMNS, score_outliers
from secweave.plans.conversion import Conversion
from secweave.plans.mart import FULL_LAYOUT
from secweave.plans.staging import stage_securities
from secweave.queries import learning
from secweave.queries.context import TODAY, open_conversion
from secweave.session import create_local_df, temporary_settings
from secweave.sources.schemas import SECURITIES
from tests import book
from tests.book import make_security
from tests.support import to_multiset, make_df, count_shuffled_rows


@pytest.mark.parametrize(
    ("job", "size", "prediction", "least_labelled"),
    [
        (learning.predict_target_class, "sf0.01", "predicted_class", 2000),
        (learning.suggest_crosswalk_entries, "sf0.1", "suggested_class", 1000),
    ],
)
def test_predictions_outperform_majority_class_baseline(
    spark, data_root, caplog, job, size, prediction, least_labelled
):
    with caplog.at_level("INFO", "secweave"):
        scored = job(spark, str(data_root / size))
    metrics = compute_held_out_accuracy(scored, prediction).first()
    rows = scored.collect()
    assert (
        metrics.labelled >= least_labelled
        and metrics.accuracy >= metrics.commonest_label_share + 0.5
    )
    assert str(metrics.accuracy) in caplog.text
    assert len({row[0] for row in rows} - {None}) == len(rows)
    assert {row[prediction] for row in rows} <= {row.label for row in rows} - {None}
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert fmean(row.confidence for row in rows if row.label) == pytest.approx(
        metrics.accuracy, abs=0.1
    )


@pytest.mark.parametrize(
    ("labels", "predictions"),
    [
        (["x", "y"], ["y", "x"]),
        (["x", None], [None, "x"]),
        ([None, None], [None, None]),
    ],
)
def test_own_label_does_not_leak_into_prediction(spark, labels, predictions):
    df = create_local_df(spark, zip("ab", labels), "key string, label string")
    scored = classify_held_out(df, "key", F.array("key"), "predicted")
    assert to_multiset(scored, "key", "predicted") == to_multiset(
        zip("ab", predictions)
    )


def test_classifier_handles_high_cardinality_labels(spark, either_plan):
    df = create_local_df(
        spark, ((key, f"L{key % 150}") for key in range(1500)), "key int, label string"
    )
    tokens = F.array(F.concat(F.lit("sign of "), "label"), F.lit("common"))
    assert (
        compute_held_out_accuracy(
            classify_held_out(df, "key", tokens, "guess"), "guess"
        )
        .first()
        .accuracy
        > 0.95
    )


def test_large_model_matches_broadcast_scores_without_shuffling_every_candidate(
    spark, fixed_plans
):
    df = spark.range(1000).selectExpr("id AS key", "concat('L', id % 20) AS label")
    tokens = F.array(
        F.expr("concat('rare', key % 500)"), *(F.lit(f"common{i}") for i in range(8))
    )
    expected = {
        row.key: row for row in classify_held_out(df, "key", tokens, "guess").collect()
    }
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        scored = classify_held_out(df, "key", tokens, "guess")
        assert 0 < count_shuffled_rows(scored, "candidate") < 5 * 1000
        actual = scored.collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        row[:3] for row in expected.values()
    )
    assert all(
        row.confidence == pytest.approx(expected[row.key].confidence) for row in actual
    )


def test_single_label_is_predicted_for_all_other_rows(spark):
    df = create_local_df(
        spark,
        [(key, "x" if key == 0 else None) for key in range(40)],
        "key int, label string",
    )
    scored = classify_held_out(df, "key", F.array().cast("array<string>"), "predicted")
    assert to_multiset(scored, "label", "predicted") == {
        ("x", None): 1,
        (None, "x"): 39,
    }


def test_every_id_is_classified_from_text_and_labelled_only_without_conflicts(spark):
    # Synthetic securities. The edge cases have the source class code of the opposite class.
    features_by_label = {
        "FIG": ("State Loan", "DEBT"),
        "EQD": ("Voting Shares", "SHARES"),
    }
    clean_labels = {
        f"{label}{i}": label for label in features_by_label for i in range(8)
    }
    raw = [
        make_security(
            key, features_by_label[label][1], sec_name=features_by_label[label][0]
        )
        for key, label in clean_labels.items()
    ]
    raw += [
        make_security("disputed", "SHARES", sec_name="State Loan", coupon_rate="FLOAT")
    ] * 2
    raw += [
        make_security("twice", "DEBT", sec_desc=" voting shares"),
        make_security("bare", mkt_cap_amt="-1"),
        make_security(None),
    ]
    legacy_labels = [
        *clean_labels.items(),
        ("disputed", "FIG"),
        ("disputed", "EQD"),
        ("twice", "EQD"),
        ("twice", None),
        (None, "X"),
    ]
    legacy = create_local_df(
        spark, legacy_labels, "security_id string, asset_class_code string"
    )

    scored = predict_target_class(
        stage_securities(make_df(spark, SECURITIES, *raw)), legacy
    ).collect()
    assert to_multiset(
        row[:3] for row in scored if row.sec_id != "bare"
    ) == to_multiset(
        [
            *((key, label, label) for key, label in clean_labels.items()),
            ("disputed", None, "FIG"),
            ("twice", "EQD", "EQD"),
        ]
    )
    assert [
        row.predicted_class in features_by_label
        for row in scored
        if row.sec_id == "bare"
    ] == [True]


def test_only_directly_mapped_classes_are_labelled(spark):
    layers = Conversion(book.tables(spark))
    scored = suggest_crosswalk_entries(
        layers["map_asset_classes"], layers["stage_asset_classes"]
    ).collect()
    labels = {row.src_asset_class_code: row.label for row in scored if row.label}
    assert len(scored) == 8 and labels == {
        "SHARES": "EQI",
        "HOME": "EQD",
        "JUNK": "FIHY",
    }
    assert all(
        row.suggested_class in set(labels.values()) - {row.label} for row in scored
    )


def test_linkage_meets_precision_and_recall_thresholds(spark, data_root):
    links = learning.link_legacy_by_description(spark, str(data_root / "sf0.01"))
    metrics = evaluate_links(links).first()
    rows = links.collect()
    assert (
        metrics.known_links >= 2000
        and metrics.precision >= 0.97
        and metrics.recall >= 0.9
    )
    legacy = open_conversion(spark, data_root / "sf0.01")["legacy_securities"]
    assert to_multiset(links, "legacy_id") == to_multiset(legacy, "legacy_id")
    assert all(
        row.score is None if row.proposed_id is None else 0 <= row.score <= 1
        for row in rows
    )


def test_linkage_trains_on_other_links_without_leaking_own_link(spark, either_plan):
    # Synthetic securities.
    names = {
        "a": "Acme Senior Note 4.5% 2031",
        "b": "Borealis Senior Note 3% 2040",
        "c": None,
    }
    raw = (
        make_security(key, sec_name=name, currency_code="usd", price_amt="99.126")
        for key, name in names.items()
    )
    legacy = [
        (1, "a", "ACME SR NT 4.5 PCT 2031", "USD", None, Decimal("99.13")),
        (2, "unknown", "BOREALIS SR NT 3 PCT 2040", "USD", None, Decimal("99.13")),
        (3, None, None, None, date(2030, 1, 1), None),
    ]
    schema = """
        legacy_id int, security_id string, security_name string, base_currency string, maturity_date date,
        price decimal(18,6)
    """
    links = link_by_description(
        create_local_df(spark, legacy, schema),
        stage_securities(make_df(spark, SECURITIES, *raw)),
    )
    assert to_multiset(links) == to_multiset(
        [(1, "a", None, None), (2, None, "b", 0.5), (3, None, None, None)]
    )


@pytest.mark.parametrize(
    "typed_as", [("Senior Note", "Subordinated Note"), ("SR NT", "SUB NT")]
)
def test_linkage_distinguishes_securities_with_identical_initials_and_terms(
    spark, typed_as
):
    seniorities = list(zip(("Senior Note", "Subordinated Note"), typed_as))
    notes = [
        (f"{seniority}-{issuer}", f"Issuer{issuer}", seniority, spelling)
        for issuer in range(30)
        for seniority, spelling in seniorities
    ]
    raw = (
        make_security(key, sec_name=f"{issuer} {seniority}", price_amt="100")
        for key, issuer, seniority, _ in notes
    )
    legacy = create_local_df(
        spark,
        (
            (n, key, f"{issuer} {spelling}", None, None, Decimal(100))
            for n, (key, issuer, _, spelling) in enumerate(notes)
        ),
        "legacy_id long, security_id string, security_name string, base_currency string, maturity_date date, "
        "price decimal(18,6)",
    )
    links = link_by_description(
        legacy, stage_securities(make_df(spark, SECURITIES, *raw))
    )
    assert tuple(evaluate_links(links).first()) == (60, 1.0, 1.0)


def test_outlier_scores_match_reference_implementation(spark, either_plan):
    rows = [("FIG", "BOND", "USD")] * 6 + [
        ("FIG", "BOND", None),
        ("FIG", "EQUITY", None),
        ("", None, "USD"),
    ]

    def compute_surprisal(row: tuple) -> float:
        peers = [other for other in rows if other[0] == row[0]]
        return sum(
            -log2(fmean(peer[term] == row[term] for peer in peers)) for term in (1, 2)
        )

    mean_surprisal = {
        code: fmean(compute_surprisal(row) for row in rows if row[0] == code)
        for code, *_ in rows
    }
    columns = ("ASSET_CLASS_CODE", "SECURITY_TYPE", "BASE_CURRENCY")
    schema = StructType.fromDDL(
        ", ".join(f"{column.name} {column.data_type}" for column in FULL_LAYOUT)
    )
    scores = score_outliers(
        make_df(spark, schema, {}, *(dict(zip(columns, row)) for row in rows)), TODAY, 3
    ).collect()
    assert sorted(
        row.score for row in scores if row.score is not None
    ) == pytest.approx(
        sorted(compute_surprisal(row) - mean_surprisal[row[0]] for row in rows),
        abs=1e-6,
    )
    assert [(row.rarest_term, row.term_share) for row in scores if row.is_unusual] == [
        ("type=EQUITY", 1 / 8)
    ]


def test_equities_mapped_to_debt_class_are_flagged_as_outliers(spark, data_root):
    mart = open_conversion(spark, data_root / "sf0.01").mart_columns(*MART_COLUMNS)
    # Inject incorrect mappings for the test.
    is_equity = (F.col("SECURITY_TYPE") == "EQUITY") & F.col("MARKET_CAP").isNotNull()
    is_injected = is_equity & (F.crc32("SECURITY_ID") % 100 == 0)
    overrides = {"ASSET_CLASS_CODE": "FIMB", "SECURITY_ID": "planted"}
    mart = mart.withColumns(
        {
            name: F.when(is_injected, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    scores = score_outliers(mart, TODAY).collect()
    injected_rows = [row for row in scores if row.security_id == "planted"]
    assert len(scores) == mart.count()
    assert all((row.score is None) == (row.asset_class_code is None) for row in scores)
    assert len(injected_rows) >= 5 and all(
        row.is_unusual and row.term_share < 0.05 for row in injected_rows
    )
    assert sum(row.is_unusual for row in scores) < 0.05 * len(scores)
