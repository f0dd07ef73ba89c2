"""Edge-case tests for column expressions."""

from __future__ import annotations

import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from secweave.functions import codes, identifiers, text, tokens
from secweave.functions.conversions import convert_or_raise, try_convert
from secweave.plans.target import SECURITY_TYPE_GROUPS
from secweave.session import create_local_df


def assert_maps(spark, expression, expected: dict, data_type: str = "string"):
    df = create_local_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", expression).collect()) == expected


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode + 1))
    assert text.SPACE_SEPARATORS == "".join(
        char for char in characters if unicodedata.category(char) == "Zs"
    )


def test_normalize_strips_spaces_but_not_tabs(spark):
    expected = {
        " eq ": "EQ",
        "\u00a0eq\u3000": "EQ",
        "eq\t": "EQ\t",
        " \u2003": "",
        "é ": "É",
        None: None,
    }
    assert_maps(spark, text.normalize("value"), expected)


def test_contains_any_supports_like_wildcards_without_escaping(spark):
    matching = ["a secX", "Pool\n2031", "a\\b"]
    non_matching = ["Securities", "sec", "ab"]
    expected = (
        dict.fromkeys(matching, True)
        | dict.fromkeys(non_matching, False)
        | {None: None}
    )
    assert_maps(
        spark, text.contains_any("value", ["sec_", "Pool%31", "a\\b"]), expected
    )


CONVERSIONS = {
    "date": (
        {
            "2024-02-29": date(2024, 2, 29),
            "\u00a02026-01-05 ": date(2026, 1, 5),
            "9999-12-31": date.max,
        },
        [
            "2026-02-29",
            "2026",
            "2026-1-5",
            "2026-01-05\t",
            "2026-01-05 6:00:00",
            "0000-01-01",
            "27/02/2026",
            "",
        ],
    ),
    "timestamp_ntz": (
        {
            "2026-03-02 6:05:00": datetime(2026, 3, 2, 6, 5),
            " 2026-03-08 02:30:59": datetime(2026, 3, 8, 2, 30, 59),
        },
        [
            "2026-02-30 9:00:00",
            "2026-03-02",
            "2026-03-02T06:05:00",
            "2026-03-02 24:00:00",
            "2026-03-02 6:05:00.5",
        ],
    ),
    "decimal(10,6)": (
        {
            "1.0000005": Decimal("1.000001"),
            "-1.0000005": Decimal("-1.000001"),
            "+.5": Decimal("0.5"),
            " 7. ": Decimal(7),
            "1.23E+02": Decimal(123),
            "0E+50": Decimal(0),
            "1e-99999999": Decimal(0),
        },
        [
            "12345.5",
            "9999.9999995",
            "1e99999999",
            "1,204.50",
            "4.5%",
            "NaN",
            "1d",
            "١",
            ".",
            "",
        ],
    ),
    "int": ({"+007": 7, " -2147483648": -(2**31)}, ["2147483648", "2.0", "L2", ""]),
}


@pytest.mark.parametrize("data_type", CONVERSIONS)
def test_try_convert_accepts_only_supported_formats(spark, data_type):
    valid, invalid = CONVERSIONS[data_type]
    assert_maps(
        spark, try_convert("value", data_type), valid | dict.fromkeys([*invalid, None])
    )


def test_strict_conversion_preserves_nulls_and_reports_invalid_value(spark):
    assert_maps(spark, convert_or_raise("value", "int"), {"1": 1, None: None})
    with pytest.raises(
        SparkRuntimeException, match="value: 'L2' does not convert to int"
    ):
        assert_maps(spark, convert_or_raise("value", "int"), {"L2": None})


def test_flag_decoding_and_status_encoding(spark):
    assert_maps(
        spark,
        codes.decode_tristate_flag("value"),
        {" a": True, "I": False, "X": None, "": None, None: None},
    )
    assert_maps(
        spark,
        codes.decode_binary_flag("value"),
        {"y ": True, "N": False, "X": False, None: False},
    )
    assert_maps(
        spark,
        codes.encode_status("value"),
        {True: "A", False: "I", None: "U"},
        "boolean",
    )


def test_recode_values_uses_default_for_unmapped_values(spark):
    expected = {
        "STK": "EQUITY",
        "MM": "CASH_EQUIV",
        "FIXED_INCOME": "OTHER",
        "": "OTHER",
        None: "OTHER",
    }
    assert_maps(
        spark, codes.recode_values("value", SECURITY_TYPE_GROUPS, "OTHER"), expected
    )


# The valid identifiers are standard reference examples; the invalid ones are synthetic.
@pytest.mark.parametrize(
    ("kind", "valid", "mistyped", "malformed"),
    [
        (
            "cusip",
            ["037833100", "38259P508"],
            ["037833101", "38259Q508"],
            ["37833100", "3.78E+07", "03783310A", ""],
        ),
        (
            "isin",
            ["US0378331005", "AU0000XVGZA3"],
            ["US0378331004"],
            ["120378331005", "US037833100", "US0378331005\n"],
        ),
        (
            "sedol",
            ["0263494", "B0YBKJ7"],
            ["0263495", "B0YBKL7"],
            ["263494", "b0ybkj7"],
        ),
    ],
)
def test_detects_identifier_format_and_check_digit_errors(
    spark, kind, valid, mistyped, malformed
):
    errors = dict.fromkeys(mistyped, "check_digit") | dict.fromkeys(malformed, "format")
    expected = dict.fromkeys([*valid, None]) | errors
    assert_maps(spark, identifiers.identifier_error("value", kind), expected)


def test_matchable_identifier_rejects_placeholders_but_allows_invalid_check_digits(
    spark,
):
    expected = {
        "037833101": "037833101",
        "000000000": None,
        "XXXXXXXXX": None,
        "03783310": None,
        "0378331-1": None,
    }
    assert_maps(spark, identifiers.matchable_identifier("value", "cusip"), expected)


def test_ngram_and_bucket_tokens(spark):
    assert_maps(
        spark,
        tokens.extract_unigrams_and_bigrams("value"),
        {"Loan Pool 5% B": ["LOAN", "POOL", "LOAN POOL"], None: []},
    )
    buckets = {-1: "x=below 0", 0: "x=0 to 5", 5: "x=5 or more", None: "x=none"}
    assert_maps(
        spark,
        tokens.tagged("x", tokens.bucketize(F.col("value"), 0, 5)),
        buckets,
        "int",
    )
