"""Detect and mask personal data (PII) using only built-in Spark functions, without a shuffle.

A regular expression finds candidate spans, a validator checks them, and context words adjust their score.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.llm.expressions import prefix_scan, let
from secweave.llm.frames import text_or_empty

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.15

# Maximum length of one code point in UTF-8.
MAX_UTF8_CHAR_BYTES = 4

# Words that suggest a nearby number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "version",
    "serial",
    "tracking",
    "isbn",
    "sku",
)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a non-empty digit string ends in a valid Luhn check digit."""
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: F.when(
            index % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    return (
        F.aggregate(weighted, F.lit(0), lambda total, digit: total + digit.cast("int"))
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 7064 check digits after the country code of an uppercase alphanumeric account number."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(14, 19),
        passes_luhn(_extract_digits(match)),
    ).otherwise(False)


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    Candidates are the leftmost non-overlapping matches of `pattern`; those that fail `is_valid` are dropped.
    `clue` is a cheap prefilter pattern that every match contains. `context` lists words that raise `score`.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: Sequence[str]
    clue: str = "[0-9]"


PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "fax", "call")

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long character runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.85,
        ("email", "mail", "contact", "write", "reply"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        0.7,
        ("ip", "address", "host", "server", "client"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.75,
        ("card", "credit", "debit", "visa", "payment"),
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, PHONE_CONTEXT_WORDS
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        _is_iban,
        0.85,
        ("iban", "account", "bank", "transfer"),
    ),
    # These two have no checksum, so they reach the default threshold only with a context word.
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.35,
        ("ssn", "social security"),
    ),
    Recognizer(
        "tel",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _is_phone,
        0.35,
        PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `score` of each match in the full `text`.

    Offsets are zero-based code point positions, with the end exclusive. Spans are sorted by start, then by
    recognizer order; spans of different kinds may overlap. Rows are processed independently, including duplicates.
    Null or empty text has no spans, empty input returns no rows, and an existing `spans` column is overwritten.
    """
    return docs.withColumn(
        "spans", _find_spans(text_or_empty(), recognizers, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each detected span in `text` with a tag for its kind, such as `<EMAIL>`. Null text stays null.

    Overlapping spans are merged and tagged with the kind of the first.
    """

    def replace_spans(spans: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(slice_text(max_ends[index], span["start"]), tag),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), tail)

    def mask_text(spans: Column) -> Column:
        max_ends = prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
        masked = let(
            F.split(text_or_empty(), ""),
            lambda chars: let(max_ends, lambda ends: replace_spans(spans, chars, ends)),
        )
        return F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))

    return docs.withColumn(
        "text", let(_find_spans(text_or_empty(), recognizers, min_score), mask_text)
    )


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    kinds = F.lit([recognizer.kind for recognizer in recognizers])
    prefilter = "|".join(dict.fromkeys(recognizer.clue for recognizer in recognizers))

    def search(full_text: Column) -> Column:
        def run_recognizers(encoded: Column) -> Column:
            return F.array(
                *(
                    _find_validated_matches(full_text, encoded, recognizer, rank)
                    for rank, recognizer in enumerate(recognizers)
                )
            )

        candidates = F.flatten(
            F.array_compact(
                let(F.make_valid_utf8(full_text).cast("binary"), run_recognizers)
            )
        )
        accepted = F.filter(candidates, lambda span: span["score"] >= min_score)
        spans = F.transform(
            F.sort_array(accepted),
            lambda span: F.struct(
                kinds[span["rank"]], span["start"], span["end"], span["score"]
            ),
        )
        return F.when(full_text.rlike(prefilter), spans.cast(SPANS_SCHEMA)).otherwise(
            F.array().cast(SPANS_SCHEMA)
        )

    return let(text, search)


def _find_validated_matches(
    text: Column, encoded: Column, recognizer: Recognizer, rank: int
) -> Column:
    """Return one recognizer's matches, with a null score for invalid ones, or null if none is valid.

    Spark does not return match offsets, so they are computed from the cumulative lengths of matches and gaps.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(matches, lambda match, i: length(gaps[i]) + length(match)),
                operator.add,
            )

        def build_span(entry: Column) -> Column:
            match = entry["match"]
            end = entry["end"]
            byte_end = entry["byte_end"]
            context = _extract_context(
                encoded, byte_end - F.octet_length(match), byte_end
            )
            return F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.when(
                    recognizer.is_valid(match),
                    let(context, partial(_score_match, recognizer)),
                ).alias("score"),
            )

        located = F.arrays_zip(
            matches, compute_end_offsets(F.length), compute_end_offsets(F.octet_length)
        )
        return F.transform(
            located.cast("array<struct<match: string, end: int, byte_end: int>>"),
            build_span,
        )

    def validate_matches(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(
            F.exists(matches, lambda match: recognizer.is_valid(match)), spans
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), validate_matches
    )


def _extract_context(encoded: Column, start: Column, end: Column) -> Column:
    """Return the text on both sides of a byte range, including any other matches.

    Slices the UTF-8 bytes because slicing by character would rescan the text from the start for every match.
    """
    context_bytes = MAX_UTF8_CHAR_BYTES * CONTEXT_CHARS
    context_start = F.greatest(start - context_bytes, F.lit(0))
    before = F.substring(encoded, context_start + 1, start - context_start)
    after = F.substring(encoded, end + 1, context_bytes)
    n_chars = F.lit(CONTEXT_CHARS)
    return F.concat_ws(
        " ",
        F.right(before.cast("string"), n_chars),
        F.left(after.cast("string"), n_chars),
    )


def _score_match(recognizer: Recognizer, nearby: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternatives = "|".join(rf"\Q{word}\E" for word in words)
        return (
            nearby.rlike(rf"(?iu)\b(?:{alternatives})\b").cast("int")
            if words
            else F.lit(0)
        )

    adjustment = CONTEXT_BONUS * contains_any(
        recognizer.context
    ) - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 6)
