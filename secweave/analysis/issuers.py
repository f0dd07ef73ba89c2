"""Issuer name resolution: detect misspellings and build an issuer master from all spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import first_matching_label
from secweave.functions.text import empty_to_null, normalize, trim, words
from secweave.operators.components import connected_components
from secweave.operators.lookups import lookup, lookup_flag, lookup_matched
from secweave.operators.ranking import first_per_key
from secweave.operators.similarity import similar_pairs, transposed_pairs
from secweave.sources.scratch import materialize

# Legal-form suffixes and their connecting words, which do not distinguish one issuer from another.
LEGAL_FORMS = """
    AG AND BV CO COMPANY CORP CORPORATION GMBH INC INCORPORATED LIMITED LLC LLP LP LTD NV PLC SA SPA THE
""".split()

# Suffixes that are often omitted but can also be the only difference between two issuers.
ENTITY_TYPE_SUFFIXES = ["GROUP", "TRUST"]

# Common abbreviations within names.
ABBREVIATIONS = {
    "AGCY": "AGENCY",
    "ASSN": "ASSOCIATION",
    "BK": "BANK",
    "FINL": "FINANCIAL",
    "GRP": "GROUP",
    "HLDGS": "HOLDINGS",
    "INTL": "INTERNATIONAL",
    "MFG": "MANUFACTURING",
    "MTG": "MORTGAGE",
    "NATL": "NATIONAL",
    "SVCS": "SERVICES",
}

# A name one edit away from another is a typo only if the other is at least this many times as frequent.
MISSPELLING_RATIO = 4

# A typo can occur this many times by chance. Higher counts must be consistent with the estimated typo rate.
MAX_RARE_TYPO_COUNT = 5
TYPO_RATE_ITERATIONS = 3

# Numbers, single letters and Roman numerals distinguish series within an issuer family.
_NUMBER = r"\d+"
_LETTER_MARK = r"\b(?:[A-Z]|[IVX]+)\b"


def find_similar_issuer_names(securities: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all pairs of distinct normalised issuer names in the raw securities within `max_edits` edits."""
    names = securities.select(empty_to_null(normalize("issuer_name")).alias("name"))
    return similar_pairs(names, "name", max_edits).toDF("name_a", "name_b", "distance")


def normalise_issuer_name(name: Column | str) -> Column:
    """Normalise case, strip punctuation and expand abbreviations in an issuer name."""
    expansions = F.create_map(
        *(F.lit(word) for pair in ABBREVIATIONS.items() for word in pair)
    )
    tokens = words(F.translate(name, ".'’", ""))
    text = F.array_join(
        F.transform(
            tokens, lambda word: F.coalesce(F.try_element_at(expansions, word), word)
        ),
        " ",
    )
    return F.coalesce(empty_to_null(text), normalize(name))


def _strip_affixes(suffixes: list[str], name: Column | str) -> Column:
    """Strip a leading THE and any trailing sequence of `suffixes` from a normalised name."""
    return F.regexp_replace(name, rf"\ATHE |(?: (?:{'|'.join(suffixes)})\b)++\z", "")


def _core_name(stem: Column | str) -> Column:
    return _strip_affixes(LEGAL_FORMS + ENTITY_TYPE_SUFFIXES, stem)


def resolve_issuers(
    securities: DataFrame, misspelling_ratio: float = MISSPELLING_RATIO
) -> DataFrame:
    """Build the issuer master, mapping each spelling in the raw securities to an issuer id and preferred name.

    Spellings resolve to the same issuer if their stems (names without the legal form) are equal, or if one is a
    typo of the other. A typo is one edit away, in any word, and no more frequent than the typo rate estimated from
    the input allows. Two regularly used names therefore remain separate issuers, however different their counts.
    The same applies to names that differ only by a Trust or Group suffix.

    The spelling used by the most securities is preferred. `match` describes how each spelling relates to it:
    `preferred`, `variant` (equal apart from these suffixes) or `misspelling`.
    """
    name_counts = securities.groupBy("issuer_name").agg(
        F.count("*").alias("security_count")
    )
    normalised = name_counts.filter(trim("issuer_name") != "").withColumn(
        "plain", normalise_issuer_name("issuer_name")
    )
    spellings = materialize(
        normalised.withColumn("stem", _strip_affixes(LEGAL_FORMS, "plain"))
    )

    components = connected_components(
        _find_typo_corrections(spellings, misspelling_ratio), "stem", "meant"
    )
    clustered = lookup(spellings, components, {"stem": "node"}, stored=True).withColumn(
        "issuer_id", F.md5(F.coalesce("component", "stem"))
    )

    preferred = F.min(
        F.struct(-F.col("security_count"), trim("issuer_name").alias("name"), "stem")
    )
    issuers = clustered.groupBy("issuer_id").agg(
        preferred.alias("preferred"),
        F.count("*").alias("issuer_spellings"),
        F.sum("security_count").alias("issuer_securities"),
    )
    match_conditions = {
        "preferred": trim("issuer_name") == F.col("preferred.name"),
        "variant": _core_name("stem") == _core_name("preferred.stem"),
    }
    return lookup(clustered, issuers, "issuer_id").select(
        "issuer_name",
        "issuer_id",
        F.col("preferred.name").alias("preferred_name"),
        first_matching_label(match_conditions, "misspelling").alias("match"),
        "security_count",
        "issuer_spellings",
        "issuer_securities",
    )


def match_issuer_mentions(mentions: DataFrame, securities: DataFrame) -> DataFrame:
    """Resolve each statement line (`mention_id`, `issuer_name`) to an issuer and flag issuers that have securities.

    Statements and securities are resolved together, so common spellings in either source correct typos in the
    other. Redelivered lines are deduplicated, and names with no letter or digit get no issuer.
    """
    unique_mentions = materialize(
        mentions.select("mention_id", "issuer_name").distinct()
    )
    names = securities.select("issuer_name").union(
        unique_mentions.select("issuer_name")
    )
    issuer_master = materialize(
        resolve_issuers(names.filter(F.col("issuer_name").rlike(r"[\p{L}\p{N}]")))
    )
    issuers_with_securities = lookup_matched(issuer_master, securities, "issuer_name")
    issuers = lookup_flag(
        issuer_master, issuers_with_securities, "issuer_id", "has_securities"
    )
    issuer_lookup = issuers.select(
        "issuer_name", "issuer_id", "preferred_name", "match", "has_securities"
    )
    return lookup(unique_mentions, issuer_lookup, "issuer_name")


def _find_typo_corrections(spellings: DataFrame, ratio: float) -> DataFrame:
    """Map each misspelled or variant `stem` to its more frequent correction, `meant`.

    Each stem links only to its most frequent neighbour, so a typo close to two names never merges them.
    """
    security_count = F.col("security_count")
    has_suffix = F.col("plain") != _core_name("stem")
    totals = F.sum(security_count).alias("uses"), F.sum(
        F.when(has_suffix, security_count).otherwise(0)
    ).alias("uses_with_ending")
    stems = materialize(spellings.groupBy("stem").agg(*totals))
    candidates = (
        _find_single_edit_pairs(spellings)
        .union(stems.select("stem", _core_name("stem")))
        .filter("stem <> meant")
    )
    symmetric_pairs = (
        candidates.select(F.stack(F.lit(2), "stem", "meant", "meant", "stem"))
        .toDF("stem", "meant")
        .distinct()
    )
    pairs = lookup(materialize(symmetric_pairs), stems, "stem", "inner")
    pairs = lookup(
        pairs,
        stems.selectExpr("stem AS meant", "uses AS meant_uses"),
        "meant",
        "inner",
        stored=True,
    )
    pairs = materialize(
        pairs.filter("uses < meant_uses OR uses = meant_uses AND stem < meant")
    )

    is_variant = _core_name("stem") == _core_name("meant")
    meets_ratio = F.col("meant_uses") >= ratio * F.col("uses")
    max_typo_count = _max_expected_typo_count(
        _estimate_typo_rate(pairs.filter(~is_variant & meets_ratio))
    )
    is_typo = meets_ratio & (F.col("uses") <= max_typo_count)
    corrections = pairs.filter(
        F.when(is_variant, F.col("uses_with_ending") <= max_typo_count).otherwise(
            is_typo
        )
    )
    return first_per_key(corrections, ["stem"], [F.desc("meant_uses"), "meant"])


def _find_single_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return stem pairs whose full names or stems differ by one substitution, insertion, deletion or transposition."""
    texts = materialize(
        spellings.select(F.explode(F.array("plain", "stem")).alias("text")).distinct()
    )
    edit_pairs = (
        similar_pairs(texts, "text", max_edits=1)
        .drop("distance")
        .union(transposed_pairs(texts, "text"))
    )

    # Handle typos in the legal form even if the correct form never appears for this issuer.
    last_word = F.substring_index("text", " ", -1)

    def is_typo_of(form: Column) -> Column:
        is_anagram = F.sort_array(F.split(last_word, "")) == F.sort_array(
            F.split(form, "")
        )
        return F.levenshtein(last_word, form, 2).between(
            1, F.when(is_anagram, 2).otherwise(1)
        )

    without_last_word = F.regexp_replace("text", r" [^ ]++\z", "")
    legal_forms = F.lit([form for form in LEGAL_FORMS if len(form) > 2])
    legal_form_typos = texts.filter(F.exists(legal_forms, is_typo_of)).select(
        "text", without_last_word
    )
    edit_pairs = edit_pairs.union(legal_form_typos).filter(
        ~_is_different_series("left", "right")
    )
    return edit_pairs.select(
        _strip_affixes(LEGAL_FORMS, "left").alias("stem"),
        _strip_affixes(LEGAL_FORMS, "right").alias("meant"),
    )


def _is_different_series(left_col: str, right_col: str) -> Column:
    """Check whether two names differ in a number or series letter, ignoring a single letter split off by a typo."""
    (left_numbers, right_numbers), (left_letters, right_letters) = (
        [
            F.regexp_extract_all(name, F.lit(pattern), 0)
            for name in (left_col, right_col)
        ]
        for pattern in (_NUMBER, _LETTER_MARK)
    )
    return (left_numbers != right_numbers) | (
        F.size(left_letters) == F.size(right_letters)
    ) & (left_letters != right_letters)


def _max_expected_typo_count(rate: float) -> Column:
    """Return the count threshold for a typo: its expected count plus four standard deviations and a fixed allowance."""
    expected = F.col("meant_uses") * rate
    return MAX_RARE_TYPO_COUNT + expected + 4 * F.sqrt(expected)


def _estimate_typo_rate(candidates: DataFrame) -> float:
    """Estimate the frequency of one specific typo as a fraction of the correct name's count.

    Only typos that occurred are observed, so the rate is inferred from repeats: for a rare observed typo, the mean
    number of repeats is half its expected count. Repeats are averaged per name so each name counts once. Iteration
    starts from the rarest typos and adds those consistent with the current rate, which excludes established names.
    """
    rate = 0.0
    for _ in range(TYPO_RATE_ITERATIONS):
        typos = candidates.filter(F.col("uses") <= _max_expected_typo_count(rate))
        by_name = typos.groupBy("meant", "meant_uses").agg(
            F.avg(F.col("uses") - 1).alias("repeats")
        )
        rate = by_name.agg(2 * F.sum("repeats") / F.sum("meant_uses")).first()[0] or 0.0
    return rate
