"""Record linkage between legacy platform records and securities by name and attributes, without identifiers.

Candidate generation first tries an exact match on the full name and attributes, then a unique match on
the name skeleton and attributes. Unmatched records fall back to the sorted neighbourhood method: within
each block, the nearest securities by price and name on either side become candidates, which avoids an
all-pairs comparison. Each candidate pair is then reduced to an agreement pattern and scored by that
pattern's match rate among the other records with a known link (Fellegi and Sunter, 1969).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.codes import first_matching_label
from secweave.functions.text import empty_to_null, normalize, fill_null, words
from secweave.operators.lookups import lookup, lookup_flag, lookup_matched, union_tiers
from secweave.operators.ranking import first_per_key
from secweave.operators.sequences import following, previous, with_sequence
from secweave.sources.scratch import materialize

# Each key after the first tolerates one data error: a wrong date, a truncated name, a missing name.
BLOCKING_KEYS = (
    ("skeleton", "maturity_date", "currency"),
    ("skeleton",),
    ("first_word", "maturity_date"),
    ("currency", "maturity_date", "price"),
)

MIN_SCORE = 0.5

_MATCH_FIELDS = ["skeleton", "currency", "maturity_date", "price"]


def normalise_security_name(name: Column | str) -> Column:
    """Return the name's words and numbers in upper case without punctuation, or null if there are none."""
    return empty_to_null(
        F.array_join(words(F.replace(name, F.lit("%"), F.lit(" PCT "))), " ")
    )


def name_skeleton(name: Column | str) -> Column:
    """Build an abbreviation-insensitive key from a name's first word, numbers and remaining initials.

    "Acme Senior Note 4.5% 2031" and "ACME SR NT 4.5 PCT 2031" both give "ACME S N 4.5 P 2031".
    """
    return F.regexp_replace(
        normalise_security_name(name), r"( \p{L})\p{L}++(?!\S)", "$1"
    )


def link_by_description(
    legacy: DataFrame, securities: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Link each legacy record to a staged security, returning its `known_id`, `proposed_id` and `score`.

    `proposed_id` and `score` are null when no candidate reaches `min_score`.
    """
    records = lookup_flag(legacy, securities, "security_id", "is_known").select(
        "legacy_id",
        F.when(F.col("is_known"), F.col("security_id")).alias("known_id"),
        *_build_match_columns(normalize("base_currency"), F.col("price")),
    )
    nearest = F.min(
        F.struct(
            _price_difference().alias("price_gap"),
            _name_edit_distance().alias("name_gap"),
            "candidate.security_id",
        )
    )
    candidates = materialize(
        _find_candidates(records, securities)
        .groupBy("legacy_id", "known_id", _agreement_pattern().alias("pattern"))
        .agg(nearest["security_id"].alias("proposed_id"))
        .withColumn("is_right", (F.col("proposed_id") == F.col("known_id")).cast("int"))
    )
    pattern_stats = candidates.groupBy("pattern").agg(
        F.sum("is_right").alias("right"), F.count("is_right").alias("seen")
    )
    # Leave-one-out counts exclude the record's own outcome. Adding 1 to the denominator penalises rare patterns.
    loo_correct = F.col("right") - fill_null("is_right", 0)
    loo_total = F.col("seen") - F.col("is_right").isNotNull().cast("int")
    scored = lookup(candidates, pattern_stats, "pattern").withColumn(
        "score", loo_correct / (loo_total + 1)
    )
    best_matches = first_per_key(
        scored, ["legacy_id"], [F.desc_nulls_last("score"), "pattern"]
    )
    meets_threshold = F.col("score") >= min_score
    return best_matches.select(
        "legacy_id",
        "known_id",
        *(
            F.when(meets_threshold, F.col(name)).alias(name)
            for name in ("proposed_id", "score")
        ),
    )


def evaluate_links(links: DataFrame) -> DataFrame:
    """Return one row with the number of known links and the precision and recall measured against them."""
    true_positives = F.count_if(F.col("proposed_id") == F.col("known_id"))
    return links.dropna(subset="known_id").agg(
        F.count("*").alias("known_links"),
        F.try_divide(true_positives, F.count("proposed_id")).alias("precision"),
        F.try_divide(true_positives, F.count("*")).alias("recall"),
    )


def _build_match_columns(currency: Column, price: Column) -> list[Column]:
    values = (
        name_skeleton("security_name"),
        empty_to_null(currency),
        F.col("maturity_date"),
        F.round(price, 2),
    )
    return [
        normalise_security_name("security_name").alias("name"),
        *(value.alias(name) for name, value in zip(_MATCH_FIELDS, values)),
    ]


def _first_word(skeleton_col: str) -> Column:
    return F.substring_index(skeleton_col, " ", 1)


def _find_candidates(records: DataFrame, securities: DataFrame) -> DataFrame:
    """Return at least one row per record, with a security's id and attributes as `candidate` (null if none)."""
    # Collapse indistinguishable securities into one candidate, flagged so the model learns to score it lower.
    min_id = F.min("security_id")
    max_id = F.max("security_id")
    distinct_securities = materialize(
        securities.dropna(subset="security_id")
        .groupBy(*_build_match_columns(F.col("currency_iso"), F.col("latest_price")))
        .agg(min_id.alias("security_id"), (min_id != max_id).alias("has_twin"))
    )
    candidate = F.struct(*distinct_securities.columns)
    match_tiers, unmatched = [], records
    for fields in (["name", *_MATCH_FIELDS], _MATCH_FIELDS):
        join_key = F.struct(*fields).alias("terms")
        by_key = distinct_securities.groupBy(join_key).agg(
            F.first(candidate).alias("candidate"), F.count("*").alias("rivals")
        )
        unambiguous = by_key.filter(F.col("rivals") == 1).drop("rivals")
        joined = materialize(
            lookup(unmatched.select("*", join_key), unambiguous, "terms").drop("terms")
        )
        match_tiers.append(joined.dropna(subset="candidate"))
        unmatched = joined.filter(F.isnull("candidate")).drop("candidate")
    return union_tiers(
        *match_tiers, _find_nearest_by_price(unmatched, distinct_securities)
    )


def _explode_blocking_keys(df: DataFrame) -> DataFrame:
    hashes = (
        F.xxhash64(F.lit(index), *fields) for index, fields in enumerate(BLOCKING_KEYS)
    )
    df = df.withColumn("first_word", _first_word("skeleton"))
    return df.withColumn("neighbourhood", F.explode(F.array(*hashes))).drop(
        "first_word"
    )


def _find_nearest_by_price(records: DataFrame, securities: DataFrame) -> DataFrame:
    """Return one row per record, block and direction, with the nearest security as `candidate` (null if none)."""
    keyed_records = _explode_blocking_keys(records)
    keyed_securities = lookup_matched(
        _explode_blocking_keys(securities), keyed_records, "neighbourhood"
    )
    security = F.struct(*securities.columns)
    is_security = F.col("security_id").isNotNull()
    neighbours = with_sequence(
        keyed_records.unionByName(keyed_securities, allowMissingColumns=True),
        ["neighbourhood"],
        [
            "price",
            "skeleton",
            "maturity_date",
            "currency",
            "name",
            "security_id",
            "legacy_id",
        ],
        below=previous(security, among=is_security),
        above=following(security, among=is_security),
    )
    return neighbours.filter(~is_security).select(
        *records.columns, F.explode(F.array("below", "above")).alias("candidate")
    )


def _price_difference() -> Column:
    return F.abs(F.col("price") - F.col("candidate.price"))


def _name_edit_distance() -> Column:
    return F.levenshtein("name", "candidate.name")


def _agreement_pattern() -> Column:
    """Encode the per-field agreement between a record and its candidate as one of a few thousand patterns."""

    def compare_field(field: str, **partial_matches: Column) -> Column:
        left = F.col(field)
        right = F.col(f"candidate.{field}")
        null_cases = {
            "neither": left.isNull() & right.isNull(),
            "missing": left.isNull() | right.isNull(),
        }
        return first_matching_label(
            {**null_cases, "same": left == right, **partial_matches}, "different"
        )

    length_diff = F.length("candidate.name") - F.length("name")
    comparisons = (
        compare_field("name", shortened=_name_edit_distance() == length_diff),
        compare_field(
            "skeleton",
            cut=F.col("candidate.skeleton").startswith(F.col("skeleton")),
            issuer=_first_word("skeleton") == _first_word("candidate.skeleton"),
        ),
        compare_field("currency"),
        compare_field(
            "maturity_date",
            days=F.abs(F.datediff("maturity_date", "candidate.maturity_date")) <= 3,
        ),
        compare_field(
            "price",
            cent=_price_difference() * 100 <= 1,
            stale=_price_difference() * 10 <= F.abs("price"),
        ),
        F.col("candidate.has_twin").cast("string"),
    )
    return F.when(F.col("candidate").isNotNull(), F.concat_ws(" ", *comparisons))
