"""I-Match document fingerprints with lexicon randomisation, using built-in functions only.

Very common terms are uninformative, and very rare ones are typos and noise. The lexicon holds the mid-frequency
terms, and a text's signature is the hash of its distinct lexicon terms in sorted order. Changing one term changes
that hash, so the lexicon is also split into random subsets, each with its own signature. An edit then affects
only the subsets that contain the edited terms. Subset sizes decrease geometrically, so that for a text of any
length some subsets contain just a few of its terms.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.llm.expressions import let
from secweave.llm.frames import attach, temp_column_name, text_or_empty
from secweave.operators.lookups import lookup
from secweave.sources.scratch import materialize, materialize_and_count

# Selects terms with a document frequency between 1/20,000 and 1/5.
IDF_BAND = (math.log(5), math.log(20_000))

NUM_SUBSETS = 32
SUBSET_SHRINK_FACTOR = 0.82
SIGNATURE_DIGITS = 8

# A subset is the hash range between two adjacent boundaries. Term hashes are even and boundaries are odd.
MAX_TERM_HASH = 2**63 - 2
SUBSET_BOUNDARIES = [
    MAX_TERM_HASH + 1,
    *(
        int(MAX_TERM_HASH * SUBSET_SHRINK_FACTOR**subset) | 1
        for subset in range(1, NUM_SUBSETS)
    ),
    -1,
]

# Lexicons up to this size (about 12 bytes per term) are broadcast to every task. Larger ones use a join.
MAX_BROADCAST_TERMS = 2_000_000
TERMS_PER_SLOT = 4


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of the selected terms' 64-bit hashes (column `term`) and its row count."""

    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND, min_documents: int = 2
) -> Lexicon:
    """Select the terms in `text` whose IDF, ln(rows / rows with the term), is within `idf_band` (inclusive).

    Terms are lowercased runs of letters and digits. All rows are counted, including duplicate and empty ones.
    """
    doc_frequencies = (
        docs.select(F.explode(_hash_terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = F.log(docs.count() / F.col("count"))
    selected_df = doc_frequencies.filter(
        idf.between(*idf_band) & (F.col("count") >= min_documents)
    )
    return Lexicon(*materialize_and_count(selected_df.select("term")))


def add_fingerprints(
    docs: DataFrame, lexicon: Lexicon, text: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of each full text: its lexicon signature and per-subset signatures, joined by `:`.

    A subset containing none of the text's terms has an empty signature. A text with no lexicon terms falls back
    to all of its terms, so that such texts do not all collide. Null is treated as empty text. Identical texts get
    identical fingerprints regardless of id. Empty input gives empty output, and an existing `output` column is
    replaced.
    """
    lexicon_col = temp_column_name()
    terms = _hash_terms(text_or_empty(text))
    if lexicon.size <= MAX_BROADCAST_TERMS:
        slots = lexicon.size // TERMS_PER_SLOT | 1
        enriched_df = docs.withColumn(
            lexicon_col, _build_hash_table(lexicon, slots).scalar()
        )
        lexicon_terms = F.filter(
            terms, lambda term: F.array_contains(F.col(lexicon_col)[term % slots], term)
        )
    else:
        join_key = F.sha2(text_or_empty(text), 256)
        postings = docs.select(join_key.alias("key"), F.explode(terms).alias("term"))
        matched_df = lookup(postings, lexicon.terms, "term", "left_semi", stored=True)
        enriched_df = attach(
            docs,
            join_key,
            matched_df.groupBy("key").agg(F.collect_set("term").alias(lexicon_col)),
        )
        lexicon_terms = F.col(lexicon_col)
    fingerprint = let(
        lexicon_terms,
        lambda matched: _compute_signatures(
            F.when(F.size(matched) > 0, matched).otherwise(terms)
        ),
    )
    return enriched_df.withColumn(output, fingerprint).drop(lexicon_col)


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those that are empty in both fingerprints.

    Identical fingerprints score 1 and unrelated ones score near 0.
    """
    matches = F.zip_with(
        F.split(left, ":"),
        F.split(right, ":"),
        lambda x, y: F.when((x != "") | (y != ""), x == y),
    )
    return let(
        F.array_compact(matches),
        lambda compared: F.size(F.array_remove(compared, False)) / F.size(compared),
    )


def _hash_terms(text: Column) -> Column:
    """Return the distinct term hashes, uniformly distributed over the even, non-negative 64-bit integers."""

    def hash_term(word: Column) -> Column:
        return F.xxhash64(word).bitwiseAND(MAX_TERM_HASH)

    words = F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_remove(
        F.array_distinct(F.transform(words, hash_term)), hash_term(F.lit(""))
    )


def _build_hash_table(lexicon: Lexicon, slots: int) -> DataFrame:
    """Build a single-row hash table with an array of terms per slot, so rows can filter their terms without a join."""
    slotted_terms = lexicon.terms.select((F.col("term") % slots).alias("id"), "term")
    all_slots = slotted_terms.unionByName(
        slotted_terms.sparkSession.range(slots), allowMissingColumns=True
    )
    terms_by_slot = all_slots.groupBy("id").agg(F.collect_list("term").alias("terms"))
    return materialize(
        terms_by_slot.agg(
            F.sort_array(F.collect_list(F.struct("id", "terms")))["terms"].alias(
                "slots"
            )
        )
    )


def _compute_signatures(terms: Column) -> Column:
    """Compute one signature for all terms and one per subset.

    Terms are sorted together with the subset boundaries, so each subset is the slice between two boundaries.
    """

    def build_fingerprint(sorted_hashes: Column) -> Column:
        def hash_subset(bounds: Column, subset: Column) -> Column:
            n_terms = bounds[subset + 1] - bounds[subset] - 1
            return F.when(
                n_terms > 0,
                F.substring(
                    _hex_digest(F.slice(sorted_hashes, bounds[subset] + 2, n_terms)),
                    1,
                    SIGNATURE_DIGITS,
                ),
            )

        boundary_indices = F.filter(
            F.sequence(F.lit(0), F.size(sorted_hashes) - 1),
            lambda i: sorted_hashes[i].bitwiseAND(1) == 1,
        )
        subset_ids = F.sequence(F.lit(0), F.lit(NUM_SUBSETS - 1))
        subset_signatures = let(
            boundary_indices,
            lambda bounds: F.transform(
                subset_ids, lambda subset: hash_subset(bounds, subset)
            ),
        )
        return F.array_join(
            F.array_prepend(subset_signatures, _hex_digest(sorted_hashes)), ":", ""
        )

    return let(
        F.sort_array(F.concat(F.lit(SUBSET_BOUNDARIES), terms), asc=False),
        build_fingerprint,
    )


def _hex_digest(terms: Column) -> Column:
    return F.lower(F.lpad(F.hex(F.xxhash64(terms)), 16, "0"))
