"""Word shingling, SuperMinHash signatures (Ertl, 2017), and locality-sensitive hashing (LSH) buckets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from secweave.llm.frames import with_struct_fields
from secweave.llm.tasks import CHUNK_BYTES, Columns, map_texts
from secweave.llm.words import TokenizedTexts, run_offsets, run_indices, splitmix64

SIGNATURE_SIZE = 256
EMPTY_SLOT = np.iinfo(np.uint64).max
GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two texts are a candidate pair if their signatures match on all `rows` of any band."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, max_false_negative_rate: float
    ) -> LshBanding:
        """Return the banding with the most rows per band that meets the false negative limit at `threshold`."""
        bandings = (
            cls(SIGNATURE_SIZE // rows, rows) for rows in range(SIGNATURE_SIZE, 0, -1)
        )
        for banding in bandings:
            if (
                1 - threshold**banding.rows
            ) ** banding.bands <= max_false_negative_rate:
                return banding
        raise ValueError(f"No banding finds similarities as low as {threshold}")


def sign(docs: DataFrame, shingle_words: int, banding: LshBanding) -> DataFrame:
    """Add `n_shingles`, a 128-bit `digest` of the full shingle set, and the LSH `buckets`, one per band."""

    def compute_lsh_columns(texts: pa.Array) -> Columns:
        sets = hash_shingles(texts, shingle_words)
        by_band = compute_signatures(sets, banding.bands * banding.rows).reshape(
            len(sets), banding.bands, banding.rows
        )
        buckets = splitmix64(np.arange(banding.bands, dtype=np.uint64) + 1)
        for row in range(banding.rows):
            buckets = splitmix64(buckets + by_band[:, :, row])
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [blake2b(shingles, digest_size=16).digest() for shingles in sets],
            "buckets": list(buckets.view(np.int64)),
        }

    schema_ddl = "n_shingles long, digest binary, buckets array<long>"
    return with_struct_fields(
        docs,
        map_texts(docs.sparkSession, compute_lsh_columns, schema_ddl, CHUNK_BYTES // 2),
    )


def compute_signatures(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature, one row of `n_slots` values, for each set of 64-bit hashes.

    Each element seeds its own permutation of the slots and generates a value between j and j + 1 for the slot
    at rank j; each slot keeps its minimum. One element is therefore unlikely to dominate many slots, which gives
    lower variance than MinHash. All elements are processed rank by rank, and a set terminates early once all of
    its slots are filled, since later ranks can only produce larger values.
    """
    set_sizes = np.array([len(elements) for elements in sets])
    signatures = np.full((len(sets), n_slots), EMPTY_SLOT)
    seeds = np.concatenate(sets)
    row_offsets = run_indices(set_sizes) * n_slots
    active_sets = np.flatnonzero(set_sizes)
    permutations = perm_offsets = None
    for rank in range(n_slots):
        random_bits = splitmix64(seeds + (rank + 1) * GOLDEN_RATIO % 2**64)
        slot = swap_index = rank + ((random_bits >> 32) * (n_slots - rank) >> 32).view(
            np.int64
        )
        if rank:
            slot = permutations[perm_offsets + swap_index]
            permutations[perm_offsets + swap_index] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            row_offsets + slot,
            random_bits & 0xFFFFFFFF | rank << 32,
        )

        has_empty_slot = (signatures[active_sets] == EMPTY_SLOT).any(axis=1)
        if not has_empty_slot.any():
            break
        is_active = np.repeat(has_empty_slot, set_sizes[active_sets])
        seeds = seeds[is_active]
        row_offsets = row_offsets[is_active]
        active_sets = active_sets[has_empty_slot]
        if rank:
            perm_offsets = perm_offsets[is_active]
        else:
            # Large sets finish at the first rank, so only elements of small sets need a stored permutation.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(seeds)
            )
            perm_offsets = np.arange(len(seeds)) * n_slots
            permutations[perm_offsets + swap_index[is_active]] = 0
    return signatures


def hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
    shingles = np.uint64(0)
    for word in _shingle_columns(words.hashes(), words.counts, shingle_words):
        shingles = splitmix64(shingles + word)
    return _split_into_sets(shingles, _shingle_counts(words.counts, shingle_words))


def factorize_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as zero-based codes local to this batch, with no hash collisions."""
    words = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
    shingles = 0
    for word in _shingle_columns(
        words.codes.astype(np.int64) + 1, words.counts, shingle_words
    ):
        shingles, _ = pd.factorize(shingles * (len(words.distinct) + 1) + word)
    return _split_into_sets(shingles, _shingle_counts(words.counts, shingle_words))


def _shingle_counts(n_words: np.ndarray, shingle_words: int) -> np.ndarray:
    return np.maximum(n_words - shingle_words + 1, n_words > 0)


def _shingle_columns(
    words: np.ndarray, n_words: np.ndarray, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield the first word of every shingle, then the second, and so on. Short texts are zero-padded."""
    n_shingles = _shingle_counts(n_words, shingle_words)
    offsets = run_offsets(n_words)
    starts = np.arange(n_shingles.sum()) + np.repeat(
        offsets[:-1] - run_offsets(n_shingles)[:-1], n_shingles
    )
    text_lengths = np.repeat(n_words, n_shingles)
    for position in range(shingle_words):
        yield np.where(
            position < text_lengths, words.take(starts + position, mode="clip"), 0
        )


def _split_into_sets(elements: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    sets = []
    for part in map(np.sort, np.split(elements, np.cumsum(sizes)[:-1])):
        sets.append(np.concatenate([part[:1], part[1:][part[1:] != part[:-1]]]))
    return sets
