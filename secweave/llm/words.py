"""Tokenize batches of text, dictionary-encoding the words so that expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CACHE_BYTES = 64 << 20


def run_indices(run_lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(run_lengths)), run_lengths)


def run_offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(run_lengths, dtype=np.int64)])


def run_sums(values: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each run of integers."""
    return np.diff(run_offsets(values)[run_offsets(run_lengths)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts in order, as `codes` indexing into `distinct`. Text i has `counts[i]` words."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts by splitting on ASCII whitespace."""
        return cls._of_lists(pc.ascii_split_whitespace(texts.cast(pa.string())))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts into lowercase runs of Unicode letters and their combining marks."""
        tokens = cls.between_spaces(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.distinct), r"(?:^\PL|[^\pL\pM])\PL*", " "
        )
        subtokens = cls.between_spaces(normalized)
        codes, counts = tokens.expand(
            pa.ListArray.from_arrays(run_offsets(subtokens.counts), subtokens.codes)
        )
        return cls(subtokens.distinct, codes, counts)

    @classmethod
    def _of_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            run_sums(is_word, token_lists.value_lengths().to_numpy()),
        )

    def expand(self, expansions: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its list in `expansions`. Return the flattened elements and their count per text."""
        expanded = expansions.take(self.codes)
        return expanded.flatten().to_numpy(), run_sums(
            expanded.value_lengths().to_numpy(), self.counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word in order, deterministic across tasks."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


class WordCache:
    """Memoizes a per-word function up to a size limit. Nothing is evicted, since frequent words appear early."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        value_indices = np.full(len(distinct_words), -1)
        value_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(value_indices < 0)
        value_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        values = pa.concat_arrays(
            [
                self._values,
                self._compute(new_words.to_numpy(zero_copy_only=False).tolist()),
            ]
        )
        if self._words.nbytes + values.nbytes < self._max_bytes:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(value_indices)
