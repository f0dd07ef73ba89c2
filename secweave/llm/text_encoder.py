"""Encode text to token ids with the `tokenizers` library, caching the results per word."""

from __future__ import annotations

import operator
import os
from functools import cached_property
from itertools import batched, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from secweave.llm.words import WordCache, TokenizedTexts, run_offsets

# A whitespace-insensitive tokenizer produces the same ids whether it encodes this whole or word by word.
SPACING_PROBE = " It's 12 o'clock,  said\tthe\ncafé owner... No? . "

CLOSING_PUNCTUATION = ".,;:!?"
ENCODE_BATCH_SIZE = 64


class TextEncoder:
    """Wraps a tokenizer file. The file is read on construction, so executors do not need access to it."""

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. No special tokens are added."""
        if self._by_word is None:
            encoded = self._encode(texts.to_pylist())
            return encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy()
        words = TokenizedTexts.between_spaces(texts)
        return words.expand(self._by_word(words.distinct))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    @cached_property
    def _by_word(self) -> WordCache | None:
        by_text = self._encode([SPACING_PROBE])
        by_word = self._encode_words(SPACING_PROBE.split())
        return (
            WordCache(self._encode_words)
            if by_text.flatten() == by_word.flatten()
            else None
        )

    def _encode(self, texts: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for batch in batched(texts, ENCODE_BATCH_SIZE):
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return pa.ListArray.from_arrays(run_offsets(lengths), np.array(ids, np.int32))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Like `_encode`, but concatenate alphabetic words for encoding and split the ids on end-of-word tokens."""
        stripped = [word.rstrip(CLOSING_PUNCTUATION) for word in words]
        is_alpha = np.fromiter(map(str.isalpha, stripped), bool, len(words))
        n_end_tokens = (
            1
            + np.fromiter(map(operator.ne, stripped, words), bool, len(words))[is_alpha]
        )
        joined = map(
            " ".join, batched(compress(words, is_alpha.tolist()), ENCODE_BATCH_SIZE)
        )
        ids = self._encode(list(joined) if self._ends_word.any() else []).flatten()
        end_offsets = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(end_offsets) != n_end_tokens.sum():
            return self._encode(words)
        alpha_ids = pa.ListArray.from_arrays(
            np.append(0, end_offsets)[run_offsets(n_end_tokens)], ids
        )
        other_ids = self._encode(list(compress(words, (~is_alpha).tolist())))
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays([alpha_ids, other_ids]).take(indices)
