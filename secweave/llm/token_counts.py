"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is a byte trie. When a node has no transition for the next byte, longest-match-first emits
some pieces and resumes with the remaining suffix. Each node precomputes that piece count and the suffix's
node (its failure link), so no byte is read twice (Song et al., Fast WordPiece Tokenization, 2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from secweave.llm.frames import with_struct_fields
from secweave.llm.tasks import CHUNK_BYTES, Columns, map_texts
from secweave.llm.words import WordCache, TokenizedTexts, run_sums

# Words never contain a space, so it is a safe marker for word-initial pieces.
WORD_START = b" "
ROOT, NOWHERE = 0, -1
UNTOKENIZABLE = -1


class PieceCounter:
    """A piece-counting automaton for a vocabulary whose word-initial pieces begin with a space."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for piece in filter(None, pieces):
            node = ROOT
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)

        self._children = children
        self._failure = [NOWHERE] * len(children)
        self._popped = [0] * len(children)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = ROOT, 1
                else:
                    self._failure[node], n_popped = self._read(
                        self._failure[parent], [byte]
                    )
                    self._popped[node] = self._popped[parent] + n_popped

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], prefix: str = "##"
    ) -> PieceCounter:
        """Build a counter from a vocabulary that marks continuation pieces with `prefix`, as in a `vocab.txt`."""
        return cls(
            (
                piece.removeprefix(prefix).encode()
                if piece.startswith(prefix)
                else WORD_START + piece.encode()
            )
            for piece in pieces
            if piece
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> PieceCounter:
        """Build a counter from a SentencePiece model, including byte pieces but not control or unknown symbols."""
        model = SentencePieceProcessor(model_file=model_file)

        def get_piece_bytes(index: int) -> bytes:
            piece = model.id_to_piece(index)
            return (
                bytes([int(piece[1:-1], 16)])
                if model.is_byte(index)
                else piece.replace("▁", " ").encode()
            )

        return cls(
            get_piece_bytes(i)
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i))
        )

    def _read(self, node: int, data: Iterable[int]) -> tuple[int, int]:
        """Consume `data` starting at `node`, and return the final node and the number of pieces emitted."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        n_pieces = 0
        for byte in data:
            while node != NOWHERE and byte not in children[node]:
                node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
            if node == NOWHERE:
                break
            node = children[node][byte]
        return node, n_pieces

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or `UNTOKENIZABLE` if greedy matching fails."""
        node, n_pieces = self._read(ROOT, WORD_START + word.encode())
        while node > ROOT:
            node, n_pieces = self._failure[node], n_pieces + self._popped[node]
        return n_pieces if node == ROOT else UNTOKENIZABLE

    @cached_property
    def count_distinct(self) -> WordCache:
        """A cached version of `count` that takes an Arrow array of distinct words."""
        return WordCache(
            lambda words: pa.array(
                np.fromiter(map(self.count, words), np.int32, len(words))
            )
        )


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for the full `text`, without a shuffle.

    Words are split on ASCII whitespace. An untokenizable word counts as one unknown token. All three counts
    are zero for null or empty text. Rows are counted independently, including duplicates.
    Empty input gives empty output, and existing columns with the same names are overwritten.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(counter)

    def count_chunk(texts: pa.Array) -> Columns:
        words = TokenizedTexts.between_spaces(texts)
        piece_counts = counter_bc.value.count_distinct(words.distinct).to_numpy()[
            words.codes
        ]
        is_unknown = piece_counts == UNTOKENIZABLE
        return {
            "n_words": words.counts,
            "n_tokens": run_sums(np.where(is_unknown, 1, piece_counts), words.counts),
            "n_unknown": run_sums(is_unknown, words.counts),
        }

    schema_ddl = "n_words long, n_tokens long, n_unknown long"
    return with_struct_fields(
        docs, map_texts(docs.sparkSession, count_chunk, schema_ddl, 4 * CHUNK_BYTES)
    )
