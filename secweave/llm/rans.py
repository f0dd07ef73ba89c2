"""A static range asymmetric numeral system (rANS) coder for token ids.

Ids are split into independently decodable blocks. Within a block they are interleaved across lanes, each with a
64-bit state, which share one stream of 32-bit words. Coding is vectorized over all lanes of all blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from secweave.llm.words import run_offsets

NUM_LANES = 32
BLOCK_TOKENS = 512 * NUM_LANES
STATE_LOWER_BOUND = 1 << 31
MIN_PRECISION_BITS = 20


class Block(NamedTuple):
    """An encoded block: the decoder's initial lane states, the renormalization words, and the checksum of the ids."""

    checkpoint: bytes
    words: bytes
    crc32: int


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were written."""


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def quantize(counts: np.ndarray) -> np.ndarray:
    """Scale positive counts to frequencies of at least 1 that sum to a power of two."""
    if not len(counts):
        return counts
    total = 1 << max(MIN_PRECISION_BITS, len(counts).bit_length() + 3)
    frequencies = (counts / counts.sum() * (total - len(counts))).astype(np.int64) + 1
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes token ids with a fixed frequency table."""

    def __init__(self, token_ids: np.ndarray, frequencies: np.ndarray):
        total = int(frequencies.sum())
        self._precision = total.bit_length() - 1
        # The last block is padded with an extra symbol that has probability 1, so it takes no space.
        self._filler = int(token_ids.max(initial=-1)) + 1
        self._frequency = np.zeros(self._filler + 1, np.uint64)
        self._frequency[token_ids] = frequencies
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._frequency[self._filler], self._first_slot[self._filler] = total, 0

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(self._filler, dtype=np.min_scalar_type(self._filler))
        return np.repeat(symbols, self._frequency[:-1].astype(np.intp))

    def encode(self, ids: np.ndarray) -> list[Block]:
        """Encode ids into blocks. Every id must be in the frequency table."""
        n_blocks = -(-len(ids) // BLOCK_TOKENS)
        padded = np.full(n_blocks * BLOCK_TOKENS, self._filler)
        padded[: len(ids)] = ids
        symbols = padded.reshape(n_blocks, BLOCK_TOKENS // NUM_LANES, NUM_LANES)
        states = np.full((n_blocks, NUM_LANES), STATE_LOWER_BOUND, np.uint64)
        words = np.zeros(symbols.shape, "<u4")
        is_emitted = np.zeros(symbols.shape, bool)
        for step in reversed(range(_count_steps(len(ids)))):
            frequency = self._frequency.take(symbols[:, step])
            needs_renorm = states >= frequency << 63 - self._precision
            words[:, step], is_emitted[:, step] = states, needs_renorm
            quotient, remainder = np.divmod(
                np.where(needs_renorm, states >> 32, states), frequency
            )
            states = (
                (quotient << self._precision)
                + remainder
                + self._first_slot.take(symbols[:, step])
            )
        return [
            Block(
                states[i].astype("<u8").tobytes(),
                words[i][is_emitted[i]].tobytes(),
                checksum(block_ids),
            )
            for i, block_ids in enumerate(_split_into_blocks(ids))
        ]

    def decode(self, blocks: Sequence[Block], n_tokens: int) -> np.ndarray:
        """Decode any consecutive blocks containing `n_tokens` ids in total, and verify each block's checksum."""
        checkpoints = b"".join(block.checkpoint for block in blocks)
        if len(blocks) != -(-n_tokens // BLOCK_TOKENS) or len(
            checkpoints
        ) != 8 * NUM_LANES * len(blocks):
            raise CorruptBlockError("A block or its checkpoint is missing")
        states = np.frombuffer(checkpoints, "<u8").reshape(len(blocks), NUM_LANES)
        stream = b"".join(block.words for block in blocks) + bytes(4)
        words = np.frombuffer(stream, "<u4", len(stream) // 4)
        last_read = (
            run_offsets([len(block.words) // 4 for block in blocks])[:-1, None] - 1
        )
        symbols = np.zeros(
            (len(blocks), BLOCK_TOKENS // NUM_LANES, NUM_LANES), np.int32
        )
        for step in range(_count_steps(n_tokens)):
            slot = states & (1 << self._precision) - 1
            symbols[:, step] = symbol = self._symbol_of_slot.take(
                slot.view(np.int64)
            ).astype(np.intp)
            states = (
                self._frequency.take(symbol) * (states >> self._precision)
                + slot
                - self._first_slot.take(symbol)
            )
            needs_renorm = states < STATE_LOWER_BOUND
            last_read = last_read[:, -1:] + np.cumsum(needs_renorm, axis=1)
            states = np.where(
                needs_renorm, states << 32 | words.take(last_read, mode="clip"), states
            )
        ids = symbols.reshape(-1)[:n_tokens]
        for i, (block, block_ids) in enumerate(zip(blocks, _split_into_blocks(ids))):
            if checksum(block_ids) != block.crc32:
                raise CorruptBlockError(f"Block {i} does not match its checksum")
        return ids


def _count_steps(n_tokens: int) -> int:
    return -(-min(n_tokens, BLOCK_TOKENS) // NUM_LANES)


def _split_into_blocks(ids: np.ndarray) -> list[np.ndarray]:
    return [
        ids[start : start + BLOCK_TOKENS] for start in range(0, len(ids), BLOCK_TOKENS)
    ]
