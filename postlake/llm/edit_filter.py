"""Blocked Bloom filters over a vocabulary, sharded by word length and probed with single-character edits.

Words are hashed with a polynomial hash of their code points, so an edit's hash can be derived in a few operations
and the edited word is only materialized on a filter hit. Each hash maps to one 64-bit block of its shard and eight
bits within that block. Shards are sized by total letter count rather than word count, so long words, which have
more edits, see no more false positives than short ones.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlake.llm.arrays import Ragged, lengths_to_offsets, to_objects

LETTERS_PER_BLOCK = 16
BLOCK_BYTES = 8

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = np.uint64(pow(_HASH_BASE, -1, 1 << 64))
_HASH_MULTIPLIER = np.uint64(0xFF51AFD7ED558CCD)
_BITS_PER_WORD = 8


class Shards(NamedTuple):
    """Global block layout of the shards: the shard for word length ``lengths[i]`` starts at block ``starts[i]``."""

    lengths: np.ndarray
    starts: np.ndarray

    @classmethod
    def sized_for(cls, word_counts_by_length: dict[int, int]) -> "Shards":
        lengths = sorted(word_counts_by_length)
        block_counts = [
            length * word_counts_by_length[length] // LETTERS_PER_BLOCK + 1
            for length in lengths
        ]
        return cls(np.array(lengths, np.int64), lengths_to_offsets(block_counts))

    def extents(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start block and block count for each word length. The count is 0 if it has no shard."""
        start, end = (
            self.starts[np.searchsorted(self.lengths, lengths, side)]
            for side in ("left", "right")
        )
        return start, end - start

    def lengths_in(self, blocks: range) -> tuple[int, int]:
        """Return the minimum and maximum word length whose shards overlap the block range."""
        return tuple(
            self.lengths[
                np.searchsorted(self.starts, [blocks[0], blocks[-1]], "right") - 1
            ].tolist()
        )


class FlattenedWords:
    """Words stored as a flat ``letters`` array, with each letter's ``word`` index and ``position`` in that word."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy()
        self.letters = np.frombuffer(
            "".join(to_objects(words)).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        ragged = Ragged.from_lengths(self.letters, self.lengths)
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.position = ragged.positions()
        self._weights = np.cumprod(np.full(self.lengths.max(), _HASH_BASE, np.uint64))[
            self.position
        ]
        prefix_sums = np.cumsum(np.insert(self.letters * self._weights, 0, 0))
        self.hashes = np.diff(prefix_sums[ragged.offsets])
        self._before = prefix_sums[:-1] - prefix_sums[ragged.offsets[self.word]]

    def without(self, indices: np.ndarray) -> np.ndarray:
        """Return, for each letter index, the hash of its word with that letter deleted."""
        suffix = (
            self.hashes[self.word[indices]]
            - self._before[indices]
            - self.letters[indices] * self._weights[indices]
        )
        return self._before[indices] + suffix * _HASH_BASE_INVERSE

    def replacing(self, indices: np.ndarray, code_point: int) -> np.ndarray:
        return (
            self.hashes[self.word[indices]]
            + (np.uint64(code_point) - self.letters[indices]) * self._weights[indices]
        )


def entries(words: pa.Array, shards: Shards) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bit mask of each word."""
    flattened = FlattenedWords(words)
    mixed = _mix_hashes(flattened.hashes)
    return _block(mixed, *shards.extents(flattened.lengths)), np.bitwise_or.reduce(
        [*_bit_masks(mixed)]
    )


def find_candidate_edits(
    words: pa.Array, alphabet: str, shards: Shards, first_block: int, blocks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
    """Yield ``(word indices, positions, replacement)`` for the edits that match a contiguous range of ``blocks``.

    Each pair of words at edit distance 1 is found once, from the longer word or, for equal lengths, the
    lexicographically greater one. The only edits probed are therefore deleting the first letter in a run of
    identical letters and substituting a smaller letter.
    """
    flattened = FlattenedWords(words)

    def probe(
        indices: np.ndarray,
        hashes: np.ndarray,
        shard_starts: np.ndarray,
        shard_sizes: np.ndarray,
    ) -> tuple:
        mixed = _mix_hashes(hashes)
        word_ids = flattened.word[indices]
        block_ids = (
            _block(mixed, shard_starts[word_ids], shard_sizes[word_ids]) - first_block
        )
        in_range = (
            (shard_sizes[word_ids] > 0) & (block_ids >= 0) & (block_ids < len(blocks))
        )
        block_bits = blocks.take(block_ids, mode="clip") * in_range
        # Most edits are rejected by the first bit, so compute the full mask only for those that pass.
        candidates = np.flatnonzero(block_bits & next(_bit_masks(mixed)))
        masks = np.bitwise_or.reduce([*_bit_masks(mixed[candidates])])
        matches = indices[candidates[block_bits[candidates] & masks == masks]]
        return flattened.word[matches], flattened.position[matches]

    indices = np.flatnonzero(
        (flattened.position == 0) | (flattened.letters != np.roll(flattened.letters, 1))
    )
    yield *probe(
        indices, flattened.without(indices), *shards.extents(flattened.lengths - 1)
    ), ""
    same_length_extents = shards.extents(flattened.lengths)
    for letter in alphabet:
        indices = np.flatnonzero(flattened.letters > ord(letter))
        yield *probe(
            indices, flattened.replacing(indices, ord(letter)), *same_length_extents
        ), letter


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for _ in range(2):
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    return hashes ^ hashes >> 32


def _block(
    mixed: np.ndarray, shard_starts: np.ndarray, shard_sizes: np.ndarray
) -> np.ndarray:
    return shard_starts + (mixed * _HASH_MULTIPLIER >> 20).view(np.int64) % np.maximum(
        shard_sizes, 1
    )


def _bit_masks(mixed: np.ndarray) -> Iterator[np.ndarray]:
    return (
        np.uint64(1) << (mixed >> 6 * index & 63) for index in range(_BITS_PER_WORD)
    )
