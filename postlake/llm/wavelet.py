"""Wavelet matrix index for a single token shard (Claude, Navarro and Ordóñez, 2015).

Bit plane ``k`` stores the ``k``-th most significant bit of every token code, after a stable sort by each
preceding bit. Rank and select queries look up the token at a position, or the positions of a token, in
one step per plane without decoding the rest of the sequence. Frequent tokens are assigned the smallest
codes, so the high-order planes are sparse and compress well.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from postlake.llm.arrays import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([(1 << width) - 1 for width in range(65)], np.uint64)


class BitPlane:
    """Packed bit vector with rank/select support, using one cumulative popcount per 512-bit block."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size

    @cached_property
    def _blocks(self) -> np.ndarray:
        padded = self.packed.ljust(
            (self.size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0"
        )
        return np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def unpacked(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        counts = np.bitwise_count(words)
        skipped = (
            counts.cumsum(axis=1, dtype=np.int16)
            <= (ranks - block_ranks[block])[:, None]
        )
        remaining = (
            ranks - block_ranks[block] - (counts * skipped).sum(axis=1, dtype=np.int64)
        )
        word_index = skipped.sum(axis=1)
        word = words[np.arange(len(words)), word_index]
        bit_offset = np.zeros_like(ranks)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                np.bitwise_count(word & _LOW_BIT_MASKS[bit_offset + step]) <= remaining
            )
        return _BLOCK_BITS * block + 64 * word_index + bit_offset

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map ``positions`` with the given ``bits`` to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """Index over a non-empty sequence of token IDs. ``alphabet`` lists the distinct IDs in code order."""

    def __init__(self, alphabet: np.ndarray, planes: list[BitPlane]):
        self.alphabet = alphabet
        self.planes = planes
        self.size = planes[0].size

    @classmethod
    def build(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(token_ids.dtype)
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[token_ids], []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = codes & 1 << shift != 0
            planes.append(
                BitPlane(np.packbits(bits, bitorder="little").tobytes(), len(token_ids))
            )
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes)

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, starting from the last plane."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked()
            unsorted_codes = np.empty_like(codes)
            unsorted_codes[np.flatnonzero(~bits)] = codes[: plane.zeros]
            unsorted_codes[np.flatnonzero(bits)] = codes[plane.zeros :] | 1 << shift
            codes = unsorted_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ID at each position."""
        codes = np.zeros_like(positions)
        for plane in self.planes:
            bits = plane.bits(positions)
            codes = codes << 1 | bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def count(self, token_id: int) -> int:
        return len(self._sorted_range(token_id)[1])

    def positions(self, token_id: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        code, span = self._sorted_range(token_id)
        positions = np.arange(span.start, span.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = code >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def phrase_positions(self, phrase: Sequence[int]) -> np.ndarray:
        """Return the start positions of ``phrase``, checking only around occurrences of its rarest token."""
        rarest_offset, *other_offsets = sorted(
            range(len(phrase)), key=lambda offset: self.count(phrase[offset])
        )
        starts = self.positions(phrase[rarest_offset]) - rarest_offset
        starts = starts[(starts >= 0) & (starts + len(phrase) <= self.size)]
        for offset in other_offsets:
            starts = starts[self.access(starts + offset) == phrase[offset]]
        return starts

    def _sorted_range(self, token_id: int) -> tuple[int, range]:
        """Return a token's code and the index range of its occurrences after the final sort."""
        matches = np.flatnonzero(self.alphabet == token_id)
        if not len(matches):
            return 0, range(0)
        code = int(matches[0])
        bounds = np.array([0, self.size])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(bounds, code >> shift & 1)
        return code, range(*bounds)
