"""Memoization of an expensive function over short words, backed by a fixed-size hash table."""

import numpy as np
import pyarrow as pa

from postlake.llm.arrays import ArrayFunction, Ragged

_KEY_BYTES = 16
_SLOT_BITS = 22
_MAX_WORDS = 3 << 18
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)

# Indexed by the number of bytes in use. Pads the rest of a uint64 with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array(
    [-1 << 8 * used_bytes & 2**64 - 1 for used_bytes in range(9)], np.uint64
)


class WordCache:
    """Cache from words to binary values that calls ``compute`` only on the distinct cache misses.

    Words of up to 16 bytes are used directly as keys, so a batch lookup takes a few vectorized operations.
    There is no eviction: the first word stored in a slot stays there, and frequent words tend to appear first.
    """

    def __init__(self, compute: ArrayFunction):
        self._compute = compute
        # Entry 0 is the sentinel for an empty slot; its key matches no real word.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._heads, self._tails = np.full((2, _MAX_WORDS), _PADDING_MASKS[0])
        self._values = pa.array([b""])

    def __call__(self, words: Ragged) -> pa.Array:
        lengths = words.lengths()
        starts = words.offsets[:-1]
        padded = np.pad(words.values, (0, _KEY_BYTES))
        sliding_uint64 = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        heads = sliding_uint64[starts] | _PADDING_MASKS.take(lengths, mode="clip")
        tails = sliding_uint64[8:][starts] | _PADDING_MASKS.take(
            lengths - 8, mode="clip"
        )
        slots = (
            heads * _HASH_MULTIPLIERS[0] + tails * _HASH_MULTIPLIERS[1]
            >> 64 - _SLOT_BITS
        ).view(np.int64)
        entries = self._slots.take(slots).astype(np.int64)
        is_hit = (
            (self._heads.take(entries) == heads)
            & (self._tails.take(entries) == tails)
            & (lengths <= _KEY_BYTES)
        )

        miss_indices = np.flatnonzero(~is_hit)
        encoded_misses = words.to_binary().take(miss_indices).dictionary_encode()
        computed = self._compute(encoded_misses.dictionary)
        dict_indices = encoded_misses.indices.to_numpy()
        source_indices = np.empty(len(computed), np.int64)
        source_indices[dict_indices] = miss_indices
        to_insert = np.flatnonzero(
            (entries[source_indices] == 0) & (lengths[source_indices] <= _KEY_BYTES)
        )
        to_insert = to_insert[: _MAX_WORDS - len(self._values)]

        entries[miss_indices] = len(self._values) + dict_indices
        values = pa.concat_arrays([self._values, computed]).take(entries)
        if len(to_insert):
            new_entries = len(self._values) + np.arange(len(to_insert))
            word_indices = source_indices[to_insert]
            self._values = pa.concat_arrays([self._values, computed.take(to_insert)])
            (
                self._heads[new_entries],
                self._tails[new_entries],
                self._slots[slots[word_indices]],
            ) = (heads[word_indices], tails[word_indices], new_entries)
        return values
