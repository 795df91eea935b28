"""Vectorized word-level winnowing (Schleimer, Wilkerson and Aiken, 2003) for batches of texts.

The fingerprint of a window of words is its minimum k-gram hash. Adjacent windows usually share that minimum, so each
text yields few fingerprints, but two texts with a full window in common are guaranteed to share its fingerprint.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postlake.llm.arrays import Ragged

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = np.uint64(0xFF51AFD7ED558CCD)
_SPACE = ord(" ")
# Keep digits and non-ASCII bytes, lowercase ASCII letters, and map every other byte to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_HASH_CHUNK_SIZE = 1 << 15


class Fingerprints(NamedTuple):
    """Parallel arrays of each fingerprint's hash, text index and word span.

    ``[first, end)`` is the range of batch-wide word indices covered by the windows that selected the fingerprint.
    """

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def where(
        self, predicate: Callable[["Fingerprints"], np.ndarray]
    ) -> "Fingerprints":
        mask = predicate(self)
        return Fingerprints(*(column[mask] for column in self))


class WordBatch:
    """A batch of texts tokenized into one flat word sequence. The words of text ``i`` start at ``offsets[i]``."""

    def __init__(self, texts: pa.Array):
        raw = Ragged.from_binary(texts)
        self._bytes = (
            np.insert(raw.values, raw.offsets, _SPACE)
            .tobytes()
            .translate(_BYTE_NORMALIZATION_TABLE)
        )
        in_word = np.frombuffer(self._bytes, np.uint8) != _SPACE
        self._starts, self._ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        self.offsets = np.searchsorted(
            self._starts, raw.offsets + np.arange(len(raw.offsets))
        )
        self.counts = np.diff(self.offsets)
        self._text = np.repeat(np.arange(len(texts)), self.counts)
        chunks = (
            slice(start, start + _HASH_CHUNK_SIZE)
            for start in range(0, len(self._text), _HASH_CHUNK_SIZE)
        )
        self._hashes = np.concatenate(
            [np.zeros(0, np.uint64), *map(self._hash, chunks)]
        )

    def _hash(self, word_slice: slice) -> np.ndarray:
        starts = self._starts[word_slice]
        ends = self._ends[word_slice]
        chunk = np.frombuffer(self._bytes, np.uint8)[starts[0] : ends[-1]]
        word_bytes = Ragged.from_lengths(chunk[chunk != _SPACE], ends - starts)
        weights = np.cumprod(np.full(word_bytes.lengths().max(), _HASH_BASE, np.uint64))
        return np.add.reduceat(
            word_bytes.values * weights[word_bytes.positions()], word_bytes.offsets[:-1]
        )

    def fingerprints(self, window_size: int, gram_size: int) -> Fingerprints:
        """Select the minimum k-gram hash of each window, the leftmost on a tie. Both sizes are in words."""
        num_windows = max(len(self._hashes) - window_size + 1, 0)
        grams_per_window = window_size - gram_size + 1
        gram_hashes = np.zeros(
            num_windows and num_windows + grams_per_window - 1, np.uint64
        )
        for shift in range(gram_size):
            gram_hashes += self._hashes[shift : shift + len(gram_hashes)]
            gram_hashes *= _HASH_MULTIPLIER
            gram_hashes ^= gram_hashes >> 32

        min_hashes = gram_hashes[:num_windows].copy()
        min_offsets = np.zeros(num_windows, np.int64)
        for shift in range(1, grams_per_window):
            candidates = gram_hashes[shift : shift + num_windows]
            np.putmask(min_offsets, candidates < min_hashes, shift)
            np.minimum(min_hashes, candidates, out=min_hashes)
        valid_starts = np.flatnonzero(
            self._text[:num_windows] == self._text[window_size - 1 :]
        )
        min_positions = valid_starts + min_offsets[valid_starts]
        first = valid_starts[np.diff(min_positions, prepend=-1) != 0]
        last = valid_starts[np.diff(min_positions, append=-1) != 0]
        # Minimum hashes are biased towards zero, so remix them to get the uniform distribution a filter needs.
        return Fingerprints(
            min_hashes[first] * _HASH_MULTIPLIER,
            self._text[first],
            first,
            last + window_size,
        )

    def stretches(self, fingerprints: Fingerprints) -> pa.Array:
        """Return the normalized text span of each fingerprint, with words separated by single spaces."""
        bounds = zip(
            self._starts[fingerprints.first].tolist(),
            self._ends[fingerprints.end - 1].tolist(),
        )
        return pa.array(
            [b" ".join(self._bytes[start:end].split()) for start, end in bounds],
            pa.string(),
        )
