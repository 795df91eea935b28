"""Moving between Arrow batches and flat NumPy arrays inside tasks, a bounded slice at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working arrays take some twenty times the bytes of the texts that they are made from.
SLICE_BYTES = 3 << 19

ArrayFunction = Callable[[pa.Array], pa.Array]


class Ragged(NamedTuple):
    """Rows of different lengths in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """View strings or binaries without nulls as rows of numbers."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def positions(self) -> np.ndarray:
        """Each value's index within its own row."""
        return np.arange(self.offsets[-1]) - np.repeat(
            self.offsets[:-1], self.lengths()
        )

    def where(self, keep: np.ndarray) -> "Ragged":
        kept = np.flatnonzero(keep)
        return Ragged(self.values.take(kept), np.searchsorted(kept, self.offsets))

    def joined(self, groups: np.ndarray) -> "Ragged":
        """Concatenate the rows from each of ``groups`` up to the next."""
        return Ragged(self.values, self.offsets[groups])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_objects(array: pa.Array) -> np.ndarray:
    """Strings or binaries as Python objects, many times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts that hold about ``SLICE_BYTES`` each.

    The worker's Arrow is put on NumPy's allocator, so each can reuse what the other frees, and what a slice
    leaves unused goes back to the system.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    _, firsts = np.unique(starts // SLICE_BYTES, return_index=True)
    for bounds in pairwise([*firsts.tolist(), len(texts)]):
        yield slice(*bounds)
        pa.default_memory_pool().release_unused()


def map_slices(
    column: Column, prepare: Callable[[], ArrayFunction], result_type: str
) -> Column:
    """Apply a function to a string or binary column without nulls. ``prepare`` makes it, once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for batch in batches:
            function = function or prepare()
            yield from (function(batch[part]) for part in iter_slices(batch))

    # Otherwise the optimizer copies the call into every expression that uses its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)
