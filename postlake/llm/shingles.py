"""Compute word shingle sets as 64-bit hashes and select each set's rarest shingles for prefix filtering."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from postlake.llm.arrays import Ragged, lengths_to_offsets, iter_slices, to_objects

# Number of counters in the frequency sketch. Each takes one byte in the broadcast.
SKETCH_COUNTERS = 1 << 23
_SKETCH_PARTITIONS = 64
_COUNTERS_PER_PARTITION = SKETCH_COUNTERS // _SKETCH_PARTITIONS
_HASH_MULTIPLIER = np.uint64(0xFF51AFD7ED558CCD)


def compute_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A non-empty text with fewer than ``width`` words produces a single shingle of all its words.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.values.cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_objects(words.dictionary)), np.uint64
    )

    # Zero-pad each text so shingles never cross text boundaries and a short text still gets one full shingle.
    ends = word_lists.offsets.to_numpy()[1:]
    word_counts = np.diff(word_lists.offsets.to_numpy())
    padded = np.insert(
        word_hashes.take(words.indices.to_numpy()), np.repeat(ends, width - 1), 0
    )
    hashes = np.zeros_like(padded)
    for shift in range(width):
        hashes[: len(padded) - shift] += padded[shift:]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    windows = Ragged.from_lengths(hashes, word_counts + width - 1)
    shingle_counts = np.maximum(word_counts - width + 1, 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    shingles = windows.where(
        windows.positions() < np.repeat(shingle_counts, windows.lengths())
    )

    for row in shingles.rows():
        row.sort()
    is_first_occurrence = np.append(
        shingles.values != np.roll(shingles.values, 1), True
    )
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])


def compute_set_digests(shingle_sets: Ragged) -> pa.Array:
    """Return a 128-bit digest of each set, or null if the set is empty."""
    return pa.array(
        [
            xxhash.xxh3_128_digest(row) if len(row) else None
            for row in shingle_sets.rows()
        ],
        pa.binary(),
    )


def build_frequency_sketch(texts_df: DataFrame, width: int) -> Broadcast:
    """Build and broadcast a log-scaled sketch of shingle document frequencies across the corpus."""

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS_PER_PARTITION, np.int64)
        for batch in batches:
            for counts in to_objects(batch["counts"]):
                total += np.frombuffer(
                    pa.decompress(counts, 4 * _COUNTERS_PER_PARTITION, "zstd"),
                    np.uint32,
                )
        # Subtract the minimum count as the noise floor, so the log scale has the most resolution just above it.
        levels = np.minimum(8 * np.log2(total - total.min() + 1), 255).astype(np.uint8)
        yield pa.record_batch({"part": [key[0].as_py()], "levels": [levels.tobytes()]})

    partials_df = texts_df.select("text").mapInArrow(
        partial(_count_shingles, width), "part bigint, counts binary"
    )
    parts = dict(
        partials_df.groupBy("part")
        .applyInArrow(merge_counts, "part bigint, levels binary")
        .collect()
    )
    levels = b"".join(
        parts.get(part, bytes(_COUNTERS_PER_PARTITION))
        for part in range(_SKETCH_PARTITIONS)
    )
    return texts_df.sparkSession.sparkContext.broadcast(np.frombuffer(levels, np.uint8))


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & SKETCH_COUNTERS - 1


def _count_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SKETCH_COUNTERS, np.uint32)
    for batch in batches:
        for part in iter_slices(batch["text"]):
            np.add.at(
                counts,
                _counter_index(compute_shingle_sets(batch["text"][part], width).values),
                np.uint32(1),
            )
    for part, counters in enumerate(np.split(counts, _SKETCH_PARTITIONS)):
        if counters.any():
            yield pa.record_batch(
                {
                    "part": [part],
                    "counts": [pa.compress(counters.data, "zstd", asbytes=True)],
                }
            )


def prefix_slack_ratio(threshold: Fraction) -> Fraction:
    """Return the extra prefix length beyond the required minimum, as a fraction of the set size."""
    return min(threshold, 1 - threshold) / 4


def compute_prefixes(
    shingle_sets: Ragged, sketch: np.ndarray, threshold: Fraction, overlap: int
) -> Ragged:
    """Return the rarest shingles of each set as its prefix.

    Prefixes are long enough that those of two similar sets share ``overlap`` shingles plus the smaller set's slack.
    A set of size n has at most n - ceil(threshold * n) shingles missing from a similar set, so under any global
    ordering their first common shingles appear within that many extra positions. Shingles are ordered by sketch
    frequency, then by hash. An inaccurate sketch hurts performance but never causes a missed pair.
    """
    sizes = shingle_sets.lengths()
    max_missing, slack = (
        sizes * ratio.numerator // ratio.denominator
        for ratio in (1 - threshold, prefix_slack_ratio(threshold))
    )
    lengths = np.minimum(sizes, max_missing + overlap + slack)
    sort_keys = sketch.take(_counter_index(shingle_sets.values)).astype(
        np.int64
    ) << 32 | np.arange(len(shingle_sets.values))
    prefix_keys = [
        np.sort(row)[:length]
        for row, length in zip(
            Ragged(sort_keys, shingle_sets.offsets).rows(), lengths.tolist()
        )
    ]
    return Ragged(
        shingle_sets.values.take(np.concatenate(prefix_keys) & 0xFFFFFFFF),
        lengths_to_offsets(lengths),
    )
