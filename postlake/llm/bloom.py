"""Bloom filters over 64-bit hashes, used to decide which rows need a shuffle and which can skip it.

These are blocked Bloom filters: a hash selects a shard, one 64-bit word in that shard and five bits of that
word. Per-task filters would be nearly empty, so they are shuffled in sparse form, as lists of the hashes seen
once and twice, and merged per shard. The seen-once shards grow with the data and stay on the executors. Only
the seen-twice filter is collected and broadcast, and it never exceeds ``max_bytes``. Beyond about one key per
byte, more and more false positives reach the exact check, but there are never false negatives.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.arrays import Ragged

MAX_FILTER_BYTES = 64 << 20

_MAX_SHARDS = 8192
_MAX_SEEN_ONCE_WORDS = 1 << 24
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
_SHARD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

HashExtractor = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


class BloomFilter:
    """A broadcast Bloom filter with no false negatives and occasional false positives."""

    def __init__(self, shards: Broadcast):
        self._shards = shards

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Probe an array of hashes inside a task."""
        words, offsets = self._shards.value
        hashes = hashes.view(np.uint64)
        shard_ids = _shard_index(hashes, len(offsets) - 1)
        masks = _bit_mask(hashes)
        return (
            words[offsets[shard_ids] + _word_index(hashes, np.diff(offsets)[shard_ids])]
            & masks
            == masks
        )

    def might_hold(self, hashes: Column) -> Column:
        """Probe a ``bigint`` column. The rest of each row stays in the JVM."""

        def probe(batch: pa.Array) -> pa.Array:
            return pa.array(self.holds(batch.to_numpy()))

        return F.arrow_udf(probe, "boolean")(hashes)


def _read_first_column(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch.column(0).to_numpy()]


def build_duplicate_filter(
    df: DataFrame,
    hashes_of: HashExtractor = _read_first_column,
    max_bytes: int = MAX_FILTER_BYTES,
) -> BloomFilter:
    """Build a filter of the hashes that occur more than once, read by default from the first column of ``df``."""
    spark = df.sparkSession
    shards = max(
        1,
        min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            _MAX_SHARDS,
            max_bytes // 8,
        ),
    )
    sparse_df = df.mapInArrow(
        partial(_build_sparse_filters, hashes_of, shards),
        "shard int, once binary, twice binary",
    ).withColumn(
        "keys",
        F.sum(F.length("once") / 8).over(Window.partitionBy("shard")).cast("bigint"),
    )

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_twice = _merge_shard(batches, max_bytes // 8 // shards)
        yield pa.record_batch(
            {
                "shard": pa.array([key[0].as_py()], pa.int32()),
                "words": [seen_twice.tobytes()],
            }
        )

    words_by_shard = dict(
        sparse_df.groupBy("shard")
        .applyInArrow(merge, "shard int, words binary")
        .collect()
    )
    words = Ragged.from_binary(
        pa.array([words_by_shard.get(shard, bytes(8)) for shard in range(shards)]),
        np.uint64,
    )
    return BloomFilter(spark.sparkContext.broadcast(tuple(words)))


def build_membership_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a filter of all the hashes in a single-column DataFrame."""
    return build_duplicate_filter(
        hashes_df, lambda batch: [np.repeat(batch.column(0).to_numpy(), 2)], max_bytes
    )


def _shard_index(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes * _SHARD_HASH_MULTIPLIER >> 40).astype(np.int64) % shards


def _word_index(hashes: np.ndarray, word_count: int | np.ndarray) -> np.ndarray:
    return (hashes >> 6 * _BITS_PER_KEY).astype(np.int64) & word_count - 1


def _bit_mask(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros_like(hashes)
    for index in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << (hashes >> 6 * index & 63)
    return masks


def _build_sparse_filters(
    hashes_of: HashExtractor, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def group_by_shard(hashes: np.ndarray) -> pa.Array:
        shard_ids = _shard_index(hashes, shards).astype(np.uint16)
        sorted_hashes = hashes[np.argsort(shard_ids, kind="stable")]
        return Ragged.from_lengths(
            sorted_hashes, np.bincount(shard_ids, minlength=shards)
        ).to_binary()

    for batch in batches:
        unique_hashes, counts = np.unique(
            np.concatenate([*hashes_of(batch)]).view(np.uint64), return_counts=True
        )
        shard_ids = np.arange(shards, dtype=np.int32)
        sparse_batch = pa.record_batch(
            {
                "shard": shard_ids,
                "once": group_by_shard(unique_hashes),
                "twice": group_by_shard(unique_hashes[counts > 1]),
            }
        )
        yield sparse_batch.filter(pc.binary_length(sparse_batch["once"]).to_numpy() > 0)


def _merge_shard(batches: Iterator[pa.RecordBatch], max_words: int) -> np.ndarray:
    """Build a shard's seen-twice filter from hashes that a task saw twice or that are already in the seen-once filter."""
    seen_once = seen_twice = None
    for batch in batches:
        if seen_once is None:
            required_words = 2 * batch["keys"][0].as_py() // _KEYS_PER_WORD
            seen_once = _create_empty_filter(min(required_words, _MAX_SEEN_ONCE_WORDS))
            seen_twice = _create_empty_filter(min(required_words, max_words))
        unique_hashes, counts = np.unique(
            Ragged.from_binary(batch["once"], np.uint64).values, return_counts=True
        )
        word_indices = _word_index(unique_hashes, len(seen_once))
        masks = _bit_mask(unique_hashes)
        cross_batch_duplicates = unique_hashes[
            (counts > 1) | (seen_once[word_indices] & masks == masks)
        ]
        np.bitwise_or.at(seen_once, word_indices, masks)
        for duplicates in (
            cross_batch_duplicates,
            Ragged.from_binary(batch["twice"], np.uint64).values,
        ):
            np.bitwise_or.at(
                seen_twice,
                _word_index(duplicates, len(seen_twice)),
                _bit_mask(duplicates),
            )
    return _shrink_filter(seen_twice)


def _create_empty_filter(max_words: int) -> np.ndarray:
    return np.zeros(1 << max(max_words, 1).bit_length() - 1, np.uint64)


def _shrink_filter(words: np.ndarray) -> np.ndarray:
    """Repeatedly halve a filter by ORing its two halves, as long as at most a quarter of the bits end up set."""
    while len(words) > 1 and np.bitwise_count(words).mean() <= 8:
        words = np.bitwise_or(*np.split(words, 2))
    return words
