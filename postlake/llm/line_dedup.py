"""Deduplicate lines across documents, such as notices, signatures and copied passages.

Two Bloom filters (seen once and seen twice) identify candidate duplicate lines. Only their digests are
shuffled, to confirm each duplicate and find the first document that contains it. The result is joined
only to documents that may have lines to drop.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import Ragged, map_slices, iter_slices, to_objects
from postlake.llm.bloom import (
    MAX_FILTER_BYTES,
    BloomFilter,
    build_membership_filter,
    build_duplicate_filter,
)
from postlake.llm.frames import pack_row, sanitize_text
from postlake.operators.joins import skew_join
from postlake.storage.workspace import stage


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Remove lines from ``text`` that also appear in a document with a smaller ``doc_id``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A-Z, and
    only if at least ``min_chars`` code points remain. Adds ``n_lines`` (the original line count) and
    ``n_dropped``. A null text becomes one empty line. Duplicates within a document, or between rows with
    the same id, are kept. Null ids sort last.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", sanitize_text())
    duplicate_filter = build_duplicate_filter(
        docs.select("text"), partial(_hash_lines, min_chars), max_filter_bytes
    )
    # Include the text hash in the join key to distinguish rows with the same id.
    join_keys = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    candidate_lines = map_slices(
        F.col("text"),
        lambda: partial(_find_candidate_lines, duplicate_filter, min_chars),
        "array<struct<line:int, digest:binary>>",
    )
    duplicates = stage(
        _find_duplicate_lines(
            stage(
                docs.select(*join_keys, candidate_lines.alias("lines")).where(
                    "size(lines) > 0"
                )
            )
        )
    )

    is_candidate = build_membership_filter(
        duplicates.select(F.xxhash64("doc_id")), max_filter_bytes
    ).might_hold(F.xxhash64("doc_id"))
    line_count = F.regexp_count("text", F.lit("\n")).cast("bigint") + 1
    unchanged_docs = docs.where(~is_candidate).withColumns(
        {"n_lines": line_count, "n_dropped": F.lit(0).cast("bigint")}
    )
    candidate_docs = skew_join(
        docs.where(is_candidate).select(pack_row(), *join_keys),
        duplicates,
        ["doc_id", "text_hash"],
        "left",
    )
    return unchanged_docs.unionByName(_remove_duplicate_lines(candidate_docs))


def _find_duplicate_lines(candidates: DataFrame) -> DataFrame:
    lines = candidates.select("doc_id", "text_hash", F.inline("lines"))
    digest_stats = lines.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), F.count("*").alias("copies")
    )
    repeated_lines = skew_join(lines, digest_stats.where("copies > 1"), ["digest"])
    lines_to_drop = repeated_lines.where("NOT doc_id <=> owner")
    return lines_to_drop.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line").alias("lost")
    )


def _remove_duplicate_lines(df: DataFrame) -> DataFrame:
    with_lines = df.selectExpr(
        "row", r"split(row.text, '\n') AS lines", "coalesce(lost, array()) AS lost"
    )
    deduplicated_text = F.expr(
        r"array_join(transform(array_except(sequence(0, size(lines) - 1), lost), i -> lines[i]), '\n')"
    )
    return with_lines.withColumn(
        "row", F.col("row").withField("text", deduplicated_text)
    ).selectExpr(
        "row.*", "bigint(size(lines)) AS n_lines", "bigint(size(lost)) AS n_dropped"
    )


def _extract_line_keys(texts: pa.Array, min_chars: int) -> tuple[Ragged, np.ndarray]:
    """Return the per-text line numbers and a flat array of normalized keys for lines that meet ``min_chars``."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
    is_eligible = pc.utf8_length(keys).to_numpy() >= min_chars
    line_numbers = Ragged(is_eligible, lines.offsets.to_numpy())
    line_numbers = Ragged(
        line_numbers.positions().astype(np.int32), line_numbers.offsets
    )
    return line_numbers.where(is_eligible), to_objects(
        keys.filter(is_eligible).cast(pa.binary())
    )


def _hashes(keys: np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _hash_lines(min_chars: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    texts = batch["text"]
    return (
        _hashes(_extract_line_keys(texts[row_slice], min_chars)[1])
        for row_slice in iter_slices(texts)
    )


def _find_candidate_lines(
    repeats: BloomFilter, min_chars: int, texts: pa.Array
) -> pa.Array:
    line_numbers, keys = _extract_line_keys(texts, min_chars)
    is_candidate = repeats.holds(_hashes(keys))
    line_numbers = line_numbers.where(is_candidate)
    digests = pa.array(
        [hashlib.sha256(key).digest() for key in keys[is_candidate]], pa.binary()
    )
    return Ragged(
        pa.StructArray.from_arrays([line_numbers.values, digests], ["line", "digest"]),
        line_numbers.offsets,
    ).to_lists()
