"""Group spelling variants under their canonical forms using Bloom-filtered edit neighbourhoods.

Each word's edits are generated map-side and probed against a broadcast Bloom filter of the vocabulary. Only the
hits are shuffled, and an exact join with the vocabulary removes the false positives. A word cannot have more
neighbours than edits, so there are no hot keys and no pairwise comparisons within a group.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlake.llm import edit_filter
from postlake.llm.arrays import iter_slices
from postlake.llm.bloom import MAX_FILTER_BYTES
from postlake.llm.edit_filter import BLOCK_BYTES, Shards
from postlake.llm.frames import sanitize_text
from postlake.operators.joins import skew_join
from postlake.schemas import to_ddl
from postlake.storage.workspace import stage
from postlake.tables import empty_table

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"

_EDIT_FIELDS = {
    "word": "string",
    "n": "bigint",
    "position": "bigint",
    "letter": "string",
}
_PAGE_BLOCKS = 1024


def spelling_variants(
    docs: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Run ``group_variants`` on the words of all texts. Duplicate rows all count, and null texts have no words."""
    return group_variants(
        count_words(extract_word_occurrences(docs), min_length, min_count),
        ratio,
        max_filter_bytes,
    )


def extract_word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each match of ``pattern`` in the ASCII-lowercased texts."""
    lowercase_text = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercase_text, F.lit(pattern), 0)).alias(
            "word"
        ),
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts_df = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts_df.where(F.col("n") >= min_count)


def group_variants(
    vocabulary_df: DataFrame, ratio: float = 2, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the ``form`` and ``root`` of each ``word`` with a positive count ``n``.

    Two words are neighbours if their Levenshtein distance in code points is 1; ``n_near`` counts a word's neighbours.
    A word's ``form`` is its most frequent neighbour, with ties going to the first in code-point order, provided that
    its count ``form_n`` is at least ``ratio`` times the word's own; otherwise both are null. The ``root`` is the end
    of the word's chain of forms, or the word itself if it has no form. Null words and extra columns are dropped, and
    an empty vocabulary returns an empty result. Counts of duplicate words are summed, so vocabularies from several
    corpora, or from an earlier crawl and a new one, can be combined without rereading their texts.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could lead in a circle."
        )
    counts_df = vocabulary_df.select("word", F.col("n").cast("bigint")).where(
        "word IS NOT NULL AND n > 0"
    )
    words = stage(counts_df.groupBy("word").agg(F.sum("n").alias("n")))
    symmetric_pairs = "inline(array(struct(word, -other_n AS rank, other), struct(other AS word, -n AS rank, word AS other)))"
    neighbours = (
        find_near_pairs(words, max_filter_bytes)
        .selectExpr(symmetric_pairs)
        .groupBy("word")
    )
    best_neighbour_df = neighbours.agg(
        F.count("*").alias("n_near"), F.min(F.struct("rank", "other")).alias("best")
    )
    form = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best"))
    columns = {
        "form": form.other,
        "n_near": F.zeroifnull("n_near"),
        "form_n": -form.rank,
    }
    forms_df = stage(
        words.join(best_neighbour_df, "word", "left").withColumns(columns).drop("best")
    )
    roots_df = forms_df.join(
        _resolve_roots(forms_df.selectExpr("word", "form AS root").dropna()),
        "word",
        "left",
    )
    return roots_df.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_near_pairs(
    words: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each pair of neighbours in a materialized vocabulary once, as ``word`` and ``other`` with their counts.

    A Bloom filter larger than ``max_filter_bytes`` is broadcast and probed in parts, which preserves its
    false positive rate.
    """
    shards = Shards.sized_for(dict(words.groupBy(F.length("word")).count().collect()))
    letters_df = words.select(
        F.explode(F.array_distinct(F.split("word", "")))
    ).distinct()
    alphabet = "".join(letter for (letter,) in letters_df.collect())
    blocks = range(shards.starts[-1])
    step = max(1, max_filter_bytes // BLOCK_BYTES)
    hit_dfs = (
        _positives(words, alphabet, shards, blocks[start : start + step])
        for start in blocks[::step]
    )
    edits_df = reduce(
        DataFrame.union, hit_dfs, empty_table(words.sparkSession, _EDIT_FIELDS)
    )
    candidates_df = edits_df.selectExpr(
        "word",
        "n",
        "overlay(word PLACING letter FROM int(position) + 1 FOR 1) AS other",
    )
    return candidates_df.join(
        words.selectExpr("word AS other", "n AS other_n"), "other"
    )


def _positives(
    words: DataFrame, alphabet: str, shards: Shards, blocks: range
) -> DataFrame:
    min_length, max_length = shards.lengths_in(blocks)
    filter_part = _build_filter_part(
        words.where(F.length("word").between(min_length, max_length)), shards, blocks
    )
    filter_broadcast = words.sparkSession.sparkContext.broadcast(filter_part)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["word"])
        ):
            for indices, positions, letter in edit_filter.find_candidate_edits(
                rows["word"], alphabet, shards, blocks[0], filter_broadcast.value
            ):
                yield pa.record_batch(
                    [
                        *rows.take(indices).columns,
                        positions,
                        pa.repeat(letter, len(positions)),
                    ],
                    list(_EDIT_FIELDS),
                )

    # Rows are small but expensive to probe, so set the parallelism explicitly rather than by table size.
    num_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probe_df = words.where(
        F.length("word").between(min_length, max_length + 1)
    ).repartition(num_partitions, "word")
    hits_df = stage(probe_df.mapInArrow(probe, to_ddl(_EDIT_FIELDS)))
    filter_broadcast.destroy()
    return hits_df


def _build_filter_part(words: DataFrame, shards: Shards, blocks: range) -> np.ndarray:
    """Build the given Bloom filter blocks page by page on the executors, collecting only completed pages."""

    def compute_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch["word"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["word"])
        ):
            block, bits = edit_filter.entries(chunk, shards)
            yield pa.record_batch(
                {"block": block - blocks[0], "bits": bits.view(np.int64)}
            )

    def build_page(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        page = np.zeros(_PAGE_BLOCKS, np.int64)
        for batch in batches:
            np.bitwise_or.at(
                page, batch["block"].to_numpy() % _PAGE_BLOCKS, batch["bits"].to_numpy()
            )
        yield pa.record_batch({"page": [key[0].as_py()], "blocks": [page.tobytes()]})

    entries_df = words.select("word").mapInArrow(
        compute_entries, "block bigint, bits bigint"
    )
    entries_by_page = entries_df.where(
        F.col("block").between(0, len(blocks) - 1)
    ).groupBy(F.expr(f"block DIV {_PAGE_BLOCKS}"))
    pages = np.zeros((len(blocks) // _PAGE_BLOCKS + 1, _PAGE_BLOCKS), np.uint64)
    for page, contents in entries_by_page.applyInArrow(
        build_page, "page bigint, blocks binary"
    ).collect():
        pages[page] = np.frombuffer(contents, np.uint64)
    return pages.ravel()[: len(blocks)]


def _resolve_roots(edges_df: DataFrame) -> DataFrame:
    """Resolve each word's root by pointer jumping, doubling the distance covered on every iteration.

    Counts grow geometrically along a chain, so chains are short and a few iterations suffice.
    """
    while True:
        next_hop_df = edges_df.selectExpr("word AS root", "root AS further")
        observation = Observation()
        joined_df = skew_join(edges_df, next_hop_df, ["root"], "left").observe(
            observation, F.count("further").alias("links")
        )
        edges_df = stage(
            joined_df.selectExpr("word", "coalesce(further, root) AS root")
        )
        if not observation.get.get("links"):
            return edges_df
