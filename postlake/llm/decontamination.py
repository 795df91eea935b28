"""Detect benchmark contamination in training documents using winnowing fingerprints.

Both sides keep one fingerprint per few words. Training fingerprints are prefiltered in each task with a bounded
Bloom filter of the test fingerprints, then joined with them. Each hit is expanded to the full windows that
selected it, those windows are verified word for word, and adjacent or overlapping matches are merged into one
span. All joins are equi-joins and no document text is shuffled, so neither a large benchmark nor a passage
shared by many documents or items leads to pairwise comparison.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import map_slices
from postlake.llm.bloom import MAX_FILTER_BYTES, build_membership_filter
from postlake.llm.frames import pack_row, sanitize_text
from postlake.llm.winnowing import Fingerprints, WordBatch
from postlake.operators.joins import skew_join
from postlake.storage.workspace import stage

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SEED_COLUMNS = ["fingerprint", "start", "width", "stretch"]
_WINNOWED_SCHEMA = "n_words bigint, seeds array<struct<fingerprint bigint, start bigint, width bigint, stretch string>>"

# Gaps and islands: a span starts at a matched word with no matched predecessor and ends at one with no matched successor.
_SPANS_SQL = """arrays_zip(
    filter(hit_words, (word, i) -> NOT get(hit_words, i - 1) <=> word - 1),
    transform(filter(hit_words, (word, i) -> NOT get(hit_words, i + 1) <=> word + 1), word -> word + 1))"""
_SPAN_TYPE = "array<struct<start bigint, end bigint>>"

# Takes a word batch, a window width and its fingerprints, and returns a boolean mask of the fingerprints to keep.
_FingerprintSelector = Callable[[WordBatch, int, Fingerprints], np.ndarray]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Find where each row of ``docs`` matches ``window`` consecutive words of a benchmark item, or a whole shorter item.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. The result has ``doc_id``,
    ``text_hash``, ``n_words``, the matched word count ``n_hit``, the matched ``spans`` as zero-based, end-exclusive
    word offsets, the sorted distinct ``item_id`` values in ``items``, and ``contaminated``. Other input columns are
    ignored. ``gram`` (the number of words per fingerprint) and ``max_filter_bytes`` affect only performance.

    A null text has no words, and an item without words matches nothing. Duplicate documents each get their own row.
    Items with the same id, including null, count as one. An empty benchmark marks no document as contaminated.
    """
    if window < 1 or gram < 1:
        raise ValueError("A window and a k-gram must have at least one word.")
    winnow = partial(_winnow_text, window, min(gram, window))

    def matches_item_width(
        words: WordBatch, width: int, fingerprints: Fingerprints
    ) -> np.ndarray:
        return np.minimum(words.counts[fingerprints.text], window) == width

    items_df = benchmark.select(
        "item_id", winnow(range(1, window + 1), matches_item_width).alias("found")
    )
    test_df = stage(items_df.select("item_id", F.inline("found.seeds")))
    widths = [width for (width,) in test_df.select("width").distinct().collect()] or [
        window
    ]
    bloom_filter = build_membership_filter(
        test_df.select("fingerprint"), max_filter_bytes
    )

    winnowed_col = winnow(
        widths,
        lambda words, width, fingerprints: bloom_filter.holds(fingerprints.hashes),
    )
    train_df = stage(
        docs.select("doc_id", _text_hash(), winnowed_col.alias("found")).select(
            *_DOCUMENT_KEY, "found.*"
        )
    )
    candidates_df = train_df.where("seeds IS NOT NULL")
    hits_df = skew_join(
        candidates_df.select(*_DOCUMENT_KEY, F.inline("seeds")),
        test_df,
        ["fingerprint"],
        "left_semi",
    )
    checked_df = skew_join(
        candidates_df,
        _match_passages(
            _expand_seeds_to_windows(hits_df), _expand_seeds_to_windows(test_df)
        ),
        _DOCUMENT_KEY,
        "left",
    )
    return checked_df.unionByName(
        train_df.where("seeds IS NULL"), allowMissingColumns=True
    ).selectExpr(
        *_DOCUMENT_KEY,
        "n_words",
        "zeroifnull(n_hit) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(items, array()) AS items",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, max_share: float = 0.0, **options
) -> DataFrame:
    """Return, unchanged, the rows in which ``find_contamination`` matches at most ``max_share`` of the words."""
    contaminated_df = find_contamination(docs, benchmark, **options).where(
        F.col("n_hit") > max_share * F.col("n_words")
    )
    keyed_df = docs.select("doc_id", _text_hash(), pack_row())
    return skew_join(
        keyed_df,
        stage(contaminated_df.select(*_DOCUMENT_KEY).distinct()),
        _DOCUMENT_KEY,
        "left_anti",
    ).select("row.*")


def mask_contamination(
    docs: DataFrame, benchmark: DataFrame, mask: str = "[removed]", **options
) -> DataFrame:
    """Replace each span that ``find_contamination`` finds in ``text`` with ``mask``, keeping every row.

    This avoids dropping a long document that quotes a single test item. A span extends from its first word to its
    last. Surrounding text, clean and null texts, and all other columns are unchanged. If the mask contains no
    words, the words on either side become adjacent and may form a new matching window.
    """
    contaminated_df = find_contamination(docs, benchmark, **options).where(
        "contaminated"
    )
    keyed_df = docs.select("doc_id", _text_hash(), pack_row())
    joined_df = skew_join(
        keyed_df,
        stage(contaminated_df.select(*_DOCUMENT_KEY, "spans", "n_words").distinct()),
        _DOCUMENT_KEY,
        "left",
    )
    masked_text = F.when(F.isnull("spans"), F.col("row.text")).otherwise(
        F.array_join(_text_outside_spans("row.text"), mask)
    )
    return joined_df.select(
        F.col("row").withField("text", masked_text).alias("row")
    ).select("row.*")


def _text_outside_spans(column: str) -> Column:
    """Return the text segments before, between and after the row's ``spans``."""
    text = sanitize_text(column)
    separators_and_words = F.flatten(
        F.zip_with(
            F.split(text, _WORD_PATTERN),
            F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            _make_pair,
        )
    )
    word_ranges = F.zip_with(
        F.expr("array_prepend(spans.end, 0L)"),
        F.expr("array_append(spans.start, n_words)"),
        _make_pair,
    )

    def extract_segments(tokens: Column) -> Column:
        def extract_segment(word_range: Column) -> Column:
            start = word_range[0].cast("int")
            count = (word_range[1] - word_range[0]).cast("int")
            return F.array_join(F.slice(tokens, 2 * start + 1, 2 * count + 1), "")

        return F.transform(word_ranges, extract_segment)

    # Bind the tokens to a lambda argument so that the text is split once rather than once per span.
    return F.transform(F.array(separators_and_words), extract_segments)[0]


def _make_pair(one: Column, other: Column) -> Column:
    return F.array(one, other)


def _text_hash() -> Column:
    """Hash ``text`` to distinguish rows that share a ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def _winnow_text(
    window: int, gram: int, widths: Sequence[int], wanted: _FingerprintSelector
) -> Column:
    """Return each text's word count and the ``seeds`` selected by ``wanted``, which are null if there are none.

    A width smaller than ``window`` is fingerprinted as a single k-gram.
    """

    def winnow(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        text_index_arrays = []
        seeds = []
        for width in widths:
            fingerprints = words.fingerprints(
                width, gram if width == window else width
            ).where(partial(wanted, words, width))
            starts = fingerprints.first - words.offsets[fingerprints.text]
            columns = [
                fingerprints.hashes.view(np.int64),
                starts,
                np.full(len(starts), width),
                words.stretches(fingerprints),
            ]
            seeds.append(pa.StructArray.from_arrays(columns, _SEED_COLUMNS))
            text_index_arrays.append(fingerprints.text)
        text_indices = np.concatenate(text_index_arrays)
        offsets = np.searchsorted(np.sort(text_indices), np.arange(len(texts) + 1))
        sorted_seeds = pa.concat_arrays(seeds).take(
            np.argsort(text_indices, kind="stable")
        )
        seed_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), sorted_seeds, mask=pa.array(np.diff(offsets) == 0)
        )
        return pa.StructArray.from_arrays(
            [words.counts, seed_lists], ["n_words", "seeds"]
        )

    return map_slices(sanitize_text(), lambda: winnow, _WINNOWED_SCHEMA)


def _expand_seeds_to_windows(seeds_df: DataFrame) -> DataFrame:
    """Explode each seed into one row per window that selected it, with its ``window`` digest and ``start`` offset."""
    tokenized_df = seeds_df.withColumn("words", F.split("stretch", " "))
    exploded_df = tokenized_df.withColumn(
        "shift", F.expr("explode(sequence(0, size(words) - int(width)))")
    )
    digest = F.expr(
        "unhex(sha2(array_join(slice(words, shift + 1, int(width)), ' '), 256))"
    )
    return exploded_df.withColumns({"window": digest, "start": F.expr("start + shift")})


def _match_passages(
    train_windows_df: DataFrame, test_windows_df: DataFrame
) -> DataFrame:
    """Return ``n_hit``, ``spans`` and ``items`` for each document that contains a test window.

    Windows shared by the same set of items get the same ``owners`` hash, so a document is joined to those items
    once per item set rather than once per window.
    """
    window_items_df = stage(test_windows_df.select("window", "item_id").distinct())
    item_set_hash_expr = "sum(CAST(conv(left(sha2(to_json(struct(item_id)), 256), 16), 16, 10) AS decimal(20))) AS owners"
    windows_df = stage(
        window_items_df.groupBy("window").agg(F.expr(item_set_hash_expr))
    )
    item_sets_df = (
        skew_join(window_items_df, windows_df, ["window"])
        .select("owners", "item_id")
        .distinct()
    )

    matches_by_doc = skew_join(train_windows_df, windows_df, ["window"]).groupBy(
        *_DOCUMENT_KEY
    )
    doc_matches_df = matches_by_doc.agg(
        F.collect_set(F.struct("start", "width")).alias("windows"),
        F.collect_set("owners").alias("marks"),
    )
    word_positions_expr = "flatten(transform(windows, one -> sequence(one.start, one.start + one.width - 1)))"
    spans_df = stage(
        doc_matches_df.withColumn(
            "hit_words", F.expr(f"sort_array(array_distinct({word_positions_expr}))")
        ).selectExpr(
            *_DOCUMENT_KEY,
            "marks",
            "bigint(size(hit_words)) AS n_hit",
            f"CAST({_SPANS_SQL} AS {_SPAN_TYPE}) AS spans",
        )
    )
    doc_items_df = skew_join(
        spans_df.selectExpr(*_DOCUMENT_KEY, "explode(marks) AS owners"),
        item_sets_df,
        ["owners"],
    )
    items_df = doc_items_df.groupBy(*_DOCUMENT_KEY).agg(
        F.expr("sort_array(collect_set(struct(item_id))).item_id AS items")
    )
    return skew_join(spans_df.drop("marks"), items_df, _DOCUMENT_KEY)
