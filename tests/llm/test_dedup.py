"""Tests for Bloom filters, exact deduplication and line-level deduplication."""

import hashlib

import pytest
from pyspark.sql import functions as F

from postlake.llm import jobs, sql
from postlake.llm.bloom import (
    MAX_FILTER_BYTES,
    build_membership_filter,
    build_duplicate_filter,
)
from postlake.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from postlake.llm.line_dedup import drop_repeated_lines
from tests.helpers import assert_matches_sql, sql_settings, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    preserves_clashing_columns,
    with_clashing_columns,
)

LONG_TEXT = "long " * 1_000_000


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(0, 220_000, 1, 7).select(F.xxhash64(F.col("id") % 200_000))
    with sql_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "30000"}):
        is_candidate = build_duplicate_filter(hashes_df).might_hold(F.xxhash64("id"))
    counts = dict(
        collect_sorted_tuples(
            spark.range(200_000)
            .where(is_candidate)
            .groupBy(F.col("id") < 20_000)
            .count()
        )
    )
    assert counts[True] == 20_000 and counts.get(False, 0) < 0.01 * 180_000


def test_undersized_filter_has_no_false_negatives(spark):
    members_df = spark.range(5000)
    saturated_filter = build_membership_filter(
        members_df.select(F.xxhash64("id")), max_bytes=64
    )
    assert (
        members_df.where(saturated_filter.might_hold(F.xxhash64("id"))).count() == 5000
    )


def test_exact_dedup_matches_reference_sql(spark, data_dir):
    assert_matches_sql(jobs.exact_dedup(spark, data_dir), data_dir, sql.EXACT_DEDUP)


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 8])
def test_exact_dedup_keeps_largest_doc_id(spark, filter_bytes):
    rows = [
        (1, "a"),
        (5, "a"),
        (None, "a"),
        (2, "a "),
        (3, "A"),
        (6, None),
        (7, ""),
        (8, LONG_TEXT),
        (9, LONG_TEXT),
    ]
    rows += [(10, LONG_TEXT + "!"), (11, "twice"), (11, "twice"), (None, "no id")]
    marked_df = mark_exact_copies(documents(spark, rows), filter_bytes)
    assert collect_sorted_tuples(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 5, 3, False),
        (1, 5, 3, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (5, 5, 3, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 9, 2, False),
        (9, 9, 2, True),
        (10, 10, 1, True),
        (11, 11, 2, False),
        (11, 11, 2, True),
    ]
    assert (
        marked_df.where("doc_id = 6").first().text_sha256
        == hashlib.sha256(b"").hexdigest()
    )


def test_exact_dedup_stages_only_duplicate_candidates(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    deduplicated_df = drop_exact_copies(docs_df)
    assert deduplicated_df.count() == 20_001
    assert 10_000 <= spark.read.parquet(*deduplicated_df.inputFiles()).count() < 10_200


def test_line_dedup_matches_reference_sql(spark, data_dir):
    assert_matches_sql(jobs.line_dedup(spark, data_dir), data_dir, sql.LINE_DEDUP)


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 8])
def test_line_dedup_keeps_line_only_in_first_document(spark, filter_bytes):
    cases = [
        (1, "Shared line\nshared line\nnine char\nÉ ten char", None, 4, 0),
        (
            2,
            " \tSHARED LINE\r\nown line here\nnine char\n\nshared line",
            "own line here\nnine char\n",
            5,
            2,
        ),
        (3, "é ten char\n shared line\nshared  line", None, 3, 0),
        (4, "É TEN CHAR", "", 1, 1),
        (5, None, "", 1, 0),
        (6, "", "", 1, 0),
        (7, "one id, two rows\nshared line", "one id, two rows", 2, 1),
        (7, "shared line\none id, two rows", "one id, two rows", 2, 1),
        (7, "shared line\none id, two rows", "one id, two rows", 2, 1),
        (None, "nobody's line\nown line here", "nobody's line", 2, 1),
    ]
    deduplicated_df = drop_repeated_lines(
        documents(spark, (case[:2] for case in cases)), max_filter_bytes=filter_bytes
    )
    expected = [
        (doc_id, text if expected_text is None else expected_text, *counts)
        for doc_id, text, expected_text, *counts in cases
    ]
    assert collect_sorted_tuples(deduplicated_df) == expected[-1:] + expected[:-1]


def test_line_dedup_processes_all_lines_of_long_document(spark):
    lines = [f"line number {number}" for number in range(300_000)]
    deduplicated_df = drop_repeated_lines(
        documents(spark, [(1, "\n".join(lines[1::2])), (2, "\n".join(lines))])
    )
    assert collect_sorted_tuples(deduplicated_df.where("doc_id = 2")) == [
        (2, "\n".join(lines[::2]), 300_000, 150_000)
    ]


@pytest.mark.parametrize(
    "operator", [mark_exact_copies, drop_exact_copies, drop_repeated_lines]
)
def test_handles_empty_tables_and_column_name_collisions(spark, operator):
    assert operator(documents(spark, [])).isEmpty()
    docs_df = with_clashing_columns(
        documents(spark, [(1, "the same line"), (2, "the same line")]),
        "kept",
        "n_lines",
    )
    result_df = operator(docs_df)
    assert preserves_clashing_columns(result_df) and len(set(result_df.columns)) == len(
        result_df.columns
    )
