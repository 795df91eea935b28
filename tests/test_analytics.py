"""Tests for analytics edge cases and for reports that cannot be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from pathlib import Path

from pyspark.sql import functions as F

from postlake.analytics import accounts, estimates, history, jobs, keywords
from postlake.analytics.sql import MENTION_EDGES, POST_KEYWORDS
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    at,
    run_sql,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)


def test_reverting_to_earlier_content_creates_new_version(spark):
    contents = [
        (None, "a"),
        (None, "a"),
        ("", "a"),
        (None, "a"),
        (None, "a"),
        (None, "a"),
    ]
    rows = [
        {"title": title, "text": text, "collected_at": at(hours=n), "score": n}
        for n, (title, text) in enumerate(contents)
    ]
    assert collect_sorted_tuples(
        history.build_revision_history(table(spark, "lake_posts", rows)).drop(
            "source", "post_id"
        )
    ) == [
        (1, None, "a", 2, at(), at(hours=2)),
        (2, "", "a", 1, at(hours=2), at(hours=3)),
        (3, None, "a", 3, at(hours=3), None),
    ]


def test_burst_continues_at_exact_gap_threshold_and_across_midnight(spark):
    timestamps = [
        at(minutes=-10),
        at(),
        at(),
        at(minutes=10),
        at(minutes=20, microseconds=1),
        at(minutes=21),
    ]
    rows = [
        {
            "post_id": str(n),
            "author_username": "ana",
            "created_at": created_at,
            "text": "aA"[n % 2],
        }
        for n, created_at in enumerate(timestamps)
    ]
    bursts_df = accounts.detect_posting_bursts(
        table(spark, "lake_posts", rows + rows[-1:])
    )
    assert collect_sorted_tuples(bursts_df) == [
        ("x", "ana", at(minutes=-10), at(minutes=10), 4, 2)
    ]


def test_keyword_overlap_generates_pairs_across_tiles(spark):
    tasks_df = table(
        spark, "extraction_job_tasks", [{"keyword": letter} for letter in "abcdefg"]
    )
    pairs_df = keywords.compute_keyword_overlap(
        table(spark, "lake_posts", [{}, {}]), tasks_df, tile=3
    )
    assert collect_sorted_tuples(pairs_df) == [
        (a, b, 1, 1, 1, 1.0) for a in "abcdefg" for b in "abcdefg" if a < b
    ]


def test_keyword_cover_matches_brute_force(spark, any_data_dir):
    _, posts = run_sql(
        any_data_dir,
        f"SELECT list(keyword) FROM {POST_KEYWORDS} GROUP BY source, post_id",
    )
    expected_cover = brute_force.greedy_cover(
        [set(post_keywords) for (post_keywords,) in posts], Fraction(9, 10)
    )
    assert collect_sorted_tuples(jobs.keyword_cover(spark, any_data_dir)) == [
        (*step, step[-1] / total) for *step, total in expected_cover
    ]


def test_influence_rank_matches_brute_force_pagerank(spark, any_data_dir):
    ranks = collect_sorted_tuples(jobs.mention_influence_rank(spark, any_data_dir))
    assert_same_rows(
        ranks, brute_force.page_rank(run_sql(any_data_dir, MENTION_EDGES)[1], 20)
    )
    assert math.isclose(sum(row[-1] for row in ranks), 1)


def test_reach_estimate_is_within_five_percent(spark, any_data_dir):
    query = """
        SELECT keyword, period, count(DISTINCT (source, post_id)),
               count(DISTINCT (source, author_username)) FILTER (author_username <> '')
        FROM (SELECT *, unnest([strftime(date_trunc('week', collected_at), '%Y-%m-%d'), 'all']) AS period
              FROM lake_posts JOIN extraction_job_tasks USING (source, extraction_name))
        GROUP BY ALL"""
    exact_rows = sorted(run_sql(any_data_dir, query)[1])
    for approx_row, exact_row in zip(
        collect_sorted_tuples(jobs.approx_keyword_reach(spark, any_data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx_row[2:], exact_row[2:])
        )


def test_reach_sketches_merge_late_and_duplicate_rows(spark, folder):
    reach_table = estimates.get_reach_table(spark, folder)
    tasks_df = table(spark, "extraction_job_tasks", [{}])
    for post_ids in ("ab", "bc"):
        reach_table.upsert(
            estimates.build_daily_reach_sketches(
                table(
                    spark, "lake_posts", [{"post_id": post_id} for post_id in post_ids]
                ),
                tasks_df,
            )
        )
    assert collect_sorted_tuples(
        estimates.estimate_reach(reach_table.read(), F.year("day"))
    ) == [("k", 2026, 3, 0)]


def test_lag_quantiles_are_within_one_percent_rank_error(spark, any_data_dir):
    sorted_posts = sorted(
        read_stored_rows(any_data_dir, "lake_posts"),
        key=lambda row: (row["collected_at"], row["extraction_name"], row["pos"]),
    )
    lags = defaultdict(list)
    for first_seen in {
        (row["source"], row["post_id"]): row for row in reversed(sorted_posts)
    }.values():
        if first_seen["created_at"]:
            lag = (first_seen["collected_at"] - first_seen["created_at"]) / timedelta(
                seconds=1
            )
            lags[first_seen["source"], first_seen["collected_at"].date()].append(lag)
    approx_rows = collect_sorted_tuples(jobs.approx_collection_lag(spark, any_data_dir))
    assert {row[:2]: row[2] for row in approx_rows} == {
        group: len(values) for group, values in lags.items()
    }
    for source, day, count, *quantiles in approx_rows:
        values = sorted(lags[source, day])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count), count)
            assert values[min_rank - 1] <= quantile <= values[max_rank - 1]


def test_frequent_terms_are_within_error_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact_counts = defaultdict(Counter)
    for (source, _), row in brute_force.latest_posts(
        read_stored_rows(data_dir, "lake_posts")
    ).items():
        exact_counts[source].update(re.findall(r"[^\W_]{4,}", row["text"].lower()))
    approx_rows = collect_sorted_tuples(jobs.approx_frequent_terms(spark, data_dir))
    for source, term, estimate, total in approx_rows:
        assert total == exact_counts[source].total()
        assert (
            exact_counts[source][term]
            >= 0.001 * total
            >= abs(estimate - exact_counts[source][term])
        )
    for source, term_counts in exact_counts.items():
        threshold = 0.002 * term_counts.total()
        assert {
            (source, term) for term, count in term_counts.items() if count >= threshold
        } <= {row[:2] for row in approx_rows}


def test_frequent_terms_when_vocabulary_far_exceeds_sketch_capacity(spark):
    rare_words = " ".join(f"rare{number}" for number in range(50))
    posts_df = spark.range(0, 4000, 1, 4).selectExpr(
        "'x' AS source",
        "string(id) AS post_id",
        "current_timestamp() AS collected_at",
        "'e' AS extraction_name",
        "id AS pos",
        f"replace('{rare_words}', 'rare', 'w' || id || 'n') || if(id % 8 = 0, ' common', '') AS text",
    )
    ((_, term, estimate, total),) = collect_sorted_tuples(
        estimates.estimate_frequent_terms(posts_df)
    )
    assert (term, total) == ("common", 200_500) and abs(estimate - 500) <= 0.001 * total


def test_seen_posts_filter_has_no_false_negatives(spark, any_data_dir):
    stored_keys = brute_force.latest_posts(
        read_stored_rows(any_data_dir, "lake_posts")
    ).keys()
    fetched_keys = {
        (row["source"], row["post_id"])
        for row in read_stored_rows(any_data_dir, "fetched_posts")
        if (row["post_id"] or "").strip()
    }
    results = collect_sorted_tuples(jobs.approx_seen_posts(spark, any_data_dir))
    flagged_keys = {row[:2] for row in results if row[2]}
    assert [row[:2] for row in results] == sorted(fetched_keys)
    assert (
        fetched_keys & stored_keys <= flagged_keys
        and len(flagged_keys - stored_keys)
        <= 0.02 * len(fetched_keys - stored_keys) + 3
    )


def test_seen_posts_filter_uses_under_five_bytes_per_post(spark, data_dir, folder):
    stored_posts = brute_force.latest_posts(read_stored_rows(data_dir, "lake_posts"))
    jobs.approx_seen_posts(spark, data_dir, folder)
    assert sum(
        path.stat().st_size for path in Path(folder).rglob("*.parquet")
    ) < 5 * len(stored_posts)
