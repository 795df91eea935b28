"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postlake.llm import jaccard_join, jobs, overlap_join, sql
from postlake.llm.jaccard_join import drop_near_copies, find_jaccard_components
from postlake.llm.overlap_join import build_candidate_blocks, cheapest_boundary
from postlake.tables import create_small_df
from tests.helpers import assert_matches_sql, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    generate_words,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)


def brute_force_jaccard_join(rows, width, threshold):
    """Return (doc_id, shingle count, component ID, link count) for each document by comparing all pairs."""
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
    components, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    )


@pytest.fixture(scope="module")
def crowded_corpus():
    """Build a corpus with edit chains of varied text length, exact and near duplicates, and a widely shared passage."""
    rng = random.Random(5)
    vocabulary = generate_words(rng, 60)

    def apply_random_edit(words):
        pos = rng.randrange(len(words) + 1)
        return (
            words[:pos]
            + rng.choices(vocabulary, k=rng.randint(0, 2))
            + words[pos + 1 :]
        )

    texts = []
    shared_passage = rng.choices(vocabulary, k=60)
    cluster_base = rng.choices(vocabulary, k=70)
    for length in [1, 2, 3, 4, 6, 9, 12, 14, 22, 30, 45, 60, 90, 150, 400] * 2:
        words = rng.choices(vocabulary, k=length)
        for _ in range(6):
            texts += [words] * rng.choice([1, 1, 2])
            words = rng.choice(
                [apply_random_edit(words), words + [rng.choice(vocabulary)]]
            )
    texts += [
        apply_random_edit(
            apply_random_edit(cluster_base) if i % 3 == 0 else cluster_base
        )
        for i in range(120)
    ]
    texts += [
        shared_passage + rng.choices(vocabulary, k=rng.randint(1, 25))
        for _ in range(50)
    ]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "threshold", "options"),
    [
        (3, 0.9, {"chunk_members": 5}),
        (5, 0.8, {"chunk_members": 12, "count_links": True, "boundary": 0}),
        (2, 0.75, {"count_links": True, "boundary": 58}),
        (3, 0.5, {"count_links": True, "boundary": 10_000}),
    ],
)
def test_matches_brute_force_for_any_size_boundary(
    spark, crowded_corpus, width, threshold, options
):
    actual = collect_sorted_tuples(
        find_jaccard_components(
            documents(spark, crowded_corpus), width, threshold, **options
        )
    )
    assert actual == [
        row[: len(actual[0])]
        for row in brute_force_jaccard_join(crowded_corpus, width, threshold)
    ]


def test_sample_matches_reference_sql(spark, data_dir):
    assert_matches_sql(jobs.jaccard_join(spark, data_dir), data_dir, sql.JACCARD_JOIN)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    eleven_words = "a b c d e f g h i j k"
    long_text = generate_prose(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "\tone\x0bTWO "),
        (6, "one two"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, eleven_words),
        (10, f"{eleven_words} l"),
        (11, f"x y {eleven_words}"),
        (12, long_text),
        (13, f"{long_text} more"),
    ]
    rows += [(None, eleven_words), (14, "twice"), (14, "twice")]
    components_df = find_jaccard_components(
        with_clashing_columns(documents(spark, rows)), 3, 0.9, count_links=True
    )
    assert collect_sorted_tuples(components_df.where("n_shingles = 0"), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(
        components_df.where("n_links > 0"), "doc_id", "component_id"
    ) == [
        (4, 4),
        (5, 4),
        (9, 9),
        (10, 9),
        (12, 12),
        (13, 12),
        (14, 14),
        (14, 14),
    ]
    assert components_df.where("n_links = 0 AND component_id <=> doc_id").count() == 8


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_prose(2, 200)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, generate_prose(3)),
        (6, None),
        (7, None),
        (None, text),
        (None, text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "component_id", "leads")
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns and preserves_clashing_columns(
        deduped_df, "component_id", "leads"
    )
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        None,
        3,
        5,
        6,
        7,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_copies(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("slack", "blocks"), [(2, [(0, 20_000)]), (4, [])])
def test_large_cluster_yields_one_block_unless_slack_covers_shared_elements(
    spark, slack, blocks
):
    element_exprs = [
        "array(1L, 2L, 3L, 4L) AS elements",
        "array(0, 1, 2, 3) AS positions",
    ]
    cluster_df = spark.range(20_000).selectExpr(
        "id AS node", "50L AS size", f"{slack} AS slack", *element_exprs
    )
    assert (
        collect_sorted_tuples(
            build_candidate_blocks(cluster_df, 2, Fraction(9, 10), boundary=0)
            .groupBy("block")
            .count()
        )
        == blocks
    )


def test_size_boundary_is_where_subset_enumeration_costs_more_than_scanning(spark):
    schema = {"size": "bigint", "elements": "array<bigint>"}
    sets_df = create_small_df(
        spark, [(size, list(range(size // 10))) for size in (20, 30, 80, 1000)], schema
    )
    postings_df = sets_df.selectExpr(
        "size", "size AS node", "explode(elements) AS block"
    )
    assert (
        cheapest_boundary(sets_df, postings_df.withColumn("members", F.lit(2)), 2) == 21
    )
    assert (
        cheapest_boundary(sets_df, postings_df.withColumn("members", F.lit(16)), 2)
        == 31
    )


def spy_on(monkeypatch, module, name):
    results, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: results.append(original(*args)) or results[-1]
    )
    return results


def test_templated_pages_are_compared_only_with_viable_candidates(spark, monkeypatch):
    rng = random.Random(2)
    placements = spy_on(monkeypatch, jaccard_join, "place_members")
    unlinked_template = generate_words(rng, 94)
    linked_template = generate_words(rng, 94)
    pages = [
        template + generate_words(rng, 8)
        for template in [linked_template] * 4000 + [unlinked_template] * 4000
    ]
    components_df = find_jaccard_components(
        documents(spark, enumerate(map(" ".join, [linked_template, *pages]))), 3, 0.9
    )
    assert collect_sorted_tuples(components_df, "doc_id", "component_id") == [
        (doc_id, doc_id * (doc_id > 4000)) for doc_id in range(8001)
    ]
    assert placements[0].selectExpr(
        "count(*)", "max(node)", "max(open_chunks)"
    ).first() == (4001, 4000, 1)


def test_enumerates_subsets_for_short_common_texts_and_scans_postings_for_long_texts(
    spark, monkeypatch
):
    rng = random.Random(3)
    boundaries = spy_on(monkeypatch, overlap_join, "cheapest_boundary")
    common_words = generate_words(rng, 40)
    long_texts = [generate_words(rng, 300) for _ in range(10)]
    texts = (
        [rng.sample(common_words, 7) for _ in range(1200)]
        + long_texts
        + [words[9:] for words in long_texts]
    )
    rows = list(enumerate(map(" ".join, texts)))
    assert collect_sorted_tuples(
        find_jaccard_components(documents(spark, rows), 1, 0.75)
    ) == [row[:3] for row in brute_force_jaccard_join(rows, 1, 0.75)]
    assert boundaries == [8]
