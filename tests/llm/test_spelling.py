"""Tests for spelling variants, checked against a brute-force all-pairs comparison. Words and typos are synthetic."""

import random

import pytest

from postlake.llm import spelling, sql
from postlake.llm.frames import read_corpus
from postlake.llm.spelling import group_variants, spelling_variants
from postlake.tables import create_small_df
from tests.helpers import assert_matches_sql, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)


def make_vocabulary(spark, counts):
    return create_small_df(
        spark, list(counts.items()), {"word": "string", "n": "bigint"}
    ).repartition(3)


def are_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force(counts):
    neighbors = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbors[word]
    }
    parents = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


@pytest.mark.parametrize(
    "max_filter_bytes", [1 << 20, 400], ids=["one part", "several parts"]
)
def test_dense_vocabulary_matches_brute_force(spark, max_filter_bytes):
    rng = random.Random(5)
    words = ("".join(rng.choices("abé🔥\0", k=rng.randint(0, 6))) for _ in range(900))
    counts = {word: rng.choice([1, 2, 3, 4, 8, 16, 32, 64, 128]) for word in words}
    assert collect_sorted_tuples(
        group_variants(
            make_vocabulary(spark, counts), max_filter_bytes=max_filter_bytes
        )
    ) == brute_force(counts)


def test_resolves_long_variant_chain_to_root(spark):
    counts = {"a" * length: 2**length for length in range(1, 20)}
    assert collect_sorted_tuples(
        group_variants(make_vocabulary(spark, counts | {None: 5}))
    ) == brute_force(counts)


def test_sums_counts_across_unioned_vocabularies(spark):
    union_df = make_vocabulary(spark, {"color": 6, "colour": 3}).union(
        make_vocabulary(spark, {"colour": 9, "colours": 1})
    )
    assert collect_sorted_tuples(group_variants(union_df)) == brute_force(
        {"color": 6, "colour": 12, "colours": 1}
    )


def test_filters_most_out_of_vocabulary_edits_before_shuffle(spark, monkeypatch):
    rng = random.Random(1)
    candidate_dfs = []
    original_positives = spelling._positives
    long_words = ["".join(generate_words(rng, 9000))[:50_000] for _ in range(2)]
    counts = dict.fromkeys(
        [word * 2 for word in generate_words(rng, 5000)] + long_words, 1
    )
    counts[long_words[0][:777] + long_words[0][778:]] = 1
    monkeypatch.setattr(
        spelling,
        "_positives",
        lambda *args: candidate_dfs.append(original_positives(*args))
        or candidate_dfs[-1],
    )
    assert (
        spelling.find_near_pairs(make_vocabulary(spark, counts)).count() == 1
        and candidate_dfs[0].count() < len(counts) / 50
    )


def test_handles_edge_case_texts_ties_and_duplicate_rows(spark):
    texts = [
        "Colour, COLOUR-colour color_color9color",
        "colour colour colour",
        "colors " * 6,
        "Étude étude " * 3,
    ]
    rows = [
        *enumerate(texts),
        (None, "short shor shor shor"),
        *[(9, text) for text in EDGE_CASE_TEXTS[:4]] * 3,
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "word", "n")
    assert collect_sorted_tuples(spelling_variants(docs_df)) == [
        ("color", "colors", "colors", 3, 2, 6),
        ("colors", None, "colors", 6, 1, None),
        ("colour", None, "colour", 6, 1, None),
        ("spaces", None, "spaces", 3, 0, None),
        ("Étude", None, "Étude", 3, 1, None),
        ("étude", None, "étude", 3, 1, None),
    ]
    assert spelling_variants(docs_df.limit(0)).isEmpty()


def test_sample_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        spelling_variants(read_corpus(spark, data_dir)), data_dir, sql.SPELLING_VARIANTS
    )
