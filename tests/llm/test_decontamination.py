"""Tests for benchmark decontamination against a brute-force n-gram search. All texts and items are synthetic."""

import random
import re
from itertools import groupby

import pyarrow as pa
import pytest

from postlake.llm import jobs, sql
from postlake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    mask_contamination,
)
from postlake.llm.winnowing import WordBatch
from postlake.tables import create_small_df
from tests.helpers import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)


def benchmark(spark, items):
    return create_small_df(spark, items, {"item_id": "bigint", "text": "string"})


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(docs, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    for doc_id, text in docs:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + window, len(words)) + 1):
                if words[start:end] in item_ids_by_ngram:
                    hit_positions.update(range(start, end))
                    matched_ids |= item_ids_by_ngram[words[start:end]]
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        yield doc_id, len(words), len(hit_positions), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), frozenset(matched_ids), bool(hit_positions)


def assert_equals_brute_force(spark, docs, items, window=10, **options):
    tables = documents(spark, docs), benchmark(spark, items)
    input_dfs = (with_clashing_columns(df, "found", "seeds") for df in tables)
    rows = find_contamination(*input_dfs, window, **options).drop("text_hash").collect()
    actual = [
        (*row[:3], tuple(map(tuple, row.spans)), frozenset(row.items), row.contaminated)
        for row in rows
    ]
    assert_same_rows(actual, brute_force(docs, items, window))


@pytest.mark.parametrize(
    ("window", "options"), [(10, {}), (7, {"gram": 2, "max_filter_bytes": 8})]
)
def test_matches_brute_force_with_small_vocabulary(spark, window, options):
    rng = random.Random(window)

    def generate_text(min_words, max_words):
        words = rng.choices(
            ["a", "A", "é1", "É1"], [3, 3, 4, 1], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", "\n", "_", "'", ", "]) for word in words)

    items = [(n % 25, generate_text(5, 30)) for n in range(30)]
    assert_equals_brute_force(
        spark, [(n, generate_text(0, 60)) for n in range(300)], items, window, **options
    )


def test_handles_edge_case_texts_null_and_duplicate_ids_and_shared_template(spark):
    template = generate_prose(1, 24)
    words = generate_prose(2, 40).split()
    items = [(n, f"{template} {n}") for n in range(100, 300)] + [
        (None, " ".join(words)),
        (7, "CAFÉ"),
        (7, "Café"),
    ]
    docs = [
        (None, " ".join(words[3:12])),
        (None, " ".join(words[3:13])),
        (1, template),
        (1, template),
        (1, "clean"),
    ]
    docs += [
        (2, " ".join(words[:5])),
        (3, " ".join(words[5:10])),
        (4, generate_prose(3, 70_000) + template * 2),
    ]
    assert_equals_brute_force(
        spark,
        docs + [*enumerate(EDGE_CASE_TEXTS, 10)],
        items + [*enumerate(EDGE_CASE_TEXTS, 20)],
    )


def test_handles_empty_tables(spark):
    assert_equals_brute_force(spark, [], [(1, "an item")])
    assert_equals_brute_force(spark, [(1, "a text")], [])


def test_winnowing_selects_about_two_fingerprints_per_hash_window():
    assert len(
        WordBatch(pa.array([generate_prose(4, 30_000)])).fingerprints(10, 6).hashes
    ) == pytest.approx(10_000, rel=0.05)


def test_drops_only_rows_above_contamination_threshold(spark):
    item = generate_prose(5, 24)
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                (1, item),
                (1, generate_prose(6)),
                (2, f"{generate_prose(7)} {item}"),
                (None, None),
            ],
        )
    )
    filtered_df = drop_contaminated(
        docs_df, benchmark(spark, [(0, item)]), max_share=0.5
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
    ] and preserves_clashing_columns(filtered_df)


def test_masking_replaces_only_contaminated_spans_and_preserves_rows(spark):
    item = generate_prose(8, 24)
    other_item = generate_prose(9, 12)
    items = [(0, item), (1, other_item), (2, "日本語のテキスト 🔥👩‍👩‍👧")]
    texts = [
        item,
        item.upper()[:-1],
        f"é🔥 ({item}) {generate_prose(10)}\r\n{other_item} end",
        f"{other_item} own " * 5000,
        *EDGE_CASE_TEXTS,
    ]
    docs = [*enumerate(texts), (0, item), (0, "clean"), (None, other_item)]

    def mask_spans(text, spans):
        words = [*re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text)]
        boundaries = [
            0,
            *(
                offset
                for start, end in spans
                for offset in (words[start].start(), words[end - 1].end())
            ),
            len(text),
        ]
        return "[removed]".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    reference_rows = brute_force(docs, items, 10)
    expected = [
        (doc_id, text and mask_spans(text, row[3]))
        for (doc_id, text), row in zip(docs, reference_rows)
    ]
    docs_df = with_clashing_columns(documents(spark, docs), "spans", "n_words")
    masked_df = mask_contamination(docs_df, benchmark(spark, items))
    assert_same_rows(collect_sorted_tuples(masked_df, "doc_id", "text"), expected)
    assert (1, "[removed]") in expected and preserves_clashing_columns(
        masked_df, "spans", "n_words"
    )
    assert not any(row[-1] for row in brute_force(expected, items, 10))


def test_decontamination_matches_reference_sql(spark, data_dir):
    result_df = jobs.benchmark_decontamination(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql.BENCHMARK_DECONTAMINATION)
    assert not result_df.where("contaminated").isEmpty()
