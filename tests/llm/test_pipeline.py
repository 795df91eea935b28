"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlake.llm.packing import explode_sequence_pieces
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import documents, ids_in, generate_prose, with_clashing_columns


def test_applies_every_stage_and_preserves_clean_documents(spark, folder, tokenizer):
    clean_texts = {doc_id: generate_prose(doc_id, 300) for doc_id in range(10, 30)}
    dirty_rows = [
        (1, None),
        (2, "Too short."),
        (3, generate_prose(3).replace(" ", "$$$ ")),
        (4, clean_texts[10]),
        (40, f"{clean_texts[11]} One more sentence."),
        (41, f'{generate_prose(41)} Its pwd = "madeUp42" here.'),
        (12, clean_texts[12]),
    ]
    docs_df = documents(spark, [*clean_texts.items(), *dirty_rows]).withColumn(
        "n_chars", F.length("text")
    )
    with_clashing_columns(docs_df, "kept").write.parquet(f"{folder}/documents.parquet")

    ids_by_doc = defaultdict(list)
    for doc_id, _, ids in collect_sorted_tuples(
        explode_sequence_pieces(corpus_pipeline.run(spark, folder)),
        "doc_id",
        "start",
        "token_ids",
    ):
        ids_by_doc[doc_id] += ids_in(ids)
    expected = clean_texts | {41: f'{generate_prose(41)} Its pwd = "[REDACTED]" here.'}
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == expected


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


@pytest.mark.parametrize(
    ("name", "rows_left"), [*zip(dict(corpus_pipeline.STAGES), [0, 1, 2, 2, 1])]
)
def test_each_stage_handles_all_null_rows(spark, folder, name, rows_left):
    docs_df = documents(spark, [(None, None)] * 2).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder).count() == rows_left
    )
