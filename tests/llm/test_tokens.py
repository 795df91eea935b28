"""Test encoding, decoding and packing against the tokenizers library applied to whole texts."""

import hashlib
import random
import zlib
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postlake.llm import bpe, jobs
from postlake.llm.packing import (
    Piece,
    pack_best_fit,
    pack_sequences,
    explode_sequence_pieces,
)
from postlake.llm.tokenizing import library_encoder
from tests.helpers import collect_dicts, read_stored_rows, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    ids_in,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,!<|>aZ1é  \x85\x1c՘́",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def encoders(tokenizer):
    return bpe.numpy_encoder(tokenizer.to_str()), library_encoder(tokenizer.to_str())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encoders_match_library_on_arbitrary_text(encoders, library_ids, texts):
    for encode in encoders:
        assert [*map(ids_in, encode(pa.array(texts)).to_pylist())] == [
            *map(library_ids, texts)
        ]


def test_edge_case_and_long_texts_round_trip(spark, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 30_000),
        "".join(filter(str.isalpha, generate_prose(2, 100_000))),
        "twice",
        "twice",
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids"
    )
    decoded_df = bpe.decode(bpe.encode(docs_df))
    rows = collect_sorted_tuples(decoded_df, "text", "token_ids", "decoded")
    assert len(rows) == len(texts) and preserves_clashing_columns(decoded_df)
    assert all(
        ids_in(ids) == library_ids(text) and decoded_text == (text or "")
        for text, ids, decoded_text in rows
    )
    assert bpe.decode(bpe.encode(documents(spark, []))).isEmpty()


def test_decoder_matches_library_on_random_ids(tokenizer):
    rng = random.Random(2)
    rows = [
        rng.choices([*range(300), 50256, 60000], k=rng.randint(0, 30))
        for _ in range(500)
    ]
    decoded = bpe.Decoder(tokenizer.to_str())(pa.array([*map(as_bytes, rows)]))
    assert decoded.to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in rows
    ]


def test_non_byte_level_tokenizer_requires_library_encoder(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    word_tokenizer = Tokenizer.from_file(path)
    text = "Lower  CASE\nwords"
    (ids,) = library_encoder(word_tokenizer.to_str())(pa.array([text])).to_pylist()
    assert ids_in(ids) == word_tokenizer.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), path)


def test_bpe_round_trip_on_sample_data(spark, data_dir, library_ids):
    expected = []
    for row in read_stored_rows(data_dir, "documents"):
        ids = library_ids(row["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (as_bytes(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(jobs.bpe_round_trip(spark, data_dir)) == sorted(
        expected
    )


def test_best_fit_selects_tightest_window_and_emits_fullest():
    def packed(sizes, max_gap):
        pieces = (
            Piece(doc_id, 0, size, np.zeros(size, "<u4"))
            for doc_id, size in enumerate(sizes)
        )
        windows = pack_best_fit(
            pieces, count(), length=10, open_windows=2, max_gap=max_gap
        )
        return [
            [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
            for window in windows
        ]

    assert packed([5, 7, 2, 6, 4, 13], max_gap=10) == [
        [(1, 7), (2, 2)],
        [(3, 6), (4, 4)],
        [(5, 10)],
        [(0, 5), (5, 3)],
    ]
    assert packed([6, 7, 6], max_gap=1) == [[(1, 7), (2, 3)], [(0, 6), (2, 3)]]


def test_packing_sample_data_includes_each_token_once_with_low_padding(
    spark, data_dir, library_ids
):
    ids_by_doc = {
        row["doc_id"]: [*library_ids(row["text"]), 1]
        for row in read_stored_rows(data_dir, "documents")
    }
    pieces = collect_dicts(jobs.sequence_packing(spark, data_dir))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_lengths[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            as_bytes(token_ids[piece["start"] :][: piece["length"]])
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
    assert len(pieces) < 1.15 * sum(
        -(-len(token_ids) // 2048) for token_ids in ids_by_doc.values()
    )


def test_partial_sequences_are_merged_across_partitions(spark):
    docs_df = spark.range(0, 200, 1, 20).selectExpr(
        "id AS doc_id", "repeat(' the', 32) AS text"
    )
    sequences_df = pack_sequences(
        docs_df, end_id=1, length=64, open_windows=4, max_gap=0
    )
    assert (
        sequences_df.count()
        == sequences_df.select("sequence_id").distinct().count()
        == -(-200 * 33 // 64)
    )


def test_packing_preserves_edge_case_rows(spark, library_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(3, 5000)]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    sequences_df = pack_sequences(
        with_clashing_columns(documents(spark, rows), "pieces"), end_id=7, length=100
    )
    ids_by_doc = defaultdict(list)
    for doc_id, _, token_ids in collect_sorted_tuples(
        explode_sequence_pieces(sequences_df), "doc_id", "start", "token_ids"
    ):
        ids_by_doc[doc_id] += ids_in(token_ids)
    assert sorted(ids_by_doc.pop(50)) == sorted([*library_ids("twice"), 7] * 2)
    assert ids_by_doc == {doc_id: [*library_ids(text), 7] for doc_id, text in rows[:-2]}
    assert pack_sequences(documents(spark, []), end_id=7).isEmpty()


@pytest.mark.parametrize(("words", "padding"), [(2, 13), (3, 0)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, library_ids, words, padding
):
    (sequence,) = pack_sequences(
        documents(spark, [(1, " the" * words)]), end_id=1, length=16, pad_id=9
    ).collect()
    assert (
        ids_in(sequence.token_ids) == library_ids(" the" * words) + [1] + [9] * padding
    )
