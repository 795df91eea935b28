"""Byte-level BPE encoding and decoding, vectorized with NumPy.

The symbols of many words are stored in one flat array. Each iteration finds the lowest-ranked pair of every
word, by binary search over the sorted keys of all mergeable pairs, and merges every occurrence of it in that
word. Words with no mergeable pair left are removed from the array.
"""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.arrays import Ragged, map_slices, lengths_to_offsets, to_objects
from postlake.llm.frames import sanitize_text
from postlake.llm.tokenizing import (
    TOKEN_DTYPE,
    DistributedTokenizer,
    TextEncoder,
    byte_alphabet,
    is_plain_byte_bpe,
)

_NO_MERGE = np.iinfo(np.int32).max


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a ``token_ids`` column that matches the ``tokenizers`` library's output with no special tokens added.

    As in that library, a special token that appears literally in the text is encoded as its own id. Null and
    empty texts produce no ids. Rows are processed independently, without a shuffle.
    """
    tokenizer = _load_plain_bpe_tokenizer(docs.sparkSession, tokenizer_path)
    return docs.withColumn(
        "token_ids",
        map_slices(
            sanitize_text(), lambda: tokenizer.prepared(numpy_encoder), "binary"
        ),
    )


def decode(rows: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer = _load_plain_bpe_tokenizer(rows.sparkSession, tokenizer_path)
    ids = F.coalesce("token_ids", F.lit(b""))
    return rows.withColumn(
        "decoded", map_slices(ids, lambda: tokenizer.prepared(Decoder), "string")
    )


def _load_plain_bpe_tokenizer(
    spark: SparkSession, path: str | None
) -> DistributedTokenizer:
    tokenizer = DistributedTokenizer(spark, path)
    if not is_plain_byte_bpe(tokenizer.settings()):
        raise ValueError(
            "Only byte-level BPE without a normalizer, a prefix space or dropout is supported."
        )
    return tokenizer


def numpy_encoder(tokenizer_json: str) -> TextEncoder:
    settings = json.loads(tokenizer_json)
    return TextEncoder(settings, MergeTable(settings).merge_runs)


class MergeTable:
    """A tokenizer's BPE merge rules, stored as sorted arrays."""

    def __init__(self, settings: dict):
        vocabulary = settings["model"]["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in settings["model"]["merges"]
        ]
        merges = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
            np.int64,
        )
        left, right, self._merged = merges.reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys)
        # Append a sentinel key larger than all others so that binary search always stays in bounds.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        self._symbol_of_byte = np.array(
            [vocabulary[char] for char in char_to_byte], np.int64
        )
        self._ever_joined = np.zeros((256, 256), bool)
        self._ever_joined[
            [char_to_byte[a[-1]] for a, _ in pairs],
            [char_to_byte[b[0]] for _, b in pairs],
        ] = True

    def _pair_ranks(
        self, symbols: np.ndarray, run_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each symbol at ``positions`` paired with the next symbol in its run."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] << 32 | symbols[next_positions]
        key_indices = np.searchsorted(self._keys, keys)
        is_mergeable = (
            (self._keys[key_indices] == keys)
            & (run_ids[positions] == run_ids[next_positions])
            & (positions < next_positions)
        )
        return np.where(is_mergeable, self._ranks[key_indices], _NO_MERGE)

    def merge_runs(self, byte_runs: pa.Array) -> Ragged:
        """Return the token ids for each run of bytes.

        A run needs one iteration per distinct merge, so it is first split between bytes that no merge rule joins.
        """
        data, run_starts = Ragged.from_binary(byte_runs)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._ever_joined[data[:-1], data[1:]]
        is_boundary[run_starts] = True
        starts = np.flatnonzero(is_boundary)
        return self._merge(Ragged(self._symbol_of_byte[data], starts)).joined(
            np.searchsorted(starts, run_starts)
        )

    def _merge(self, symbol_runs: Ragged) -> Ragged:
        symbols = symbol_runs.values
        run_count = len(symbol_runs.offsets) - 1
        run_ids = np.repeat(np.arange(run_count, dtype=np.int32), symbol_runs.lengths())
        ranks = self._pair_ranks(symbols, run_ids, np.arange(len(symbols)))
        finished_symbols = [symbols[:0]]
        finished_run_ids = [run_ids[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(run_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(run_ids))
            )
            is_active = min_ranks != _NO_MERGE
            finished_symbols.append(symbols[~is_active])
            finished_run_ids.append(run_ids[~is_active])

            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            active_positions = np.flatnonzero(is_active)
            symbols = symbols[active_positions]
            run_ids = run_ids[active_positions]
            ranks = ranks[active_positions]
            merge_positions = np.searchsorted(active_positions, merge_positions)
            stale_positions = np.concatenate(
                [merge_positions[merge_positions > 0] - 1, merge_positions]
            )
            ranks[stale_positions] = self._pair_ranks(symbols, run_ids, stale_positions)
        run_ids = np.concatenate(finished_run_ids)
        token_ids = np.concatenate(finished_symbols)[
            np.argsort(run_ids, kind="stable")
        ].astype(TOKEN_DTYPE)
        return Ragged(
            token_ids, lengths_to_offsets(np.bincount(run_ids, minlength=run_count))
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Where pairs start at consecutive positions, as in ``aaaa``, keep every other one starting from the left."""
    chain_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - chain_starts) % 2 == 0]


class Decoder:
    """Decodes token ids to text by looking up and concatenating each token's bytes."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        codepoint_to_byte = {
            ord(char): byte for byte, char in enumerate(byte_alphabet())
        }
        added_tokens = {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        id_to_bytes = added_tokens | {
            token_id: token.translate(codepoint_to_byte).encode("latin-1")
            for token, token_id in settings["model"]["vocab"].items()
            if token_id not in added_tokens
        }
        self._unknown = max(id_to_bytes) + 1
        self._bytes = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)],
            pa.binary(),
        )

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        ids = Ragged.from_binary(token_ids, TOKEN_DTYPE)
        text_bytes = Ragged.from_binary(
            self._bytes.take(np.minimum(ids.values, self._unknown))
        ).joined(ids.offsets)
        return pa.array(
            [
                text.decode(errors="replace")
                for text in to_objects(text_bytes.to_binary())
            ],
            pa.string(),
        )
