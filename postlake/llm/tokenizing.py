"""Encode texts with byte-level BPE, caching frequent words so each is merged only once per worker.

A byte-level BPE tokenizer pre-tokenizes text into *runs* of letters, digits, punctuation or whitespace, and merges
bytes only within a run. This module splits texts into *words* at guaranteed run boundaries, so a text's token ids
are exactly the concatenation of its words' ids. Nearly every word is a single run; the rest go through the
tokenizer's own pre-tokenizer.
"""

import codecs
import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from postlake.llm.arrays import ArrayFunction, Ragged, iter_slices, to_objects
from postlake.llm.word_memo import WordCache

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_RUNS_PER_CALL = 64
# This byte never occurs in UTF-8, so no BPE merge can span it.
_RUN_SEPARATOR = b"\xff"

# Maps an array of runs, as bytes, to the token ids of each run.
RunMerger = Callable[[pa.Array], Ragged]


class DistributedTokenizer:
    """A ``tokenizer.json`` broadcast from the driver to the executors. Defaults to the one in ``$TOKENIZER_DIR``."""

    def __init__(self, spark: SparkSession, path: str | None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._shipped = spark.sparkContext.broadcast(
            {"json": file.read_text(encoding="utf-8")}
        )

    def settings(self) -> dict:
        return json.loads(self._shipped.value["json"])

    def prepared(
        self, encoder_factory: Callable[[str], ArrayFunction]
    ) -> ArrayFunction:
        """Return the encoder built from the tokenizer JSON, cached across tasks in the worker's broadcast value."""
        worker_state = self._shipped.value
        if "prepared" not in worker_state:
            worker_state["prepared"] = encoder_factory(worker_state["json"])
        return worker_state["prepared"]


def byte_alphabet() -> str:
    """Return the vocabulary character for each byte: itself if visible, else the next code point from U+0100."""
    fallback_code_points = iter(range(0x100, 0x200))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    )


def is_plain_byte_bpe(settings: dict) -> bool:
    """Return whether the tokenizer only matches added tokens, splits text into runs and applies byte-level BPE."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and all(char in model["vocab"] for char in byte_alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or [token["content"]] != token["content"].split()
            for token in settings["added_tokens"]
        )
    )


class TextEncoder:
    """Encode an array of texts as token ids, delegating BPE merges to ``merge_runs``."""

    def __init__(self, settings: dict, merge_runs: RunMerger):
        self._merge_runs = merge_runs
        self._splitter = ByteLevel(add_prefix_space=False)
        self._to_bytes = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        punctuation = set(string.punctuation) - set("".join(self._added))
        self._is_sign = np.isin(np.arange(256), [*map(ord, punctuation)])
        self._memo = WordCache(self._encode_distinct)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_starts = Ragged.from_binary(texts)
        word_starts = self._word_starts(data, text_starts)
        ids = self._memo(Ragged(data, word_starts))
        return (
            Ragged.from_binary(ids)
            .joined(np.searchsorted(word_starts, text_starts))
            .to_binary()
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        is_single_run = pc.match_substring_regex(words, r"\A ?\pL+\z").to_numpy(
            zero_copy_only=False
        )
        encoded = [
            self._merge_runs(words.filter(is_single_run)),
            self._split_and_merge(words.filter(~is_single_run)),
        ]
        indices = (
            np.where(
                is_single_run,
                is_single_run.cumsum(),
                is_single_run.sum() + (~is_single_run).cumsum(),
            )
            - 1
        )
        return pa.concat_arrays([part.to_binary() for part in encoded]).take(indices)

    def _word_starts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries.

        Splits before a space or line feed that follows non-whitespace, after such a line feed if a letter comes
        next, and between a letter and punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (
            data[:-1] > 0x20
        )
        # Non-ASCII whitespace is encoded as two bytes starting with C2, or three bytes starting with E1 to E3.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == 0x0A) & is_letter[1:]
        letter_run_ends = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:-1]) + 1
        )
        is_boundary[letter_run_ends] = self._is_sign[data[letter_run_ends]]
        is_boundary[text_starts] = True
        return np.flatnonzero(is_boundary)

    def _split_and_merge(self, words: pa.Array) -> Ragged:
        runs, word_ends, added_ids_by_run = [], [0], {}
        for word in to_objects(words):
            for part in self._added_pattern.split(word):
                if part in self._added:
                    added_ids_by_run[len(runs)] = self._added[part]
                    runs.append(b"\0")
                else:
                    pre_tokens = self._splitter.pre_tokenize_str(part)
                    runs += [
                        run.translate(self._to_bytes).encode("latin-1")
                        for run, _ in pre_tokens
                    ]
            word_ends.append(len(runs))
        merged = self._merge_runs(pa.array(runs, pa.binary()))
        merged.values[merged.offsets[list(added_ids_by_run)]] = list(
            added_ids_by_run.values()
        )
        return merged.joined(word_ends)


def encode_documents(
    tokenizer: DistributedTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each row's ``doc_id`` with the token ids of its ``text``, followed by ``end_id``."""
    end_bytes = np.array(end_id, TOKEN_DTYPE).tobytes()
    for batch in batches:
        encode = tokenizer.prepared(library_encoder)
        for row_slice in iter_slices(batch["text"]):
            for doc_id, ids in zip(
                batch["doc_id"][row_slice].to_pylist(),
                to_objects(encode(batch["text"][row_slice])),
            ):
                yield doc_id, np.frombuffer(ids + end_bytes, TOKEN_DTYPE)


def library_encoder(tokenizer_json: str) -> ArrayFunction:
    """Build an encoder for any ``tokenizers`` model that does not truncate, pad or insert special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    settings = json.loads(tokenizer_json)
    if is_plain_byte_bpe(settings):
        return TextEncoder(
            settings, partial(_merge_with_model, Tokenizer(tokenizer.model))
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return partial(_encode_whole_texts, tokenizer)


def _encode_whole_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encoded = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in to_objects(texts)
    )
    return pa.array(
        [np.array(ids, TOKEN_DTYPE).tobytes() for ids in encoded], pa.binary()
    )


def _merge_with_model(model: Tokenizer, runs: pa.Array) -> Ragged:
    """Apply BPE to batches of separator-delimited runs, since call overhead exceeds the cost of merging one run."""
    alphabet, encoded = byte_alphabet(), []
    for batch in batched(to_objects(runs.cast(pa.binary())), _RUNS_PER_CALL):
        byte_level_text, _ = codecs.charmap_decode(
            _RUN_SEPARATOR.join(batch) + _RUN_SEPARATOR, "strict", alphabet
        )
        encoded += model.encode(byte_level_text).ids
    ids = np.array(encoded, TOKEN_DTYPE)
    is_separator = ids == model.token_to_id(alphabet[ord(_RUN_SEPARATOR)])
    return Ragged(ids, np.append(0, np.flatnonzero(is_separator))).where(~is_separator)
