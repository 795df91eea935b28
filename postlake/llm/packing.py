"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each partition keeps a fixed number of windows (bins) open. A document goes into the window with the
tightest fit; if none fits, the fullest window is emitted. Underfilled windows left at the end of each
partition are merged across small groups of partitions, and are the only rows that are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlake.llm.frames import sanitize_text
from postlake.llm.tokenizing import TOKEN_DTYPE, DistributedTokenizer, encode_documents
from postlake.storage.workspace import stage

_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_WINDOW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_PARTITION_SHIFT = 32
# A merge leaves less than one window of free space per group, so the next round can span more partitions.
_PARTITIONS_PER_MERGE = (4, 32)
_WINDOWS_PER_BATCH = 256

_get_free_space = attrgetter("room")


def pack_sequences(
    docs: DataFrame,
    end_id: int,
    length: int = 2048,
    open_windows: int = 128,
    max_gap: int = 16,
    pad_id: int | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into one row per sequence, with ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    ``end_id`` is appended to each document. A document is split only if it exceeds ``length``, or to fill a
    window that would otherwise have more than ``max_gap`` unused tokens; set ``max_gap`` to ``length`` to keep
    all shorter documents intact. Each piece records its ``doc_id``, its ``start`` and ``length`` within that
    document's ``doc_tokens``, and its ``offset`` in the sequence. ``token_ids`` is padded to ``length`` with
    ``pad_id`` (default ``end_id``), unless ``n_tokens`` is a power of two.

    A null or empty text is encoded as just ``end_id``. All rows are packed, including those with null or
    duplicate ids. Sequence ids are unique but not consecutive. Other input columns are dropped.
    """
    if length < 1 or open_windows < 1 or max_gap < 0:
        raise ValueError(
            "length and open_windows must be positive, and max_gap must not be negative."
        )
    tokenizer = DistributedTokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << _PARTITION_SHIFT)
        documents = (
            Piece(doc_id, 0, len(ids), ids)
            for doc_id, ids in encode_documents(tokenizer, end_id, batches)
        )
        for window_batch in batched(
            pack_best_fit(documents, sequence_ids, length, open_windows, max_gap),
            _WINDOWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(
                [window.to_row() for window in window_batch], _WINDOW_SCHEMA
            )

    def merge_group(underfilled: pa.Table) -> pa.Table:
        group_windows = [
            Window.from_row(row, length)
            for row in underfilled.sort_by("sequence_id").to_pylist()
        ]
        return pa.Table.from_pylist(
            [
                window.to_row()
                for window in merge_windows(group_windows, length, max_gap)
            ],
            _WINDOW_SCHEMA,
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    windows = texts.mapInArrow(pack_partition, from_arrow_schema(_WINDOW_SCHEMA))
    full_windows = []
    is_underfilled = F.col("n_tokens") < length - max_gap
    for partitions_per_group in _PARTITIONS_PER_MERGE:
        windows = stage(windows)
        full_windows.append(windows.where(~is_underfilled))
        group_key = F.expr(
            f"shiftright(sequence_id, {_PARTITION_SHIFT}) div {partitions_per_group}"
        )
        windows = (
            windows.where(is_underfilled)
            .groupBy(group_key)
            .applyInArrow(merge_group, windows.schema)
        )

    padded = F.rpad(
        "token_ids",
        TOKEN_DTYPE.itemsize * length,
        F.lit(_token_to_bytes(end_id if pad_id is None else pad_id)),
    )
    token_ids = F.when(F.bit_count("n_tokens") == 1, F.col("token_ids")).otherwise(
        padded
    )
    return reduce(DataFrame.unionByName, [*full_windows, windows]).withColumn(
        "token_ids", token_ids
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``token_ids``."""
    piece_token_ids = F.expr(
        f"substring(token_ids, offset * {TOKEN_DTYPE.itemsize} + 1, length * {TOKEN_DTYPE.itemsize})"
    )
    return sequences.select("sequence_id", F.inline("pieces"), "token_ids").withColumn(
        "token_ids", piece_token_ids
    )


def _token_to_bytes(token_id: int) -> bytes:
    return np.array(token_id, TOKEN_DTYPE).tobytes()


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:size]), self._replace(
            start=self.start + size, ids=self.ids[size:]
        )


@dataclass
class Window:
    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head, remainder = piece.cut(self.room)
        # Copy the slice: a view would keep a long document's entire array in memory while the window is open.
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder

    def to_row(self) -> dict:
        piece_rows, offset = [], 0
        for piece in self.pieces:
            piece_rows.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        token_ids = b"".join(piece.ids for piece in self.pieces)
        return {
            "sequence_id": self.sequence_id,
            "n_tokens": offset,
            "token_ids": token_ids,
            "pieces": piece_rows,
        }

    @classmethod
    def from_row(cls, row: dict, length: int) -> "Window":
        ids = np.frombuffer(row["token_ids"], TOKEN_DTYPE)
        pieces = [
            Piece(
                piece["doc_id"],
                piece["start"],
                piece["doc_tokens"],
                ids[piece["offset"] :][: piece["length"]],
            )
            for piece in row["pieces"]
        ]
        return cls(row["sequence_id"], length - len(ids), pieces)


def pack_best_fit(
    documents: Iterable[Piece],
    sequence_ids: Iterator[int],
    length: int,
    open_windows: int,
    max_gap: int,
) -> Iterator[Window]:
    """Pack a stream of documents, keeping at most ``open_windows`` windows open at a time."""
    windows: list[Window] = []
    for piece in documents:
        while len(piece.ids):
            best_fit_index = bisect_left(windows, len(piece.ids), key=_get_free_space)
            if best_fit_index < len(windows):
                window = windows.pop(best_fit_index)
            elif len(piece.ids) >= length or len(windows) < open_windows:
                window = Window(next(sequence_ids), length)
            elif windows[0].room > max_gap:
                window = windows.pop(0)
            else:
                yield windows.pop(0)
                continue
            piece = window.fill(piece)
            if window.room:
                insort(windows, window, key=_get_free_space)
            else:
                yield window
    yield from windows


def merge_windows(windows: list[Window], length: int, max_gap: int) -> Iterator[Window]:
    """Repeatedly redistribute the emptiest window's pieces while the other windows have space for all of them."""
    windows = sorted(windows, key=_get_free_space)
    while sum(map(_get_free_space, windows)) >= length:
        for piece in sorted(windows.pop().pieces, key=lambda piece: -len(piece.ids)):
            while len(piece.ids):
                window = windows.pop(
                    min(
                        bisect_left(windows, len(piece.ids), key=_get_free_space),
                        len(windows) - 1,
                    )
                )
                piece = window.fill(piece)
                insort(windows, window, key=_get_free_space)
        while windows and windows[0].room <= max_gap:
            yield windows.pop(0)
    yield from windows
