"""Store a tokenized corpus in searchable shard files.

Documents are range-partitioned by id, and each task splits its partition into shards. A shard is one
Zstandard-compressed Arrow record containing the bit planes of a wavelet matrix, its alphabet, and the ids and
lengths of its documents. Each shard is written as a single-row Parquet file, so any file system Spark supports works.
The ``manifest`` table is written last and lists every shard with its position in the corpus, so readers never see a
partially written corpus and can prune the shards they do not need.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.arrays import Ragged, lengths_to_offsets, to_objects
from postlake.llm.frames import sanitize_text
from postlake.llm.tokenizing import TOKEN_DTYPE, DistributedTokenizer, encode_documents
from postlake.llm.wavelet import BitPlane, WaveletMatrix
from postlake.operators.ordered import with_running_aggregates
from postlake.storage import folders
from postlake.storage.files import RAW_LOCAL_FS_OPTIONS

# ``part`` is the id of the partition that wrote the shard, and ``offset`` is the shard's token offset within it.
_SHARD_SCHEMA = "n_docs bigint, n_tokens bigint, first_id bigint, last_id bigint, part bigint, offset bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, token_ids binary"
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


class Shard(NamedTuple):
    tokens: WaveletMatrix
    doc_ids: pa.Array
    doc_offsets: np.ndarray

    def to_bytes(self) -> pa.Buffer:
        columns = {
            "alphabet": pa.array(self.tokens.alphabet),
            "planes": pa.array([plane.packed for plane in self.tokens.planes]),
            "doc_ids": self.doc_ids,
            "doc_lengths": pa.array(np.diff(self.doc_offsets)),
        }
        record = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_file(sink, record.schema, options=options) as writer:
            writer.write_batch(record)
        return sink.getvalue()

    @classmethod
    def read(cls, file: pa.NativeFile) -> "Shard":
        record = pa.ipc.open_file(
            file, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).get_batch(0)
        offsets = lengths_to_offsets(record["doc_lengths"].values.to_numpy())
        planes = [
            BitPlane(packed, int(offsets[-1]))
            for packed in to_objects(record["planes"].values)
        ]
        return cls(
            WaveletMatrix(record["alphabet"].values.to_numpy(), planes),
            record["doc_ids"].values,
            offsets,
        )


# Maps a shard and its global token offset to batches of result columns.
_ShardQuery = Callable[[Shard, int], Iterable[dict]]


class TokenShards:
    """Read, write and query the token shards under ``root``, a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = folders.qualify_path(spark, root)

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        shard_tokens: int = 1 << 22,
        tokenizer_path: str | None = None,
    ) -> None:
        """Write each document's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

        A shard is closed after the document that brings it to at least ``shard_tokens`` tokens. A null or empty text
        is stored as just ``end_id``. Null ids sort first, and rows with duplicate ids are all stored in a
        deterministic order. Raises ``FileExistsError`` if the directory already contains a full or partial corpus.
        """
        if folders.exists(self._spark, f"{self._root}/shards"):
            raise FileExistsError(f"{self._root} already holds token shards.")
        texts_df = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        tokenizer = DistributedTokenizer(self._spark, tokenizer_path)
        build_shards = partial(_build_shard_batches, tokenizer, end_id, shard_tokens)
        shards_df = sorted_df.mapInArrow(build_shards, f"{_SHARD_SCHEMA}, shard binary")
        shards_df.write.options(**RAW_LOCAL_FS_OPTIONS, **_SHARD_WRITE_OPTIONS).parquet(
            f"{self._root}/shards"
        )

        metadata_df = self._read(["shards"]).selectExpr(
            "'shards/' || _metadata.file_name AS file", "* EXCEPT (shard)"
        )
        totals_df = metadata_df.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
        offsets_df = with_running_aggregates(
            totals_df,
            [],
            ["part"],
            {"before": (F.sum, F.col("tokens"))},
            block=F.expr("part >> 12"),
        )
        manifest_df = metadata_df.join(offsets_df, "part").withColumn(
            "start", F.expr("zeroifnull(before) + offset")
        )
        manifest_df.drop("tokens", "before").hint("rebalance").write.parquet(
            f"{self._root}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``n_docs``, ``n_tokens``, ``first_id``, ``last_id`` and ``start`` offset."""
        return self._spark.read.schema(
            f"file string, {_SHARD_SCHEMA}, start bigint"
        ).parquet(f"{self._root}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (its global token offset) and ``token_ids``."""
        return self._scan(_read_shard_documents, _DOCUMENT_SCHEMA)

    def documents_between(self, first_id: int, last_id: int) -> DataFrame:
        """Return the ``documents`` with ids in the inclusive range, reading only the shards that overlap it."""
        overlaps_range = (F.col("first_id") <= last_id) & (F.col("last_id") >= first_id)
        return self._scan(
            _read_shard_documents, _DOCUMENT_SCHEMA, overlaps_range
        ).where(F.col("doc_id").between(first_id, last_id))

    def tokens_between(self, first: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each corpus ``position`` from ``first`` (inclusive) to ``end`` (exclusive)."""

        def read_tokens(shard: Shard, start: int) -> Iterator[dict]:
            local_positions = np.arange(
                max(first - start, 0), min(end - start, shard.tokens.size)
            )
            for positions in np.array_split(
                local_positions, len(local_positions) // (1 << 16) + 1
            ):
                yield {
                    "position": start + positions,
                    "token_id": shard.tokens.access(positions).astype(np.int64),
                }

        overlaps_range = (F.col("start") < end) & (
            F.col("start") + F.col("n_tokens") > first
        )
        return self._scan(
            read_tokens, "position bigint, token_id bigint", overlaps_range
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each given ``token_id``."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard, _: int) -> Iterator[dict]:
            yield {
                "token_id": unique_ids,
                "occurrences": np.fromiter(
                    map(shard.tokens.count, unique_ids), np.int64
                ),
            }

        shard_counts_df = self._scan(
            count_tokens, "token_id bigint, occurrences bigint"
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the corpus ``position``, ``doc_id`` and in-document ``offset`` of every occurrence of a token."""
        return self.phrase_occurrences([token_id])

    def phrase_occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Like ``occurrences``, but for the start of a token sequence within one document. Matches may overlap."""
        if len(token_ids) == 0:
            raise ValueError("A phrase must have at least one token.")

        def find_matches(shard: Shard, start: int) -> Iterator[dict]:
            positions = shard.tokens.phrase_positions(token_ids)
            doc_indices = (
                np.searchsorted(shard.doc_offsets, positions, side="right") - 1
            )
            is_within_doc = (
                positions + len(token_ids) <= shard.doc_offsets[doc_indices + 1]
            )
            positions = positions[is_within_doc]
            doc_indices = doc_indices[is_within_doc]
            offset = positions - shard.doc_offsets[doc_indices]
            yield {
                "position": start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offset,
            }

        return self._scan(find_matches, "position bigint, doc_id bigint, offset bigint")

    def _read(self, relative_paths: list[str]) -> DataFrame:
        paths = (f"{self._root}/{relative_path}" for relative_path in relative_paths)
        return self._spark.read.schema(f"{_SHARD_SCHEMA}, shard binary").parquet(*paths)

    def _scan(
        self, query: _ShardQuery, schema: str, shard_filter: Column | None = None
    ) -> DataFrame:
        """Run ``query`` on every shard, or only on those matching ``shard_filter``.

        Global offsets are derived from one start offset per write partition, which avoids a join with the manifest.
        """
        manifest_df = (
            self.manifest()
            if shard_filter is None
            else self.manifest().where(shard_filter)
        )
        part_starts = dict(
            manifest_df.selectExpr("part", "start - offset").distinct().collect()
        )

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, offset, shard in zip(*batch.columns):
                    start = part_starts[part.as_py()] + offset.as_py()
                    yield from map(
                        pa.record_batch,
                        query(Shard.read(pa.BufferReader(shard.as_buffer())), start),
                    )

        relative_paths = (
            ["shards"]
            if shard_filter is None
            else [file for (file,) in manifest_df.select("file").collect()]
        )
        return (
            self._read(relative_paths)
            .select("part", "offset", "shard")
            .mapInArrow(query_shards, schema)
        )


def _read_shard_documents(shard: Shard, start: int) -> Iterator[dict]:
    token_ids = Ragged(shard.tokens.decode(), shard.doc_offsets).to_binary()
    yield {
        "doc_id": shard.doc_ids,
        "start": start + shard.doc_offsets[:-1],
        "token_ids": token_ids,
    }


def _split_into_shards(
    documents: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[Shard]:
    while True:
        doc_ids = []
        lengths = []
        token_bytes = bytearray()
        for doc_id, tokens in documents:
            doc_ids.append(doc_id)
            lengths.append(len(tokens))
            token_bytes += tokens.data
            if len(token_bytes) >= shard_tokens * TOKEN_DTYPE.itemsize:
                break
        if not doc_ids:
            return
        yield Shard(
            WaveletMatrix.build(np.frombuffer(token_bytes, TOKEN_DTYPE)),
            pa.array(doc_ids, pa.int64()),
            lengths_to_offsets(lengths),
        )


def _build_shard_batches(
    tokenizer: DistributedTokenizer,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for shard in _split_into_shards(
        encode_documents(tokenizer, end_id, batches), shard_tokens
    ):
        sizes = {"n_docs": [len(shard.doc_ids)], "n_tokens": [shard.tokens.size]}
        id_range = {
            "first_id": pa.repeat(pc.min(shard.doc_ids), 1),
            "last_id": shard.doc_ids[-1:],
        }
        yield pa.record_batch(
            sizes
            | id_range
            | {
                "part": [partition_id],
                "offset": [offset],
                "shard": [bytes(shard.to_bytes())],
            }
        )
        offset += shard.tokens.size
