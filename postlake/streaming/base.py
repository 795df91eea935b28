"""Base class and helpers for streaming jobs: folder layout, file sources, and replay of stored tables."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlake.schemas import Fields, to_ddl
from postlake.session import apply_defaults
from postlake.storage import folders
from postlake.storage.files import BINARY_FILE_FIELDS

REPLAY_BATCHES = 3

# By default, Spark ignores new files that are more than a week older than the newest file.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class StreamingJob(ABC):
    """A restartable streaming job that keeps its checkpoint and tables under ``root``.

    The tables track batches by the checkpoint's batch IDs. To start from scratch, use a new ``root``;
    if only the checkpoint is deleted, new batches are mistaken for replays.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = root
        self.inbox = f"{root}/inbox"

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with ``every`` as the trigger interval."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._writer(stream_df)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        self.start(stream_df).awaitTermination()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Backfill a new stream from stored rows by writing each batch to ``inbox`` and restarting the query.

        Fails if the inbox already exists, because a second replay would double-count every row.
        """
        folders.create_new_folder(self.spark, self.inbox)
        for batch_df in batches:
            self._deliver(batch_df)
            self.catch_up(self._arrivals(dict(batch_df.dtypes)))
        return self.result()

    def _deliver(self, batch_df: DataFrame) -> None:
        batch_df.write.mode("append").parquet(self.inbox)

    def _arrivals(self, fields: Fields) -> DataFrame:
        return read_parquet_stream(self.spark, self.inbox, fields)


def read_parquet_stream(
    spark: SparkSession, path: str, fields: Fields, **options: str | int
) -> DataFrame:
    """Stream the Parquet files that land in a folder. Use ``maxBytesPerTrigger`` to limit the batch size."""
    return (
        spark.readStream.schema(to_ddl(fields))
        .options(**_UNLIMITED_FILE_AGE_OPTIONS | options)
        .parquet(path)
    )


def read_folder_stream(
    spark: SparkSession, path: str, marker_file: str, **options: str | int
) -> DataFrame:
    """Stream each subfolder's name as ``folder`` once it contains a non-empty ``marker_file``. No file is opened."""
    escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", folders.qualify_path(spark, path))
    reader = spark.readStream.schema(to_ddl(BINARY_FILE_FIELDS)).options(
        **_UNLIMITED_FILE_AGE_OPTIONS | options
    )
    # Without recursiveFileLookup, a bracket in the path makes Spark return n rows for each of a batch's n files.
    files_df = reader.load(
        f"{escaped_path}/*/{marker_file}", "binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr("split_part(path, '/', -2) AS folder")


def deduplicate_within_batches(
    df: DataFrame, key_columns: list[str], max_by: str | None = None
) -> DataFrame:
    """Keep one row per key within each Arrow batch: the first, or the one with the highest ``max_by`` value.

    Stateful operators have no map-side aggregation, so every row of a hot key would otherwise go to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([(max_by, "descending")]) if max_by else batch
            indexed_keys = pa.table(sorted_batch.select(key_columns)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            yield sorted_batch.take(
                indexed_keys.group_by(key_columns)
                .aggregate([("row", "min")])["row_min"]
                .combine_chunks()
            )

    return df.mapInArrow(deduplicate, df.schema)


def split_batches_by_key(
    df: DataFrame, *keys: str, count: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Hash-partition rows into unordered batches of similar size, keeping equal keys together."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(count))
    return [df.where(bucket == index) for index in range(count)]


def split_batches_by_time(
    df: DataFrame, timestamp_column: str, count: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into batches of similar size, in ascending order of ``timestamp_column``."""
    quantiles = [index / count for index in range(1, count)]
    boundaries = (
        df.agg(F.percentile_approx(F.unix_micros(timestamp_column), quantiles)).first()[
            0
        ]
        if quantiles
        else None
    )
    batches = []
    for boundary in sorted(set(boundaries or [])):
        in_batch = F.col(timestamp_column) <= F.timestamp_micros(F.lit(boundary))
        batches.append(df.where(in_batch))
        df = df.where(~in_batch)
    return [*batches, df]
