"""Index of a lake's post keys, bucketed so that batches of any size can be joined without shuffling the index."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.joins import skew_join, hint_shuffle_join
from postlake.schemas import POST_KEY, to_ddl
from postlake.storage.files import (
    RAW_LOCAL_FS_OPTIONS,
    FileEntry,
    FileStore,
    collect_entries,
    entries_to_df,
)
from postlake.storage.named_files import delete_matching_rows
from postlake.storage.skipping import build_value_filter, data_skipping_options
from postlake.storage.stored_table import StoredTable
from postlake.storage.versions import VersionedFolder
from postlake.storage.workspace import stage
from postlake.tables import empty_table

LAKE_BYTES_PER_BUCKET = 2 << 30
MIN_BUCKETS = 8
FILES_PER_BUCKET = 32

_KEY_FIELDS = {"post": "string", "file": "bigint"}
# Use a single key column: Spark drops a constant source from the join keys, and would then ignore two-column bucketing.
_POST_KEY_EXPR = "concat(length(source), ':', source, post_id) AS post"

# Reads the ``source``, ``post_id`` and ``object_key`` of each row in the given lake files.
KeyReader = Callable[[Sequence[FileEntry]], DataFrame]


class PostKeyIndex:
    """Index of the post keys in a lake's ``files``, stored under ``path``.

    The index is derived from the lake rather than written with it, so a crash cannot leave the two inconsistent.
    Each file is read once, when it is first discovered. A key is valid only while its source file is unchanged,
    so purged posts are treated as new again. When the buckets contain too many files or the lake has outgrown
    the bucket count, the valid keys are rewritten to a new version directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        files: Sequence[FileEntry],
        read_keys: KeyReader,
        files_per_bucket: int = FILES_PER_BUCKET,
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._listed = _fingerprint_files(spark, files)
        self._buckets_wanted = max(
            MIN_BUCKETS, sum(file.size for file in files) // LAKE_BYTES_PER_BUCKET
        )
        self._read_keys = read_keys
        self._files_per_bucket = files_per_bucket

    def stored(self, batch: DataFrame) -> DataFrame:
        """Return the ``source`` and ``post_id`` of batch posts already in the lake, once per file containing them."""
        return skew_join(
            self.sightings(batch), self._listed.select("file"), ["file"], "left_semi"
        ).select(*POST_KEY)

    def files_with(self, batch: DataFrame) -> list[FileEntry]:
        """Return the lake files that contain any post in the batch."""
        return collect_entries(
            self._listed.join(self.sightings(batch).select("file").distinct(), "file")
        )

    def sightings(self, batch: DataFrame) -> DataFrame:
        """Return the index rows matching the batch. Only the batch is shuffled; a small one enables row group skipping."""
        batch_keys = batch.selectExpr(*POST_KEY, _POST_KEY_EXPR)
        return (
            self._caught_up()
            .read()
            .where(build_value_filter(batch_keys, "post"))
            .join(hint_shuffle_join(batch_keys.distinct()), "post")
        )

    def _caught_up(self) -> "_Buckets":
        buckets = None
        with suppress(FileNotFoundError):
            buckets = _Buckets(self._spark, self._versions.newest())
        if (
            not buckets
            or 4 * buckets.count < self._buckets_wanted
            or buckets.depth() > self._files_per_bucket
        ):
            buckets = self._rebuilt(buckets)
        if unindexed_files := collect_entries(
            self._listed.join(buckets.covered.read(), "file", "left_anti")
        ):
            fingerprints = _fingerprint_files(self._spark, unindexed_files).select(
                "object_key", "file"
            )
            keys = (
                self._read_keys(unindexed_files)
                .selectExpr(_POST_KEY_EXPR, "object_key")
                .dropna()
                .distinct()
            )
            buckets.add(skew_join(keys, fingerprints, ["object_key"]), fingerprints)
        return buckets

    def _rebuilt(self, previous: "_Buckets | None") -> "_Buckets":
        path = self._versions.next_path(f"buckets-{self._buckets_wanted}")
        buckets = _Buckets(self._spark, path)
        if previous:
            unchanged_files = previous.covered.read().join(
                self._listed, "file", "left_semi"
            )
            buckets.add(
                skew_join(previous.read(), unchanged_files, ["file"], "left_semi"),
                unchanged_files,
            )
        self._versions.publish(path)
        return buckets


def erase_stale_keys(
    store: FileStore, list_lake_files: Callable[[], Sequence[FileEntry]]
) -> None:
    """Rewrite the index files in ``store``, including those of older versions, to remove stale keys.

    The lake is listed after the index files, so keys from a newly added lake file are not mistaken for stale.
    """
    if index_files := store.data_files():
        fingerprints = (
            store.scan(index_files, "parquet", _KEY_FIELDS).select("file").distinct()
        )
        stale_fingerprints = stage(
            fingerprints.join(
                _fingerprint_files(store.spark, list_lake_files()), "file", "left_anti"
            )
        )
        delete_matching_rows(
            store,
            index_files,
            _KEY_FIELDS,
            stale_fingerprints,
            ["post"],
            **data_skipping_options(["post"]),
        )


def _fingerprint_files(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Return one row per file, with a ``file`` hash that changes with its size or modification time."""
    return entries_to_df(spark, files).withColumn("file", F.xxhash64("*"))


class _Buckets:
    """A bucketed key directory whose name ends in its bucket count. ``covered`` tracks the lake files it indexes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._store = FileStore(spark, path)
        self.count = int(path.rpartition("-")[2])
        self.covered = StoredTable(
            spark, f"{path}/_covered", {"file": "bigint"}, ["file"]
        )

    def depth(self) -> float:
        return len(self._store.data_files()) / self.count

    def read(self) -> DataFrame:
        if not self.covered.exists():
            return empty_table(self._spark, _KEY_FIELDS)
        bucket_spec = f"CLUSTERED BY (post) SORTED BY (post) INTO {self.count} BUCKETS"
        location = self._store.root.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({to_ddl(_KEY_FIELDS)}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self._spark.table(name)

    def add(self, keys: DataFrame, files: DataFrame) -> None:
        """Append one file to each bucket. File names encode the bucket ID, so new files can be staged separately."""
        repartitioned = keys.select(*_KEY_FIELDS).repartition(self.count, "post")
        writer = (
            repartitioned.write.format("parquet")
            .bucketBy(self.count, "post")
            .sortBy("post")
        )
        with self._store.draft() as staging, self._table_name() as name:
            writer.options(
                path=staging.root,
                **RAW_LOCAL_FS_OPTIONS,
                **data_skipping_options(["post"]),
            ).saveAsTable(name)
            self._store.place_all(
                {file.object_key: staging.path(file) for file in staging.data_files()}
            )
        self.covered.upsert(files)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs a catalog entry. The table is external, so any catalog works."""
        name = f"post_keys_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
