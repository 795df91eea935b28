"""A merge-on-read keyed table: writes append Parquet files, and reads merge them into one row per key."""

import re
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.groups import last_per_key
from postlake.operators.joins import skew_join, hint_shuffle_join
from postlake.schemas import Fields, to_ddl
from postlake.storage import folders
from postlake.storage.files import RAW_LOCAL_FS_OPTIONS, FileStore
from postlake.storage.named_files import delete_matching_rows
from postlake.storage.skipping import build_value_filter, data_skipping_options
from postlake.storage.versions import VersionedFolder
from postlake.tables import empty_table, project_to_schema

_METADATA_FIELDS = {"_written": "string", "_deleted": "boolean"}
# Below this size, a full scan takes no longer than working out what to skip.
_MIN_DATA_SKIPPING_BYTES = 1 << 20


class StoredTable:
    """A keyed table where each write adds a uniquely named version folder, so concurrent writers need no lock.

    Rows are tagged with their version name, and the latest row per key wins. For a single-writer table, ``merge``
    replaces that rule with a function that reduces any rows to one per key, such as a sum of counters.

    Files are sorted by ``sort_by`` and have Bloom filters on the string key columns in ``find_by``, so lookups
    skip most data. Every ``gather_after`` versions are compacted into one, which supersedes them for readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        key: list[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        find_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        gather_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.fields = fields
        self.key = key
        self._merge = merge
        self._find_by = find_by
        self._order = list(sort_by or find_by)
        self._gather_after = gather_after
        self._versions = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return any(map(self._versions.is_published, self._versions.names()))

    def read(self) -> DataFrame:
        """Return the current state of the table, unaffected by later writes. A missing table reads as empty."""
        return self._rows(self._folders()[0], F.lit(True))

    def around(self, batch_df: DataFrame, predicate: Column | None = None) -> DataFrame:
        """Return a superset of the rows that share a ``find_by`` value with ``batch_df``.

        ``predicate`` narrows the scan further. It must only use columns whose values never change for a key.
        """
        active_versions, _ = self._folders()
        lookup_column = next(
            (name for name in self._find_by if name in batch_df.columns), None
        )
        lookup_filter = (
            build_value_filter(batch_df, lookup_column)
            if active_versions and lookup_column and self._is_large(active_versions)
            else F.lit(True)
        )
        return self._rows(
            active_versions,
            lookup_filter if predicate is None else lookup_filter & predicate,
        )

    def matching(
        self, batch_df: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``batch_df`` on the key columns it contains."""
        join_keys = [name for name in self.key if name in batch_df.columns]
        return skew_join(
            self.around(batch_df, predicate),
            hint_shuffle_join(batch_df.select(*join_keys)),
            join_keys,
            "left_semi",
        )

    def written(self) -> DataFrame:
        """Return the unmerged rows, which may include replaced and deleted ones. This avoids the merge shuffle."""
        return self._scan(self._folders()[0]).select(*self.fields)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, written as a plain Parquet folder, and return the stored rows."""
        return self._append(df, "snapshot")

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the stored rows.

        An already committed ``batch_id`` is not applied again, which makes streaming replays idempotent.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return self.matching(df)
        stored_df = self._append(
            df, "changes" if batch_id is None else f"batch-{batch_id}"
        )
        self._gather()
        return stored_df

    def has_batch(self, batch_id: int) -> bool:
        return any(
            name.endswith(f"-batch-{batch_id}")
            for names in self._folders()
            for name in names
        )

    def delete(self, keys_df: DataFrame) -> None:
        """Write tombstones for the rows matching ``keys_df``. The rows remain in older files until ``erase``."""
        if self._merge:
            raise ValueError("Rows that are merged can only be erased.")
        matched_df = skew_join(
            self.around(keys_df), keys_df, keys_df.columns, "left_semi"
        )
        self._append(matched_df.select(*{*self.key, *self._order}), "deletions")

    def erase(self, keys_df: DataFrame) -> int:
        """Physically delete the rows matching ``keys_df`` and return the number of file rewrites.

        No query may be reading the table. Tombstones are removed last, so an interruption cannot restore a deleted row.
        """
        store = FileStore(self.spark, self.path)
        rewrite_count = 0
        for is_tombstone in (False, True):
            delete_keys_df = keys_df.withColumn(
                "_deleted", _tombstone_flag(is_tombstone)
            )
            options = data_skipping_options(self._find_by)
            rewrite_count += delete_matching_rows(
                store,
                store.data_files(),
                self.fields | _METADATA_FIELDS,
                delete_keys_df,
                self._order,
                **options,
            )
        return rewrite_count

    def ensure_schema(self) -> None:
        """Create the table if needed and add any missing columns, which read as null for existing rows."""
        tag = f"{zlib.crc32(to_ddl(self.fields).encode())}-schema"
        if not any(
            self._versions.is_published(name)
            for name in self._versions.names()
            if name.endswith(tag)
        ):
            self._append(empty_table(self.spark, self.fields), tag)

    def superseded_paths(self) -> list[str]:
        """Return the folders that a retention job may delete once no running query reads them."""
        return sorted(
            f"{self.path}/{name}"
            for name in self._folders()[1].intersection(self._versions.names())
        )

    def _folders(self) -> tuple[list[str], set[str]]:
        """Return the active versions, newest first, and the versions they supersede."""
        active_versions = []
        superseded = set()
        names = self._versions.names()
        for name in names:
            if (
                name in superseded
                or name.endswith("-schema")
                or not self._versions.is_published(name)
            ):
                continue
            active_versions.append(name)
            if _compaction_level(name):
                superseded.update(
                    (
                        folders.read_small_file(
                            self.spark, f"{self.path}/{name}/_GATHERED"
                        )
                        or ""
                    ).split()
                )
            elif name.endswith("-snapshot"):
                superseded.update(older for older in names if older < name)
        return active_versions, superseded

    def _is_large(self, versions: list[str]) -> bool:
        return (
            sum(
                file.size for file in FileStore(self.spark, self.path).entries(versions)
            )
            > _MIN_DATA_SKIPPING_BYTES
        )

    def _rows(self, versions: list[str], predicate: Column) -> DataFrame:
        if len(versions) > 1 and versions[-1].endswith("-snapshot") and not self._merge:
            # Anti-join the large snapshot against the few changed keys to avoid shuffling it with the changes.
            changes_df = self._fold(
                versions[:-1], predicate & (F.col("_written") > versions[-1])
            )
            unchanged_df = skew_join(
                self._fold(versions[-1:], predicate),
                changes_df.select(*self.key),
                self.key,
                "left_anti",
            )
            df = unchanged_df.unionByName(changes_df)
        else:
            df = self._fold(versions, predicate)
        return df.where("_deleted IS NOT TRUE").select(*self.fields)

    def _scan(self, versions: list[str]) -> DataFrame:
        fields = self.fields | _METADATA_FIELDS
        paths = [f"{self.path}/{name}" for name in versions]
        return (
            self.spark.read.schema(to_ddl(fields)).parquet(*paths)
            if paths
            else empty_table(self.spark, fields)
        )

    def _fold(self, versions: list[str], predicate: Column) -> DataFrame:
        df = self._scan(versions).where(predicate)
        if len(versions) < 2:
            return df
        if self._merge:
            return project_to_schema(self._merge(df), self.fields | _METADATA_FIELDS)
        return last_per_key(df, self.key, ["_written"])

    def _append(self, df: DataFrame, tag: str) -> DataFrame:
        path = self._versions.next_path(tag)
        metadata_columns = {
            "_written": F.lit(path.rpartition("/")[2]),
            "_deleted": _tombstone_flag(tag == "deletions"),
        }
        output_df = project_to_schema(df, self.fields).withColumns(
            {} if tag == "snapshot" else metadata_columns
        )
        self._save(
            output_df.sortWithinPartitions(*self._order) if self._order else output_df,
            path,
        )
        return self.spark.read.schema(to_ddl(self.fields)).parquet(path)

    def _gather(self, level: int = 0) -> None:
        """Compact a level. Rows keep ``_written``, so late commits and duplicate compactions still merge correctly."""
        active_versions, superseded = self._folders()
        candidates = [
            name
            for name in active_versions
            if _compaction_level(name) == level and not name.endswith("-snapshot")
        ]
        if len(candidates) >= self._gather_after:
            path = self._versions.next_path(f"gathered-{level + 1}")
            replaced_versions = superseded.intersection(self._versions.names()).union(
                candidates
            )
            folders.write_small_file(
                self.spark, f"{path}/_GATHERED", "\n".join(sorted(replaced_versions))
            )
            self._save(
                self._fold(candidates, F.lit(True)).orderBy(*self._order, *self.key),
                path,
            )
            self._gather(level + 1)

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.options(
            **RAW_LOCAL_FS_OPTIONS, **data_skipping_options(self._find_by)
        ).mode("append").parquet(path)
        self._versions.publish(path)


def _tombstone_flag(deleted: bool) -> Column:
    """Return true for a tombstone and null otherwise, matching snapshots, which have no metadata columns."""
    return F.lit(deleted or None).cast("boolean")


def _compaction_level(version: str) -> int:
    """Return how many times a version's rows have been compacted."""
    match = re.search(r"-gathered-(\d+)\Z", version)
    return int(match[1]) if match else 0
