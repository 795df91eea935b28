"""Compact the lake's lines into a copy with a few large files per partition, readable by any Parquet reader."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.lake.index import FileIndex
from postlake.lake.layout import (
    DATE_FIELDS,
    DEFAULT_PREFIX,
    PARTITION_COLUMNS,
    PARTITION_FIELDS,
    LINEAGE_FIELDS,
    format_date_partitions,
    filter_lake_objects,
)
from postlake.lake.lines import extract_lake_lines, parse_lines
from postlake.lake.raw import RawLake
from postlake.operators.joins import skew_join
from postlake.schemas import POST_FIELDS, to_ddl
from postlake.storage import folders
from postlake.storage.files import (
    FileEntry,
    FileStore,
    PartitionSpec,
    collect_entries,
    entries_to_df,
)
from postlake.storage.named_files import delete_matching_rows, create_empty_file
from postlake.storage.stored_table import StoredTable
from postlake.storage.workspace import scratch_scope, stage
from postlake.tables import empty_table

TARGET_FILE_BYTES = 512 << 20

_LINE_FIELDS = {
    "layout": "string",
    "file_name": "string",
    "line_no": "int",
    **LINEAGE_FIELDS,
    "line": "string",
}
_LINE_ORDER = ["extraction_name", "pos"]
_STATS_COLUMNS = ["files_before", "empty_files", "line_count", "line_bytes"]
_STAGED_FILE_PATTERN = r"slot=([0-9]+)/[^/]+$"


class CompactionError(RuntimeError):
    """Raised when the compacted copy does not contain the same lines as the raw files."""


class CompactedLake:
    """A compacted copy of the lake under ``path``, partitioned by source and day into ``lines-N.parquet`` files.

    A partition is overwritten only when one of its raw files is added, removed or changed in size or modification
    time, and only after the new files have been read back and verified against the raw files. The ``_folders``
    state table is updated last, so an interrupted run leaves the partition marked as stale. A partition is
    retained even if all its raw files have been deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._store = FileStore(spark, path)
        self._index = FileIndex(self._store)
        fields = (
            PARTITION_FIELDS
            | dict.fromkeys(["originals", *_STATS_COLUMNS], "bigint")
            | {"files": "array<string>"}
        )
        self._folders = StoredTable(
            spark, f"{path}/_folders", fields, PARTITION_COLUMNS
        )

    def lines(self) -> DataFrame:
        """Return each compacted ``line`` with its partition, original file name, line number and lineage."""
        if not folders.exists(self.spark, self.path):
            return empty_table(self.spark, _LINE_FIELDS | PARTITION_FIELDS)
        # Spark reads an empty ``source`` partition value as null.
        return (
            self.spark.read.schema(to_ddl(_LINE_FIELDS | PARTITION_FIELDS))
            .parquet(self.path)
            .fillna({"source": ""})
        )

    def posts(self) -> DataFrame:
        """Parse each compacted line into its lineage, a ``valid`` flag and the post columns (null if invalid)."""
        parsed = parse_lines(self.lines().withColumnRenamed("source", "folder_source"))
        post_exprs = (
            f"if(problem IS NULL, {name}, NULL) AS {name}" for name in POST_FIELDS
        )
        return parsed.selectExpr(
            "layout",
            "folder_source",
            *DATE_FIELDS,
            *LINEAGE_FIELDS,
            "problem IS NULL AS valid",
            *post_exprs,
        )

    def follow(
        self,
        lake: RawLake,
        files: Sequence[FileEntry],
        target_file_bytes: int = TARGET_FILE_BYTES,
    ) -> DataFrame:
        """Incrementally compact every non-blank line, valid or not, of ``files``, which must cover whole partitions.

        Raw files are never modified, and those in unchanged partitions are not read. Returns file and line
        counts per partition, as measured in the compacted copy.
        """
        listing = filter_lake_objects(entries_to_df(self.spark, files), lake.prefix)
        return self._update(
            listing,
            lambda stale_files: lake.lines(collect_entries(stale_files)),
            target_file_bytes,
        )

    def update(
        self,
        objects: DataFrame,
        prefix: str = DEFAULT_PREFIX,
        target_file_bytes: int = TARGET_FILE_BYTES,
    ) -> DataFrame:
        """Like ``follow``, but read from an archive table of ``object_key`` and ``body``."""

        def load_lines(stale_files: DataFrame) -> DataFrame:
            return extract_lake_lines(
                objects.join(stale_files, "object_key", "left_semi"), prefix
            )

        listing = stage(
            objects.selectExpr(
                "object_key", "octet_length(body) AS size", "xxhash64(body) AS modified"
            )
        )
        return self._update(
            filter_lake_objects(listing, prefix), load_lines, target_file_bytes
        )

    def drop_extractions(self, extractions: DataFrame, erase: bool = False) -> None:
        """Delete the given extractions by rewriting the affected files. The raw files are not required."""
        delete_matching_rows(
            self._store,
            self._index.files_of(extractions),
            _LINE_FIELDS,
            self._placed(extractions),
            _LINE_ORDER,
        )
        self._index.forget(extractions, erase)

    def _placed(self, extractions: DataFrame) -> DataFrame:
        return self._index.table.matching(extractions).selectExpr(
            "object_key AS file_key", "layout", "extraction_name"
        )

    def _update(
        self,
        listing: DataFrame,
        load_lines: Callable[[DataFrame], DataFrame],
        target_file_bytes: int,
    ) -> DataFrame:
        raw_partitions = (
            listing.withColumnRenamed("folder_source", "source")
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                F.expr("bit_xor(xxhash64(object_key, size, modified)) AS originals"),
                F.count("*").alias("files_before"),
                F.expr("count_if(size = 0) AS empty_files"),
                F.expr(
                    f"least(count(*), sum(size) DIV {target_file_bytes} + 1) AS slots"
                ),
            )
        )
        with scratch_scope():
            previous_state = self._folders.read().selectExpr(
                *PARTITION_COLUMNS, "originals AS copied", "files AS old_files"
            )
            stale_partitions = stage(
                raw_partitions.join(previous_state, PARTITION_COLUMNS, "left").where(
                    "NOT originals <=> copied"
                )
            )
            if not stale_partitions.isEmpty():
                stale_files = listing.withColumnRenamed("folder_source", "source").join(
                    stale_partitions, PARTITION_COLUMNS, "left_semi"
                )
                lines = load_lines(stale_files).withColumnsRenamed(
                    {"folder_source": "source", "pos": "line_no"}
                )
                self._copy(
                    lines.select(
                        *PARTITION_COLUMNS,
                        "layout",
                        "file_name",
                        "line_no",
                        "origin.*",
                        "line",
                    ),
                    stale_partitions,
                )
        report = self._folders.read().join(
            raw_partitions, PARTITION_COLUMNS, "left_semi"
        )
        return report.selectExpr(
            *PARTITION_COLUMNS, *_STATS_COLUMNS, "bigint(size(files)) AS files_after"
        )

    def _copy(self, lines: DataFrame, stale_partitions: DataFrame) -> None:
        with self._store.draft() as staging:
            files = self._write(lines, stale_partitions, staging)
            target_key = F.regexp_replace(
                "file_key", _STAGED_FILE_PATTERN, "lines-$1.parquet"
            )
            staged_rows = staging.scan(
                files, "parquet", _LINE_FIELDS, PartitionSpec("", PARTITION_FIELDS)
            )
            compacted_lines = staged_rows.fillna({"source": ""}).withColumn(
                "object_key", target_key
            )
            partition_stats = _verify_compaction(
                lines, compacted_lines, stale_partitions
            )
            self._index.add(compacted_lines)

            staged_paths = {
                re.sub(
                    _STAGED_FILE_PATTERN, r"lines-\1.parquet", file.object_key
                ): staging.path(file)
                for file in files
            }
            obsolete_files = partition_stats.selectExpr(
                "explode(array_except(old_files, files))"
            ).collect()
            staged_paths |= {
                key: create_empty_file(
                    staging, StructType.fromDDL(to_ddl(_LINE_FIELDS))
                )
                for (key,) in obsolete_files
            }
            self._store.place_all(staged_paths)
        self._folders.upsert(partition_stats)

    def _write(
        self, lines: DataFrame, stale_partitions: DataFrame, staging: FileStore
    ) -> list[FileEntry]:
        """Write each partition in a number of buckets based on its size, capped at its raw file count."""
        bucket = F.expr("pmod(xxhash64(file_name, extraction_name, pos >> 16), slots)")
        bucketed = skew_join(
            lines,
            stale_partitions.select(*PARTITION_COLUMNS, "slots"),
            PARTITION_COLUMNS,
        ).withColumn("slot", bucket)
        partition_cols = [*PARTITION_COLUMNS, "slot"]
        repartitioned = (
            bucketed.withColumns(format_date_partitions(*DATE_FIELDS))
            .select(*partition_cols, *_LINE_FIELDS)
            .repartition(*partition_cols)
        )
        sorted_lines = repartitioned.sortWithinPartitions(*partition_cols, *_LINE_ORDER)
        return staging.save(
            sorted_lines.write.partitionBy(*partition_cols)
            .format("parquet")
            .option("maxRecordsPerFile", 0)
        )


def _verify_compaction(
    raw_lines: DataFrame, compacted_lines: DataFrame, stale_partitions: DataFrame
) -> DataFrame:
    """Return the stale partitions with their new file statistics, or raise ``CompactionError`` on a checksum mismatch."""
    before = raw_lines.groupBy(*PARTITION_COLUMNS).agg(
        _lines_checksum().alias("digest_before")
    )
    after = compacted_lines.groupBy(*PARTITION_COLUMNS).agg(
        _lines_checksum().alias("digest_after"),
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line")).alias("line_bytes"),
        F.collect_set("object_key").alias("files"),
    )
    comparison = (
        stale_partitions.join(before, PARTITION_COLUMNS, "left")
        .join(after, PARTITION_COLUMNS, "left")
        .fillna(0)
    )
    partition_stats = stage(
        comparison.withColumn("files", F.coalesce("files", F.array()))
    )
    if (
        mismatch := partition_stats.where("digest_before <> digest_after")
        .select(*PARTITION_COLUMNS)
        .first()
    ):
        raise CompactionError(f"The copy differs from the originals in {mismatch}.")
    return partition_stats


def _lines_checksum() -> Column:
    """Return an order-independent aggregate checksum of each line's text and original location."""
    return F.expr(
        "sum(CAST(xxhash64(layout, file_name, line_no, line) AS decimal(20)))"
    )
