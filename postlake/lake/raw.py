"""Raw lake storage: bulk appends, file lookup by task, and line reads for both file layouts."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake.functions.json_values import NO_LENGTH_LIMIT
from postlake.functions.rendering import json_line
from postlake.functions.text import has_content
from postlake.functions.times import parse_iso_time
from postlake.lake import layout
from postlake.lake.index import FileIndex
from postlake.lake.layout import (
    DATE_FIELDS,
    DEFAULT_PREFIX,
    PARTITION_COLUMNS,
    PARTITION_FIELDS,
    LINEAGE_FIELDS,
    LINE_LOCATION_COLUMNS,
)
from postlake.lake.lines import (
    MAX_WHOLE_FILE_BYTES,
    read_lines,
    explode_non_blank_lines,
    with_bodies,
    with_origin,
)
from postlake.operators.joins import skew_join, hint_shuffle_join
from postlake.schemas import EXTRACTION_KEY, POST_FIELDS, POST_KEY, TASK_KEY
from postlake.storage import folders
from postlake.storage.file_tables import find_files
from postlake.storage.files import FileEntry, FileStore, PartitionSpec, collect_entries
from postlake.storage.named_files import rewrite_files
from postlake.storage.workspace import scratch_scope, stage

STORED_FIELDS = LINEAGE_FIELDS | POST_FIELDS | DATE_FIELDS


class RawLake:
    """JSON Lines files under ``root/prefix``, partitioned by source and collection day and written via ``storage``.

    Concurrent appends are safe. ``index`` maps each extraction to the files that contain its lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = DEFAULT_PREFIX,
        storage: type[FileStore] = FileStore,
    ):
        self.spark = spark
        self.prefix = layout.normalize_prefix(prefix)
        self.store = storage(spark, root)
        self.index = FileIndex(self.store)
        self.keys_path = f"{root}/_post_keys/{self.prefix}"

    def append(self, posts: DataFrame, existing_lines: DataFrame | None = None) -> int:
        """Append posts with the ``LINEAGE_FIELDS`` columns as a few large files and return the number of rows written.

        Lines in ``existing_lines`` (the output of ``stored_lines``) are skipped. No existing file is read.
        New files are indexed before they are committed, so an interrupted write leaves no unindexed files.
        """
        posts = layout.with_lake_day(posts).withColumns(layout.lake_day_partitions())
        if existing_lines is not None:
            posts = (
                _serialize_posts(posts)
                .select("*", _line_hash())
                .join(existing_lines, "digest", "left_anti")
            )
        # Rebalance to split skewed partitions across tasks. Write text because the JSON writer would omit ``source``.
        rebalanced = _serialize_posts(
            posts.select(*STORED_FIELDS).hint("rebalance", *PARTITION_COLUMNS)
        ).select(*PARTITION_COLUMNS, "line")
        write_metrics = Observation()
        writer = (
            rebalanced.observe(write_metrics, F.count("*").alias("rows"))
            .write.partitionBy(*PARTITION_COLUMNS)
            .format("text")
        )
        with self.store.draft() as staging_store:
            files = staging_store.save(
                writer.option("compression", "none"), self.prefix
            )
            if files:
                self.index.add(
                    RawLake(self.spark, staging_store.root, self.prefix).traced_lines(
                        files
                    )
                )
                self._commit(staging_store, files)
        return write_metrics.get["rows"]

    def _commit(self, staging_store: FileStore, files: list[FileEntry]) -> None:
        """Move staged files into the lake, with a best-effort rollback if the commit fails partway."""
        try:
            self.store.place_all(
                {file.object_key: staging_store.path(file) for file in files}
            )
        except Exception:
            with suppress(Exception):
                committed_files = self.store.entries(
                    [file.object_key for file in files]
                )
                staging_store.place_all(
                    {file.object_key: self.store.path(file) for file in committed_files}
                )
            raise

    @scratch_scope()
    def append_missing(self, posts: DataFrame) -> int:
        """Append posts idempotently, skipping any that an interrupted write has already stored."""
        extractions = posts.select(*EXTRACTION_KEY).distinct()
        return self.append(
            posts, self.stored_lines(self.files_of(extractions), extractions)
        )

    def files(self, periods: Sequence[str] | None = None) -> list[FileEntry]:
        """List the lake files. With ``periods`` such as ``year=2026/month=01``, only those partitions are listed."""
        child_names = folders.list_child_names(
            self.spark, f"{self.store.root}/{self.prefix}"
        )
        source_dirs = [
            f"{self.prefix}/{name}"
            for name in child_names
            if name.startswith("source=")
        ]
        partition_dirs = (
            source_dirs
            if periods is None
            else [
                f"{source_dir}/{period}"
                for source_dir in source_dirs
                for period in periods
            ]
        )
        return self.among(self.store.entries(partition_dirs))

    def among(self, files: Sequence[FileEntry]) -> list[FileEntry]:
        """Filter files under the root to those that match the lake layout."""
        return [
            file for file in files if layout.is_lake_file(file.object_key, self.prefix)
        ]

    def files_of(self, writer_keys: DataFrame) -> list[FileEntry]:
        """Look up the indexed files of the given tasks or extractions, without listing directories."""
        return self.among(self.index.files_of(writer_keys))

    def lines(
        self,
        files: Sequence[FileEntry] | None = None,
        whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> DataFrame:
        """Read the non-blank lines of ``files`` (default: all), with their parsed object key fields and ``origin``.

        The directory columns are partition columns of the scan, so filters on them enable partition pruning.
        """
        files = self.files() if files is None else files
        key_columns = layout.parse_object_key(self.prefix)
        partition_columns = {name: F.col(name) for name in DATE_FIELDS}
        # Spark URL-decodes partition directory names, but the object key of a named file must be read literally.
        if all(
            layout.is_bulk_file(file.object_key)
            or not layout.has_encoded_source(file.object_key)
            for file in files
        ):
            partition_columns["folder_source"] = F.coalesce("source", F.lit(""))
        key_columns |= {
            name: F.when(F.col("in_place"), column).otherwise(key_columns[name])
            for name, column in partition_columns.items()
        }
        lines = read_lines(self.store, files, self.prefix, whole_bytes).where(
            has_content("line")
        )
        return with_origin(
            lines.withColumns(key_columns).select(
                "object_key", "pos", "line", *key_columns
            )
        )

    def line_counts(
        self, object_keys: DataFrame, whole_bytes: int = MAX_WHOLE_FILE_BYTES
    ) -> DataFrame:
        """Return ``size``, ``modified`` and ``line_count`` for each existing lake file in ``object_keys``.

        Every file is read, and blank lines are not counted. Only the few large files need Spark's text scan.
        """
        files = find_files(
            self.store, object_keys.where(layout.matches_lake_layout(self.prefix))
        )
        is_small = F.col("size") <= whole_bytes
        small_file_lines = explode_non_blank_lines(
            with_bodies(self.store, files.where(is_small))
        ).select("object_key")
        large_file_lines = self.lines(
            collect_entries(files.where(~is_small)), whole_bytes
        ).select("object_key")
        counts = (
            small_file_lines.union(large_file_lines)
            .groupBy("object_key")
            .agg(F.count("*").alias("line_count"))
        )
        return files.join(hint_shuffle_join(counts), "object_key", "left").fillna(
            {"line_count": 0}
        )

    def traced_lines(self, files: Sequence[FileEntry]) -> DataFrame:
        """Return each ``line`` with its ``object_key``, ``layout``, partition columns, task and extraction."""
        lineage_columns = ["origin.job_id", "origin.keyword", "origin.extraction_name"]
        lines = self.lines(files).withColumnRenamed("folder_source", "source")
        return lines.select(
            "object_key", "layout", *PARTITION_COLUMNS, *lineage_columns, "line"
        )

    def stored_lines(
        self, files: Sequence[FileEntry], writer_keys: DataFrame
    ) -> DataFrame:
        """Return the ``object_key`` and ``digest`` of each bulk file line written by the given tasks or extractions."""
        lines = self.traced_lines(
            [file for file in files if layout.is_bulk_file(file.object_key)]
        )
        return stage(
            skew_join(lines, writer_keys, writer_keys.columns, "left_semi").select(
                "object_key", _line_hash()
            )
        )

    def withdraw(self, tasks: DataFrame, posts_to_keep: DataFrame) -> DataFrame | None:
        """Delete the output of earlier attempts of ``tasks``, except bulk file lines that match ``posts_to_keep``.

        Returns the remaining ``stored_lines``, or None if the tasks have never written any files.
        """
        tasks = tasks.select(*TASK_KEY)
        if not (files := self.files_of(tasks)):
            return None
        existing_lines = self.stored_lines(files, tasks)
        stale_lines = existing_lines.join(
            _serialize_posts(posts_to_keep).select(_line_hash()), "digest", "left_anti"
        )
        affected_keys = {
            key for (key,) in stale_lines.select("object_key").distinct().collect()
        }
        stale_files = [
            file
            for file in files
            if file.object_key in affected_keys
            or not layout.is_bulk_file(file.object_key)
        ]
        self.drop_lines(stale_files, stale_lines.select("digest"))
        return existing_lines.join(stale_lines, "digest", "left_anti")

    def drop_lines(self, files: Sequence[FileEntry], delete_keys: DataFrame) -> None:
        """Truncate the named files in ``files`` and rewrite the bulk files without the matching lines.

        A line is deleted if it matches a row of ``delete_keys``, whose columns must be a subset of those
        returned by ``traced_lines`` and ``stored_lines``.
        """
        lines = self.traced_lines(
            [file for file in files if layout.is_bulk_file(file.object_key)]
        ).select("*", _line_hash())
        retained_lines = skew_join(
            lines, delete_keys, delete_keys.columns, "left_anti"
        ).selectExpr("object_key AS file_key", "line")
        rewrite_files(
            self.store,
            [file for file in files if file.size],
            retained_lines,
            "text",
            compression="none",
        )

    def drop_places(self, files: Sequence[FileEntry], locations: DataFrame) -> None:
        """Delete the lines at ``locations`` by rewriting the affected files of either layout, preserving line order."""
        affected_keys = {
            key for (key,) in locations.select("object_key").distinct().collect()
        }
        affected_files = [file for file in files if file.object_key in affected_keys]
        lines = self.lines(affected_files).select(
            "object_key", "origin.extraction_name", "origin.pos", "line"
        )
        retained_lines = skew_join(
            lines, hint_shuffle_join(locations), LINE_LOCATION_COLUMNS, "left_anti"
        ).withColumnRenamed("object_key", "file_key")
        rewrite_files(
            self.store,
            affected_files,
            retained_lines,
            "text",
            ["extraction_name", "pos"],
            compression="none",
        )

    def sightings(self, files: Sequence[FileEntry]) -> DataFrame:
        """Return each line's location, ``layout``, post key and ``collected_at``, skipping lines with no key or time."""
        post = F.from_json(
            "line",
            "source string, post_id string, collected_at string",
            NO_LENGTH_LIMIT,
        )
        lines = self.lines(files).withColumn("post", post)
        raw_observations = lines.select(
            "object_key", "layout", "origin.extraction_name", "origin.pos", "post.*"
        )
        observations = raw_observations.withColumn(
            "collected_at", parse_iso_time(raw_observations.collected_at)
        )
        return observations.dropna(subset=[*POST_KEY, "collected_at"])

    def post_keys(self, files: Sequence[FileEntry]) -> DataFrame:
        """Return the ``source``, ``post_id`` and ``object_key`` of every line in ``files``."""
        post_key = F.from_json("line", "source string, post_id string", NO_LENGTH_LIMIT)
        return (
            self.lines(files)
            .select("object_key", post_key.alias("post"))
            .select("post.*", "object_key")
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the posts in bulk files for ``days`` (default: all), with their lineage and partition date."""
        periods = None if days is None else sorted({*map(layout.day_period, days)})
        files = [
            file for file in self.files(periods) if layout.is_bulk_file(file.object_key)
        ]
        posts = self.store.scan(
            files,
            "json",
            LINEAGE_FIELDS | POST_FIELDS,
            PartitionSpec(self.prefix, PARTITION_FIELDS),
            **NO_LENGTH_LIMIT,
        )
        # Spark reads an empty ``source`` partition value as null.
        return posts.fillna({"source": ""}).selectExpr(*STORED_FIELDS)

    def folder_summary(self) -> DataFrame:
        """Return the line count, extraction count and collection time range of each partition."""
        return (
            self.read()
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct("extraction_name").alias("extractions"),
                F.min("collected_at").alias("first_collected_at"),
                F.max("collected_at").alias("last_collected_at"),
            )
        )


def _serialize_posts(posts: DataFrame) -> DataFrame:
    return posts.withColumn("line", json_line(*LINEAGE_FIELDS))


def _line_hash() -> Column:
    return F.sha2("line", 256).alias("digest")
