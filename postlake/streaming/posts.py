"""Streaming jobs that process posts as they arrive in the lake."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlake.functions.times import MICROS_PER_HOUR, floor_to_interval
from postlake.lake.extraction_files import restore_objects
from postlake.lake.layout import DEFAULT_PREFIX, day_period, matches_lake_layout
from postlake.lake.lineage import with_keywords
from postlake.lake.lines import parse_lines, get_quarantine_table
from postlake.lake.raw import RawLake
from postlake.operators.joins import skew_join
from postlake.schemas import (
    EXTRACTION_KEY,
    POST_FIELDS,
    POST_KEY,
    TABLE_SCHEMAS,
    Fields,
    to_ddl,
)
from postlake.storage import folders
from postlake.storage.files import FILE_ENTRY_FIELDS, collect_entries, entries_to_df
from postlake.storage.stored_table import StoredTable
from postlake.storage.workspace import scratch_scope, stage
from postlake.streaming.base import (
    StreamingJob,
    read_parquet_stream,
    deduplicate_within_batches,
)


class PostDeduplicator(StreamingJob):
    """Deduplicates posts within a watermark delay of ``horizon``, after which their state is evicted.

    Event time is ``collected_at``, because ``created_at`` can be null or years old. Records must not
    arrive more than ``horizon`` behind the latest event time.
    """

    def __init__(self, spark: SparkSession, root: str, horizon: str = "24 hours"):
        super().__init__(spark, root)
        self.horizon = horizon
        self.path = f"{root}/first_sightings"

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        watermarked_df = deduplicate_within_batches(stream_df, POST_KEY).withWatermark(
            "collected_at", self.horizon
        )
        return (
            watermarked_df.dropDuplicatesWithinWatermark(POST_KEY)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS["lake_posts"])).parquet(
            self.path
        )


class HourlyKeywordCounter(StreamingJob):
    """Counts post occurrences per collection hour, source and keyword.

    Each micro-batch writes partial counts that the table sums, so late data is never dropped and no
    state is held in memory. Counts are pre-aggregated per file before the join with the tasks, so a
    large file contributes only one row to that join.
    """

    KEY = ["hour_start", "source", "keyword"]
    FIELDS = {
        "hour_start": "timestamp",
        "source": "string",
        "keyword": "string",
        "sightings": "bigint",
        "comments": "bigint",
        "newest_created_at": "timestamp",
    }

    def __init__(self, spark: SparkSession, root: str, tasks_df: DataFrame):
        super().__init__(spark, root)
        self.tasks = tasks_df
        self.hours = StoredTable(
            spark, f"{root}/keyword_hours", self.FIELDS, self.KEY, merge=self._add_up
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        count_columns = {
            "hour_start": floor_to_interval("collected_at", MICROS_PER_HOUR),
            "sightings": F.lit(1),
            "comments": F.zeroifnull("num_comments"),
            "newest_created_at": F.col("created_at"),
        }
        return stream_df.withColumns(count_columns).writeStream.foreachBatch(
            self.take_batch
        )

    def take_batch(self, counts_df: DataFrame, batch_id: int) -> None:
        file_counts_df = self._add_up(counts_df, ["hour_start", *EXTRACTION_KEY])
        tasks_df = skew_join(
            self.tasks,
            counts_df.select(*EXTRACTION_KEY).distinct(),
            EXTRACTION_KEY,
            "left_semi",
        )
        self.hours.upsert(
            self._add_up(with_keywords(file_counts_df, tasks_df)), batch_id
        )

    @staticmethod
    def _add_up(counts_df: DataFrame, group_key: list[str] = KEY) -> DataFrame:
        return counts_df.groupBy(*group_key).agg(
            F.sum("sightings").alias("sightings"),
            F.sum("comments").alias("comments"),
            F.max("newest_created_at").alias("newest_created_at"),
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class CurrentPostsTracker(StreamingJob):
    """Maintains each post's latest record, occurrence count and first collection time from incoming lake files.

    Each micro-batch writes a partial aggregate per post. The table merges these aggregates, so a late file
    with older records increases the count without overwriting newer values.

    The stream's input is one notification per new file under ``lake``, in either layout and of any name or size.
    ``announce`` writes these to ``inbox`` from a file listing; object store event notifications can be used instead.
    """

    LINE_ORDER = ["collected_at", "object_key", "pos"]
    FIELDS = POST_FIELDS | {
        "sightings": "bigint",
        "first_collected_at": "timestamp",
        "object_key": "string",
        "pos": "int",
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lake: str | None = None,
        prefix: str = DEFAULT_PREFIX,
    ):
        super().__init__(spark, root)
        self.lake = lake or f"{root}/lake"
        self.prefix = prefix
        self._files = RawLake(spark, self.lake, prefix)
        self.posts = StoredTable(
            spark, f"{root}/current_posts", self.FIELDS, POST_KEY, merge=self._summarize
        )
        self.quarantine = get_quarantine_table(spark, f"{root}/quarantine")

    @scratch_scope()
    def announce(self, periods: Sequence[str] | None = None) -> None:
        """Append a notification to the inbox for each lake file without one, optionally limited to ``periods``."""
        files_df = entries_to_df(self.spark, self._files.files(periods))
        if folders.exists(self.spark, self.inbox):
            known_files_df = self.spark.read.schema(to_ddl(FILE_ENTRY_FIELDS)).parquet(
                self.inbox
            )
            files_df = stage(files_df.join(known_files_df, "object_key", "left_anti"))
            if files_df.isEmpty():
                return
        files_df.write.mode("append").parquet(self.inbox)

    def notices(self, **options: str | int) -> DataFrame:
        return read_parquet_stream(self.spark, self.inbox, FILE_ENTRY_FIELDS, **options)

    def follow(
        self, trigger_interval: str, recent_days: int | None = None
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start and return the queries that discover and ingest new files every ``trigger_interval``.

        With ``recent_days``, the whole lake is listed only at startup; later polls list that many daily partitions.
        """

        def poll_new_files(*_) -> None:
            days = (
                datetime.now(UTC).date() - timedelta(days_ago)
                for days_ago in range(recent_days or 0)
            )
            self.announce([*map(day_period, days)] or None)

        self.announce()
        rate_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        poll_writer = rate_df.writeStream.foreachBatch(poll_new_files).trigger(
            processingTime=trigger_interval
        )
        return poll_writer.start(checkpointLocation=f"{self.root}/watcher"), self.start(
            self.notices(), trigger_interval
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.where(
            matches_lake_layout(self.prefix)
        ).writeStream.foreachBatch(self.take_batch)

    @scratch_scope()
    def take_batch(self, files_df: DataFrame, batch_id: int) -> None:
        lines_df = stage(
            parse_lines(
                self._files.lines(collect_entries(files_df)).select(
                    "object_key", "pos", "line"
                )
            )
        )
        self.quarantine.upsert(lines_df.where("problem IS NOT NULL"), batch_id)
        valid_df = lines_df.where("problem IS NULL").selectExpr(
            "*", "1L AS sightings", "collected_at AS first_collected_at"
        )
        self.posts.upsert(self._summarize(valid_df), batch_id)

    def _deliver(self, batch_df: DataFrame) -> None:
        restore_objects(batch_df.where(matches_lake_layout(self.prefix)), self.lake)
        self.announce()

    def _arrivals(self, fields: Fields) -> DataFrame:
        return self.notices()

    def _summarize(self, summaries_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in POST_FIELDS if name not in [*POST_KEY, *self.LINE_ORDER]
        ]
        merged_df = summaries_df.groupBy(*POST_KEY).agg(
            F.max(F.struct(*self.LINE_ORDER, *value_columns)).alias("newest"),
            F.sum("sightings").alias("sightings"),
            F.min("first_collected_at").alias("first_collected_at"),
        )
        return merged_df.select("*", "newest.*").drop("newest")

    def result(self) -> DataFrame:
        return self.posts.read().drop("object_key", "pos")
