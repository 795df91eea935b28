"""Streaming ingestion of captures and X cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postlake.lake.raw import RawLake
from postlake.operators.joins import hint_shuffle_join
from postlake.schemas import POST_FIELDS, TABLE_SCHEMAS, TASK_KEY
from postlake.sources.attempts import ParsedCaptures, with_attempt_results
from postlake.sources.x_cards import CARD_KEY, to_post_records, with_post_identity
from postlake.sources.x_search import DEFAULT_LIMIT, get_first_occurrences
from postlake.storage import folders
from postlake.storage.skipping import build_time_range_filter
from postlake.storage.stored_table import StoredTable
from postlake.storage.workspace import scratch_scope, stage
from postlake.streaming.base import StreamingJob


class CaptureIngest(StreamingJob):
    """Writes each attempt's posts to the lake and its outcome to a ledger table, exactly once.

    All scroll rounds of an attempt must first arrive in the same batch. The ledger is the only state:
    captures of a recorded attempt are skipped as duplicates. An attempt is recorded after its posts are
    written, and a batch replayed between those steps writes only the lines missing from the lake.
    No other batch reads the lake.

    A duplicate has the same timestamp as the original. Ledger files are sorted by that timestamp and have Bloom
    filters on ``extraction_name``, so a batch reads only a small part of the history, within its own time ranges.
    """

    def __init__(self, spark: SparkSession, root: str, x_limit: int = 20):
        super().__init__(spark, root)
        self.x_limit = x_limit
        self.lake = RawLake(spark, root)
        fields = TABLE_SCHEMAS["extraction_job_tasks"]
        key = ["extraction_name"]
        path = f"{root}/ledger/attempts"
        self.attempts = StoredTable(
            spark, path, fields, key, find_by=key, sort_by=["started_at", *key]
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.take_batch)

    @scratch_scope()
    def take_batch(self, responses: DataFrame, batch_id: int) -> None:
        parsed = ParsedCaptures(responses)
        new_attempts_df = parsed.attempts().join(
            hint_shuffle_join(self.recorded(responses)), "extraction_name", "left_anti"
        )
        attempts_df = stage(
            new_attempts_df.withColumn("effective_limit", F.lit(self.x_limit))
        )
        posts_df = parsed.posts(attempts_df, self.x_limit)
        append_posts = (
            self.lake.append if self._begins_now(batch_id) else self.lake.append_missing
        )
        append_posts(posts_df)
        timestamp_columns = {
            "started_at": F.col("collected_at"),
            "finished_at": F.current_timestamp(),
        }
        self.attempts.upsert(
            with_attempt_results(attempts_df, posts_df).withColumns(timestamp_columns),
            batch_id,
        )

    def recorded(self, responses: DataFrame) -> DataFrame:
        """Return the ``extraction_name`` of each attempt in ``responses`` that has already been ingested."""
        first_rounds_df = responses.where("scroll_round = 0").selectExpr(
            "extraction_name", "collected_at AS started_at"
        )
        return self.attempts.matching(
            first_rounds_df,
            build_time_range_filter(first_rounds_df.select("started_at")),
        ).select("extraction_name")

    def _begins_now(self, batch_id: int) -> bool:
        """Mark the batch as started and return whether this is guaranteed to be its first write."""
        marker_path = f"{self.root}/ledger/_last_begun_batch"
        last_started_batch = folders.read_small_file(self.spark, marker_path)
        folders.write_small_file(self.spark, marker_path, f"{batch_id}\n")
        return last_started_batch == (f"{batch_id - 1}\n" if batch_id else None)

    def result(self) -> DataFrame:
        """Return each attempt's outcome with its row count and partition date in the lake."""
        lake_stats_df = (
            self.lake.read()
            .groupBy("extraction_name")
            .agg(
                F.count("*").alias("lake_rows"),
                F.min(F.make_date("year", "month", "day")).alias("lake_day"),
            )
        )
        attempts_df = self.attempts.read().select(
            "extraction_name", *TASK_KEY, "status", "fetched_count"
        )
        return attempts_df.join(
            hint_shuffle_join(lake_stats_df), "extraction_name", "left"
        ).fillna({"lake_rows": 0})


class ScrollCollector(StreamingJob):
    """Incrementally maintains the posts of each X search from cards that may arrive late or out of order.

    A new card can only move its post to an earlier position. A post pushed past the limit can return only
    through a new, earlier card, which carries its own values. The state therefore only needs the first
    ``limit`` posts of each search, including those currently hidden because they follow a stall.
    """

    def __init__(self, spark: SparkSession, root: str, limit: int = DEFAULT_LIMIT):
        super().__init__(spark, root)
        self.limit = limit
        card_fields = {
            name: TABLE_SCHEMAS["x_cards"][name] for name in [*CARD_KEY, "keyword"]
        }
        fields = card_fields | POST_FIELDS | {"pos": "int", "after_stall": "boolean"}
        self.posts = StoredTable(
            spark,
            f"{root}/search_posts",
            fields,
            ["extraction_name", "pos"],
            find_by=["extraction_name"],
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return to_post_records(
            with_post_identity(stream_df), *CARD_KEY, "keyword"
        ).writeStream.foreachBatch(self.take_batch)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.posts.matching(
            batch_df.select("extraction_name").distinct()
        ).drop("pos", "after_stall")
        self.posts.upsert(
            get_first_occurrences(batch_df.unionByName(existing_df), self.limit),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.posts.read().where("NOT after_stall").drop("after_stall")
