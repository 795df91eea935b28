"""Jobs that run a stream until all available data is processed. Replay jobs restart the stream for each batch."""

from pyspark.sql import DataFrame, SparkSession

from postlake.schemas import POST_KEY
from postlake.sources.x_cards import CARD_KEY
from postlake.storage.workspace import resolve_output_folder
from postlake.streaming.base import split_batches_by_key, split_batches_by_time
from postlake.streaming.ingest import CaptureIngest, ScrollCollector
from postlake.streaming.monitors import JobProgressMonitor, TaskTimeoutMonitor
from postlake.streaming.posts import (
    CurrentPostsTracker,
    HourlyKeywordCounter,
    PostDeduplicator,
)
from postlake.streaming.saved_files import SavedFileIngest
from postlake.tables import read_table


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the captures into a lake and a ledger batch by batch, and report each attempt."""
    batches = split_batches_by_key(
        read_table(spark, data_dir, "responses"), "extraction_name"
    )
    return CaptureIngest(spark, resolve_output_folder(spark, output)).replay(batches)


def stream_capture_files(
    spark: SparkSession, data_dir: str, captures: str, output: str | None = None
) -> DataFrame:
    """Ingest the folders of saved pages and responses delivered since the last run, and report each attempt."""
    stream = SavedFileIngest(spark, resolve_output_folder(spark, output), captures)
    stream.catch_up(stream.deliveries())
    return stream.result()


def stream_x_scroll(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collect X search results from cards that arrive across multiple batches."""
    batches = split_batches_by_key(read_table(spark, data_dir, "x_cards"), *CARD_KEY)
    posts_df = ScrollCollector(spark, resolve_output_folder(spark, output)).replay(
        batches
    )
    return posts_df.select(
        "extraction_name",
        "pos",
        "post_id",
        "scroll_round",
        "text",
        "num_likes",
        "collected_at",
    )


def stream_dedup_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate a stream of post observations, keeping state for 24 hours."""
    columns = ["extraction_name", "pos", *POST_KEY, "collected_at"]
    batches = split_batches_by_time(
        read_table(spark, data_dir, "lake_posts").select(*columns), "collected_at"
    )
    return (
        PostDeduplicator(spark, resolve_output_folder(spark, output))
        .replay(batches)
        .select(*columns)
    )


def stream_keyword_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count posts per keyword, source and hour."""
    batches = split_batches_by_key(
        read_table(spark, data_dir, "lake_posts"), "extraction_name", "pos"
    )
    tasks_df = read_table(spark, data_dir, "extraction_job_tasks")
    return HourlyKeywordCounter(
        spark, resolve_output_folder(spark, output), tasks_df
    ).replay(batches)


def stream_job_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running totals and an error flag per job as its tasks finish."""
    batches = split_batches_by_key(read_table(spark, data_dir, "ledger_events"), "seq")
    return JobProgressMonitor(spark, resolve_output_folder(spark, output)).replay(
        batches
    )


def stream_task_timeouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert for each task that starts and does not finish within five minutes."""
    batches = split_batches_by_key(read_table(spark, data_dir, "ledger_events"), "seq")
    return TaskTimeoutMonitor(spark, resolve_output_folder(spark, output)).replay(
        batches
    )


def stream_lake_current_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process archived files as they land in a lake folder, and maintain one current row per post."""
    batches = split_batches_by_key(
        read_table(spark, data_dir, "lake_files"), "object_key"
    )
    return CurrentPostsTracker(spark, resolve_output_folder(spark, output)).replay(
        batches
    )
