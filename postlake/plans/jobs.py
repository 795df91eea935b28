"""Jobs that plan and run the collections requested in a data folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postlake.lake.layout import BULK, DEFAULT_PREFIX, NAMED
from postlake.plans.collection import CollectionPipeline
from postlake.plans.keywords import (
    build_keyword_lists,
    read_keyword_files,
    find_invalid_lists,
)
from postlake.plans.output import CAPTURES_DIR
from postlake.plans.purge import purge_jobs
from postlake.plans.settings import get_accepted_runs, validate_runs
from postlake.plans.settlement import reconcile_jobs
from postlake.plans.summary import MAX_LOGGED_LINES
from postlake.plans.tasks import plan_tasks, with_request_urls
from postlake.schemas import SOURCES, TASK_KEY, COUNT_TO_TOTAL_COLUMN
from postlake.sources.http import API_SOURCES, Transport, fetch_searches, http_get
from postlake.sources.plugins import Fetcher
from postlake.storage.files import FileStore
from postlake.storage.workspace import resolve_output_folder
from postlake.tables import read_table

logger = logging.getLogger(__name__)


def keyword_lists_load(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = ()
) -> DataFrame:
    """Load each keyword file as an ordered list, with duplicates flagged.

    Reads the UTF-8 text files at ``paths``, or the ``keyword_lines`` table if no paths are given.
    A missing file or one without keywords is logged as an error and does not affect the other lists.
    At most ``MAX_LOGGED_LINES`` errors are logged; ``find_invalid_lists`` returns all of them.
    """
    lines = (
        read_keyword_files(spark, paths)
        if paths
        else read_table(spark, data_dir, "keyword_lines")
    )
    for path, problem in find_invalid_lists(lines, paths).take(MAX_LOGGED_LINES):
        logger.error("The keyword list %s cannot be used: %s.", path, problem)
    return build_keyword_lists(lines)


def run_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested run and report whether it is accepted, along with its effective limit."""
    return validate_runs(*_read_settings_and_keyword_lines(spark, data_dir)).drop(
        "max_workers", "requested_at"
    )


def search_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one task per accepted run, source and keyword, with its request URL."""
    return _plan_requests(spark, data_dir, SOURCES).select(
        *TASK_KEY, "effective_limit", "request_url"
    )


def live_search_fetch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transport: Transport = http_get,
    connections: int | None = None,
) -> DataFrame:
    """Send the planned Reddit and Bluesky searches, and store responses and errors as a ``responses`` table."""
    captures_path = f"{resolve_output_folder(spark, output)}/{CAPTURES_DIR}"
    return fetch_searches(
        _plan_requests(spark, data_dir, API_SOURCES),
        captures_path,
        transport,
        connections,
    )


def extraction_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    layout: str = BULK,
) -> DataFrame:
    """Run every requested collection and return one row per job from the ledger."""
    return (
        _execute_collection(spark, data_dir, output, prefix=prefix, layout=layout)
        .jobs()
        .select(
            "job_id",
            "status",
            "total_keywords",
            "per_keyword_limit",
            "task_count",
            "failed_tasks",
            *COUNT_TO_TOTAL_COLUMN.values(),
            "error_message",
            "exit_code",
        )
    )


def extraction_run_tasks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every requested collection and return one row per task from the ledger."""
    tasks = _execute_collection(spark, data_dir, output).tasks()
    return tasks.select(
        *TASK_KEY, "extraction_name", "status", *COUNT_TO_TOTAL_COLUMN, "error_message"
    )


def extraction_run_new_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every requested collection with deduplication and return fetched, inserted and duplicate counts per task."""
    tasks = _execute_collection(spark, data_dir, output, only_new=True).tasks()
    return tasks.select(*TASK_KEY, "status", *COUNT_TO_TOTAL_COLUMN)


def extraction_run_lake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every requested collection and return the contents of the lake."""
    return _execute_collection(spark, data_dir, output).lake.read()


def extraction_run_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    storage: type[FileStore] = FileStore,
) -> DataFrame:
    """Run every requested collection, writing one named file per task, and return each task with its file."""
    pipeline = _execute_collection(
        spark, data_dir, output, prefix=prefix, layout=NAMED, storage=storage
    )
    pipeline.summarize()
    return pipeline.task_files()


def extraction_run_resume(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Resume the interrupted collections in ``output`` and return each task's start count and stored row count."""
    return _execute_collection(spark, data_dir, output).task_history()


def overlap_settlement(
    spark: SparkSession,
    data_dir: str,
    output: str,
    prefix: str = DEFAULT_PREFIX,
    only_new: bool = False,
) -> DataFrame:
    """Remove duplicates written by concurrent collectors of the requested runs and return each task's counts."""
    return reconcile_jobs(
        read_table(spark, data_dir, "run_settings"), output, prefix, only_new
    )


def purge_cascade(
    spark: SparkSession,
    data_dir: str,
    output: str,
    upkeep_output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    erase: bool = False,
    indexed_only: bool = False,
) -> DataFrame:
    """Cascade-delete the jobs in ``purge_requests`` from an output folder and return deletion counts per job."""
    purge_requests = read_table(spark, data_dir, "purge_requests")
    return purge_jobs(
        purge_requests, output, upkeep_output, prefix, erase, indexed_only
    )


def plugged_source_run(
    spark: SparkSession,
    data_dir: str,
    source: str,
    fetcher: Fetcher,
    output: str | None = None,
) -> DataFrame:
    """Run every requested collection against a plugin source and return the contents of the lake."""
    pipeline = open_collection(spark, data_dir, output)
    pipeline.ingest_source(source, fetcher)
    return pipeline.lake.read()


def open_collection(
    spark: SparkSession, data_dir: str, output: str | None, **options
) -> CollectionPipeline:
    """Validate the runs requested in a data folder and return a pipeline that writes them to ``output``."""
    return CollectionPipeline(
        *_read_settings_and_keyword_lines(spark, data_dir),
        resolve_output_folder(spark, output),
        **options,
    )


def _execute_collection(
    spark: SparkSession, data_dir: str, output: str | None, **options
) -> CollectionPipeline:
    pipeline = open_collection(spark, data_dir, output, **options)
    pipeline.ingest(read_table(spark, data_dir, "responses"))
    return pipeline


def _plan_requests(
    spark: SparkSession, data_dir: str, sources: tuple[str, ...]
) -> DataFrame:
    settings, keyword_lines = _read_settings_and_keyword_lines(spark, data_dir)
    return with_request_urls(
        plan_tasks(get_accepted_runs(settings, keyword_lines), keyword_lines, sources)
    )


def _read_settings_and_keyword_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "run_settings"), read_table(
        spark, data_dir, "keyword_lines"
    )
