"""Jobs that write, read and maintain the lake, using the tables in a data directory.

Jobs on lake files read the ``lake_files`` archive table, or the directory passed as ``lake``. The directory may
contain files of both layouts under any ``prefix``. A ``period`` such as ``year=2026/month=01`` filters partitions.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.rendering import json_line, render_text_block
from postlake.functions.times import format_iso_timestamp
from postlake.lake import (
    audit,
    export,
    extraction_files,
    lineage,
    lines,
    merge,
    purge,
    upkeep,
)
from postlake.lake.layout import DEFAULT_PREFIX, matches_lake_layout
from postlake.lake.raw import RawLake
from postlake.schemas import POST_KEY, TASK_KEY
from postlake.session import apply_defaults
from postlake.sources.conform import deduplicate_fetched_rows
from postlake.sources.x_search import DEFAULT_LIMIT
from postlake.storage import folders
from postlake.storage.files import FileEntry, FileStore
from postlake.storage.stored_table import StoredTable
from postlake.storage.workspace import resolve_output_folder, stage
from postlake.tables import read_table

logger = logging.getLogger(__name__)


def _read_archived_objects(
    spark: SparkSession, data_dir: str, prefix: str, period: str | None
) -> DataFrame:
    archived = read_table(spark, data_dir, "lake_files").where(
        matches_lake_layout(prefix)
    )
    return (
        archived.where(F.col("object_key").contains(f"/{period.strip('/')}/"))
        if period
        else archived
    )


def _listed(
    spark: SparkSession, root: str, prefix: str, period: str | None
) -> tuple[RawLake, list[FileEntry]]:
    lake = RawLake(apply_defaults(spark), root, prefix)
    return lake, lake.files([period] if period else None)


def post_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every stored post in the lake's JSON line format, along with its two formatted timestamps."""
    return read_table(spark, data_dir, "lake_posts").select(
        "extraction_name",
        "pos",
        json_line().alias("json_line"),
        format_iso_timestamp("created_at").alias("created_at_text"),
        format_iso_timestamp("collected_at").alias("collected_at_text"),
    )


def post_text_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every stored post as a labelled, human-readable text block."""
    return read_table(spark, data_dir, "lake_posts").select(
        "extraction_name", "pos", render_text_block().alias("block")
    )


def lake_write_partitioned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the fetched posts to a bulk-layout lake and return a summary of each partition."""
    lake = RawLake(spark, resolve_output_folder(spark, output))
    written_count = lake.append(
        deduplicate_fetched_rows(read_table(spark, data_dir, "fetched_posts"))
    )
    logger.info("Stored %d posts.", written_count)
    return lake.folder_summary()


def lake_write_extraction_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Write one named JSON Lines file per completed task and return a summary of each file."""
    tasks, posts = (
        read_table(spark, data_dir, name)
        for name in ("extraction_job_tasks", "lake_posts")
    )
    lake = RawLake(spark, resolve_output_folder(spark, output), prefix)
    return extraction_files.write_extraction_files(tasks, posts, lake).drop(
        "replaced", "write_error"
    )


def lake_read_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lake: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    period: str | None = None,
) -> DataFrame:
    """Load a directory of lake files as typed posts, quarantining invalid lines.

    If ``lake`` is not given, the archived files are first restored to the output directory.
    """
    output_dir = resolve_output_folder(apply_defaults(spark), output)
    if not lake:
        extraction_files.restore_objects(
            _read_archived_objects(spark, data_dir, prefix, period), output_dir
        )
    raw_lake, files = _listed(spark, lake or output_dir, prefix, period)
    return lines.load_posts(
        raw_lake.lines(files),
        lines.get_quarantine_table(spark, f"{output_dir}/quarantine"),
    )


def lake_insert_new_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the fetched posts that are not yet in the lake and count the rest as duplicates.

    A new output directory is first seeded with the existing posts.
    """
    lake_path = f"{resolve_output_folder(spark, output)}/lake_posts.parquet"
    if not folders.exists(spark, f"{lake_path}/_SUCCESS"):
        read_table(spark, data_dir, "lake_posts").write.mode("append").parquet(
            lake_path
        )
    return merge.insert_new_posts(
        read_table(spark, data_dir, "fetched_posts"), lake_path
    )


def current_posts_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the fetched posts into the table that holds the latest record for each post.

    If the table does not exist, it is first built from the lake.
    """
    table = merge.get_current_posts_table(
        spark, f"{resolve_output_folder(spark, output)}/current_posts"
    )
    if not table.exists():
        table.replace(merge.get_latest_posts(read_table(spark, data_dir, "lake_posts")))
    return merge.upsert_current_posts(
        read_table(spark, data_dir, "fetched_posts"), table
    )


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lake: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    period: str | None = None,
) -> DataFrame:
    """Write a compacted copy of the lake with a few large files per partition, and summarize each partition."""
    compacted_lake = upkeep.get_compacted_lake(
        spark, resolve_output_folder(spark, output)
    )
    if lake:
        return compacted_lake.follow(*_listed(spark, lake, prefix, period))
    return compacted_lake.update(
        _read_archived_objects(spark, data_dir, prefix, period), prefix
    )


def lake_file_audit(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Audit every lake object, including those outside the prefix, for invalid paths, corrupt lines and duplicates."""
    if lake:
        store = FileStore(apply_defaults(spark), lake)
        profiles = audit.profile_stored_files(store, store.entries())
    else:
        profiles = audit.profile_archived_objects(
            read_table(spark, data_dir, "lake_files")
        )
    return audit.audit_objects(stage(profiles), prefix)


def lake_invalid_lines(
    spark: SparkSession,
    data_dir: str,
    lake: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    period: str | None = None,
) -> DataFrame:
    """Return the lines that loading the lake would quarantine, each with its first validation error."""
    if lake:
        raw_lake, files = _listed(spark, lake, prefix, period)
        raw_lines = raw_lake.lines(files)
    else:
        raw_lines = lines.explode_non_blank_lines(
            _read_archived_objects(spark, data_dir, prefix, period)
        )
    return (
        lines.parse_lines(raw_lines)
        .dropna(subset="problem")
        .select(*lines.QUARANTINE_FIELDS)
    )


def lake_upkeep(
    spark: SparkSession,
    data_dir: str,
    lake: str,
    output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Audit a lake directory, refresh its compacted copy and return the posts in that copy."""
    return upkeep.keep_up(
        RawLake(apply_defaults(spark), lake, prefix),
        resolve_output_folder(spark, output),
    ).posts()


def lake_purge_posts(
    spark: SparkSession,
    data_dir: str,
    lake: str,
    upkeep_output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Delete the posts of jobs with a purge request from a lake directory and return a per-partition report.

    If ``upkeep_output`` is given, they are also deleted from the compacted copy stored there.
    """
    tasks, requests = (
        read_table(spark, data_dir, name)
        for name in ("extraction_job_tasks", "purge_requests")
    )
    raw_lake = RawLake(spark, lake, prefix)
    compacted_lake = (
        upkeep.get_compacted_lake(spark, upkeep_output) if upkeep_output else None
    )
    return purge.build_purge_report(
        raw_lake, purge.purge_posts(raw_lake, tasks, requests, compacted_lake)
    )


def lake_ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extractions whose stored rows do not match the ledger."""
    occurrences, tasks = (
        read_table(spark, data_dir, name)
        for name in ("lake_posts", "extraction_job_tasks")
    )
    return audit.reconcile_with_ledger(occurrences, tasks)


def post_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job and keyword that produced each stored row."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("lake_posts", "extraction_job_tasks", "extraction_jobs")
    )
    lineage_columns = [
        "job_id",
        "keyword",
        "task_status",
        "job_status",
        "per_keyword_limit",
    ]
    return lineage.with_lineage(*tables).select(
        "extraction_name", "pos", *POST_KEY, *lineage_columns
    )


def task_duplicate_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute each task's inserted and duplicate counts from the full lake and store them keyed by task."""
    occurrences, tasks = (
        read_table(spark, data_dir, name)
        for name in ("lake_posts", "extraction_job_tasks")
    )
    counters = lineage.duplicate_counters(occurrences, tasks)
    path = f"{resolve_output_folder(spark, output)}/duplicate_counters"
    return StoredTable(spark, path, dict(counters.dtypes), TASK_KEY).replace(counters)


def x_search_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Export every X search as one JSON array, with a preview of its first posts."""
    return export.export_x_searches(
        read_table(spark, data_dir, "x_cards"),
        limit,
        resolve_output_folder(spark, output),
    )
