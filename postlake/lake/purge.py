"""Delete the posts of purged jobs from the lake and its compacted copy, at a cost proportional to those posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.json_values import NO_LENGTH_LIMIT
from postlake.lake.compaction import CompactedLake
from postlake.lake.layout import (
    BULK,
    PARTITION_COLUMNS,
    STORED_EXTRACTION_KEY,
    explode_layouts,
    filter_lake_objects,
)
from postlake.lake.lineage import get_latest_task_per_extraction
from postlake.lake.post_keys import erase_stale_keys
from postlake.lake.raw import RawLake
from postlake.operators.joins import skew_join
from postlake.storage.files import FileEntry, FileStore, collect_entries, entries_to_df
from postlake.storage.workspace import stage


def purge_posts(
    lake: RawLake,
    tasks: DataFrame,
    requests: DataFrame,
    copy: CompactedLake | None = None,
    erase: bool = False,
    indexed_only: bool = False,
) -> DataFrame:
    """Delete the lines written by the requested ``job_id``s, in either layout, and return counts by job and partition.

    Run this before purging the ledger, since only ``tasks`` links a named file to its job. Only files containing
    those lines are read, and each is replaced atomically, so an interrupted run loses no data and a rerun
    completes the purge. With ``erase``, the extractions and their posts are also removed from old index files.

    The lake is listed to discover externally written files. ``indexed_only`` skips the listing, for a lake that
    only collectors write to.
    """
    non_empty_files = (
        [] if indexed_only else [file for file in lake.files() if file.size]
    )
    listed_files = filter_lake_objects(
        entries_to_df(lake.spark, non_empty_files), lake.prefix
    )
    _backfill_file_index(lake, listed_files.where(F.col("layout") == BULK))
    job_extractions = stage(
        _get_job_extractions(requests.select("job_id").distinct(), tasks, lake)
    )
    purge_keys = job_extractions.select(*STORED_EXTRACTION_KEY)
    affected_files = _find_extraction_files(lake, listed_files, purge_keys)
    lines_to_delete = skew_join(
        lake.traced_lines(affected_files).drop("job_id"),
        job_extractions,
        STORED_EXTRACTION_KEY,
    )
    deleted_counts = stage(
        lines_to_delete.groupBy("job_id", *PARTITION_COLUMNS).agg(
            F.count("*").alias("rows_deleted")
        )
    )
    lake.drop_lines(affected_files, purge_keys)
    if copy:
        copy.drop_extractions(purge_keys, erase)
    lake.index.forget(purge_keys, erase)
    if erase:
        erase_stale_keys(FileStore(lake.spark, lake.keys_path), lake.files)
    return deleted_counts


def build_purge_report(lake: RawLake, deleted_counts: DataFrame) -> DataFrame:
    """Report deleted and remaining counts per partition. Unlike the purge itself, this scans the whole lake."""
    remaining_counts = (
        lake.traced_lines(lake.files())
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("extraction_name").alias("extractions_after"),
            F.count_distinct(
                F.from_json("line", "post_id string", NO_LENGTH_LIMIT).post_id
            ).alias("posts_after"),
        )
    )
    count_columns = ["rows_deleted", "rows_after", "extractions_after", "posts_after"]
    deleted_by_partition = deleted_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows_deleted").alias("rows_deleted")
    )
    report = deleted_by_partition.join(
        remaining_counts, PARTITION_COLUMNS, "full"
    ).fillna(0)
    return report.selectExpr(
        *PARTITION_COLUMNS, "rows_deleted + rows_after AS rows_before", *count_columns
    )


def _backfill_file_index(lake: RawLake, bulk_files: DataFrame) -> None:
    """Index bulk files that were copied in or predate the index, so each only needs to be read once."""
    indexed_files = lake.index.table.written().select("object_key").distinct()
    if unindexed_files := collect_entries(
        bulk_files.join(indexed_files, "object_key", "left_anti")
    ):
        lake.index.add(lake.traced_lines(unindexed_files))


def _get_job_extractions(
    job_ids: DataFrame, tasks: DataFrame, lake: RawLake
) -> DataFrame:
    """Return the extractions last written by the jobs, plus their superseded attempts, which only the index records."""
    task_extractions = explode_layouts(tasks.dropna(subset="extraction_name"))
    columns = [*STORED_EXTRACTION_KEY, "job_id"]
    indexed = lake.index.table.matching(job_ids).select(*columns)
    candidates = (
        skew_join(task_extractions, job_ids, ["job_id"], "left_semi")
        .select(*columns)
        .union(indexed)
    )
    all_writers = skew_join(
        task_extractions, candidates, STORED_EXTRACTION_KEY, "left_semi"
    ).unionByName(indexed, allowMissingColumns=True)
    return skew_join(
        get_latest_task_per_extraction(all_writers, STORED_EXTRACTION_KEY),
        job_ids,
        ["job_id"],
        "left_semi",
    ).select(*columns)


def _find_extraction_files(
    lake: RawLake, listed_files: DataFrame, extractions: DataFrame
) -> list[FileEntry]:
    """Return the files containing the extractions. Named files are also matched by file name, regardless of writer."""
    keyed_files = listed_files.withColumnsRenamed(
        {"folder_source": "source", "file_name": "extraction_name"}
    )
    name_matches = skew_join(
        keyed_files, extractions, STORED_EXTRACTION_KEY, "left_semi"
    )
    return sorted({*collect_entries(name_matches), *lake.files_of(extractions)})
