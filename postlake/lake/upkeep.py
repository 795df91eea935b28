"""Routine lake maintenance: an incremental audit and compaction that read only changed files."""

from pyspark.sql import SparkSession

from postlake.lake.audit import (
    CONTENT_STATS_FIELDS,
    audit_objects,
    profile_stored_files,
)
from postlake.lake.compaction import CompactedLake
from postlake.lake.raw import RawLake
from postlake.storage import folders
from postlake.storage.files import FILE_ENTRY_FIELDS, collect_entries, entries_to_df
from postlake.storage.stored_table import StoredTable
from postlake.storage.workspace import scratch_scope, stage

_AUDIT_FIELDS = {
    "object_key": "string",
    "layout_ok": "boolean",
    "line_count": "bigint",
    "invalid_lines": "bigint",
    "unterminated": "boolean",
    "wrong_source": "boolean",
    "wrong_day": "boolean",
    "copies": "bigint",
}
_MANAGED_DIRS = _AUDIT, _CONTENTS, _COPY = "audit", "contents", "compacted"


def get_audit_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the audit results table from the last maintenance run, with one row per object."""
    return StoredTable(spark, f"{output}/{_AUDIT}", _AUDIT_FIELDS, ["object_key"])


def get_compacted_lake(spark: SparkSession, output: str) -> CompactedLake:
    return CompactedLake(spark, f"{output}/{_COPY}")


@scratch_scope()
def keep_up(lake: RawLake, output: str) -> CompactedLake:
    """Audit every object under the lake root and update the compacted copy, writing both to ``output``.

    Content statistics are cached by object size and modification time, so unchanged files are not read again.
    """
    spark, store = lake.spark, lake.store
    managed_prefixes = tuple(
        f"{folders.qualify_path(spark, output)}/{name}/" for name in _MANAGED_DIRS
    )
    files = [
        file
        for file in store.entries()
        if not store.path(file).startswith(managed_prefixes)
    ]
    file_listing = entries_to_df(spark, files)

    stats_table = StoredTable(
        spark, f"{output}/{_CONTENTS}", CONTENT_STATS_FIELDS, ["object_key"]
    )
    cached_stats = stats_table.read()
    audit_table = get_audit_table(spark, output)
    changed_files = collect_entries(
        file_listing.join(cached_stats, list(FILE_ENTRY_FIELDS), "left_anti")
    )
    if changed_files or audit_table.read().count() != len(files):
        new_stats = stage(profile_stored_files(store, changed_files))
        audit_table.replace(
            audit_objects(
                cached_stats.join(file_listing, list(FILE_ENTRY_FIELDS)).unionByName(
                    new_stats
                ),
                lake.prefix,
            )
        )
        stats_table.upsert(new_stats)

    compacted_lake = get_compacted_lake(spark, output)
    compacted_lake.follow(lake, lake.among(files))
    return compacted_lake
