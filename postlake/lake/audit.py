"""Audit lake objects for data quality issues and reconcile their contents with the ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import has_content
from postlake.functions.times import utc_day
from postlake.lake.layout import BULK, DEFAULT_PREFIX, filter_lake_objects
from postlake.lake.lines import explode_lines, parse_lines, read_lines
from postlake.operators.joins import skew_join
from postlake.schemas import COMPLETED, EXTRACTION_KEY
from postlake.storage.files import (
    FILE_ENTRY_FIELDS,
    FileEntry,
    FileStore,
    entries_to_df,
)

CONTENT_STATS_FIELDS = FILE_ENTRY_FIELDS | {
    "line_count": "bigint",
    "invalid_lines": "bigint",
    "unterminated": "boolean",
    **dict.fromkeys(["least_source", "greatest_source"], "string"),
    **dict.fromkeys(["first_day", "least_day", "greatest_day"], "date"),
}


def profile_archived_objects(objects: DataFrame) -> DataFrame:
    """Compute content statistics for each object in an archive table of ``object_key`` and ``body``."""
    return _aggregate_content_stats(
        explode_lines(objects.withColumn("file_size", F.octet_length("body")))
    )


def profile_stored_files(store: FileStore, files: Sequence[FileEntry]) -> DataFrame:
    """Compute content statistics per file. Parquet files and files that fail to decompress report zero lines."""
    text_files = [file for file in files if not file.object_key.endswith(".parquet")]
    content_stats = _aggregate_content_stats(
        read_lines(store, text_files, ignoreCorruptFiles=True, ignoreMissingFiles=True)
    )
    file_stats = entries_to_df(store.spark, files).join(
        content_stats, "object_key", "left"
    )
    return file_stats.fillna(
        {"line_count": 0, "invalid_lines": 0, "unterminated": False}
    )


def _aggregate_content_stats(lines: DataFrame) -> DataFrame:
    valid_filter = "FILTER (WHERE problem IS NULL)"
    # Without a trailing newline, the summed line sizes exceed the file size by 1 byte, or by -2 with a 3-byte BOM.
    missing_trailing_newline = "sum(bytes + 1) - max(file_size) IN (1, -2)"
    return (
        parse_lines(
            lines.withColumns(
                {"filled": has_content("line"), "bytes": F.octet_length("line")}
            )
        )
        .groupBy("object_key")
        .agg(
            F.count_if("filled").alias("line_count"),
            F.expr("count_if(filled AND problem IS NOT NULL) AS invalid_lines"),
            F.expr(
                f"coalesce(bool_or(unterminated), {missing_trailing_newline}) AS unterminated"
            ),
            F.expr(f"min(source) {valid_filter} AS least_source"),
            F.expr(f"max(source) {valid_filter} AS greatest_source"),
            utc_day(F.expr(f"min_by(collected_at, pos) {valid_filter}")).alias(
                "first_day"
            ),
            utc_day(F.expr(f"min(collected_at) {valid_filter}")).alias("least_day"),
            utc_day(F.expr(f"max(collected_at) {valid_filter}")).alias("greatest_day"),
        )
    )


def audit_objects(content_stats: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Report invalid lines, wrong partitions and duplicate files, given the content statistics of all objects.

    ``wrong_source``, ``wrong_day`` and ``copies`` are null if the object key matches neither lake layout. A bulk
    file mixes extractions, so it is flagged as ``wrong_day`` only if all its valid lines were collected before
    the partition date or more than a day after it.
    """
    lake_objects = filter_lake_objects(content_stats.select("object_key"), prefix)
    duplicate_key = ["folder_source", "file_name", "bulk_key"]
    # A task reuses its bulk file name in every partition, so bulk files are identified by their full key.
    lake_objects = lake_objects.withColumn(
        "bulk_key", F.expr(f"if(layout = '{BULK}', object_key, NULL)")
    )
    lake_objects = skew_join(
        lake_objects,
        lake_objects.groupBy(*duplicate_key).agg(F.count("*").alias("copies")),
        duplicate_key,
    )

    def to_date_parts(day: str) -> str:
        return f"array(year({day}), month({day}), day({day}))"

    partition_date = "array(year, month, day)"
    wrong_source = "least_source <> folder_source OR greatest_source <> folder_source"
    out_of_range = f"{to_date_parts('greatest_day')} < {partition_date} OR {to_date_parts('least_day - 1')} > {partition_date}"
    wrong_day = f"if(layout = '{BULK}', {out_of_range}, {to_date_parts('first_day')} <> {partition_date})"
    return content_stats.join(lake_objects, "object_key", "left").selectExpr(
        "object_key",
        "copies IS NOT NULL AS layout_ok",
        "line_count",
        "invalid_lines",
        "unterminated",
        f"if(copies IS NULL, NULL, coalesce({wrong_source}, false)) AS wrong_source",
        f"if(copies IS NULL, NULL, first_day IS NOT NULL AND {wrong_day}) AS wrong_day",
        "copies",
    )


def reconcile_with_ledger(lake_posts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return extractions where the lake and ledger disagree, for example after a crash between the two writes."""
    lake_counts = lake_posts.groupBy(*EXTRACTION_KEY).agg(
        F.count("*").alias("lake_rows")
    )
    ledger_counts = (
        tasks.dropna(subset="extraction_name")
        .groupBy(*EXTRACTION_KEY)
        .agg(
            F.sum("inserted_count").alias("ledger_rows"),
            F.expr(f"bool_or(status = '{COMPLETED}') AS completed"),
        )
    )
    finding = """
        CASE WHEN completed IS NULL THEN 'unrecorded_file'
             WHEN lake_rows > 0 AND NOT completed THEN 'unfinished_task'
             WHEN lake_rows = 0 AND ledger_rows > 0 THEN 'missing_file'
             WHEN lake_rows <> ledger_rows THEN 'count_differs' END AS finding"""
    comparison = lake_counts.join(ledger_counts, EXTRACTION_KEY, "full").fillna(
        {"lake_rows": 0}
    )
    return comparison.selectExpr(
        *EXTRACTION_KEY, finding, "lake_rows", "ledger_rows"
    ).dropna(subset="finding")
