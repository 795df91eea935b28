"""Join stored posts back to the ledger. A post's file name is its only link to the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.operators.groups import first_per_key, last_per_key
from postlake.operators.joins import skew_join
from postlake.schemas import (
    COMPLETED,
    EXTRACTION_KEY,
    POST_KEY,
    OCCURRENCE_ORDER,
    TASK_KEY,
)

WRITE_ORDER = ["started_at", "job_id", "keyword"]


def get_latest_task_per_extraction(
    tasks: DataFrame, key: list[str] = EXTRACTION_KEY
) -> DataFrame:
    """Return one task per extraction. If several reference the same file, the one that started last wrote it."""
    return last_per_key(tasks.dropna(subset="extraction_name"), key, WRITE_ORDER)


def with_lineage(
    occurrences: DataFrame, tasks: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Add the originating job, keyword, statuses and limit to each stored row, or nulls if the ledger has no match."""
    extraction_lineage = skew_join(
        get_latest_task_per_extraction(tasks).selectExpr(
            *EXTRACTION_KEY, "job_id", "keyword", "status AS task_status"
        ),
        jobs.selectExpr("job_id", "status AS job_status", "per_keyword_limit"),
        ["job_id"],
        "left",
    )
    return skew_join(occurrences, extraction_lineage, EXTRACTION_KEY, "left")


def with_keywords(
    occurrences: DataFrame, tasks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each stored row to every distinct ``keyword`` among the tasks that reference its file."""
    keywords = (
        tasks.dropna(subset="extraction_name")
        .select(*EXTRACTION_KEY, "keyword")
        .distinct()
    )
    return skew_join(occurrences, keywords, EXTRACTION_KEY, how)


def get_post_keywords(occurrences: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one row per post and ``keyword`` it was ever collected under."""
    return with_keywords(occurrences, tasks).select(*POST_KEY, "keyword").distinct()


def duplicate_counters(occurrences: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count stored, inserted and duplicate rows per completed task. Only a post's first occurrence is an insert."""
    stored_counts = occurrences.groupBy(*EXTRACTION_KEY).agg(
        F.count("*").alias("stored_count")
    )
    first_occurrences = first_per_key(occurrences, POST_KEY, OCCURRENCE_ORDER)
    inserted_counts = first_occurrences.groupBy(*EXTRACTION_KEY).agg(
        F.count("*").alias("inserted_count")
    )
    completed_tasks = tasks.where(
        f"status = '{COMPLETED}' AND extraction_name IS NOT NULL"
    )
    task_counts = skew_join(
        completed_tasks.select(*TASK_KEY, "extraction_name"),
        stored_counts.join(inserted_counts, EXTRACTION_KEY, "left"),
        EXTRACTION_KEY,
        "left",
    )
    return task_counts.fillna(0).selectExpr(
        *TASK_KEY,
        "stored_count",
        "inserted_count",
        "stored_count - inserted_count AS duplicate_count",
    )
