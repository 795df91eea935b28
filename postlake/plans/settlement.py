"""Deduplication of rows written by concurrent collectors, so the output matches that of a single collector.

Collectors take no locks. Two ``only_new`` collectors may both treat the same post as new, and a scheduler may
restart a job while its first collector is still running. No data is lost, and reconciliation removes the
duplicates afterwards. A total ordering over all rows decides which one is kept, so jobs can be reconciled together
or individually, in any order and repeatedly, without ever deleting the last copy of a post.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.lake.layout import (
    DEFAULT_PREFIX,
    LINE_LOCATION_COLUMNS,
    STORED_EXTRACTION_KEY,
    explode_layouts,
)
from postlake.lake.merge import get_lake_key_index
from postlake.lake.raw import RawLake
from postlake.ledger.store import Ledger
from postlake.operators.groups import first_per_key
from postlake.operators.joins import skew_join, hint_shuffle_join
from postlake.plans.output import LEDGER_DIR
from postlake.schemas import (
    COMPLETED,
    POST_KEY,
    RUNNING,
    OCCURRENCE_ORDER,
    TASK_KEY,
    COUNT_TO_TOTAL_COLUMN,
)
from postlake.storage.workspace import stage

_ATTEMPT_KEY = [*TASK_KEY, "layout", "extraction_name"]


def reconcile_jobs(
    requests: DataFrame,
    output: str,
    prefix: str = DEFAULT_PREFIX,
    only_new: bool = False,
) -> DataFrame:
    """Keep one copy of the attempt recorded in the ledger for each completed task of the requested ``job_id``s.

    With ``only_new``, for jobs that ran in that mode, a row is also removed if the lake has an earlier occurrence of
    its post, and the ledger then counts it as a duplicate. Running jobs, other jobs' rows, and tasks whose attempt
    has fewer rows than the ledger records are left unchanged.

    Reads only these jobs' files and, with ``only_new``, files that share a post with them or whose keys are not
    yet indexed. The ledger is updated before the files, so an interrupted reconciliation can be rerun.
    Returns each task of the closed jobs with its counts, ``rows_removed`` and a ``settled`` flag.
    """
    spark = requests.sparkSession
    lake = RawLake(spark, output, prefix)
    ledger = Ledger(spark, f"{output}/{LEDGER_DIR}")
    jobs = ledger.job_table.matching(requests.select("job_id"))
    closed_jobs = stage(jobs.where(F.col("status") != RUNNING).select("job_id"))
    completed_tasks = stage(
        ledger.task_table.matching(closed_jobs).where(F.col("status") == COMPLETED)
    )

    files = lake.files_of(completed_tasks.select(*TASK_KEY))
    index_entries = lake.index.table.matching(completed_tasks.select(*TASK_KEY))
    lines = stage(
        skew_join(
            lake.sightings(files),
            hint_shuffle_join(index_entries),
            ["object_key", *STORED_EXTRACTION_KEY],
        )
    )
    attempt_lines = skew_join(
        lines,
        hint_shuffle_join(explode_layouts(completed_tasks)),
        _ATTEMPT_KEY,
        "left_semi",
    )
    tasks_with_counts = completed_tasks.join(
        hint_shuffle_join(
            _count_per_task(attempt_lines.select(*TASK_KEY, "pos").distinct(), "found")
        ),
        TASK_KEY,
        "left",
    )
    intact_tasks = stage(
        tasks_with_counts.where("zeroifnull(found) >= inserted_count").select(*TASK_KEY)
    )

    current_lines = skew_join(
        attempt_lines, hint_shuffle_join(intact_tasks), TASK_KEY, "left_semi"
    )
    retained_lines = stage(
        _keep_first_occurrences(current_lines, lake, ledger)
        if only_new
        else _deduplicate_lines(current_lines)
    )
    eligible_lines = skew_join(
        lines, hint_shuffle_join(intact_tasks), TASK_KEY, "left_semi"
    )
    lines_to_delete = stage(
        skew_join(
            eligible_lines,
            hint_shuffle_join(retained_lines),
            LINE_LOCATION_COLUMNS,
            "left_anti",
        )
    )
    removed_counts = _count_per_task(lines_to_delete, "rows_removed")
    if only_new and not lines_to_delete.isEmpty():
        ledger.recount(
            removed_counts.join(
                hint_shuffle_join(_count_per_task(retained_lines, "inserted_count")),
                TASK_KEY,
                "left",
            ).fillna(0)
        )
    lake.drop_places(files, lines_to_delete)

    tasks = ledger.task_table.matching(closed_jobs).select(
        *TASK_KEY, "status", *COUNT_TO_TOTAL_COLUMN
    )
    reconciled_tasks = intact_tasks.withColumn("settled", F.lit(True))
    report = tasks.join(hint_shuffle_join(removed_counts), TASK_KEY, "left").join(
        hint_shuffle_join(reconciled_tasks), TASK_KEY, "left"
    )
    return report.fillna({"rows_removed": 0, "settled": False})


def _count_per_task(lines: DataFrame, count_column: str) -> DataFrame:
    return lines.groupBy(*TASK_KEY).agg(F.count("*").alias(count_column))


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return first_per_key(lines, [*TASK_KEY, "pos"], ["object_key"])


def _keep_first_occurrences(
    lines: DataFrame, lake: RawLake, ledger: Ledger
) -> DataFrame:
    """Keep the lines that are their post's first occurrence in the lake, using the bucketed key index to prune files."""
    post_keys = lines.select(*POST_KEY).distinct()
    occurrences = stage(
        skew_join(
            lake.sightings(get_lake_key_index(lake).files_with(post_keys)),
            hint_shuffle_join(post_keys),
            POST_KEY,
            "left_semi",
        )
    )
    provisional_extractions = _find_provisional_extractions(
        occurrences.select(*STORED_EXTRACTION_KEY).distinct(), lake, ledger
    )
    committed_occurrences = skew_join(
        occurrences,
        hint_shuffle_join(provisional_extractions),
        STORED_EXTRACTION_KEY,
        "left_anti",
    )
    candidates = committed_occurrences.unionByName(lines.select(*occurrences.columns))
    first_occurrences = first_per_key(
        candidates, POST_KEY, [*OCCURRENCE_ORDER, "object_key"]
    )
    return skew_join(
        lines, hint_shuffle_join(first_occurrences), LINE_LOCATION_COLUMNS, "left_semi"
    )


def _find_provisional_extractions(
    extractions: DataFrame, lake: RawLake, ledger: Ledger
) -> DataFrame:
    """Return the extractions that a restart may still roll back, which cannot serve as a post's retained copy."""
    indexed_attempts = stage(
        lake.index.table.matching(extractions).select(*_ATTEMPT_KEY).distinct()
    )
    tasks = explode_layouts(ledger.task_table.matching(indexed_attempts))
    tracked_attempts = skew_join(
        indexed_attempts, hint_shuffle_join(tasks), TASK_KEY, "left_semi"
    )
    return skew_join(
        tracked_attempts,
        hint_shuffle_join(tasks.where(F.col("status") == COMPLETED)),
        _ATTEMPT_KEY,
        "left_anti",
    )
