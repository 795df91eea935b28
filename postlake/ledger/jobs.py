"""Spark jobs that maintain and audit the ledger, using the tables in a data folder as input.

Jobs that modify the ledger write to the ledger in their output folder. Any required table that is
missing there is first initialized from its copy in the data folder.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from postlake.ledger import audit, reliability
from postlake.ledger.store import Ledger
from postlake.schemas import COUNT_TO_TOTAL_COLUMN
from postlake.storage.workspace import resolve_output_folder
from postlake.tables import read_table

logger = logging.getLogger(__name__)

_JOBS = "extraction_jobs"
_TASKS = "extraction_job_tasks"


def _open_ledger(
    spark: SparkSession, data_dir: str, output: str | None, *required_tables: str
) -> Ledger:
    ledger = Ledger(spark, f"{resolve_output_folder(spark, output)}/ledger")
    tables = {_JOBS: ledger.job_table, _TASKS: ledger.task_table}
    for name in required_tables:
        if not tables[name].exists():
            tables[name].replace(read_table(spark, data_dir, name))
    return ledger


def ledger_merge_tasks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge task start, restart and finish events into the task table and return the updated table."""
    ledger = _open_ledger(spark, data_dir, output, _TASKS)
    rejected = ledger.merge_task_events(read_table(spark, data_dir, "ledger_events"))
    logger.info("Rejected %d task events.", rejected.count())
    return ledger.tasks()


def ledger_merge_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge job start and finish events into the job table and return the updated table."""
    ledger = _open_ledger(spark, data_dir, output, _JOBS)
    rejected = ledger.merge_job_events(read_table(spark, data_dir, "ledger_events"))
    logger.info("Rejected %d job events.", rejected.count())
    return ledger.jobs()


def ledger_close_open_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Close the jobs left running by an interrupted collector and return their outcomes."""
    closed_jobs = _open_ledger(spark, data_dir, output, _JOBS, _TASKS).close_open_jobs()
    count_cols = ["completed_tasks", "other_tasks", *COUNT_TO_TOTAL_COLUMN.values()]
    return closed_jobs.select(
        "job_id", "status", "finished_at", *count_cols, "error_message"
    )


def ledger_purge_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None, erase: bool = False
) -> DataFrame:
    """Delete the requested jobs and their tasks, and return an inventory of the remaining jobs.

    With ``erase``, the rows are also physically removed from the tables' older data files.
    """
    ledger = _open_ledger(spark, data_dir, output, _JOBS, _TASKS)
    ledger.purge(read_table(spark, data_dir, "purge_requests"), erase)
    return audit.build_job_inventory(ledger.jobs(), ledger.tasks())


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows that fail referential integrity or consistency checks."""
    return audit.audit_tables(
        read_table(spark, data_dir, _JOBS), read_table(spark, data_dir, _TASKS)
    )


def ledger_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows that violate a unique key or not-null constraint."""
    return audit.check_constraints(
        read_table(spark, data_dir, _JOBS), read_table(spark, data_dir, _TASKS)
    )


def ledger_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming ledger events that are duplicated, incomplete, or reference unknown jobs or tasks."""
    return audit.audit_events(
        *(
            read_table(spark, data_dir, name)
            for name in ("ledger_events", _JOBS, _TASKS)
        )
    )


def source_reliability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates, fetched counts and task durations per source and day, per source, and overall."""
    return reliability.compute_reliability_rollup(read_table(spark, data_dir, _TASKS))


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which a source kept failing, and when it came back."""
    return reliability.detect_outages(read_table(spark, data_dir, _TASKS))


def task_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks that never completed, and whether a later run completed the same search."""
    return reliability.build_retry_plan(
        read_table(spark, data_dir, _JOBS), read_table(spark, data_dir, _TASKS)
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coverage gaps where posts were probably missed between consecutive searches for a keyword."""
    return reliability.find_coverage_gaps(
        *(read_table(spark, data_dir, name) for name in (_JOBS, _TASKS, "lake_posts"))
    )
