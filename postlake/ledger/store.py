"""Ledger storage. Operations take DataFrames of jobs or tasks in bulk and append the changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.ledger.events import (
    JOB_KINDS,
    TASK_KINDS,
    compute_job_changes,
    rejected_events,
    compute_task_changes,
)
from postlake.ledger.outcomes import compute_job_outcomes, task_aggregates
from postlake.operators.joins import hint_shuffle_join
from postlake.schemas import (
    COMPLETED,
    RUNNING,
    SOURCES,
    TABLE_SCHEMAS,
    TASK_KEY,
    COUNT_TO_TOTAL_COLUMN,
)
from postlake.storage.stored_table import StoredTable

JOB_FIELDS = TABLE_SCHEMAS["extraction_jobs"] | {"last_seq": "bigint"}
TASK_FIELDS = TABLE_SCHEMAS["extraction_job_tasks"] | {
    "last_seq": "bigint",
    "starts": "int",
}


class Ledger:
    """The job, task and rejected-event tables stored under one root folder.

    Collectors may write concurrently as long as each writes only its own jobs. Readers see all committed writes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.job_table = StoredTable(
            spark, f"{root}/extraction_jobs", JOB_FIELDS, ["job_id"], find_by=["job_id"]
        )
        self.task_table = StoredTable(
            spark,
            f"{root}/extraction_job_tasks",
            TASK_FIELDS,
            TASK_KEY,
            find_by=["job_id"],
        )
        self.rejected_table = StoredTable(
            spark, f"{root}/rejected_events", TABLE_SCHEMAS["ledger_events"], ["seq"]
        )

    def setup(self) -> None:
        """Create missing tables and add missing columns. This is idempotent and never modifies existing rows."""
        self.job_table.ensure_schema()
        self.task_table.ensure_schema()

    def jobs(self) -> DataFrame:
        return self.job_table.read().drop("last_seq")

    def tasks(self) -> DataFrame:
        """Return each task's latest attempt. ``extraction_name`` is null in rows that predate the column."""
        return self.task_table.read().drop("last_seq", "starts")

    def unfinished(self, tasks: DataFrame) -> DataFrame:
        """Return the given tasks that are not marked as completed in the ledger."""
        completed_tasks = self.task_table.matching(tasks).where(
            f"status = '{COMPLETED}'"
        )
        return tasks.join(hint_shuffle_join(completed_tasks), TASK_KEY, "left_anti")

    def start_jobs(self, jobs: DataFrame) -> None:
        """Upsert jobs as running, with their ``total_keywords`` and ``per_keyword_limit``. Reopened jobs keep their start time."""
        existing = self.job_table.matching(jobs).select(
            "job_id", "started_at", "last_seq"
        )
        started_jobs = jobs.join(existing, "job_id", "left").withColumns(
            {
                "status": F.lit(RUNNING),
                "started_at": F.coalesce("started_at", F.current_timestamp()),
                **dict.fromkeys(COUNT_TO_TOTAL_COLUMN.values(), F.lit(0)),
            }
        )
        self.job_table.upsert(started_jobs)

    def start_tasks(self, tasks: DataFrame) -> DataFrame:
        """Upsert tasks as running, with their ``extraction_name``, and return the upserted rows.

        Restarting a task resets its counts, end time and error, and increments ``starts``.
        """
        existing = self.task_table.matching(tasks).selectExpr(
            *TASK_KEY, "last_seq", "coalesce(starts, 1) AS starts"
        )
        started_tasks = tasks.select(*TASK_KEY, "extraction_name").join(
            hint_shuffle_join(existing), TASK_KEY, "left"
        )
        start_values = {
            "status": F.lit(RUNNING),
            "started_at": F.current_timestamp(),
            "starts": F.expr("zeroifnull(starts) + 1"),
            **dict.fromkeys(COUNT_TO_TOTAL_COLUMN, F.lit(0)),
        }
        return self.task_table.upsert(started_tasks.withColumns(start_values))

    def finish_tasks(
        self, results: DataFrame, running_tasks: DataFrame | None = None
    ) -> DataFrame:
        """Update each task with its result's status, counts and error, and return the updated rows.

        Results for unknown tasks are ignored. Pass ``running_tasks`` to avoid reading them from the task table.
        """
        result_cols = ["status", *COUNT_TO_TOTAL_COLUMN, "error_message"]
        running_tasks = (
            self.task_table.around(results) if running_tasks is None else running_tasks
        )
        finished_tasks = running_tasks.drop(*result_cols).join(
            hint_shuffle_join(results.select(*TASK_KEY, *result_cols)), TASK_KEY
        )
        return self.task_table.upsert(
            finished_tasks.withColumn("finished_at", F.current_timestamp())
        )

    def close_open_jobs(
        self,
        job_ids: DataFrame | None = None,
        tasks_per_keyword: int = len(SOURCES),
        tasks: DataFrame | None = None,
    ) -> DataFrame:
        """Close running jobs based on their tasks, optionally limited to ``job_ids``, and return the closed jobs.

        Pass all of the jobs' task rows as ``tasks`` to avoid reading them from the task table.
        """
        jobs = (
            self.job_table.read()
            if job_ids is None
            else self.job_table.matching(job_ids)
        )
        running_jobs = jobs.where(f"status = '{RUNNING}'")
        closed_jobs = compute_job_outcomes(
            running_jobs,
            self.task_table.around(running_jobs) if tasks is None else tasks,
            tasks_per_keyword,
        )
        self.job_table.upsert(closed_jobs)
        return closed_jobs.drop("last_seq")

    def recount(self, inserted_counts: DataFrame) -> None:
        """Update the given tasks' ``inserted_count``, then recompute their ``duplicate_count`` and job totals."""
        counts = inserted_counts.select(*TASK_KEY, "inserted_count")
        job_ids = inserted_counts.select("job_id").distinct()
        tasks = (
            self.task_table.around(counts)
            .drop("inserted_count")
            .join(hint_shuffle_join(counts), TASK_KEY)
        )
        self.task_table.upsert(
            tasks.withColumn(
                "duplicate_count", F.expr("fetched_count - inserted_count")
            )
        )
        totals = (
            self.task_table.matching(job_ids).groupBy("job_id").agg(*task_aggregates())
        )
        self.job_table.upsert(
            self.job_table.around(job_ids)
            .drop(*COUNT_TO_TOTAL_COLUMN.values())
            .join(totals, "job_id")
        )

    def merge_task_events(self, events: DataFrame) -> DataFrame:
        """Merge task start and finish events. Rejected events are persisted and returned."""
        self.task_table.upsert(
            compute_task_changes(self.task_table.around(events), events)
        )
        return self.rejected_table.upsert(rejected_events(events, *TASK_KINDS))

    def merge_job_events(self, events: DataFrame) -> DataFrame:
        """Merge job start and finish events. Rejected events are persisted and returned."""
        self.job_table.upsert(
            compute_job_changes(self.job_table.around(events), events)
        )
        return self.rejected_table.upsert(rejected_events(events, *JOB_KINDS))

    def purge(self, requests: DataFrame, erase: bool = False) -> None:
        """Delete the requested ``job_id``s. Tasks are deleted before jobs, so an interruption leaves no orphan tasks.

        With ``erase``, the rows are also physically removed from the tables' older data files. No query
        may still be reading those files.
        """
        job_ids = requests.select("job_id").distinct()
        for table in filter(
            StoredTable.exists, (self.rejected_table, self.task_table, self.job_table)
        ):
            table.delete(job_ids)
            if erase:
                table.erase(job_ids)
