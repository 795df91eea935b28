"""Derive each job's totals and final status from its tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.operators.joins import skew_join
from postlake.schemas import COMPLETED, FAILED, SOURCES, COUNT_TO_TOTAL_COLUMN

# Error message stored on a failed job (Portuguese for "One or more tasks failed").
JOB_FAILURE_MESSAGE = "Uma ou mais tasks falharam."


def task_aggregates() -> list[Column]:
    """Return aggregate expressions over a job's tasks. Only completed tasks contribute to the totals."""
    is_completed = f"status = '{COMPLETED}'"
    return [
        F.expr(f"count_if({is_completed}) AS completed_tasks"),
        F.expr(f"count_if(NOT {is_completed}) AS other_tasks"),
        *(
            F.expr(f"sum(if({is_completed}, {count}, 0)) AS {total}")
            for count, total in COUNT_TO_TOTAL_COLUMN.items()
        ),
    ]


def compute_job_outcomes(
    jobs: DataFrame, tasks: DataFrame, tasks_per_keyword: int = len(SOURCES)
) -> DataFrame:
    """Return the jobs with their final status and totals, plus ``completed_tasks`` and ``other_tasks``.

    A job is completed only if it has tasks, all of them completed, and the task count suggests that none
    is missing. ``finished_at`` is the latest of the job's start time and its tasks' start and finish times.
    """
    job_tasks = skew_join(tasks, jobs.select("job_id"), ["job_id"], "left_semi")
    task_stats = job_tasks.groupBy("job_id").agg(
        *task_aggregates(),
        F.count_distinct("keyword").alias("keywords"),
        F.max(F.greatest("started_at", "finished_at")).alias("last_activity"),
    )
    all_completed = f"other_tasks = 0 AND completed_tasks > 0 AND completed_tasks >= {tasks_per_keyword} * keywords"
    count_cols = [
        "completed_tasks",
        "other_tasks",
        "keywords",
        *COUNT_TO_TOTAL_COLUMN.values(),
    ]
    return (
        jobs.drop(*COUNT_TO_TOTAL_COLUMN.values())
        .join(task_stats, "job_id", "left")
        .fillna(0, count_cols)
        .withColumns(
            {
                "status": F.expr(f"if({all_completed}, '{COMPLETED}', '{FAILED}')"),
                "finished_at": F.greatest("started_at", "last_activity"),
                "error_message": F.when(~F.expr(all_completed), JOB_FAILURE_MESSAGE),
            }
        )
        .drop("keywords", "last_activity")
    )
