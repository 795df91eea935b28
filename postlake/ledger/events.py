"""Merge start and finish events into ledger rows.

Events are applied in ``seq`` order, never by the writer's timestamp. At most one start and one finish
per key affect the result, so events are aggregated to those two before joining with the table. Each row
stores the last applied sequence number in ``last_seq``, which makes replaying events idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.schemas import RUNNING, TASK_KEY, COUNT_TO_TOTAL_COLUMN

TASK_KINDS = ("task_start", "task_finish")
JOB_KINDS = ("job_start", "job_finish")

MISSING_FIELD_CONDITION = """(
    (kind IN ('task_start', 'task_finish') AND (source IS NULL OR keyword IS NULL))
    OR (kind = 'job_start' AND (total_keywords IS NULL OR per_keyword_limit IS NULL))
    OR (kind IN ('task_finish', 'job_finish')
        AND (status IS NULL OR fetched_count IS NULL OR inserted_count IS NULL OR duplicate_count IS NULL))
)"""

_FINISH_STRUCT = (
    f"struct(seq, event_at, status, {', '.join(COUNT_TO_TOTAL_COLUMN)}, error_message)"
)


def filter_valid_events(events: DataFrame, *kinds: str) -> DataFrame:
    return events.where(F.col("kind").isin(*kinds)).where(
        f"NOT {MISSING_FIELD_CONDITION}"
    )


def rejected_events(events: DataFrame, *kinds: str) -> DataFrame:
    """Return events of the given kinds that are missing a required field, deduplicated by ``seq``."""
    return (
        events.where(F.col("kind").isin(*kinds))
        .where(MISSING_FIELD_CONDITION)
        .dropDuplicates(["seq"])
    )


def compute_task_changes(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Return the task rows that the events insert or update.

    A start event inserts or resets its row. The latest finish event is applied if the row exists at
    that point and there is no later start.
    """
    events_by_task = (
        filter_valid_events(events, *TASK_KINDS)
        .groupBy(*TASK_KEY)
        .agg(
            F.expr(
                "max(struct(seq, event_at, extraction_name)) FILTER (WHERE kind = 'task_start') AS start"
            ),
            F.expr(
                f"max({_FINISH_STRUCT}) FILTER (WHERE kind = 'task_finish') AS finish"
            ),
        )
    )
    start_condition = "start IS NOT NULL AND (last_seq IS NULL OR start.seq > last_seq)"
    count_mapping = {name: name for name in COUNT_TO_TOTAL_COLUMN}
    return _apply_events(
        events_by_task.join(tasks, TASK_KEY, "left"),
        start_condition,
        ["extraction_name"],
        count_mapping,
    )


def compute_job_changes(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the job rows that the events insert or update.

    Only the first start event of a new job is applied. The latest finish event is applied if the job
    exists at that point.
    """
    events_by_job = (
        filter_valid_events(events, *JOB_KINDS)
        .groupBy("job_id")
        .agg(
            F.expr(
                "min(struct(seq, event_at, total_keywords, per_keyword_limit))"
                " FILTER (WHERE kind = 'job_start') AS start"
            ),
            F.expr(
                f"max({_FINISH_STRUCT}) FILTER (WHERE kind = 'job_finish') AS finish"
            ),
        )
    )
    start_condition = "start IS NOT NULL AND status IS NULL"
    start_cols = ["total_keywords", "per_keyword_limit"]
    return _apply_events(
        events_by_job.join(jobs, "job_id", "left"),
        start_condition,
        start_cols,
        COUNT_TO_TOTAL_COLUMN,
    )


def _apply_events(
    df: DataFrame,
    start_condition: str,
    start_cols: list[str],
    count_mapping: dict[str, str],
) -> DataFrame:
    """Apply each row's ``start`` event where ``start_condition`` holds, then its ``finish`` event if that is later."""
    finish_condition = """
        CASE WHEN finish IS NULL THEN false
             WHEN started THEN finish.seq > start.seq
             ELSE status IS NOT NULL AND (last_seq IS NULL OR finish.seq > last_seq) END"""
    updates = {
        **{name: f"if(started, start.{name}, {name})" for name in start_cols},
        "started_at": "if(started, start.event_at, started_at)",
        "status": f"if(finished, finish.status, '{RUNNING}')",
        **{
            table_col: f"if(finished, finish.{event_col}, 0)"
            for event_col, table_col in count_mapping.items()
        },
        "finished_at": "if(finished, finish.event_at, NULL)",
        "error_message": "if(finished, finish.error_message, NULL)",
        "last_seq": "if(finished, finish.seq, start.seq)",
    }
    flagged = df.withColumn("started", F.expr(start_condition)).withColumn(
        "finished", F.expr(finish_condition)
    )
    return flagged.where("started OR finished").withColumns(
        {name: F.expr(sql) for name, sql in updates.items()}
    )
