"""Ledger integrity checks for constraints that a database would enforce but file-based tables cannot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.ledger.events import MISSING_FIELD_CONDITION
from postlake.ledger.outcomes import task_aggregates
from postlake.operators.joins import skew_join
from postlake.schemas import (
    COMPLETED,
    RUNNING,
    TABLE_SCHEMAS,
    TASK_KEY,
    COUNT_TO_TOTAL_COLUMN,
)

NULLABLE_COLUMNS = ("extraction_name", "finished_at", "error_message")

TASK_RULES = {
    "orphan_task": "job_status IS NULL",
    "no_extraction_name": "extraction_name IS NULL",
    "left_running": f"status = '{RUNNING}' AND job_status <> '{RUNNING}'",
    "ends_before_start": "finished_at < started_at",
}

CLOSED_JOB_RULES = {
    "totals_differ": " OR ".join(
        f"reported.{total} <> zeroifnull({total})"
        for total in COUNT_TO_TOTAL_COLUMN.values()
    ),
    "hidden_failure": f"status = '{COMPLETED}' AND other_tasks > 0",
}

EVENT_RULES = {
    "redelivered": "count > 1",
    "missing_field": "lacks_field",
    "repeated_job": "kind = 'job_start' AND job_known",
    "unknown_job": "kind <> 'job_start' AND NOT job_known",
    "unknown_task": "kind = 'task_finish' AND source IS NOT NULL AND keyword IS NOT NULL AND NOT task_known",
}


def _explode_violated_rules(rules: dict[str, str]) -> str:
    """Build a SQL expression that emits one ``rule`` row for each rule whose violation condition is true."""
    checks = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return f"explode(array_compact(array({checks}))) AS rule"


def audit_tables(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one row per ledger row and violated rule. Job-level violations have an empty source and keyword."""
    tasks_with_job_status = skew_join(
        tasks, jobs.selectExpr("job_id", "status AS job_status"), ["job_id"], "left"
    )
    closed_jobs = jobs.where(f"status <> '{RUNNING}'").select(
        "job_id", "status", F.struct(*COUNT_TO_TOTAL_COLUMN.values()).alias("reported")
    )
    jobs_with_task_totals = closed_jobs.join(
        tasks.groupBy("job_id").agg(*task_aggregates()), "job_id", "left"
    )
    return tasks_with_job_status.selectExpr(
        *TASK_KEY, _explode_violated_rules(TASK_RULES)
    ).unionByName(
        jobs_with_task_totals.selectExpr(
            "job_id",
            "'' AS source",
            "'' AS keyword",
            _explode_violated_rules(CLOSED_JOB_RULES),
        )
    )


def check_constraints(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count the rows that violate each table's unique key and NOT NULL constraints."""
    return _count_violations("extraction_jobs", jobs, ["job_id"]).union(
        _count_violations("extraction_job_tasks", tasks, TASK_KEY)
    )


def _count_violations(
    table_name: str, df: DataFrame, key_columns: list[str]
) -> DataFrame:
    required_columns = [
        name for name in TABLE_SCHEMAS[table_name] if name not in NULLABLE_COLUMNS
    ]
    counts_per_key = df.groupBy(*key_columns).agg(
        F.count("*").alias("copies"),
        *(
            F.expr(f"count_if({name} IS NULL) AS {name}_not_null")
            for name in required_columns
        ),
    )
    constraints = ["unique_key", *(f"{name}_not_null" for name in required_columns)]
    return (
        counts_per_key.withColumns(
            {"table_name": F.lit(table_name), "unique_key": F.expr("copies - 1")}
        )
        .groupBy("table_name")
        .agg(
            F.sum("copies").alias("checked_rows"),
            *(F.sum(name).alias(name) for name in constraints),
        )
        .unpivot(
            ["table_name", "checked_rows"], constraints, "constraint_name", "violations"
        )
    )


def audit_events(events: DataFrame, jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one row per distinct incoming event and violated rule."""
    distinct_events = events.groupBy(
        "seq", "kind", *TASK_KEY, F.expr(MISSING_FIELD_CONDITION).alias("lacks_field")
    ).count()
    distinct_events = _with_key_exists_flag(
        distinct_events,
        jobs,
        events.where("kind = 'job_start'"),
        ["job_id"],
        "job_known",
    )
    distinct_events = _with_key_exists_flag(
        distinct_events,
        tasks,
        events.where("kind = 'task_start'"),
        TASK_KEY,
        "task_known",
    )
    return distinct_events.selectExpr(
        "seq", _explode_violated_rules(EVENT_RULES), "kind", "job_id"
    )


def _with_key_exists_flag(
    events: DataFrame,
    existing_rows: DataFrame,
    start_events: DataFrame,
    key_columns: list[str],
    flag_column: str,
) -> DataFrame:
    """Add a flag for whether each event's key is in ``existing_rows`` or was created by an earlier start event."""
    all_keys = existing_rows.select(*key_columns).unionByName(
        start_events.select(*key_columns, "seq"), allowMissingColumns=True
    )
    known_keys = all_keys.groupBy(*key_columns).agg(
        F.expr("bool_or(seq IS NULL) AS is_stored"), F.min("seq").alias("first_seq")
    )
    is_known = F.expr("coalesce(is_stored OR first_seq < seq, false)")
    return (
        skew_join(events, known_keys, key_columns, "left")
        .withColumn(flag_column, is_known)
        .drop("is_stored", "first_seq")
    )


def build_job_inventory(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the status (null for orphaned tasks), task count and inserted count for each job ID in either table."""
    task_totals = tasks.groupBy("job_id").agg(
        F.count("*").alias("task_count"),
        F.sum("inserted_count").alias("inserted_count"),
    )
    return (
        jobs.selectExpr("job_id", "status AS job_status")
        .join(task_totals, "job_id", "full")
        .fillna(0)
    )
