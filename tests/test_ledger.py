"""Tests for ledger updates and the reports built on the ledger."""

import random

import pytest

from postlake.ledger.audit import check_constraints
from postlake.ledger.outcomes import JOB_FAILURE_MESSAGE
from postlake.ledger.reliability import (
    detect_outages,
    compute_reliability_rollup,
    build_retry_plan,
)
from postlake.ledger.store import Ledger
from postlake.schemas import TABLE_SCHEMAS, TASK_KEY, COUNT_TO_TOTAL_COLUMN
from postlake.storage.stored_table import StoredTable
from tests.helpers import (
    assert_same_rows,
    at,
    make_records,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def ledger(spark, folder):
    return Ledger(spark, folder)


def make_tasks(spark, *rows):
    return table(spark, "extraction_job_tasks", rows)


def generate_random_events():
    choose = random.Random(6).choice
    rows = [
        {
            "kind": choose(
                ["job_start", "job_finish", "task_start", "task_finish", "task_finish"]
            ),
            "event_at": at(minutes=choose(range(9))),
            "job_id": f"j{choose(range(25))}",
            "keyword": choose(["a", "a", "A", None]),
            "extraction_name": choose([f"e{seq}", None]),
            "status": choose(["completed", "completed", "failed", None]),
            "total_keywords": choose([1, 2, 3, None]),
            "fetched_count": choose([0, 3, 7, None]),
            "error_message": choose([None, "", "timed out"]),
        }
        for seq in range(240)
    ]
    return make_records("ledger_events", rows)


def apply_events_sequentially(events):
    """Apply events one at a time and return the job rows, task rows and rejected sequence numbers."""
    jobs, tasks, rejected = {}, {}, []
    for event in events:
        entity, action = event["kind"].split("_")
        rows, key_columns = (jobs, ["job_id"]) if entity == "job" else (tasks, TASK_KEY)
        count_columns = (
            COUNT_TO_TOTAL_COLUMN
            if entity == "job"
            else {name: name for name in COUNT_TO_TOTAL_COLUMN}
        )
        required = {
            "finish": ["status", *count_columns],
            "start": ["total_keywords"] * (entity == "job"),
        }[action]
        key = tuple(event[name] for name in key_columns)
        if any(event[name] is None for name in key_columns + required):
            rejected.append((event["seq"],))
        elif action == "start" and (entity == "task" or key not in rows):
            initial = {
                "status": "running",
                "started_at": event["event_at"],
                "finished_at": None,
                "error_message": None,
            }
            rows[key] = event | initial | dict.fromkeys(count_columns.values(), 0)
        elif action == "finish" and key in rows:
            rows[key] |= {
                table_column: event[event_column]
                for event_column, table_column in count_columns.items()
            }
            rows[key] |= {
                "status": event["status"],
                "error_message": event["error_message"],
                "finished_at": event["event_at"],
            }
    return (
        [
            [row[name] for name in TABLE_SCHEMAS["extraction_jobs"]]
            for row in jobs.values()
        ],
        [
            [row[name] for name in TABLE_SCHEMAS["extraction_job_tasks"]]
            for row in tasks.values()
        ],
        rejected,
    )


@pytest.mark.parametrize(
    "batches",
    [[(0, 240), (0, 240)], [(0, 90), (90, 240), (0, 90)]],
    ids=["at once", "in parts"],
)
def test_merge_matches_sequential_writes_and_is_idempotent(spark, ledger, batches):
    events = generate_random_events()
    for start, end in batches:
        batch = table(
            spark, "ledger_events", events[start:end][::-1] + events[start:end:5]
        )
        ledger.merge_job_events(batch)
        ledger.merge_task_events(batch)
    jobs, tasks, rejected = apply_events_sequentially(events)
    assert_same_rows(collect_sorted_tuples(ledger.jobs()), jobs)
    assert_same_rows(collect_sorted_tuples(ledger.tasks()), tasks)
    assert collect_sorted_tuples(ledger.rejected_table.read(), "seq") == rejected


def test_missing_ledger_reads_as_empty_before_and_after_setup(ledger):
    for _ in range(2):
        assert (
            dict(ledger.tasks().dtypes) == TABLE_SCHEMAS["extraction_job_tasks"]
            and ledger.tasks().isEmpty()
        )
        assert (
            dict(ledger.jobs().dtypes) == TABLE_SCHEMAS["extraction_jobs"]
            and ledger.jobs().isEmpty()
        )
        ledger.setup()
    assert ledger.job_table.exists() and ledger.task_table.exists()


def test_setup_adds_missing_column_without_rewriting_rows(spark, ledger, folder):
    path = f"{folder}/extraction_job_tasks"
    old_rows = make_tasks(
        spark, {"keyword": "old", "error_message": "two\nlines"}
    ).drop("extraction_name")
    old_files = (
        StoredTable(spark, path, dict(old_rows.dtypes), TASK_KEY)
        .replace(old_rows)
        .inputFiles()
    )
    ledger.setup()
    assert (
        "extraction_name"
        in spark.read.option("mergeSchema", True).parquet(f"{path}/*").columns
    )
    assert ledger.tasks().inputFiles() == old_files
    ledger.task_table.upsert(make_tasks(spark, {"keyword": "new", "error_message": ""}))
    ledger.setup()
    assert collect_sorted_tuples(
        ledger.tasks(), "keyword", "extraction_name", "error_message"
    ) == [
        ("new", "e", ""),
        ("old", None, "two\nlines"),
    ]


def test_restart_resets_task_and_unmatched_finish_is_ignored(spark, ledger):
    ledger.start_tasks(make_tasks(spark, {}))
    ledger.finish_tasks(
        make_tasks(
            spark,
            {"status": "failed", "fetched_count": 7, "error_message": "no"},
            {"keyword": "other"},
        )
    )
    state_exprs = [
        "extraction_name",
        "status",
        "fetched_count",
        "error_message",
        "finished_at IS NULL",
        "starts",
    ]
    assert collect_sorted_tuples(ledger.task_table.read().selectExpr(*state_exprs)) == [
        ("e", "failed", 7, "no", False, 1)
    ]
    ledger.start_tasks(make_tasks(spark, {"extraction_name": "again"}))
    assert collect_sorted_tuples(ledger.task_table.read().selectExpr(*state_exprs)) == [
        ("again", "running", 0, None, True, 2)
    ]


def test_close_open_jobs_derives_status_from_tasks(spark, ledger):
    job_ids = ("whole", "one failed", "one missing", "no tasks")
    ledger.job_table.replace(
        table(
            spark,
            "extraction_jobs",
            [{}, *({"job_id": job_id, "status": "running"} for job_id in job_ids)],
        )
    )
    tasks = [
        {"job_id": job_id, "source": source, "fetched_count": 10}
        for job_id in job_ids[:3]
        for source in ("reddit", "bluesky")
    ]
    tasks += [
        {"job_id": "whole", "finished_at": at(hours=1)},
        {"job_id": "one failed", "status": "failed", "fetched_count": 7},
    ]
    ledger.task_table.replace(make_tasks(spark, *tasks))
    assert ledger.close_open_jobs().count() == 4
    assert collect_sorted_tuples(
        ledger.jobs(),
        "job_id",
        "status",
        "total_fetched",
        "finished_at",
        "error_message",
    ) == [
        ("j", "completed", 0, None, None),
        ("no tasks", "failed", 0, at(), JOB_FAILURE_MESSAGE),
        ("one failed", "failed", 20, at(), JOB_FAILURE_MESSAGE),
        ("one missing", "failed", 20, at(), JOB_FAILURE_MESSAGE),
        ("whole", "completed", 20, at(hours=1), None),
    ]
    assert ledger.close_open_jobs().isEmpty()


def test_interrupted_purge_leaves_no_orphaned_tasks(spark, ledger, monkeypatch):
    ledger.job_table.replace(
        table(spark, "extraction_jobs", [{"job_id": "gone"}, {"job_id": "kept"}])
    )
    ledger.task_table.replace(
        make_tasks(spark, {"job_id": "gone"}, {"job_id": "kept"}, {"job_id": "orphan"})
    )
    requests = table(
        spark,
        "purge_requests",
        [{"job_id": job_id} for job_id in ("gone", "gone", "orphan", "unknown")],
    )

    def interrupt(rows):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ledger.job_table, "delete", interrupt)
        ledger.purge(requests)
    assert (
        collect_sorted_tuples(ledger.tasks(), "job_id") == [("kept",)]
        and ledger.jobs().count() == 2
    )
    ledger.purge(requests, erase=True)
    assert (
        collect_sorted_tuples(ledger.tasks(), "job_id")
        == collect_sorted_tuples(ledger.jobs(), "job_id")
        == [("kept",)]
    )
    on_disk = spark.read.parquet(
        ledger.task_table.path, ledger.job_table.path, recursiveFileLookup=True
    )
    assert set(collect_sorted_tuples(on_disk, "job_id", "started_at")) == {
        ("kept", at())
    }


def test_check_constraints_counts_duplicate_keys_and_nulls(spark):
    jobs = table(spark, "extraction_jobs", [{"status": None}, {"job_id": "sound"}])
    report = check_constraints(
        jobs, make_tasks(spark, {}, {}, {"extraction_name": None}, {"keyword": None})
    )
    assert collect_sorted_tuples(report.where("violations > 0")) == [
        ("extraction_job_tasks", 4, "keyword_not_null", 1),
        ("extraction_job_tasks", 4, "unique_key", 2),
        ("extraction_jobs", 2, "status_not_null", 1),
    ]


def test_outage_detection_ignores_running_tasks(spark):
    statuses = {"f": "failed", "c": "completed", "r": "running"}
    rows = [
        {
            "job_id": f"j{n // 2}",
            "keyword": str(n),
            "started_at": at(minutes=n),
            "status": statuses[code],
        }
        for n, code in enumerate("ffcfrffcfff")
    ]
    assert collect_sorted_tuples(detect_outages(make_tasks(spark, *rows))) == [
        ("x", 1, at(minutes=3), at(minutes=6), 3, 3, at(minutes=7)),
        ("x", 2, at(minutes=8), at(minutes=10), 3, 2, None),
    ]


def test_percentiles_exclude_null_and_negative_durations(spark):
    end_times = [None, at(seconds=-1), *(at(seconds=n + 0.5) for n in range(1, 21))]
    rollup = compute_reliability_rollup(
        make_tasks(
            spark, *({"status": "running", "finished_at": end} for end in end_times)
        )
    )
    assert (
        collect_sorted_tuples(
            rollup, "tasks", "failure_rate", "p50_seconds", "p95_seconds"
        )
        == [(22, None, 10.5, 19.5)] * 3
    )


def test_only_strictly_later_success_marks_task_recovered(spark):
    tasks = make_tasks(
        spark,
        {"status": "running"},
        {"job_id": "same time", "source": "reddit"},
        {"job_id": "later", "started_at": at(hours=2)},
        {"job_id": "sooner", "started_at": at(hours=1)},
    )
    retry_plan = build_retry_plan(table(spark, "extraction_jobs", [{}]), tasks)
    assert collect_sorted_tuples(
        retry_plan, "source", "reason", "recovered_at", "retry"
    ) == [
        ("bluesky", "not_started", None, True),
        ("reddit", "not_started", None, True),
        ("x", "running", at(hours=1), False),
    ]
