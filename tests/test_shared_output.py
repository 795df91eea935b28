"""Tests for concurrent collectors sharing an output folder, storage failures, and runs that store only new posts."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest

from postlake.lake.raw import RawLake
from postlake.ledger.store import Ledger
from postlake.plans import jobs
from postlake.plans.collection import CollectionPipeline, run_collection
from postlake.schemas import POST_KEY, OCCURRENCE_ORDER, TASK_KEY, COUNT_TO_TOTAL_COLUMN
from postlake.storage.files import FileStore
from tests.captures import bluesky_response, reddit_response, x_page
from tests.helpers import assert_same_rows, at, table, collect_sorted_tuples


def make_job_inputs(spark, job_id):
    return table(spark, "run_settings", [{"job_id": job_id}]), table(
        spark, "keyword_lines", [{"line_text": "k"}]
    )


def captures(spark, job_id, cards=(1, 2), **overrides):
    payloads = {
        "reddit": reddit_response({"id": "a"}, {"id": "a"}),
        "bluesky": bluesky_response(),
        "x": x_page(*cards),
    }
    rows = [
        {
            "extraction_name": f"{job_id}-{source}",
            "source": source,
            "payload": payloads[source],
        }
        for source in payloads
    ]
    return table(
        spark, "responses", [row | overrides | {"job_id": job_id} for row in rows]
    )


def assert_all_stored(spark, folder, job_ids):
    ledger = Ledger(spark, f"{folder}/ledger")
    assert collect_sorted_tuples(
        ledger.jobs(), "job_id", "status", "total_inserted"
    ) == [(job, "completed", 4) for job in job_ids]
    assert collect_sorted_tuples(ledger.tasks(), "job_id", "status") == sorted(
        [(job, "completed") for job in job_ids] * 3
    )
    stored = collect_sorted_tuples(
        RawLake(spark, folder).lines(), "origin.extraction_name", "origin.pos"
    )
    assert stored == [
        (f"{job}-{source}", pos)
        for job in job_ids
        for source in ("reddit", "x")
        for pos in (1, 2)
    ]


def test_concurrent_collectors_persist_all_jobs_tasks_lines_and_summaries(
    spark, any_store, folder
):
    def run_job(job_id, layout):
        return run_collection(
            *make_job_inputs(spark, job_id),
            captures(spark, job_id),
            any_store,
            layout=layout,
        )

    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(run_job, "abcd", ["bulk", "bulk", "bulk", "named"]))
            == [0] * 4
        )
    assert_all_stored(spark, folder, "abcd")
    assert len([*Path(folder, "summaries").iterdir()]) == 4 and not [
        *Path(folder).glob("_draft*")
    ]


def test_run_during_another_runs_ledger_write_loses_no_updates(
    spark, folder, monkeypatch
):
    slow_pipeline = CollectionPipeline(*make_job_inputs(spark, "a"), folder)
    original_save = slow_pipeline.ledger.task_table._save

    def save_after_other_run(rows, path):
        monkeypatch.undo()
        assert (
            run_collection(*make_job_inputs(spark, "b"), captures(spark, "b"), folder)
            == 0
        )
        assert collect_sorted_tuples(
            slow_pipeline.ledger.jobs(), "job_id", "status"
        ) == [("a", "running"), ("b", "completed")]
        original_save(rows, path)

    monkeypatch.setattr(slow_pipeline.ledger.task_table, "_save", save_after_other_run)
    slow_pipeline.ingest(captures(spark, "a"))
    assert_all_stored(spark, folder, "ab")


def test_unwritable_lake_fails_tasks_and_rerun_recovers(spark, folder):
    Path(folder, "raw").write_text("a file in the lake's place")
    responses = captures(spark, "a")
    assert (
        run_collection(
            *make_job_inputs(spark, "a"), responses.where("source <> 'x'"), folder
        )
        == 1
    )
    ledger = Ledger(spark, f"{folder}/ledger")
    assert collect_sorted_tuples(ledger.jobs(), "status", "total_fetched") == [
        ("failed", 0)
    ]
    outcome_exprs = [
        "source",
        "status",
        "fetched_count",
        "inserted_count",
        "error_message LIKE '%/raw/source=%'",
    ]
    assert collect_sorted_tuples(ledger.tasks().selectExpr(*outcome_exprs)) == [
        ("bluesky", "failed", 0, 0, True),
        ("reddit", "failed", 2, 0, True),
        ("x", "failed", 0, 0, False),
    ]
    Path(folder, "raw").unlink()
    assert run_collection(*make_job_inputs(spark, "a"), responses, folder) == 0
    assert_all_stored(spark, folder, "a")


def test_partial_write_failure_rolls_back_lines_of_failed_tasks(spark, folder):
    class FlakyStore(FileStore):
        def place(self, key, staged):
            if "source=x" in key:
                raise OSError("connection lost")
            super().place(key, staged)

    pipeline = CollectionPipeline(
        *make_job_inputs(spark, "a"), folder, storage=FlakyStore
    )
    pipeline.ingest(captures(spark, "a"))
    report = collect_sorted_tuples(
        pipeline.task_report(),
        "job_status",
        "error_message",
        "inserted_count",
        "lake_rows",
    )
    assert report == [("failed", "connection lost", 0, 0)] * 3


def test_unexpected_error_marks_job_failed_before_propagating(
    spark, folder, monkeypatch
):
    def interrupt(started_tasks, responses):
        raise KeyboardInterrupt

    pipeline = CollectionPipeline(*make_job_inputs(spark, "a"), folder)
    monkeypatch.setattr(pipeline, "store", interrupt)
    with pytest.raises(KeyboardInterrupt):
        pipeline.ingest(captures(spark, "a"))
    report = collect_sorted_tuples(
        pipeline.task_report(), "job_status", "status", "error_message"
    )
    assert report == [("failed", "failed", "KeyboardInterrupt")] * 3


@pytest.mark.parametrize(
    ("refused", "tasks"),
    [
        ({1}, []),
        ({2}, [("failed", "disk full")] * 3),
        ({2, 3}, [("running", None)] * 3),
    ],
    ids=["the start", "one finish", "every finish"],
)
def test_task_table_write_failure_leaves_no_job_running(
    spark, folder, monkeypatch, refused, tasks
):
    pipeline = CollectionPipeline(*make_job_inputs(spark, "a"), folder)
    write_counter = count(1)
    original_upsert = pipeline.ledger.task_table.upsert

    def flaky_upsert(rows):
        if next(write_counter) in refused:
            raise OSError("disk full")
        return original_upsert(rows)

    monkeypatch.setattr(pipeline.ledger.task_table, "upsert", flaky_upsert)
    with pytest.raises(OSError, match="disk full"):
        pipeline.ingest(captures(spark, "a"))
    assert collect_sorted_tuples(pipeline.ledger.jobs(), "status") == [("failed",)]
    assert collect_sorted_tuples(pipeline.tasks(), "status", "error_message") == tasks
    pipeline.ingest(captures(spark, "a"))
    assert_all_stored(spark, folder, "a")


@pytest.mark.parametrize("layout", ["bulk", "named"])
def test_resumed_run_counts_existing_posts_as_duplicates(spark, folder, layout):
    CollectionPipeline(*make_job_inputs(spark, "a"), folder, layout=layout).ingest(
        captures(spark, "a")
    )
    pipeline = CollectionPipeline(
        *make_job_inputs(spark, "b"), folder, layout=layout, only_new=True
    )
    responses = captures(spark, "b", cards=(2, 3, 4), collected_at=at(days=1))
    pipeline.store(pipeline.start(pipeline.captured_tasks(responses))[0], responses)
    pipeline.ingest(responses)
    counts = collect_sorted_tuples(pipeline.tasks(), "source", *COUNT_TO_TOTAL_COLUMN)
    assert counts == [("bluesky", 0, 0, 0), ("reddit", 2, 0, 2), ("x", 3, 2, 1)]
    assert collect_sorted_tuples(pipeline.jobs(), *COUNT_TO_TOTAL_COLUMN.values()) == [
        (5, 2, 3)
    ]
    assert [
        key
        for (key,) in collect_sorted_tuples(
            pipeline.lake.post_keys(pipeline.lake.files()), "post_id"
        )
    ] == [*"1234aa"]


def test_sample_runs_store_first_occurrence_of_each_post(spark, any_data_dir, folder):
    all_posts = jobs.extraction_run_lake(spark, any_data_dir)
    first_occurrences, counts = {}, {}
    for row in collect_sorted_tuples(
        all_posts, *OCCURRENCE_ORDER, "post_id", *TASK_KEY
    ):
        is_first = first_occurrences.setdefault((row[5], row[3]), row) is row
        fetched, inserted, duplicates = counts.get(row[4:], (0, 0, 0))
        counts[row[4:]] = fetched + 1, inserted + is_first, duplicates + (not is_first)
    tasks = jobs.extraction_run_new_posts(spark, any_data_dir, folder).where(
        "fetched_count > 0"
    )
    assert_same_rows(
        collect_sorted_tuples(tasks, *TASK_KEY, *COUNT_TO_TOTAL_COLUMN),
        [task + counts[task] for task in counts],
    )
    stored = collect_sorted_tuples(
        RawLake(spark, folder).read(), *POST_KEY, *OCCURRENCE_ORDER
    )
    assert_same_rows(
        stored, [key + first_occurrences[key][:3] for key in first_occurrences]
    )
