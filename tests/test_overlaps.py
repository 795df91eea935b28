"""Tests for race conditions: collectors writing the same posts or job, and purges during collection."""

import pytest

from postlake.cli import main
from postlake.lake.raw import RawLake
from postlake.ledger.store import Ledger
from postlake.plans.collection import CollectionPipeline
from postlake.plans.purge import purge_jobs
from postlake.plans.settlement import reconcile_jobs
from postlake.schemas import COUNT_TO_TOTAL_COLUMN
from tests.helpers import (
    at,
    track_broadcast_columns,
    read_folder_files,
    table,
    collect_sorted_tuples,
    watching,
)
from tests.test_shared_output import assert_all_stored, captures, make_job_inputs


def requests(spark, job_ids):
    return table(spark, "purge_requests", [{"job_id": job_id} for job_id in job_ids])


def collect(spark, output, job_id, cards=(1, 2), days=0, **options):
    responses = captures(spark, job_id, cards, collected_at=at(days=days))
    CollectionPipeline(*make_job_inputs(spark, job_id), output, **options).ingest(
        responses
    )


def inject_before_write(pipeline, action):
    """Patch the pipeline to run `action` between its last read of the lake and its write."""
    original_append = pipeline.lake.append

    def append_after_action(*args):
        action()
        return original_append(*args)

    pipeline.lake.append = append_after_action
    return pipeline


def stored(spark, output):
    lake = RawLake(spark, output)
    return collect_sorted_tuples(
        lake.sightings(lake.files()), "extraction_name", "pos", "post_id"
    )


def test_reconcile_keeps_first_occurrence_of_concurrently_inserted_post(spark, remote):
    slow_pipeline = CollectionPipeline(
        *make_job_inputs(spark, "b"), remote, only_new=True
    )
    inject_before_write(
        slow_pipeline, lambda: collect(spark, remote, "a", only_new=True)
    )
    slow_pipeline.ingest(captures(spark, "b", (2, 3), collected_at=at(days=1)))
    assert len(stored(spark, remote)) == 6

    assert main(["settle", "a", "b", "--output", remote, "--only-new"]) == 0
    assert stored(spark, remote) == [
        ("a-reddit", 1, "a"),
        ("a-x", 1, "1"),
        ("a-x", 2, "2"),
        ("b-x", 2, "3"),
    ]
    assert collect_sorted_tuples(slow_pipeline.tasks(), *COUNT_TO_TOTAL_COLUMN) == [
        (0, 0, 0),
        (2, 0, 2),
        (2, 1, 1),
    ]
    assert collect_sorted_tuples(
        slow_pipeline.ledger.jobs(), "job_id", *COUNT_TO_TOTAL_COLUMN.values()
    ) == [("a", 4, 3, 1), ("b", 4, 1, 3)]


def test_interrupted_reconcile_completes_on_retry_and_preserves_line_order_in_named_files(
    spark, folder, monkeypatch
):
    collect(spark, folder, "a", (7,))
    collect(spark, folder, "b", (9, 7, 8, 1), days=1, layout="named")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(RawLake, "drop_places")
        reconcile_jobs(requests(spark, "b"), folder, only_new=True)
    report = reconcile_jobs(requests(spark, "b"), folder, only_new=True)
    assert collect_sorted_tuples(report, *COUNT_TO_TOTAL_COLUMN, "rows_removed") == [
        (0, 0, 0, 0),
        (2, 0, 2, 2),
        (4, 3, 1, 1),
    ]
    assert [post_id for _, _, post_id in stored(spark, folder)] == [*"aa7981"]


def test_reconcile_excludes_running_jobs_from_deduplication(spark, folder):
    running_pipeline = CollectionPipeline(*make_job_inputs(spark, "a"), folder)
    responses = captures(spark, "a")
    running_pipeline.store(
        running_pipeline.start(running_pipeline.captured_tasks(responses))[0], responses
    )
    collect(spark, folder, "b", days=1)
    assert main(["settle", "a", "b", "--output", folder, "--only-new"]) == 1
    assert [post_id for _, _, post_id in stored(spark, folder)] == [*"aa12a12"]


def test_reconcile_keeps_one_copy_of_recorded_attempts_after_concurrent_runs_of_same_job(
    spark, folder
):
    collect(spark, folder, "b", days=1)
    responses = captures(spark, "a")
    other_responses = responses.replace("a-x", "another attempt")
    other_pipeline = CollectionPipeline(*make_job_inputs(spark, "a"), folder)
    inject_before_write(
        CollectionPipeline(*make_job_inputs(spark, "a"), folder),
        lambda: other_pipeline.ingest(other_responses),
    ).ingest(responses)

    with watching(f"{folder}/raw") as opened_keys:
        report = reconcile_jobs(requests(spark, "a"), folder)
    assert collect_sorted_tuples(report, "rows_removed", "settled") == [
        (0, True),
        (2, True),
        (2, True),
    ]
    assert opened_keys and all("day=05" in key for key in opened_keys)
    assert_all_stored(spark, folder, "ab")


def test_reconcile_keeps_existing_lines_when_recorded_attempt_is_missing(spark, folder):
    collect(spark, folder, "a")
    task_table = Ledger(spark, f"{folder}/ledger").task_table
    task_table.upsert(task_table.read().replace("a-x", "withdrawn attempt"))
    files_before = read_folder_files(f"{folder}/raw")
    report = reconcile_jobs(requests(spark, "a"), folder)
    assert collect_sorted_tuples(report, "source", "settled") == [
        ("bluesky", True),
        ("reddit", True),
        ("x", False),
    ]
    assert read_folder_files(f"{folder}/raw") == files_before


def test_reconcile_returns_empty_report_for_empty_folder(spark, folder):
    assert reconcile_jobs(requests(spark, "a"), folder, only_new=True).isEmpty()


def test_job_purged_while_running_stays_deleted_until_rerun(spark, any_store):
    settings = table(spark, "run_settings", [{"job_id": "a"}, {"job_id": "b"}])
    pipeline = CollectionPipeline(settings, make_job_inputs(spark, "a")[1], any_store)
    inject_before_write(pipeline, lambda: purge_jobs(requests(spark, "a"), any_store))
    pipeline.ingest(captures(spark, "a").union(captures(spark, "b")))
    assert_all_stored(spark, any_store, "b")
    collect(spark, any_store, "a")
    assert_all_stored(spark, any_store, "ab")


def test_collect_and_reconcile_do_not_broadcast_tasks_or_lines(
    spark, folder, monkeypatch
):
    broadcast_columns = track_broadcast_columns(monkeypatch)
    slow_pipeline = CollectionPipeline(
        *make_job_inputs(spark, "b"), folder, only_new=True
    )
    inject_before_write(
        slow_pipeline, lambda: collect(spark, folder, "a", only_new=True)
    )
    slow_pipeline.ingest(captures(spark, "b", (2, 3), collected_at=at(days=1)))
    report = reconcile_jobs(requests(spark, ["a", "b"]), folder, only_new=True)
    assert (
        sum(removed for (removed,) in collect_sorted_tuples(report, "rows_removed"))
        == 2
    )
    assert not broadcast_columns & {
        "source",
        "extraction_name",
        "post_id",
        "post",
        "pos",
    }
