"""Streaming tests for late, duplicate and replayed batches. The captures and malformed lines are synthetic."""

import json
import os
import time
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from postlake.lake.raw import RawLake
from postlake.schemas import TABLE_SCHEMAS
from postlake.sources import jobs as source_jobs
from postlake.sources.x_search import search_posts
from postlake.streaming import jobs
from postlake.streaming.base import read_parquet_stream
from postlake.streaming.ingest import CaptureIngest, ScrollCollector
from postlake.streaming.monitors import JobProgressMonitor, TaskTimeoutMonitor
from postlake.streaming.posts import (
    CurrentPostsTracker,
    HourlyKeywordCounter,
    PostDeduplicator,
)
from postlake.tables import project_to_schema
from tests.captures import reddit_response, x_page
from tests.helpers import (
    at,
    measure_bytes_read,
    collect_dicts,
    post,
    read_stored_rows,
    table,
    collect_sorted_tuples,
    watching,
)


def deliver_and_run(stream, table_name, *rows):
    """Append any given rows to the stream's input directory and process all available data."""
    if rows:
        table(stream.spark, table_name, rows).write.mode("append").parquet(stream.inbox)
    stream.catch_up(
        read_parquet_stream(stream.spark, stream.inbox, TABLE_SCHEMAS[table_name])
    )


def crash_after_write(monkeypatch, target, method_name, run_stream):
    """Run a stream and inject a failure right after the given write, before the batch is committed."""
    original_write = getattr(target, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patcher.setattr(target, method_name, write_then_fail)
        run_stream()


def test_captures_are_ingested_exactly_once_despite_crash_and_duplicates(
    spark, folder, monkeypatch
):
    stream = CaptureIngest(spark, folder, x_limit=2)
    page = {"extraction_name": "x", "payload": x_page(1, 2, 3)}
    failed_attempt_page = {"extraction_name": "broken", "payload": x_page(4)}
    error = {"extraction_name": "broken", "scroll_round": 1, "error_message": ""}
    crash_after_write(
        monkeypatch,
        stream.lake,
        "append",
        lambda: deliver_and_run(stream, "responses", page, failed_attempt_page, error),
    )
    deliver_and_run(stream, "responses")
    reddit_capture = {
        "extraction_name": "r",
        "source": "reddit",
        "payload": reddit_response({"id": "a"}),
        "collected_at": at(days=1),
    }
    monkeypatch.setattr(stream.lake, "stored_lines", None)
    deliver_and_run(stream, "responses", page, failed_attempt_page, reddit_capture)
    assert collect_sorted_tuples(
        stream.result().drop("job_id", "source", "keyword")
    ) == [
        ("broken", "failed", 0, 0, None),
        ("r", "completed", 1, 1, date(2026, 1, 6)),
        ("x", "completed", 2, 2, date(2026, 1, 5)),
    ]


def test_ingest_deduplicates_without_bytes_read_scaling_with_history(spark, folder):
    old_capture = {
        "extraction_name": "old",
        "payload": x_page(1),
        "collected_at": at(minutes=-9000),
    }
    new_captures = [
        {"extraction_name": f"{n}", "payload": x_page(n), "collected_at": at(seconds=n)}
        for n in range(-5, 15)
    ]

    def measure_batch_bytes(history_size):
        stream = CaptureIngest(spark, f"{folder}/{history_size}")
        started_at_expr = (
            f"timestamp_seconds({at().timestamp()} - 60 * id) AS started_at"
        )
        stream.attempts.upsert(
            spark.range(0, history_size, 1, 2).selectExpr(
                "md5(string(id)) AS extraction_name", started_at_expr
            )
        )
        deliver_and_run(stream, "responses", old_capture)
        bytes_read = measure_bytes_read(
            spark,
            lambda: deliver_and_run(stream, "responses", old_capture, *new_captures),
        )
        assert stream.lake.read().count() == 1 + len(new_captures)
        return bytes_read

    assert 0 < measure_batch_bytes(1_000_000) < 1.25 * measure_batch_bytes(100_000)


def test_streaming_ingest_matches_batch_jobs(spark, any_data_dir):
    posts = source_jobs.reddit_search_posts(spark, any_data_dir)
    posts = posts.union(source_jobs.bluesky_search_posts(spark, any_data_dir))
    posts = posts.union(
        search_posts(source_jobs.x_page_cards(spark, any_data_dir), limit=20)
    )
    dates_by_attempt = defaultdict(list)
    for name, source, _, collected_at in collect_sorted_tuples(
        posts, "extraction_name", "source", "pos", "collected_at"
    ):
        dates_by_attempt[name, source].append(collected_at.date())
    expected = []
    for name, job_id, source, keyword, outcome, *_ in collect_sorted_tuples(
        source_jobs.response_triage(spark, any_data_dir)
    ):
        status, dates = (
            ("completed", dates_by_attempt[name, source])
            if outcome == "ok"
            else ("failed", [])
        )
        expected.append(
            (
                name,
                job_id,
                source,
                keyword,
                status,
                len(dates),
                len(dates),
                dates[0] if dates else None,
            )
        )
    assert (
        collect_sorted_tuples(jobs.stream_ingest_responses(spark, any_data_dir))
        == expected
    )


def test_late_card_clears_stall_updates_values_and_evicts_posts(spark, folder):
    def make_card(scroll_round, card_pos, likes=0):
        return {
            "scroll_round": scroll_round,
            "card_pos": card_pos,
            "href": f"/status/{card_pos}",
            "like_raw": str(likes),
        }

    stream = ScrollCollector(spark, folder, limit=3)
    steps = [
        (
            [make_card(0, 1), make_card(9, 2), make_card(9, 3), make_card(9, 4)],
            [("1", 0)],
        ),
        ([make_card(4, 5), make_card(0, 1)], [("1", 0), ("5", 0), ("2", 0)]),
        (
            [make_card(1, 4, likes=7), make_card(2, 5, likes=8)],
            [("1", 0), ("4", 7), ("5", 8)],
        ),
    ]
    for cards, expected in steps:
        deliver_and_run(stream, "x_cards", *cards)
        assert [
            row[1:]
            for row in collect_sorted_tuples(
                stream.result(), "pos", "post_id", "num_likes"
            )
        ] == expected


def test_post_is_deduplicated_within_watermark_and_reemitted_after_it(spark, folder):
    stream = PostDeduplicator(spark, folder)
    for post_id, hours in [("a", 0), ("a", 23), ("b", 100), ("a", 101)]:
        deliver_and_run(
            stream,
            "lake_posts",
            *[{"post_id": post_id, "collected_at": at(hours=hours)}] * 2,
        )
    assert collect_sorted_tuples(stream.result(), "post_id", "collected_at") == [
        ("a", at()),
        ("a", at(hours=101)),
        ("b", at(hours=100)),
    ]


def test_deduplicates_sample_lake_posts(spark, any_data_dir):
    columns = ["extraction_name", "pos", "source", "post_id", "collected_at"]
    stored_rows = {
        tuple(row[name] for name in columns)
        for row in read_stored_rows(any_data_dir, "lake_posts")
    }
    emitted_rows = collect_sorted_tuples(jobs.stream_dedup_posts(spark, any_data_dir))
    timestamps_by_post = defaultdict(list)
    for _, _, source, post_id, collected_at in emitted_rows:
        timestamps_by_post[source, post_id].append(collected_at)
    assert set(emitted_rows) <= stored_rows and timestamps_by_post.keys() == {
        row[2:4] for row in stored_rows
    }
    assert all(
        later - earlier >= timedelta(hours=24)
        for timestamps in timestamps_by_post.values()
        for earlier, later in pairwise(sorted(timestamps))
    )


def test_hourly_counts_include_late_rows_and_are_idempotent_on_replay(
    spark, folder, monkeypatch
):
    tasks = table(
        spark,
        "extraction_job_tasks",
        [{}, {"job_id": "same keyword"}, {"keyword": "K"}],
    )
    stream = HourlyKeywordCounter(spark, folder, tasks)
    deliver_and_run(
        stream,
        "lake_posts",
        {"num_comments": 2},
        {"collected_at": at(days=9)},
        {"extraction_name": "unknown"},
    )
    late_row = {"collected_at": at(minutes=59), "created_at": at(days=-1)}
    crash_after_write(
        monkeypatch,
        stream.hours,
        "upsert",
        lambda: deliver_and_run(stream, "lake_posts", late_row),
    )
    deliver_and_run(stream, "lake_posts")
    expected = [(at(), 2, 2, at(days=-1))] * 2 + [(at(days=9), 1, 0, None)] * 2
    assert collect_sorted_tuples(stream.result().drop("source", "keyword")) == expected


def test_progress_counts_only_latest_finish_event_per_task(spark, folder, monkeypatch):
    def make_finish_event(seq, keyword, status, fetched_count):
        return {
            "kind": "task_finish",
            "seq": seq,
            "keyword": keyword,
            "status": status,
            "fetched_count": fetched_count,
        }

    stream = JobProgressMonitor(spark, folder)
    deliver_and_run(
        stream,
        "ledger_events",
        make_finish_event(5, "a", "completed", 10),
        make_finish_event(6, "b", "failed", 3),
    )
    assert collect_sorted_tuples(stream.result()) == [("j", 2, 1, True, 10, 0, 0)]
    second_batch = [
        make_finish_event(1, "a", "failed", 0),
        make_finish_event(7, "b", "completed", 4),
        make_finish_event(8, "b", "failed", None),
    ]
    crash_after_write(
        monkeypatch,
        stream.progress,
        "upsert",
        lambda: deliver_and_run(stream, "ledger_events", *second_batch),
    )
    deliver_and_run(stream, "ledger_events")
    assert collect_sorted_tuples(stream.result()) == [("j", 2, 0, False, 14, 0, 0)]


def test_progress_uses_state_store_without_reading_earlier_batches(spark, folder):
    stream = JobProgressMonitor(spark, folder)
    finish_exprs = [
        "'task_finish' AS kind",
        "'j' AS job_id",
        "'x' AS source",
        "'completed' AS status",
        "id AS seq",
    ]
    count_exprs = ["id AS fetched_count", "1 AS inserted_count", "0 AS duplicate_count"]
    events_df = spark.range(30_000).selectExpr(
        *finish_exprs, *count_exprs, "if(id < 99, string(id), 'k') AS keyword"
    )
    stream.replay([project_to_schema(events_df, TABLE_SCHEMAS["ledger_events"])])
    assert collect_sorted_tuples(stream.result()) == [
        ("j", 100, 0, False, sum(range(99)) + 29_999, 100, 0)
    ]

    failure_event = {"kind": "task_finish", "seq": 2**62 + 1, "status": "failed"}
    table(spark, "ledger_events", [failure_event]).write.mode("append").parquet(
        stream.inbox
    )
    with watching(stream.progress.path) as opened_files:
        query = stream.start(
            read_parquet_stream(spark, stream.inbox, TABLE_SCHEMAS["ledger_events"])
        )
        query.awaitTermination()
    (state_metrics,) = query.recentProgress[0].stateOperators
    assert not opened_files and (
        state_metrics.numRowsTotal,
        state_metrics.numRowsUpdated,
    ) == (100, 1)
    assert collect_sorted_tuples(stream.result()) == [
        ("j", 100, 1, True, sum(range(99)), 99, 0)
    ]


def test_timeout_alerts_use_event_time_and_are_retracted_by_late_finish_events(
    spark, folder
):
    def make_event(seq, kind, keyword, minutes):
        return {
            "seq": seq,
            "kind": kind,
            "keyword": keyword,
            "event_at": at(minutes=minutes),
        }

    stream = TaskTimeoutMonitor(spark, folder)
    first_start = make_event(1, "task_start", "late finish", 0)
    steps = [
        (
            [
                first_start,
                make_event(3, "task_start", "slow", 0),
                make_event(6, "task_finish", "late start", 5),
            ],
            [],
        ),
        (
            [
                make_event(5, "task_start", "late start", 0),
                make_event(9, "job_finish", None, 6),
            ],
            ["late finish", "slow"],
        ),
        (
            [
                make_event(7, "task_finish", "late finish", 5),
                make_event(2, "task_finish", "slow", 1),
                make_event(8, "task_finish", "slow", 5.1),
            ],
            ["slow"],
        ),
        ([first_start], ["slow"]),
    ]
    for events, expected in steps:
        deliver_and_run(stream, "ledger_events", *events)
        assert [
            keyword for (keyword,) in collect_sorted_tuples(stream.result(), "keyword")
        ] == expected


def test_late_file_is_counted_once_and_does_not_overwrite_newer_values(
    spark, folder, monkeypatch
):
    partition_dir = Path(folder, "lake/raw/source=x/year=2026/month=01/day=05")
    partition_dir.mkdir(parents=True)
    stream = CurrentPostsTracker(spark, f"{folder}/state", f"{folder}/lake")

    def write_raw_file(filename, hours, **overrides):
        line = json.dumps(post(collected_at=at(hours=hours).isoformat(), **overrides))
        (partition_dir / filename).write_text(f"{line}\ncut line\n")

    def process_new_files():
        stream.announce()
        stream.catch_up(stream.notices())

    write_raw_file("_new%41.jsonl", 2, text="edited")
    write_raw_file("newest.jsonl.tmp", 3)
    process_new_files()
    write_raw_file(".old%2F.jsonl", 1, score=5)
    os.utime(partition_dir / ".old%2F.jsonl", (0, 0))
    crash_after_write(monkeypatch, stream.posts, "upsert", process_new_files)
    process_new_files()
    assert collect_dicts(stream.result()) == [
        post(
            text="edited",
            collected_at=at(hours=2),
            sightings=2,
            first_collected_at=at(hours=1),
        )
    ]
    assert (
        collect_sorted_tuples(stream.quarantine.read(), "pos", "line")
        == [(2, "cut line")] * 2
    )


@pytest.mark.parametrize("recent_days", [None, 2])
def test_follow_ingests_lake_files_added_after_start(spark, tmp_path, recent_days):
    stream = CurrentPostsTracker(spark, str(tmp_path))
    queries = stream.follow("200 milliseconds", recent_days)
    try:
        RawLake(spark, stream.lake).append(
            table(spark, "fetched_posts", [{"collected_at": datetime.now(UTC)}])
        )
        deadline = time.monotonic() + 120
        while (
            stream.result().isEmpty()
            and time.monotonic() < deadline
            and all(query.isActive for query in queries)
        ):
            time.sleep(0.3)
        assert collect_sorted_tuples(stream.result(), "post_id", "sightings") == [
            ("p", 1)
        ]
    finally:
        for query in queries:
            query.stop()


def test_running_stream_keeps_output_table_up_to_date(spark, folder):
    stream = JobProgressMonitor(spark, folder)
    Path(stream.inbox).mkdir()
    query = stream.start(
        read_parquet_stream(spark, stream.inbox, TABLE_SCHEMAS["ledger_events"]),
        every="100 milliseconds",
    )
    try:
        for seq in (1, 2):
            finish_event = {"kind": "task_finish", "seq": seq, "keyword": str(seq)}
            table(spark, "ledger_events", [finish_event]).write.mode("append").parquet(
                stream.inbox
            )
            # Call twice: the first call may return after a trigger that listed files just before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_tuples(stream.result(), "finished_tasks") == [(seq,)]
    finally:
        query.stop()


def test_rejects_second_replay_into_same_folder(spark, folder):
    JobProgressMonitor(spark, folder).replay([])
    with pytest.raises(FileExistsError):
        JobProgressMonitor(spark, folder).replay([])
