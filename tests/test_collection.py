"""Tests for planning and running collections. All services are stubbed, so no network requests are made."""

import logging
import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from postlake.lake import jobs as lake_jobs
from postlake.plans import jobs
from postlake.plans.collection import CollectionPipeline, run_collection
from postlake.plans.keywords import read_keyword_files, find_invalid_lists
from postlake.plans.settings import validate_runs, override_settings
from postlake.plans.sql import SEARCH_REQUEST_PLAN
from postlake.plans.tasks import plan_tasks, with_request_urls
from postlake.schemas import POST_FIELDS, TASK_KEY
from postlake.sources import attempts
from postlake.sources import jobs as source_jobs
from postlake.sources.http import fetch_searches, http_get
from postlake.sources.lanes import partition_by_concurrency
from postlake.sources.x_cards import extract_card_posts
from postlake.storage.files import FileStore
from tests import brute_force
from tests.captures import bluesky_response, reddit_response, x_page
from tests.helpers import (
    assert_same_rows,
    at,
    track_broadcast_columns,
    collect_dicts,
    get_executed_plan,
    track_driver_file_keys,
    post,
    run_sql,
    sql_settings,
    read_stored_rows,
    table,
    collect_sorted_tuples,
)


def keyword_lines(spark, *keywords):
    return table(
        spark, "keyword_lines", [{"line_text": keyword} for keyword in keywords]
    )


def make_run_settings(spark, **settings):
    return table(spark, "run_settings", [settings])


VALID_CAPTURES = [
    {
        "extraction_name": "r",
        "source": "reddit",
        "payload": reddit_response({"id": "a"}, {"id": "b"}, {"id": "a"}),
    },
    {"extraction_name": "b", "source": "bluesky", "payload": bluesky_response()},
    {
        "extraction_name": "superseded",
        "payload": x_page(9),
        "collected_at": at(hours=-1),
    },
    {"extraction_name": "x", "payload": x_page(1), "collected_at": at(seconds=-1)},
    {"extraction_name": "x", "payload": x_page(1, 2, 3), "scroll_round": 1},
    {"extraction_name": "unasked", "keyword": "other", "payload": x_page(8)},
]


def test_loads_keyword_files_and_reports_invalid_lists(spark, tmp_path, caplog):
    contents = {
        "open.txt": "\xa0a \n\nb  c\r\na",
        "_closed.txt": "A\n",
        "blank.txt": " \n",
        "zero.txt": "",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    paths = [str(tmp_path / name) for name in [*contents, "gone.txt"]]
    keywords_df = jobs.keyword_lists_load(spark, str(tmp_path), paths)
    invalid_lists_df = find_invalid_lists(read_keyword_files(spark, paths), paths)
    assert "gone.txt cannot be used: keywords_missing" in caplog.text
    assert [
        (Path(path).stem, *rest) for path, *rest in collect_sorted_tuples(keywords_df)
    ] == [
        ("_closed", 1, "A", False),
        ("open", 1, "a", False),
        ("open", 2, "b  c", False),
        ("open", 3, "a", True),
    ]
    expected = {
        "blank": "keywords_empty",
        "zero": "keywords_empty",
        "gone": "keywords_missing",
    }
    assert {
        Path(path).stem: problem
        for path, problem in collect_sorted_tuples(invalid_lists_df)
    } == expected


def test_parses_and_validates_limit_settings(spark):
    expected = {None: 100, "\xa0+007 ": 7, "500": 100, "9" * 40: 100}
    expected |= dict.fromkeys(["", "0", "-3", "+-3", "1.0", "1e2", "1_0", "٣", "vinte"])
    runs_df = table(
        spark,
        "run_settings",
        [
            {"job_id": str(raw_limit), "per_keyword_limit": raw_limit}
            for raw_limit in expected
        ],
    )
    validated_df = validate_runs(runs_df, keyword_lines(spark, "k"))
    assert dict(collect_sorted_tuples(validated_df, "job_id", "effective_limit")) == {
        str(raw_limit): limit for raw_limit, limit in expected.items()
    }
    zero_workers_df = validate_runs(
        override_settings(runs_df, max_workers=0), keyword_lines(spark)
    )
    assert set(collect_sorted_tuples(zero_workers_df, "problem")) == {
        ("bad_max_workers",)
    }


def test_run_applies_setting_overrides(spark, folder):
    inputs = make_run_settings(spark, per_keyword_limit="vinte"), keyword_lines(
        spark, "k", " k "
    )
    assert (
        run_collection(
            *inputs,
            table(spark, "responses", VALID_CAPTURES * 2),
            folder,
            per_keyword_limit=2,
        )
        == 0
    )
    pipeline = CollectionPipeline(*inputs, folder)
    job_columns = [
        "status",
        "total_keywords",
        "per_keyword_limit",
        "total_inserted",
        "error_message",
    ]
    assert collect_sorted_tuples(
        pipeline.ledger.jobs().where("finished_at > started_at"), *job_columns
    ) == [("completed", 2, 2, 5, None)]
    assert collect_sorted_tuples(
        pipeline.lake.read(), "extraction_name", "pos", "post_id", "day"
    ) == [
        ("r", 1, "a", 5),
        ("r", 2, "b", 5),
        ("r", 3, "a", 5),
        ("x", 1, "1", 4),
        ("x", 2, "2", 4),
    ]


def test_rejected_run_does_not_create_job(spark, folder):
    pipeline = CollectionPipeline(
        make_run_settings(spark, keywords_path="gone.txt"),
        keyword_lines(spark, "k"),
        folder,
    )
    pipeline.ingest(table(spark, "responses", VALID_CAPTURES))
    assert pipeline.exit_code() == 1
    assert pipeline.ledger.jobs().isEmpty() and pipeline.lake.read().isEmpty()


def test_interrupted_run_resumes_and_failed_task_can_be_retried(spark, folder):
    inputs = make_run_settings(spark), keyword_lines(spark, "k")
    failed_capture = {
        "extraction_name": "b",
        "source": "bluesky",
        "scroll_round": 1,
        "error_message": "",
    }
    responses_df = table(spark, "responses", [*VALID_CAPTURES, failed_capture])
    interrupted = CollectionPipeline(*inputs, folder)
    started_tasks_df, _ = interrupted.start(interrupted.captured_tasks(responses_df))
    assert (
        collect_sorted_tuples(interrupted.ledger.jobs(), "status")
        + collect_sorted_tuples(interrupted.tasks(), "status")
        == [("running",)] * 4
    )
    interrupted.ledger.finish_tasks(
        interrupted.store(started_tasks_df, responses_df).where("source = 'reddit'")
    )
    stored_files = set(interrupted.lake.read().inputFiles())

    resumed = CollectionPipeline(*inputs, folder)
    resumed.ingest(responses_df)
    assert resumed.exit_code() == 1
    assert collect_sorted_tuples(resumed.task_history().drop("job_id", "keyword")) == [
        ("bluesky", "failed", 0, 2, 0, "failed"),
        ("reddit", "completed", 3, 1, 3, "failed"),
        ("x", "completed", 3, 2, 3, "failed"),
    ]
    assert set(resumed.lake.read().inputFiles()) == stored_files

    retry_capture = {
        "extraction_name": "b2",
        "source": "bluesky",
        "payload": bluesky_response({"uri": "u"}),
    }
    assert (
        run_collection(
            *inputs,
            responses_df.union(table(spark, "responses", [retry_capture])),
            folder,
        )
        == 0
    )
    assert collect_sorted_tuples(resumed.jobs(), "total_inserted", "error_message") == [
        (7, None)
    ]


@pytest.mark.parametrize("layout", ["bulk", "named"])
def test_resuming_with_newer_attempts_removes_superseded_rows(spark, folder, layout):
    inputs = make_run_settings(spark), keyword_lines(spark, "k")
    responses_df = table(spark, "responses", VALID_CAPTURES)
    interrupted = CollectionPipeline(*inputs, folder, layout=layout)
    interrupted.store(
        interrupted.start(interrupted.captured_tasks(responses_df))[0], responses_df
    )

    newer_captures = [
        {"extraction_name": "x2", "payload": x_page(7, 8), "collected_at": at(days=3)},
        {
            "extraction_name": "r2",
            "source": "reddit",
            "error_message": "down",
            "collected_at": at(hours=1),
        },
    ]
    assert (
        run_collection(
            *inputs,
            table(spark, "responses", [VALID_CAPTURES[1], *newer_captures]),
            folder,
            layout=layout,
        )
        == 1
    )
    assert collect_sorted_tuples(interrupted.tasks(), "source", "inserted_count") == [
        ("bluesky", 0),
        ("reddit", 0),
        ("x", 2),
    ]
    stored_df = lake_jobs.lake_read_files(spark, folder, lake=folder)
    assert collect_sorted_tuples(stored_df, "extraction_name", "pos", "post_id") == [
        ("x2", 1, "7"),
        ("x2", 2, "8"),
    ]


def test_write_error_fails_only_its_task_and_appears_in_summary(
    spark, any_store, caplog
):
    class DiskFullStore(FileStore):
        @staticmethod
        def admit(key):
            if key.endswith("/r.jsonl"):
                raise OSError("no space")

    settings_df = make_run_settings(spark, requested_at=at(days=9))
    pipeline = CollectionPipeline(
        settings_df, keyword_lines(spark, "k"), any_store, "p", "named", DiskFullStore
    )
    pipeline.ingest(table(spark, "responses", VALID_CAPTURES))
    assert collect_sorted_tuples(pipeline.task_files().drop("job_id", "keyword")) == [
        (
            "bluesky",
            "completed",
            0,
            0,
            None,
            "p/source=bluesky/year=2026/month=01/day=14/b.jsonl",
            0,
            "failed",
            3,
        ),
        ("reddit", "failed", 3, 0, "no space", None, None, "failed", 3),
        (
            "x",
            "completed",
            3,
            3,
            None,
            "p/source=x/year=2026/month=01/day=04/x.jsonl",
            3,
            "failed",
            3,
        ),
    ]
    expected_summary = [
        "Job j: reddit, 'k' failed: no space",
        "Job j failed: 3 fetched, 3 inserted, 0 duplicates.",
    ]
    with caplog.at_level(logging.INFO, "postlake.plans.summary"):
        assert collect_sorted_tuples(pipeline.summarize()) == sorted(
            zip(expected_summary)
        )
    assert caplog.messages[-3:-1] == expected_summary and pipeline.exit_code() == 1


def test_named_files_are_written_and_read_without_collecting_to_driver(
    spark, folder, monkeypatch
):
    driver_keys = track_driver_file_keys(monkeypatch)
    broadcast_columns = track_broadcast_columns(monkeypatch)
    pipeline = CollectionPipeline(
        make_run_settings(spark), keyword_lines(spark, "k"), folder, layout="named"
    )
    pipeline.ingest(table(spark, "responses", VALID_CAPTURES))
    # Overwrite a file after ingestion to verify that line counts are read from storage.
    next(Path(folder).rglob("x.jsonl")).write_text("{}\n \n{}")
    assert collect_sorted_tuples(pipeline.task_files(), "source", "line_count") == [
        ("bluesky", 0),
        ("reddit", 3),
        ("x", 2),
    ]
    assert not [
        key for key in driver_keys if key.endswith(".jsonl")
    ] and not broadcast_columns & {"extraction_name", "object_key"}


def test_uninterrupted_run_shuffles_payloads_once_and_reads_no_lake_files(
    spark, folder, monkeypatch
):
    plans, original_stage = [], attempts.stage
    monkeypatch.setattr(
        attempts,
        "stage",
        lambda df: plans.append(get_executed_plan(df)) or original_stage(df),
    )
    pipeline = CollectionPipeline(
        make_run_settings(spark), keyword_lines(spark, "k"), folder
    )
    pipeline.lake.append(table(spark, "fetched_posts", [{"job_id": "earlier"}]))
    pipeline.lake.read = pipeline.lake.stored_lines = None
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pipeline.ingest(table(spark, "responses", VALID_CAPTURES))
    # One of the two exchanges shuffles the task names, not the payloads.
    assert (
        plans[0].count("Exchange hashpartitioning") == 2 and pipeline.exit_code() == 0
    )


def test_custom_source_failures_are_isolated_per_task(spark, folder):
    now = at()

    def fetcher(keyword, limit):
        base_post = {
            "post_id": "1",
            "source": "own",
            "author": "a",
            "created_at": None,
            "collected_at": now,
            "text": "",
            "url": "",
        }
        yield base_post | {"score": limit}
        if keyword == "raises":
            raise ConnectionError("service is down")
        yield base_post | overrides_by_keyword[keyword]

    overrides_by_keyword = {
        "sound": {},
        "incomplete": {"text": None},
        "mistyped": {"score": "many"},
        "foreign": {"source": "x"},
    }
    pipeline = CollectionPipeline(
        make_run_settings(spark),
        keyword_lines(spark, "raises", *overrides_by_keyword),
        folder,
    )
    pipeline.ingest_source("own", fetcher)
    assert collect_sorted_tuples(pipeline.lake.read(), "keyword", "pos", "score") == [
        ("sound", 1, 100),
        ("sound", 2, None),
    ]
    errors = dict(
        collect_sorted_tuples(
            pipeline.tasks().where("status = 'failed'"), "keyword", "error_message"
        )
    )
    assert errors.pop("mistyped") and "claims to come from 'x'" in errors.pop("foreign")
    assert errors == {
        "raises": "service is down",
        "incomplete": "A post lacks the required fields: text.",
    }


def test_resumed_custom_source_reuses_stored_fetch_results(spark, folder, monkeypatch):
    def raise_interrupted(results, running):
        raise InterruptedError

    first_posts = [post(source="own", post_id="first")]
    second_posts = [post(source="own", post_id="second")] * 2
    pipeline = CollectionPipeline(
        make_run_settings(spark), keyword_lines(spark, "k"), folder
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(pipeline.ledger, "finish_tasks", raise_interrupted)
        pipeline.ingest_source("own", lambda keyword, limit: first_posts)
    pipeline.ingest_source("own", lambda keyword, limit: second_posts)
    assert collect_sorted_tuples(pipeline.lake.read(), "post_id") == [("first",)]
    assert collect_sorted_tuples(pipeline.tasks(), "status", "inserted_count") == [
        ("completed", 1)
    ]


def test_worker_crash_does_not_lose_or_duplicate_posts(spark, tmp_path):
    base_post = post(source="own")
    crash_marker = tmp_path / "crashed"

    def fetcher(keyword, limit):
        if keyword == "7" and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return [base_post | {"post_id": keyword}]

    keywords = [str(number) for number in range(20)]
    pipeline = CollectionPipeline(
        make_run_settings(spark), keyword_lines(spark, *keywords), f"{tmp_path}/output"
    )
    pipeline.ingest_source("own", fetcher)
    assert crash_marker.exists() and pipeline.exit_code() == 0
    assert [
        post_id for (post_id,) in collect_sorted_tuples(pipeline.lake.read(), "post_id")
    ] == sorted(keywords)


def test_each_search_request_is_sent_once(spark, tmp_path):
    log_path = tmp_path / "requests.log"

    def transport(url, timeout):
        with log_path.open("a") as log_file:
            log_file.write(f"{timeout} {url}\n")
        if "bsky" in url:
            raise TimeoutError
        return "{}"

    lines_df = keyword_lines(spark, "a b", "ç")
    requests_df = with_request_urls(
        plan_tasks(
            validate_runs(make_run_settings(spark), lines_df),
            lines_df,
            ["reddit", "bluesky"],
        ),
        "top",
    )
    for _ in range(2):
        captures_df = fetch_searches(requests_df, f"{tmp_path}/captures", transport)
        stored_rows = collect_sorted_tuples(
            captures_df, "source", "payload", "error_message"
        )
        assert (
            stored_rows
            == [("bluesky", None, "TimeoutError")] * 2 + [("reddit", "{}", None)] * 2
        )
    sent_requests = log_path.read_text().splitlines()
    assert len(sent_requests) == len(set(sent_requests)) == 4
    url = "https://www.reddit.com/search.json?q=a+b&sort=top&limit=100&raw_json=1&restrict_sr=0&type=link&t=all"
    assert f"20 {url}" in sent_requests
    assert (
        fetch_searches(
            requests_df, f"{tmp_path}/captures", transport, retry_errors=True
        ).count()
        == 6
    )


def test_live_search_captures_match_recorded_responses(spark, data_dir):
    def get_error_message(response):
        if response is None or response["http_status"] is None:
            return "no connection"
        return (
            "timed out"
            if (response["delay_ms"] or 0) > 20_000
            else "refused" if response["http_status"] >= 300 else None
        )

    def replay_transport(url, timeout):
        response = responses_by_query.get(url.partition("?")[2])
        if get_error_message(response):
            raise OSError(get_error_message(response))
        return response["body"]

    responses_by_query = {
        row["url_query"]: row for row in read_stored_rows(data_dir, "service_replies")
    }
    expected = []
    for job_id, source, keyword, _, url in run_sql(
        data_dir, f"FROM ({SEARCH_REQUEST_PLAN}) WHERE source <> 'x'"
    )[1]:
        response = responses_by_query.get(url.partition("?")[2])
        expected.append(
            (
                job_id,
                source,
                keyword,
                None if get_error_message(response) else response["body"],
                get_error_message(response),
            )
        )
    captures_df = jobs.live_search_fetch(spark, data_dir, transport=replay_transport)
    assert_same_rows(
        collect_sorted_tuples(captures_df, *TASK_KEY, "payload", "error_message"),
        expected,
    )


def test_default_transport_decodes_utf8(tmp_path):
    (tmp_path / "answer.json").write_bytes('{"é": 1}'.encode())
    assert http_get((tmp_path / "answer.json").as_uri(), 1) == '{"é": 1}'


def test_partitioning_limits_per_job_and_total_concurrency(spark):
    tasks_df = spark.range(900).selectExpr(
        "id % 3 AS job_id",
        "'x' AS source",
        "id AS keyword",
        "array(1, 3, 50)[id % 3] AS max_workers",
    )
    assignments = collect_sorted_tuples(
        partition_by_concurrency(tasks_df, 6).selectExpr(
            "job_id", "spark_partition_id()"
        )
    )
    partitions_per_job = Counter(job_id for job_id, _ in set(assignments))
    assert (
        partitions_per_job == {0: 1, 1: 3, 2: 6}
        and len({partition_id for _, partition_id in assignments}) == 6
    )
    uncapped_assignments = collect_sorted_tuples(
        partition_by_concurrency(tasks_df).selectExpr("job_id", "spark_partition_id()")
    )
    assert Counter(job_id for job_id, _ in set(uncapped_assignments)) == {
        0: 1,
        1: 3,
        2: 50,
    }


def test_end_to_end_run_matches_individual_steps(spark, any_data_dir, folder):
    initial_responses = [
        row
        for row in read_stored_rows(any_data_dir, "responses")
        if row["scroll_round"] == 0
    ]
    initial_responses.sort(
        key=lambda row: (row["collected_at"], row["extraction_name"])
    )
    latest_attempts = {
        tuple(row[name] for name in TASK_KEY): row["extraction_name"]
        for row in initial_responses
    }
    triage_by_name = {
        row["extraction_name"]: row
        for row in collect_dicts(source_jobs.response_triage(spark, any_data_dir))
    }
    api_posts = defaultdict(list)
    card_posts = defaultdict(list)
    for job in (source_jobs.reddit_search_posts, source_jobs.bluesky_search_posts):
        for name, _, _, *values in collect_sorted_tuples(job(spark, any_data_dir)):
            api_posts[name].append(values)
    for name, *card_values in collect_sorted_tuples(
        extract_card_posts(source_jobs.x_page_cards(spark, any_data_dir)).drop(
            "keyword"
        )
    ):
        card_posts[name].append(card_values)

    expected_tasks = []
    expected_posts = []
    inserted_counts = Counter()
    failure_counts = Counter()
    for job_id, source, keyword, limit, _ in run_sql(any_data_dir, SEARCH_REQUEST_PLAN)[
        1
    ]:
        name = latest_attempts.get((job_id, source, keyword))
        succeeded = name is not None and triage_by_name[name]["outcome"] == "ok"
        parsed_posts = (
            [card[2:] for card in brute_force.simulate_scroll(card_posts[name], limit)]
            if source == "x"
            else api_posts[name]
        )
        task_posts = parsed_posts if succeeded else []
        partition_date = (
            task_posts
            and task_posts[0][list(POST_FIELDS).index("collected_at")].timetuple()[:3]
        )
        expected_tasks.append(
            (
                job_id,
                source,
                keyword,
                name,
                "completed" if succeeded else "failed",
                len(task_posts),
                len(task_posts),
                0,
            )
        )
        expected_posts += [
            (job_id, keyword, name, pos, *values, *partition_date)
            for pos, values in enumerate(task_posts, 1)
        ]
        inserted_counts[job_id] += len(task_posts)
        failure_counts[job_id] += not succeeded

    actual_tasks_df = jobs.extraction_run_tasks(spark, any_data_dir, folder)
    assert_same_rows(
        collect_sorted_tuples(actual_tasks_df.drop("error_message")), expected_tasks
    )
    assert actual_tasks_df.where(
        "(status = 'completed') <> (error_message IS NULL)"
    ).isEmpty()
    for name, message in collect_sorted_tuples(
        actual_tasks_df.where("status = 'failed'"), "extraction_name", "error_message"
    ):
        captured_error = triage_by_name[name]["error_message"] if name else None
        assert message == captured_error or (captured_error is None and message)
    assert_same_rows(
        collect_sorted_tuples(jobs.extraction_run_lake(spark, any_data_dir, folder)),
        expected_posts,
    )
    actual_jobs = collect_sorted_tuples(
        jobs.extraction_run(spark, any_data_dir, folder),
        "job_id",
        "total_inserted",
        "failed_tasks",
        "exit_code",
    )
    assert_same_rows(
        actual_jobs,
        [
            (job_id, inserted_counts[job_id], num_failed, int(num_failed > 0))
            for job_id, num_failed in failure_counts.items()
        ],
    )
