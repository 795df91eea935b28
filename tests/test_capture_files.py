"""Tests for loading folders of saved pages and API responses. All files, including malformed ones, are synthetic."""

import json
import os

from postlake.cli import main
from postlake.lake.raw import RawLake
from postlake.sources import jobs
from postlake.sources.capture_files import CaptureFolder, payload_key
from postlake.streaming.saved_files import SavedFileIngest
from tests.captures import reddit_response, x_page
from tests.helpers import (
    at,
    track_broadcast_columns,
    create_files,
    get_executed_plan,
    track_driver_file_keys,
    sql_settings,
    table,
    collect_sorted_tuples,
    watching,
)
from tests.test_streaming import crash_after_write


def listing(*entries):
    defaults = {"job_id": "j", "source": "x", "keyword": "k"}
    return "".join(
        json.dumps(defaults | {"extraction_name": name} | overrides) + "\r\n"
        for name, overrides in entries
    )


def test_loads_manually_created_folder_and_reports_invalid_files(
    spark, any_store, folder, caplog
):
    timestamp_field = {"collected_at": "2026-01-04T21:00:00.000001-03:00"}
    entries = [
        ("page", timestamp_field),
        ("page", timestamp_field | {"scroll_round": 3, "error_message": ""}),
    ]
    entries += [
        ("_a b", timestamp_field | {"source": "reddit"}),
        ("failed", timestamp_field | {"error_message": "no\nanswer"}),
    ]
    payloads = {"page.0.html": x_page(1, 2), "pa/ge.1.html": "", "page.2.html": b"\xff"}
    payloads["_a%20b.0.json"] = "\ufeff{\r\n"
    invalid_files = {
        "page.00.html": "",
        "page.0.json": "",
        "other.0.html": "",
        "page.html": "",
        f"page.{2**31}.html": "",
    }
    create_files(f"{folder}/payloads", payloads | invalid_files)
    malformed_listing = "cut {\n" + listing(
        ("bad time", {"collected_at": "ontem"}), ("no job", {"job_id": None})
    )
    create_files(
        folder,
        {
            "listing.jsonl": listing(*entries * 2),
            "listing/_more": malformed_listing,
            ".DS_Store": "?",
        },
    )
    for name in ("pa/ge.1.html", "page.2.html"):
        os.utime(f"{folder}/payloads/{name}", (0, at(hours=1).timestamp()))

    assert collect_sorted_tuples(
        jobs.capture_files_load(spark, folder, any_store).drop("job_id", "keyword")
    ) == [
        ("_a b", 0, "reddit", at(microseconds=1), "\ufeff{\r\n", None, "json", 6, None),
        ("failed", 0, "x", at(microseconds=1), None, "no\nanswer", None, None, None),
        (
            "page",
            0,
            "x",
            at(microseconds=1),
            x_page(1, 2),
            None,
            "html",
            len(x_page(1, 2).encode()),
            2,
        ),
        ("page", 1, "x", at(hours=1), "", None, "html", 0, 0),
        ("page", 2, "x", at(hours=1), "\ufffd", None, "html", 1, 0),
        ("page", 3, "x", at(microseconds=1), None, "", None, None, None),
    ]
    assert dict(collect_sorted_tuples(CaptureFolder(spark, any_store).problems())) == {
        ".DS_Store": "bad_path",
        "listing/_more": "bad_listing_line",
        "payloads/other.0.html": "unlisted",
        "payloads/page.0.json": "wrong_type",
        "payloads/page.00.html": "second_file",
        "payloads/page.html": "bad_path",
        f"payloads/page.{2**31}.html": "bad_path",
    }
    assert "3 file(s)" in caplog.text and "such as .DS_Store" in caplog.text


def test_extraction_names_round_trip_through_payload_paths(spark, folder):
    names = sorted(
        [
            "",
            ".",
            "..",
            "_a",
            "a/b",
            "a%2Fb",
            "a+b c",
            "a.1",
            "a:[*]\n",
            "é🔥" * 90,
            "." * 600,
        ]
    )
    responses_df = table(
        spark,
        "responses",
        [{"extraction_name": name, "payload": f"<{name}>"} for name in names],
    )
    create_files(
        folder,
        dict(collect_sorted_tuples(responses_df.select(payload_key(), "payload"))),
    )
    create_files(folder, {"listing.jsonl": listing(*((name, {}) for name in names))})
    captures_df = CaptureFolder(spark, folder).captures()
    assert collect_sorted_tuples(captures_df, "extraction_name", "payload") == [
        (name, f"<{name}>") for name in names
    ]


def test_join_with_small_listing_does_not_shuffle_payloads(spark, folder):
    pages = {f"payloads/page.{number}.html": "<p>" * 100_000 for number in range(4)}
    create_files(
        folder, pages | {"listing.jsonl": listing(("page", {}), ("only listed", {}))}
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        captures_df = CaptureFolder(spark, folder).captures()
        assert (
            "Exchange hashpartitioning" not in get_executed_plan(captures_df)
            and captures_df.count() == 5
        )


def test_deliveries_are_ingested_exactly_once_despite_crash_and_redelivery(
    spark, any_store, folder, monkeypatch
):
    stream = SavedFileIngest(spark, f"{folder}/posts", f"{any_store}/in [1]")
    inbox = f"{folder}/in [1]"
    search_files = {
        "listing.jsonl": listing(("search", {})),
        "payloads/search.0.html": x_page(1, 2),
    }
    create_files(
        f"{inbox}/_first 100%",
        search_files | {"payloads/search.1.html": x_page(2, 3), "notes.txt": "?"},
    )
    os.utime(f"{inbox}/_first 100%/payloads/search.0.html", (0, at().timestamp()))
    create_files(
        f"{inbox}/day=2",
        {
            "payloads/answer.0.json": reddit_response({"id": "a"}),
            "payloads/blank.0.html": "",
        },
    )
    crash_after_write(
        monkeypatch, stream.lake, "append", lambda: stream.catch_up(stream.deliveries())
    )
    stream.catch_up(stream.deliveries())
    result_columns = ["extraction_name", "status", "fetched_count", "lake_rows"]
    assert collect_sorted_tuples(stream.result(), *result_columns) == [
        ("search", "completed", 3, 3)
    ]

    create_files(
        f"{inbox}/day=2",
        {"listing.jsonl": listing(("answer", {"source": "reddit"}), ("blank", {}))},
    )
    create_files(f"{inbox}/copy", search_files)
    with watching(f"{inbox}/_first 100%") as opened_files:
        stream.catch_up(stream.deliveries())
    assert not opened_files
    assert collect_sorted_tuples(stream.result(), *result_columns) == [
        ("answer", "completed", 1, 1),
        ("blank", "failed", 0, 0),
        ("search", "completed", 3, 3),
    ]
    assert collect_sorted_tuples(stream.problems.read()) == [
        ("_first 100%/notes.txt", "bad_path")
    ]


def test_ingest_does_not_collect_payload_files_or_attempts_to_driver(
    spark, folder, monkeypatch
):
    pages = {
        f"payloads/se/arch.{number}.html": x_page(number + 1) for number in range(3)
    }
    create_files(
        f"{folder}/inbox/first", pages | {"listing.jsonl": listing(("search", {}))}
    )
    driver_keys = track_driver_file_keys(monkeypatch)
    broadcast_columns = track_broadcast_columns(monkeypatch)
    stream = SavedFileIngest(spark, f"{folder}/posts", f"{folder}/inbox")
    stream.catch_up(stream.deliveries())
    assert collect_sorted_tuples(stream.result(), "status", "lake_rows") == [
        ("completed", 3)
    ]
    assert (
        not [key for key in driver_keys if "payloads/" in key]
        and "extraction_name" not in broadcast_columns
    )


def test_collect_command_ingests_capture_files(spark, folder):
    capture_files = {
        "listing.jsonl": listing(("search", {}), ("answer", {"source": "reddit"}))
    }
    capture_files |= {
        "payloads/search.0.html": x_page(1, 2),
        "payloads/search.1.html": x_page(2, 3),
    }
    create_files(
        f"{folder}/saved",
        capture_files | {"payloads/answer.0.json": reddit_response({"id": "a"})},
    )
    create_files(folder, {"keywords.txt": "k"})
    run_args = [
        "--job-id",
        "j",
        "--keywords",
        f"{folder}/keywords.txt",
        "--sources",
        "x",
        "reddit",
    ]
    assert (
        main(
            [
                "collect",
                *run_args,
                "--capture-files",
                f"{folder}/saved",
                "--only-new",
                "--output",
                folder,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(RawLake(spark, folder).read(), "post_id") == [
        ("1",),
        ("2",),
        ("3",),
        ("a",),
    ]
