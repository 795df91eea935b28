"""Tests for writing, reading and maintaining the lake. Corrupt files and malformed lines are synthetic."""

import json
import re
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from postlake.functions.sql import TEXT_BLOCK
from postlake.lake import jobs
from postlake.lake.audit import reconcile_with_ledger
from postlake.lake.compaction import CompactedLake, CompactionError
from postlake.lake.export import export_x_searches
from postlake.lake.extraction_files import write_extraction_files
from postlake.lake.lineage import with_lineage
from postlake.lake.lines import (
    load_posts,
    parse_lines,
    get_quarantine_table,
    explode_non_blank_lines,
)
from postlake.lake.merge import (
    get_current_posts_table,
    insert_new_posts,
    upsert_current_posts,
)
from postlake.lake.purge import purge_posts, build_purge_report
from postlake.lake.raw import RawLake
from postlake.lake.sql import LAKE_FILE_AUDIT, LAKE_READ_FILES
from postlake.lake.upkeep import get_audit_table
from postlake.schemas import POST_FIELDS, TABLE_SCHEMAS
from postlake.sources.sql import X_SEARCH_POSTS
from postlake.storage.versions import VersionedFolder
from tests.helpers import (
    assert_matches_sql,
    at,
    create_files,
    collect_dicts,
    read_folder_files,
    get_executed_plan,
    post,
    run_sql,
    sql_settings,
    read_stored_rows,
    table,
    collect_sorted_tuples,
    watching,
)

EDGE_CASE_POSTS = [
    post(
        text='"ç"\r\n\\ 🔥\x00',
        title="",
        created_at=datetime(1, 1, 1, tzinfo=UTC),
        score=2**63 - 1,
        nsfw=False,
    ),
    post(
        text="",
        created_at=at(microseconds=1),
        collected_at=at(days=1, microseconds=999_999),
    ),
]


def key(name, source="x", day="05"):
    return f"raw/source={source}/year=2026/month=01/day={day}/{name}.jsonl"


def line(**overrides):
    return json.dumps(
        post(collected_at="2026-01-05T00:00:00+00:00") | overrides, ensure_ascii=False
    )


def lake_files(spark, bodies):
    return table(
        spark,
        "lake_files",
        [{"object_key": path, "body": body} for path, body in bodies.items()],
    )


def read_lines(spark, folder, **options):
    return RawLake(spark, folder).lines(**options)


def to_serialized_post(row):
    return {
        name: row[name].isoformat() if isinstance(row[name], datetime) else row[name]
        for name in POST_FIELDS
    }


def test_bulk_append_round_trips_and_partitions_by_first_day_of_extraction(
    spark, folder
):
    high_pos_post = post(source="a/b=c", pos=100_000, collected_at=at(days=2))
    posts = table(
        spark,
        "fetched_posts",
        [*EDGE_CASE_POSTS, post(source="", post_id=None), high_pos_post],
    )
    lake = RawLake(spark, folder, "/")
    assert lake.read().isEmpty()
    assert lake.append(posts) == 4
    assert collect_sorted_tuples(
        lake.read(), *TABLE_SCHEMAS["fetched_posts"]
    ) == collect_sorted_tuples(posts)
    assert set(collect_sorted_tuples(lake.read(), "year", "month", "day")) == {
        (2026, 1, 5)
    }
    (part_file,) = Path(folder, "raw/source=x/year=2026/month=01/day=05").glob("part-*")
    assert list(json.loads(part_file.read_bytes().split(b"\n")[0]))[:18] == list(
        POST_FIELDS
    )


def test_append_missing_skips_existing_rows_and_append_duplicates_them(spark, folder):
    lake = RawLake(spark, folder)
    rows = [
        {"extraction_name": f"e{days}", "collected_at": at(days=days)}
        for days in (0, 1, 40)
    ]
    assert lake.append_missing(table(spark, "fetched_posts", [])) == 0
    assert lake.append_missing(table(spark, "fetched_posts", rows[:2])) == 2
    assert lake.append_missing(table(spark, "fetched_posts", rows)) == 1
    assert lake.append(table(spark, "fetched_posts", rows[:1])) == 1
    assert collect_sorted_tuples(
        lake.folder_summary(), "month", "day", "line_count", "extractions"
    ) == [
        (1, 5, 2, 1),
        (1, 6, 1, 1),
        (2, 14, 1, 1),
    ]
    assert collect_sorted_tuples(
        lake.read([date(2026, 1, 6), date(2030, 1, 1)]), "extraction_name"
    ) == [("e1",)]


def test_extraction_files_match_expected_layout(spark, any_store, folder):
    tasks = [
        {"keyword": "posts"},
        {"keyword": "none", "extraction_name": " a b/ç.1 ", "started_at": at(days=30)},
        {"keyword": "failed", "extraction_name": "f", "status": "failed"},
        {"keyword": "old", "extraction_name": None},
    ]
    posts = table(
        spark,
        "lake_posts",
        [*EDGE_CASE_POSTS, post(post_id="last"), post(extraction_name="f")],
    )
    lake = RawLake(spark, any_store, "/landing/zone/")
    for _ in range(2):
        report = write_extraction_files(
            table(spark, "extraction_job_tasks", tasks), posts, lake
        )
    non_empty_key = "landing/zone/source=x/year=2026/month=01/day=05/e.jsonl"
    empty_key = "landing/zone/source=x/year=2026/month=02/day=04/a_b_.1.jsonl"
    assert collect_sorted_tuples(
        report.drop("job_id", "source", "replaced", "write_error")
    ) == [
        ("none", empty_key, 0, None, None),
        ("posts", non_empty_key, 3, "p", "last"),
    ]
    files = read_folder_files(folder)
    assert (
        files.keys() == {non_empty_key, empty_key}
        and files[empty_key] == b""
        and files[non_empty_key].endswith(b"}\n")
    )

    quarantine = get_quarantine_table(spark, f"{folder}/quarantine")
    loaded = load_posts(lake.lines(), quarantine)
    assert collect_sorted_tuples(
        loaded, *TABLE_SCHEMAS["lake_posts"]
    ) == collect_sorted_tuples(posts.where("extraction_name = 'e'"))


def test_latest_started_task_wins_on_object_key_collision(spark, folder, caplog):
    tasks = [
        {"keyword": "z", "extraction_name": "a b"},
        {"extraction_name": "a/b", "started_at": at(hours=1)},
    ]
    posts = [
        {"extraction_name": "a b"},
        {"extraction_name": "a b"},
        {"extraction_name": "a/b", "post_id": "later"},
    ]
    report = write_extraction_files(
        table(spark, "extraction_job_tasks", tasks),
        table(spark, "lake_posts", posts),
        RawLake(spark, folder),
    )
    assert collect_sorted_tuples(
        report, "keyword", "line_count", "first_post_id", "replaced"
    ) == [
        ("k", 1, "later", False),
        ("z", 1, "later", True),
    ]
    assert (
        json.loads(read_folder_files(folder)[key("a_b")])["post_id"] == "later"
        and "1 task(s) are replaced" in caplog.text
    )


def test_large_file_is_assembled_from_parts_in_order(spark, any_store, folder):
    positions = [*range(1, 30), 95, 200]
    posts = table(
        spark,
        "lake_posts",
        [{"pos": pos, "post_id": str(pos)} for pos in reversed(positions)],
    )
    tasks = table(spark, "extraction_job_tasks", [{}])
    report = write_extraction_files(
        tasks, posts, RawLake(spark, any_store), lines_per_part=10
    )
    assert collect_sorted_tuples(
        report, "line_count", "first_post_id", "last_post_id"
    ) == [(31, "1", "200")]
    (body,) = read_folder_files(folder).values()
    assert [int(json.loads(text)["post_id"]) for text in body.splitlines()] == positions


def test_parse_lines_classifies_invalid_lines(spark):
    expected_problems = {
        line(): None,
        line(extra=[1], created_at="ontem") + "\r": None,
        '{"post_id": "", "source": "", "author": "", "text": "", "url": "", "collected_at": "2026-01-05"}': None,
        line()[:-1]: "not_an_object",
        line() + line(): "not_an_object",
        f"[{line()}]": "not_an_object",
        "{}": "bad_post_id",
        line(post_id=7): "bad_post_id",
        line(url=None): "bad_url",
        line(collected_at="2026"): "bad_collected_at",
        line(created_at=1): "bad_created_at",
        line(score="1"): "bad_score",
        line(score=1.0): "bad_score",
        line(num_likes=True): "bad_num_likes",
        line(num_replies=2**63): "bad_num_replies",
        line(nsfw=0): "bad_nsfw",
    }
    parsed = parse_lines(
        explode_non_blank_lines(
            lake_files(spark, {"any": "\n \r\n".join(expected_problems)})
        )
    )
    assert collect_sorted_tuples(parsed, "pos", "problem") == [
        (2 * n + 1, problem) for n, problem in enumerate(expected_problems.values())
    ]


def test_parse_lines_accepts_very_long_strings(spark):
    long_line = line(text="x" * 21_000_000)
    parsed = parse_lines(
        explode_non_blank_lines(
            lake_files(
                spark, {"any": f"{long_line}\n{long_line}{{}}\n{long_line[:-1]}"}
            )
        )
    )
    assert collect_sorted_tuples(
        parsed.selectExpr("pos", "problem", "length(text)")
    ) == [
        (1, None, 21_000_000),
        (2, "not_an_object", None),
        (3, "not_an_object", None),
    ]


def test_load_quarantines_invalid_lines_and_ignores_files_outside_layout(spark, folder):
    names = ["plain", "_1", ".a", "a%41", "a%2Fb", "a b+c:[é]*"]
    create_files(folder, {key(name): f"\n{line()}\ncut" for name in names})
    create_files(folder, {key("empty"): "", key("binary"): b"\xff\xfe"})
    create_files(
        folder,
        dict.fromkeys(
            [key("plain") + ".tmp", "raw/source=x/dt=2026-01-05.jsonl"], line()
        ),
    )
    quarantine = get_quarantine_table(spark, f"{folder}/quarantine")
    for _ in range(2):
        loaded = jobs.lake_read_files(spark, folder, folder, lake=folder)
    assert collect_sorted_tuples(
        loaded, "object_key", "extraction_name", "pos", "day"
    ) == sorted((key(name), name, 2, 5) for name in names)
    assert collect_sorted_tuples(quarantine.read(), "object_key", "pos") == sorted(
        [(key("binary"), 1), *((key(name), 3) for name in names)]
    )


def test_line_numbers_are_correct_across_file_splits(spark, folder):
    lines = ["" if number % 7 == 0 else f"é {number}\r" for number in range(1, 3000)]
    lines[0], lines[500] = "\ufeffmarked", "longer than a split" * 300
    create_files(
        folder,
        {key("a"): "\n".join(lines), key("b"): "\n".join(lines) + "\n", key("c"): "1"},
    )
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_lines = collect_sorted_tuples(
            read_lines(spark, folder, whole_bytes=2000), "file_name", "pos", "line"
        )
    assert numbered_lines == collect_sorted_tuples(
        read_lines(spark, folder), "file_name", "pos", "line"
    )
    assert numbered_lines == [
        *(
            (name, pos, text)
            for name in "ab"
            for pos, text in enumerate(lines, 1)
            if text
        ),
        ("c", 1, "1"),
    ]


def test_source_and_day_filters_prune_partitions(spark, folder):
    create_files(
        folder,
        dict.fromkeys(
            [key("a"), key("_b"), key("c", "reddit"), key("d", day="06")], line()
        ),
    )
    posts = [
        {"extraction_name": f"bulk {days}", "collected_at": at(days=days)}
        for days in (0, 1)
    ]
    RawLake(spark, folder).append(table(spark, "fetched_posts", posts))
    filtered = jobs.lake_read_files(spark, folder, lake=folder).where(
        "folder_source = 'x' AND day = 5"
    )
    with watching(f"{folder}/raw") as opened_files:
        plan = get_executed_plan(filtered)
    assert (
        collect_sorted_tuples(filtered, "extraction_name")
        == [("_b",), ("a",), ("bulk 0",)]
        and len(opened_files) == 3
    )
    assert (
        len(re.findall(r"FileScan text .* PartitionFilters: \[[^]]*day#\d+ = 5", plan))
        == 2
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_source_partition_value_of_named_files_is_not_decoded(spark, folder):
    create_files(folder, {key("a", "%41"): "1", key("b", "007"): "2"})
    assert collect_sorted_tuples(read_lines(spark, folder), "folder_source") == [
        ("%41",),
        ("007",),
    ]


def test_archive_is_restored_and_read_on_remote_store(spark, data_dir, remote):
    assert_matches_sql(
        jobs.lake_read_files(spark, data_dir, remote), data_dir, LAKE_READ_FILES
    )


def test_period_limits_read_to_matching_partitions(spark, folder):
    bodies = {
        key("a"): "1",
        key("b", "reddit"): "2",
        key("c", day="06"): "3",
        key("d", "bluesky", "06"): "4",
    }
    create_files(folder, bodies)
    invalid_lines = jobs.lake_invalid_lines(
        spark, folder, lake=folder, period="year=2026/month=01/day=05"
    )
    assert collect_sorted_tuples(invalid_lines, "line") == [("1",), ("2",)]


def test_upkeep_incrementally_processes_named_and_bulk_layouts(spark, tmp_path):
    lake_dir = f"{tmp_path}/lake"
    output_dir = f"{tmp_path}/upkeep"
    named_file_key = key("_a").replace("raw", "any/where")

    def run_upkeep():
        compacted = jobs.lake_upkeep(spark, lake_dir, lake_dir, output_dir, "any/where")
        return collect_sorted_tuples(
            compacted,
            "layout",
            "folder_source",
            "extraction_name",
            "pos",
            "job_id",
            "valid",
            "text",
        )

    create_files(lake_dir, {named_file_key: f"\n{line()[:-9]}", key("outside"): line()})
    assert run_upkeep() == [("named", "x", "_a", 2, None, False, None)]
    create_files(lake_dir, {named_file_key: f"\n{line()}"})
    posts = [{"pos": 7, "source": "a/b"}, {"pos": 8, "source": "", "url": None}]
    RawLake(spark, lake_dir, "any/where").append(table(spark, "fetched_posts", posts))
    expected = [
        ("bulk", "", "e", 8, "j", False, None),
        ("bulk", "a/b", "e", 7, "j", True, "oi"),
        ("named", "x", "_a", 2, None, True, "oi"),
    ]
    assert run_upkeep() == expected
    compacted_files = read_folder_files(f"{output_dir}/compacted")
    with watching(lake_dir) as opened_files:
        assert run_upkeep() == expected
    assert (
        not opened_files
        and read_folder_files(f"{output_dir}/compacted") == compacted_files
    )

    audit = get_audit_table(spark, output_dir).read()
    assert {
        path for (path,) in collect_sorted_tuples(audit, "object_key")
    } == read_folder_files(lake_dir).keys()
    findings = collect_sorted_tuples(
        audit.where("layout_ok"), "invalid_lines", "wrong_source", "wrong_day", "copies"
    )
    assert findings == [
        (0, False, False, 1),
        (0, False, False, 1),
        (1, False, False, 1),
    ]


def test_upkeep_reads_only_changed_partitions_and_leaves_no_stale_rows_for_parquet_readers(
    spark, any_store, folder
):
    def run_upkeep():
        with watching(f"{folder}/raw") as opened_files:
            jobs.lake_upkeep(spark, folder, any_store, any_store)
        return {Path(path).stem for path in opened_files}, collect_sorted_tuples(
            spark.read.parquet(f"{folder}/compacted"), "line"
        )

    create_files(
        folder,
        {
            key("a"): "a",
            key("b"): "b",
            key("c", day="06"): "c",
            key("d", day="07"): "d",
        },
    )
    run_upkeep()
    create_files(
        folder,
        {key("b"): "new b", key("d", day="07"): "", "notes.gz": "not compressed"},
    )
    assert run_upkeep() == ({"a", "b"}, [("a",), ("c",), ("new b",)])
    audit_rows = collect_sorted_tuples(
        get_audit_table(spark, folder).read(), "object_key", "line_count"
    )
    assert [count for _, count in audit_rows] == [0, 1, 1, 1, 0]


def test_purge_rewrites_only_affected_files(spark, any_store, folder):
    posts = [
        {"extraction_name": name}
        for name in ("gone", "kept", "gone", "unrecorded", "taken over")
    ]
    posts += [
        {"extraction_name": f"day {days}", "collected_at": at(days=days)}
        for days in (1, 2)
    ]
    lake = RawLake(spark, any_store)
    lake.append(table(spark, "fetched_posts", posts))
    create_files(
        folder, {key("na_med"): f"{line()}\r\n{line()}\r\n\xff".encode("latin-1")}
    )
    tasks = [
        {"job_id": "purged", "extraction_name": name}
        for name in ("gone", "na/med", "day 1", "taken over")
    ]
    tasks += [
        {"extraction_name": name, "started_at": at(hours=1)}
        for name in ("kept", "taken over")
    ]
    inputs = table(spark, "extraction_job_tasks", tasks), table(
        spark, "purge_requests", [{"job_id": "purged"}] * 2
    )
    (unaffected_file,) = Path(folder).rglob("day=07/part-*")
    original_mtime = unaffected_file.stat().st_mtime_ns

    assert collect_sorted_tuples(
        build_purge_report(lake, purge_posts(lake, *inputs)).drop(
            "source", "year", "month"
        )
    ) == [
        (5, 8, 5, 3, 3, 1),
        (6, 1, 1, 0, 0, 0),
        (7, 1, 0, 1, 1, 1),
    ]
    assert collect_sorted_tuples(lake.read(), "extraction_name") == [
        ("day 2",),
        ("kept",),
        ("taken over",),
        ("unrecorded",),
    ]
    files_after_purge = read_folder_files(folder)
    assert (
        files_after_purge[key("na_med")] == b""
        and unaffected_file.stat().st_mtime_ns == original_mtime
    )
    purge_posts(lake, *inputs)
    assert read_folder_files(folder) == files_after_purge


def test_missing_lake_reads_as_empty(spark, folder):
    assert read_lines(spark, folder).isEmpty()


def test_sample_lake_invalid_lines_match_audit_counts(spark, any_data_dir):
    audit_sql = f"SELECT object_key, invalid_lines FROM ({LAKE_FILE_AUDIT}) WHERE layout_ok AND invalid_lines > 0"
    invalid_counts = collect_sorted_tuples(
        jobs.lake_invalid_lines(spark, any_data_dir).groupBy("object_key").count()
    )
    assert invalid_counts and invalid_counts == sorted(
        run_sql(any_data_dir, audit_sql)[1]
    )


def test_audit_of_files_on_disk(spark, folder):
    bodies = {
        key("twice"): f"bad\n{line()}\n{line(collected_at='2026-01-06')}\n",
        key("twice", day="99"): line(source="reddit"),
        key("empty"): "",
    }
    create_files(folder, bodies | {"_stray": "bad\n"})
    assert collect_sorted_tuples(jobs.lake_file_audit(spark, folder, lake=folder)) == [
        ("_stray", False, 1, 1, False, None, None, None),
        (key("empty"), True, 0, 0, False, False, False, 1),
        (key("twice"), True, 3, 1, False, False, False, 2),
        (key("twice", day="99"), True, 1, 0, True, True, True, 2),
    ]


def test_compaction_writes_each_line_exactly_once(spark, folder):
    bodies = {
        key("a"): "same\r\n\nsame\né",
        key("b"): "same\n",
        key("c"): "",
        key("d", day="06"): " \n",
        "other": "x",
    }
    compacted_lake = CompactedLake(spark, f"{folder}/compacted")
    for _ in range(2):
        assert collect_sorted_tuples(
            compacted_lake.update(lake_files(spark, bodies))
        ) == [
            ("x", 2026, 1, 5, 3, 1, 4, 15, 1),
            ("x", 2026, 1, 6, 1, 0, 0, 0, 0),
        ]
    compacted_lake.update(lake_files(spark, bodies | {key("late"): "new"}))
    assert collect_sorted_tuples(
        compacted_lake.lines(), "extraction_name", "pos", "line"
    ) == [
        ("a", 1, "same\r"),
        ("a", 3, "same"),
        ("a", 4, "é"),
        ("b", 1, "same"),
        ("late", 1, "new"),
    ]
    assert Path(compacted_lake.path, "source=x/year=2026/month=01/day=05").is_dir()


def test_compaction_is_not_committed_when_output_differs_from_source(
    spark, folder, monkeypatch
):
    compacted_lake = CompactedLake(spark, f"{folder}/compacted")
    compacted_lake.update(lake_files(spark, {key("a"): "old"}))
    original_write = compacted_lake._write
    monkeypatch.setattr(
        compacted_lake,
        "_write",
        lambda lines, *args: original_write(lines.replace("new", "bad"), *args),
    )
    with pytest.raises(CompactionError):
        compacted_lake.update(lake_files(spark, {key("a"): "new"}))
    assert collect_sorted_tuples(compacted_lake.lines(), "line") == [("old",)]


def test_compaction_splits_large_partition_into_multiple_files(spark, folder):
    files = lake_files(
        spark, {key(f"f{number}"): "x" * 99 + "\n" for number in range(40)}
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        (report,) = collect_dicts(
            CompactedLake(spark, f"{folder}/compacted").update(
                files, target_file_bytes=500
            )
        )
    assert report["line_count"] == 40 and 1 < report["files_after"] <= 9


def test_compaction_report_matches_sample_lake_totals(spark, any_data_dir):
    expected = Counter()
    for row in read_stored_rows(any_data_dir, "lake_files"):
        if re.search(r"/day=\d\d/.+\.jsonl$", row["object_key"]):
            lines = [text for text in row["body"].split("\n") if text.strip()]
            expected.update(
                files_before=1,
                empty_files=not row["body"],
                line_count=len(lines),
                line_bytes=len("".join(lines).encode()),
            )
    report = collect_dicts(jobs.lake_compaction(spark, any_data_dir))
    assert {name: sum(row[name] for row in report) for name in expected} == expected
    assert all(
        bool(row["line_count"]) <= row["files_after"] <= row["files_before"]
        for row in report
    )


def test_only_new_posts_are_inserted(spark, folder):
    path = f"{folder}/posts"
    insert_new_posts(
        table(
            spark,
            "fetched_posts",
            [{"post_id": "old", "extraction_name": "earlier", "text": "stored"}],
        ),
        path,
    )
    rows = [
        {"post_id": "old"},
        {"post_id": "new", "text": "second", "collected_at": at(hours=1)},
        {"post_id": "new"},
    ]
    rows += [{"post_id": "new", "pos": 3}, {"post_id": " "}, {"post_id": None}]
    batch = table(spark, "fetched_posts", rows)
    assert collect_sorted_tuples(insert_new_posts(batch, path)) == [
        ("j", "x", "k", "e", 3, 1, 2)
    ]
    assert collect_sorted_tuples(insert_new_posts(batch, path)) == [
        ("j", "x", "k", "e", 3, 0, 3)
    ]
    assert collect_sorted_tuples(spark.read.parquet(path), "post_id", "text") == [
        ("new", "oi"),
        ("old", "stored"),
    ]


def test_upsert_updates_only_from_strictly_newer_rows(spark, folder):
    current_posts = get_current_posts_table(spark, folder)
    current_posts.replace(
        table(
            spark,
            "lake_posts",
            [
                {"post_id": post_id, "score": 1}
                for post_id in ("older", "tied", "newer")
            ],
        )
    )
    hour_offsets = {"older": -1, "tied": 0, "newer": 1, "unknown": -1, "\t": 1}
    batch = table(
        spark,
        "fetched_posts",
        [
            {"post_id": post_id, "collected_at": at(hours=offset)}
            for post_id, offset in hour_offsets.items()
        ],
    )
    expected = [
        ("newer", None, "updated"),
        ("older", 1, "kept"),
        ("tied", 1, "kept"),
        ("unknown", None, "inserted"),
    ]
    assert (
        collect_sorted_tuples(
            upsert_current_posts(batch, current_posts), "post_id", "score", "outcome"
        )
        == expected
    )
    assert collect_sorted_tuples(
        upsert_current_posts(batch, current_posts), "post_id", "score", "outcome"
    ) == [(*row[:2], "kept") for row in expected]


def test_lineage_attributes_file_to_latest_matching_task(spark):
    tasks = [
        {"job_id": "late", "started_at": at(hours=1)},
        {"job_id": "z"},
        {"job_id": "other", "source": "reddit"},
    ]
    posts = table(spark, "lake_posts", [{}, {"extraction_name": "lost"}])
    lineage = with_lineage(
        posts,
        table(spark, "extraction_job_tasks", tasks),
        table(spark, "extraction_jobs", []),
    )
    assert collect_sorted_tuples(
        lineage, "extraction_name", "job_id", "job_status"
    ) == [("e", "late", None), ("lost", None, None)]


def test_reconciliation_findings(spark):
    posts = table(
        spark,
        "lake_posts",
        [
            {"extraction_name": name}
            for name in ("sound", "unrecorded", "unfinished", "short")
        ],
    )
    ledger_entries = [
        ("sound", "completed", 1),
        ("unfinished", "running", 0),
        ("short", "completed", 2),
        ("missing", "completed", 2),
    ]
    ledger_entries += [("failed", "failed", 0), (None, "completed", 5)]
    tasks = [
        {"extraction_name": name, "status": status, "inserted_count": count}
        for name, status, count in ledger_entries
    ]
    findings = reconcile_with_ledger(posts, table(spark, "extraction_job_tasks", tasks))
    assert dict(collect_sorted_tuples(findings, "extraction_name", "finding")) == {
        "unrecorded": "unrecorded_file",
        "unfinished": "unfinished_task",
        "missing": "missing_file",
        "short": "count_differs",
    }


def test_sample_lake_json_lines_round_trip(spark, any_data_dir):
    expected = {
        (row["extraction_name"], row["pos"]): to_serialized_post(row)
        for row in read_stored_rows(any_data_dir, "lake_posts")
    }
    serialized_rows = collect_dicts(jobs.post_json_lines(spark, any_data_dir))
    assert {
        (row["extraction_name"], row["pos"]): json.loads(row["json_line"])
        for row in serialized_rows
    } == expected
    assert all(
        json.loads(row["json_line"])["created_at"] == row["created_at_text"]
        for row in serialized_rows
    )


def test_export_fully_replaces_previous_export(spark, any_store, folder):
    cards = [{"href": f"/status/{number}"} for number in range(12)]
    cards.append({"extraction_name": "_no/posts", "text_raw": None})
    export_x_searches(
        table(spark, "x_cards", [*cards, {"extraction_name": "gone"}]), 11, any_store
    )
    exported = export_x_searches(table(spark, "x_cards", cards), 6, any_store)
    assert collect_sorted_tuples(exported.drop("document", "preview")) == [
        ("_no/posts", 0, None, None),
        ("e", 6, "0", "5"),
    ]
    assert [
        preview.count("fonte=x")
        for (preview,) in collect_sorted_tuples(exported, "preview")
    ] == [0, 5]
    latest_files = read_folder_files(VersionedFolder(spark, folder).newest())
    assert {
        name: len(json.loads(body))
        for name, body in latest_files.items()
        if name.endswith(".json")
    } == {
        "e.json": 6,
        "%5Fno%2Fposts.json": 0,
    }


def test_sample_search_export_matches_sql(spark, any_data_dir):
    columns, rows = run_sql(any_data_dir, f"{X_SEARCH_POSTS} ORDER BY pos")
    expected = {
        card["extraction_name"]: []
        for card in read_stored_rows(any_data_dir, "x_cards")
    }
    for row in rows:
        expected[row[0]].append(to_serialized_post(dict(zip(columns, row))))
    exported = jobs.x_search_export(spark, any_data_dir)
    documents = collect_sorted_tuples(exported, "extraction_name", "document")
    assert {name: json.loads(document) for name, document in documents} == expected

    previews_sql = f"""
        SELECT extraction_name, string_agg({TEXT_BLOCK}, chr(10) || chr(10) ORDER BY pos) AS preview
        FROM ({X_SEARCH_POSTS}) WHERE pos <= 5 GROUP BY ALL"""
    assert_matches_sql(
        exported.where("post_count > 0").select("extraction_name", "preview"),
        any_data_dir,
        previews_sql,
    )


def test_reading_many_small_files_by_key_matches_file_scan(spark, folder, monkeypatch):
    bodies = ["\ufeffa\r\n\n \nb", "", "c\n", b"\xff\n", "é\n" * 50]
    create_files(
        folder,
        {
            f"raw/source=x/year=2026/month=01/day=0{n}/f.jsonl": b
            for n, b in enumerate(bodies, 1)
        },
    )
    lake = RawLake(spark, folder)
    lines_by_scan = lake.lines()
    monkeypatch.setattr("postlake.lake.lines.MAX_SCANNED_FILES", 2)
    lines_by_key = lake.lines()
    assert lines_by_key.dtypes == lines_by_scan.dtypes and not lines_by_key.inputFiles()
    assert Counter(lines_by_key.collect()) == Counter(lines_by_scan.collect())
    with watching(f"{folder}/raw") as opened_files:
        assert collect_sorted_tuples(lines_by_key.where("day = 3"), "line") == [("c",)]
    assert opened_files == {"source=x/year=2026/month=01/day=03/f.jsonl"}
    assert collect_sorted_tuples(
        lake.line_counts(lines_by_scan, whole_bytes=100), "line_count"
    ) == [(1,), (1,), (2,), (50,)]
