"""Tests for purging jobs from the lake, its compacted copy and an entire output folder. The service is mocked."""

import shutil
from pathlib import Path

import pytest

from postlake.cli import main
from postlake.lake.merge import get_lake_key_index
from postlake.lake.purge import purge_posts
from postlake.lake.raw import RawLake
from postlake.lake.upkeep import get_compacted_lake
from postlake.ledger.store import Ledger
from postlake.plans.purge import find_related_tasks, purge_jobs
from postlake.plans.summary import erase_summaries, summarize
from postlake.storage import folders
from postlake.storage.files import FileStore
from tests.captures import reddit_response
from tests.helpers import (
    at,
    create_files,
    get_executed_plan,
    table,
    collect_sorted_tuples,
    watching,
)

DAY_PARTITION = "raw/source=x/year=2026/month=01/day=05"


def append(lake, *extraction_names, days=0):
    """Append two posts per extraction and return the new file keys. Each name's first character is its job ID."""
    rows = [
        {"extraction_name": name, "job_id": name[0], "collected_at": at(days=days)}
        for name in extraction_names * 2
    ]
    existing_keys = {file.object_key for file in lake.files()}
    lake.append(table(lake.spark, "fetched_posts", rows))
    return {file.object_key for file in lake.files()} - existing_keys


def purge(lake, job_id, *extraction_names, **options):
    tasks = [
        {"job_id": name[0], "keyword": name, "extraction_name": name}
        for name in extraction_names
    ]
    requests = table(lake.spark, "purge_requests", [{"job_id": job_id}])
    return purge_posts(
        lake, table(lake.spark, "extraction_job_tasks", tasks), requests, **options
    )


def collect_column_values(df, column="origin.extraction_name"):
    return [value for (value,) in collect_sorted_tuples(df, column)]


def test_purge_opens_only_affected_files_in_lake_and_compacted_copy(spark, folder):
    lake = RawLake(spark, folder)
    compacted = get_compacted_lake(spark, folder)
    affected_keys = append(lake, "a1", "b1") | {f"{DAY_PARTITION}/a2.jsonl"}
    append(lake, "b2")
    append(lake, "b3", days=1)
    create_files(
        folder, {f"{DAY_PARTITION}/a2.jsonl": "a\n", f"{DAY_PARTITION}/b4.jsonl": "b\n"}
    )
    compacted.follow(lake, lake.files())

    with watching(folder) as opened_keys:
        report = purge(lake, "a", "a1", "a2", "b1", "b2", "b3", "b4", copy=compacted)
    compacted_key = f"{DAY_PARTITION.replace('raw', 'compacted')}/lines-0.parquet"
    assert {key for key in opened_keys if "source=" in key} == affected_keys | {
        compacted_key
    }
    assert collect_sorted_tuples(report, "job_id", "day", "rows_deleted") == [
        ("a", 5, 3)
    ]
    remaining = ["b1", "b1", "b2", "b2", "b3", "b3", "b4"]
    for _ in range(2):
        assert (
            collect_column_values(lake.lines())
            == collect_column_values(
                spark.read.parquet(compacted.path), "extraction_name"
            )
            == remaining
        )
        compacted.follow(lake, lake.files())


def test_indexed_only_purge_does_not_list_lake_directories(spark, folder, monkeypatch):
    lake = RawLake(spark, folder)
    listed_paths = []
    original_children = folders.children
    affected_keys = append(lake, "a1", "b1")
    append(lake, "b2", days=1)
    monkeypatch.setattr(
        folders,
        "children",
        lambda spark, paths: listed_paths.extend(paths)
        or original_children(spark, paths),
    )
    purge(lake, "a", "a1", indexed_only=True)
    listed_keys = {path.removeprefix(f"{lake.store.root}/") for path in listed_paths}
    assert {key for key in listed_keys if key.startswith("raw")} == affected_keys
    assert collect_column_values(lake.lines()) == ["b1", "b1", "b2", "b2"]


def test_erase_removes_post_keys_and_keeps_index_usable(spark, folder):
    lake = RawLake(spark, folder)
    rows = [
        {"extraction_name": f"{job}1", "job_id": job, "post_id": job} for job in "abc"
    ]
    posts = table(spark, "fetched_posts", rows)
    lake.append(posts.where("job_id < 'c'"))
    lake.append(posts.where("job_id = 'c'"))
    assert get_lake_key_index(lake).stored(posts).count() == 3
    purge(lake, "a", "a1", erase=True)
    assert collect_sorted_tuples(
        spark.read.parquet(lake.keys_path, recursiveFileLookup=True), "post"
    ) == [("1:xc",)]
    assert collect_sorted_tuples(get_lake_key_index(lake).stored(posts), "post_id") == [
        ("b",),
        ("c",),
    ]


def test_compacted_copy_is_purged_when_raw_files_are_missing(spark, folder):
    lake = RawLake(spark, f"{folder}/lake")
    compacted = get_compacted_lake(spark, folder)
    append(lake, "a1")
    append(lake, "b1", days=1)
    compacted.follow(lake, lake.files())
    purge(RawLake(spark, f"{folder}/emptied"), "a", "a1", copy=compacted)
    assert collect_column_values(
        spark.read.parquet(compacted.path), "extraction_name"
    ) == ["b1", "b1"]


def test_purge_deletes_job_attempts_missing_from_ledger(spark, folder):
    lake = RawLake(spark, folder)
    append(lake, "a superseded", "a1", "b unrecorded")
    purge(lake, "a", "a1")
    assert collect_column_values(lake.lines()) == ["b unrecorded"] * 2


def test_first_purge_indexes_external_files_and_preserves_their_bytes(spark, folder):
    external_lake = RawLake(spark, f"{folder}/elsewhere")
    (shared_key,), job_b_keys = append(external_lake, "a1", "c1"), append(
        external_lake, "b1"
    )
    shutil.copytree(f"{folder}/elsewhere/raw", f"{folder}/lake/raw")
    # Append a synthetic corrupt line.
    with Path(folder, "lake", shared_key).open("ab") as file:
        file.write(b"\xff cut\r\n")
    lake = RawLake(spark, f"{folder}/lake")
    purge(lake, "a", "a1")
    with watching(f"{folder}/lake") as opened_keys:
        purge(lake, "b", "b1")
    assert {key for key in opened_keys if key.startswith("raw/")} == job_b_keys
    assert (
        collect_column_values(lake.lines()) == [None, "c1", "c1"]
        and b"\xff cut\r\n" in Path(folder, "lake", shared_key).read_bytes()
    )


def test_interrupted_purge_loses_no_data_and_completes_on_retry(spark, folder):
    class InterruptingStore(FileStore):
        def place(self, key, staged):
            super().place(key, staged)
            raise InterruptedError

    lake = RawLake(spark, folder)
    append(lake, "a1", "b1")
    append(lake, "a2", "b2", days=1)
    with pytest.raises(InterruptedError):
        purge(RawLake(spark, folder, storage=InterruptingStore), "a", "a1", "a2")
    assert collect_column_values(lake.lines()) == ["a2", "a2", "b1", "b1", "b2", "b2"]
    purge(lake, "a", "a1", "a2")
    assert collect_column_values(lake.lines()) == ["b1", "b1", "b2", "b2"]


def test_purge_removes_job_from_all_tables_and_lake_files(spark, tmp_path):
    response = reddit_response({"id": "a"}, {"id": "b"})
    output = f"{tmp_path}/output"
    (tmp_path / "keywords.txt").write_text("um\ndois")
    collect_args = [
        "collect",
        "--keywords",
        f"{tmp_path}/keywords.txt",
        "--fetch",
        "--sources",
        "reddit",
    ]
    collect_args += ["--output", output]
    for job_id, layout in {"gone": "bulk", "gone too": "named", "kept": "bulk"}.items():
        assert (
            main(
                [*collect_args, "--job-id", job_id, "--layout", layout],
                lambda url, timeout: response,
            )
            == 0
        )
    lake = RawLake(spark, output)
    get_compacted_lake(spark, output).follow(lake, lake.files())

    requests = table(
        spark,
        "purge_requests",
        [{"job_id": job_id} for job_id in ("gone", "gone", "gone too", "other")],
    )
    report = purge_jobs(requests, output, upkeep_output=output, erase=True)
    assert collect_sorted_tuples(report) == [
        ("gone", True, 2, 4),
        ("gone too", True, 2, 4),
        ("other", False, 0, 0),
    ]
    assert collect_sorted_tuples(lake.lines(), "origin.job_id") == [("kept",)] * 4
    assert (
        collect_sorted_tuples(
            Ledger(spark, f"{output}/ledger").tasks(), "job_id", "status"
        )
        == [("kept", "completed")] * 2
    )
    parquet_files = [
        str(path)
        for path in Path(output).rglob("*.parquet")
        if path.is_file() and "_folders" not in path.parts
    ]
    assert set(
        collect_sorted_tuples(
            spark.read.schema("job_id string").parquet(
                *parquet_files, recursiveFileLookup=True
            )
        )
    ) == {("kept",)}
    tombstones = spark.read.text(f"{output}/_purges", recursiveFileLookup=True)
    assert collect_sorted_tuples(tombstones) == collect_sorted_tuples(
        requests.selectExpr("sha2(job_id, 256)").distinct()
    )
    summaries = spark.read.text(f"{output}/summaries", recursiveFileLookup=True)
    assert collect_sorted_tuples(summaries) == [
        ("Job kept completed: 4 fetched, 4 inserted, 0 duplicates.",)
    ]


def test_purge_merges_only_related_tasks_and_keeps_files_overwritten_by_later_job(
    spark, folder
):
    lake = RawLake(spark, folder)
    ledger = Ledger(spark, f"{folder}/ledger")
    history_exprs = [
        "md5(string(id)) AS job_id",
        "sha(string(id)) AS extraction_name",
        "'x' AS source",
        "'k' AS keyword",
    ]
    ledger.task_table.upsert(spark.range(50_000).selectExpr(*history_exprs))
    tasks = [
        {"job_id": "a", "keyword": name, "extraction_name": name}
        for name in ("own", "shared")
    ]
    tasks.append(
        {"job_id": "b", "extraction_name": " shared ", "started_at": at(hours=1)}
    )
    ledger.task_table.upsert(table(spark, "extraction_job_tasks", tasks))
    create_files(
        folder,
        {f"{DAY_PARTITION}/own.jsonl": "a\n", f"{DAY_PARTITION}/shared.jsonl": "b\n"},
    )

    job_ids = table(spark, "purge_requests", [{"job_id": "a"}]).select("job_id")
    related_tasks = find_related_tasks(job_ids, ledger, lake)
    assert collect_column_values(related_tasks, "job_id") == [
        *"aab"
    ] and "In(job_id, [a,b])" in get_executed_plan(related_tasks)
    assert collect_sorted_tuples(purge_jobs(job_ids, folder)) == [("a", False, 2, 1)]
    assert collect_column_values(lake.lines()) == ["shared"]


def test_erase_removes_only_requested_jobs_from_shared_summary(spark, any_store):
    rows = [
        {"job_id": job_id, "status": "failed", "error_message": "a: x, 'k'"}
        for job_id in ("a", "a: b", "c\nd")
    ]
    summarize(
        table(spark, "extraction_jobs", rows),
        table(spark, "extraction_job_tasks", rows),
        any_store,
    )
    erase_summaries(table(spark, "purge_requests", rows[::2]), any_store)
    assert [
        line
        for (line,) in spark.read.text(any_store, recursiveFileLookup=True).collect()
    ] == [
        "Job a: b: x, 'k' failed: a: x, 'k'",
        "Job a: b failed: 0 fetched, 0 inserted, 0 duplicates.",
    ]
