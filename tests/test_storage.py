"""Tests for stored tables, the shared workspace folder and named files."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postlake.storage import folders, workspace
from postlake.storage.files import FileStore
from postlake.storage.named_files import (
    delete_matching_rows,
    rewrite_files,
    write_lines,
)
from postlake.storage.skipping import MAX_KEYS, MAX_RANGES, build_time_range_filter
from postlake.storage.stored_table import StoredTable
from postlake.tables import create_small_df
from tests.helpers import (
    measure_bytes_read,
    create_files,
    read_folder_files,
    sql_settings,
    collect_sorted_tuples,
)

FIELDS = {"name": "string", "amount": "bigint"}
FRAGMENT_FIELDS = {"object_key": "string", "pos": "int", "text": "string"}


def make_amounts(spark, **values):
    return create_small_df(spark, list(values.items()), FIELDS)


def test_missing_table_reads_as_empty_with_schema(spark, folder):
    table = StoredTable(spark, f"{folder}/absent", FIELDS, ["name"])
    assert not table.exists()
    assert dict(table.read().dtypes) == FIELDS and table.read().isEmpty()


def test_upsert_keeps_latest_row_across_compactions(spark, folder):
    table = StoredTable(spark, folder, FIELDS, ["name"], gather_after=4)
    expected = {}
    for changes in (
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {"b": None},
        {"a": 4},
        {"d": 5},
    ):
        table.upsert(make_amounts(spark, **changes))
        expected |= changes
        assert dict(collect_sorted_tuples(table.read())) == expected
    assert len(table.superseded_paths()) == 4


def test_batch_replay_is_idempotent_after_compaction(spark, folder):
    def sum_amounts(df):
        return df.groupBy("name").agg(F.sum("amount").alias("amount"))

    table = StoredTable(
        spark, folder, FIELDS, ["name"], merge=sum_amounts, gather_after=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(make_amounts(spark, a=1, **{f"only_{batch_id}": 1}), batch_id)
    assert dict(collect_sorted_tuples(table.read())) == {
        "a": 4,
        "only_0": 1,
        "only_1": 1,
        "only_2": 1,
        "only_3": 1,
    }


def test_concurrent_writers_do_not_lose_updates(spark, folder):
    def write(writer):
        table = StoredTable(spark, folder, FIELDS, ["name"], gather_after=3)
        for amount in range(4):
            table.upsert(
                make_amounts(spark, **{writer: amount, f"{writer} {amount}": amount})
            )
            assert dict(collect_sorted_tuples(table.read()))[writer] == amount

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, "abcd"))
    expected = dict.fromkeys("abcd", 3) | {
        f"{writer} {amount}": amount for writer in "abcd" for amount in range(4)
    }
    assert collect_sorted_tuples(
        StoredTable(spark, folder, FIELDS, ["name"]).read()
    ) == sorted(expected.items())


def test_slow_write_commits_without_overwriting_newer_updates(
    spark, folder, monkeypatch
):
    slow_writer, fast_writer = (
        StoredTable(spark, folder, FIELDS, ["name"], gather_after=2) for _ in range(2)
    )
    original_save = slow_writer._save

    def save_after_competing_writes(df, path):
        monkeypatch.undo()
        for amount in (1, 2, 3):
            fast_writer.upsert(make_amounts(spark, both=amount))
        original_save(df, path)

    monkeypatch.setattr(slow_writer, "_save", save_after_competing_writes)
    slow_writer.upsert(make_amounts(spark, both=0, slow=0))
    assert collect_sorted_tuples(fast_writer.read()) == [("both", 3), ("slow", 0)]


def test_lookup_reads_similar_bytes_from_10x_larger_table(spark, folder):
    def measure_lookup_bytes(num_rows):
        table = StoredTable(
            spark, f"{folder}/{num_rows}", FIELDS, ["name"], find_by=["name"]
        )
        df = spark.range(0, num_rows, 1, 1).selectExpr(
            "md5(string(id)) AS name", "id AS amount"
        )
        table.replace(df)
        matched_df = table.matching(df.where("amount = 7"))
        assert collect_sorted_tuples(matched_df, "amount") == [(7,)]
        return measure_bytes_read(spark, matched_df.collect)

    assert 0 < measure_lookup_bytes(500_000) < 1.3 * measure_lookup_bytes(50_000)


def test_lookup_handles_edge_case_keys_and_any_batch_size(spark, folder):
    table = StoredTable(spark, folder, FIELDS, ["name"], find_by=["name"])
    edge_case_df = make_amounts(
        spark, **dict.fromkeys(["", "it's", "a\\", "${env:HOME}", "é🔥\n"], 0)
    )
    many_keys_df = spark.range(MAX_KEYS + 1).selectExpr(
        "string(id) AS name", "id AS amount"
    )
    null_key_df = create_small_df(spark, [(None, 0)], FIELDS)
    table.replace(edge_case_df.union(many_keys_df).union(null_key_df))
    for batch_df in (edge_case_df, many_keys_df, null_key_df, edge_case_df.limit(0)):
        assert collect_sorted_tuples(table.matching(batch_df)) == collect_sorted_tuples(
            batch_df
        )


def test_time_range_filter_covers_batch_and_skips_long_gaps(spark):
    hours_df = spark.range(20_000).selectExpr(
        "id", "timestamp_seconds(id * 3600) AS at"
    )
    batch_df = hours_df.where(
        f"id IN (5, 9000) OR (id >= {20_000 - 4 * MAX_RANGES} AND id % 2 = 0)"
    )
    filtered_df = hours_df.where(build_time_range_filter(batch_df.select("at")))
    assert (
        batch_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() < 4 * MAX_RANGES
    )


def test_erased_rows_are_purged_from_files_and_not_restored_by_replay(spark, any_store):
    table = StoredTable(spark, any_store, FIELDS, ["name"], gather_after=3)
    for batch_id in range(4):
        table.upsert(make_amounts(spark, gone=batch_id, kept=batch_id), batch_id)
    deleted_keys_df = make_amounts(spark, gone=0).select("name")
    table.delete(deleted_keys_df)
    assert table.erase(deleted_keys_df) == 6 and table.erase(deleted_keys_df) == 0
    assert (
        collect_sorted_tuples(table.upsert(make_amounts(spark, gone=3, kept=3), 3))
        == collect_sorted_tuples(table.read())
        == [("kept", 3)]
    )
    assert set(
        collect_sorted_tuples(
            spark.read.parquet(any_store, recursiveFileLookup=True), "name"
        )
    ) == {("kept",)}


def test_deletes_persist_without_compaction_markers_and_after_retention(
    spark, tmp_path
):
    table = StoredTable(spark, f"{tmp_path}/table", FIELDS, ["name"], gather_after=2)
    table.replace(make_amounts(spark, gone=0, back=0, kept=0))
    table.delete(make_amounts(spark, gone=0, back=0).select("name"))
    for amount in (1, 2, 3, 4):
        table.upsert(make_amounts(spark, back=amount))
    superseded_names = [Path(path).name for path in table.superseded_paths()]
    for copy_name, excluded_patterns in {
        "without notes": ["*_GATHERED*"],
        "after retention": superseded_names,
    }.items():
        shutil.copytree(
            table.path,
            tmp_path / copy_name,
            ignore=shutil.ignore_patterns(*excluded_patterns),
        )
        assert collect_sorted_tuples(
            StoredTable(spark, f"{tmp_path}/{copy_name}", FIELDS, ["name"]).read()
        ) == [("back", 4), ("kept", 0)]
    assert len(superseded_names) == 6


def test_failed_write_preserves_previous_snapshot(spark, folder):
    table = StoredTable(spark, folder, FIELDS, ["name"])
    table.replace(make_amounts(spark, a=1))
    snapshot_df = table.read()
    failing_df = spark.range(4).selectExpr(
        "'a' AS name", "if(id = 3, raise_error('stopped'), id) AS amount"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.replace(make_amounts(spark, b=2))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("a", 1)], [("b", 2)])


def test_stage_writes_to_configured_checkpoint_dir(spark):
    staged_df = workspace.stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    unscoped_folder = workspace.create_scratch_folder(spark)
    with workspace.scratch_scope():
        scoped_folder = workspace.create_scratch_folder(spark)
        assert folders.exists(spark, scoped_folder)
    assert folders.exists(spark, unscoped_folder) and not folders.exists(
        spark, scoped_folder
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


def test_named_files_round_trip_including_empty_and_hidden_files(
    spark, any_store, folder
):
    store = FileStore(spark, f"{any_store}/with space")
    lines = [("a/b/long.txt", pos, f"é{pos}") for pos in reversed(range(50))]
    lines += [("a/.hidden", 0, "h"), ("_empty", 0, None), ("_a%41/_b", 0, "")]
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for rows in ([("_empty", 0, "replaced")], lines):
            assert write_lines(
                store,
                create_small_df(spark, rows, FRAGMENT_FIELDS),
                ["pos"],
                F.col("text"),
            ).isEmpty()
    non_empty_files = {
        "a/.hidden": "h\n",
        "a/b/long.txt": "".join(f"é{pos}\n" for pos in range(50)),
        "_a%41/_b": "\n",
    }
    assert read_folder_files(f"{folder}/with space") == {"_empty": b""} | {
        key: non_empty_files[key].encode() for key in non_empty_files
    }
    scanned_df = store.scan(store.entries(), "text", {"body": "string"}, wholetext=True)
    assert (
        dict(collect_sorted_tuples(scanned_df, "file_key", "body")) == non_empty_files
    )


def test_write_errors_are_isolated_per_file(spark, any_store, folder):
    create_files(folder, {"taken": "by a file"})
    df = create_small_df(
        spark, [("taken/a", 0, "a"), ("free/b", 0, "b")], FRAGMENT_FIELDS
    )
    errors_df = write_lines(
        FileStore(spark, any_store), df, [], F.col("text"), isolate_errors=True
    )
    assert collect_sorted_tuples(
        errors_df.where("write_error <> ''"), "object_key"
    ) == [("taken/a",)]
    assert read_folder_files(folder) == {"taken": b"by a file", "free/b": b"b\n"}


def test_rewrite_rejects_concurrently_modified_file(spark, folder):
    create_files(folder, {"a": "first\nsecond\n"})
    store = FileStore(spark, folder)
    stale_entries = store.entries()
    create_files(folder, {"a": "second\n"})
    with pytest.raises(OSError, match="Another writer"):
        rewrite_files(
            store,
            stale_entries,
            spark.sql("SELECT 'a' AS file_key, 'first' AS line"),
            "text",
        )
    assert read_folder_files(folder) == {"a": b"second\n"}


def test_lists_all_files_in_wide_directory_tree(spark, folder):
    keys = sorted(f"{outer}/{inner}/file" for outer in range(30) for inner in range(40))
    create_files(folder, dict.fromkeys(keys, "ab"))
    assert [file[:2] for file in FileStore(spark, folder).entries()] == [
        (key, 2) for key in keys
    ]


def test_rejects_path_traversal_in_object_key(spark, any_store, folder):
    df = create_small_df(spark, [("../outside", 0, "")], FRAGMENT_FIELDS)
    with pytest.raises((PySparkException, ValueError), match="leads out of its folder"):
        write_lines(FileStore(spark, f"{any_store}/root"), df, [], F.col("text"))
    assert not read_folder_files(folder)


def test_checksummed_file_remains_readable_by_spark_after_rewrite(spark, any_store):
    spark.range(0, 3, 1, 1).write.parquet(f"{any_store}/rows")
    store = FileStore(spark, f"{any_store}/rows")
    assert (
        delete_matching_rows(
            store, store.data_files(), {"id": "bigint"}, spark.range(1)
        )
        == 1
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{any_store}/rows")) == [
        (1,),
        (2,),
    ]
