"""Helpers for building test tables and comparing results. All test posts, accounts and keywords are synthetic."""

import math
import os
import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from postlake.schemas import POST_FIELDS, TABLE_SCHEMAS
from postlake.storage.files import FileStore
from postlake.tables import create_small_df

START = datetime(2026, 1, 5, tzinfo=UTC)


def at(**offset):
    """Return a timestamp offset from ``START``, which is a Monday at midnight."""
    return START + timedelta(**offset)


_POST_DEFAULTS = {
    "post_id": "p",
    "source": "x",
    "author": "Ana",
    "collected_at": START,
    "text": "oi",
    "url": "",
}
_ATTEMPT_DEFAULTS = {
    "extraction_name": "e",
    "job_id": "j",
    "source": "x",
    "keyword": "k",
    "collected_at": START,
}
_COUNT_DEFAULTS = {"fetched_count": 0, "inserted_count": 0, "duplicate_count": 0}
_TOTAL_DEFAULTS = {"total_fetched": 0, "total_inserted": 0, "total_duplicates": 0}
_JOB_SETTINGS = {"total_keywords": 1, "per_keyword_limit": 20}

DEFAULTS = {
    "keyword_lines": {"keywords_path": "config/keywords.txt"},
    "run_settings": {"job_id": "j", "requested_at": START},
    "responses": _ATTEMPT_DEFAULTS | {"scroll_round": 0},
    "x_cards": _ATTEMPT_DEFAULTS | {"scroll_round": 0, "text_raw": "oi"},
    "fetched_posts": _ATTEMPT_DEFAULTS | _POST_DEFAULTS,
    "lake_posts": _ATTEMPT_DEFAULTS | _POST_DEFAULTS,
    "lake_files": {"modified_at": START},
    "extraction_jobs": {"job_id": "j", "status": "completed", "started_at": START}
    | _JOB_SETTINGS
    | _TOTAL_DEFAULTS,
    "extraction_job_tasks": _ATTEMPT_DEFAULTS
    | _COUNT_DEFAULTS
    | {"status": "completed", "started_at": START},
    "ledger_events": _ATTEMPT_DEFAULTS
    | _COUNT_DEFAULTS
    | _JOB_SETTINGS
    | {"status": "completed", "event_at": START},
    "purge_requests": {"requested_at": START},
}


def make_records(table_name, rows):
    """Fill in partial rows with the table's defaults. Positions and sequence numbers auto-increment unless given."""
    numbered_rows = [
        dict.fromkeys(["pos", "card_pos", "line_no", "seq"], n) | row
        for n, row in enumerate(rows, 1)
    ]
    return [
        {
            field: (DEFAULTS[table_name] | row).get(field)
            for field in TABLE_SCHEMAS[table_name]
        }
        for row in numbered_rows
    ]


def table(spark, table_name, rows):
    return create_small_df(
        spark,
        [tuple(row.values()) for row in make_records(table_name, rows)],
        TABLE_SCHEMAS[table_name],
    )


def post(**values):
    return dict.fromkeys(POST_FIELDS) | _POST_DEFAULTS | values


def collect_dicts(df):
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=_sort_key)


def _sort_key(row):
    return [(value is not None, value) for value in row]


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""
    actual, expected = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    extra, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    assert len(extra) == len(missing), f"extra: {extra[:3]}, missing: {missing[:3]}"
    for got, wanted in zip(extra, missing):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def assert_matches_sql(df, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(collect_sorted_tuples(df), expected)


@contextmanager
def sql_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_folder_files(folder):
    """Return each file's bytes keyed by relative path, excluding Hadoop checksum files."""
    paths = (
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and path.suffix != ".crc"
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def create_files(folder, contents_by_path):
    for path, content in contents_by_path.items():
        Path(folder, path).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


@contextmanager
def watching(folder):
    """Yield a set filled on exit with the keys of existing files opened or replaced in the block, based on atime."""
    paths = [path for path in Path(folder).rglob("*") if path.is_file()]
    accessed_keys = set()
    for path in paths:
        os.utime(path, ns=(0, path.stat().st_mtime_ns))
    yield accessed_keys
    accessed_keys.update(
        str(path.relative_to(folder)) for path in paths if path.stat().st_atime_ns
    )


def measure_bytes_read(spark, action):
    """Return the number of bytes Spark reads from local files while running ``action``."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    with sql_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = statistics.getLong("bytesRead")
        action()
        return statistics.getLong("bytesRead") - bytes_before


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def track_broadcast_columns(monkeypatch):
    """Return a set that accumulates the columns broadcast in the plans of subsequent Parquet writes."""
    columns = set()
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        columns.update(
            re.findall(
                r"(\w+)#", " ".join(re.findall(r"BroadcastExchange .*\n(.*)", plan))
            )
        )
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return columns


def track_driver_file_keys(monkeypatch):
    """Return a set that accumulates the keys of files the driver subsequently lists or passes to a scan."""
    keys = set()
    original_entries = FileStore.entries
    original_scan = FileStore.scan

    def record_keys(files):
        keys.update(file.object_key for file in files)
        return files

    monkeypatch.setattr(
        FileStore, "entries", lambda *args: record_keys(original_entries(*args))
    )
    monkeypatch.setattr(
        FileStore,
        "scan",
        lambda store, files, *args, **kwargs: original_scan(
            store, record_keys(files), *args, **kwargs
        ),
    )
    return keys
