"""Support custom sources through pluggable fetch functions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlake.functions.times import utc_day
from postlake.schemas import POST_FIELDS, REQUIRED_POST_FIELDS, TASK_KEY, to_ddl
from postlake.sources.lanes import partition_by_concurrency
from postlake.storage.stored_table import StoredTable

# Takes a keyword and a limit and returns posts as mappings of post fields. Runs on the executors.
Fetcher = Callable[[str, int], Iterable[Mapping[str, Any]]]

_CALLS_PER_BATCH = 256
_CALL_FIELDS = dict.fromkeys([*TASK_KEY, "extraction_name"], "string") | {
    "posts": f"array<struct<{to_ddl(POST_FIELDS)}>>",
    "error_message": "string",
}


def open_calls_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, path, _CALL_FIELDS, ["job_id", "extraction_name"], find_by=["job_id"]
    )


def call_fetcher(
    tasks: DataFrame,
    fetcher: Fetcher,
    calls_path: str,
    max_connections: int | None = None,
) -> DataFrame:
    """Call ``fetcher`` for each task and return its ``posts``, or an ``error_message`` if the call fails.

    Results are persisted at ``calls_path``, like captures for the built-in sources. A restarted task
    reuses a successful result, since calling again might not return the posts already stored.
    """
    calls_table = open_calls_table(tasks.sparkSession, calls_path)
    successful_calls = calls_table.matching(tasks).where("error_message IS NULL")
    pending_tasks = partition_by_concurrency(
        tasks.join(successful_calls, "extraction_name", "left_anti"), max_connections
    )
    schema = StructType.fromDDL(to_ddl(_CALL_FIELDS))
    fetcher_inputs = pending_tasks.select(
        *TASK_KEY, "extraction_name", "effective_limit"
    )
    new_calls = fetcher_inputs.mapInArrow(
        partial(_run_fetcher_batches, fetcher, to_arrow_schema(schema)), schema
    )
    return calls_table.upsert(new_calls).unionByName(successful_calls)


def fetched_posts(calls: DataFrame) -> DataFrame:
    """Explode fetcher results into one row per post, with its task key, ``pos`` and ``lake_day``."""
    calls_with_day = calls.withColumn(
        "lake_day", utc_day(F.expr("get(posts, 0).collected_at"))
    )
    return calls_with_day.selectExpr(
        "*", "posexplode(posts) AS (index, post)"
    ).selectExpr(
        "job_id", "keyword", "extraction_name", "index + 1 AS pos", "post.*", "lake_day"
    )


def build_fetch_outcomes(calls: DataFrame) -> DataFrame:
    """Return one row per call with an ``outcome`` of ``ok`` or ``fetch_error``, as for captured attempts."""
    return calls.drop("posts").withColumn(
        "outcome", F.expr("if(error_message IS NULL, 'ok', 'fetch_error')")
    )


def _run_fetcher_batches(
    fetcher: Fetcher, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tasks = (task for batch in batches for task in batch.to_pylist())
    for task_batch in batched(tasks, _CALLS_PER_BATCH):
        results = pa.Table.from_batches(
            [_run_fetcher_task(fetcher, task, schema) for task in task_batch]
        )
        yield from results.combine_chunks().to_batches()


def _run_fetcher_task(
    fetcher: Fetcher, task: dict, schema: pa.Schema
) -> pa.RecordBatch:
    """Run the fetcher for one task. Any error, including a schema mismatch, fails only this task."""
    try:
        posts = [
            _validate_post(post, task["source"])
            for post in fetcher(task["keyword"], task["effective_limit"])
        ]
        return pa.RecordBatch.from_pylist([task | {"posts": posts}], schema)
    except Exception as error:
        return pa.RecordBatch.from_pylist(
            [task | {"error_message": str(error) or type(error).__name__}], schema
        )


def _validate_post(post: Mapping[str, Any], source: str) -> dict[str, Any]:
    """Validate a post's required fields and source. Of the required fields, only ``created_at`` may be None."""
    provided_fields = {
        name
        for name, value in post.items()
        if value is not None or name == "created_at"
    }
    missing_fields = [
        name for name in REQUIRED_POST_FIELDS if name not in provided_fields
    ]
    if missing_fields:
        raise ValueError(
            f"A post lacks the required fields: {', '.join(missing_fields)}."
        )
    if post["source"] != source:
        raise ValueError(
            f"A post of the source {source!r} claims to come from {post['source']!r}."
        )
    return dict(post)
