"""Send the planned Reddit and Bluesky search requests from the executors and store the responses."""

import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlake import __version__
from postlake.schemas import TABLE_SCHEMAS, TASK_KEY, to_ddl
from postlake.sources.captures import read_captures
from postlake.sources.lanes import partition_by_concurrency
from postlake.storage import folders
from postlake.storage.files import FileStore

API_SOURCES = ("reddit", "bluesky")
TIMEOUT_SECONDS = 20

# Takes a URL and a timeout in seconds and returns the response body. Raises if the request fails.
Transport = Callable[[str, float], str]

_REQUESTS_PER_BATCH = 64


def http_get(url: str, timeout: float) -> str:
    headers = {"Accept": "application/json", "User-Agent": f"postlake/{__version__}"}
    with urlopen(Request(url, headers=headers), timeout=timeout) as response:
        return response.read().decode()


def fetch_searches(
    requests: DataFrame,
    captures_path: str,
    transport: Transport = http_get,
    max_connections: int | None = None,
    timeout: float = TIMEOUT_SECONDS,
    retry_errors: bool = False,
) -> DataFrame:
    """Fetch each task's ``request_url``, append the response or error to ``captures_path`` and return all captures.

    Tasks that already have a capture are skipped, unless it is an error and ``retry_errors``
    is set. Downstream steps read the stored captures, so they never repeat a request. Only executor
    loss can cause a request to be sent twice, and its response is still stored only once.
    """
    spark = requests.sparkSession
    if folders.exists(spark, captures_path):
        existing_captures = read_captures(spark, captures_path)
        completed_captures = (
            existing_captures.where("error_message IS NULL")
            if retry_errors
            else existing_captures
        )
        requests = requests.join(completed_captures, TASK_KEY, "left_anti")
    schema = StructType.fromDDL(to_ddl(TABLE_SCHEMAS["responses"]))
    fetch_partition = partial(
        _fetch_batches, transport, timeout, to_arrow_schema(schema)
    )
    new_captures = (
        partition_by_concurrency(requests, max_connections)
        .select(*TASK_KEY, "request_url")
        .mapInArrow(fetch_partition, schema)
    )
    FileStore(spark, captures_path).append(
        new_captures.write.partitionBy("source").format("parquet")
    )
    return read_captures(spark, captures_path).select(*schema.names)


def _fetch_batches(
    transport: Transport,
    timeout: float,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tasks = (task for batch in batches for task in batch.to_pylist())
    for task_batch in batched(tasks, _REQUESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [_fetch_capture(transport, timeout, task) for task in task_batch], schema
        )


def _fetch_capture(transport: Transport, timeout: float, task: dict) -> dict:
    try:
        result = {"payload": transport(task["request_url"], timeout)}
    except Exception as error:
        result = {"error_message": str(error) or type(error).__name__}
    attempt_metadata = {
        "extraction_name": str(uuid.uuid4()),
        "scroll_round": 0,
        "collected_at": datetime.now(UTC),
    }
    return task | attempt_metadata | result
