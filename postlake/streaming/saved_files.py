"""Streaming ingestion of saved pages and API responses, delivered as folders of individual files.

::

    INBOX/DELIVERY/payloads/NAME.ROUND.html
    INBOX/DELIVERY/listing.jsonl

A delivery is a capture folder with any name that contains all scroll rounds of its attempts. ``listing.jsonl``
is its commit marker, so that file must be moved into place last, and the folder must not change afterwards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from postlake.sources.capture_files import CaptureFolder
from postlake.storage.stored_table import StoredTable
from postlake.storage.workspace import scratch_scope
from postlake.streaming.base import read_folder_stream
from postlake.streaming.ingest import CaptureIngest

DELIVERIES_PER_BATCH = 1000

_PROBLEM_FIELDS = {"object_key": "string", "problem": "string"}


class SavedFileIngest(CaptureIngest):
    """Ingests each delivery in ``inbox`` into the lake and the ledger exactly once.

    Each micro-batch reads only its own deliveries. Redelivered attempts are skipped. Files that do not match the
    layout are recorded in the ``problems`` table without failing the stream. The inbox is never modified.
    """

    def __init__(self, spark: SparkSession, root: str, inbox: str, x_limit: int = 20):
        super().__init__(spark, root, x_limit)
        self.inbox = inbox
        self.problems = StoredTable(
            spark, f"{root}/problems", _PROBLEM_FIELDS, list(_PROBLEM_FIELDS)
        )

    def deliveries(self, max_per_batch: int = DELIVERIES_PER_BATCH) -> DataFrame:
        """Return the input stream of deliveries. A backlog is split across as many micro-batches as needed."""
        return read_folder_stream(
            self.spark, self.inbox, "listing.jsonl", maxFilesPerTrigger=max_per_batch
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.take_deliveries)

    @scratch_scope()
    def take_deliveries(self, deliveries_df: DataFrame, batch_id: int) -> None:
        capture_folder = CaptureFolder(
            self.spark, self.inbox, [name for (name,) in deliveries_df.collect()]
        )
        if not capture_folder.problems().isEmpty():
            self.problems.upsert(capture_folder.problems(), batch_id)
        self.take_batch(capture_folder.captures(), batch_id)

    def recorded(self, responses: DataFrame) -> DataFrame:
        """Return the extraction names in ``responses`` that are already recorded.

        Matches on name only, because a capture's timestamp may come from its file and so differ between copies.
        """
        return self.attempts.matching(responses.select("extraction_name")).select(
            "extraction_name"
        )
