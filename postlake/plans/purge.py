"""Cascading deletion of jobs and their ingested data from a collection's output folder."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.lake.compaction import CompactedLake
from postlake.lake.layout import DEFAULT_PREFIX, STORED_EXTRACTION_KEY, explode_layouts
from postlake.lake.purge import purge_posts
from postlake.lake.raw import RawLake
from postlake.lake.upkeep import get_compacted_lake
from postlake.ledger.store import Ledger
from postlake.operators.joins import skew_join
from postlake.plans.output import (
    CAPTURES_DIR,
    FETCHER_CALLS_DIR,
    LEDGER_DIR,
    PURGE_NOTICES_DIR,
    SUMMARIES_DIR,
)
from postlake.plans.summary import erase_summaries
from postlake.schemas import TABLE_SCHEMAS
from postlake.sources.plugins import open_calls_table
from postlake.storage.files import FileStore
from postlake.storage.named_files import delete_matching_rows
from postlake.storage.versions import VersionedFolder
from postlake.storage.workspace import stage

logger = logging.getLogger(__name__)


def purge_jobs(
    requests: DataFrame,
    output: str,
    upkeep_output: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    erase: bool = False,
    indexed_only: bool = False,
) -> DataFrame:
    """Delete the requested ``job_id``s from the lake, its compacted copy, the fetched responses and the ledger.

    Deletion follows that order, removing data before the records that reference it, so an interrupted purge can be
    rerun. A collector still running one of the jobs deletes its own writes. With ``erase``, the rows are also
    removed from the summaries, the post keys and older table files; no query may be reading those at the time.
    ``indexed_only`` skips listing the lake, and is meant for lakes that only collectors write to.

    Returns one row per requested job: whether it was ``known``, and the number of tasks and lake rows deleted.
    """
    spark = requests.sparkSession
    job_ids = stage(requests.select("job_id").distinct())
    PurgeNotices(spark, output).announce(job_ids)
    compacted_lake = get_compacted_lake(spark, upkeep_output) if upkeep_output else None
    return _cascade_delete(
        job_ids,
        output,
        RawLake(spark, output, prefix),
        compacted_lake,
        erase,
        indexed_only,
    )


class PurgeNotices:
    """Lock-free coordination between a purge and a concurrent collector of the same job.

    A purge publishes a notice before deleting, and a collector checks for notices after its last write. So either
    the purge sees all of the collector's writes, or the collector sees the notice and deletes the job again.
    Only notices published after this object was created apply, so a purged job can be rerun.
    Notices contain hashed job IDs rather than the IDs themselves.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._versions = VersionedFolder(spark, f"{output}/{PURGE_NOTICES_DIR}")
        self._earlier = set(self._versions.names())

    def announce(self, job_ids: DataFrame) -> None:
        path = self._versions.next_path("notice")
        job_ids.select(_job_id_digest()).write.text(path)
        self._versions.publish(path)

    def heed(self, jobs: DataFrame, lake: RawLake) -> None:
        """Delete any of ``jobs`` listed in a new purge notice. Triggers no Spark job if there are no new notices."""
        new_notices = filter(
            self._versions.is_published, set(self._versions.names()) - self._earlier
        )
        if paths := [f"{self._versions.path}/{name}" for name in new_notices]:
            purged_digests = lake.spark.read.text(paths).toDF("digest")
            job_ids = stage(
                jobs.select("job_id", _job_id_digest())
                .join(purged_digests, "digest", "left_semi")
                .select("job_id")
            )
            if purged_count := job_ids.count():
                logger.warning(
                    "%d job(s) were purged while they ran; nothing of them is kept.",
                    purged_count,
                )
                _cascade_delete(
                    job_ids,
                    self._output,
                    lake,
                    copy=None,
                    erase=False,
                    indexed_only=True,
                )


def find_related_tasks(job_ids: DataFrame, ledger: Ledger, lake: RawLake) -> DataFrame:
    """Return the tasks of every job that has referenced an extraction belonging to ``job_ids``.

    The rest of the ledger is only scanned.
    """

    def get_extraction_refs(tasks: DataFrame) -> DataFrame:
        return explode_layouts(tasks.dropna(subset="extraction_name"))

    ledger_extractions = get_extraction_refs(
        ledger.task_table.matching(job_ids)
    ).select(*STORED_EXTRACTION_KEY)
    extractions = stage(
        ledger_extractions.union(
            lake.index.table.matching(job_ids).select(*STORED_EXTRACTION_KEY)
        )
    )
    referencing_tasks = skew_join(
        get_extraction_refs(ledger.task_table.written()),
        extractions,
        STORED_EXTRACTION_KEY,
        "left_semi",
    )
    return ledger.task_table.matching(
        stage(referencing_tasks.select("job_id").distinct())
    )


def _job_id_digest() -> Column:
    return F.sha2("job_id", 256).alias("digest")


def _cascade_delete(
    job_ids: DataFrame,
    output: str,
    lake: RawLake,
    copy: CompactedLake | None,
    erase: bool,
    indexed_only: bool,
) -> DataFrame:
    spark = lake.spark
    ledger = Ledger(spark, f"{output}/{LEDGER_DIR}")
    deletions = purge_posts(
        lake,
        find_related_tasks(job_ids, ledger, lake),
        job_ids,
        copy,
        erase,
        indexed_only,
    )

    capture_store = FileStore(spark, f"{output}/{CAPTURES_DIR}")
    file_schema = {
        name: data_type
        for name, data_type in TABLE_SCHEMAS["responses"].items()
        if name != "source"
    }
    delete_matching_rows(
        capture_store, capture_store.data_files(), file_schema, job_ids
    )
    calls_table = open_calls_table(spark, f"{output}/{FETCHER_CALLS_DIR}")
    if calls_table.exists():
        calls_table.erase(job_ids)
    if erase:
        erase_summaries(job_ids, f"{output}/{SUMMARIES_DIR}")

    known_jobs = ledger.job_table.matching(job_ids).selectExpr(
        "job_id", "true AS known"
    )
    task_counts = (
        ledger.task_table.matching(job_ids)
        .groupBy("job_id")
        .agg(F.count("*").alias("tasks_deleted"))
    )
    row_counts = deletions.groupBy("job_id").agg(
        F.sum("rows_deleted").alias("rows_deleted")
    )
    report = (
        job_ids.join(known_jobs, "job_id", "left")
        .join(task_counts, "job_id", "left")
        .join(row_counts, "job_id", "left")
    )
    report = stage(report.fillna(0).fillna(False))
    ledger.purge(job_ids, erase)
    return report
