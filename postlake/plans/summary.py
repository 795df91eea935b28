"""End-of-run summary of failed tasks and final job statuses."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.lake.lines import read_lines
from postlake.operators.joins import skew_join
from postlake.schemas import FAILED, COUNT_TO_TOTAL_COLUMN
from postlake.storage.files import FileEntry, FileStore
from postlake.storage.named_files import rewrite_files
from postlake.storage.versions import VersionedFolder
from postlake.storage.workspace import scratch_scope, stage

MAX_LOGGED_LINES = 200

_JOB_ID_PATTERN = r"\AJob (.*?)(?:: [^,:]*, '| [a-z]+: [0-9]+ fetched, )"

logger = logging.getLogger(__name__)


@scratch_scope()
def summarize(jobs: DataFrame, tasks: DataFrame, path: str) -> DataFrame:
    """Write one line per failed task, then one per job, to a new text folder under ``path`` and return the lines.

    Only the first ``MAX_LOGGED_LINES`` lines are also logged, to keep the log readable.
    """
    failure_message = F.format_string(
        "Job %s: %s, '%s' failed: %s", "job_id", "source", "keyword", "error_message"
    )
    job_template = "Job %s %s: %d fetched, %d inserted, %d duplicates."
    job_message = F.format_string(
        job_template, "job_id", "status", *COUNT_TO_TOTAL_COLUMN.values()
    )
    failures = tasks.where(F.col("status") == FAILED).select(
        F.lit(logging.ERROR).alias("level"), failure_message.alias("line")
    )
    lines = stage(failures.union(jobs.select(F.lit(logging.INFO), job_message)))
    sorted_lines = lines.withColumn("line", _replace_line_breaks("line")).orderBy(
        F.desc("level"), "line"
    )

    summary_path = VersionedFolder(jobs.sparkSession, path).next_path("summary")
    sorted_lines.select("line").write.text(summary_path)
    for level, line in sorted_lines.take(MAX_LOGGED_LINES):
        logger.log(level, "%s", line)
    logger.info("The whole summary is in %s.", summary_path)
    return jobs.sparkSession.read.text(summary_path)


def erase_summaries(job_ids: DataFrame, path: str) -> None:
    """Remove the lines for ``job_ids`` from the summaries under ``path``, rewriting only the affected files."""
    store = FileStore(job_ids.sparkSession, path)
    ids_to_erase = job_ids.select(_replace_line_breaks("job_id").alias("job_id"))

    def filter_lines(files: list[FileEntry], join_type: str) -> DataFrame:
        lines = (
            read_lines(store, files)
            .where("line <> ''")
            .selectExpr("object_key AS file_key", "pos", "line")
        )
        return skew_join(
            lines.withColumn("job_id", F.regexp_extract("line", _JOB_ID_PATTERN, 1)),
            ids_to_erase,
            ["job_id"],
            join_type,
        )

    summary_files = store.data_files()
    affected_keys = {
        key
        for (key,) in filter_lines(summary_files, "left_semi")
        .select("file_key")
        .distinct()
        .collect()
    }
    affected_files = [
        file for file in summary_files if file.object_key in affected_keys
    ]
    rewrite_files(
        store,
        affected_files,
        filter_lines(affected_files, "left_anti"),
        "text",
        ["pos"],
        compression="none",
    )


def _replace_line_breaks(column: str) -> Column:
    return F.regexp_replace(column, r"\R", " ")
