"""Write the lake in the collector's exact layout: one named, ordered JSON Lines file per successful task."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postlake.functions.rendering import json_line
from postlake.functions.times import utc_day
from postlake.lake import layout
from postlake.lake.lineage import WRITE_ORDER
from postlake.lake.raw import RawLake
from postlake.operators.joins import skew_join, hint_shuffle_join
from postlake.schemas import COMPLETED, EXTRACTION_KEY, POST_FIELDS, TASK_KEY
from postlake.storage.files import FileStore
from postlake.storage.named_files import write_lines
from postlake.storage.workspace import stage

LINES_PER_PART = 100_000

logger = logging.getLogger(__name__)


def write_extraction_files(
    tasks: DataFrame,
    posts: DataFrame,
    lake: RawLake,
    lines_per_part: int = LINES_PER_PART,
    index: bool = False,
    isolate_errors: bool = False,
) -> DataFrame:
    """Write one file per completed task and return, for each task, a summary of the file at its ``object_key``.

    A task without posts gets a zero-byte file in the partition of its start date. If several tasks share a key,
    the one that started last wins and the others are marked ``replaced``. Rerunning overwrites the files. With
    ``index``, each task's file is added to the lake's file index before it is written. With ``isolate_errors``, a
    failed write sets ``write_error`` on that file's tasks without affecting other files. One file per task
    produces many small files; use ``RawLake.append`` for large volumes.
    """
    line_ref = F.struct("pos", "post_id")
    extraction_stats = posts.groupBy(*EXTRACTION_KEY).agg(
        layout.first_post_day(),
        F.min(line_ref).alias("first"),
        F.max(line_ref).alias("last"),
        F.count("*").alias("lines"),
    )
    completed_tasks = tasks.where(
        f"status = '{COMPLETED}' AND extraction_name IS NOT NULL"
    )
    write_info = F.struct(*WRITE_ORDER, *EXTRACTION_KEY, "first", "last", "lines")
    task_writes = stage(
        skew_join(
            completed_tasks, hint_shuffle_join(extraction_stats), EXTRACTION_KEY, "left"
        )
        .withColumn("lake_day", F.coalesce("lake_day", utc_day("started_at")))
        .select(
            layout.object_key(lake.prefix).alias("object_key"), write_info.alias("own")
        )
    )
    if index:
        lake.index.add(
            layout.explode_layouts(task_writes.select("object_key", "own.*")).where(
                F.col("layout") == layout.NAMED
            )
        )
    metrics = Observation()
    files = task_writes.groupBy("object_key").agg(
        F.max("own").alias("final"), F.count("*").alias("writers")
    )
    files = stage(
        files.observe(
            metrics,
            F.expr("max(final.last.pos) AS longest"),
            F.expr("sum(writers - 1) AS replaced"),
        )
    )
    if metrics.get["replaced"]:
        logger.warning(
            "The files of %d task(s) are replaced by later ones of the same key.",
            metrics.get["replaced"],
        )

    targets = files.select("object_key", "final.source", "final.extraction_name")
    rows = skew_join(posts, hint_shuffle_join(targets), EXTRACTION_KEY).select(
        "object_key", "pos", *POST_FIELDS
    )
    rows = rows.unionByName(targets.select("object_key"), allowMissingColumns=True)
    part_number = (
        F.expr(f"pos DIV {lines_per_part}")
        if (metrics.get["longest"] or 0) >= lines_per_part
        else None
    )
    line_text = F.when(F.isnotnull("source"), json_line())
    errors = write_lines(
        lake.store, rows, ["pos"], line_text, part_number, isolate_errors
    )

    write_results = files.join(hint_shuffle_join(errors), "object_key", "left")
    return skew_join(
        task_writes, hint_shuffle_join(write_results), ["object_key"]
    ).selectExpr(
        *(f"own.{name}" for name in TASK_KEY),
        "object_key",
        "nvl2(write_error, NULL, zeroifnull(final.lines)) AS line_count",
        "final.first.post_id AS first_post_id",
        "final.last.post_id AS last_post_id",
        "own <> final AS replaced",
        "write_error",
    )


def restore_objects(objects: DataFrame, root: str) -> None:
    """Restore an archive table of ``object_key`` and ``body`` to files, adding a trailing newline where missing."""
    content = F.expr(
        r"CASE WHEN endswith(body, '\n') THEN left(body, length(body) - 1) WHEN body <> '' THEN body END"
    )
    write_lines(
        FileStore(objects.sparkSession, root),
        objects.select("object_key", "body"),
        [],
        content,
    )
