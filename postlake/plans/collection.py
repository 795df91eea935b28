"""The collection pipeline: turns settings, keywords and captured responses into a raw lake, ledger and exit code."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.lake.extraction_files import write_extraction_files
from postlake.lake.layout import BULK, DEFAULT_PREFIX, NAMED, explode_layouts
from postlake.lake.merge import get_lake_key_index, new_posts
from postlake.lake.raw import RawLake
from postlake.ledger.store import Ledger
from postlake.operators.groups import last_per_key
from postlake.operators.joins import skew_join, hint_shuffle_join
from postlake.plans.output import FETCHER_CALLS_DIR, LEDGER_DIR, SUMMARIES_DIR
from postlake.plans.purge import PurgeNotices
from postlake.plans.settings import MAX_LIMIT, validate_runs, override_settings
from postlake.plans.summary import summarize
from postlake.plans.tasks import plan_tasks
from postlake.schemas import COMPLETED, FAILED, SOURCES, TASK_KEY
from postlake.session import apply_defaults
from postlake.sources.attempts import ParsedCaptures, with_attempt_results
from postlake.sources.plugins import (
    Fetcher,
    call_fetcher,
    build_fetch_outcomes,
    fetched_posts,
)
from postlake.storage.files import FileStore
from postlake.storage.named_files import format_error_message
from postlake.storage.workspace import scratch_scope, stage

logger = logging.getLogger(__name__)


class CollectionPipeline:
    """Orchestrates the ingestion of the requested runs into one output folder.

    Settings and keyword lists are validated on construction, before anything is written. Jobs and
    tasks are marked as running before they execute, and posts are written before their task is
    closed. After an interruption at any point, rerunning the pipeline resumes it: completed tasks
    are skipped and the others restart. A restart uses the lake index to find what its tasks already wrote,
    so it can keep the rows that are still valid and delete those from a superseded attempt.

    Other collectors, in this process or others, may run different jobs against the same folder concurrently.
    Every write adds uniquely named files, so no lock is needed. A job that is purged mid-run stays deleted.

    ``layout`` is ``bulk``, or ``named`` for one file per task; both write through ``storage``. With ``only_new``,
    a post already in the lake or in an earlier task is counted as a duplicate and not written.
    Concurrent collectors may still each write the same new post; ``reconcile_jobs`` removes those duplicates.
    """

    def __init__(
        self,
        settings: DataFrame,
        keyword_lines: DataFrame,
        output: str,
        prefix: str = DEFAULT_PREFIX,
        layout: str = BULK,
        storage: type[FileStore] = FileStore,
        only_new: bool = False,
    ):
        if layout not in (BULK, NAMED):
            raise ValueError(
                f"The layout must be {BULK!r} or {NAMED!r}, not {layout!r}."
            )
        spark = apply_defaults(settings.sparkSession)
        validated_runs = stage(validate_runs(settings, keyword_lines))
        self.runs = validated_runs.where("accepted")
        self.rejected_runs = validated_runs.where("NOT accepted").select(
            "job_id", "keywords_path", "problem"
        )
        self.keyword_lines = keyword_lines
        self.output = output
        self.ledger = Ledger(spark, f"{output}/{LEDGER_DIR}")
        self.lake = RawLake(spark, output, prefix, storage)
        self._layout, self._only_new = layout, only_new

    def ingest(self, responses: DataFrame, sources: Sequence[str] = SOURCES) -> None:
        """Ingest the captured responses for ``sources`` (by default Reddit, Bluesky and X)."""
        self._run(
            self.captured_tasks(responses, sources),
            partial(self.store, responses=responses),
            len(set(sources)),
        )

    def ingest_source(self, source: str, fetcher: Fetcher) -> None:
        """Ingest from a plugin source, calling its ``fetcher`` once per task."""

        def fetch_and_store(started_tasks: DataFrame) -> DataFrame:
            calls = call_fetcher(
                started_tasks, fetcher, f"{self.output}/{FETCHER_CALLS_DIR}"
            )
            attempts = started_tasks.join(
                build_fetch_outcomes(calls), [*TASK_KEY, "extraction_name"]
            )
            return self._store_posts(attempts, fetched_posts(calls))

        tasks = plan_tasks(self.runs, self.keyword_lines, [source])
        self._run(
            tasks.withColumn("extraction_name", F.md5(F.to_json(F.struct(*TASK_KEY)))),
            fetch_and_store,
            1,
        )

    @scratch_scope()
    def _run(
        self,
        tasks: DataFrame,
        store_fn: Callable[[DataFrame], DataFrame],
        tasks_per_keyword: int,
    ) -> None:
        """Run the tasks, closing their jobs before any error propagates, even an error from the task table."""
        purge_notices = PurgeNotices(self.lake.spark, self.output)
        recorded_tasks = None
        try:
            recorded_tasks = self._work(tasks, store_fn)
        finally:
            self.ledger.close_open_jobs(self.runs, tasks_per_keyword, recorded_tasks)
            purge_notices.heed(self.runs, self.lake)

    def _work(
        self, tasks: DataFrame, store_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Execute the pending tasks and return their ledger rows, plus those of previously recorded tasks."""
        existing_tasks = self.ledger.task_table.around(self.runs)
        started_tasks, running_tasks = self.start(tasks)
        try:
            finished_tasks = self.ledger.finish_tasks(
                store_fn(started_tasks), running_tasks
            )
        except BaseException as error:
            self.ledger.finish_tasks(
                _mark_failed_tasks(running_tasks, F.lit(format_error_message(error))),
                running_tasks,
            )
            raise
        return finished_tasks.unionByName(
            existing_tasks.join(
                hint_shuffle_join(finished_tasks), TASK_KEY, "left_anti"
            )
        )

    def captured_tasks(
        self, responses: DataFrame, sources: Sequence[str] = SOURCES
    ) -> DataFrame:
        """Return the planned tasks with the ``extraction_name`` of their latest attempt, or null if there is none."""
        order_columns = ["collected_at", "extraction_name"]
        latest_attempts = last_per_key(
            responses.where("scroll_round = 0"), TASK_KEY, order_columns
        )
        tasks = plan_tasks(self.runs, self.keyword_lines, sources)
        return tasks.join(
            hint_shuffle_join(latest_attempts.select(*TASK_KEY, "extraction_name")),
            TASK_KEY,
            "left",
        )

    def start(self, tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Mark incomplete tasks and their jobs as running, creating the ledger tables if needed.

        Returns those tasks and their ledger rows.
        """
        pending_tasks = stage(self.ledger.unfinished(tasks))
        jobs = pending_tasks.selectExpr(
            "job_id", "total_keywords", "effective_limit AS per_keyword_limit"
        )
        self.ledger.start_jobs(jobs.distinct())
        return pending_tasks, self.ledger.start_tasks(pending_tasks)

    def store(self, started_tasks: DataFrame, responses: DataFrame) -> DataFrame:
        """Write the posts from the started tasks' usable attempts to the lake and return each task's result."""
        extraction_names = started_tasks.select("extraction_name").dropna()
        # Joining on extraction_name alone partitions the payloads as deduplication requires, so one shuffle serves both.
        parsed = ParsedCaptures(
            responses.join(
                hint_shuffle_join(extraction_names), "extraction_name", "left_semi"
            )
        )
        outcomes = parsed.attempts().select(
            "extraction_name", "outcome", "error_message"
        )
        attempts = stage(
            skew_join(
                started_tasks, hint_shuffle_join(outcomes), ["extraction_name"], "left"
            )
        )
        return self._store_posts(attempts, parsed.posts(attempts, MAX_LIMIT))

    def _store_posts(self, attempts: DataFrame, posts: DataFrame) -> DataFrame:
        """Write posts and return the task results. A storage error fails only the tasks whose writes it affected."""
        results = with_attempt_results(attempts, posts)
        try:
            reuse_stored_rows = self._layout == BULK and not self._only_new
            already_stored = self.lake.withdraw(
                attempts, posts if reuse_stored_rows else posts.limit(0)
            )
            if self._only_new:
                posts = new_posts(posts, get_lake_key_index(self.lake))
                results = _with_duplicate_counts(results, posts)
            if self._layout == NAMED:
                return self._write_files(stage(results), posts)
            logger.info("Stored %d posts.", self.lake.append(posts, already_stored))
            return results
        except Exception as error:
            logger.exception("The posts could not be stored.")
            return _mark_failed_tasks(
                results,
                F.when(F.col("status") == COMPLETED, format_error_message(error)),
            )

    def _write_files(self, results: DataFrame, posts: DataFrame) -> DataFrame:
        timestamped_tasks = results.selectExpr(
            *TASK_KEY, "extraction_name", "status", "requested_at AS started_at"
        )
        files = write_extraction_files(
            timestamped_tasks, posts, self.lake, index=True, isolate_errors=True
        )
        errors = files.select(*TASK_KEY, "write_error")
        return _mark_failed_tasks(
            results.join(hint_shuffle_join(errors), TASK_KEY, "left"),
            F.col("write_error"),
        )

    def tasks(self) -> DataFrame:
        """Return the ledger's task rows for the accepted runs."""
        return self.ledger.task_table.matching(self.runs).drop("last_seq", "starts")

    def task_files(self) -> DataFrame:
        """Return each task's outcome, output file, line count on disk and job outcome, for the named layout."""
        tasks = stage(self.tasks())
        writer_tasks = explode_layouts(
            tasks.where(F.col("status") == COMPLETED)
        ).select(*TASK_KEY, "extraction_name", "layout")
        writer_tasks = writer_tasks.where(F.col("layout") == NAMED)
        index_entries = stage(self.lake.index.table.matching(writer_tasks))
        line_counts = self.lake.line_counts(index_entries)
        # Take the latest file, since a restart may have emptied an earlier file from the same attempt.
        latest_files = last_per_key(
            index_entries.join(hint_shuffle_join(line_counts), "object_key"),
            TASK_KEY,
            ["modified"],
        )
        outcomes = tasks.select(
            *TASK_KEY, "status", "fetched_count", "inserted_count", "error_message"
        )
        jobs = self._jobs().selectExpr(
            "job_id", "status AS job_status", "total_fetched AS job_fetched"
        )
        outcomes_with_files = outcomes.join(
            hint_shuffle_join(
                latest_files.select(*TASK_KEY, "object_key", "line_count")
            ),
            TASK_KEY,
            "left",
        )
        return skew_join(outcomes_with_files, jobs, ["job_id"])

    def task_report(self) -> DataFrame:
        """Return each task's ledger row, start count and ``lake_rows``, with its job's status and inserted total.

        Reads only the lake files that belong to these runs.
        """
        lines = self.lake.traced_lines(self.lake.files_of(self.runs.select("job_id")))
        row_counts = lines.groupBy(*TASK_KEY).agg(F.count("*").alias("lake_rows"))
        tasks = (
            self.ledger.task_table.matching(self.runs)
            .join(row_counts, TASK_KEY, "left")
            .fillna({"lake_rows": 0})
        )
        jobs = self._jobs().selectExpr(
            "job_id", "status AS job_status", "total_inserted AS job_inserted"
        )
        return skew_join(tasks, jobs, ["job_id"])

    def task_history(self) -> DataFrame:
        """Return the ``task_report`` columns that show whether restarts lost or duplicated any rows."""
        return self.task_report().select(
            *TASK_KEY, "status", "inserted_count", "starts", "lake_rows", "job_status"
        )

    def jobs(self) -> DataFrame:
        """Return the ledger's job rows for accepted runs, with ``task_count``, ``failed_tasks`` and ``exit_code``."""
        failed_count = F.expr(f"count_if(status = '{FAILED}') AS failed_tasks")
        jobs = self._jobs().join(
            self.tasks()
            .groupBy("job_id")
            .agg(F.count("*").alias("task_count"), failed_count),
            "job_id",
        )
        return jobs.withColumn("exit_code", F.expr(f"if(status = '{COMPLETED}', 0, 1)"))

    def _jobs(self) -> DataFrame:
        return self.ledger.job_table.matching(self.runs).drop("last_seq")

    def summarize(self) -> DataFrame:
        """Write the failed tasks, then each job's status and totals, to the log and the ``summaries`` folder."""
        return summarize(self._jobs(), self.tasks(), f"{self.output}/{SUMMARIES_DIR}")

    def exit_code(self) -> int:
        """Return 0 if every requested run was accepted and completed, otherwise 1."""
        rejections = self.rejected_runs.groupBy("problem").count().collect()
        for problem, run_count in rejections:
            logger.error("Rejected %d run(s): %s.", run_count, problem)
        return int(
            bool(rejections)
            or not self._jobs().where(f"status <> '{COMPLETED}'").isEmpty()
        )


def _mark_failed_tasks(results: DataFrame, error: Column) -> DataFrame:
    """Mark tasks with a non-null ``error`` as failed with that message, preserving their fetched count."""
    updates = {
        "status": F.lit(FAILED),
        "inserted_count": F.lit(0),
        "duplicate_count": F.lit(0),
        "error_message": error,
    }
    return results.withColumns(
        {name: F.nvl2(error, value, name) for name, value in updates.items()}
    )


def _with_duplicate_counts(results: DataFrame, inserted_posts: DataFrame) -> DataFrame:
    results_with_counts = results.join(
        hint_shuffle_join(inserted_posts.groupBy(*TASK_KEY).count()), TASK_KEY, "left"
    ).fillna({"count": 0})
    count_columns = {
        "inserted_count": F.col("count"),
        "duplicate_count": F.expr("fetched_count - count"),
    }
    return results_with_counts.withColumns(count_columns).drop("count")


def run_collection(
    settings: DataFrame,
    keyword_lines: DataFrame,
    responses: DataFrame,
    output: str,
    prefix: str = DEFAULT_PREFIX,
    sources: Sequence[str] = SOURCES,
    layout: str = BULK,
    only_new: bool = False,
    **overrides: str | int | None,
) -> int:
    """Run or resume ingestion of every requested run's captured responses into ``output``; return the exit code.

    Pass ``keywords_path``, ``per_keyword_limit`` or ``max_workers`` to override the settings.
    """
    pipeline = CollectionPipeline(
        override_settings(settings, **overrides),
        keyword_lines,
        output,
        prefix,
        layout,
        only_new=only_new,
    )
    pipeline.ingest(responses, sources)
    pipeline.summarize()
    return pipeline.exit_code()
