"""Command-line interface. Run ``python -m postlake --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postlake.catalog import discover_jobs
from postlake.functions.rendering import render_numbered_block
from postlake.lake.layout import BULK, DEFAULT_PREFIX, NAMED
from postlake.lake.publish import publish_tables
from postlake.plans.collection import run_collection
from postlake.plans.keywords import read_keyword_files
from postlake.plans.settings import (
    DEFAULT_SETTINGS,
    MAX_LIMIT,
    get_accepted_runs,
    read_settings_file,
    create_run_settings,
)
from postlake.plans.settlement import reconcile_jobs
from postlake.plans.tasks import plan_tasks, with_request_urls
from postlake.schemas import FAILED, SOURCES, TABLE_SCHEMAS, TASK_KEY
from postlake.session import apply_defaults, build_session
from postlake.sources.attempts import classify_attempts
from postlake.sources.bluesky import bluesky_posts
from postlake.sources.capture_files import load_capture_files
from postlake.sources.captures import read_captures
from postlake.sources.http import API_SOURCES, Transport, fetch_searches, http_get
from postlake.sources.reddit import reddit_posts
from postlake.storage.workspace import create_scratch_folder
from postlake.tables import empty_table, create_small_df

logger = logging.getLogger("postlake")

_JOB_OPTIONS = (
    "output",
    "limit",
    "lake",
    "captures",
    "upkeep_output",
    "prefix",
    "period",
    "connections",
)
_JOB_FLAGS = {
    "erase": "purge from the summaries, the post keys and the tables' earlier files as well",
    "indexed_only": "purge without listing the lake, if only collectors write to it",
    "only_new": "settle runs that were to store each post only once",
}


def main(argv: Sequence[str] | None = None, transport: Transport = http_get) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(
        argv, argparse.Namespace(transport=transport)
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except (AnalysisException, OSError, ValueError) as error:
        logger.error("%s", error)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postlake", description="Collect, store and analyse posts by keyword."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    collect = add_command("collect", _run_collect)
    collect.add_argument(
        "--output", required=True, help="folder of the lake and the ledger"
    )
    collect.add_argument(
        "--settings",
        help="YAML file with keywords_path, per_keyword_limit and max_workers",
    )
    collect.add_argument(
        "--keywords", dest="keywords_path", help="keyword file; overrides the settings"
    )
    collect.add_argument(
        "--limit",
        dest="per_keyword_limit",
        help="posts per search; overrides the settings",
    )
    collect.add_argument(
        "--workers",
        dest="max_workers",
        help="simultaneous requests; overrides the settings",
    )
    collect.add_argument(
        "--layout",
        choices=(BULK, NAMED),
        default=BULK,
        help="few large files, or one per task",
    )
    collect.add_argument("--sources", nargs="+", choices=SOURCES, default=SOURCES)
    collect.add_argument("--captures", help="Parquet file or folder of saved captures")
    collect.add_argument(
        "--capture-files",
        help="folder of saved pages and answers, one file each, with a listing",
    )
    collect.add_argument(
        "--only-new",
        action="store_true",
        help="count posts that the lake has as duplicates",
    )
    collect.add_argument(
        "--fetch",
        action="store_true",
        help="send the Reddit and Bluesky searches first",
    )
    collect.add_argument(
        "--job-id", help="the job that saved captures belong to, or a job to resume"
    )
    collect.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="the lake's folder inside the output"
    )

    settle = add_command("settle", _run_settle)
    settle.add_argument("job_ids", nargs="+", metavar="JOB")
    settle.add_argument(
        "--output", required=True, help="folder of the lake and the ledger"
    )
    settle.add_argument("--only-new", action="store_true", help=_JOB_FLAGS["only_new"])
    settle.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="the lake's folder inside the output"
    )

    search = add_command("search", _run_search)
    search.add_argument("source", choices=API_SOURCES)
    search.add_argument("keyword")
    search.add_argument("--limit", type=int, default=10)
    search.add_argument("--sort", default="new", help="Reddit's sort order")

    publish = add_command("publish", _run_publish)
    publish.add_argument(
        "--output", required=True, help="folder of the lake and the ledger"
    )
    publish.add_argument("--data", required=True, help="new folder for the tables")
    publish.add_argument(
        "--keywords",
        nargs="+",
        default=[DEFAULT_SETTINGS["keywords_path"]],
        help="keyword files",
    )
    publish.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="the lake's folder inside the output"
    )

    run = add_command("run", _run)
    run.add_argument("job")
    run.add_argument("--data", default=".", help="folder of the input tables")
    run.add_argument(
        "--lake",
        help="the folder that holds a lake's prefix, for the jobs on lake files",
    )
    run.add_argument("--captures", help="folder of saved pages and answers")
    run.add_argument(
        "--upkeep-output",
        help="the output of lake_upkeep, whose compacted copy a purge must reach",
    )
    run.add_argument(
        "--prefix", help=f"the lake's own folder (default {DEFAULT_PREFIX})"
    )
    run.add_argument(
        "--period", help="only these folders of the lake, such as year=2026/month=01"
    )
    run.add_argument(
        "--connections", type=int, help="simultaneous requests of all jobs together"
    )
    for name, help_text in _JOB_FLAGS.items():
        run.add_argument(
            f"--{name.replace('_', '-')}",
            action="store_true",
            default=None,
            help=help_text,
        )
    run.add_argument(
        "--output", help="folder for the files, tables and models that the job keeps"
    )
    run.add_argument("--limit", type=int, help="for the jobs that take one")
    run.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    add_command("jobs", _list_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return apply_defaults(SparkSession.getActiveSession() or build_session())


def _run_collect(arguments: argparse.Namespace) -> int:
    """Run one collection job; the exit code is 1 if any task fails."""
    overrides = {
        name: value
        for name in DEFAULT_SETTINGS
        if (value := getattr(arguments, name)) is not None
    }
    settings = (
        DEFAULT_SETTINGS
        | (read_settings_file(arguments.settings) if arguments.settings else {})
        | overrides
    )
    spark = _get_spark_session()
    run_settings = create_run_settings(spark, arguments.job_id, **settings)
    logger.info("Job %s.", run_settings.first().job_id)
    keyword_lines = read_keyword_files(spark, [str(settings["keywords_path"])])

    captures = empty_table(spark, TABLE_SCHEMAS["responses"])
    if arguments.captures:
        captures = captures.unionByName(read_captures(spark, arguments.captures))
    if arguments.capture_files:
        captures = captures.union(
            load_capture_files(spark, arguments.capture_files).select(*captures.columns)
        )
    if arguments.fetch:
        api_sources = [source for source in arguments.sources if source in API_SOURCES]
        requests = with_request_urls(
            plan_tasks(
                get_accepted_runs(run_settings, keyword_lines),
                keyword_lines,
                api_sources,
            )
        )
        path = f"{arguments.output}/responses.parquet"
        captures = captures.unionByName(
            fetch_searches(requests, path, arguments.transport, retry_errors=True)
        )
    options = {
        name: getattr(arguments, name)
        for name in ("prefix", "sources", "layout", "only_new")
    }
    return run_collection(
        run_settings, keyword_lines, captures, arguments.output, **options
    )


def _run_settle(arguments: argparse.Namespace) -> int:
    """Remove duplicates written by overlapping collectors of the given jobs."""
    job_ids = create_small_df(
        _get_spark_session(),
        [(job_id,) for job_id in arguments.job_ids],
        {"job_id": "string"},
    )
    report = reconcile_jobs(
        job_ids, arguments.output, arguments.prefix, arguments.only_new
    )
    removed_counts = dict(report.groupBy("job_id").sum("rows_removed").collect())
    for job_id in arguments.job_ids:
        if job_id in removed_counts:
            logger.info("Job %s: %d line(s) removed.", job_id, removed_counts[job_id])
        else:
            logger.error("Job %s is unknown or still running.", job_id)
    return int(not removed_counts.keys() >= set(arguments.job_ids))


def _run_search(arguments: argparse.Namespace) -> int:
    """Run one search and print its posts without saving them."""
    spark = _get_spark_session()
    task = (
        "search",
        arguments.source,
        arguments.keyword,
        min(max(arguments.limit, 1), MAX_LIMIT),
        1,
    )
    fields = dict.fromkeys(TASK_KEY, "string") | {
        "effective_limit": "int",
        "max_workers": "int",
    }
    request = with_request_urls(create_small_df(spark, [task], fields), arguments.sort)
    captures = fetch_searches(
        request,
        f"{create_scratch_folder(spark)}/responses",
        arguments.transport,
        max_connections=1,
    )
    attempt = classify_attempts(captures).first()
    if attempt.outcome != "ok":
        logger.error("The search failed: %s", attempt.error_message or attempt.outcome)
        return 1
    posts = {"reddit": reddit_posts, "bluesky": bluesky_posts}[arguments.source](
        captures
    )
    blocks = [
        row[0] for row in posts.orderBy("pos").select(render_numbered_block()).collect()
    ]
    print("\n\n".join(blocks) or "No posts found.")
    return 0


def _run_publish(arguments: argparse.Namespace) -> int:
    """Publish the collected data as input tables for the jobs."""
    spark = _get_spark_session()
    keyword_lines = read_keyword_files(spark, arguments.keywords)
    publish_tables(
        spark, arguments.output, arguments.data, keyword_lines, arguments.prefix
    )
    return 0


def _run(arguments: argparse.Namespace) -> int:
    """Run a job over a folder of tables."""
    job = discover_jobs().get(arguments.job)
    if job is None:
        raise ValueError(
            f"There is no job {arguments.job!r}; the command 'jobs' lists them."
        )
    option_names = (*_JOB_OPTIONS, *_JOB_FLAGS)
    options = {
        name: value
        for name in option_names
        if (value := getattr(arguments, name)) is not None
    }
    try:
        inspect.signature(job).bind(None, arguments.data, **options)
    except TypeError as error:
        raise ValueError(f"{arguments.job}: {error}") from None
    result: DataFrame = job(_get_spark_session(), arguments.data, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=60)
    is_collection_job = (
        arguments.job.startswith("extraction_run") and "status" in result.columns
    )
    return int(
        is_collection_job and not result.where(result.status == FAILED).isEmpty()
    )


def _list_jobs(arguments: argparse.Namespace) -> int:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0
