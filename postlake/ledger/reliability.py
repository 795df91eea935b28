"""Source reliability reports built from task history: failure rates, outages, retries and coverage gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from postlake.operators.joins import skew_join
from postlake.operators.ordered import values_at_ranks, with_running_aggregates
from postlake.schemas import COMPLETED, EXTRACTION_KEY, FAILED, SOURCES, TASK_KEY
from postlake.storage.workspace import stage

MIN_OUTAGE_FAILURES = 3


def compute_reliability_rollup(tasks: DataFrame) -> DataFrame:
    """Compute task outcomes, fetched counts and exact duration percentiles per source and day, per source, and overall."""
    group_cols = ["level", "source", "day"]
    timed_tasks = tasks.withColumns(
        {
            "start_day": utc_day("started_at"),
            "micros": micros_between("started_at", "finished_at"),
        }
    )
    tasks_by_level = timed_tasks.selectExpr(
        "stack(3, 'day', source, start_day, 'source', source, NULL, 'all', NULL, NULL) AS (level, source, day)",
        "status",
        "fetched_count",
        "micros",
    )
    counts = tasks_by_level.groupBy(*group_cols).agg(
        F.count("*").alias("tasks"),
        F.expr(f"count_if(status = '{COMPLETED}') AS completed"),
        F.expr(f"count_if(status = '{FAILED}') AS failed"),
        F.expr(
            f"count_if(status = '{COMPLETED}' AND fetched_count = 0) AS empty_tasks"
        ),
        F.expr(f"sum(if(status = '{COMPLETED}', fetched_count, 0)) AS fetched"),
    )
    percentile_ranks = {"p50": "(n + 1) DIV 2", "p95": "(95 * n + 99) DIV 100"}
    durations = values_at_ranks(
        tasks_by_level.where("micros >= 0"), group_cols, "micros", percentile_ranks
    )
    return skew_join(counts, durations, group_cols, "left").selectExpr(
        *counts.columns,
        "try_divide(failed, completed + failed) AS failure_rate",
        *(
            f"{name} / {MICROS_PER_SECOND} AS {name}_seconds"
            for name in percentile_ranks
        ),
    )


def detect_outages(
    tasks: DataFrame, min_failures: int = MIN_OUTAGE_FAILURES
) -> DataFrame:
    """Find each source's streaks of at least ``min_failures`` consecutive failed tasks, with their recovery times.

    Failures belong to the same streak when they share the same next completed task.
    """
    order_cols = ["started_at", "job_id", "keyword"]
    finished_tasks = tasks.where(F.col("status").isin(COMPLETED, FAILED)).select(
        "source", "status", *order_cols
    )
    success_key = F.when(F.col("status") == COMPLETED, F.struct(*order_cols))
    outages = (
        with_running_aggregates(
            finished_tasks,
            ["source"],
            order_cols,
            after={"recovery": (F.min, success_key)},
        )
        .where(f"status = '{FAILED}'")
        .groupBy("source", "recovery")
        .agg(
            F.min(F.struct(*order_cols)).alias("onset"),
            F.max("started_at").alias("last_failed_at"),
            F.count("*").alias("failed_tasks"),
            F.count_distinct("job_id").alias("jobs"),
        )
        .where(f"failed_tasks >= {min_failures}")
    )
    return with_running_aggregates(
        outages, ["source"], ["onset"], before={"earlier": (F.sum, F.lit(1))}
    ).selectExpr(
        "source",
        "zeroifnull(earlier) + 1 AS outage_no",
        "onset.started_at AS first_failed_at",
        "last_failed_at",
        "failed_tasks",
        "jobs",
        "recovery.started_at AS recovered_at",
    )


def build_retry_plan(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return tasks that failed, hung or never started, with the start time of the same search's next success, if any.

    Incomplete and completed tasks are unioned into one timeline per source and keyword, so a running
    aggregate finds the next success without a range join.
    """
    job_keywords = skew_join(
        tasks.select("job_id", "keyword").distinct(),
        jobs.select("job_id", "started_at", "per_keyword_limit"),
        ["job_id"],
    )
    expected_tasks = job_keywords.withColumn("source", F.explode(F.lit(list(SOURCES))))
    incomplete_tasks = (
        expected_tasks.join(
            tasks.selectExpr(*TASK_KEY, "status AS reason"), TASK_KEY, "left"
        )
        .fillna({"reason": "not_started"})
        .where(f"reason <> '{COMPLETED}'")
    )
    completed_tasks = tasks.where(f"status = '{COMPLETED}'").select(
        *TASK_KEY, "started_at"
    )
    timeline = incomplete_tasks.unionByName(
        completed_tasks, allowMissingColumns=True
    ).withColumn("is_gap", F.isnotnull("reason"))
    # Completed tasks sort first on timestamp ties, so only strictly later ones count as a recovery.
    order_cols = ["started_at", "is_gap", "job_id"]
    next_success_agg = {"recovered_at": (F.min, F.expr("if(is_gap, NULL, started_at)"))}
    return (
        with_running_aggregates(
            timeline, ["source", "keyword"], order_cols, after=next_success_agg
        )
        .where("is_gap")
        .selectExpr(
            *TASK_KEY,
            "reason",
            "per_keyword_limit",
            "recovered_at",
            "recovered_at IS NULL AS retry",
        )
    )


def find_coverage_gaps(
    jobs: DataFrame, tasks: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return searches that hit their limit and share no post with the previous search for that source and keyword."""
    last_post_times = posts.groupBy(*EXTRACTION_KEY).agg(
        F.max_by("created_at", "pos").alias("reached_back_to")
    )
    completed_tasks = tasks.where(f"status = '{COMPLETED}'")
    searches = skew_join(
        completed_tasks.select(
            *TASK_KEY, "extraction_name", "started_at", "fetched_count"
        ),
        last_post_times,
        EXTRACTION_KEY,
    )
    order_cols = ["started_at", "job_id"]
    previous_agg = {"previous": (F.max, F.struct(*order_cols, "extraction_name"))}
    with_previous = with_running_aggregates(
        searches, ["source", "keyword"], order_cols, before=previous_agg
    ).dropna(subset="previous")
    at_limit = stage(
        skew_join(with_previous, jobs.select("job_id", "per_keyword_limit"), ["job_id"])
        .where("fetched_count >= per_keyword_limit")
        .withColumn("previous_name", F.col("previous.extraction_name"))
    )
    pair_key = [*EXTRACTION_KEY, "previous_name"]
    return skew_join(
        at_limit,
        _filter_overlapping_pairs(at_limit.select(*pair_key).distinct(), posts),
        pair_key,
        "left_anti",
    ).selectExpr(
        *TASK_KEY,
        "started_at",
        "previous.job_id AS previous_job_id",
        "previous.started_at AS previous_started_at",
        "reached_back_to",
    )


def _filter_overlapping_pairs(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the (extraction, ``previous_name``) pairs whose files have at least one post in common."""
    post_keys = posts.select(*EXTRACTION_KEY, "post_id")
    previous_posts = post_keys.withColumnRenamed(
        "extraction_name", "previous_name"
    ).distinct()
    current_posts = skew_join(post_keys, pairs, EXTRACTION_KEY)
    shared_posts = skew_join(
        current_posts,
        previous_posts,
        ["source", "previous_name", "post_id"],
        "left_semi",
    )
    return shared_posts.drop("post_id").distinct()
