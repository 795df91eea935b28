"""Tests for the query plan properties needed to handle large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from postlake.catalog import discover_jobs
from postlake.lake.raw import RawLake
from postlake.operators.joins import skew_join
from postlake.operators.ordered import with_running_aggregates
from postlake.schemas import TABLE_SCHEMAS
from postlake.streaming.base import read_parquet_stream
from postlake.streaming.monitors import TaskTimeoutMonitor
from postlake.streaming.posts import PostDeduplicator
from postlake.tables import project_to_schema
from tests.helpers import get_executed_plan, sql_settings, table

# Lower Spark's partition size thresholds so that a small table is planned like a large one.
TINY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "xxhash64(id) AS value"
    )


def get_job_plan(spark, data_dir, job_name):
    return get_executed_plan(discover_jobs()[job_name](spark, data_dir))


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, skewed):
    with sql_settings(spark, TINY_PARTITIONS_CONF):
        joined = skew_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
        assert "skew=true" in get_executed_plan(joined.selectExpr("max(value % count)"))


def test_running_aggregates_partition_rows_by_slice_and_not_by_key_alone(spark, skewed):
    with sql_settings(spark, TINY_PARTITIONS_CONF):
        numbered = with_running_aggregates(
            skewed, ["key"], ["value"], before={"earlier": (F.sum, F.lit(1))}
        )
        max_count_df = numbered.agg(F.max("earlier"))
        row_level_windows = [
            line
            for line in get_executed_plan(max_count_df).splitlines()
            if "Window [" in line and "value#" in line
        ]
        assert max_count_df.first()[0] == 99_999
    assert row_level_windows and all("_slice#" in line for line in row_level_windows)


def test_large_partition_is_written_by_multiple_tasks(spark, skewed, folder):
    posts = skewed.selectExpr(
        "'x' AS source",
        "key AS extraction_name",
        "value AS text",
        "timestamp(0) AS collected_at",
        "1 AS pos",
    )
    lake = RawLake(spark, folder)
    with sql_settings(spark, TINY_PARTITIONS_CONF):
        assert (
            lake.append(project_to_schema(posts, TABLE_SCHEMAS["fetched_posts"]))
            == 300_000
        )
    assert len(lake.read().inputFiles()) >= 8


def test_micro_batches_use_adaptive_query_execution(spark, folder):
    aqe_flags = []

    class PlanRecordingMonitor(TaskTimeoutMonitor):
        def take_batch(self, finish_events, batch_id):
            aqe_flags.append(
                "AdaptiveSparkPlan"
                in get_executed_plan(finish_events.groupBy("job_id").count())
            )

    PlanRecordingMonitor(spark, folder).replay(
        [table(spark, "ledger_events", [{"kind": "task_finish"}])]
    )
    assert aqe_flags == [True]


def test_stream_deduplicates_hot_key_before_shuffle(spark, skewed, folder):
    stream = PostDeduplicator(spark, folder)
    occurrences = skewed.where("key = 'hot'").selectExpr(
        "'x' AS source", "key AS post_id", "now() AS collected_at"
    )
    occurrences.write.parquet(stream.inbox)
    query = stream.start(
        read_parquet_stream(spark, stream.inbox, dict(occurrences.dtypes))
    )
    query.awaitTermination()
    first_batch = query.recentProgress[0]
    assert first_batch.numInputRows == 100_000 and stream.result().count() == 1
    assert first_batch.stateOperators[0].customMetrics["numDroppedDuplicateRows"] < 100


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("post_json_lines", 0),
        ("post_text_blocks", 0),
        ("lake_invalid_lines", 0),
        ("reddit_search_posts", 1),
        ("bluesky_search_posts", 1),
        ("x_card_posts", 1),
        ("engagement_growth", 1),
        ("x_search_posts", 2),
    ],
)
def test_record_jobs_avoid_python_udfs_and_extra_shuffles(
    spark, data_dir, name, shuffles
):
    plan = get_job_plan(spark, data_dir, name)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "name",
    [
        "reddit_search_posts",
        "bluesky_language_filter",
        "response_triage",
        "lake_invalid_lines",
    ],
)
def test_json_is_parsed_once(spark, data_dir, name):
    assert get_job_plan(spark, data_dir, name).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "search_request_plan",
        "keyword_top_posts",
        "keyword_overlap",
        "ledger_event_audit",
        "task_retry_plan",
    ],
)
def test_jobs_avoid_cartesian_joins_and_single_partition_shuffles(
    spark, data_dir, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", get_job_plan(spark, data_dir, name)
    )


@pytest.mark.parametrize(
    ("name", "reduction"),
    [
        ("keyword_spikes", "partial_max_by"),
        ("approx_collection_lag", "WindowGroupLimit .* 1, Partial"),
    ],
)
def test_occurrences_are_reduced_before_shuffle_and_unused_columns_are_pruned(
    spark, data_dir, name, reduction
):
    plan = get_job_plan(spark, data_dir, name)
    assert re.search(reduction, plan)
    assert not re.search(r"\b(text|title|url|num_likes)#", plan)
