"""Tests for the bucketed index of the post keys stored in a lake."""

import re

from postlake.lake.merge import get_table_key_index
from postlake.lake.post_keys import MIN_BUCKETS, PostKeyIndex
from postlake.lake.purge import purge_posts
from postlake.lake.raw import RawLake
from postlake.storage.files import FileStore
from tests.helpers import (
    at,
    get_executed_plan,
    sql_settings,
    table,
    collect_sorted_tuples,
    watching,
)


def make_post_keys(spark, *bounds):
    return spark.range(*bounds).selectExpr("'x' AS source", "string(id) AS post_id")


def test_lookup_shuffles_only_the_batch_and_reads_each_lake_file_once(
    spark, any_store, folder
):
    lake = FileStore(spark, f"{any_store}/it's here")
    batch = make_post_keys(spark, 15_000, 45_000)
    lake.append(make_post_keys(spark, 20_000).write.format("parquet"))
    assert get_table_key_index(lake).stored(batch).count() == 5000
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "31",
    }
    with watching(folder) as opened_keys, sql_settings(spark, no_broadcast_conf):
        lake.append(make_post_keys(spark, 20_000, 30_000).write.format("parquet"))
        occurrences = get_table_key_index(lake).sightings(batch)
        plan = get_executed_plan(occurrences)
    index_side_plan = plan[plan.index("Join") : plan.index("SelectedBucketsCount")]
    assert "Exchange" not in index_side_plan and re.search(
        rf"Exchange hashpartitioning\(.*, {MIN_BUCKETS}\)", plan
    )
    assert occurrences.count() == 15_000 and all(
        "/_keys/" in key for key in opened_keys
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("post_keys")
    ]


def test_index_tracks_appends_and_purges_across_rebucketing(spark, folder):
    lake = RawLake(spark, folder)
    batch = make_post_keys(spark, 200)

    def get_stored_ids():
        index = PostKeyIndex(
            spark, f"{folder}/keys", lake.files(), lake.post_keys, files_per_bucket=1
        )
        return {
            int(post_id) for _, post_id in collect_sorted_tuples(index.stored(batch))
        }

    assert get_stored_ids() == set()
    for day in range(3):
        origin = {
            "job_id": f"j{day}",
            "extraction_name": f"e{day}",
            "collected_at": at(days=day),
        }
        lake.append(
            table(
                spark,
                "fetched_posts",
                [origin | {"post_id": str(40 * day + n)} for n in range(50)],
            )
        )
        assert get_stored_ids() == set(range(40 * day + 50))
    purge_posts(
        lake,
        table(spark, "extraction_job_tasks", []),
        table(spark, "purge_requests", [{"job_id": "j1"}]),
    )
    assert get_stored_ids() == {*range(50), *range(80, 130)}
    assert (
        len({file.object_key.split("/")[1] for file in lake.store.entries(["keys"])})
        > 1
    )
