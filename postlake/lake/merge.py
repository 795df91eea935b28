"""Idempotently merge batches of fetched posts into stored tables by post key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.text import has_content
from postlake.lake.post_keys import PostKeyIndex
from postlake.lake.raw import RawLake
from postlake.operators.groups import first_per_key, last_per_key
from postlake.schemas import (
    POST_FIELDS,
    POST_KEY,
    OCCURRENCE_ORDER,
    TABLE_SCHEMAS,
    TASK_KEY,
)
from postlake.storage.files import FileEntry, FileStore
from postlake.storage.stored_table import StoredTable
from postlake.storage.workspace import stage


def new_posts(batch: DataFrame, key_index: PostKeyIndex) -> DataFrame:
    """Return the first occurrence of each post in the batch that is not already in the lake, per ``key_index``."""
    return stage(
        first_per_key(batch, POST_KEY, OCCURRENCE_ORDER).join(
            key_index.stored(batch), POST_KEY, "left_anti"
        )
    )


def get_lake_key_index(lake: RawLake) -> PostKeyIndex:
    """Return the post key index of a JSON Lines lake."""
    return PostKeyIndex(lake.spark, lake.keys_path, lake.files(), lake.post_keys)


def get_table_key_index(store: FileStore) -> PostKeyIndex:
    """Return the post key index of a ``lake_posts`` Parquet directory, stored in its ``_keys`` subdirectory."""

    def read_keys(files: Sequence[FileEntry]) -> DataFrame:
        rows = store.scan(files, "parquet", dict.fromkeys(POST_KEY, "string"))
        return rows.selectExpr(*POST_KEY, "file_key AS object_key")

    return PostKeyIndex(
        store.spark, f"{store.root}/_keys", store.data_files(), read_keys
    )


def insert_new_posts(batch: DataFrame, lake_path: str) -> DataFrame:
    """Append the first occurrence of each new post to a ``lake_posts`` Parquet directory.

    Rows without a post ID are dropped. Returns the fetched, inserted and duplicate counts per
    extraction. Only data files added since the last merge are read, and none are rewritten.
    """
    store = FileStore(batch.sparkSession, lake_path)
    valid_posts = batch.where(has_content("post_id"))
    inserts = new_posts(valid_posts, get_table_key_index(store))
    if not inserts.isEmpty():
        store.append(
            inserts.selectExpr(*TABLE_SCHEMAS["lake_posts"]).write.format("parquet")
        )

    group_key = [*TASK_KEY, "extraction_name"]
    fetched_counts = valid_posts.groupBy(*group_key).agg(
        F.count_distinct("pos").alias("fetched_count")
    )
    inserted_counts = inserts.groupBy(*group_key).agg(
        F.count("*").alias("inserted_count")
    )
    counts = fetched_counts.join(inserted_counts, group_key, "left").fillna(0)
    return counts.withColumn(
        "duplicate_count", F.expr("fetched_count - inserted_count")
    )


def get_current_posts_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, POST_FIELDS, POST_KEY, find_by=["post_id"])


def get_latest_posts(occurrences: DataFrame) -> DataFrame:
    """Return the latest occurrence of each post."""
    return last_per_key(occurrences, POST_KEY, OCCURRENCE_ORDER)


def upsert_current_posts(batch: DataFrame, table: StoredTable) -> DataFrame:
    """Insert new posts and update existing ones for which the batch has a strictly later ``collected_at``.

    Rows without a post ID are dropped. Returns the resulting table with each post's ``outcome``:
    ``inserted``, ``updated`` or ``kept``.
    """
    valid_posts = batch.where(has_content("post_id"))
    existing = table.matching(valid_posts.select(*POST_KEY).distinct()).selectExpr(
        *POST_KEY, "collected_at AS stored_at"
    )
    candidates = get_latest_posts(valid_posts).join(existing, POST_KEY, "left")
    changes = stage(candidates.where("stored_at IS NULL OR collected_at > stored_at"))
    table.upsert(changes)
    outcomes = changes.selectExpr(
        *POST_KEY, "if(stored_at IS NULL, 'inserted', 'updated') AS outcome"
    )
    return (
        table.read()
        .join(outcomes, POST_KEY, "left")
        .selectExpr(*POST_FIELDS, "coalesce(outcome, 'kept') AS outcome")
    )
