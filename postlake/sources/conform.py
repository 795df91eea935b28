"""Validate posts from any fetcher and conform them to the common post schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import (
    first_non_empty,
    has_content,
    non_empty,
    normalize_whitespace,
    strip,
)
from postlake.schemas import POST_FIELDS, REQUIRED_POST_FIELDS, UNKNOWN_AUTHOR
from postlake.tables import project_to_schema


def deduplicate_fetched_rows(fetched_posts: DataFrame) -> DataFrame:
    """Deduplicate rows by ``extraction_name`` and ``pos``. Separate occurrences of the same post are kept."""
    return fetched_posts.dropDuplicates(["extraction_name", "pos"])


def conform_posts(posts: DataFrame) -> DataFrame:
    """Drop invalid rows, fill in defaults and project to the post schema, with any extra columns first.

    Every post needs an ID, and X posts also need text. Missing optional columns become null;
    a missing required column raises ``ValueError``. The transformation is idempotent.
    """
    missing_columns = [
        name for name in REQUIRED_POST_FIELDS if name not in posts.columns
    ]
    if missing_columns:
        raise ValueError(
            f"Posts lack the required columns: {', '.join(missing_columns)}."
        )
    typed_posts = project_to_schema(
        posts,
        POST_FIELDS,
        *(f"`{name}`" for name in posts.columns if name not in POST_FIELDS),
    )

    is_x_post = F.expr("source <=> 'x'")
    username = F.when(has_content("author_username"), F.col("author_username"))
    text = F.when(is_x_post, normalize_whitespace("text")).otherwise(strip("text"))
    return typed_posts.where(
        has_content("post_id") & (~is_x_post | has_content("text"))
    ).withColumns(
        {
            "post_id": strip("post_id"),
            "author": F.coalesce(
                F.when(has_content("author"), F.col("author")),
                username,
                F.lit(UNKNOWN_AUTHOR),
            ),
            "author_username": username,
            "text": first_non_empty(text, strip("title"), default=""),
            "title": non_empty(strip("title")),
            "url": F.coalesce("url", F.lit("")),
            "subreddit": F.when(has_content("subreddit"), F.col("subreddit")),
            "content_id": non_empty(strip("content_id")),
        }
    )
