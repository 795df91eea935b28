"""Run keyword searches against the lake instead of the source services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.lake.merge import get_latest_posts
from postlake.operators.groups import top_per_key
from postlake.operators.phrases import find_phrases
from postlake.schemas import POST_KEY, SOURCES
from postlake.storage.workspace import checkpoint

DEFAULT_LIMIT = 20


def match_keywords(
    observations: DataFrame, keywords: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one row per post and ``keyword`` that matches as a phrase, with ``in_title`` and ``in_text`` flags.

    Matching ignores case and punctuation, is accent-sensitive, and applies to whole words only.
    ``extra_cols`` lists additional post columns to include in the output.
    """
    text_fields = get_latest_posts(observations).selectExpr(
        *POST_KEY,
        *extra_cols,
        "stack(2, true, title, false, text) AS (is_title, content)"
    )
    return (
        find_phrases(text_fields, "content", keywords, "keyword")
        .groupBy(*POST_KEY, "keyword", *extra_cols)
        .agg(
            F.expr("bool_or(is_title) AS in_title"),
            F.expr("bool_or(NOT is_title) AS in_text"),
        )
    )


def rank_top_posts(
    observations: DataFrame, keywords: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Rank each search's results by recency (``new``) for every source, and by score (``top``) for Reddit."""
    matches_by_sort_mode = match_keywords(
        observations, keywords, "created_at", "score"
    ).selectExpr(
        "*",
        "stack(2, 'new', unix_micros(created_at), 'top', score) AS (sort_mode, sort_value)",
    )
    candidates = matches_by_sort_mode.where("sort_mode = 'new' OR source = 'reddit'")
    group_keys = ["source", "keyword", "sort_mode"]
    ranked = top_per_key(
        candidates, group_keys, [F.desc_nulls_last("sort_value"), "post_id"], limit
    )
    return ranked.select(*group_keys, "place", "post_id", "created_at", "score")


def summarize_searches(
    observations: DataFrame, keywords: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Count matching posts, posts a run would fetch, and comments on the fetched posts, per source and keyword."""
    group_keys = ["source", "keyword"]
    searchable_posts = observations.where(F.col("source").isin(*SOURCES))
    matches = checkpoint(
        match_keywords(searchable_posts, keywords, "created_at", "num_comments")
    )
    latest_matches = top_per_key(
        matches, group_keys, [F.desc_nulls_last("created_at"), "post_id"], limit
    )
    partial_counts = (
        keywords.select(F.explode(F.lit(list(SOURCES))).alias("source"), "keyword")
        .selectExpr(*group_keys, "0 AS matched", "0 AS fetched", "0L AS comments")
        .union(matches.selectExpr(*group_keys, "1", "0", "0L"))
        .union(latest_matches.selectExpr(*group_keys, "0", "1", "num_comments"))
    )
    return partial_counts.groupBy(*group_keys).agg(
        F.sum("matched").alias("matching_posts"),
        F.sum("fetched").alias("fetched_count"),
        F.sum("comments").alias("total_comments"),
    )
