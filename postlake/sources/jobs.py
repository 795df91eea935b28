"""Jobs that parse the captures in a data directory into cards and posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.rendering import render_numbered_block
from postlake.sources import (
    attempts,
    bluesky,
    conform,
    drift,
    reddit,
    x_cards,
    x_search,
)
from postlake.sources.capture_files import load_capture_files
from postlake.tables import read_table


def capture_files_load(spark: SparkSession, data_dir: str, captures: str) -> DataFrame:
    """Load a folder of saved pages and API responses as captures, with each file's size and card count."""
    card_count = F.size(
        x_cards.parse_page_cards(F.expr("if(file_type = 'html', payload, NULL)"))
    ).cast("bigint")
    return load_capture_files(spark, captures).withColumn(
        "card_count", F.when(F.expr("file_type = 'html'"), card_count)
    )


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each captured attempt as ingestible or failed, with the failure reason."""
    return attempts.classify_attempts(read_table(spark, data_dir, "responses")).drop(
        "collected_at"
    )


def reddit_search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the posts from each captured Reddit search, with their result positions."""
    return reddit.reddit_posts(read_table(spark, data_dir, "responses"))


def bluesky_search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the posts from each captured Bluesky search, with their result positions."""
    return bluesky.bluesky_posts(read_table(spark, data_dir, "responses"))


def reddit_search_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the posts from each captured Reddit search as numbered, human-readable text blocks."""
    return _format_blocks(reddit_search_posts(spark, data_dir))


def bluesky_search_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the posts from each captured Bluesky search as numbered, human-readable text blocks."""
    return _format_blocks(bluesky_search_posts(spark, data_dir))


def _format_blocks(posts: DataFrame) -> DataFrame:
    return posts.select(
        "extraction_name", "keyword", "pos", render_numbered_block().alias("block")
    )


def bluesky_language_filter(
    spark: SparkSession, data_dir: str, language: str = "pt"
) -> DataFrame:
    """Return the captured Bluesky posts tagged with the given language."""
    posts = bluesky.filter_posts_by_language(
        read_table(spark, data_dir, "responses"), language
    )
    return posts.select("extraction_name", "pos", "post_id", "text", "lang")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in API responses, with their frequency and first/last seen times."""
    return drift.profile_fields(read_table(spark, data_dir, "responses"))


def x_page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw fields of each card on the captured X pages."""
    return x_cards.extract_cards(read_table(spark, data_dir, "responses"))


def x_card_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each X card that has text to the common post schema."""
    return x_cards.extract_card_posts(read_table(spark, data_dir, "x_cards"))


def x_engagement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the reply, repost and like labels of each X card into numeric counts."""
    return x_cards.parse_engagement_counts(read_table(spark, data_dir, "x_cards"))


def x_search_posts(
    spark: SparkSession, data_dir: str, limit: int = x_search.DEFAULT_LIMIT
) -> DataFrame:
    """Return the posts that each X search collects before it reaches the limit or stalls."""
    return x_search.search_posts(read_table(spark, data_dir, "x_cards"), limit)


def x_scroll_yield(
    spark: SparkSession, data_dir: str, limit: int = x_search.DEFAULT_LIMIT
) -> DataFrame:
    """Report the posts gained per scroll round and those missed because of the stall rule or the limit."""
    return x_search.compute_scroll_yield(read_table(spark, data_dir, "x_cards"), limit)


def x_fallback_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find X fallback ID collisions that cause deduplication to merge distinct posts."""
    return x_search.find_fallback_id_collisions(read_table(spark, data_dir, "x_cards"))


def fetched_posts_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid fetched posts, conformed to the post schema with defaults filled in."""
    return conform.conform_posts(
        conform.deduplicate_fetched_rows(read_table(spark, data_dir, "fetched_posts"))
    )
