"""Fan-out of runs into tasks, and construction of each task's search URL."""

from collections.abc import Sequence
from urllib.parse import quote_plus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import form_encode
from postlake.operators.joins import skew_join
from postlake.plans.keywords import parse_keyword_entries
from postlake.schemas import SOURCES

# Search URL template per source. The format arguments are keyword, limit, sort order and language.
SEARCH_URLS = {
    "reddit": "https://www.reddit.com/search.json"
    "?q=%1$s&sort=%3$s&limit=%2$d&raw_json=1&restrict_sr=0&type=link&t=all",
    "bluesky": "https://api.bsky.app/xrpc/app.bsky.feed.searchPosts?q=%1$s&limit=%2$d&lang=%4$s",
    "x": "https://x.com/search?q=%1$s&src=typed_query&f=live",
}


def plan_tasks(
    runs: DataFrame, keyword_lines: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Expand each accepted run into one task per ``source`` and distinct ``keyword``, keeping the run's columns."""
    keywords = (
        parse_keyword_entries(keyword_lines)
        .select("keywords_path", "keyword")
        .distinct()
    )
    source = F.explode(F.lit(sorted(set(sources))).cast("array<string>"))
    return skew_join(runs, keywords, ["keywords_path"]).withColumn("source", source)


def with_request_urls(
    tasks: DataFrame, reddit_sort: str = "new", bluesky_language: str = "pt"
) -> DataFrame:
    """Add each task's search URL as ``request_url``."""
    template = F.coalesce(
        *(F.when(F.col("source") == source, url) for source, url in SEARCH_URLS.items())
    )
    encoded_options = (
        F.lit(quote_plus(option)) for option in (reddit_sort, bluesky_language)
    )
    return tasks.withColumn(
        "request_url",
        F.printf(template, form_encode("keyword"), "effective_limit", *encoded_options),
    )
