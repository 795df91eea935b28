"""Job entry points for reports on the posts stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.analytics import accounts, content, estimates, history, keywords, search
from postlake.operators.bloom import build_filter
from postlake.plans.keywords import distinct_keywords
from postlake.schemas import POST_KEY
from postlake.storage.stored_table import StoredTable
from postlake.storage.workspace import resolve_output_folder
from postlake.tables import read_table


def _read_lake_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_posts")


def _read_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extraction_job_tasks")


def _read_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_keywords(read_table(spark, data_dir, "keyword_lines"))


def keyword_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored post to the listed keywords that occur in its title or text."""
    return search.match_keywords(
        _read_lake_posts(spark, data_dir), _read_keywords(spark, data_dir)
    )


def keyword_top_posts(
    spark: SparkSession, data_dir: str, limit: int = search.DEFAULT_LIMIT
) -> DataFrame:
    """Return the newest matching posts per source and keyword, plus the highest-scoring ones for Reddit."""
    return search.rank_top_posts(
        _read_lake_posts(spark, data_dir), _read_keywords(spark, data_dir), limit
    )


def keyword_search_summary(
    spark: SparkSession, data_dir: str, limit: int = search.DEFAULT_LIMIT
) -> DataFrame:
    """Count the posts a run would collect per source and keyword, and their total comments."""
    return search.summarize_searches(
        _read_lake_posts(spark, data_dir), _read_keywords(spark, data_dir), limit
    )


def keyword_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's daily volume, engagement and share of voice per source."""
    return keywords.compute_daily_share(
        _read_lake_posts(spark, data_dir), _read_tasks(spark, data_dir)
    )


def keyword_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a keyword's post volume spikes above its average for the previous week."""
    return keywords.detect_spikes(
        _read_lake_posts(spark, data_dir), _read_tasks(spark, data_dir)
    )


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that collect the same posts, to identify related topics and redundant searches."""
    return keywords.compute_keyword_overlap(
        _read_lake_posts(spark, data_dir), _read_tasks(spark, data_dir)
    )


def keyword_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by post count for each keyword."""
    return keywords.rank_top_authors(
        _read_lake_posts(spark, data_dir), _read_tasks(spark, data_dir)
    )


def keyword_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of keywords that covers 90% of the collected posts."""
    return keywords.select_covering_keywords(
        _read_lake_posts(spark, data_dir), _read_tasks(spark, data_dir)
    )


def subreddit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collected Reddit posts into weekly activity metrics per subreddit."""
    return content.aggregate_subreddits_by_week(_read_lake_posts(spark, data_dir))


def weekly_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 hashtags with their previous-week counts, as candidates for new keywords."""
    return content.rank_weekly_hashtags(_read_lake_posts(spark, data_dir))


def linked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hosts that posts link to, how many accounts link to each, and where each first appeared."""
    return content.aggregate_linked_hosts(_read_lake_posts(spark, data_dir))


def post_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each field in the common post schema, per source."""
    return content.profile_fields(_read_lake_posts(spark, data_dir))


def post_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the version history of every post's title and text, and return the stored table."""
    path = f"{resolve_output_folder(spark, output)}/post_revisions"
    table = StoredTable(spark, path, history.REVISION_FIELDS, [*POST_KEY, "version"])
    return table.replace(
        history.build_revision_history(_read_lake_posts(spark, data_dir))
    )


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth in comments, likes, reposts and score for posts observed more than once."""
    return history.growth(_read_lake_posts(spark, data_dir))


def author_posting_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rapid bursts of posts by one account, a sign of automation that crowds out other posts."""
    return accounts.detect_posting_bursts(_read_lake_posts(spark, data_dir))


def mention_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's influence by its PageRank in the mention graph."""
    return accounts.compute_mention_pagerank(_read_lake_posts(spark, data_dir))


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the mention graph's connected components, to separate isolated groups from the main component."""
    return accounts.find_mention_communities(_read_lake_posts(spark, data_dir))


def approx_keyword_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert daily sketches per keyword, then estimate distinct posts and accounts per week and overall."""
    table = estimates.get_reach_table(
        spark, f"{resolve_output_folder(spark, output)}/keyword_reach"
    )
    table.upsert(
        estimates.build_daily_reach_sketches(
            _read_lake_posts(spark, data_dir), _read_tasks(spark, data_dir)
        )
    )
    return estimates.estimate_reach(
        table.read(), F.trunc("day", "week").cast("string"), F.lit("all")
    )


def approx_collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag from post creation to first collection, to help tune the run frequency."""
    return estimates.estimate_collection_lag(_read_lake_posts(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's most frequent terms without counting the whole vocabulary."""
    return estimates.estimate_frequent_terms(_read_lake_posts(spark, data_dir))


def approx_seen_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the lake's posts and check the fetched posts against it."""
    table = estimates.get_seen_posts_table(
        spark, f"{resolve_output_folder(spark, output)}/seen_posts"
    )
    bloom_filter = table.replace(
        build_filter(_read_lake_posts(spark, data_dir), POST_KEY)
    )
    return estimates.flag_maybe_seen_posts(
        read_table(spark, data_dir, "fetched_posts"), bloom_filter
    )
