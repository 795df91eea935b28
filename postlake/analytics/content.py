"""Post content reports: subreddits, hashtags, links and field completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import has_content, hashtags, link_hosts, non_empty
from postlake.functions.times import utc_week
from postlake.lake.merge import get_latest_posts
from postlake.operators.groups import top_per_key
from postlake.operators.ordered import values_at_ranks
from postlake.schemas import POST_FIELDS
from postlake.storage.workspace import checkpoint


def aggregate_subreddits_by_week(observations: DataFrame) -> DataFrame:
    """Aggregate posts, authors, comments, exact median score and NSFW share per subreddit and posting week."""
    group_keys = ["subreddit", "week_start"]
    posts = checkpoint(
        get_latest_posts(observations.where("source = 'reddit'"))
        .withColumn("week_start", utc_week("created_at"))
        .select(*group_keys, "author_username", "num_comments", "score", "nsfw")
        .dropna(subset=group_keys)
    )
    activity = posts.groupBy(*group_keys).agg(
        F.count("*").alias("posts"),
        F.count_distinct(non_empty("author_username")).alias("authors"),
        F.sum(F.zeroifnull("num_comments")).alias("comments"),
        F.expr("avg(int(nsfw)) AS nsfw_share"),
    )
    median_bounds = values_at_ranks(
        posts, group_keys, "score", {"lower": "(n + 1) DIV 2", "upper": "n DIV 2 + 1"}
    )
    return activity.join(median_bounds, group_keys, "left").selectExpr(
        *group_keys,
        "posts",
        "authors",
        "comments",
        "(double(lower) + upper) / 2 AS median_score",
        "nsfw_share",
    )


def rank_weekly_hashtags(observations: DataFrame, limit: int = 20) -> DataFrame:
    """Return each week's top hashtags with their post counts for that week and the previous week."""
    post_hashtags = (
        get_latest_posts(observations)
        .dropna(subset="created_at")
        .select(
            utc_week("created_at").alias("used_in"),
            F.explode(hashtags("text")).alias("hashtag"),
        )
    )
    weekly_counts = (
        post_hashtags.selectExpr(
            "*", "explode(array(used_in, used_in + 7)) AS week_start"
        )
        .groupBy("week_start", "hashtag")
        .agg(
            F.expr("count_if(used_in = week_start) AS posts"),
            F.expr("count_if(used_in < week_start) AS previous_posts"),
        )
    )
    top_hashtags = top_per_key(
        weekly_counts.where("posts > 0"),
        ["week_start"],
        [F.desc("posts"), "hashtag"],
        limit,
    )
    return top_hashtags.select(
        "week_start", "place", "hashtag", "posts", "previous_posts"
    )


def aggregate_linked_hosts(observations: DataFrame) -> DataFrame:
    """Count posts, sources and accounts per host linked in post text, with the time and source of its first link."""
    links = get_latest_posts(observations).withColumn(
        "host", F.explode(link_hosts("text"))
    )
    per_source = links.groupBy("host", "source").agg(
        F.count("*").alias("posts"),
        F.count_distinct(non_empty("author_username")).alias("accounts"),
        F.min("created_at").alias("first_seen"),
    )
    return per_source.groupBy("host").agg(
        F.sum("posts").alias("posts"),
        F.count("*").alias("sources"),
        F.sum("accounts").alias("accounts"),
        F.min("first_seen").alias("first_created_at"),
        F.expr(
            "min_by(source, (first_seen, source)) FILTER (WHERE first_seen IS NOT NULL) AS first_source"
        ),
    )


def profile_fields(observations: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts per source and post field over all stored rows."""
    cast_exprs = {
        name: (
            f"string(unix_micros({name}))"
            if data_type == "timestamp"
            else f"string({name})"
        )
        for name, data_type in POST_FIELDS.items()
        if name != "source"
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in cast_exprs.items())
    value_counts = (
        observations.selectExpr(
            "source", f"stack({len(cast_exprs)}, {stack_args}) AS (field, value)"
        )
        .groupBy("source", "field", "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("blank", ~has_content("value"))
    )
    return value_counts.groupBy("source", "field").agg(
        F.sum("copies").alias("row_count"),
        F.expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
        F.expr("sum(if(blank, copies, 0)) AS blank_count"),
        F.count("value").alias("distinct_count"),
    )
