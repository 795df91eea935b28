"""Account activity reports: posting bursts and mention graph analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import mentions
from postlake.functions.times import (
    MICROS_PER_MINUTE,
    floor_to_interval,
    micros_between,
)
from postlake.lake.merge import get_latest_posts
from postlake.operators.components import connected_components
from postlake.operators.joins import skew_join
from postlake.operators.pagerank import page_rank
from postlake.storage.workspace import checkpoint

ACCOUNT_KEY = ["source", "author_username"]
_NUM_SALTS = 1024


def _get_authored_posts(observations: DataFrame) -> DataFrame:
    return get_latest_posts(observations).where("author_username <> ''")


def detect_posting_bursts(
    observations: DataFrame,
    max_gap_micros: int = 10 * MICROS_PER_MINUTE,
    min_posts: int = 3,
) -> DataFrame:
    """Sessionize each account's posts by ``max_gap_micros`` and return bursts of at least ``min_posts`` posts.

    Posts in the same time bucket of width ``max_gap_micros`` always belong to the same burst, so the
    window only sorts each bucket's min and max timestamps. Its size is bounded by the time range, not
    by the account's post volume. A salted join then assigns posts to bursts to handle skewed buckets.
    """
    join_keys = [*ACCOUNT_KEY, "slot", "salt"]
    posts = checkpoint(
        _get_authored_posts(observations)
        .dropna(subset="created_at")
        .withColumns(
            {
                "slot": floor_to_interval("created_at", max_gap_micros),
                "digest": F.unhex(F.sha2("text", 256)),
            }
        )
        .withColumn("salt", F.pmod(F.hash("digest"), F.lit(_NUM_SALTS)))
        .select(*join_keys, "created_at", "digest")
    )
    bucket_bounds = posts.groupBy(*ACCOUNT_KEY, "slot").agg(
        F.min("created_at").alias("opens"),
        F.max("created_at").alias("closes"),
        F.collect_set("salt").alias("salts"),
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("slot")
    is_same_burst = (
        micros_between(F.lag("closes").over(account_window), "opens") <= max_gap_micros
    )
    bucket_bursts = (
        bucket_bounds.withColumn(
            "burst_start", F.when(is_same_burst, None).otherwise(F.col("opens"))
        )
        .withColumn("burst_start", F.max("burst_start").over(account_window))
        .withColumn("salt", F.explode("salts"))
    )
    return (
        skew_join(posts, bucket_bursts, join_keys)
        .groupBy(*ACCOUNT_KEY, "burst_start")
        .agg(
            F.max("created_at").alias("burst_end"),
            F.count("*").alias("posts"),
            F.count_distinct("digest").alias("distinct_texts"),
        )
        .where(f"posts >= {min_posts}")
    )


def build_mention_edges(observations: DataFrame) -> DataFrame:
    """Return distinct lower-cased edges from author ``src`` to mentioned account ``dst``, excluding self-loops."""
    post_mentions = _get_authored_posts(observations).withColumn(
        "mention", F.explode(mentions("text"))
    )
    edges = post_mentions.selectExpr(
        "source", "lower(author_username) AS src", "lower(mention) AS dst"
    )
    return edges.where("src <> dst").distinct()


def compute_mention_pagerank(
    observations: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each account's PageRank in the mention graph."""
    return page_rank(
        build_mention_edges(observations), ["source"], iterations
    ).selectExpr(
        "source",
        "node AS handle",
        "in_degree AS mentioned_by",
        "out_degree AS mentions",
        "rank AS influence",
    )


def find_mention_communities(observations: DataFrame) -> DataFrame:
    """Find the connected components of the mention graph, each labelled with its smallest handle."""
    members = connected_components(build_mention_edges(observations), ["source"]).toDF(
        "source", "handle", "community"
    )
    community_sizes = members.groupBy("source", "community").agg(
        F.count("*").alias("members")
    )
    return skew_join(members, community_sizes, ["source", "community"])
