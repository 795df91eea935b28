"""Keyword reports. A post is attributed to every keyword under which it was ever collected."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import non_empty
from postlake.functions.times import utc_day
from postlake.lake.lineage import with_keywords
from postlake.operators.groups import top_per_key
from postlake.operators.joins import skew_join
from postlake.operators.set_cover import greedy_set_cover
from postlake.schemas import POST_KEY, OCCURRENCE_ORDER
from postlake.storage.workspace import checkpoint

# Pair generation for keyword sets larger than this is split across multiple tasks.
OVERLAP_TILE_SIZE = 128


def _get_keyword_posts(
    observations: DataFrame, tasks: DataFrame, *value_cols: str
) -> DataFrame:
    """Return one row per post and keyword, with the post's latest ``value_cols``.

    A single aggregation collects both the values and the keywords. A post's keyword set is bounded
    by the size of the keyword lists, regardless of how many times the post was stored.
    """
    latest_values = F.max_by(F.struct(*value_cols), F.struct(*OCCURRENCE_ORDER)).alias(
        "latest"
    )
    keyword_set = F.collect_set("keyword").alias("found_by")
    posts = (
        with_keywords(observations, tasks, "left")
        .groupBy(*POST_KEY)
        .agg(latest_values, keyword_set)
    )
    return posts.select("source", "latest.*", F.explode("found_by").alias("keyword"))


def _get_dated_keyword_posts(
    observations: DataFrame, tasks: DataFrame, *value_cols: str
) -> DataFrame:
    dated_posts = _get_keyword_posts(
        observations, tasks, "created_at", *value_cols
    ).dropna(subset="created_at")
    return dated_posts.withColumn("day", utc_day("created_at"))


def compute_daily_share(observations: DataFrame, tasks: DataFrame) -> DataFrame:
    """Aggregate posts, comments, likes and share of all keywords' posts per posting day, source and keyword."""
    daily_stats = (
        _get_dated_keyword_posts(observations, tasks, "num_comments", "num_likes")
        .groupBy("day", "source", "keyword")
        .agg(
            F.count("*").alias("posts"),
            F.sum(F.zeroifnull("num_comments")).alias("comments"),
            F.sum(F.zeroifnull("num_likes")).alias("likes"),
        )
    )
    # Each window partition has one row per keyword, regardless of the day's post volume.
    return daily_stats.withColumn(
        "share",
        F.col("posts") / F.sum("posts").over(Window.partitionBy("day", "source")),
    )


def detect_spikes(
    observations: DataFrame, tasks: DataFrame, min_posts: int = 10, factor: int = 3
) -> DataFrame:
    """Find days when a keyword reaches both ``min_posts`` and ``factor`` times its trailing 7-day average."""
    daily_counts = (
        _get_dated_keyword_posts(observations, tasks)
        .groupBy("keyword", "day")
        .agg(F.count("*").alias("posts"))
    )
    # Each window partition has one row per day, regardless of the keyword's post volume.
    trailing_window = (
        Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    )
    return (
        daily_counts.withColumn(
            "previous_posts", F.zeroifnull(F.sum("posts").over(trailing_window))
        )
        .where(f"posts >= {min_posts} AND 7 * posts >= {factor} * previous_posts")
        .withColumn("ratio", F.expr("try_divide(7 * posts, previous_posts)"))
    )


def rank_top_authors(
    observations: DataFrame, tasks: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each keyword's top accounts by post count, with their interactions and share of its posts."""
    interactions = F.expr(
        "zeroifnull(num_comments) + zeroifnull(num_likes) + zeroifnull(num_reposts)"
    )
    author_stats = checkpoint(
        _get_keyword_posts(
            observations,
            tasks,
            "author_username",
            "num_comments",
            "num_likes",
            "num_reposts",
        )
        .groupBy(
            "keyword", "source", non_empty("author_username").alias("author_username")
        )
        .agg(F.count("*").alias("posts"), F.sum(interactions).alias("interactions"))
    )
    keyword_totals = author_stats.groupBy("keyword").agg(
        F.sum("posts").alias("keyword_posts")
    )
    known_authors = author_stats.dropna(subset="author_username")
    top_authors = top_per_key(
        known_authors,
        ["keyword"],
        [F.desc("posts"), "source", "author_username"],
        limit,
    )
    return top_authors.join(keyword_totals, "keyword").selectExpr(
        "keyword",
        "place",
        "source",
        "author_username",
        "posts",
        "interactions",
        "posts / keyword_posts AS share",
    )


def _count_keyword_sets(observations: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each distinct sorted keyword set (``labels``) with its post count (``weight``)."""
    keyword_sets = (
        with_keywords(observations, tasks)
        .groupBy(*POST_KEY)
        .agg(F.collect_set("keyword").alias("labels"))
    )
    return keyword_sets.groupBy(F.sort_array("labels").alias("labels")).agg(
        F.count("*").alias("weight")
    )


def compute_keyword_overlap(
    observations: DataFrame, tasks: DataFrame, tile: int = OVERLAP_TILE_SIZE
) -> DataFrame:
    """Compute the Jaccard similarity of each pair of keywords that share posts.

    Avoids a self-join on posts. Each distinct keyword set adds its weight to the keyword pairs
    it contains, so only pairs that appear in the result are generated.
    """
    keyword_sets = checkpoint(_count_keyword_sets(observations, tasks))
    keyword_counts = (
        keyword_sets.selectExpr("explode(labels) AS keyword", "weight")
        .groupBy("keyword")
        .sum("weight")
    )
    pair_counts = (
        keyword_sets.where("size(labels) > 1")
        .selectExpr("*", f"explode(sequence(1, size(labels), {tile})) AS start")
        .selectExpr("slice(labels, start, size(labels)) AS tail", "weight")
        .repartition("tail")
        .selectExpr("*", f"posexplode(slice(tail, 1, {tile})) AS (index, keyword_a)")
        .selectExpr(
            "keyword_a",
            "weight",
            "explode(slice(tail, index + 2, size(tail))) AS keyword_b",
        )
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("weight").alias("shared_posts"))
    )
    for side in "ab":
        pair_counts = skew_join(
            pair_counts,
            keyword_counts.toDF(f"keyword_{side}", f"posts_{side}"),
            [f"keyword_{side}"],
        )
    jaccard_expr = "shared_posts / (posts_a + posts_b - shared_posts) AS jaccard"
    return pair_counts.selectExpr(
        "keyword_a", "keyword_b", "posts_a", "posts_b", "shared_posts", jaccard_expr
    )


def select_covering_keywords(
    observations: DataFrame, tasks: DataFrame, min_coverage: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Use greedy set cover to select a small set of keywords that covers ``min_coverage`` of the posts."""
    return greedy_set_cover(
        _count_keyword_sets(observations, tasks), min_coverage
    ).selectExpr(
        "pick_no",
        "label AS keyword",
        "gain AS new_posts",
        "covered AS covered_posts",
        "covered / total AS coverage",
    )
