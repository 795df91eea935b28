"""Build X search results from overlapping scroll rounds.

A search keeps the first occurrence of each post and stops at its limit, or when it stalls (several
consecutive scrolls return no new posts). Both rules keep a prefix of the first occurrences, so the
limit can be applied first and stall detection processes at most ``limit`` rows per search.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import has_content
from postlake.operators.groups import first_per_key, top_per_key
from postlake.operators.joins import skew_join
from postlake.sources.x_cards import (
    CARD_KEY,
    to_post_records,
    extract_status_id,
    with_post_identity,
)
from postlake.storage.workspace import checkpoint

DEFAULT_LIMIT = 15
MAX_IDLE_SCROLLS = 5
ARRIVAL_ORDER = ["scroll_round", "card_pos"]


def first_sightings(cards_with_ids: DataFrame) -> DataFrame:
    """Keep the first card of each post in each search. This also removes exact duplicate rows."""
    return first_per_key(cards_with_ids, ["extraction_name", "post_id"], ARRIVAL_ORDER)


def get_first_occurrences(
    cards_with_ids: DataFrame, limit: int, max_idle: int = MAX_IDLE_SCROLLS
) -> DataFrame:
    """Return the first ``limit`` distinct posts per search, with their ``pos`` and an ``after_stall`` flag."""
    top_posts = top_per_key(
        first_sightings(cards_with_ids),
        ["extraction_name"],
        ARRIVAL_ORDER,
        limit,
        "pos",
    )
    arrival_window = Window.partitionBy("extraction_name").orderBy(*ARRIVAL_ORDER)
    idle_scrolls = F.expr("bigint(scroll_round) - 1") - F.lag(
        "scroll_round", 1, -1
    ).over(arrival_window)
    return top_posts.withColumn("after_stall", idle_scrolls >= max_idle).withColumn(
        "after_stall", F.bool_or("after_stall").over(arrival_window)
    )


def search_posts(
    cards: DataFrame,
    limit: int = DEFAULT_LIMIT,
    max_idle: int = MAX_IDLE_SCROLLS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the posts collected by each search, numbered by ``pos``, with values from their first occurrence.

    ``carried`` lists additional card columns to pass through.
    """
    collected_cards = get_first_occurrences(
        with_post_identity(cards), limit, max_idle
    ).where("NOT after_stall")
    return to_post_records(
        collected_cards, "extraction_name", "keyword", "pos", *carried
    )


def compute_scroll_yield(
    cards: DataFrame, limit: int = DEFAULT_LIMIT, max_idle: int = MAX_IDLE_SCROLLS
) -> DataFrame:
    """Count cards per scroll round by outcome: no text, duplicate, kept, after a stall or over the limit."""
    card_counts = (
        cards.select(*CARD_KEY, has_content("text_raw").alias("has_text"))
        .distinct()
        .groupBy("scroll_round")
        .agg(
            F.count_distinct("extraction_name").alias("searches"),
            F.count("*").alias("cards"),
            F.count_if("has_text").alias("with_text"),
        )
    )
    first_occurrences = checkpoint(
        first_sightings(with_post_identity(cards)).select(*CARD_KEY)
    )
    top_posts = top_per_key(
        first_occurrences, ["extraction_name"], ARRIVAL_ORDER, limit
    )
    per_search_counts = (
        first_occurrences.unionByName(top_posts, allowMissingColumns=True)
        .groupBy("extraction_name", "scroll_round")
        .agg(
            F.expr("count_if(place IS NULL) AS firsts"),
            F.count("place").alias("within_limit"),
        )
    )
    new_post_counts = (
        skew_join(
            per_search_counts,
            _get_last_scrolls(first_occurrences, max_idle),
            ["extraction_name"],
        )
        .groupBy("scroll_round")
        .agg(
            F.sum("firsts").alias("firsts"),
            F.expr("sum(firsts) FILTER (WHERE scroll_round <= last_scroll) AS timely"),
            F.expr(
                "sum(within_limit) FILTER (WHERE scroll_round <= last_scroll) AS kept"
            ),
        )
    )
    counts = card_counts.join(new_post_counts, "scroll_round", "left")
    return counts.fillna(0).selectExpr(
        "scroll_round",
        "searches",
        "cards",
        "cards - with_text AS textless",
        "with_text - firsts AS repeats",
        "kept",
        "firsts - timely AS after_stall",
        "timely - kept AS over_limit",
    )


def _get_last_scrolls(first_occurrences: DataFrame, max_idle: int) -> DataFrame:
    """Return each search's ``last_scroll``: the last scroll with new posts before it first stalls or ends.

    Scrolls with new posts are grouped into buckets of width ``max_idle``. A gap within a bucket is
    never long enough to be a stall, so each bucket only needs to be compared with the next. The
    start of the search is treated as a scroll with new posts at round -1.
    """
    buckets = (
        first_occurrences.selectExpr(
            "extraction_name", "explode(array(-1L, bigint(scroll_round))) AS scroll"
        )
        .selectExpr("*", f"floor(scroll / {max_idle}) AS own")
        .selectExpr("*", "explode(array(own, own - 1)) AS stretch")
        .groupBy("extraction_name", "stretch")
        .agg(
            F.expr("max(scroll) FILTER (WHERE own = stretch) AS last_scroll"),
            F.expr("min(scroll) FILTER (WHERE own > stretch) AS next_scroll"),
        )
    )
    stall_points = buckets.where(
        f"next_scroll IS NULL OR next_scroll - last_scroll > {max_idle}"
    )
    return stall_points.groupBy("extraction_name").agg(
        F.min("last_scroll").alias("last_scroll")
    )


def find_fallback_id_collisions(cards: DataFrame) -> DataFrame:
    """Find fallback IDs shared by different texts. ``merged_texts`` counts texts lost to per-search deduplication."""
    fallback_cards = with_post_identity(cards).where(extract_status_id("url").isNull())
    text_counts = (
        fallback_cards.select(*CARD_KEY, "post_id", "text")
        .distinct()
        .groupBy("post_id", "extraction_name", "text")
        .count()
    )
    collisions = text_counts.groupBy("post_id").agg(
        F.count_distinct("text").alias("distinct_texts"),
        F.sum("count").alias("cards"),
        F.count_distinct("extraction_name").alias("searches"),
        F.expr("count(*) - count(DISTINCT extraction_name) AS merged_texts"),
    )
    return collisions.where("distinct_texts > 1")
