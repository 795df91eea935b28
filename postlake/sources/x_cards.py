"""Extract cards from X result pages and convert them to post records."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.engagement import engagement_count
from postlake.functions.text import (
    first_non_empty,
    has_content,
    non_empty,
    normalize_whitespace,
    strip,
)
from postlake.functions.times import parse_iso_time
from postlake.schemas import POST_FIELDS, UNKNOWN_AUTHOR
from postlake.sources.captures import CAPTURE_KEY
from postlake.sources.x_html import CARD_FIELDS, has_card, parse_cards
from postlake.tables import project_to_schema

BASE_URL = "https://x.com"
CARD_KEY = ["extraction_name", "scroll_round", "card_pos"]
FALLBACK_ID_LENGTH = 30


def _parse_cards_batch(pages: pa.Array) -> pa.Array:
    card_type = pa.struct({field: pa.string() for field in CARD_FIELDS})
    return pa.array(
        [parse_cards(page.as_py() or "") for page in pages], pa.list_(card_type)
    )


def _has_cards_batch(pages: pa.Array) -> pa.Array:
    return pa.array([has_card(page.as_py() or "") for page in pages], pa.bool_())


def page_has_cards(page: Column) -> Column:
    """Return whether the HTML page contains at least one card. A null page returns false."""
    return F.arrow_udf(_has_cards_batch, "boolean")(page)


def parse_page_cards(page: Column) -> Column:
    """Parse an HTML page into an array of cards. Unparseable cards are null; a null page gives an empty array."""
    card_type = ", ".join(f"{field}: string" for field in CARD_FIELDS)
    return F.arrow_udf(_parse_cards_batch, f"array<struct<{card_type}>>")(page)


def extract_cards(responses: DataFrame) -> DataFrame:
    """Return one row of raw fields per parseable card in each captured X page."""
    pages = responses.where("source = 'x' AND payload IS NOT NULL").dropDuplicates(
        CAPTURE_KEY
    )
    cards = pages.select(
        "*", F.posexplode(parse_page_cards(F.col("payload"))).alias("card_pos", "card")
    )
    return cards.where("card IS NOT NULL").select(
        *CARD_KEY, "keyword", "collected_at", "card.*"
    )


def deduplicate_cards(cards: DataFrame) -> DataFrame:
    return cards.dropDuplicates(CARD_KEY)


def extract_status_id(url: Column | str) -> Column:
    """Extract the numeric post ID from a status URL, or null if there is none."""
    return non_empty(F.regexp_extract(url, "/status/([0-9]+)", 1))


def with_post_identity(cards: DataFrame) -> DataFrame:
    """Filter to cards with text and add ``post_id`` along with the text, author and URL columns.

    Cards without a status ID get a fallback ID built from the handle and a prefix of the text, so
    IDs of different posts can collide.
    """
    user_lines = F.split("user_raw", "\n", 3)
    url = F.expr(
        f"CASE WHEN startswith(href, 'http') THEN href WHEN href <> '' THEN concat('{BASE_URL}', href) ELSE '' END"
    )
    cleaned = cards.where(has_content("text_raw")).withColumns(
        {
            "text": normalize_whitespace("text_raw"),
            "author": first_non_empty(
                strip(F.get(user_lines, 0)), default=UNKNOWN_AUTHOR
            ),
            "author_username": F.ltrim(strip(F.get(user_lines, 1)), F.lit("@")),
            "url": url,
        }
    )
    handle = first_non_empty("author_username", default=UNKNOWN_AUTHOR)
    fallback_id = F.concat_ws("-", handle, F.substring("text", 1, FALLBACK_ID_LENGTH))
    return cleaned.withColumn(
        "post_id", F.coalesce(extract_status_id("url"), fallback_id)
    )


def to_post_records(cards_with_ids: DataFrame, *leading_cols: str) -> DataFrame:
    """Map the output of ``with_post_identity`` to the post schema, with ``leading_cols`` first."""
    replies = engagement_count("reply_raw")
    posts = cards_with_ids.withColumns(
        {
            "source": F.lit("x"),
            "created_at": parse_iso_time("datetime_raw"),
            "num_comments": replies,
            "num_likes": engagement_count("like_raw"),
            "num_reposts": engagement_count("retweet_raw"),
            "num_replies": replies,
        }
    )
    return project_to_schema(posts, POST_FIELDS, *leading_cols)


def extract_card_posts(cards: DataFrame) -> DataFrame:
    """Return one post per distinct card with text. Posts are not deduplicated across cards."""
    return to_post_records(
        with_post_identity(deduplicate_cards(cards)), *CARD_KEY, "keyword"
    )


def parse_engagement_counts(cards: DataFrame) -> DataFrame:
    """Parse the reply, repost and like counts of every distinct card, including cards without text."""
    return deduplicate_cards(cards).select(
        *CARD_KEY,
        engagement_count("reply_raw").alias("replies"),
        engagement_count("retweet_raw").alias("reposts"),
        engagement_count("like_raw").alias("likes"),
    )
