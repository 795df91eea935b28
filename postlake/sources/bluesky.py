"""Parse Bluesky search responses into post records."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.json_values import json_count, json_elements, json_text
from postlake.functions.text import first_non_empty, has_content, non_empty, strip
from postlake.functions.times import parse_iso_time
from postlake.schemas import UNKNOWN_AUTHOR
from postlake.sources.captures import extract_posts


def bluesky_posts(responses: DataFrame) -> DataFrame:
    """Return one post per response item that has a URI, numbered by ``pos`` in response order."""
    return extract_posts(responses, "bluesky", items_with_id(), post_fields())


def filter_posts_by_language(responses: DataFrame, language: str = "pt") -> DataFrame:
    """Return posts tagged with ``language`` or a regional variant, with the first matching tag as ``lang``.

    The language is never inferred from the text, so untagged posts are dropped.
    """
    pattern = rf"(?i)\A{re.escape(language)}(-|\z)"
    tags = F.try_variant_get("item", "$.record.langs", "array<string>")
    fields = post_fields() | {
        "lang": F.get(F.filter(tags, lambda tag: tag.rlike(pattern)), 0)
    }
    return extract_posts(responses, "bluesky", items_with_id(), fields).dropna(
        subset="lang"
    )


def response_items() -> Column:
    """Return the array of items from the parsed response in the ``answer`` column."""
    return json_elements("answer", "$.posts")


def items_with_id() -> Column:
    return F.filter(
        response_items(), lambda item: has_content(json_text(item, "$.uri"))
    )


def at_uri_to_url(uri: Column | str) -> Column:
    """Convert an ``at://account/collection/record`` URI to a web URL. Other values are returned unchanged."""
    return F.regexp_replace(
        uri,
        r"(?s)\Aat://([^/]*)/[^/]*/([^/]*).*",
        "https://bsky.app/profile/$1/post/$2",
    )


def post_fields() -> dict[str, Column]:
    """Return the expressions that extract post fields from the ``item`` column. Malformed values become null."""
    uri = strip(json_text("item", "$.uri"))
    handle = strip(json_text("item", "$.author.handle"))
    display_name = strip(json_text("item", "$.author.displayName"))
    reply_count = json_count("item", "$.replyCount")
    # Coalesce before parsing, so an invalid createdAt does not fall back to indexedAt.
    raw_created_at = F.coalesce(
        non_empty(json_text("item", "$.record.createdAt")),
        json_text("item", "$.indexedAt"),
    )
    return {
        "post_id": uri,
        "author": first_non_empty(display_name, handle, default=UNKNOWN_AUTHOR),
        "author_username": non_empty(handle),
        "created_at": parse_iso_time(raw_created_at),
        "text": F.coalesce(strip(json_text("item", "$.record.text")), F.lit("")),
        "url": at_uri_to_url(uri),
        "num_comments": reply_count,
        "num_likes": json_count("item", "$.likeCount"),
        "num_reposts": json_count("item", "$.repostCount"),
        "num_replies": reply_count,
        "content_id": non_empty(strip(json_text("item", "$.cid"))),
        "raw_uri": uri,
    }
