"""Parse Reddit search responses into post records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.json_values import (
    json_count,
    json_elements,
    json_flag,
    json_number,
    json_text,
    json_value,
)
from postlake.functions.text import first_non_empty, has_content, non_empty, strip
from postlake.functions.times import from_epoch_seconds
from postlake.schemas import UNKNOWN_AUTHOR
from postlake.sources.captures import extract_posts

BASE_URL = "https://www.reddit.com"


def reddit_posts(responses: DataFrame) -> DataFrame:
    """Return one post per response item that has an ID, numbered by ``pos`` in response order."""
    return extract_posts(responses, "reddit", identified_items(), post_fields())


def listed_items() -> Column:
    """Return the array of items from the parsed response in the ``answer`` column."""
    return F.transform(
        json_elements("answer", "$.data.children"),
        lambda child: json_value(child, "$.data"),
    )


def identified_items() -> Column:
    return F.filter(listed_items(), lambda item: has_content(json_text(item, "$.id")))


def post_fields() -> dict[str, Column]:
    """Return the expressions that extract post fields from the ``item`` column. Malformed values become null."""
    author = json_text("item", "$.author")
    title = strip(json_text("item", "$.title"))
    thread_url = F.concat(
        F.lit(BASE_URL), non_empty(strip(json_text("item", "$.permalink")))
    )
    return {
        "post_id": strip(json_text("item", "$.id")),
        "author": F.coalesce(author, F.lit(UNKNOWN_AUTHOR)),
        "author_username": non_empty(author),
        "created_at": from_epoch_seconds(json_number("item", "$.created_utc")),
        "text": first_non_empty(
            strip(json_text("item", "$.selftext")), title, default=""
        ),
        "title": non_empty(title),
        "url": first_non_empty(thread_url, json_text("item", "$.url"), default=""),
        "score": json_count("item", "$.score", digit_strings=True),
        "num_comments": json_count("item", "$.num_comments", digit_strings=True),
        "subreddit": non_empty(json_text("item", "$.subreddit")),
        "nsfw": json_flag("item", "$.over_18"),
    }
