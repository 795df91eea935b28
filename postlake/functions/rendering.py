"""Render a post as a JSON line or as a human-readable text block."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions.text import first_non_empty
from postlake.functions.times import format_iso_timestamp
from postlake.schemas import POST_FIELDS, UNKNOWN_AUTHOR

# Maps each Portuguese text block label to its column, in output order.
BLOCK_LABELS = {
    "fonte": "source",
    "post_id": "post_id",
    "autor": "author",
    "usuario": "author_username",
    "data": "created_at",
    "texto": "text",
    "url": "url",
    "titulo": "title",
    "subreddit": "subreddit",
    "score": "score",
    "comentarios": "num_comments",
    "respostas": "num_replies",
    "retweets": "num_reposts",
    "curtidas": "num_likes",
    "cid": "content_id",
    "uri": "raw_uri",
    "nsfw": "nsfw",
    "coletado_em": "collected_at",
}
UNKNOWN_DATE = "desconhecida"


def json_line(*extra_cols: str) -> Column:
    """Serialize the post columns, followed by ``extra_cols``, as one JSON object with explicit nulls."""
    fields = [
        format_iso_timestamp(name).alias(name) if data_type == "timestamp" else name
        for name, data_type in POST_FIELDS.items()
    ]
    return F.to_json(F.struct(*fields, *extra_cols), {"ignoreNullFields": "false"})


def render_text_block() -> Column:
    """Render the post as ``label=value`` lines, omitting null fields that have no placeholder."""
    formatted_fields = {
        "author_username": first_non_empty("author_username", default=UNKNOWN_AUTHOR),
        "created_at": F.coalesce(
            format_iso_timestamp("created_at"), F.lit(UNKNOWN_DATE)
        ),
        "collected_at": format_iso_timestamp("collected_at"),
        "nsfw": F.expr("CASE nsfw WHEN true THEN 'True' WHEN false THEN 'False' END"),
    }
    lines = [
        F.concat(F.lit(f"{label}="), formatted_fields.get(name, name))
        for label, name in BLOCK_LABELS.items()
    ]
    return F.concat_ws("\n", *lines)


def render_numbered_block() -> Column:
    """Render the text block under a header with the post's position, such as ``[3]``."""
    return F.format_string("[%d]\n%s", "pos", render_text_block())
