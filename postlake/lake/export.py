"""Export X searches as JSON arrays, one file per search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.rendering import json_line, render_text_block
from postlake.functions.text import encode_file_name
from postlake.sources.x_search import search_posts
from postlake.storage.files import FileStore
from postlake.storage.named_files import write_lines
from postlake.storage.versions import VersionedFolder
from postlake.storage.workspace import stage

PREVIEW_POSTS = 5


def export_x_searches(cards: DataFrame, limit: int, output: str) -> DataFrame:
    """Write up to ``limit`` posts per search as ``NAME.json`` in a new version folder under ``output``.

    Once complete, the new version replaces the entire previous export and is available through
    ``VersionedFolder.newest``. A search with no posts produces an empty array. Returns one row per search with
    the ``document`` read back from storage, its post count, first and last post IDs, and a text ``preview``.
    """
    preview_block = F.when(F.col("pos") <= PREVIEW_POSTS, render_text_block())
    rendered_post = F.struct(
        "pos", json_line().alias("line"), preview_block.alias("block")
    )
    sorted_posts = F.sort_array(F.collect_list(rendered_post)).alias("posts")
    posts_by_search = (
        search_posts(cards, limit).groupBy("extraction_name").agg(sorted_posts)
    )
    exports = stage(
        cards.select("extraction_name")
        .distinct()
        .join(posts_by_search, "extraction_name", "left")
        .select(
            "extraction_name",
            F.concat(encode_file_name("extraction_name"), F.lit(".json")).alias(
                "object_key"
            ),
            F.concat(F.lit("["), F.concat_ws(",\n", "posts.line"), F.lit("]")).alias(
                "text"
            ),
            F.concat_ws("\n\n", "posts.block").alias("preview"),
        )
    )
    versions = VersionedFolder(cards.sparkSession, output)
    store = FileStore(cards.sparkSession, versions.next_path("export"))
    write_lines(store, exports.select("object_key", "text"), [], F.col("text"))
    versions.publish(store.root)
    written_files = store.scan(
        store.entries(), "text", {"body": "string"}, wholetext=True
    )
    return (
        exports.join(
            written_files.selectExpr(
                "file_key AS object_key", r"btrim(body, '\n') AS body"
            ),
            "object_key",
        )
        .withColumn(
            "ids", F.expr("from_json(body, 'array<struct<post_id: string>>').post_id")
        )
        .selectExpr(
            "extraction_name",
            "bigint(size(ids)) AS post_count",
            "try_element_at(ids, 1) AS first_post_id",
            "try_element_at(ids, -1) AS last_post_id",
            "body AS document",
            "preview",
        )
    )
