"""Read and parse raw captures, which have one row per API response or per scroll round of an X page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.json_values import with_json_object
from postlake.schemas import POST_FIELDS, TABLE_SCHEMAS, to_ddl
from postlake.session import apply_defaults
from postlake.tables import project_to_schema

CAPTURE_KEY = ["extraction_name", "scroll_round"]


def read_captures(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read saved captures from Parquet, JSON Lines or any other Spark file format."""
    return (
        apply_defaults(spark)
        .read.schema(to_ddl(TABLE_SCHEMAS["responses"]))
        .format(file_format)
        .load(path)
    )


def parse_api_responses(responses: DataFrame, *sources: str) -> DataFrame:
    """Deduplicate and parse the successful JSON responses from ``sources``, replacing ``payload`` with ``answer``.

    ``answer`` is null if the payload is not a single JSON object, so a malformed response yields no items.
    """
    successful_responses = responses.where(F.col("source").isin(*sources)).where(
        "scroll_round = 0 AND error_message IS NULL"
    )
    return with_json_object(
        successful_responses.dropDuplicates(["extraction_name"]), "payload", "answer"
    ).drop("payload")


def extract_posts(
    responses: DataFrame, source: str, items: Column, fields: dict[str, Column]
) -> DataFrame:
    """Explode ``items`` in each response from ``source`` into posts, extracting ``fields`` from each ``item``."""
    exploded_items = parse_api_responses(responses, source).select(
        "*", F.posexplode(items).alias("index", "item")
    )
    extra_columns = [name for name in fields if name not in POST_FIELDS]
    return project_to_schema(
        exploded_items.withColumns(fields),
        POST_FIELDS,
        "extraction_name",
        "keyword",
        "index + 1 AS pos",
        *extra_columns
    )
