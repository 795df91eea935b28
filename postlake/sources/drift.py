"""Profile JSON API responses to detect schema drift before a changed field silently becomes null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.json_values import json_members, json_type
from postlake.sources import bluesky, reddit
from postlake.sources.captures import parse_api_responses
from postlake.storage.workspace import checkpoint

BLUESKY_NESTED_OBJECTS = ("author", "record")


def profile_fields(responses: DataFrame) -> DataFrame:
    """Compute the item count, share of items and first/last seen times per source, field and JSON type."""
    field_stats = checkpoint(
        _explode_fields(responses)
        .groupBy("source", "field", "json_type")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
        )
    )
    item_counts = field_stats.where("field IS NULL").selectExpr(
        "source", "occurrences AS items"
    )
    stats_with_totals = field_stats.where("field IS NOT NULL").join(
        item_counts, "source"
    )
    return stats_with_totals.selectExpr(
        "source",
        "field",
        "json_type",
        "occurrences",
        "occurrences / items AS share",
        "first_seen",
        "last_seen",
    )


def _explode_fields(responses: DataFrame) -> DataFrame:
    """Return one row per field of each item, plus a sentinel row with a null ``field`` for counting items."""
    is_bluesky = F.expr("source = 'bluesky'")
    items = F.when(is_bluesky, bluesky.response_items()).otherwise(
        reddit.listed_items()
    )
    top_level_members = json_members("item", "$")
    member_groups = F.array(
        _prefixed_members("", top_level_members),
        _prefixed_members(
            None,
            F.when(
                top_level_members.isNotNull(), F.expr("map('', parse_json('null'))")
            ),
        ),
        *(
            _prefixed_members(
                f"{name}.", F.when(is_bluesky, json_members("item", f"$.{name}"))
            )
            for name in BLUESKY_NESTED_OBJECTS
        ),
    )
    return (
        parse_api_responses(responses, "reddit", "bluesky")
        .withColumn("item", F.explode(items))
        .select("source", "collected_at", F.inline(member_groups))
        .selectExpr("source", "collected_at", "prefix", "explode(members)")
        .withColumns(
            {"field": F.concat("prefix", "key"), "json_type": json_type("value")}
        )
    )


def _prefixed_members(prefix: str | None, members: Column) -> Column:
    return F.struct(
        F.lit(prefix).cast("string").alias("prefix"), members.alias("members")
    )
