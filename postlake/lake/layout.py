"""Partition layout of the lake: ``PREFIX/source=S/year=YYYY/month=MM/day=DD``.

A partition may contain files of two layouts. A *named* file, ``NAME.jsonl``, holds the posts of one extraction.
A *bulk* file, named by Spark, holds the posts of many extractions, and each line identifies its own task.

The partition date is the UTC date on which an extraction's first post was collected. An extraction that
runs past midnight stays in one partition, and a post's creation time has no effect on partitioning.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import strip, percent_decode
from postlake.functions.times import utc_day
from postlake.operators.joins import skew_join

DEFAULT_PREFIX = "raw"
PARTITION_COLUMNS = ["source", "year", "month", "day"]
DATE_FIELDS = {"year": "int", "month": "int", "day": "int"}
PARTITION_FIELDS = {"source": "string", **DATE_FIELDS}

NAMED, BULK = "named", "bulk"
STORED_EXTRACTION_KEY = ["layout", "source", "extraction_name"]
LINE_LOCATION_COLUMNS = ["object_key", "extraction_name", "pos"]
LINEAGE_FIELDS = {
    "job_id": "string",
    "keyword": "string",
    "extraction_name": "string",
    "pos": "int",
}

_BULK_NAME_PATTERN = r"part-[0-9]+-[0-9a-f-]{36}\.c[0-9]+"
_PARTITION_PATH_PATTERN = (
    "/source=([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})"
)
# The directory name Spark writes for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def normalize_prefix(prefix: str) -> str:
    return prefix.strip("/") or DEFAULT_PREFIX


def day_period(day: date) -> str:
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def first_post_day() -> Column:
    """Return an aggregate expression for an extraction's partition date, ``lake_day``, taken from its first post."""
    return utc_day(F.min_by("collected_at", "pos")).alias("lake_day")


def with_lake_day(
    posts: DataFrame, extraction_key: Sequence[str] = ("extraction_name",)
) -> DataFrame:
    """Add ``lake_day`` if it is missing. Large extractions are split into blocks of positions to limit skew."""
    if "lake_day" in posts.columns:
        return posts
    block_key = [*extraction_key, "_block"]
    posts_with_block = posts.withColumn("_block", F.expr("pos >> 14"))
    first_block_day = F.first("lake_day").over(
        Window.partitionBy(*extraction_key).orderBy("_block")
    )
    block_days = (
        posts_with_block.groupBy(*block_key)
        .agg(first_post_day())
        .withColumn("lake_day", first_block_day)
    )
    return skew_join(posts_with_block, block_days, block_key).drop("_block")


def format_date_partitions(
    year: Column | str, month: Column | str, day: Column | str
) -> dict[str, Column]:
    """Return the zero-padded year, month and day partition values."""
    return {
        "year": F.lpad(year, 4, "0"),
        "month": F.lpad(month, 2, "0"),
        "day": F.lpad(day, 2, "0"),
    }


def lake_day_partitions() -> dict[str, Column]:
    return format_date_partitions(
        F.year("lake_day"), F.month("lake_day"), F.dayofmonth("lake_day")
    )


def _sanitized_file_name() -> Column:
    return F.regexp_replace(strip("extraction_name"), "[^A-Za-z0-9._-]+", "_")


def explode_layouts(extractions: DataFrame) -> DataFrame:
    """Emit each row once per ``layout``, with ``extraction_name`` as it is read back from that layout."""
    stored_name = F.when(F.col("layout") == NAMED, _sanitized_file_name()).otherwise(
        F.col("extraction_name")
    )
    return extractions.withColumn("layout", F.explode(F.lit([BULK, NAMED]))).withColumn(
        "extraction_name", stored_name
    )


def object_key(prefix: str = DEFAULT_PREFIX) -> Column:
    """Build the object key of a row's extraction from its ``source``, ``lake_day`` and ``extraction_name``."""
    template = "%s/source=%s/year=%s/month=%s/day=%s/%s.jsonl"
    return F.format_string(
        template,
        F.lit(normalize_prefix(prefix)),
        "source",
        *lake_day_partitions().values(),
        _sanitized_file_name(),
    )


def _key_pattern(prefix: str) -> str:
    return rf"{re.escape(normalize_prefix(prefix))}{_PARTITION_PATH_PATTERN}/(?:[^/]+\.jsonl|{_BULK_NAME_PATTERN}\.txt)"


def is_lake_file(key: str, prefix: str = DEFAULT_PREFIX) -> bool:
    """Return whether a key refers to a lake file of either layout."""
    return bool(re.fullmatch(_key_pattern(prefix), key))


def is_bulk_file(key: str) -> bool:
    return bool(re.search(rf"/{_BULK_NAME_PATTERN}\.txt\Z", key))


def has_encoded_source(key: str) -> bool:
    """Return whether Spark would decode a key's source partition value instead of reading it literally."""
    return bool(re.search(f"/source=(?:[^/]*%|{_HIVE_DEFAULT_PARTITION}/)", key))


def matches_lake_layout(prefix: str = DEFAULT_PREFIX) -> Column:
    """Return the column equivalent of ``is_lake_file``, applied to ``object_key``."""
    return F.regexp_like("object_key", F.lit(rf"\A{_key_pattern(prefix)}\z"))


def parse_object_key(prefix: str = DEFAULT_PREFIX) -> dict[str, Column]:
    """Parse a lake file's ``object_key`` into its ``layout``, partition values and ``file_name``."""
    source, *date_parts = (
        F.regexp_extract("object_key", _key_pattern(prefix), group)
        for group in range(1, 5)
    )
    is_named = F.col("object_key").endswith(".jsonl")
    return {
        "layout": F.when(is_named, NAMED).otherwise(BULK),
        "folder_source": F.when(is_named, source)
        .when(source == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(percent_decode(source)),
        **{
            field: value.try_cast("int")
            for field, value in zip(DATE_FIELDS, date_parts)
        },
        "file_name": F.regexp_replace(
            F.substring_index("object_key", "/", -1), r"\.[a-z]+\z", ""
        ),
    }


def filter_lake_objects(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Keep the rows whose ``object_key`` refers to a lake file and add the ``parse_object_key`` columns."""
    return objects.where(matches_lake_layout(prefix)).withColumns(
        parse_object_key(prefix)
    )
