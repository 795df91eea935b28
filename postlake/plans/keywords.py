"""Keyword lists: UTF-8 files with one keyword or phrase per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.text import has_content, strip
from postlake.operators.joins import skew_join
from postlake.operators.ordered import with_running_aggregates
from postlake.schemas import TABLE_SCHEMAS
from postlake.storage import folders
from postlake.storage.files import FileStore
from postlake.storage.workspace import stage
from postlake.tables import create_small_df


def read_keyword_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read keyword files into a DataFrame with the ``keyword_lines`` schema. Missing files produce no rows.

    Every existing file gets a blank sentinel line 0, which distinguishes a zero-byte file from a missing one.
    """
    existing_paths = [
        path for path in dict.fromkeys(paths) if folders.exists(spark, path)
    ]
    lines = create_small_df(
        spark,
        [(path, 0, "") for path in existing_paths],
        TABLE_SCHEMAS["keyword_lines"],
    )
    for path in existing_paths:
        folder, _, file_name = folders.qualify_path(spark, path).rpartition("/")
        store = FileStore(spark, f"{folder}/")
        file_df = store.scan(
            store.entries([file_name]), "text", {"body": "string"}, wholetext=True
        )
        numbered_lines = file_df.select(F.posexplode(F.split("body", r"\r\n?|\n")))
        lines = lines.union(numbered_lines.select(F.lit(path), F.col("pos") + 1, "col"))
    return stage(lines)


def find_invalid_lists(
    lines: DataFrame, expected_paths: Sequence[str] = ()
) -> DataFrame:
    """Return the path and ``problem`` of each file with no keywords and each expected file that is missing."""
    expected_files = create_small_df(
        lines.sparkSession,
        [(path,) for path in expected_paths],
        {"keywords_path": "string"},
    )
    files = with_list_status(
        lines.select("keywords_path").union(expected_files).distinct(), lines
    )
    return files.selectExpr("keywords_path", "list_problem AS problem").dropna()


def parse_keyword_entries(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add the stripped text as ``keyword``."""
    return lines.where(has_content("line_text")).withColumn(
        "keyword", strip("line_text")
    )


def distinct_keywords(lines: DataFrame) -> DataFrame:
    """Return the distinct ``keyword`` values across all lists, compared case-sensitively."""
    return parse_keyword_entries(lines).select("keyword").distinct()


def build_keyword_lists(lines: DataFrame) -> DataFrame:
    """Number each file's keywords from 1. Duplicates are kept and flagged with ``is_repeat``."""
    entries = parse_keyword_entries(lines)
    first_occurrences = entries.groupBy("keywords_path", "keyword").agg(
        F.min("line_no").alias("first_line")
    )
    numbered_entries = with_running_aggregates(
        entries,
        ["keywords_path"],
        ["line_no"],
        {"earlier": (F.sum, F.lit(1))},
        block=F.expr("line_no >> 16"),
    )
    return skew_join(
        numbered_entries, first_occurrences, ["keywords_path", "keyword"]
    ).selectExpr(
        "keywords_path",
        "int(zeroifnull(earlier) + 1) AS keyword_pos",
        "keyword",
        "line_no > first_line AS is_repeat",
    )


def with_list_status(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``total_keywords`` and ``list_problem`` (null for a valid list) for each row's ``keywords_path``."""
    keyword_counts = lines.groupBy("keywords_path").agg(
        F.count_if(has_content("line_text")).cast("int").alias("total_keywords")
    )
    problem_sql = """
        CASE WHEN total_keywords IS NULL THEN 'keywords_missing'
             WHEN total_keywords = 0 THEN 'keywords_empty' END"""
    return skew_join(df, keyword_counts, ["keywords_path"], "left").withColumn(
        "list_problem", F.expr(problem_sql)
    )
