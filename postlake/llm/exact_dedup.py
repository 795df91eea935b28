"""Two-pass exact deduplication.

The first pass builds a Bloom filter of text hashes that may be duplicated. The second pass shuffles only
the rows that match the filter and compares them by SHA-256. All other rows are known to be unique and
skip the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from postlake.llm.frames import pack_row
from postlake.operators.joins import skew_join
from postlake.storage.workspace import stage

_DEDUP_COLUMNS = ["keep_id", "group_size", "kept", "text_sha256"]


def mark_exact_copies(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Among rows with identical text, the one with the largest ``doc_id`` is kept. Null and empty texts form
    one group. Null ids rank lowest, and if rows tie on both id and text, exactly one is kept. The filter
    size only affects how many rows are shuffled, never the result.
    """
    return _mark_duplicates(docs.drop(*_DEDUP_COLUMNS), max_filter_bytes).select(
        "row.*", *_DEDUP_COLUMNS
    )


def drop_exact_copies(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that ``mark_exact_copies`` keeps, with only their original columns."""
    return _mark_duplicates(docs, max_filter_bytes).where("kept").select("row.*")


def _mark_duplicates(docs: DataFrame, max_filter_bytes: int) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    is_candidate = build_duplicate_filter(
        docs.select(F.xxhash64(text)), max_bytes=max_filter_bytes
    ).might_hold(F.xxhash64(text))
    base_columns = [pack_row(), F.sha2(text, 256).alias("text_sha256")]

    singleton_columns = {
        "keep_id": F.col("row.doc_id"),
        "group_size": F.lit(1).cast("bigint"),
        "kept": F.lit(True),
    }
    unique_df = (
        docs.where(~is_candidate).select(*base_columns).withColumns(singleton_columns)
    )

    # Materialize the candidates so the tie-breaking serial number stays stable if a downstream task is retried.
    rank = F.struct("doc_id", F.monotonically_increasing_id().alias("serial"))
    candidates_df = stage(
        docs.where(is_candidate).select(*base_columns, rank.alias("rank"))
    )
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max("rank").alias("best"), F.count("*").alias("group_size")
    )
    marked_df = skew_join(candidates_df, groups_df, ["text_sha256"]).selectExpr(
        "row",
        "text_sha256",
        "best.doc_id AS keep_id",
        "group_size",
        "rank.serial = best.serial AS kept",
    )
    return unique_df.unionByName(marked_df)
