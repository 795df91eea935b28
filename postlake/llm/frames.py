"""Small DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.session import apply_defaults


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, ``documents`` by default, from ``data_dir``."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with intermediate columns."""
    return F.struct("*").alias("row")
