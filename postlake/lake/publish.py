"""Publish a collection's output directory as the data directory that reports read."""

from pyspark.sql import DataFrame, SparkSession

from postlake.lake.layout import DEFAULT_PREFIX
from postlake.lake.lines import load_posts, get_quarantine_table
from postlake.lake.raw import RawLake
from postlake.ledger.store import Ledger
from postlake.schemas import TABLE_SCHEMAS


def publish_tables(
    spark: SparkSession,
    output: str,
    data_dir: str,
    keyword_lines: DataFrame,
    prefix: str = DEFAULT_PREFIX,
) -> None:
    """Write the lake's posts (from bulk files, named files or both), the ledger and the keyword lists as Parquet tables.

    The tables must not already exist in ``data_dir``. Invalid lake lines go to its ``quarantine`` table.
    """
    quarantine = get_quarantine_table(spark, f"{data_dir}/quarantine")
    ledger = Ledger(spark, f"{output}/ledger")
    tables = {
        "lake_posts": load_posts(RawLake(spark, output, prefix).lines(), quarantine),
        "extraction_jobs": ledger.jobs(),
        "extraction_job_tasks": ledger.tasks(),
        "keyword_lines": keyword_lines,
    }
    for name, df in tables.items():
        df.selectExpr(*TABLE_SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
