"""Clean raw documents and pack them into training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Every stage except the last preserves its input schema and is written to Parquet before the next stage
reads it. The first stage drops null and empty texts. See each operator's docstring for how it handles
null ids, ties and duplicate rows. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from postlake.llm.bloom import MAX_FILTER_BYTES
from postlake.llm.exact_dedup import drop_exact_copies
from postlake.llm.frames import read_corpus
from postlake.llm.jaccard_join import drop_near_copies
from postlake.llm.jobs import PACKING_END_ID
from postlake.llm.packing import pack_sequences
from postlake.llm.quality import drop_low_quality
from postlake.llm.secret_scan import redact_secrets
from postlake.session import apply_defaults, build_session
from postlake.storage.workspace import create_scratch_folder, scratch_scope

# Maximum size in bytes of each broadcast Bloom filter. Affects shuffle volume only, never the results.
FILTER_BYTES_SETTING = "spark.postlake.maxFilterBytes"


def _get_max_filter_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(FILTER_BYTES_SETTING, None) or MAX_FILTER_BYTES)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the combined quality rules."""
    apply_defaults(spark)
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    apply_defaults(spark)
    return drop_exact_copies(docs, max_filter_bytes=_get_max_filter_bytes(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (Jaccard >= 0.8 on five-word shingles), keeping the smallest id per cluster."""
    apply_defaults(spark)
    return drop_near_copies(
        docs, width=5, threshold=0.8, max_filter_bytes=_get_max_filter_bytes(spark)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document without dropping any rows."""
    apply_defaults(spark)
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, one row each with its token ids, document ids and pieces."""
    apply_defaults(spark)
    return pack_sequences(docs, PACKING_END_ID).selectExpr(
        "*", "pieces.doc_id AS doc_ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, cleaning up each stage's scratch files once it is written."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, final_stage_fn) = STAGES
    for stage_name, stage_fn in cleaning_stages:
        path = f"{create_scratch_folder(spark, stage_name)}/documents"
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return final_stage_fn(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
