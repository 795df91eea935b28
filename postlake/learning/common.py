"""Shared model utilities: persistence, tokenization and the holdout period."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.text import words
from postlake.functions.times import MICROS_PER_DAY
from postlake.storage.versions import VersionedFolder

HOLDOUT_DAYS = 14


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model as the latest version under ``path``, retaining earlier versions."""
    versions = VersionedFolder(spark, path)
    version_path = versions.next_path("model")
    model.save(version_path)
    versions.publish(version_path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.load(VersionedFolder(spark, path).newest())


def title_and_text() -> Column:
    return F.concat_ws(" ", "title", "text")


def with_words(posts: DataFrame) -> DataFrame:
    """Replace each post's title and text with a ``words`` array of its distinct tokens."""
    return posts.withColumn("words", F.array_distinct(words(title_and_text()))).drop(
        "title", "text"
    )


def get_holdout_start(observations: DataFrame) -> Column:
    """Return the start of the holdout period: the last ``HOLDOUT_DAYS`` days of collection, excluded from training."""
    latest_micros = (
        observations.agg(F.unix_micros(F.max("collected_at"))).first()[0] or 0
    )
    return F.timestamp_micros(F.lit(latest_micros - HOLDOUT_DAYS * MICROS_PER_DAY))
