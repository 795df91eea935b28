"""Jobs that train a model on the posts in a data directory, save it, and apply it to those posts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.lake.lineage import get_post_keywords
from postlake.lake.merge import get_latest_posts
from postlake.learning import forecast, nsfw, topics
from postlake.learning.common import get_holdout_start, save_model, with_words
from postlake.learning.suggestions import suggest_keywords
from postlake.plans.keywords import distinct_keywords
from postlake.schemas import POST_KEY
from postlake.storage.stored_table import StoredTable
from postlake.storage.workspace import resolve_output_folder, stage
from postlake.tables import read_table

logger = logging.getLogger(__name__)


def nsfw_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the NSFW classifier on labeled posts from before the holdout period, and score every post."""
    observations = read_table(spark, data_dir, "lake_posts")
    split = (
        F.when(F.isnull("nsfw"), "unlabelled")
        .when(F.col("collected_at") < get_holdout_start(observations), "train")
        .otherwise("test")
    )
    posts = stage(
        with_words(get_latest_posts(observations)).select(
            *POST_KEY, split.alias("split"), "nsfw", "words"
        )
    )
    model_table = nsfw.get_model_table(
        spark, f"{resolve_output_folder(spark, output)}/nsfw_model"
    )
    return nsfw.score(
        posts, model_table.replace(nsfw.train(posts.where("split = 'train'")))
    ).drop("words")


def post_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster posts that contain words into twelve topics, then log and save the topic quality metrics."""
    output_dir = resolve_output_folder(spark, output)
    observations, tasks = (
        read_table(spark, data_dir, name)
        for name in ("lake_posts", "extraction_job_tasks")
    )
    posts = stage(
        with_words(get_latest_posts(observations)).select(*POST_KEY, "words")
    ).where("size(words) > 0")
    model = topics.train(posts)
    save_model(spark, model, f"{output_dir}/topic_model")

    assignments = stage(topics.assign(posts, model).drop("words"))
    metrics_table = StoredTable(
        spark, f"{output_dir}/topic_quality", topics.QUALITY_FIELDS, key=[]
    )
    logger.info(
        "Topic quality: %s",
        metrics_table.replace(
            topics.quality(assignments, get_post_keywords(observations, tasks))
        ).first(),
    )
    return assignments


def engagement_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each post's comment count from its first observation, to help choose which posts to collect again."""
    examples = stage(
        forecast.build_training_examples(read_table(spark, data_dir, "lake_posts"))
    )
    model = forecast.train(examples.where("split = 'train'"))
    save_model(spark, model, f"{resolve_output_folder(spark, output)}/forecast_model")
    return forecast.predict(examples, model).selectExpr(
        *POST_KEY,
        "split",
        "num_comments AS first_comments",
        "actual_comments",
        "predicted_comments",
    )


def keyword_suggestions(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the untracked words with the most similar usage for each tracked keyword."""
    posts = get_latest_posts(read_table(spark, data_dir, "lake_posts"))
    return suggest_keywords(
        posts, distinct_keywords(read_table(spark, data_dir, "keyword_lines")), limit
    )
