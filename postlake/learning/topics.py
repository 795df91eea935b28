"""Topic modeling with spherical k-means on IDF-weighted words.

Feature hashing maps words to a fixed number of dimensions, so every word is used without collecting a vocabulary.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.groups import top_per_key
from postlake.schemas import POST_KEY

NUM_TOPICS = 12
NUM_FEATURES = 1 << 16
WORDS_PER_TOPIC = 10
QUALITY_FIELDS = {"largest_topic_share": "double", "keyword_concentration": "double"}

# A constant extra feature keeps posts with no known words from being zero vectors, which have no cosine distance.
_ANCHOR_VALUE = 1e-6


def train(
    posts: DataFrame, topics: int = NUM_TOPICS, max_iter: int = 10, seed: int = 1
) -> PipelineModel:
    """Fit a topic model on the posts' ``words``. Empty input yields an empty model."""
    if posts.isEmpty():
        return PipelineModel([])
    stages = [
        HashingTF(
            inputCol="words", outputCol="present", numFeatures=NUM_FEATURES, binary=True
        ),
        IDF(inputCol="present", outputCol="weights"),
        VectorAssembler(inputCols=["weights", "anchor"], outputCol="features"),
        KMeans(
            k=topics,
            distanceMeasure="cosine",
            maxIter=max_iter,
            seed=seed,
            predictionCol="topic",
        ),
    ]
    cluster_model = Pipeline(stages=stages).fit(_with_anchor(posts))
    top_words = _get_top_words_per_topic(
        cluster_model.transform(_with_anchor(posts)),
        cluster_model.stages[-1].summary.clusterSizes,
    )
    # Words contain only letters and digits, so they need no SQL escaping.
    topic_labels = ", ".join(
        f"'{' '.join(top_words.get(topic, []))}'" for topic in range(topics)
    )
    labeler = SQLTransformer(
        statement=f"SELECT *, array({topic_labels})[topic] AS topic_words FROM __THIS__"
    )
    return PipelineModel([*cluster_model.stages, labeler])


def assign(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each post's ``topic`` and that topic's most representative words, ``topic_words``."""
    if not model.stages:
        return posts.selectExpr("*", "0 AS topic", "'' AS topic_words")
    return model.transform(_with_anchor(posts)).select(
        *posts.columns, "topic", "topic_words"
    )


def quality(assignments: DataFrame, post_keywords: DataFrame) -> DataFrame:
    """Compute the largest topic's share of posts and the mean share of a keyword's posts in its most common topic.

    Topics that match the actual subjects have a low ``largest_topic_share`` and a much higher ``keyword_concentration``.
    """
    overall_assignments = assignments.selectExpr("string(NULL) AS keyword", "topic")
    shares = (
        overall_assignments.unionByName(
            assignments.join(post_keywords, POST_KEY).select("keyword", "topic")
        )
        .groupBy("keyword", "topic")
        .count()
        .groupBy("keyword")
        .agg(F.expr("max(count) / sum(count) AS share"))
    )
    return shares.selectExpr(
        "max(share) FILTER (WHERE keyword IS NULL) AS largest_topic_share",
        "avg(share) FILTER (WHERE keyword IS NOT NULL) AS keyword_concentration",
    )


def _with_anchor(posts: DataFrame) -> DataFrame:
    return posts.withColumn("anchor", F.lit(_ANCHOR_VALUE))


def _get_top_words_per_topic(
    assignments: DataFrame, cluster_sizes: list[int]
) -> dict[int, list[str]]:
    """Return, per topic, the words that contribute most to the KL divergence between its posts and all posts."""
    word_counts = (
        assignments.selectExpr("topic", "explode(words) AS word")
        .groupBy("topic", "word")
        .count()
    )
    topic_share = F.col("count") / F.get(F.lit(cluster_sizes), "topic")
    overall_share = F.sum("count").over(Window.partitionBy("word")) / sum(cluster_sizes)
    scored_words = word_counts.withColumn(
        "lead", topic_share * F.log(topic_share / overall_share)
    )
    top_words = top_per_key(
        scored_words, ["topic"], [F.desc("lead"), "word"], WORDS_PER_TOPIC
    )
    words_by_rank = F.sort_array(F.collect_list(F.struct("place", "word"))).word
    return dict(top_words.groupBy("topic").agg(words_by_rank).collect())
