"""Text classifier trained on Reddit's NSFW flag, used to score sources that have no such flag.

The model is naive Bayes over all words significantly associated with the flag. It is a table of weights,
trained by aggregation and applied with a join, so the vocabulary never has to fit on one machine.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.joins import skew_join
from postlake.storage.stored_table import StoredTable
from postlake.storage.workspace import stage
from postlake.tables import create_small_df

# Decimal weights make scores independent of summation order.
MODEL_FIELDS = {"word": "string", "weight": "decimal(18,9)"}

# Chi-squared critical value for p = 0.001 with one degree of freedom.
CHI_SQUARED_THRESHOLD = 10.83

# The empty token is added to every post as the intercept: the log-odds of a post with no significant words.
_BIAS_TOKEN = ""


def get_model_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, MODEL_FIELDS, ["word"])


def train(posts: DataFrame) -> DataFrame:
    """Fit each ``word``'s contribution to the log-odds of ``nsfw``. The log-odds are 0 if either class is missing."""
    total_count, nsfw_count = posts.agg(F.count("*"), F.count_if("nsfw")).first()
    if nsfw_count in (0, total_count):
        return create_small_df(posts.sparkSession, [(_BIAS_TOKEN, 0)], MODEL_FIELDS)
    word_counts = (
        posts.selectExpr("explode(words) AS word", "nsfw")
        .groupBy("word")
        .agg(F.count("*").alias("posts"), F.count_if("nsfw").alias("flagged"))
    )
    significant_words = stage(
        word_counts.where(
            _chi_squared(total_count, nsfw_count) >= CHI_SQUARED_THRESHOLD
        )
    )
    p_given_nsfw = (F.col("flagged") + 1) / (nsfw_count + 2)
    p_given_sfw = (F.col("posts") - F.col("flagged") + 1) / (
        total_count - nsfw_count + 2
    )
    absent_log_ratio = F.log((1 - p_given_nsfw) / (1 - p_given_sfw))
    bias = math.log(nsfw_count / (total_count - nsfw_count)) + F.zeroifnull(
        F.sum(absent_log_ratio)
    )
    weights = significant_words.select(
        "word", (F.log(p_given_nsfw / p_given_sfw) - absent_log_ratio).alias("weight")
    )
    return weights.union(significant_words.agg(F.lit(_BIAS_TOKEN), bias))


def score(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``nsfw_probability`` based on each post's ``words``. Identical word lists are scored only once."""
    hashed_posts = posts.withColumn("_wording", F.md5(F.array_join("words", " ")))
    distinct_word_lists = hashed_posts.select("_wording", "words").distinct()
    tokens = distinct_word_lists.select(
        "_wording", F.explode(F.array_append("words", _BIAS_TOKEN)).alias("word")
    )
    log_odds = F.sum(F.col("weight").cast(MODEL_FIELDS["weight"]))
    probability = (1 / (1 + F.exp(-log_odds))).alias("nsfw_probability")
    scores = skew_join(tokens, model, ["word"]).groupBy("_wording").agg(probability)
    return skew_join(hashed_posts, scores, ["_wording"]).drop("_wording")


def _chi_squared(total_count: int, nsfw_count: int) -> Column:
    """Return the chi-squared statistic between word presence and the NSFW flag, with Yates's correction."""
    nsfw_rate = nsfw_count / total_count
    doc_freq = F.col("posts")
    deviation = F.greatest(
        F.abs(F.col("flagged") - doc_freq * nsfw_rate) - 0.5, F.lit(0)
    )
    return F.try_divide(
        deviation**2,
        doc_freq * nsfw_rate * (1 - nsfw_rate) * (1 - doc_freq / total_count),
    )
