"""Forecast a post's future comment count from its first observation.

Comment counts grow by a factor that decays with post age, so the model is a linear regression on the
change in ``ln(1 + comments)``. It is solved in closed form in a single pass over the posts.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.analytics.history import get_first_and_last_observations
from postlake.functions.times import MICROS_PER_HOUR, micros_between
from postlake.learning.common import get_holdout_start
from postlake.schemas import POST_KEY, SOURCES

_OTHER_COUNT_COLUMNS = ("score", "num_likes", "num_reposts")
_AGE_HOURS = f"greatest((unix_micros(collected_at) - unix_micros(created_at)) / {MICROS_PER_HOUR}, 0)"
_LOG_AGE_RATIO = f"log1p({_AGE_HOURS} + hours_ahead) - log1p({_AGE_HOURS})"

FEATURES = {
    "log_comments": "log1p(num_comments)",
    "has_comments": "num_comments > 0",
    "log_hours_ahead": "log1p(hours_ahead)",
    "log_age": f"log1p({_AGE_HOURS})",
    "age_unknown": "created_at IS NULL OR created_at > collected_at",
    "ageing": _LOG_AGE_RATIO,
    "ageing_of_discussed": f"({_LOG_AGE_RATIO}) * try_divide(num_comments, 1d + num_comments)",
    # Relative to the comment count, so that a count missing from the source is not treated as zero.
    **{
        f"{column}_lead": f"log1p({column}) - log1p(num_comments)"
        for column in _OTHER_COUNT_COLUMNS
    },
    **{f"from_{source}": f"source = '{source}'" for source in SOURCES},
}

# ln(2**63), the upper bound for a bigint count.
_MAX_LOG_COMMENTS = 43.67


def build_training_examples(observations: DataFrame) -> DataFrame:
    """Return the labeled first observation of each post that was observed again at least an hour later.

    ``hours_ahead`` is the time until the last observation and ``actual_comments`` is its comment count.
    ``split`` is ``train`` if that observation precedes the holdout period, otherwise ``test``.
    """
    first_and_last = get_first_and_last_observations(
        observations, "created_at", "num_comments", *_OTHER_COUNT_COLUMNS
    )
    elapsed_micros = micros_between("first.collected_at", "last.collected_at")
    split = F.when(
        F.col("last.collected_at") < get_holdout_start(observations), "train"
    ).otherwise("test")
    return first_and_last.where(
        (elapsed_micros >= MICROS_PER_HOUR)
        & F.expr("first.num_comments >= 0 AND last.num_comments >= 0")
    ).select(
        *POST_KEY,
        "first.*",
        (elapsed_micros / MICROS_PER_HOUR).alias("hours_ahead"),
        F.col("last.num_comments").alias("actual_comments"),
        split.alias("split"),
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a model of ``actual_comments`` on ``build_training_examples`` rows. Empty input yields an empty model."""
    if examples.isEmpty():
        return PipelineModel([])
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-3, predictionCol="growth"),
    ]
    log_growth = F.expr("log1p(actual_comments) - log1p(num_comments)")
    return Pipeline(stages=stages).fit(
        _with_features(examples).withColumn("label", log_growth)
    )


def predict(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_comments``, each post's forecast comment count ``hours_ahead`` hours later."""
    if not model.stages:
        return posts.selectExpr("*", "double(num_comments) AS predicted_comments")
    prediction_expr = f"expm1(least(greatest(log_comments + growth, 0), {_MAX_LOG_COMMENTS})) AS predicted_comments"
    return model.transform(_with_features(posts)).selectExpr(
        *posts.columns, prediction_expr
    )


def _with_features(posts: DataFrame) -> DataFrame:
    return posts.selectExpr(
        "*",
        *(f"zeroifnull(double({expr})) AS {name}" for name, expr in FEATURES.items()),
    )
