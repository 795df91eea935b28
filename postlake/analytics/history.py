"""Revision history and engagement growth, derived from repeated observations of a post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.times import MICROS_PER_HOUR, micros_between
from postlake.operators.joins import skew_join
from postlake.operators.ordered import with_running_aggregates
from postlake.schemas import POST_KEY, OCCURRENCE_ORDER
from postlake.storage.workspace import stage

REVISION_FIELDS = {
    "source": "string",
    "post_id": "string",
    "version": "int",
    "title": "string",
    "text": "string",
    "sightings": "bigint",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
}

GAIN_COLUMN_BY_METRIC = {
    "score": "score_gain",
    "num_comments": "comments_gain",
    "num_likes": "likes_gain",
    "num_reposts": "reposts_gain",
}


def build_revision_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive observations with the same title and text.

    Most posts are never edited and need only a single aggregation. Observations are sorted
    only for edited posts.
    """
    snapshots = observations.select(
        *POST_KEY, *OCCURRENCE_ORDER, F.struct("title", "text").alias("wording")
    )
    posts = stage(
        snapshots.groupBy(*POST_KEY).agg(
            F.expr("min(wording) <> max(wording) AS edited"),
            F.min("wording").alias("wording"),
            F.count("*").alias("sightings"),
            F.min("collected_at").alias("valid_from"),
        )
    )
    unedited_posts = posts.where("NOT edited").withColumn("version", F.lit(1))
    edited_snapshots = skew_join(
        snapshots, posts.where("edited").select(*POST_KEY), POST_KEY, "left_semi"
    )
    versions = unedited_posts.unionByName(
        _versions(edited_snapshots), allowMissingColumns=True
    )
    return versions.select("*", "wording.*").select(*REVISION_FIELDS)


def _versions(snapshots: DataFrame) -> DataFrame:
    """Start a version at each observation that changes the title or text, valid until the next change."""
    count_agg = (F.sum, F.lit(1))
    previous_agg = (F.max, F.struct(*OCCURRENCE_ORDER, "wording"))
    changes = (
        with_running_aggregates(
            snapshots,
            POST_KEY,
            OCCURRENCE_ORDER,
            before={"previous": previous_agg},
            after={"later": count_agg},
        )
        .where("NOT wording <=> previous.wording")
        .selectExpr(
            *POST_KEY,
            *OCCURRENCE_ORDER,
            "wording",
            "zeroifnull(later) + 1 AS remaining",
        )
    )
    next_agg = (F.min, F.struct(*OCCURRENCE_ORDER, "remaining"))
    changes_with_next = with_running_aggregates(
        changes,
        POST_KEY,
        OCCURRENCE_ORDER,
        before={"earlier": count_agg},
        after={"next": next_agg},
    )
    return changes_with_next.selectExpr(
        *POST_KEY,
        "int(zeroifnull(earlier) + 1) AS version",
        "wording",
        "remaining - zeroifnull(next.remaining) AS sightings",
        "collected_at AS valid_from",
        "next.collected_at AS valid_to",
    )


def get_first_and_last_observations(
    observations: DataFrame, *value_cols: str
) -> DataFrame:
    """Return each post's observation count, and the time and ``value_cols`` of its ``first`` and ``last`` one."""
    observation = F.struct(*OCCURRENCE_ORDER, *value_cols)
    return observations.groupBy(*POST_KEY).agg(
        F.count("*").alias("sightings"),
        F.min(observation).alias("first"),
        F.max(observation).alias("last"),
    )


def growth(observations: DataFrame) -> DataFrame:
    """Compute each metric's change from first to last observation, for posts observed at different times."""
    gains = (
        get_first_and_last_observations(observations, *GAIN_COLUMN_BY_METRIC)
        .where("last.collected_at > first.collected_at")
        .selectExpr(
            *POST_KEY,
            "sightings",
            "first.collected_at AS first_seen",
            "last.collected_at AS last_seen",
            *(
                f"try_subtract(last.{metric}, first.{metric}) AS {gain_col}"
                for metric, gain_col in GAIN_COLUMN_BY_METRIC.items()
            ),
        )
    )
    elapsed_hours = micros_between("first_seen", "last_seen") / MICROS_PER_HOUR
    return gains.withColumn("comments_per_hour", F.col("comments_gain") / elapsed_hours)
