"""Approximate reports using fixed-size mergeable sketches, where exact results would shuffle the whole lake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.text import has_content, words
from postlake.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from postlake.lake.lineage import with_keywords
from postlake.lake.merge import get_latest_posts
from postlake.operators.bloom import FILTER_FIELDS, probe_filter
from postlake.operators.groups import first_per_key
from postlake.schemas import POST_KEY, OCCURRENCE_ORDER
from postlake.storage.stored_table import StoredTable

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8 percent.
REACH_PRECISION = 14
REACH_FIELDS = {
    "keyword": "string",
    "day": "date",
    "posts": "binary",
    "accounts": "binary",
}

# A frequent-items sketch of this size has an error below 0.05 percent of the total term count.
MAX_TRACKED_TERMS = 10_000
MIN_TERM_SHARE = 0.0015
_NUM_TERM_SALTS = 64


def get_reach_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the daily reach table. Upserts merge with the stored sketches, so late and duplicate rows are safe."""
    return StoredTable(
        spark, path, REACH_FIELDS, ["keyword", "day"], merge=_merge_daily_sketches
    )


def _merge_daily_sketches(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("keyword", "day").agg(
        F.hll_union_agg("posts").alias("posts"),
        F.hll_union_agg("accounts").alias("accounts"),
    )


def build_daily_reach_sketches(observations: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct posts and accounts per keyword and collection day."""
    account_hash = F.when(
        F.expr("author_username <> ''"), F.xxhash64("source", "author_username")
    )
    return (
        with_keywords(observations, tasks)
        .groupBy("keyword", utc_day("collected_at").alias("day"))
        .agg(
            F.hll_sketch_agg(F.xxhash64(*POST_KEY), REACH_PRECISION).alias("posts"),
            F.hll_sketch_agg(account_hash, REACH_PRECISION).alias("accounts"),
        )
    )


def estimate_reach(summaries: DataFrame, *periods: Column) -> DataFrame:
    """Estimate distinct posts and accounts per keyword and period. ``periods`` map ``day`` to period labels."""
    return (
        summaries.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("keyword", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("posts")).alias("approx_posts"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"),
        )
    )


def estimate_collection_lag(observations: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag in seconds from post creation to first collection, per source and day."""
    first_observations = first_per_key(observations, POST_KEY, OCCURRENCE_ORDER).dropna(
        subset="created_at"
    )
    lag_seconds = micros_between("created_at", "collected_at") / MICROS_PER_SECOND
    percentiles = (50, 90, 99)
    lag_quantiles = F.percentile_approx(lag_seconds, [pct / 100 for pct in percentiles])
    return (
        first_observations.groupBy("source", utc_day("collected_at").alias("day"))
        .agg(F.count("*").alias("posts"), lag_quantiles.alias("lags"))
        .selectExpr(
            "*",
            *(
                f"lags[{index}] AS p{pct}_seconds"
                for index, pct in enumerate(percentiles)
            ),
        )
        .drop("lags")
    )


def estimate_frequent_terms(observations: DataFrame, min_length: int = 4) -> DataFrame:
    """Return the terms whose estimated count is at least ``MIN_TERM_SHARE`` of their source's total term count.

    Each partition emits one sketch per source. The sketches are merged in a salted two-stage
    aggregation, so no single task has to merge the sketches of every partition.
    """
    terms = get_latest_posts(observations).select(
        "source",
        F.pmod(F.spark_partition_id(), F.lit(_NUM_TERM_SALTS)).alias("salt"),
        F.explode(words("text", min_length)).alias("term"),
    )
    partial_sketches = terms.groupBy("source", "salt").agg(
        F.expr(f"approx_top_k_accumulate(term, {MAX_TRACKED_TERMS}) AS summary"),
        F.count("*").alias("terms"),
    )
    merged_sketches = partial_sketches.groupBy("source").agg(
        F.expr(f"approx_top_k_combine(summary, {MAX_TRACKED_TERMS}) AS summary"),
        F.sum("terms").alias("total_terms"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(summary, {int(2 / MIN_TERM_SHARE)})) AS (term, approx_count)"
    return merged_sketches.selectExpr("source", top_k_expr, "total_terms").where(
        f"approx_count >= {MIN_TERM_SHARE} * total_terms"
    )


def get_seen_posts_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the Bloom filter table for the lake's posts. It stores no ids and uses about three bytes per post."""
    return StoredTable(spark, path, FILTER_FIELDS, ["word"])


def flag_maybe_seen_posts(batch: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a ``maybe_seen`` flag to each distinct post in a batch. Only flagged posts need an exact lake lookup."""
    post_keys = batch.where(has_content("post_id")).select(*POST_KEY).distinct()
    return probe_filter(post_keys, POST_KEY, bloom_filter, "maybe_seen")
