"""SparkSession setup and the default configuration the library is tuned for."""

import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SQL_DEFAULTS = {
    # Accept JSON objects with duplicate keys, keeping the last value.
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Split skewed join partitions at a lower threshold, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Payloads compress well and are costly to parse, so even a small shuffle should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Limit Arrow batch size: a batch of long texts is copied several times in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    # Unlike the INT96 default, this type has min/max statistics, which let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # For IN filters with up to this many values, Parquet can skip individual pages as well as row groups.
    "spark.sql.parquet.pushdown.inFilterThreshold": "128",
    # Use RocksDB because streaming state for a day of post IDs does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

APPLICATION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply SQL defaults without overriding existing settings. Only the duplicate JSON keys setting affects results."""
    num_cores = spark.sparkContext.defaultParallelism
    # Cap listing parallelism: with one task per file, listing many small files takes longer than reading them.
    defaults = SQL_DEFAULTS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores
    }
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = num_cores
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = 1000
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        warnings.warn(
            f"{ALLOW_DUPLICATE_KEYS_CONF} is off, so JSON that repeats a key will count as malformed.",
            stacklevel=2,
        )
    return spark


@contextmanager
def shuffle_partitions(spark: SparkSession, at_least: int) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count to a minimum of ``at_least``.

    Unlike ``repartition``, this still lets Spark apply map-side aggregation, coalesce small partitions and split
    skewed ones.
    """
    previous_value = spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
    spark.conf.set(
        _INITIAL_PARTITIONS_CONF,
        max(
            at_least,
            int(previous_value or spark.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_INITIAL_PARTITIONS_CONF)
        else:
            spark.conf.set(_INITIAL_PARTITIONS_CONF, previous_value)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("postlake").config(
        map=APPLICATION_DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
