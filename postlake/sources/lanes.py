"""Limit the number of concurrent requests to a remote service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def partition_by_concurrency(
    tasks: DataFrame, max_connections: int | None = None
) -> DataFrame:
    """Distribute tasks across ``max_connections`` partitions, each to be processed sequentially.

    Each job's tasks are assigned round-robin to ``max_workers`` partitions (or all of them, if there are fewer),
    so both limits hold regardless of cluster size. The default partition count is the larger of the core count
    and the highest concurrency any job can use. The number of tasks per job is bounded by its keyword list.
    """
    num_partitions = max_connections or max(
        _get_max_concurrency(tasks), tasks.sparkSession.sparkContext.defaultParallelism
    )
    worker_index = F.row_number().over(
        Window.partitionBy("job_id").orderBy("source", "keyword")
    ) % F.col("max_workers")
    assigned_tasks = tasks.withColumn(
        "_lane",
        F.pmod(
            F.hash("job_id").cast("bigint") + worker_index, F.lit(num_partitions)
        ).cast("int"),
    )
    return assigned_tasks.repartitionById(num_partitions, "_lane").drop("_lane")


def _get_max_concurrency(tasks: DataFrame) -> int:
    job_concurrency = tasks.groupBy("job_id").agg(
        F.least(F.count("*"), F.max("max_workers")).alias("usable")
    )
    return job_concurrency.agg(F.max("usable")).first()[0] or 0
