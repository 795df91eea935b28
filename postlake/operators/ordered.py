"""Skew-tolerant running aggregates and exact order statistics.

A regular window function sends all rows of a key to one task. Here, each key's rows are split into
ordered slices, and each slice is aggregated to a single row. Only those partial aggregates are combined
per key. Each slice then runs its own window, seeded with the aggregate of the preceding or following slices.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postlake.storage.workspace import checkpoint

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    before: dict[str, RunningAggregate] | None = None,
    after: dict[str, RunningAggregate] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add per-key running aggregates over the rows strictly ``before`` or ``after`` each row.

    ``order`` must be a total order within each key. The result is null if the frame is empty. To emulate
    ``lag``, take the ``max`` before of a struct that starts with the order columns; for ``lead``, take the
    ``min`` after. Slices are range partitions, so they are balanced for any value distribution. To skip
    the range shuffle, pass a ``block`` number that is non-decreasing in ``order`` and has few rows per
    value.
    """
    before, after = before or {}, after or {}
    all_aggs = before | after
    sliced_df = _slice(
        df.withColumns({name: value for name, (_, value) in all_aggs.items()}),
        keys,
        order,
        block,
    )
    partials_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in all_aggs.items())
    )

    result_df = sliced_df.withColumn("_edge", F.lit(0))
    output_cols = {}
    for edge, direction, aggs in ((-1, F.asc, before), (1, F.desc, after)):
        if not aggs:
            continue
        seed_cols = _aggregate_over_window(
            aggs, Window.partitionBy(*keys).orderBy(direction("_slice"))
        )
        seeds_df = partials_df.select(*keys, "_slice", *aggs).withColumns(
            seed_cols | {"_edge": F.lit(edge)}
        )
        result_df = result_df.unionByName(
            seeds_df.dropna("all", subset=list(aggs)), allowMissingColumns=True
        )
        slice_window = Window.partitionBy(*keys, "_slice").orderBy(
            *map(direction, ["_edge", *order])
        )
        output_cols |= _aggregate_over_window(aggs, slice_window)
    return result_df.withColumns(output_cols).where("_edge = 0").drop("_slice", "_edge")


def _slice(
    df: DataFrame, keys: list[str], order: list[str], block: Column | None
) -> DataFrame:
    if block is not None:
        return df.withColumn("_slice", block)
    # Range boundaries are sampled, so checkpoint to ensure both downstream branches see the same slices.
    return checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _aggregate_over_window(
    aggs: dict[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: agg_func(name).over(preceding_frame)
        for name, (agg_func, _) in aggs.items()
    }


def values_at_ranks(
    df: DataFrame, keys: list[str], value_col: str, ranks: dict[str, str]
) -> DataFrame:
    """Return the exact values at the given 1-based ranks among each key's non-null values, sorted ascending.

    ``ranks`` maps each output column to a SQL expression in terms of ``n``, the key's value count.
    Unlike ``percentile``, this never holds all values of a key in a single aggregation buffer.
    """
    histogram_df = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    running_count = (F.sum, F.col("copies"))
    cumulative_df = (
        with_running_aggregates(
            histogram_df,
            keys,
            [value_col],
            before={"below": running_count},
            after={"above": running_count},
        )
        .selectExpr("*", "zeroifnull(below) + copies AS reached")
        .selectExpr("*", "reached + zeroifnull(above) AS n")
    )
    return cumulative_df.groupBy(*keys).agg(
        *(
            F.expr(f"min({value_col}) FILTER (WHERE reached >= {rank}) AS {name}")
            for name, rank in ranks.items()
        )
    )
