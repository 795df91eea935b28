"""Join helpers for large tables with skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` so that a hot key is split across tasks. The join is null-safe.

    Adaptive query execution only splits a skewed join if both sides read directly from a shuffle. A
    table that was just aggregated by the same keys does not, so all rows of the hot key would go to
    one task. Packing the join keys into a struct forces a separate shuffle on each side.
    No join hint is set, so Spark broadcasts the lookup table only if it finds it small enough.
    """
    join_key = F.struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*keys)
    return (
        df.withColumn("_key", join_key).join(keyed_lookup_df, "_key", how).drop("_key")
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected on the driver. Use when both grow with the input.

    Spark estimates a Parquet table's size from its size on disk. Names and keys compress so well that it would
    broadcast hundreds of thousands of rows, and do so again for every join. Hot keys are still split.
    """
    return df.hint("merge")
