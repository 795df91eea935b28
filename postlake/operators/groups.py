"""Top-N selection per key. Each input partition is reduced before the shuffle, so hot keys do not cause skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 256


def top_per_key(
    rows: DataFrame,
    keys: list[str],
    order: list[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key by a total ``order``, with a 1-based row number in column ``place``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit both before and after the shuffle.
    For larger limits, each key is first reduced to the top rows of each salt bucket.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(_SALT_BUCKETS))
        rows = _top_n_per_key(rows, [*keys, salt], order, limit, place).drop(place)
    return _top_n_per_key(rows, keys, order, limit, place)


def _top_n_per_key(
    rows: DataFrame, keys: list, order: list, limit: int, place: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(place, F.row_number().over(window)).where(
        f"{place} <= {limit}"
    )


def first_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Return the first row for each key, sorted by ``order``."""
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")


def last_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Return the last row for each key, sorted by ``order``."""
    return top_per_key(rows, keys, [F.desc(name) for name in order], 1, "_place").drop(
        "_place"
    )
