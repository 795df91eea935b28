"""Data skipping for lookups: Parquet writer options for sorted files with Bloom filters, and pushdown filters."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.times import MICROS_PER_HOUR

# Above this many keys, nearly every row group is a possible match and a plain join is cheaper.
MAX_KEYS = 5000
MAX_RANGES = 64


def data_skipping_options(columns: Sequence[str]) -> dict[str, str | int]:
    """Return writer options for small row groups and pages, with a Bloom filter per row group on each column."""
    if not columns:
        return {}
    options = {
        "parquet.block.row.count.limit": 50_000,
        "parquet.page.row.count.limit": 1000,
        "parquet.bloom.filter.max.bytes": 256 << 10,
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    column_options = {"enabled": "true", "fpp": "0.00001", "candidates.number": 9}
    return options | {
        f"parquet.bloom.filter.{key}#{name}": column_options[key]
        for name in columns
        for key in column_options
    }


def build_value_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown filter that matches at least the batch's values of a string column."""
    values = [
        value
        for (value,) in batch_df.select(column).distinct().limit(MAX_KEYS + 1).collect()
    ]
    if len(values) > MAX_KEYS or None in values:
        return F.lit(True)
    return F.expr(
        f"{column} IN ({', '.join(map(_sql_literal, values))})" if values else "false"
    )


def build_time_range_filter(timestamps_df: DataFrame) -> Column:
    """Like ``build_value_filter``, but cover the single timestamp column of a batch of any size with a few ranges.

    The ranges are split at the largest gaps between the hours present in the batch, so a few very old
    records do not force a scan of everything since.
    """
    (column,) = timestamps_df.columns
    micros_df = timestamps_df.dropna().select(F.unix_micros(column).alias("at"))
    hourly_bounds = sorted(
        row[1:]
        for row in micros_df.groupBy(F.floor(micros_df.at / MICROS_PER_HOUR))
        .agg(F.min("at"), F.max("at"))
        .collect()
    )
    indices_by_gap = sorted(
        range(1, len(hourly_bounds)),
        key=lambda index: hourly_bounds[index - 1][1] - hourly_bounds[index][0],
    )
    splits = sorted(indices_by_gap[: MAX_RANGES - 1])
    ranges = [
        (hourly_bounds[start][0], hourly_bounds[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(hourly_bounds)])
        if hourly_bounds
    ]
    predicates = (
        f"{column} BETWEEN timestamp_micros({low}) AND timestamp_micros({high})"
        for low, high in ranges
    )
    return F.expr(" OR ".join([*predicates, f"{column} IS NULL"]))


def _sql_literal(value: str) -> str:
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w.:/ -]*", value)
        else f"string(X'{value.encode().hex()}')"
    )
