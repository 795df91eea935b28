"""A distributed Bloom filter, stored as a DataFrame so that it can scale beyond a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of a key are in one 64-bit word.
It is built with an aggregation by word and probed with an equi-join, neither of which shuffles the
inserted keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_FIELDS = {"word": "bigint", "bits": "bigint", "word_count": "bigint"}

# Four keys per word is 16 bits per key, for a false positive rate of about 0.4 percent.
KEYS_PER_WORD = 4
BITS_SET_PER_KEY = 6


def _word_index(keys: list[str], word_count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(word_count)).alias("word")


def _bit_mask(keys: list[str]) -> Column:
    """Return the key's bit mask within its word. Each bit position comes from six bits of a second hash."""
    second_hash = f"xxhash64('bits', {', '.join(keys)})"
    positions = (
        f"int(shiftright({second_hash}, {6 * index}) & 63)"
        for index in range(BITS_SET_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


def build_filter(df: DataFrame, keys: list[str]) -> DataFrame:
    """Build a Bloom filter over ``keys``, sized from their approximate distinct count."""
    approx_key_count = df.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
    word_count = approx_key_count // KEYS_PER_WORD + 1
    filter_df = df.groupBy(_word_index(keys, word_count)).agg(
        F.bit_or(_bit_mask(keys)).alias("bits")
    )
    return filter_df.withColumn("word_count", F.lit(word_count)).sortWithinPartitions(
        "word"
    )


def probe_filter(
    df: DataFrame, keys: list[str], filter_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the membership flag ``output_col``. False positives are rare and false negatives are impossible."""
    size_row = filter_df.select("word_count").first()
    mask = _bit_mask(keys)
    joined_df = df.select(
        "*", _word_index(keys, size_row.word_count if size_row else 1)
    ).join(filter_df, "word", "left")
    return joined_df.withColumn(
        output_col, mask.bitwiseAND(F.col("bits")).eqNullSafe(mask)
    ).drop(*FILTER_FIELDS)
