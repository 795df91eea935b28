"""Phrase matching using equi-joins, which avoids comparing every text with every phrase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.text import words
from postlake.operators.joins import skew_join

# Caps the first-word index at this many rows of three integers, regardless of the number of phrases.
ANCHOR_BUCKETS = 1 << 18


def find_phrases(
    df: DataFrame,
    text_col: str,
    phrases_df: DataFrame,
    phrase_col: str,
    around: int = 0,
) -> DataFrame:
    """Return one row per case-insensitive, whole-word occurrence of a phrase in ``text_col``.

    The result has the columns of both inputs except ``text_col``, plus an ``around`` column with up to
    that many context words on each side of the match. A small broadcast index maps the hash of a phrase's
    first word to candidate phrase lengths and prunes most positions before the shuffle. Only the
    remaining n-grams are joined to the phrases.
    """
    tokenized_phrases_df = phrases_df.withColumn("_words", words(phrase_col)).where(
        "size(_words) > 0"
    )
    anchors_df = tokenized_phrases_df.groupBy(
        F.expr(f"pmod(hash(_words[0]), {ANCHOR_BUCKETS}) AS _bucket")
    ).agg(
        F.expr("min(size(_words)) AS _shortest"),
        F.expr("max(size(_words)) AS _longest"),
    )
    passthrough_cols = [name for name in df.columns if name != text_col]
    ngrams_df = (
        df.select(*passthrough_cols, words(text_col).alias("_words"))
        # With a non-outer explode, Spark would tokenize every text twice, once just to check for an empty array.
        .selectExpr("*", "posexplode_outer(_words) AS (_index, _word)")
        .join(
            F.broadcast(anchors_df),
            F.expr(f"pmod(hash(_word), {ANCHOR_BUCKETS}) = _bucket"),
        )
        .selectExpr("*", "explode(sequence(_shortest, _longest)) AS _length")
        .where("_index + _length <= size(_words)")
        .selectExpr(
            *passthrough_cols,
            "array_join(slice(_words, _index + 1, _length), ' ') AS _sequence",
            f"{context_words_sql('_words', '_index', '_length', around)} AS around",
        )
    )
    lookup_df = tokenized_phrases_df.selectExpr(
        *phrases_df.columns, "array_join(_words, ' ') AS _sequence"
    )
    return skew_join(ngrams_df, lookup_df, ["_sequence"]).drop("_sequence")


def context_words_sql(array: str, index: str, length: str, context_size: int) -> str:
    """Build SQL for up to ``context_size`` words on each side of the ``length`` words at zero-based ``index``."""
    left_context = f"slice({array}, greatest({index} - {context_size}, 0) + 1, least({index}, {context_size}))"
    return f"concat({left_context}, slice({array}, {index} + {length} + 1, {context_size}))"
