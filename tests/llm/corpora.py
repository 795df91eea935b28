"""Small synthetic corpora for tests."""

import random
import string

import numpy as np
from pyspark.sql import functions as F

from postlake.tables import create_small_df

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "row",
    "rank",
    "best",
    "lines",
    "lost",
    "text_hash",
    "words",
    "windows",
    "set",
    "masked",
    "_key",
    "a.`b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "It's we'll I'M don't 'tis a'b  two  spaces \n\nend \n",
    "naïve café   x  y　\n z\x85 \x1c\x1f é, à.",
    "日本語のテキスト 🔥👩‍👩‍👧 \x00\x7f ١٢٣ ½",
    "a<|endoftext|>b  <|endoftext|> <|endoftext|><|endoftext|>\n\n<|endoftext",
    "a" * 5001 + " " + "=" * 777 + "ab" * 900,
]


def documents(spark, rows):
    return create_small_df(
        spark, list(rows), {"doc_id": "bigint", "text": "string"}
    ).repartition(3)


def with_clashing_columns(df, *extra_columns):
    return df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_COLUMNS, *extra_columns]}
    )


def preserves_clashing_columns(df, *extra_columns):
    rows = df.collect()
    return rows and all(
        row[name] == "mine"
        for row in rows
        for name in [*CLASHING_COLUMNS, *extra_columns]
    )


def generate_words(rng, count):
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def generate_prose(seed, word_count=120):
    """Generate sentences of random words mixed with common stop words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and", "a", "to", "in"])
            if rng.random() < 0.3
            else word
        )
        for word in generate_words(rng, word_count)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, word_count, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def ids_in(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()
