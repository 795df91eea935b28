"""Suggest new keywords by finding words that occur in contexts similar to those of tracked keywords.

Each word and keyword is represented as a sparse vector of its context words, weighted by positive
pointwise mutual information (Levy, Goldberg and Dagan, 2015). Vectors are compared by cosine similarity.
Unlike training word embeddings, this only needs counts, so the vocabulary never has to fit on one machine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.text import words
from postlake.learning.common import title_and_text
from postlake.operators.groups import top_per_key
from postlake.operators.joins import skew_join, hint_shuffle_join
from postlake.operators.phrases import find_phrases, context_words_sql
from postlake.session import shuffle_partitions
from postlake.storage.workspace import stage

WINDOW = 4
# Approximate limit on the (word, context) or (word, keyword) pairs aggregated by one task.
PAIRS_PER_TASK = 2_000_000

# Raising context counts to this power keeps rare contexts from dominating a vector.
_SMOOTHING = 0.75


def suggest_keywords(
    posts: DataFrame, keywords: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` most similar untracked words, with occurrence counts, for each keyword found in the posts.

    Words of any length are eligible, but purely numeric tokens are not.
    """
    spark = posts.sparkSession
    texts = stage(posts.select(title_and_text().alias("content")))
    vocabulary = stage(
        _explode_tokens(texts).dropna(subset="term").groupBy("term").count()
    )
    num_terms, num_tokens = vocabulary.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    num_partitions = _get_num_partitions(spark, num_tokens * 2 * WINDOW)

    with shuffle_partitions(spark, at_least=num_partitions):
        texts = texts.repartition(num_partitions)
        tracked_terms = keywords.select(F.explode(words("keyword")).alias("term"))
        untracked_terms = vocabulary.where(F.col("term").rlike(r"\p{L}")).join(
            tracked_terms, "term", "left_anti"
        )
        word_contexts = _explode_tokens(texts).selectExpr(
            "term", f"{context_words_sql('words', 'index', '1', WINDOW)} AS around"
        )
        keyword_contexts = find_phrases(
            texts, "content", keywords, "keyword", around=WINDOW
        )
        keyword_vectors = _build_context_vectors(
            keyword_contexts.withColumnRenamed("keyword", "term"), vocabulary
        )
        candidate_vectors = skew_join(
            _build_context_vectors(word_contexts, vocabulary), untracked_terms, ["term"]
        )

        similarities = _compute_cosine_similarities(
            keyword_vectors,
            candidate_vectors,
            _get_num_partitions(
                spark, num_terms * keyword_vectors.select("term").distinct().count()
            ),
        )
        top_suggestions = top_per_key(
            similarities, ["keyword"], [F.desc("similarity"), "suggestion"], limit
        )
        return stage(
            top_suggestions.select(
                "keyword", "place", "suggestion", "similarity", "occurrences"
            )
        )


def _explode_tokens(texts: DataFrame) -> DataFrame:
    tokenized = texts.select(words("content").alias("words"))
    return tokenized.selectExpr("words", "posexplode_outer(words) AS (index, term)")


def _get_num_partitions(spark: SparkSession, pairs: int) -> int:
    return max(pairs // PAIRS_PER_TASK + 1, spark.sparkContext.defaultParallelism)


def _compute_cosine_similarities(
    keyword_vectors: DataFrame, candidate_vectors: DataFrame, blocks: int
) -> DataFrame:
    """Compute the cosine similarity of every keyword and candidate word that share a context.

    Candidates are hash-partitioned into ``blocks``, and each block is joined to the keyword weights for its contexts.
    Each task then fully aggregates a single block. Frequent contexts are spread across all blocks, which limits skew.
    """
    keyword_weights = keyword_vectors.groupBy("context").agg(
        F.expr(
            "collect_list(struct(term AS keyword, weight AS keyword_weight)) AS keywords"
        )
    )
    candidate_weights = candidate_vectors.groupBy(
        F.expr(f"int(pmod(xxhash64(term), {blocks})) AS block"), "context"
    ).agg(
        F.expr(
            "collect_list(struct(term AS suggestion, count AS occurrences, weight)) AS words"
        )
    )
    return (
        skew_join(candidate_weights, hint_shuffle_join(keyword_weights), ["context"])
        .repartitionById(blocks, "block")
        .selectExpr("block", "keywords", "inline(words)")
        .selectExpr("block", "suggestion", "occurrences", "weight", "inline(keywords)")
        .groupBy("block", "keyword", "suggestion", "occurrences")
        # Round so that the ranking does not depend on floating-point summation order.
        .agg(F.expr("round(sum(weight * keyword_weight), 9) AS similarity"))
        .drop("block")
    )


def _build_context_vectors(
    term_contexts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return one row per ``term`` and ``context`` with positive PMI, with weights L2-normalized per term."""
    smoothed_total = vocabulary.agg(F.sum(F.pow("count", _SMOOTHING))).first()[0]
    context_probs = vocabulary.select(
        F.expr("term AS context"),
        (F.pow("count", _SMOOTHING) / F.lit(smoothed_total)).alias("chance"),
    )
    cooccurrences = term_contexts.selectExpr(
        "term", "explode_outer(around) AS context"
    ).dropna()
    cooccurrence_counts = stage(cooccurrences.groupBy("term", "context").count())
    term_totals = cooccurrence_counts.groupBy("term").agg(F.sum("count").alias("total"))
    weights = stage(
        skew_join(
            skew_join(cooccurrence_counts, term_totals, ["term"]),
            context_probs,
            ["context"],
        )
        .selectExpr("term", "context", "ln(count / total / chance) AS weight")
        .where("weight > 0")
    )
    norms = weights.groupBy("term").agg(F.expr("sqrt(sum(weight * weight)) AS length"))
    return skew_join(weights, norms, ["term"]).selectExpr(
        "term", "context", "weight / length AS weight"
    )
