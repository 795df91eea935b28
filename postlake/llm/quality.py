"""Score document quality with weak supervision, using only built-in Spark functions.

Each rule votes or abstains based on document-level signals, and a label model learns the vote weights
from the corpus. Documents are filtered by their posterior probability of being good. No single rule can
veto a document; the only hard filters are the two base checks for too few words and excessive repetition.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.frames import pack_row
from postlake.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from postlake.storage.workspace import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_RULES = 12


class QualityRule(NamedTuple):
    """Labelling function that compares a SQL ``measure`` with ``good`` and ``bad`` thresholds, abstaining in between."""

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        sign = 1 if self.good > self.bad else -1
        value = F.expr(self.measure) * sign
        return (
            F.when(value >= sign * self.good, GOOD)
            .when(value < sign * self.bad, BAD)
            .otherwise(ABSTAIN)
        )


QUALITY_RULES = (
    QualityRule(
        "word_length", "abs(try_divide(word_chars, n_words) - 6.5)", good=3.5, bad=4.5
    ),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", good=0.05, bad=0.2),
    QualityRule(
        "exclamations", "try_divide(n_exclamations, n_words)", good=0.03, bad=0.2
    ),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", good=0.1, bad=0.4),
    QualityRule(
        "letters", "1 - try_divide(n_non_letters, word_chars)", good=0.9, bad=0.72
    ),
    QualityRule(
        "plain_words", "try_divide(n_plain_words, n_words)", good=0.8, bad=0.65
    ),
    QualityRule(
        "function_words", "try_divide(n_short_words, n_words)", good=0.15, bad=0.08
    ),
    QualityRule(
        "sentence_ends", "try_divide(n_sentence_lines, n_lines)", good=0.8, bad=0.2
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.4
    ),
    QualityRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.2, bad=0.4
    ),
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_START = f"(?<![^{_WHITESPACE_CHARS}])"
_WORD_END = f"(?![^{_WHITESPACE_CHARS}])"
_OPENER = r"[(\x22\p{Pi}¿¡]?"
_CLOSER = r"[)\x22\p{Pf}]?"
_PLAIN_WORD_PATTERN = (
    rf"{_WORD_START}{_OPENER}\pL[\pL\pM\x27’-]*+{_CLOSER}[.,;:?!]?{_CLOSER}{_WORD_END}"
)
_ENDS_SENTENCE_SQL = r"right(trim(TRAILING ' \t\013\014\r' FROM line), 2) RLIKE r'[.!?…。][\x22\p{Pf})]?\z'"

# The optimizer would re-evaluate an outer expression for every element. To avoid this, bind the full
# array to a lambda argument by applying ``transform`` to a single-element array.
_TRIGRAM_HASHES_SQL = """transform(array(words), whole -> transform(
    slice(whole, 3, size(whole)), (third, i) -> xxhash64(whole[i], whole[i + 1], third)))[0]"""
_SORTED_TRIGRAMS_SQL = """if(size(array_distinct(windows)) = size(windows), array(),
    sort_array(transform(windows, (hash, place) -> named_struct('hash', hash, 'place', place))))"""
_REPEATED_TRIGRAMS_SQL = """transform(array(sorted_windows), whole -> filter(
    whole, (one, i) -> one.hash = get(whole, i + 1).hash OR one.hash = get(whole, i - 1).hash))[0]"""
_REPEATED_WORD_COUNT_SQL = f"""size(array_distinct(flatten(transform(
    {_REPEATED_TRIGRAMS_SQL}.place, place -> array(place, place + 1, place + 2)))))"""

SIGNALS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(non_letters, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _REPEATED_WORD_COUNT_SQL,
    "n_lines": "size(lines)",
    "n_sentence_lines": f"size(filter(lines, line -> {_ENDS_SENTENCE_SQL}))",
    "n_non_letters": "length(non_letters)",
    "n_exclamations": "regexp_count(non_letters, '!')",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_plain_words": f"regexp_count(text, r'{_PLAIN_WORD_PATTERN}')",
    "n_short_words": rf"regexp_count(text, r' \pL{{1,3}}+{_WORD_END}')",
}

_QUALITY_COLUMNS = ["votes", "quality", "base_failed", "kept"]


def score_quality(
    docs: DataFrame,
    carry: Sequence[str] = ("*",),
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return each row's ``carry`` columns with its ``SIGNALS``, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    Text is split into words on ASCII whitespace. ``n_repeat_words`` counts words covered by a trigram that
    occurs more than once in the text, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    A null or empty text has all-zero signals and fails the minimum word count. Ids are ignored, so duplicate rows
    are each scored and counted. The ``carry`` columns are materialized once, between fitting and scoring.
    """
    passthrough = docs.select(*carry).drop(*SIGNALS, *_QUALITY_COLUMNS)
    row_struct = F.struct(
        *(F.col(f"`{name.replace('`', '``')}`") for name in passthrough.columns)
    ).alias("row")
    return _judged(docs, row_struct, rules, min_quality).select(
        "row.*", *SIGNALS, *_QUALITY_COLUMNS
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with their original columns. Text is never shuffled."""
    return _judged(docs, pack_row(), rules, min_quality).where("kept").select("row.*")


def fit_rules(
    with_votes: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> LabelModel:
    """Fit a label model on the ``votes`` column to estimate the accuracy of each rule."""
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"The patterns of votes are gathered in one place, so {MAX_RULES} rules are the most."
        )
    pattern_counts = with_votes.groupBy("votes").count().collect()
    return fit_label_model(
        {tuple(votes): doc_count for votes, doc_count in pattern_counts}, len(rules)
    )


def _judged(
    docs: DataFrame,
    row_struct: Column,
    rules: Sequence[QualityRule],
    min_quality: float,
) -> DataFrame:
    signals = stage(
        _compute_signals(
            docs.select(
                row_struct,
                F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            )
        )
    )
    with_votes = signals.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    quality = fit_rules(with_votes, rules).posterior(F.col("votes"))
    scored = with_votes.withColumns({"quality": quality, "base_failed": base_failed})
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def _compute_signals(texts: DataFrame) -> DataFrame:
    normalized_text = F.col("text")
    for whitespace_char in "\t\n\v\f\r":
        normalized_text = F.replace(normalized_text, F.lit(whitespace_char), F.lit(" "))
    tokenized = texts.withColumn("spaced", normalized_text).selectExpr(
        "*",
        "array_remove(split(spaced, ' '), '') AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE r'[^{_WHITESPACE_CHARS}]') AS lines",
        rf"regexp_replace(text, r'[a-z{_WHITESPACE_CHARS}\pL\pM]+', '') AS non_letters",
    )
    with_trigrams = tokenized.withColumn(
        "windows", F.expr(_TRIGRAM_HASHES_SQL)
    ).withColumn("sorted_windows", F.expr(_SORTED_TRIGRAMS_SQL))
    return with_trigrams.selectExpr(
        "row",
        *(f"bigint({signal_sql}) AS {name}" for name, signal_sql in SIGNALS.items()),
    )
