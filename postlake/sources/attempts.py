"""Classify and parse attempts. An attempt is all captures from one execution of a task and is ingested all-or-nothing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.json_values import with_json_object
from postlake.functions.times import utc_day
from postlake.operators.joins import skew_join, hint_shuffle_join
from postlake.schemas import COMPLETED, EXTRACTION_KEY, FAILED, TASK_KEY
from postlake.sources import bluesky, reddit
from postlake.sources.captures import CAPTURE_KEY
from postlake.sources.x_cards import parse_page_cards, page_has_cards
from postlake.sources.x_search import search_posts
from postlake.storage.workspace import stage

_CAPTURE_COLUMNS = [*CAPTURE_KEY, *TASK_KEY, "collected_at", "error_message"]

# Error message for a task whose attempt is missing or cannot be ingested.
_TASK_ERROR = """
    CASE outcome
        WHEN 'ok' THEN NULL
        WHEN 'fetch_error' THEN error_message
        WHEN 'bad_payload' THEN 'The answer is not one JSON object.'
        WHEN 'no_cards' THEN 'The first result page shows no cards.'
        ELSE 'No response was captured for this task.'
    END"""


def classify_attempts(responses: DataFrame) -> DataFrame:
    """Classify each attempt as ``fetch_error``, ``bad_payload``, ``no_cards`` or ``ok``, without ingesting it.

    Attempts without scroll round 0 are omitted. Any non-null error message, even an empty one, fails the attempt.
    An API response with no posts is ``ok``, but an X page with no cards is treated as a failed load. Payloads are
    validated before the shuffle, so only the validation results are shuffled.
    """
    first_page = F.expr("if(source = 'x' AND scroll_round = 0, payload, NULL)")
    return _classify_captures(
        _with_parsed_payload(responses)
        .select(*_CAPTURE_COLUMNS, _payload_outcome(page_has_cards(first_page)))
        .distinct()
    )


class ParsedCaptures:
    """Reddit, Bluesky and X captures, parsed in a single pass over the payloads.

    The result is staged with one row per response item or card, and a placeholder row for each empty capture.
    Attempt outcomes and posts are both derived from the staged table.
    """

    def __init__(self, responses: DataFrame):
        is_reddit = F.expr("source = 'reddit'")
        items = F.when(is_reddit, reddit.identified_items()).otherwise(
            bluesky.items_with_id()
        )
        reddit_fields = reddit.post_fields()
        bluesky_fields = bluesky.post_fields()
        fields = [
            F.when(is_reddit, reddit_fields.get(name))
            .otherwise(bluesky_fields.get(name))
            .alias(name)
            for name in reddit_fields | bluesky_fields
        ]
        cards = parse_page_cards(F.expr("if(source = 'x', payload, NULL)"))
        self._entries = stage(
            _with_parsed_payload(
                responses.dropDuplicates(CAPTURE_KEY).withColumn("card", cards)
            )
            .select(
                *_CAPTURE_COLUMNS,
                _payload_outcome(F.size("card") > 0),
                "card",
                F.coalesce(items, F.array()).alias("item"),
            )
            .selectExpr(
                *_CAPTURE_COLUMNS,
                "verdict",
                "posexplode_outer(arrays_zip(item, card)) AS (index, entry)",
            )
            .withColumn("item", F.col("entry.item"))
            .select(*_CAPTURE_COLUMNS, "verdict", "index", "entry.card.*", *fields)
        )

    def attempts(self) -> DataFrame:
        """Return the attempts, classified as in ``classify_attempts``, using the first row of each capture."""
        return _classify_captures(
            self._entries.where("index IS NULL OR index = 0").select(
                *_CAPTURE_COLUMNS, "verdict"
            )
        )

    def posts(self, attempts: DataFrame, max_limit: int) -> DataFrame:
        """Return the posts of ``attempts`` whose outcome is ``ok``, with their task key and ``lake_day``.

        Each attempt must have an ``effective_limit`` of at most ``max_limit``. The limit is applied only to
        X searches, since the APIs enforce it server-side.
        """
        ok_attempts = hint_shuffle_join(
            attempts.where("outcome = 'ok'").select(
                "extraction_name", *TASK_KEY, "effective_limit"
            )
        )
        entries = skew_join(
            self._entries.dropna(subset="index").drop("job_id", "keyword"),
            ok_attempts,
            EXTRACTION_KEY,
        )

        cards = entries.where("source = 'x'").withColumnRenamed("index", "card_pos")
        limited_posts = search_posts(
            cards, max_limit, carried=["job_id", "effective_limit"]
        ).where("pos <= effective_limit")
        first_collected_at = F.first("collected_at").over(
            Window.partitionBy("extraction_name").orderBy("pos")
        )
        x_posts = stage(
            limited_posts.drop("effective_limit").withColumn(
                "lake_day", utc_day(first_collected_at)
            )
        )

        api_posts = entries.where("source <> 'x'").withColumns(
            {"pos": F.expr("index + 1"), "lake_day": utc_day("collected_at")}
        )
        return api_posts.selectExpr(*x_posts.columns).union(x_posts)


def with_attempt_results(attempts: DataFrame, posts: DataFrame) -> DataFrame:
    """Add the final task status, post counts and error message to each attempt.

    A null ``outcome`` means the task has no attempt. Posts are not deduplicated across tasks
    here, so every fetched post counts as inserted.
    """
    post_counts = posts.groupBy("extraction_name").count()
    attempts_with_counts = skew_join(
        attempts, hint_shuffle_join(post_counts), ["extraction_name"], "left"
    )
    result_columns = {
        "status": F.expr(f"if(outcome = 'ok', '{COMPLETED}', '{FAILED}')"),
        "fetched_count": F.zeroifnull("count"),
        "inserted_count": F.zeroifnull("count"),
        "duplicate_count": F.expr("0L"),
        "error_message": F.expr(_TASK_ERROR),
    }
    return attempts_with_counts.withColumns(result_columns).drop("count")


def _with_parsed_payload(captures: DataFrame) -> DataFrame:
    json_payload = F.expr(
        "if(scroll_round = 0 AND source IN ('reddit', 'bluesky'), payload, NULL)"
    )
    return with_json_object(
        captures.withColumn("json_payload", json_payload), "json_payload", "answer"
    )


def _payload_outcome(has_cards: Column) -> Column:
    """Return the attempt outcome implied by a capture's payload. Only meaningful for scroll round 0."""
    return (
        F.when(
            F.expr("source IN ('reddit', 'bluesky') AND answer IS NULL"), "bad_payload"
        )
        .when(F.expr("source = 'x'") & ~has_cards, "no_cards")
        .otherwise("ok")
        .alias("verdict")
    )


def _classify_captures(captures: DataFrame) -> DataFrame:
    first_round_struct = "struct(job_id, source, keyword, collected_at, verdict)"
    attempts = captures.groupBy("extraction_name").agg(
        F.expr(f"max({first_round_struct}) FILTER (WHERE scroll_round = 0) AS opening"),
        F.expr(
            "min_by(error_message, scroll_round) FILTER (WHERE error_message IS NOT NULL) AS error_message"
        ),
        F.count("*").alias("rounds"),
    )
    return attempts.where("opening IS NOT NULL").selectExpr(
        "extraction_name",
        *(f"opening.{name}" for name in [*TASK_KEY, "collected_at"]),
        "if(error_message IS NULL, opening.verdict, 'fetch_error') AS outcome",
        "error_message",
        "rounds",
    )
