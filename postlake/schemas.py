"""The common post schema, plus the schemas and keys of all tables."""

SOURCES = ("reddit", "bluesky", "x")

# Placeholder used when the source provides no author (Portuguese for "unknown").
UNKNOWN_AUTHOR = "desconhecido"

RUNNING = "running"
COMPLETED = "completed"
FAILED = "failed"

Fields = dict[str, str]

# The common post schema, in storage column order.
POST_FIELDS: Fields = {
    "post_id": "string",
    "source": "string",
    "author": "string",
    "author_username": "string",
    "created_at": "timestamp",
    "collected_at": "timestamp",
    "text": "string",
    "title": "string",
    "url": "string",
    "score": "bigint",
    "num_comments": "bigint",
    "num_likes": "bigint",
    "num_reposts": "bigint",
    "num_replies": "bigint",
    "subreddit": "string",
    "content_id": "string",
    "nsfw": "boolean",
    "raw_uri": "string",
}
REQUIRED_POST_FIELDS = (
    "post_id",
    "source",
    "author",
    "created_at",
    "collected_at",
    "text",
    "url",
)

POST_KEY = ["source", "post_id"]
TASK_KEY = ["job_id", "source", "keyword"]
EXTRACTION_KEY = ["source", "extraction_name"]

# A post is stored once per occurrence. These columns define a total order over its occurrences.
OCCURRENCE_ORDER = ["collected_at", "extraction_name", "pos"]

# Maps each task-level count column to the job-level total it is summed into.
COUNT_TO_TOTAL_COLUMN = {
    "fetched_count": "total_fetched",
    "inserted_count": "total_inserted",
    "duplicate_count": "total_duplicates",
}

TABLE_SCHEMAS: dict[str, Fields] = {
    "keyword_lines": {
        "keywords_path": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "run_settings": {
        "job_id": "string",
        "requested_at": "timestamp",
        "keywords_path": "string",
        "per_keyword_limit": "string",
        "max_workers": "string",
    },
    "responses": {
        "extraction_name": "string",
        "scroll_round": "int",
        "job_id": "string",
        "source": "string",
        "keyword": "string",
        "collected_at": "timestamp",
        "payload": "string",
        "error_message": "string",
    },
    "x_cards": {
        "extraction_name": "string",
        "scroll_round": "int",
        "card_pos": "int",
        "keyword": "string",
        "collected_at": "timestamp",
        "text_raw": "string",
        "user_raw": "string",
        "datetime_raw": "string",
        "href": "string",
        "reply_raw": "string",
        "retweet_raw": "string",
        "like_raw": "string",
    },
    "fetched_posts": {
        "extraction_name": "string",
        "pos": "int",
        "job_id": "string",
        "keyword": "string",
        **POST_FIELDS,
    },
    "lake_posts": {"extraction_name": "string", "pos": "int", **POST_FIELDS},
    "lake_files": {
        "object_key": "string",
        "modified_at": "timestamp",
        "body": "string",
    },
    "extraction_jobs": {
        "job_id": "string",
        "status": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "total_keywords": "int",
        "per_keyword_limit": "int",
        "total_fetched": "bigint",
        "total_inserted": "bigint",
        "total_duplicates": "bigint",
        "error_message": "string",
    },
    "extraction_job_tasks": {
        "job_id": "string",
        "extraction_name": "string",
        "source": "string",
        "keyword": "string",
        "status": "string",
        "fetched_count": "bigint",
        "inserted_count": "bigint",
        "duplicate_count": "bigint",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "error_message": "string",
    },
    "ledger_events": {
        "seq": "bigint",
        "kind": "string",
        "event_at": "timestamp",
        "job_id": "string",
        "source": "string",
        "keyword": "string",
        "extraction_name": "string",
        "status": "string",
        "total_keywords": "int",
        "per_keyword_limit": "int",
        "fetched_count": "bigint",
        "inserted_count": "bigint",
        "duplicate_count": "bigint",
        "error_message": "string",
    },
    "purge_requests": {"job_id": "string", "requested_at": "timestamp"},
}


def to_ddl(fields: Fields) -> str:
    """Format the fields as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
