"""DuckDB reference queries for this package's jobs. File counts and JSON formatting are covered by the tests."""

from postlake.functions.sql import (
    LATEST_POSTS,
    POST_COLUMNS,
    TEXT_BLOCK,
    parse_iso_timestamp,
    latest,
    strip,
    utc_day,
)

POST_TEXT_BLOCKS = f"SELECT extraction_name, pos, {TEXT_BLOCK} AS block FROM lake_posts"

LAKE_WRITE_PARTITIONED = f"""
WITH filed AS (
    SELECT *, first_value({utc_day("collected_at")}) OVER (PARTITION BY extraction_name ORDER BY pos) AS folder
    FROM (SELECT DISTINCT * FROM fetched_posts))
SELECT source, year(folder)::INT AS year, month(folder)::INT AS month, day(folder)::INT AS day,
       count(*) AS line_count, count(DISTINCT extraction_name) AS extractions,
       min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM filed GROUP BY source, folder
"""

LAKE_WRITE_EXTRACTION_FILES = f"""
SELECT job_id, source, keyword,
       'raw/source=' || source
           || strftime({utc_day("coalesce(arg_min(collected_at, pos), started_at)")}, '/year=%Y/month=%m/day=%d/')
           || regexp_replace({strip("extraction_name")}, '[^A-Za-z0-9._-]+', '_', 'g') || '.jsonl' AS object_key,
       count(pos) AS line_count, arg_min(post_id, pos) AS first_post_id, arg_max(post_id, pos) AS last_post_id
FROM extraction_job_tasks LEFT JOIN lake_posts USING (source, extraction_name)
WHERE status = 'completed' AND extraction_name IS NOT NULL
GROUP BY job_id, source, keyword, extraction_name, started_at
"""

_LAYOUT_PATTERN = (
    r"^raw/source=([^/]+)/year=(\d{4})/month=(\d\d)/day=(\d\d)/([^/]+)\.jsonl$"
)

_OBJECTS = f"""(
    SELECT *, regexp_matches(object_key, '{_LAYOUT_PATTERN}') AS layout_ok,
           regexp_extract(object_key, '{_LAYOUT_PATTERN}', 5) AS extraction_name,
           regexp_extract(object_key, '{_LAYOUT_PATTERN}', 1) AS folder_source,
           TRY_CAST(regexp_extract(object_key, '{_LAYOUT_PATTERN}', 2) AS INT) AS year,
           TRY_CAST(regexp_extract(object_key, '{_LAYOUT_PATTERN}', 3) AS INT) AS month,
           TRY_CAST(regexp_extract(object_key, '{_LAYOUT_PATTERN}', 4) AS INT) AS day
    FROM lake_files)"""

_REQUIRED_FIELDS = ("post_id", "source", "author", "text", "url")
_OPTIONAL_FIELDS = ("author_username", "title", "subreddit", "content_id", "raw_uri")
_COUNT_FIELDS = ("score", "num_comments", "num_likes", "num_reposts", "num_replies")


def _json_type_check(keys: tuple[str, ...], allowed_types: str) -> str:
    return " AND ".join(
        f"coalesce(json_type(doc, '$.{key}'), 'NULL') IN ({allowed_types})"
        for key in keys
    )


def _read(keys: tuple[str, ...], sql_type: str) -> str:
    return ", ".join(
        f"TRY_CAST(doc ->> '$.{key}' AS {sql_type}) AS {key}" for key in keys
    )


_LINES = f"""(
    SELECT *, {_read(_REQUIRED_FIELDS + _OPTIONAL_FIELDS, "VARCHAR")}, {_read(_COUNT_FIELDS, "BIGINT")}, {_read(("nsfw",), "BOOLEAN")},
           {parse_iso_timestamp("(doc ->> '$.created_at')")} AS created_at,
           {parse_iso_timestamp("(doc ->> '$.collected_at')")} AS collected_at,
           collected_at IS NOT NULL AND {_json_type_check(_REQUIRED_FIELDS, "'VARCHAR'")}
               AND {_json_type_check((*_OPTIONAL_FIELDS, "created_at"), "'VARCHAR', 'NULL'")}
               AND {_json_type_check(_COUNT_FIELDS, "'BIGINT', 'UBIGINT', 'NULL'")}
               AND {_json_type_check(("nsfw",), "'BOOLEAN', 'NULL'")} AS valid
    FROM (SELECT object_key, pos::INT AS pos, if(json_valid(line), line, 'null')::JSON AS doc
          FROM (SELECT object_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS pos
                FROM (SELECT object_key, string_split(body, chr(10)) AS lines FROM lake_files))
          WHERE {strip("line")} <> ''))"""

LAKE_READ_FILES = f"""
SELECT object_key, pos, extraction_name, folder_source, year, month, day, {POST_COLUMNS}
FROM {_OBJECTS} JOIN {_LINES} USING (object_key) WHERE layout_ok AND valid
"""

LAKE_FILE_AUDIT = rf"""
WITH objects AS (SELECT *, count(*) OVER (PARTITION BY folder_source, extraction_name) AS twins FROM {_OBJECTS})
SELECT object_key, layout_ok, count(pos) AS line_count, count(pos) FILTER (NOT valid) AS invalid_lines,
       regexp_matches(body, '[^\n]\z') AS unterminated,
       if(layout_ok, count(*) FILTER (valid AND source <> folder_source) > 0, NULL) AS wrong_source,
       if(layout_ok, coalesce(strftime(arg_min({utc_day("collected_at")}, pos) FILTER (valid), '%Y-%m-%d')
                              <> printf('%04d-%02d-%02d', year, month, day), false), NULL) AS wrong_day,
       if(layout_ok, twins, NULL) AS copies
FROM objects LEFT JOIN {_LINES} USING (object_key)
GROUP BY object_key, layout_ok, body, year, month, day, twins
"""

_BATCH_WITH_IDS = (
    f"(SELECT DISTINCT * FROM fetched_posts WHERE {strip('post_id')} <> '')"
)

LAKE_INSERT_NEW_POSTS = f"""
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY source, post_id ORDER BY collected_at, extraction_name, pos) = 1
              AND NOT EXISTS (FROM lake_posts l WHERE l.source = b.source AND l.post_id = b.post_id) AS is_new
    FROM {_BATCH_WITH_IDS} b)
SELECT job_id, source, keyword, extraction_name, count(*) AS fetched_count,
       count(*) FILTER (is_new) AS inserted_count, count(*) FILTER (NOT is_new) AS duplicate_count
FROM judged GROUP BY ALL
"""

CURRENT_POSTS_UPSERT = f"""
WITH versions AS (
    SELECT {POST_COLUMNS}, false AS from_batch FROM {LATEST_POSTS}
    UNION ALL SELECT {POST_COLUMNS}, true FROM {latest(_BATCH_WITH_IDS)})
SELECT {POST_COLUMNS},
       CASE WHEN NOT from_batch THEN 'kept' WHEN count(*) OVER (PARTITION BY source, post_id) = 1 THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM versions
QUALIFY row_number() OVER (PARTITION BY source, post_id ORDER BY collected_at DESC, from_batch) = 1
"""

LAKE_LEDGER_RECONCILE = """
WITH stored AS (SELECT source, extraction_name, count(*) AS n FROM lake_posts GROUP BY ALL),
recorded AS (
    SELECT source, extraction_name, sum(inserted_count)::BIGINT AS ledger_rows,
           count(*) FILTER (status = 'completed') AS completed
    FROM extraction_job_tasks WHERE extraction_name IS NOT NULL GROUP BY ALL),
compared AS (SELECT *, coalesce(n, 0) AS lake_rows FROM stored FULL JOIN recorded USING (source, extraction_name))
SELECT source, extraction_name,
       CASE WHEN ledger_rows IS NULL THEN 'unrecorded_file'
            WHEN lake_rows > 0 AND completed = 0 THEN 'unfinished_task'
            WHEN lake_rows = 0 AND ledger_rows > 0 THEN 'missing_file'
            WHEN lake_rows <> ledger_rows THEN 'count_differs' END AS finding,
       lake_rows, ledger_rows
FROM compared WHERE finding IS NOT NULL
"""

POST_LINEAGE = """
SELECT p.extraction_name, p.pos, p.source, p.post_id, t.job_id, t.keyword,
       t.status AS task_status, j.status AS job_status, j.per_keyword_limit
FROM lake_posts p
LEFT JOIN extraction_job_tasks t ON t.source = p.source AND t.extraction_name = p.extraction_name
LEFT JOIN extraction_jobs j ON j.job_id = t.job_id
QUALIFY row_number() OVER (
    PARTITION BY p.extraction_name, p.pos ORDER BY t.started_at DESC, t.job_id DESC, t.keyword DESC) = 1
"""

TASK_DUPLICATE_BACKFILL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, post_id ORDER BY collected_at, extraction_name, pos) AS nth
    FROM lake_posts)
SELECT job_id, source, keyword, count(nth) AS stored_count,
       count(*) FILTER (nth = 1) AS inserted_count, count(*) FILTER (nth > 1) AS duplicate_count
FROM extraction_job_tasks LEFT JOIN numbered USING (source, extraction_name)
WHERE status = 'completed' AND extraction_name IS NOT NULL GROUP BY ALL
"""
