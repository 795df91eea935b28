"""DuckDB SQL equivalents of this package's jobs. HTML parsing has no SQL equivalent."""

from postlake.functions.sql import (
    POST_COLUMNS,
    TEXT_BLOCK,
    parse_iso_timestamp,
    normalize_whitespace,
    strip,
)


def _text(path: str) -> str:
    return f"json_extract_string(item, '$.{path}')"


def _count_sql(key: str, allow_digit_strings: bool = False) -> str:
    digits = f"TRY_CAST(regexp_extract({strip(_text(key))}, '^[0-9]+$') AS BIGINT)"
    return f"""CASE json_type(item, '$.{key}')
        WHEN 'BOOLEAN' THEN ({_text(key)} = 'true')::BIGINT
        WHEN 'BIGINT' THEN TRY_CAST({_text(key)} AS BIGINT)
        WHEN 'UBIGINT' THEN TRY_CAST({_text(key)} AS BIGINT)
        WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({_text(key)} AS DOUBLE)) AS BIGINT)
        WHEN 'VARCHAR' THEN {digits if allow_digit_strings else "NULL"} END"""


def _items_sql(source: str, array_path: str, item_path: str) -> str:
    return f"""(
        SELECT * EXCLUDE (items), json_extract(unnest(items), '{item_path}') AS item,
               generate_subscripts(items, 1) AS arrival
        FROM (SELECT DISTINCT extraction_name, keyword, source, collected_at,
                     json_extract(if(json_valid(payload), payload, 'null'), '{array_path}[*]') AS items
              FROM responses WHERE source = '{source}' AND scroll_round = 0 AND error_message IS NULL))"""


def _parse_label_sql(label: str) -> str:
    normalized = f"replace(replace(lower({strip(label)}), ' ', ''), ',', '.')"
    number = strip(f"regexp_replace({normalized}, '(mil|k|mi|m)$', '')")
    suffix = f"regexp_extract({normalized}, '(mil|k|mi|m)$')"
    multiplier = f"CASE {suffix} WHEN '' THEN 1 WHEN 'mil' THEN 1e3 WHEN 'k' THEN 1e3 ELSE 1e6 END"
    return rf"""CASE WHEN {label} IS NULL THEN 0
        WHEN regexp_full_match({number}, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
            THEN TRY_CAST(trunc(TRY_CAST({number} AS DOUBLE) * {multiplier}) AS BIGINT)
        ELSE TRY_CAST('0' || regexp_replace({number}, '\D', '', 'g') AS BIGINT) END"""


_REDDIT_ITEMS = _items_sql("reddit", "$.data.children", "$.data")
_BLUESKY_ITEMS = _items_sql("bluesky", "$.posts", "$")
_POS = "(row_number() OVER (PARTITION BY extraction_name ORDER BY arrival))::INT AS pos"

REDDIT_SEARCH_POSTS = f"""
SELECT extraction_name, keyword, {_POS},
       {strip(_text("id"))} AS post_id, source,
       coalesce({_text("author")}, 'desconhecido') AS author,
       nullif({_text("author")}, '') AS author_username,
       CASE WHEN json_type(item, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN to_timestamp({_text("created_utc")}::DOUBLE) END AS created_at,
       collected_at,
       coalesce(nullif({strip(_text("selftext"))}, ''), {strip(_text("title"))}, '') AS text,
       nullif({strip(_text("title"))}, '') AS title,
       coalesce('https://www.reddit.com' || nullif({strip(_text("permalink"))}, ''), {_text("url")}, '') AS url,
       {_count_sql("score", True)} AS score, {_count_sql("num_comments", True)} AS num_comments,
       NULL::BIGINT AS num_likes, NULL::BIGINT AS num_reposts, NULL::BIGINT AS num_replies,
       nullif({_text("subreddit")}, '') AS subreddit, NULL::VARCHAR AS content_id,
       json_extract(item, '$.over_18')::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}') AS nsfw,
       NULL::VARCHAR AS raw_uri
FROM {_REDDIT_ITEMS} WHERE {strip(_text("id"))} <> ''
"""

_BLUESKY_TAGGED_POSTS = f"""
SELECT extraction_name, keyword, {_POS}, uri AS post_id, source,
       coalesce(nullif({strip(_text("author.displayName"))}, ''), handle, 'desconhecido') AS author,
       handle AS author_username, {parse_iso_timestamp("created")} AS created_at, collected_at,
       coalesce({strip(_text("record.text"))}, '') AS text, NULL::VARCHAR AS title,
       if(uri LIKE 'at://%/%/%',
          'https://bsky.app/profile/' || split_part(uri, '/', 3) || '/post/' || split_part(uri, '/', 5), uri) AS url,
       NULL::BIGINT AS score, {_count_sql("replyCount")} AS num_comments, {_count_sql("likeCount")} AS num_likes,
       {_count_sql("repostCount")} AS num_reposts, {_count_sql("replyCount")} AS num_replies,
       NULL::VARCHAR AS subreddit, nullif({strip(_text("cid"))}, '') AS content_id,
       NULL::BOOLEAN AS nsfw, uri AS raw_uri, {_text("record.langs[*]")} AS tags
FROM (SELECT *, {strip(_text("uri"))} AS uri, nullif({strip(_text("author.handle"))}, '') AS handle,
             coalesce(nullif({_text("record.createdAt")}, ''), {_text("indexedAt")}) AS created
      FROM {_BLUESKY_ITEMS})
WHERE uri <> ''
"""

BLUESKY_SEARCH_POSTS = f"SELECT * EXCLUDE (tags) FROM ({_BLUESKY_TAGGED_POSTS})"

BLUESKY_LANGUAGE_FILTER = f"""
SELECT extraction_name, pos, post_id, text,
       list_filter(tags, lambda tag: lower(tag) = 'pt' OR lower(tag) LIKE 'pt-%')[1] AS lang
FROM ({_BLUESKY_TAGGED_POSTS}) WHERE lang IS NOT NULL
"""

_NUMBERED_BLOCKS = f"SELECT extraction_name, keyword, pos, '[' || pos || ']' || chr(10) || {TEXT_BLOCK} AS block"
REDDIT_SEARCH_BLOCKS = f"{_NUMBERED_BLOCKS} FROM ({REDDIT_SEARCH_POSTS})"
BLUESKY_SEARCH_BLOCKS = f"{_NUMBERED_BLOCKS} FROM ({BLUESKY_SEARCH_POSTS})"

PAYLOAD_SCHEMA_DRIFT = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS total
    FROM ({_REDDIT_ITEMS} UNION ALL {_BLUESKY_ITEMS}) WHERE json_type(item) = 'OBJECT'),
objects AS (
    SELECT *, json_extract(item, path) AS object
    FROM items, (VALUES ('', '$'), ('author.', '$.author'), ('record.', '$.record')) AS places(prefix, path)
    WHERE prefix = '' OR source = 'bluesky'),
fields AS (SELECT *, unnest(json_keys(object)) AS key FROM objects)
SELECT source, prefix || key AS field,
       regexp_replace(replace(lower(json_type(object, '$."' || key || '"')), 'varchar', 'string'),
                      'u?bigint|double', 'number') AS json_type,
       count(*) AS occurrences, count(*) / max(total) AS share,
       min(collected_at) AS first_seen, max(collected_at) AS last_seen
FROM fields GROUP BY 1, 2, 3
"""

X_ENGAGEMENT_COUNTS = f"""
SELECT DISTINCT extraction_name, scroll_round, card_pos,
       {_parse_label_sql("reply_raw")} AS replies, {_parse_label_sql("retweet_raw")} AS reposts, {_parse_label_sql("like_raw")} AS likes
FROM x_cards
"""

X_CARD_POSTS = f"""
SELECT extraction_name, scroll_round, card_pos, keyword,
       coalesce(nullif(regexp_extract(url, '/status/([0-9]+)', 1), ''),
                coalesce(nullif(author_username, ''), 'desconhecido') || '-' || left(text, 30)) AS post_id,
       'x' AS source, coalesce(nullif(name, ''), 'desconhecido') AS author, author_username,
       {parse_iso_timestamp("datetime_raw")} AS created_at, collected_at, text, NULL::VARCHAR AS title, url,
       NULL::BIGINT AS score, replies AS num_comments, likes AS num_likes, reposts AS num_reposts,
       replies AS num_replies, NULL::VARCHAR AS subreddit, NULL::VARCHAR AS content_id,
       NULL::BOOLEAN AS nsfw, NULL::VARCHAR AS raw_uri
FROM (SELECT DISTINCT *, {normalize_whitespace("text_raw")} AS text,
             {strip("string_split(user_raw, chr(10))[1]")} AS name,
             ltrim({strip("string_split(user_raw, chr(10))[2]")}, '@') AS author_username,
             CASE WHEN coalesce(href, '') = '' THEN '' WHEN href LIKE 'http%' THEN href
                  ELSE 'https://x.com' || href END AS url
      FROM x_cards)
JOIN ({X_ENGAGEMENT_COUNTS}) USING (extraction_name, scroll_round, card_pos)
WHERE text <> ''
"""

X_FIRST_OCCURRENCES = f"""(
    SELECT *, (row_number() OVER arrival)::INT AS pos, max(step) OVER arrival > 5 AS stalled
    FROM (SELECT *, scroll_round - lag(scroll_round, 1, -1) OVER (
                     PARTITION BY extraction_name ORDER BY scroll_round, card_pos) AS step
          FROM (SELECT * FROM ({X_CARD_POSTS})
                QUALIFY row_number() OVER (
                    PARTITION BY extraction_name, post_id ORDER BY scroll_round, card_pos) = 1))
    WINDOW arrival AS (PARTITION BY extraction_name ORDER BY scroll_round, card_pos))"""

X_SEARCH_POSTS = f"""
SELECT extraction_name, keyword, pos, {POST_COLUMNS} FROM {X_FIRST_OCCURRENCES} WHERE pos <= 15 AND NOT stalled
"""

X_SCROLL_YIELD = f"""
SELECT scroll_round, count(DISTINCT extraction_name) AS searches, count(*) AS cards,
       count(*) FILTER (blank) AS textless,
       count(*) FILTER (NOT blank AND pos IS NULL) AS repeats,
       count(*) FILTER (NOT stalled AND pos <= 15) AS kept,
       count(*) FILTER (stalled) AS after_stall,
       count(*) FILTER (NOT stalled AND pos > 15) AS over_limit
FROM (SELECT DISTINCT *, coalesce({strip("text_raw")}, '') = '' AS blank FROM x_cards)
LEFT JOIN {X_FIRST_OCCURRENCES} USING (extraction_name, scroll_round, card_pos)
GROUP BY scroll_round
"""

X_FALLBACK_ID_COLLISIONS = f"""
WITH made_up AS (SELECT * FROM ({X_CARD_POSTS}) WHERE NOT regexp_matches(url, '/status/[0-9]')),
lost AS (SELECT post_id, count(DISTINCT text) - 1 AS texts FROM made_up GROUP BY post_id, extraction_name)
SELECT post_id, count(DISTINCT text) AS distinct_texts, count(*) AS cards,
       count(DISTINCT extraction_name) AS searches,
       (SELECT sum(texts) FROM lost WHERE lost.post_id = made_up.post_id)::BIGINT AS merged_texts
FROM made_up GROUP BY post_id HAVING distinct_texts > 1
"""

FETCHED_POSTS_CONFORM = f"""
SELECT DISTINCT f.* REPLACE (
    {strip("f.post_id")} AS post_id,
    CASE WHEN {strip("f.author")} <> '' THEN f.author
         WHEN {strip("f.author_username")} <> '' THEN f.author_username ELSE 'desconhecido' END AS author,
    if({strip("f.author_username")} <> '', f.author_username, NULL) AS author_username,
    coalesce(nullif(if(f.source = 'x', {normalize_whitespace("f.text")}, {strip("f.text")}), ''), {strip("f.title")}, '') AS text,
    nullif({strip("f.title")}, '') AS title,
    coalesce(f.url, '') AS url,
    if({strip("f.subreddit")} <> '', f.subreddit, NULL) AS subreddit,
    nullif({strip("f.content_id")}, '') AS content_id)
FROM fetched_posts f
WHERE {strip("f.post_id")} <> '' AND (f.source <> 'x' OR {strip("f.text")} <> '')
"""
