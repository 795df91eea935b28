"""DuckDB reference queries for the exact (non-approximate) reports in this package."""

from postlake.functions.sql import (
    LATEST_POSTS,
    POST_COLUMNS,
    SOURCE_NAMES,
    strip,
    utc_day,
    utc_week,
)

_LISTED_KEYWORDS = f"(SELECT DISTINCT {strip('line_text')} AS keyword FROM keyword_lines WHERE keyword <> '')"

POST_KEYWORDS = """(
    SELECT DISTINCT source, post_id, keyword
    FROM lake_posts JOIN extraction_job_tasks USING (source, extraction_name))"""

_KEYWORD_POSTS = (
    f"(SELECT * FROM {LATEST_POSTS} JOIN {POST_KEYWORDS} USING (source, post_id))"
)


def _normalize_words(text: str) -> str:
    return (
        rf"regexp_replace(' ' || lower({text}) || ' ', '[^\p{{L}}\p{{N}}]+', ' ', 'g')"
    )


_MATCHES = f"""(
    SELECT *, coalesce(contains(title_words, phrase), false) AS in_title, contains(text_words, phrase) AS in_text
    FROM (SELECT *, {_normalize_words("title")} AS title_words, {_normalize_words("text")} AS text_words
          FROM {LATEST_POSTS}),
         (SELECT *, {_normalize_words("keyword")} AS phrase FROM {_LISTED_KEYWORDS} WHERE phrase <> ' ')
    WHERE in_title OR in_text)"""

KEYWORD_MATCHES = f"SELECT source, post_id, keyword, in_title, in_text FROM {_MATCHES}"

_RANKED_MATCHES = f"""(
    SELECT *,
           row_number() OVER (PARTITION BY source, keyword ORDER BY created_at DESC NULLS LAST, post_id) AS by_time,
           row_number() OVER (PARTITION BY source, keyword ORDER BY score DESC NULLS LAST, post_id) AS by_score
    FROM {_MATCHES})"""

KEYWORD_TOP_POSTS = f"""
WITH ranked AS {_RANKED_MATCHES}
SELECT source, keyword, 'new' AS sort_mode, by_time::INT AS place, post_id, created_at, score
FROM ranked WHERE by_time <= 20
UNION ALL
SELECT source, keyword, 'top', by_score::INT, post_id, created_at, score
FROM ranked WHERE by_score <= 20 AND source = 'reddit'
"""

KEYWORD_SEARCH_SUMMARY = f"""
SELECT source, keyword, count(post_id) AS matching_posts, count(*) FILTER (by_time <= 20) AS fetched_count,
       coalesce(sum(num_comments) FILTER (by_time <= 20), 0)::BIGINT AS total_comments
FROM (SELECT * FROM {SOURCE_NAMES}, {_LISTED_KEYWORDS}) LEFT JOIN {_RANKED_MATCHES} USING (source, keyword)
GROUP BY ALL
"""

KEYWORD_DAILY_SHARE = f"""
SELECT *, posts / sum(posts) OVER (PARTITION BY day, source) AS share
FROM (SELECT {utc_day("created_at")} AS day, source, keyword, count(*) AS posts,
             coalesce(sum(num_comments), 0)::BIGINT AS comments, coalesce(sum(num_likes), 0)::BIGINT AS likes
      FROM {_KEYWORD_POSTS} WHERE created_at IS NOT NULL GROUP BY ALL)
"""

KEYWORD_SPIKES = f"""
WITH daily AS (
    SELECT keyword, {utc_day("created_at")} AS day, count(*) AS posts
    FROM {_KEYWORD_POSTS} WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT *, 7 * posts / nullif(previous_posts, 0) AS ratio
FROM (SELECT d.*, coalesce(sum(p.posts), 0)::BIGINT AS previous_posts
      FROM daily d LEFT JOIN daily p ON p.keyword = d.keyword AND p.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL)
WHERE posts >= 10 AND 7 * posts >= 3 * previous_posts
"""

KEYWORD_OVERLAP = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS posts FROM {POST_KEYWORDS})
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.posts AS posts_a, b.posts AS posts_b,
       count(*) AS shared_posts, count(*) / (a.posts + b.posts - count(*)) AS jaccard
FROM sized a JOIN sized b USING (source, post_id) WHERE a.keyword < b.keyword GROUP BY 1, 2, 3, 4
"""

KEYWORD_TOP_AUTHORS = f"""
SELECT keyword,
       (row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, source, author_username))::INT AS place,
       source, author_username, count(*) AS posts,
       sum(coalesce(num_comments, 0) + coalesce(num_likes, 0) + coalesce(num_reposts, 0))::BIGINT AS interactions,
       count(*) / total AS share
FROM (SELECT *, count(*) OVER (PARTITION BY keyword) AS total FROM {_KEYWORD_POSTS})
WHERE author_username <> '' GROUP BY keyword, source, author_username, total QUALIFY place <= 10
"""

SUBREDDIT_ACTIVITY = f"""
SELECT subreddit, {utc_week("created_at")} AS week_start, count(*) AS posts,
       count(DISTINCT nullif(author_username, '')) AS authors, coalesce(sum(num_comments), 0)::BIGINT AS comments,
       median(score::DOUBLE) AS median_score, avg(nsfw::INT) AS nsfw_share
FROM {LATEST_POSTS} WHERE source = 'reddit' AND subreddit IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""

WEEKLY_TOP_HASHTAGS = rf"""
WITH tagged AS (
    SELECT source, post_id, {utc_week("created_at")} AS week_start,
           unnest(regexp_extract_all(lower(text), '(^|[^\p{{L}}\p{{N}}_])#([\p{{L}}\p{{N}}_]+)', 2)) AS hashtag
    FROM {LATEST_POSTS} WHERE created_at IS NOT NULL),
weekly AS (SELECT week_start, hashtag, count(DISTINCT (source, post_id)) AS posts FROM tagged GROUP BY ALL)
SELECT w.week_start, (row_number() OVER (PARTITION BY w.week_start ORDER BY w.posts DESC, w.hashtag))::INT AS place,
       w.hashtag, w.posts, coalesce(p.posts, 0) AS previous_posts
FROM weekly w LEFT JOIN weekly p ON p.hashtag = w.hashtag AND p.week_start = w.week_start - 7
QUALIFY place <= 20
"""

LINKED_HOSTS = rf"""
WITH links AS (
    SELECT DISTINCT * EXCLUDE (run), regexp_replace(rtrim(run, '.'), '^www\.', '') AS host
    FROM (SELECT source, post_id, author_username, created_at,
                 unnest(regexp_extract_all(lower(text), 'https?://([a-z0-9.-]*)', 1)) AS run
          FROM {LATEST_POSTS}))
SELECT host, count(*) AS posts, count(DISTINCT source) AS sources,
       count(DISTINCT (source, author_username)) FILTER (author_username <> '') AS accounts,
       min(created_at) AS first_created_at,
       first(source ORDER BY created_at, source) FILTER (created_at IS NOT NULL) AS first_source
FROM links WHERE host <> '' GROUP BY host
"""

POST_FIELD_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT source, '{field}' AS field, count(*) AS row_count, count(*) - count({field}) AS null_count,
       count(*) FILTER ({strip(field + "::VARCHAR")} = '') AS blank_count, count(DISTINCT {field}) AS distinct_count
FROM lake_posts GROUP BY source"""
    for field in POST_COLUMNS.split(", ")
    if field != "source"
)

POST_REVISION_HISTORY = """
WITH marked AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER seen OR text IS DISTINCT FROM lag(text) OVER seen AS changed
    FROM lake_posts WINDOW seen AS (PARTITION BY source, post_id ORDER BY collected_at, extraction_name, pos)),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (
               PARTITION BY source, post_id ORDER BY collected_at, extraction_name, pos))::INT AS version
    FROM marked)
SELECT source, post_id, version, title, text, count(*) AS sightings, min(collected_at) AS valid_from,
       lead(min(collected_at)) OVER (PARTITION BY source, post_id ORDER BY version) AS valid_to
FROM numbered GROUP BY source, post_id, version, title, text
"""


def _gain_expr(metric: str) -> str:
    order_by = "ORDER BY collected_at, extraction_name, pos"
    return f"last({metric} {order_by}) - first({metric} {order_by})"


ENGAGEMENT_GROWTH = f"""
SELECT *, comments_gain / ((epoch_us(last_seen) - epoch_us(first_seen)) / 36e8) AS comments_per_hour
FROM (SELECT source, post_id, count(*) AS sightings, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
             {_gain_expr("score")} AS score_gain, {_gain_expr("num_comments")} AS comments_gain,
             {_gain_expr("num_likes")} AS likes_gain, {_gain_expr("num_reposts")} AS reposts_gain
      FROM lake_posts GROUP BY source, post_id)
WHERE last_seen > first_seen
"""

AUTHOR_POSTING_BURSTS = f"""
WITH spaced AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER (
               PARTITION BY source, author_username ORDER BY created_at) AS pause
    FROM {LATEST_POSTS} WHERE created_at IS NOT NULL AND author_username <> ''),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (
               PARTITION BY source, author_username ORDER BY created_at) AS burst
    FROM spaced)
SELECT source, author_username, min(created_at) AS burst_start, max(created_at) AS burst_end,
       count(*) AS posts, count(DISTINCT text) AS distinct_texts
FROM numbered GROUP BY source, author_username, burst HAVING count(*) >= 3
"""

MENTION_EDGES = f"""
SELECT DISTINCT source, lower(author_username) AS src, lower(rtrim(run, '.')) AS dst
FROM (SELECT *, unnest(regexp_extract_all(text, '(^|[^A-Za-z0-9_.-])@([A-Za-z0-9_.-]+)', 2)) AS run
      FROM {LATEST_POSTS})
WHERE src <> '' AND dst <> '' AND src <> dst
"""

MENTION_COMMUNITIES = f"""
WITH RECURSIVE edges AS ({MENTION_EDGES}),
links AS (SELECT source, src, dst FROM edges UNION SELECT source, dst, src FROM edges),
reached(source, handle, origin) AS (
    SELECT source, src, src FROM links GROUP BY source, src HAVING src < min(dst)
    UNION
    SELECT l.source, l.dst, r.origin FROM reached r JOIN links l ON l.source = r.source AND l.src = r.handle
    WHERE l.dst > r.origin)
SELECT source, handle, min(origin) AS community, count(*) OVER (PARTITION BY source, min(origin)) AS members
FROM reached GROUP BY source, handle
"""
