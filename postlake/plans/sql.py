"""DuckDB SQL equivalents of the planning jobs."""

from postlake.functions.sql import SOURCE_NAMES, strip

KEYWORD_LISTS_LOAD = f"""
SELECT keywords_path, (row_number() OVER (PARTITION BY keywords_path ORDER BY line_no))::INT AS keyword_pos,
       keyword, row_number() OVER (PARTITION BY keywords_path, keyword ORDER BY line_no) > 1 AS is_repeat
FROM (SELECT *, {strip("line_text")} AS keyword FROM keyword_lines) WHERE keyword <> ''
"""


def _parse_number_sql(column: str, default: int) -> str:
    stripped_sql = strip(f"coalesce({column}, '{default}')")
    return f"coalesce(TRY_CAST(regexp_extract({stripped_sql}, '^[+-]?[0-9]+$') AS DOUBLE), 0)"


RUN_SETTINGS_CHECK = f"""
WITH runs AS (
    SELECT job_id, coalesce(keywords_path, 'config/keywords.txt') AS keywords_path,
           {_parse_number_sql("per_keyword_limit", 100)} AS wanted, {_parse_number_sql("max_workers", 4)} AS workers
    FROM run_settings),
files AS (SELECT keywords_path, count(*) FILTER ({strip("line_text")} <> '') AS n FROM keyword_lines GROUP BY 1),
judged AS (
    SELECT *, CASE WHEN workers < 1 THEN 'bad_max_workers' WHEN wanted < 1 THEN 'bad_limit'
                   WHEN n IS NULL THEN 'keywords_missing' WHEN n = 0 THEN 'keywords_empty' END AS problem
    FROM runs LEFT JOIN files USING (keywords_path))
SELECT job_id, keywords_path, problem IS NULL AS accepted, problem,
       if(accepted, least(wanted, 100), NULL)::INT AS effective_limit, if(accepted, n, NULL)::INT AS total_keywords
FROM judged
"""

RUN_KEYWORDS = f"""(
    SELECT DISTINCT job_id, keyword, effective_limit
    FROM ({RUN_SETTINGS_CHECK}) JOIN ({KEYWORD_LISTS_LOAD}) USING (keywords_path) WHERE accepted)"""

SEARCH_REQUEST_PLAN = f"""
SELECT job_id, source, keyword, effective_limit,
       CASE source
           WHEN 'reddit' THEN 'https://www.reddit.com/search.json?q=' || q || '&sort=new&limit=' || effective_limit
                              || '&raw_json=1&restrict_sr=0&type=link&t=all'
           WHEN 'bluesky' THEN 'https://api.bsky.app/xrpc/app.bsky.feed.searchPosts?q=' || q
                               || '&limit=' || effective_limit || '&lang=pt'
           ELSE 'https://x.com/search?q=' || q || '&src=typed_query&f=live' END AS request_url
FROM (SELECT *, replace(url_encode(keyword), '%20', '+') AS q FROM {RUN_KEYWORDS}), {SOURCE_NAMES}
"""
