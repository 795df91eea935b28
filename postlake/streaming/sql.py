"""DuckDB reference queries for the expected output of each streaming job once all input is processed."""

from postlake.functions.sql import POST_COLUMNS
from postlake.lake.sql import LAKE_READ_FILES
from postlake.ledger.sql import VALID_FINISH_CONDITION
from postlake.sources.sql import X_FIRST_OCCURRENCES

STREAM_X_SCROLL = f"""
SELECT extraction_name, pos, post_id, scroll_round, text, num_likes, collected_at
FROM {X_FIRST_OCCURRENCES} WHERE pos <= 15 AND NOT stalled
"""

STREAM_KEYWORD_HOURLY = """
SELECT to_timestamp(epoch_us(collected_at) // 3600000000 * 3600) AS hour_start, source, keyword,
       count(*) AS sightings, coalesce(sum(num_comments), 0)::BIGINT AS comments, max(created_at) AS newest_created_at
FROM lake_posts
JOIN (SELECT DISTINCT source, extraction_name, keyword FROM extraction_job_tasks) USING (source, extraction_name)
GROUP BY ALL
"""

STREAM_JOB_PROGRESS = f"""
WITH last_finishes AS (
    SELECT *, status = 'completed' AS ok FROM ledger_events
    WHERE kind = 'task_finish' AND source IS NOT NULL AND keyword IS NOT NULL AND {VALID_FINISH_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY job_id, source, keyword ORDER BY seq DESC) = 1)
SELECT job_id, count(*) AS finished_tasks, count(*) FILTER (NOT ok) AS failed_tasks, NOT bool_and(ok) AS had_errors,
       sum(if(ok, fetched_count, 0))::BIGINT AS total_fetched, sum(if(ok, inserted_count, 0))::BIGINT AS total_inserted,
       sum(if(ok, duplicate_count, 0))::BIGINT AS total_duplicates
FROM last_finishes GROUP BY job_id
"""

STREAM_TASK_TIMEOUTS = """
WITH starts AS (
    SELECT DISTINCT seq, job_id, source, keyword, event_at AS started_at, event_at + INTERVAL 5 MINUTE AS deadline
    FROM ledger_events WHERE kind = 'task_start' AND source IS NOT NULL AND keyword IS NOT NULL)
SELECT * FROM starts s
WHERE deadline < (SELECT max(event_at) FROM ledger_events)
  AND NOT EXISTS (FROM ledger_events f WHERE f.kind = 'task_finish' AND f.seq > s.seq AND f.event_at <= s.deadline
                  AND f.job_id = s.job_id AND f.source = s.source AND f.keyword = s.keyword)
"""

STREAM_LAKE_CURRENT_POSTS = f"""
SELECT {POST_COLUMNS}, count(*) OVER post AS sightings, min(collected_at) OVER post AS first_collected_at
FROM ({LAKE_READ_FILES})
WINDOW post AS (PARTITION BY source, post_id)
QUALIFY row_number() OVER (post ORDER BY collected_at DESC, object_key DESC, pos DESC) = 1
"""
