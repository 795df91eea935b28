"""DuckDB reference queries that define the expected output of this package's jobs."""

from postlake.functions.sql import SOURCE_NAMES, utc_day

VALID_FINISH_CONDITION = "status IS NOT NULL AND fetched_count IS NOT NULL AND inserted_count IS NOT NULL AND duplicate_count IS NOT NULL"

LEDGER_MERGE_TASKS = f"""
WITH opened AS (
    SELECT * FROM (
        SELECT *, NULL::BIGINT AS seq FROM extraction_job_tasks
        UNION ALL
        SELECT job_id, extraction_name, source, keyword, 'running', 0, 0, 0, event_at, NULL, NULL, seq
        FROM ledger_events WHERE kind = 'task_start' AND source IS NOT NULL AND keyword IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY job_id, source, keyword ORDER BY seq DESC NULLS LAST) = 1),
finishes AS (SELECT * FROM ledger_events WHERE kind = 'task_finish' AND {VALID_FINISH_CONDITION})
SELECT t.job_id, t.extraction_name, t.source, t.keyword, coalesce(f.status, t.status) AS status,
       coalesce(f.fetched_count, t.fetched_count) AS fetched_count,
       coalesce(f.inserted_count, t.inserted_count) AS inserted_count,
       coalesce(f.duplicate_count, t.duplicate_count) AS duplicate_count,
       t.started_at, coalesce(f.event_at, t.finished_at) AS finished_at,
       if(f.seq IS NULL, t.error_message, f.error_message) AS error_message
FROM opened t LEFT JOIN finishes f
  ON f.job_id = t.job_id AND f.source = t.source AND f.keyword = t.keyword AND (t.seq IS NULL OR f.seq > t.seq)
QUALIFY row_number() OVER (PARTITION BY t.job_id, t.source, t.keyword ORDER BY f.seq DESC) = 1
"""

LEDGER_MERGE_JOBS = f"""
WITH opened AS (
    SELECT * FROM (
        SELECT *, NULL::BIGINT AS seq FROM extraction_jobs
        UNION ALL
        SELECT job_id, 'running', event_at, NULL, total_keywords, per_keyword_limit, 0, 0, 0, NULL, seq
        FROM ledger_events WHERE kind = 'job_start' AND total_keywords IS NOT NULL AND per_keyword_limit IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq NULLS FIRST) = 1),
finishes AS (SELECT * FROM ledger_events WHERE kind = 'job_finish' AND {VALID_FINISH_CONDITION})
SELECT j.job_id, coalesce(f.status, j.status) AS status, j.started_at,
       coalesce(f.event_at, j.finished_at) AS finished_at, j.total_keywords, j.per_keyword_limit,
       coalesce(f.fetched_count, j.total_fetched) AS total_fetched,
       coalesce(f.inserted_count, j.total_inserted) AS total_inserted,
       coalesce(f.duplicate_count, j.total_duplicates) AS total_duplicates,
       if(f.seq IS NULL, j.error_message, f.error_message) AS error_message
FROM opened j LEFT JOIN finishes f ON f.job_id = j.job_id AND (j.seq IS NULL OR f.seq > j.seq)
QUALIFY row_number() OVER (PARTITION BY j.job_id ORDER BY f.seq DESC) = 1
"""

_JOBS_WITH_TASK_TOTALS = """(
    SELECT j.*, count(*) FILTER (t.status = 'completed') AS completed_tasks,
           count(*) FILTER (t.status <> 'completed') AS other_tasks, count(DISTINCT t.keyword) AS keywords,
           sum(if(t.status = 'completed', t.fetched_count, 0))::BIGINT AS fetched,
           sum(if(t.status = 'completed', t.inserted_count, 0))::BIGINT AS inserted,
           sum(if(t.status = 'completed', t.duplicate_count, 0))::BIGINT AS duplicates,
           max(t.started_at) AS last_start, max(t.finished_at) AS last_finish
    FROM extraction_jobs j LEFT JOIN extraction_job_tasks t ON t.job_id = j.job_id GROUP BY ALL)"""

LEDGER_CLOSE_OPEN_JOBS = f"""
SELECT job_id, if(whole, 'completed', 'failed') AS status, greatest(started_at, last_start, last_finish) AS finished_at,
       completed_tasks, other_tasks, fetched AS total_fetched, inserted AS total_inserted,
       duplicates AS total_duplicates, if(whole, NULL, 'Uma ou mais tasks falharam.') AS error_message
FROM (SELECT *, other_tasks = 0 AND completed_tasks > 0 AND completed_tasks >= 3 * keywords AS whole
      FROM {_JOBS_WITH_TASK_TOTALS} WHERE status = 'running')
"""

LEDGER_PURGE_JOBS = """
SELECT job_id, j.status AS job_status, count(t.keyword) AS task_count,
       coalesce(sum(t.inserted_count), 0)::BIGINT AS inserted_count
FROM extraction_jobs j FULL JOIN extraction_job_tasks t USING (job_id)
WHERE job_id NOT IN (SELECT job_id FROM purge_requests) GROUP BY 1, 2
"""

LEDGER_AUDIT = f"""
WITH tasks AS (
    SELECT t.*, j.status AS job_status FROM extraction_job_tasks t LEFT JOIN extraction_jobs j USING (job_id)),
closed AS (SELECT * FROM {_JOBS_WITH_TASK_TOTALS} WHERE status <> 'running')
SELECT job_id, source, keyword, 'orphan_task' AS rule FROM tasks WHERE job_status IS NULL
UNION ALL SELECT job_id, source, keyword, 'no_extraction_name' FROM tasks WHERE extraction_name IS NULL
UNION ALL SELECT job_id, source, keyword, 'left_running' FROM tasks WHERE status = 'running' AND job_status <> status
UNION ALL SELECT job_id, source, keyword, 'ends_before_start' FROM tasks WHERE finished_at < started_at
UNION ALL SELECT job_id, '', '', 'totals_differ' FROM closed
          WHERE (total_fetched, total_inserted, total_duplicates) <> (fetched, inserted, duplicates)
UNION ALL SELECT job_id, '', '', 'hidden_failure' FROM closed WHERE status = 'completed' AND other_tasks > 0
"""

LEDGER_EVENT_AUDIT = f"""
WITH judged AS (
    SELECT *, source IS NOT NULL AND keyword IS NOT NULL AS has_task,
           job_id IN (SELECT job_id FROM extraction_jobs) OR EXISTS (
               FROM ledger_events s WHERE s.kind = 'job_start' AND s.job_id = e.job_id AND s.seq < e.seq) AS job_known,
           EXISTS (FROM extraction_job_tasks t
                   WHERE t.job_id = e.job_id AND t.source = e.source AND t.keyword = e.keyword)
           OR EXISTS (FROM ledger_events s WHERE s.kind = 'task_start' AND s.seq < e.seq
                      AND s.job_id = e.job_id AND s.source = e.source AND s.keyword = e.keyword) AS task_known
    FROM (SELECT *, count(*) AS deliveries FROM ledger_events GROUP BY ALL) e)
SELECT seq, 'redelivered' AS rule, kind, job_id FROM judged WHERE deliveries > 1
UNION ALL SELECT seq, 'missing_field', kind, job_id FROM judged
          WHERE (kind LIKE 'task_%' AND NOT has_task) OR (kind LIKE '%_finish' AND NOT ({VALID_FINISH_CONDITION}))
             OR (kind = 'job_start' AND (total_keywords IS NULL OR per_keyword_limit IS NULL))
UNION ALL SELECT seq, 'repeated_job', kind, job_id FROM judged WHERE kind = 'job_start' AND job_known
UNION ALL SELECT seq, 'unknown_job', kind, job_id FROM judged WHERE kind <> 'job_start' AND NOT job_known
UNION ALL SELECT seq, 'unknown_task', kind, job_id FROM judged
          WHERE kind = 'task_finish' AND has_task AND NOT task_known
"""

SOURCE_RELIABILITY_ROLLUP = f"""
WITH grouped AS (
    SELECT CASE grouping(source, day) WHEN 0 THEN 'day' WHEN 1 THEN 'source' ELSE 'all' END AS level, source, day,
           count(*) AS tasks, count(*) FILTER (status = 'completed') AS completed,
           count(*) FILTER (status = 'failed') AS failed,
           count(*) FILTER (status = 'completed' AND fetched_count = 0) AS empty_tasks,
           sum(if(status = 'completed', fetched_count, 0))::BIGINT AS fetched,
           list(seconds ORDER BY seconds) FILTER (seconds >= 0) AS durations
    FROM (SELECT *, {utc_day("started_at")} AS day, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds
          FROM extraction_job_tasks)
    GROUP BY ROLLUP (source, day) HAVING count(*) > 0)
SELECT * EXCLUDE (durations), failed / nullif(completed + failed, 0) AS failure_rate,
       durations[ceil(len(durations) / 2)::BIGINT] AS p50_seconds,
       durations[ceil(95 * len(durations) / 100)::BIGINT] AS p95_seconds
FROM grouped
"""

SOURCE_OUTAGES = """
WITH ordered AS (
    SELECT *, count(*) FILTER (status = 'completed') OVER timeline AS successes,
           row_number() OVER timeline AS nth, lead(started_at) OVER timeline AS next_start
    FROM extraction_job_tasks WHERE status IN ('completed', 'failed')
    WINDOW timeline AS (PARTITION BY source ORDER BY started_at, job_id, keyword))
SELECT source, row_number() OVER (PARTITION BY source ORDER BY successes) AS outage_no,
       min(started_at) AS first_failed_at, max(started_at) AS last_failed_at, count(*) AS failed_tasks,
       count(DISTINCT job_id) AS jobs, last(next_start ORDER BY nth) AS recovered_at
FROM ordered WHERE status = 'failed' GROUP BY source, successes HAVING count(*) >= 3
"""

TASK_RETRY_PLAN = f"""
WITH expected AS (
    SELECT job_id, source, keyword, per_keyword_limit, started_at
    FROM extraction_jobs JOIN (SELECT DISTINCT job_id, keyword FROM extraction_job_tasks) USING (job_id),
         {SOURCE_NAMES}),
gaps AS (
    SELECT e.job_id, e.source, e.keyword, coalesce(t.status, 'not_started') AS reason, e.per_keyword_limit,
           (SELECT min(c.started_at) FROM extraction_job_tasks c WHERE c.status = 'completed'
            AND c.source = e.source AND c.keyword = e.keyword AND c.started_at > e.started_at) AS recovered_at
    FROM expected e LEFT JOIN extraction_job_tasks t USING (job_id, source, keyword))
SELECT *, recovered_at IS NULL AS retry FROM gaps WHERE reason <> 'completed'
"""

COLLECTION_GAPS = """
WITH searches AS (
    SELECT job_id, source, keyword, started_at, fetched_count,
           list(post_id) AS posts, last(created_at ORDER BY pos) AS reached_back_to
    FROM extraction_job_tasks JOIN lake_posts USING (source, extraction_name)
    WHERE status = 'completed' GROUP BY ALL),
paired AS (
    SELECT *, lag(job_id) OVER timeline AS previous_job_id, lag(started_at) OVER timeline AS previous_started_at,
           lag(posts) OVER timeline AS previous_posts
    FROM searches WINDOW timeline AS (PARTITION BY source, keyword ORDER BY started_at, job_id))
SELECT job_id, source, keyword, p.started_at, previous_job_id, previous_started_at, reached_back_to
FROM paired p JOIN extraction_jobs USING (job_id)
WHERE fetched_count >= per_keyword_limit AND NOT list_has_any(posts, previous_posts)
"""
