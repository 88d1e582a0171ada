"""DuckDB SQL for the final results of the streaming jobs, run against views named after the input tables."""

from castline.plans.catalog_sql import IS_PLAYABLE, LISTED_EPISODES
from castline.plans.transcription_sql import FINAL_SEGMENTS, QUEUED_JOBS

_EVENTS = "(SELECT DISTINCT * FROM task_events)"

PROGRESS_INCREASES = rf"""
SELECT task_id, attempt, least(regexp_extract(message, '(\d+)%', 1)::DOUBLE, 100)::INT AS pct, event_id, ts
FROM {_EVENTS} WHERE status = 'progress' AND regexp_matches(message, '\d%')
QUALIFY pct > coalesce(max(pct) OVER (
    PARTITION BY task_id, attempt ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), -1)
"""

TASK_STATES = """
SELECT task_id, status AS state, ts AS state_ts, min(ts) OVER task AS first_ts, max(attempt) OVER task AS retries,
       status = 'complete' OR (status IN ('failed', 'timed_out') AND attempt >= 3) AS is_terminal
FROM task_events
WINDOW task AS (PARTITION BY task_id)
QUALIFY row_number() OVER (task ORDER BY if(status = 'complete', ts, NULL) NULLS LAST, ts DESC, event_id DESC) = 1
"""

RETRY_SCHEDULE = """
WITH restarts AS (
    SELECT task_id, attempt - 1 AS attempt, min(ts) AS restarted_at
    FROM task_events WHERE status = 'started' GROUP BY ALL
)
SELECT task_id, attempt, status AS cause, ts AS failed_at,
       if(attempt < 3, ts + to_seconds(30 << attempt), NULL) AS due_at, attempt >= 3 AS permanent, restarted_at
FROM task_events LEFT JOIN restarts USING (task_id, attempt)
WHERE status IN ('failed', 'timed_out')
QUALIFY row_number() OVER (PARTITION BY task_id, attempt ORDER BY ts, event_id) = 1
"""

OVERDUE_RUNS = f"""
WITH runs AS (
    SELECT event_id, task_id, attempt, ts AS started_at, ts + INTERVAL 600 SECONDS AS deadline
    FROM {_EVENTS} WHERE status = 'started'
)
SELECT * FROM runs
WHERE deadline < (SELECT max(ts) FROM task_events) AND NOT EXISTS (
    SELECT 1 FROM task_events AS ending
    WHERE ending.task_id = runs.task_id AND ending.attempt = runs.attempt
      AND status IN ('complete', 'failed', 'timed_out') AND ts BETWEEN started_at AND deadline
)
"""

OUTPUT_RESULTS = f"""
SELECT job.output_uri, task_id, job.input_uri, ts AS completed_at, count(*) OVER same_output AS completions
FROM {_EVENTS} JOIN ({QUEUED_JOBS}) AS job USING (task_id)
WHERE status = 'complete' AND job.output_uri IS NOT NULL
WINDOW same_output AS (PARTITION BY job.output_uri)
QUALIFY row_number() OVER (same_output ORDER BY ts DESC, event_id DESC) = 1
"""

WINDOW_COUNTS = f"""
SELECT to_timestamp(epoch_us(ts) // 600000000 * 600) AS window_start,
       count(*) FILTER (timely AND status = 'queued') AS queued,
       count(*) FILTER (timely AND status = 'started') AS started,
       count(*) FILTER (timely AND status = 'complete') AS completed,
       count(*) FILTER (timely AND status = 'failed') AS failed,
       count(*) FILTER (timely AND status = 'timed_out') AS timed_out,
       count(DISTINCT task_id) FILTER (timely) AS active_tasks,
       count(*) FILTER (NOT timely) AS late_events
FROM (SELECT *, received_at <= ts + INTERVAL 600 SECONDS AS timely FROM {_EVENTS})
GROUP BY window_start
"""

FIRST_SEEN_EPISODES = f"""
SELECT api, podcast_id, episode_id, episode_title, release_date, audio_source, fetched_at AS first_seen,
       epoch_us(fetched_at) // 1000000 - release_date AS delay_seconds
FROM ({LISTED_EPISODES}) WHERE podcast_id != '' AND episode_id != '' AND {IS_PLAYABLE}
QUALIFY row_number() OVER (PARTITION BY api, podcast_id, episode_id ORDER BY fetched_at, response_id, position) = 1
"""

CHUNK_TEXTS = f"""
SELECT task_id, chunk_idx, attempt, count(*) AS segment_count, max(end_s) AS last_end_s,
       coalesce(string_agg(nullif(trimmed, ''), ' ' ORDER BY seg_idx), '') AS text
FROM ({FINAL_SEGMENTS}) GROUP BY task_id, chunk_idx, attempt
"""
