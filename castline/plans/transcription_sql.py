"""DuckDB SQL for queue tasks and speech recognition output, run against views named after the input tables."""

QUEUED_JOBS = """
SELECT task_id, input_uri, output_uri FROM task_events WHERE status = 'queued'
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY ts, event_id) = 1
"""

FINAL_SEGMENTS = r"""
SELECT *, regexp_replace(coalesce(text, ''), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS trimmed
FROM (SELECT DISTINCT * FROM speech_segments)
QUALIFY attempt = max(attempt) OVER (PARTITION BY task_id, chunk_idx)
"""

QUEUE_LENGTHS = """
WITH minutes AS (
    SELECT unnest(generate_series(min(epoch_us(ts)) // 60000000, max(epoch_us(ts)) // 60000000)) AS minute
    FROM task_events
),
waits AS (
    SELECT min(ts) FILTER (status = 'queued') AS since,
           coalesce(min(ts) FILTER (status != 'queued'), 'infinity') AS till
    FROM task_events GROUP BY task_id
)
SELECT minute_ts, count(since) AS waiting, min(since) AS oldest_queued_at, least(count(since), 5)::INT AS workers_wanted
FROM (SELECT to_timestamp(minute * 60) AS minute_ts FROM minutes)
LEFT JOIN waits ON since <= minute_ts AND minute_ts < till
GROUP BY minute_ts
"""

ASSEMBLED_TRANSCRIPTS = f"""
WITH timed AS (
    SELECT *, [printf('%02d:%02d:%02d', s // 3600, s // 60 % 60, s % 60)
               FOR s IN [floor(start_s + 600 * chunk_idx)::BIGINT, floor(end_s + 600 * chunk_idx)::BIGINT]] AS clocks
    FROM ({FINAL_SEGMENTS})
    WHERE task_id IN (SELECT task_id FROM task_events WHERE status = 'complete')
)
SELECT task_id, output_uri, count(*) AS line_count,
       string_agg(printf('[%s --> %s] %s', clocks[1], clocks[2], trimmed) || chr(10), '' ORDER BY chunk_idx, seg_idx)
       AS body
FROM timed LEFT JOIN ({QUEUED_JOBS}) USING (task_id)
GROUP BY task_id, output_uri
"""

RESUME_ACTIONS = f"""
WITH tasks AS (
    SELECT task_id, bool_or(status = 'complete') AS completed,
           bool_or(status IN ('failed', 'timed_out') AND attempt >= 3) AS exhausted
    FROM task_events GROUP BY task_id
),
heard AS (
    SELECT task_id, list(chunk_idx) AS chunks, max(chunk_idx) AS reached FROM ({FINAL_SEGMENTS}) GROUP BY task_id
),
decided AS (
    SELECT *, CASE WHEN regexp_extract(output_uri, '(?s)://(.*)', 1) IN (SELECT path FROM transcript_files) THEN 'skip'
                   WHEN reached IS NOT NULL AND completed THEN 'upload'
                   WHEN exhausted THEN 'give_up'
                   WHEN reached IS NOT NULL THEN 'resume'
                   ELSE 'start' END AS action
    FROM tasks LEFT JOIN ({QUEUED_JOBS}) USING (task_id) LEFT JOIN heard USING (task_id)
)
SELECT task_id, output_uri, action, CASE action WHEN 'start' THEN 0 WHEN 'resume' THEN reached END AS next_chunk,
       CASE action WHEN 'upload' THEN len(chunks) WHEN 'resume' THEN len([c FOR c IN chunks IF c < reached]) ELSE 0 END
       AS kept_segments
FROM decided
"""

EPISODE_TIMESTAMPS = f"""
WITH segments AS ({FINAL_SEGMENTS}),
chunks AS (
    SELECT task_id, chunk_idx, coalesce(nullif(max(chunk_duration), 0), 600) - 600 AS excess FROM segments GROUP BY ALL
),
shifts AS (
    SELECT *, 600 * chunk_idx + sum(excess) OVER (PARTITION BY task_id ORDER BY chunk_idx) - excess AS shift FROM chunks
)
SELECT task_id, chunk_idx, seg_idx, start_s + 600 * chunk_idx AS nominal_start, end_s + 600 * chunk_idx AS nominal_end,
       start_s + shift AS measured_start, end_s + shift AS measured_end
FROM segments JOIN shifts USING (task_id, chunk_idx)
"""

SEGMENT_PROGRESS_INCREASES = """
SELECT task_id, attempt, least(floor(((chunk_idx + end_s / chunk_duration) / chunk_count) * 100), 100)::INT AS pct,
       chunk_idx, seg_idx
FROM (SELECT DISTINCT * FROM speech_segments WHERE chunk_duration > 0)
QUALIFY pct > coalesce(max(pct) OVER (
    PARTITION BY task_id, attempt ORDER BY chunk_idx, seg_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), -1)
"""

ARCHIVED_LOGS = """
SELECT (request ->> 'aciName')
       || strftime(make_timestamp(epoch_us(received_at)), '_logs/%Y-%m-%d--%H-%M-%S.txt') AS path,
       request ->> 'aciName' AS name, request_id, received_at, request ->> 'logs' AS logs
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS request FROM log_requests)
WHERE json_type(request, ['aciName', 'logs']) = ['VARCHAR', 'VARCHAR'] AND name != '' AND logs != ''
QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, request_id DESC) = 1
"""

LOG_PROBLEMS = rf"""
WITH lines AS (SELECT path, name, received_at, unnest(string_split(logs, chr(10))) AS line FROM ({ARCHIVED_LOGS}))
SELECT make_timestamp(epoch_us(received_at))::DATE AS log_date,
       regexp_extract(line, '^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d \[(WARNING|ERROR)\] ', 1) AS level,
       regexp_replace(substr(line, 24 + length(level)), '\d+', '#', 'g') AS pattern,
       count(*) AS line_count, count(DISTINCT path) AS log_count, count(DISTINCT name) AS name_count
FROM lines WHERE level != '' GROUP BY ALL
"""
