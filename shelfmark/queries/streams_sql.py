"""DuckDB reference SQL for the streaming jobs' output tables."""

from shelfmark.queries.common_sql import LOG_CTES, VECTOR_CTES

ADDED_VECTORS = f"""
WITH {VECTOR_CTES}
SELECT id, path, if(list_id IS NULL, 'rejected', 'indexed') AS status, list_id
FROM embedded_chunks LEFT JOIN entry USING (id, path)
"""

TOOL_CALL_PAIRS = f"""
WITH {LOG_CTES},
step AS (
    SELECT DISTINCT ON (request_id, done.call_id, done.type) request_id, done.call_id, done.type, done.name, emitted_at
    FROM event WHERE done.call_id IS NOT NULL ORDER BY event_id)
SELECT request_id, call_id,
       CASE WHEN call.type IS NULL THEN 'no_call' WHEN output.type IS NULL THEN 'no_output' ELSE 'paired' END AS status,
       call.name, (epoch_us(output.emitted_at) - epoch_us(call.emitted_at)) / 1000 AS tool_ms
FROM (SELECT * FROM step WHERE type = 'function_call') AS call
FULL JOIN (SELECT * FROM step WHERE type = 'function_call_output') AS output USING (request_id, call_id)
"""

HOURLY_TRAFFIC = f"""
WITH {LOG_CTES}
SELECT time_bucket(INTERVAL 1 HOUR, emitted_at) AS hour_start, count(*) AS n_events,
       count(DISTINCT request_id) AS n_requests, count(*) FILTER (done.type = 'function_call') AS n_tool_calls,
       count(*) FILTER (event_type = 'error') AS n_errors,
       count(*) FILTER (logged_at > emitted_at + INTERVAL 10 MINUTE) AS n_late
FROM event GROUP BY 1
"""
