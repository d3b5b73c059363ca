"""DuckDB reference SQL for the event log queries."""

from shelfmark.queries.common_sql import LOG_CTES

DONE_ITEMS = f"""
WITH {LOG_CTES}
SELECT request_id, count(*) AS n_events,
       coalesce(list(done ORDER BY seq, event_id) FILTER (done IS NOT NULL), []) AS output
FROM event GROUP BY request_id
"""

STREAMED_ANSWERS = f"""
WITH {LOG_CTES},
rebuilt AS (
    SELECT request_id, count(piece) AS n_deltas,
           coalesce(string_agg(piece, '' ORDER BY seq, event_id), '') AS streamed_text,
           last(done.content ORDER BY seq, event_id)
               FILTER (done.role = 'assistant' AND done.content IS NOT NULL) AS answer
    FROM (SELECT *, CASE WHEN event_type = 'response.output_text.delta' THEN delta END AS piece FROM event)
    GROUP BY request_id)
SELECT request_id, n_deltas, streamed_text,
       CASE WHEN answer IS NULL THEN 'unfinished' WHEN streamed_text = answer THEN 'complete'
            WHEN n_deltas = 0 THEN 'not_streamed' ELSE 'differs' END AS status
FROM rebuilt
"""

RESPONSE_OUTCOMES = f"""
WITH {LOG_CTES}
SELECT request_id, count(*) FILTER (done.type = 'function_call' AND done.name = 'search_documents') AS n_searches,
       last(done.content ORDER BY seq, event_id) FILTER (done.role = 'assistant') AS answer,
       CASE WHEN bool_or(event_type = 'error') THEN 'error'
            WHEN answer IS NULL THEN 'unfinished'
            WHEN bool_or(done.type = 'function_call_output' AND starts_with(done.output, chr(10) || '[Source '))
                THEN 'sourced'
            WHEN n_searches > 0 THEN 'no_hits'
            ELSE 'no_search' END AS outcome
FROM event GROUP BY request_id
"""

CITED_FILES = rf"""
WITH {LOG_CTES},
line AS (
    SELECT request_id, unnest(string_split(done.output, chr(10))) AS text
    FROM event WHERE done.type = 'function_call_output'),
citation AS (
    SELECT request_id,
           unnest(regexp_extract(text, '^\[Source \d+\] \(Score: (-?\d+\.\d{{4}})\) - (.+)$', ['score', 'file_name']))
    FROM line)
SELECT file_name, count(*) AS n_citations, count(DISTINCT request_id) AS n_requests,
       avg(score::DOUBLE) AS mean_score, max(score::DOUBLE) AS best_score
FROM citation WHERE file_name <> '' GROUP BY file_name
"""

SESSION_SUMMARIES = f"""
WITH {LOG_CTES}
SELECT session_id, count(DISTINCT request_id) AS n_requests, count(DISTINCT context.user_id) AS n_users,
       min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) FILTER (done.type = 'function_call') AS n_tool_calls,
       count(DISTINCT request_id) FILTER (event_type = 'error') AS n_failed,
       count(*) FILTER (event_id IS NULL) AS n_silent
FROM request LEFT JOIN event USING (request_id) WHERE session_id IS NOT NULL GROUP BY session_id
"""

# Return all latencies so the approximate quantiles can be validated against them.
RESPONSE_LATENCIES = f"""
WITH {LOG_CTES},
answer AS (SELECT DISTINCT ON (request_id) * FROM event WHERE done.role = 'assistant' ORDER BY seq DESC, event_id DESC)
SELECT coalesce(caller, 'unknown') AS caller,
       list_sort(list((epoch_us(emitted_at) - epoch_us(received_at)) / 1000)) AS latencies
FROM answer JOIN request USING (request_id) GROUP BY 1
"""

TRACE_SPANS = f"""
WITH {LOG_CTES},
numbered AS (
    SELECT *, row_number() OVER response AS place,
           count(*) FILTER (event_type IN ('response.output_item.done', 'error'))
               OVER (response ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS span_no
    FROM event WINDOW response AS (PARTITION BY request_id ORDER BY seq, event_id)),
first_token AS (
    SELECT request_id, span_no, arg_min(emitted_at, place) AS token_at
    FROM numbered WHERE event_type = 'response.output_text.delta' GROUP BY ALL),
ending AS (SELECT * FROM numbered QUALIFY place = max(place) OVER (PARTITION BY request_id, span_no)),
span AS (
    SELECT ending.*, session_id, lag(item.type) OVER response AS item_before,
           if(span_no = 0, received_at, lag(emitted_at) OVER response) AS started_at,
           CASE event_type WHEN 'response.output_item.done' THEN 'ok' WHEN 'error' THEN 'error' ELSE 'open' END
               AS status
    FROM ending LEFT JOIN request USING (request_id) WINDOW response AS (PARTITION BY request_id ORDER BY span_no))
SELECT request_id, span_no::INT AS span_no, session_id,
       if(if(status = 'ok', item.type = 'function_call_output', item_before = 'function_call'), 'TOOL', 'LLM')
           AS span_type,
       status, started_at, emitted_at AS ended_at,
       (epoch_us(emitted_at) - epoch_us(started_at)) / 1000 AS duration_ms,
       (epoch_us(token_at) - epoch_us(started_at)) / 1000 AS first_token_ms
FROM span LEFT JOIN first_token USING (request_id, span_no)
"""
