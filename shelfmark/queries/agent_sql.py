"""DuckDB SQL equivalents of the request queries."""

from shelfmark.functions.prompts import SYSTEM_PROMPT
from shelfmark.queries.common_sql import LOG_CTES, string_literal

INPUT_ITEMS_CTE = """
step AS (SELECT request_id, (generate_subscripts(input, 1) - 1)::INT AS item_no, unnest(input) AS item FROM request)"""

REQUEST_PROBLEMS_SQL = f"""
WITH {LOG_CTES}, {INPUT_ITEMS_CTE},
problem AS (
    SELECT request_id, 1 AS place, 'no_input' AS name FROM request WHERE coalesce(len(input), 0) = 0
    UNION SELECT request_id, 2, 'bad_item' FROM step
        WHERE item IS NULL OR item.type NOT IN ('message', 'function_call', 'function_call_output')
    UNION SELECT request_id, 3, 'bad_message' FROM step
        WHERE item IS NOT NULL AND coalesce(item.type, 'message') = 'message'
          AND (item.content IS NULL OR coalesce(item.role, '') NOT IN ('system', 'user', 'assistant'))
    UNION SELECT request_id, 4, 'bad_call' FROM step
        WHERE item.type = 'function_call' AND (item.name || item.call_id || item.arguments) IS NULL
    UNION SELECT request_id, 5, 'orphan_output' FROM step late
        WHERE item.type = 'function_call_output' AND NOT EXISTS (
            SELECT 1 FROM step early
            WHERE early.request_id = late.request_id AND early.item_no < late.item_no
              AND early.item.type = 'function_call' AND early.item.call_id = late.item.call_id))
SELECT request_id, coalesce(len(input), 0)::INT AS n_items, coalesce(names, []) AS problems, names IS NULL AS valid
FROM request
LEFT JOIN (SELECT request_id, list(name ORDER BY place) AS names FROM problem GROUP BY 1) USING (request_id)
"""

ASSEMBLED_MESSAGES_SQL = f"""
WITH {LOG_CTES}
SELECT request_id,
       list_prepend({{'type': NULL, 'role': 'system', 'content': {string_literal(SYSTEM_PROMPT)}, 'name': NULL,
                     'call_id': NULL, 'arguments': NULL, 'output': NULL}}, input) AS messages
FROM request
"""

NEXT_ACTIONS_SQL = f"""
WITH {LOG_CTES}
SELECT request_id, input[-1].role AS last_role, input[-1].type AS last_type,
       CASE WHEN last_role = 'assistant' THEN 'stop' WHEN last_type = 'function_call' THEN 'run_tool'
            ELSE 'call_model' END AS action
FROM request
"""

SESSION_IDS_SQL = f"""
WITH {LOG_CTES}
SELECT request_id, session_id,
       CASE WHEN session_id IS NULL THEN 'none' WHEN names_session THEN 'custom_inputs' ELSE 'context' END AS origin
FROM request
"""

LAST_MESSAGES_SQL = """
SELECT conv_id, count(*) OVER (PARTITION BY conv_id) AS n_messages, role AS last_role, text AS answer,
       role IS NOT DISTINCT FROM 'assistant' AS finished
FROM (SELECT DISTINCT * FROM conversations)
QUALIFY row_number() OVER (
    PARTITION BY conv_id ORDER BY turn DESC NULLS LAST, text DESC NULLS LAST, role DESC NULLS LAST) = 1
"""
