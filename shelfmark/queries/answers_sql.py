"""DuckDB SQL equivalents of the prompt and answer queries."""

from shelfmark.functions.prompts import (
    NO_ANSWER,
    NO_HITS_TEMPLATE,
    PLAIN_PROMPT,
    SCORED_PROMPT,
)
from shelfmark.queries.common_sql import (
    VECTOR_CTES,
    WHITESPACE_PATTERN,
    file_name,
    string_literal,
    strip_whitespace,
    tokens,
)


def _build_prompt_sql(template: str, source_expr: str) -> str:
    context_expr = rf"coalesce(string_agg({source_expr}, E'\n\n' ORDER BY rank), '')"
    return f"format({string_literal(template.format(context='{}', question='{}'))}, {context_expr}, coalesce(q.question, ''))"


SCORED_SOURCE_EXPR = r"format(E'Source {} (Score: {:.3f})\n{}', rank, score, hit.chunk)"
PLAIN_SOURCE_EXPR = r"format(E'Source {}\n{}', rank, hit.chunk)"

PROMPTS_WITH_SOURCES_SQL = f"""
WITH {VECTOR_CTES}
SELECT question_id, q.question, {_build_prompt_sql(SCORED_PROMPT, SCORED_SOURCE_EXPR)} AS prompt,
       coalesce(list(struct_pack(id, path, hit.chunk, score) ORDER BY rank) FILTER (id IS NOT NULL), []) AS sources
FROM questions q LEFT JOIN hit USING (question_id) GROUP BY question_id, q.question
"""

PLAIN_PROMPTS_SQL = f"""
WITH {VECTOR_CTES}
SELECT question_id, {_build_prompt_sql(PLAIN_PROMPT, PLAIN_SOURCE_EXPR)} AS prompt
FROM questions q LEFT JOIN hit USING (question_id) GROUP BY question_id, q.question
"""

EXTRACTED_ANSWERS_SQL = rf"""
WITH {VECTOR_CTES},
cut AS (
    SELECT *, string_split(regexp_replace(hit.chunk, '([.!?]){WHITESPACE_PATTERN}', '\1' || chr(10), 'g'), chr(10)) AS pieces
    FROM hit),
sentence AS (SELECT question_id, rank, id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS text FROM cut),
best AS (
    SELECT DISTINCT ON (question_id) question_id, id, text, list_distinct({tokens("q.question")}) AS asked,
           len(list_intersect(asked, {tokens("text")})) AS shared
    FROM sentence JOIN questions q USING (question_id) ORDER BY shared DESC, rank, place)
SELECT question_id, coalesce({strip_whitespace("text")}, {string_literal(NO_ANSWER)}) AS answer, id AS source_id
FROM questions LEFT JOIN (SELECT * FROM best WHERE shared >= 1 AND 2 * shared >= len(asked)) USING (question_id)
"""

SEARCH_TOOL_OUTPUTS = rf"""
WITH {VECTOR_CTES},
block AS (
    SELECT question_id, rank,
           format(E'\n[Source {{}}] (Score: {{:.4f}}) - {{}}\n{{}}',
                  rank, score, {file_name("path")}, hit.chunk) AS text
    FROM hit WHERE rank <= 3 AND round(score, 9) >= 0.65)
SELECT question_id, count(text)::INT AS n_hits,
       coalesce(string_agg(text, chr(10) ORDER BY rank), {string_literal(NO_HITS_TEMPLATE.format(threshold=0.65))}) AS output
FROM questions LEFT JOIN block USING (question_id) GROUP BY question_id
"""

ANSWER_SOURCES = f"""
WITH {VECTOR_CTES}
SELECT question_id, rank, {file_name("path")} AS file_name,
       format('{{}}. {{}} (Score: {{:.4f}})', rank, file_name, score) AS citation,
       left(hit.chunk, 150) || '...' AS preview
FROM hit
"""
