"""DuckDB reference SQL for the exact search queries."""

from shelfmark.queries.common_sql import VECTOR_CTES, rank_nearest_lists, slot, tokens

EXACT_HITS = f"WITH {VECTOR_CTES} SELECT * FROM hit"

HITS_ABOVE_THRESHOLD = f"""
WITH {VECTOR_CTES} SELECT question_id, rank, id, path, score FROM hit WHERE rank <= 3 AND round(score, 9) >= 0.65
"""

HITS_WITH_PER_QUESTION_SETTINGS = f"""
WITH {VECTOR_CTES}
SELECT question_id, rank, id, path, score
FROM ranking JOIN questions USING (question_id) JOIN embedded_chunks USING (id)
WHERE rank <= coalesce(k, 3) AND round(score, 9) >= coalesce(threshold, 0.65)
"""

HITS_WITHIN_FOLDER = f"""
WITH {VECTOR_CTES},
allowed AS (
    SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY ranking.rank)::INT AS rank, id, path, score
    FROM ranking JOIN questions USING (question_id) JOIN embedded_chunks USING (id)
    WHERE starts_with(replace(path, 'dbfs:', ''), coalesce(folder, '')))
SELECT * FROM allowed WHERE rank <= 4
"""

HITS_IN_NEAREST_LIST = f"""
WITH {VECTOR_CTES},
probe AS (SELECT question_id, list_id FROM {rank_nearest_lists("question", "question_id")} WHERE place = 1),
allowed AS (
    SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY ranking.rank)::INT AS rank,
           list_id, id, path, ranking.score
    FROM ranking JOIN entry USING (id) JOIN probe USING (question_id, list_id))
SELECT * FROM allowed WHERE rank <= 4
"""


def _hashed_token_weights(table: str, key_col: str, text_col: str) -> str:
    return f"""(
    SELECT {key_col}, slot, n / sqrt(sum(n * n) OVER (PARTITION BY {key_col})) AS weight
    FROM (SELECT {key_col}, {slot("token")} AS slot, count(*) AS n
          FROM (SELECT {key_col}, unnest({tokens(text_col)}) AS token FROM {table}) GROUP BY ALL))"""


HITS_BY_TEXT = f"""
WITH asked AS {_hashed_token_weights("questions", "question_id", "question")},
stored AS {_hashed_token_weights("embedded_chunks", "id", "chunk")},
product AS (
    SELECT question_id, id, sum(asked.weight * stored.weight) AS cosine
    FROM asked JOIN stored USING (slot) GROUP BY ALL),
ranking AS (
    SELECT question_id, id, coalesce(cosine, 0) AS score,
           row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, id)::INT AS rank
    FROM (SELECT DISTINCT question_id FROM asked) CROSS JOIN embedded_chunks LEFT JOIN product USING (question_id, id))
SELECT question_id, rank, id, path, chunk, score FROM ranking JOIN embedded_chunks USING (id) WHERE rank <= 4
"""

THRESHOLD_SWEEP = f"""
WITH {VECTOR_CTES}
SELECT k::INT AS k, threshold_pct::INT AS threshold_pct, count(id) AS n_hits,
       count(DISTINCT question_id) AS n_questions,
       coalesce(sum(length(hit.chunk)), 0)::BIGINT AS context_chars,
       n_questions / nullif((SELECT count(*) FROM questions), 0) AS hit_rate
FROM range(1, 5) AS depths(k) CROSS JOIN range(50, 85, 5) AS thresholds(threshold_pct)
LEFT JOIN hit ON rank <= k AND round(score, 9) >= threshold_pct / 100
GROUP BY 1, 2
"""

DOCUMENT_RETRIEVAL_COUNTS = f"""
WITH {VECTOR_CTES}
SELECT path, n_chunks, count(id) AS n_hits, count(DISTINCT question_id) AS n_questions,
       count(*) FILTER (rank = 1) AS n_first, max(score) AS best_score
FROM (SELECT path, count(*) AS n_chunks FROM embedded_chunks GROUP BY path) LEFT JOIN hit USING (path)
GROUP BY path, n_chunks
"""
