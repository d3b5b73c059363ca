"""DuckDB reference SQL for the evaluation queries."""

from shelfmark.queries.common_sql import VECTOR_CTES, tokens

LATEST_GRADES_CTE = """
graded AS (
    SELECT DISTINCT ON (question_id, chunk_id) question_id, chunk_id AS id, grade >= 1 AS relevant
    FROM relevance_labels WHERE grade IS NOT NULL AND chunk_id IN (SELECT id FROM embedded_chunks)
    ORDER BY labelled_at DESC, label_id DESC)"""

RECORDED_RESPONSE_SCORES = f"""
WITH tokenized AS (
    SELECT case_id, expected_response IS NOT NULL AS has_expected,
           {tokens("past_response")} AS said, {tokens("expected_response")} AS expected,
           {tokens("list_filter(inputs.input, lambda turn: turn.role = 'user')[-1].content")} AS asked,
           {tokens("array_to_string(past_context, ' ')")} AS seen
    FROM eval_cases WHERE past_response IS NOT NULL)
SELECT case_id, CASE WHEN has_expected THEN said = expected END AS exact_match,
       CASE WHEN has_expected THEN coalesce(
           2 * len(list_intersect(said, expected)) / nullif(list_unique(said) + list_unique(expected), 0), 1)
       END AS token_f1,
       len(list_intersect(asked, said)) / nullif(list_unique(asked), 0) AS relevance,
       len(list_intersect(said, seen)) / nullif(list_unique(said), 0) AS groundedness
FROM eval_cases LEFT JOIN tokenized USING (case_id)
"""

RETRIEVAL_QUALITY = f"""
WITH {VECTOR_CTES}, {LATEST_GRADES_CTE}
SELECT question_id, count(*) FILTER (relevant) AS n_relevant, count(rank)::INT AS n_judged,
       count(rank) FILTER (relevant) / 4 AS precision_at_4,
       count(rank) FILTER (relevant) / nullif(n_relevant, 0) AS recall_at_4,
       coalesce(1 / min(rank) FILTER (relevant), 0) AS reciprocal_rank
FROM questions LEFT JOIN graded USING (question_id) LEFT JOIN hit USING (question_id, id) GROUP BY question_id
"""

THRESHOLD_CALIBRATION = f"""
WITH {VECTOR_CTES}, {LATEST_GRADES_CTE},
pair AS (SELECT relevant, score FROM graded JOIN ranking USING (question_id, id)),
counted AS (
    SELECT threshold_pct::INT AS threshold_pct, count(score) AS n_kept, count(*) FILTER (relevant) AS n_right,
           (SELECT count(*) FROM pair WHERE relevant) AS n_relevant
    FROM range(101) AS thresholds(threshold_pct) LEFT JOIN pair ON round(score, 9) >= threshold_pct / 100 GROUP BY 1)
SELECT threshold_pct, n_kept, n_right / nullif(n_kept, 0) AS precision, n_right / nullif(n_relevant, 0) AS recall,
       coalesce(2 * n_right / nullif(n_kept + n_relevant, 0), 0) AS f1,
       row_number() OVER (ORDER BY f1 DESC, threshold_pct DESC) = 1 AS chosen
FROM counted
"""
