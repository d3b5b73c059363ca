"""DuckDB reference SQL for the serving index queries."""

from shelfmark.queries.common_sql import VECTOR_CTES, rank_nearest_lists, vectors

LIST_ASSIGNMENTS = f"WITH {VECTOR_CTES} SELECT id, path, list_id, score FROM entry"

PRUNED_ENTRIES = f"""
WITH {VECTOR_CTES},
last_change AS (
    SELECT DISTINCT ON (local_path) replace(path, 'dbfs:', '') AS local_path, deleted
    FROM doc_changes ORDER BY modification_time DESC, change_id DESC)
SELECT id, path, list_id, deleted IS NOT NULL AS stale
FROM entry LEFT JOIN last_change ON local_path = replace(path, 'dbfs:', '') WHERE deleted IS NOT true
"""

LIST_STATS = f"""
WITH {VECTOR_CTES},
search AS MATERIALIZED {vectors("(SELECT DISTINCT ON (search_id) * FROM search_log)")},
traffic AS (SELECT list_id, count(*) AS n FROM {rank_nearest_lists("search", "search_id")} WHERE place = 1 GROUP BY list_id)
SELECT list_id, count(id) AS n_vectors, count(DISTINCT path) AS n_paths, avg(score) AS mean_score,
       min(score) AS min_score, coalesce(any_value(n), 0) AS n_searches
FROM centre LEFT JOIN entry USING (list_id) LEFT JOIN traffic USING (list_id) GROUP BY list_id
"""

INDEX_SUMMARY = f"""
WITH {VECTOR_CTES},
sizes AS (SELECT count(id) AS size FROM centre LEFT JOIN entry USING (list_id) GROUP BY list_id)
SELECT coalesce(sum(size), 0)::BIGINT AS n_vectors, (SELECT count(*) FROM embedded_chunks) - n_vectors AS n_skipped,
       count(*) AS n_lists, count(*) FILTER (size < 4) AS n_short_lists, coalesce(max(size), 0) AS largest_list,
       n_lists * sum(size * size) / nullif(n_vectors * n_vectors, 0) AS imbalance,
       greatest(1, n_vectors // 10) AS advised_lists
FROM sizes
"""

RECALL_BY_PROBES = f"""
WITH {VECTOR_CTES},
probe AS (SELECT question_id, list_id, place FROM {rank_nearest_lists("question", "question_id")}),
counted AS (
    SELECT n_probes, (SELECT count(*) FROM hit) AS n_exact,
           (SELECT count(*) FROM hit JOIN entry USING (id) JOIN probe USING (question_id, list_id)
            WHERE place <= n_probes) AS n_found,
           (SELECT count(*) FROM probe JOIN entry USING (list_id) WHERE place <= n_probes) AS n_compared
    FROM (VALUES (1), (4), (16), (64)) AS setting(n_probes))
SELECT n_probes, n_exact, n_found, n_found / nullif(n_exact, 0) AS recall, n_compared FROM counted
"""
