"""DuckDB reference SQL for the embedding queries."""

from shelfmark.queries.common_sql import is_finite_vector, slot, tokens


def _hashed_token_counts(table: str, key: str, text_col: str) -> str:
    return f"""(
    SELECT {key}, sum(coalesce(n, 0))::INT AS n_tokens, list(coalesce(n, 0)::DOUBLE ORDER BY slot) AS counts
    FROM (SELECT {key}, unnest(range(1024)) AS slot FROM {table} WHERE {text_col} IS NOT NULL)
    LEFT JOIN (
        SELECT {key}, {slot("token")} AS slot, count(*) AS n
        FROM (SELECT {key}, unnest({tokens(text_col)}) AS token FROM {table}) GROUP BY ALL) USING ({key}, slot)
    GROUP BY {key})"""


CHUNK_EMBEDDINGS = f"""
SELECT id, path, n_tokens, counts::FLOAT[] AS embedding
FROM embedded_chunks JOIN {_hashed_token_counts("embedded_chunks", "id", "chunk")} USING (id)
"""

SEARCH_EMBEDDINGS = f"""
WITH search AS (SELECT DISTINCT search_id, question FROM search_log),
counted AS (
    SELECT *, greatest(sqrt(list_inner_product(counts, counts)), 1) AS norm
    FROM {_hashed_token_counts("search", "search_id", "question")})
SELECT search_id, n_tokens, list_transform(counts, lambda x: (x / norm)::FLOAT) AS unit
FROM search LEFT JOIN counted USING (search_id)
"""

VECTOR_STATUS_COUNTS = f"""
SELECT CASE WHEN embedding IS NULL THEN 'missing'
            WHEN len(embedding) <> 1024 THEN 'wrong_width'
            WHEN NOT {is_finite_vector("embedding")} THEN 'not_finite'
            WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero'
            ELSE 'ok' END AS status,
       coalesce(len(embedding), 0)::INT AS width, count(*) AS n_chunks, count(DISTINCT path) AS n_paths,
       min(id) AS first_id
FROM embedded_chunks GROUP BY 1, 2
"""

UNIT_VECTORS = f"""
WITH measured AS (
    SELECT id, embedding,
           CASE WHEN {is_finite_vector("embedding")}
                THEN sqrt(coalesce(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x)), 0)) END AS norm
    FROM embedded_chunks)
SELECT id, norm,
       CASE WHEN norm IS NOT NULL
            THEN list_transform(embedding, lambda x: (x / if(norm = 0, 1e-12, norm))::FLOAT) END AS unit
FROM measured
"""
