"""Shared DuckDB SQL expressions and CTEs."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def string_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip_whitespace(text: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def file_name(path: str) -> str:
    """Build an expression that extracts the file name from a path."""
    return f"string_split({path}, '/')[-1]"


def tokens(text: str) -> str:
    """Build an expression that splits text into lowercase alphanumeric tokens."""
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}]+')"


def slot(token: str) -> str:
    """Build an expression that hashes a token to its feature index in the built-in embedder."""
    return f"('0x' || substr(md5({token}), 1, 8))::BIGINT % 1024"


def is_finite_vector(vector: str) -> str:
    """Build a predicate that checks that a vector is non-null and all its elements are finite."""
    return f"coalesce(len(list_filter({vector}, lambda x: isfinite(x))) = len({vector}), false)"


def usable(vector: str) -> str:
    """Build a predicate that checks that a vector has exactly 1024 elements, all finite."""
    return f"({is_finite_vector(vector)} AND len({vector}) = 1024)"


def vectors(table: str, column: str = "embedding") -> str:
    """Build a subquery that selects rows with a valid vector, adding it as ``v`` along with its ``norm``."""
    return f"""(
    SELECT *, {column}::DOUBLE[] AS v, sqrt(list_sum(list_transform({column}, lambda x: x::DOUBLE * x))) AS norm
    FROM {table} WHERE {usable(column)})"""


def cosine(left: str, right: str) -> str:
    """Build a cosine similarity expression for two ``vectors`` rows; it yields 0 if either is a zero vector."""
    return f"coalesce(list_inner_product({left}.v, {right}.v) / nullif({left}.norm * {right}.norm, 0), 0)"


def rank_nearest_lists(table: str, key: str) -> str:
    """Build a subquery that cross joins rows with centroids, adding ``score`` and the per-row rank ``place``."""
    return f"""(
    SELECT r.*, centre.list_id, {cosine("r", "centre")} AS score,
           row_number() OVER (PARTITION BY r.{key} ORDER BY round(score, 9) DESC, centre.list_id) AS place
    FROM {table} r, centre)"""


# CTEs for valid vectors, the ranking of all chunks per question, and each chunk's inverted list assignment.
VECTOR_CTES = f"""
chunk AS MATERIALIZED {vectors("embedded_chunks")},
question AS MATERIALIZED {vectors("questions")},
centre AS MATERIALIZED {vectors("list_centres", "centre")},
ranking AS (
    SELECT question_id, id, {cosine("question", "chunk")} AS score,
           row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, id)::INT AS rank
    FROM question, chunk),
hit AS (
    SELECT question_id, rank, id, path, c.chunk, score FROM ranking JOIN embedded_chunks c USING (id) WHERE rank <= 4),
entry AS (SELECT id, path, list_id, score FROM {rank_nearest_lists("chunk", "id")} WHERE place = 1)"""

# CTEs for the deduplicated event log and requests.
LOG_CTES = """
event AS (
    SELECT DISTINCT ON (event_id) *, CASE WHEN event_type = 'response.output_item.done' THEN item END AS done
    FROM agent_events),
request AS (
    SELECT DISTINCT ON (request_id) *,
           coalesce(map_contains(custom_inputs, 'session_id'), false) AS names_session,
           nullif(CASE WHEN names_session THEN custom_inputs['session_id'] ELSE context.conversation_id END, '')
               AS session_id
    FROM agent_requests)"""
