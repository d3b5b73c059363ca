"""DuckDB SQL equivalents of the page, chunk and catalog queries."""

from shelfmark.queries.common_sql import file_name, strip_whitespace

MARKDOWN_PAGES = f"""
WITH piece AS (
    SELECT path, generate_subscripts(pieces, 1)::INT AS page_num, {strip_whitespace("unnest(pieces)")} AS text
    FROM (SELECT path, string_split(clean_markdown_text, '== page ==') AS pieces FROM clean_docs))
SELECT * FROM piece WHERE text <> ''
"""

FIXED_WINDOWS = f"""
WITH start AS (
    SELECT doc_id, text, unnest(range(0, greatest(length(text) - 200, 1), 1800))::INT AS char_start FROM documents)
SELECT doc_id, char_start // 1800 AS chunk_no, char_start, least(char_start + 2000, length(text))::INT AS char_end,
       substr(text, char_start + 1, 2000) AS chunk
FROM start WHERE {strip_whitespace("chunk")} <> ''
"""

CURRENT_DOCUMENTS = """
WITH version AS (
    SELECT path, modification_time, clean_markdown_text, NULL AS change_id, false AS deleted FROM clean_docs
    UNION ALL SELECT path, modification_time, clean_markdown_text, change_id, deleted FROM doc_changes)
SELECT path, modification_time, clean_markdown_text, change_id FROM version
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modification_time DESC, change_id DESC NULLS LAST) = 1
    AND NOT deleted
"""

CHUNKS_WITH_WIDTH = """
SELECT id, path, chunk, len(embedding)::INT AS width FROM embedded_chunks WHERE embedding IS NOT NULL
"""

CHUNK_PREVIEWS = f"""
SELECT row_number() OVER (ORDER BY id) - 1 AS position, id, {file_name("path")} AS file_name,
       left(chunk, 150) || '...' AS preview, len(embedding)::INT AS width
FROM embedded_chunks QUALIFY position IN (0, 1, 2, 3, 4, 100)
"""

PATH_CATALOG = f"""
WITH document AS (
    SELECT replace(path, 'dbfs:', '') AS local_path, count(*) AS n_chunks, count(DISTINCT path) AS n_spellings
    FROM embedded_chunks GROUP BY ALL)
SELECT local_path, {file_name("local_path")} AS file_name, n_chunks, n_spellings,
       count(*) OVER (PARTITION BY file_name) AS n_same_name
FROM document
"""

STAGE_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT path) AS n_paths,
           count(*) FILTER (coalesce({payload_size}, 0) = 0) AS n_without_payload, count(*) = 0 AS is_empty
    FROM {stage}"""
    for stage, payload_size in {
        "landing_files": "octet_length(content)",
        "parsed_docs": "length(parsed_content)",
        "clean_docs": "length(clean_markdown_text)",
        "embedded_chunks": "len(embedding)",
    }.items()
)
