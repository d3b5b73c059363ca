"""DuckDB reference SQL for the parsing and cleaning queries."""

from shelfmark.functions.prompts import CLEANING_PROMPT
from shelfmark.queries.common_sql import file_name, string_literal, strip_whitespace


def _json_array(value: str, field: str) -> str:
    return f"CASE WHEN json_type({value}, '$.{field}') = 'ARRAY' THEN json_extract({value}, '$.{field}[*]') ELSE [] END"


def _json_string(value: str, field: str) -> str:
    return f"CASE WHEN json_type({value}, '$.{field}') = 'VARCHAR' THEN json_extract_string({value}, '$.{field}') END"


def _json_integer(value: str, field: str) -> str:
    json_args = f"{value}, '$.{field}'"
    return f"CASE WHEN json_type({json_args}) LIKE '%BIGINT' THEN json_extract({json_args})::BIGINT END"


LAYOUT_CTES = f"""
document AS (
    SELECT path, parsed_content,
           CASE WHEN json_type(try_cast(parsed_content AS JSON)) = 'OBJECT' THEN parsed_content::JSON END AS parsed,
           {_json_array("parsed", "document.pages")} AS pages,
           {_json_array("parsed", "document.elements")} AS elements,
           {_json_array("parsed", "error_status")} AS errors
    FROM parsed_docs),
page AS (
    SELECT path, place, {_json_integer("entry", "id")} AS page_id, {_json_string("entry", "image_uri")} AS image_uri
    FROM (SELECT path, unnest(pages) AS entry, generate_subscripts(pages, 1) AS place FROM document)),
element AS (
    SELECT path, (place - 1)::INT AS element_no, coalesce({_json_string("entry", "type")}, 'unknown') AS type,
           {_json_string("entry", "content")} AS content, {_json_integer("entry", "page_id")} AS page_id
    FROM (SELECT path, unnest(elements) AS entry, generate_subscripts(elements, 1) AS place FROM document))"""

PARSED_DOCUMENT_SUMMARIES = f"""
WITH {LAYOUT_CTES},
types AS (
    SELECT path, list({{'type': type, 'n': n}} ORDER BY type) AS counts
    FROM (SELECT path, type, count(*)::INT AS n FROM element GROUP BY ALL) GROUP BY path)
SELECT path, {file_name("path")} AS file_name,
       CASE WHEN parsed IS NOT NULL THEN len(pages)::INT END AS n_pages,
       CASE WHEN parsed IS NOT NULL THEN len(elements)::INT END AS n_elements,
       CASE WHEN parsed IS NOT NULL THEN coalesce(counts, []) END AS element_types
FROM document LEFT JOIN types USING (path)
"""

PARSE_STATUSES = f"""
WITH {LAYOUT_CTES}
SELECT path,
       CASE WHEN parsed_content IS NULL THEN 'missing'
            WHEN parsed IS NULL THEN 'bad_json'
            WHEN json_type(parsed, '$.document') IS DISTINCT FROM 'OBJECT' THEN 'no_document'
            WHEN len(errors) > 0 THEN 'parser_error'
            WHEN len(pages) = 0 THEN 'no_pages'
            WHEN len(elements) = 0 THEN 'no_elements'
            WHEN path IN (SELECT path FROM element ANTI JOIN page USING (path, page_id)) THEN 'stray_elements'
            ELSE 'ok' END AS status,
       CASE WHEN parsed IS NOT NULL THEN len(errors)::INT END AS n_errors
FROM document
"""

PARSED_ELEMENTS = f"""
WITH {LAYOUT_CTES}
SELECT path, element_no, type, content, (page_id + 1)::INT AS page_num, image_uri
FROM element LEFT JOIN (SELECT DISTINCT ON (path, page_id) * FROM page ORDER BY place) USING (path, page_id)
"""

ELEMENT_TYPE_COUNTS = f"""
WITH {LAYOUT_CTES}
SELECT type, count(*) AS n_elements, count(DISTINCT path) AS n_documents,
       coalesce(sum(length(content)), 0)::BIGINT AS n_chars, count(*) / sum(count(*)) OVER () AS share
FROM element GROUP BY type
"""

RENDERED_MARKDOWN = rf"""
WITH {LAYOUT_CTES},
rendered_page AS (
    SELECT path, coalesce(page_id, 0) AS position,
           string_agg(CASE type WHEN 'title' THEN '# ' WHEN 'section_header' THEN '## ' ELSE '' END
                      || {strip_whitespace("content")}, E'\n\n' ORDER BY element_no) AS text
    FROM element WHERE {strip_whitespace("content")} <> '' GROUP BY ALL),
rendered AS (
    SELECT path, string_agg(text, E'\n== page ==\n' ORDER BY position) AS text FROM rendered_page GROUP BY path)
SELECT path, CASE WHEN parsed IS NOT NULL THEN coalesce(text, '') END AS markdown
FROM document LEFT JOIN rendered USING (path)
"""

CLEANING_PROMPTS = f"""
SELECT path, {string_literal(CLEANING_PROMPT)} || parsed_content AS prompt, length(prompt) AS n_chars FROM parsed_docs
"""

MARKDOWN_STATUSES = f"""
SELECT path,
       CASE WHEN text IS NULL THEN 'missing'
            WHEN {strip_whitespace("replace(text, '== page ==', '')")} = '' THEN 'blank'
            WHEN starts_with({strip_whitespace("text")}, '{{') THEN 'json'
            WHEN contains(text, '```') THEN 'code_block'
            ELSE 'ok' END AS status,
       (len(string_split(text, '== page ==')) - 1)::INT AS n_markers, length(text) AS n_chars
FROM (SELECT path, clean_markdown_text AS text FROM clean_docs)
"""
