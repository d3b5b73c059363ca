"""DuckDB reference SQL for the file queries."""

from shelfmark.queries.common_sql import file_name

LANDING_FILE_LIST = f"""
SELECT path, regexp_extract(path, '(?s)^(.*)/', 1) AS folder, {file_name("path")} AS name,
       CASE WHEN contains(name, '.') THEN lower(string_split(name, '.')[-1]) END AS extension,
       length, modification_time
FROM landing_files
"""

LANDING_FILE_TYPES = """
SELECT path,
       CASE WHEN octet_length(content) = 0 THEN 'empty'
            WHEN starts_with(hex(content), hex('%PDF-')) THEN
                CASE WHEN regexp_matches(hex(content), hex('%%EOF') || '(0[9A-D]|20)*$') THEN 'pdf' ELSE 'cut_pdf' END
            WHEN NOT contains(try(decode(content)), chr(0)) THEN 'text'
            ELSE 'unsupported' END AS kind,
       kind IN ('pdf', 'text') AS readable, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM landing_files
"""
