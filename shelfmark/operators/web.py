"""Parse raw, possibly malformed HTML into typed text elements matching layout parser output."""

from __future__ import annotations

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    trim,
    zip_with,
)

# Maps each tag that starts an element to its element type.
ELEMENT_TYPES = {
    "title": "title",
    **{f"h{level}": "section_header" for level in range(1, 7)},
    "p": "text",
    "li": "text",
    "table": "table",
    "caption": "caption",
}

# Matches all markup in one left-to-right pass, so tag-like text in a script or attribute is never parsed
# as a tag. Group 2 captures a regular tag's name. Unclosed markup extends to the end of the input.
MARKUP_PATTERN = r"""(?isx) < (?:
    !--.*?(?:-->|\z)
  | (script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\z)
  | (/?[a-z][^\s/><]*+)(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?
  | [!?][^>]*+>?
)"""

# That pass normalizes every tag to "<!name>". A fragment spans from an element's opening "name>" to the
# next element; group 2 captures the content before its own closing tag.
ELEMENT_PATTERN = r"(?i)\A(\w+)>((?:[^<]++|<(?!!/\1>))*+)"
SPACING_TAG_PATTERN = r"(?i)<!/?(?:br|td|th)>"
ANY_TAG_PATTERN = r"<![^>]*+>"

# Matches any whitespace sequence other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"(?U)\s(?:\s++|(?<! ))"


def with_elements(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``elements``, an array of ``type, content`` structs in document order.

    An element ends at its closing tag, the start of the next element or the end of the input.
    This matches how browsers handle unclosed paragraphs, which are common.
    """

    @arrow_udf("array<string>")
    def decode_entities(text_arrays: pa.Array) -> pa.Array:
        texts = text_arrays.values
        escaped_mask = pc.fill_null(pc.match_substring(texts, "&"), False)
        decoded = pa.array(
            map(html.unescape, texts.filter(escaped_mask).to_pylist()), texts.type
        )
        return pa.ListArray.from_arrays(
            text_arrays.offsets, pc.replace_with_mask(texts, escaped_mask, decoded)
        )

    def extract_content(fragment: Column) -> Column:
        return regexp_replace(
            regexp_replace(
                regexp_extract(fragment, ELEMENT_PATTERN, 2), SPACING_TAG_PATTERN, " "
            ),
            ANY_TAG_PATTERN,
            "",
        )

    def build_element(fragment: Column, text: Column) -> Column:
        tag = lower(substring_index(fragment, ">", 1))
        return struct(
            type_by_tag[tag].alias("type"),
            trim(regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ")).alias(
                "content"
            ),
        )

    type_by_tag = create_map(
        *(lit(text) for pair in ELEMENT_TYPES.items() for text in pair)
    )
    normalized_html = regexp_replace(coalesce("html", lit("")), MARKUP_PATTERN, "<!$2>")
    fragments = F.filter(
        split(normalized_html, f"(?i)<!(?=(?:{'|'.join(ELEMENT_TYPES)})>)"),
        lambda _, i: i > 0,
    )
    fragments_df = pages.withColumn("_pieces", fragments).drop("html")
    decoded_df = fragments_df.withColumn(
        "_texts",
        decode_entities.asNondeterministic()(transform("_pieces", extract_content)),
    )
    elements = F.filter(
        zip_with("_pieces", "_texts", build_element),
        lambda element: element["content"] != "",
    )
    return decoded_df.withColumn("elements", elements).drop("_pieces", "_texts")


def explode_elements(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Return one row of ``element_no, type, content`` per non-empty element of each page."""
    exploded_df = with_elements(pages.select(key, "html")).select(
        key, posexplode_outer("elements")
    )
    return exploded_df.filter(col("pos").isNotNull()).select(
        key, col("pos").alias("element_no"), "col.type", "col.content"
    )
