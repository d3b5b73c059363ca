"""Parse, validate, summarize and render the JSON output of a layout parser.

Each document is parsed once, and its elements are processed as arrays within its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    countDistinct,
    create_map,
    exists,
    first,
    get,
    inline,
    inline_outer,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    when,
)

from shelfmark.functions.binding import bind
from shelfmark.functions.json_values import json_integer, json_string, with_json_object
from shelfmark.functions.text import (
    HEADING_PREFIXES,
    PAGE_BREAK,
    file_name,
    has_text,
    strip,
)
from shelfmark.session import checkpoint_with_metrics

# Leaf fields are variants so their JSON type can be checked; a cast would coerce "3" to 3.
PARSED_JSON_SCHEMA = """struct<
    document: struct<
        pages: array<struct<id: variant, image_uri: variant>>,
        elements: array<struct<type: variant, content: variant, page_id: variant>>>,
    error_status: array<variant>>"""

NO_DOCUMENTS_MESSAGE = (
    "No parsed documents found. Please check your input volume and parsing step."
)


def read_layout(documents: DataFrame) -> DataFrame:
    """Parse ``parsed_content`` into typed columns: ``is_object, has_document, n_errors, pages, elements``.

    Missing or mistyped arrays become empty, missing or mistyped fields become null, and the
    element type defaults to ``unknown``.
    """

    def parse_page(page: Column) -> Column:
        return struct(
            json_integer(page["id"]).alias("id"),
            json_string(page["image_uri"]).alias("image_uri"),
        )

    def parse_element(element: Column) -> Column:
        return struct(
            coalesce(json_string(element["type"]), lit("unknown")).alias("type"),
            json_string(element["content"]).alias("content"),
            json_integer(element["page_id"]).alias("page_id"),
        )

    def parse_layout(parsed: Column) -> Column:
        document = parsed["document"]
        return struct(
            parsed.isNotNull().alias("is_object"),
            document.isNotNull().alias("has_document"),
            coalesce(array_size(parsed["error_status"]), lit(0)).alias("n_errors"),
            coalesce(transform(document["pages"], parse_page), array()).alias("pages"),
            coalesce(transform(document["elements"], parse_element), array()).alias(
                "elements"
            ),
        )

    # The single-row generator blocks predicate pushdown, which would make later filters re-parse the JSON.
    parsed_df = with_json_object(
        documents, "_json", col("parsed_content"), PARSED_JSON_SCHEMA
    )
    return parsed_df.select(
        *documents.columns, inline_outer(transform(array("_json"), parse_layout))
    )


def summarize_layouts(documents: DataFrame) -> DataFrame:
    """Count each document's pages, elements and elements per type. Counts are null for invalid JSON."""

    def count_by_type(sorted_types: Column) -> Column:
        """Run-length encode the sorted types: each count is the distance to the start of the next run."""
        run_starts = F.filter(
            sequence(lit(0), size(sorted_types)),
            lambda i: ~get(sorted_types, i).eqNullSafe(get(sorted_types, i - 1)),
        )
        return bind(
            run_starts,
            lambda offsets: transform(
                F.filter(offsets, lambda offset: offset < size(sorted_types)),
                lambda offset, i: struct(
                    sorted_types[offset].alias("type"),
                    (offsets[i + 1] - offset).alias("n"),
                ),
            ),
        )

    is_object = col("is_object")
    return read_layout(documents).select(
        "path",
        file_name("path").alias("file_name"),
        when(is_object, size("pages")).alias("n_pages"),
        when(is_object, size("elements")).alias("n_elements"),
        when(is_object, bind(sort_array("elements.type"), count_by_type)).alias(
            "element_types"
        ),
    )


def validate_layouts(documents: DataFrame) -> DataFrame:
    """Add ``status`` (the first failed check, or ``ok``) and the parser's error count, ``n_errors``."""
    unmatched_page_ids = array_except("elements.page_id", array_compact("pages.id"))
    status = (
        when(col("parsed_content").isNull(), "missing")
        .when(~col("is_object"), "bad_json")
        .when(~col("has_document"), "no_document")
        .when(col("n_errors") > 0, "parser_error")
        .when(size("pages") == 0, "no_pages")
        .when(size("elements") == 0, "no_elements")
        .when(size(unmatched_page_ids) > 0, "stray_elements")
        .otherwise("ok")
    )
    n_errors = when(col("is_object"), col("n_errors"))
    return read_layout(documents).select(
        *documents.columns, status.alias("status"), n_errors.alias("n_errors")
    )


def flatten_elements(documents: DataFrame) -> DataFrame:
    """Return one row per element with its position, 1-based page number and page image URI."""

    def with_image_uris(page_ids: Column) -> Column:
        def get_image_uri(element: Column) -> Column:
            return get(
                "pages", (array_position(page_ids, element["page_id"]) - 1).cast("int")
            )["image_uri"]

        return transform(
            "elements",
            lambda element: element.withField("image_uri", get_image_uri(element)),
        )

    exploded = read_layout(documents).select(
        "path", posexplode(bind(col("pages.id"), with_image_uris))
    )
    page_num = try_add("col.page_id", lit(1)).try_cast("int")
    return exploded.select(
        "path",
        col("pos").alias("element_no"),
        "col.type",
        "col.content",
        page_num.alias("page_num"),
        "col.image_uri",
    )


def count_element_types(documents: DataFrame) -> DataFrame:
    """Return element, document and character counts per element type, with its share of all elements."""
    elements = read_layout(documents).select("path", inline("elements"))
    counts = elements.groupBy("type").agg(
        count("*").alias("n_elements"),
        countDistinct("path").alias("n_documents"),
        coalesce(F.sum(length("content")), lit(0)).alias("n_chars"),
    )
    counts, metrics = checkpoint_with_metrics(counts, n=F.sum("n_elements"))
    return counts.withColumn(
        "share", col("n_elements") / lit(metrics["n"]).cast("double")
    )


def markdown(elements: Column | str) -> Column:
    """Render ``type, content, page_id`` elements as Markdown, ordered by page and then by array position."""
    prefixes = create_map(
        *(lit(text) for pair in HEADING_PREFIXES.items() for text in pair)
    )

    def render_block(element: Column, position: Column) -> Column:
        text = concat_ws("", prefixes[element["type"]], strip(element["content"]))
        page = coalesce(element["page_id"], lit(0))
        return struct(page.alias("page"), position.alias("place"), text.alias("text"))

    def join_blocks(blocks: Column) -> Column:
        def prepend_separator(block: Column, i: Column) -> Column:
            sep = (
                when(i == 0, "")
                .when(get(blocks, i - 1)["page"] == block["page"], "\n\n")
                .otherwise(PAGE_BREAK)
            )
            return concat(sep, block["text"])

        return array_join(transform(blocks, prepend_separator), "")

    return bind(
        sort_array(
            transform(
                F.filter(elements, lambda x: has_text(x["content"])), render_block
            )
        ),
        join_blocks,
    )


def with_markdown(documents: DataFrame) -> DataFrame:
    """Add ``markdown``, which is empty for documents without text and null for invalid JSON."""
    rendered = when(col("is_object"), markdown("elements"))
    return read_layout(documents).select(*documents.columns, rendered.alias("markdown"))


def render_first_document(documents: DataFrame) -> DataFrame:
    """Return exactly one row: the Markdown of the first document by path that has text, or a message if none does."""
    with_text = read_layout(documents).filter(
        exists("elements", lambda element: has_text(element["content"]))
    )
    first_document = with_text.select("path", "elements").orderBy("path").limit(1)
    rendered = first_document.agg(
        first("path").alias("path"), first(markdown("elements")).alias("markdown")
    )
    return rendered.withColumn(
        "message", when(col("path").isNull(), NO_DOCUMENTS_MESSAGE)
    )
