"""Parse raw files into pages of typed layout elements, in the JSON schema that the cleaning step expects."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    flatten,
    format_string,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sha2,
    size,
    split,
    startswith,
    struct,
    to_json,
    transform,
    when,
)

from shelfmark.functions.text import has_text, strip
from shelfmark.models.fingerprint import model_name
from shelfmark.models.hosted import MEDIA_TYPES, LayoutModel
from shelfmark.operators.generation import call_model
from shelfmark.operators.images import build_image_uri
from shelfmark.operators.landing import parse_files

PAGES_SCHEMA = (
    "array<struct<elements:array<struct<type:string,content:string>>,image:binary>>"
)
FORMAT_VERSION = "2.0"

# Matches a single short line with no trailing sentence punctuation.
HEADING_PATTERN = r"\A[^\n]{0,79}[^\n.!?:;,]\z"


def parse_layout(
    files: DataFrame,
    model: LayoutModel | None = None,
    fall_back: bool = True,
    image_folder: str | None = None,
) -> DataFrame:
    """Replace ``content`` with ``parsed_content`` (JSON), ``parsed_by``, ``n_pages``, ``problem`` and ``images``.

    All files are sent to the model, or only PDFs and images if its ``reads_text_files`` is false. A rule-based
    parser reads the text layer of the remaining files and, with ``fall_back``, of those the model rejects.
    Scans parsed by rules have an error and no text. A page's ``image_uri`` points to its image in ``image_folder``
    or, if no folder is given, to the file path and page number.
    """
    raw_bytes = col("_raw")
    image_signatures = (
        signature
        for signature, media_type in MEDIA_TYPES.items()
        if media_type.startswith("image/")
    )
    is_image = reduce(
        or_, (startswith(raw_bytes, lit(signature)) for signature in image_signatures)
    )
    image_pages = array(struct(array().alias("elements"), raw_bytes.alias("image")))
    parsed_files = parse_files(files.withColumn("_raw", col("content"))).withColumns(
        {
            "pages": when(is_image, image_pages.cast(PAGES_SCHEMA)).otherwise(
                transform("pages", _parse_page_by_rules).cast(PAGES_SCHEMA)
            ),
            "problem": when(is_image, "an image needs a vision model").otherwise(
                col("problem")
            ),
            "parsed_by": lit("rules"),
        }
    )
    if model is not None:
        has_reply = col("reply").isNotNull()
        should_call_model = (
            is_image
            | (col("kind") == "pdf")
            | lit(getattr(model, "reads_text_files", True))
        )
        fallback_pages = when(isnull("error") | lit(fall_back), col("pages"))
        parsed_files = call_model(
            parsed_files, when(should_call_model, raw_bytes), model, PAGES_SCHEMA
        ).withColumns(
            {
                "pages": coalesce("reply", fallback_pages, array()),
                "problem": when(~has_reply, coalesce("error", "problem")),
                "parsed_by": when(has_reply, model_name(model)).otherwise(
                    col("parsed_by")
                ),
            }
        )

    def add_image_uri(page: Column, page_id: Column) -> Column:
        page_uri = when(
            page["image"].isNotNull(), format_string("%s#page=%d", "path", page_id + 1)
        )
        return page.withField(
            "image_uri",
            build_image_uri(image_folder, page["image"]) if image_folder else page_uri,
        )

    images = transform(
        "pages",
        lambda page: struct(
            *(page[name].alias(name) for name in ("image_uri", "image"))
        ),
    )
    return parsed_files.withColumn("pages", transform("pages", add_image_uri)).select(
        "path",
        "modification_time",
        "length",
        _layout_to_json().alias("parsed_content"),
        "parsed_by",
        size("pages").alias("n_pages"),
        "problem",
        F.filter(images, lambda page_image: page_image["image"].isNotNull()).alias(
            "images"
        ),
    )


def _parse_page_by_rules(text: Column, page_id: Column) -> Column:
    def build_element(paragraph: Column, position: Column) -> Column:
        is_heading = paragraph.rlike(HEADING_PATTERN)
        element_type = (
            when(paragraph.startswith("|"), "table")
            .when(paragraph.rlike(r"(?i)\Apage \d+\z"), "page_footer")
            .when(is_heading & (page_id == 0) & (position == 0), "title")
            .when(is_heading, "section_header")
            .otherwise("text")
        )
        return struct(
            element_type.alias("type"),
            regexp_replace(paragraph, r"\A#+ ", "").alias("content"),
        )

    paragraphs = transform(F.filter(split(text, r"\n\s*\n"), has_text), strip)
    return struct(
        transform(paragraphs, build_element).alias("elements"), lit(None).alias("image")
    )


def _layout_to_json() -> Column:
    def get_page_elements(page: Column, page_id: Column) -> Column:
        return transform(
            coalesce(page["elements"], array()),
            lambda element: element.withField("page_id", page_id),
        )

    def build_page_metadata(page: Column, page_id: Column) -> Column:
        return struct(page_id.alias("id"), page["image_uri"].alias("image_uri"))

    document = struct(
        transform("pages", build_page_metadata).alias("pages"),
        transform(
            flatten(transform("pages", get_page_elements)),
            lambda element, i: element.withField("id", i),
        ).alias("elements"),
    )
    errors = array_compact(
        array(when(isnotnull("problem"), struct(col("problem").alias("error_message"))))
    )
    metadata = struct(
        sha2("_raw", 256).alias("id"), lit(FORMAT_VERSION).alias("version")
    )
    return to_json(
        struct(
            document.alias("document"),
            errors.alias("error_status"),
            metadata.alias("metadata"),
        )
    )
