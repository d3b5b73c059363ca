"""Content-based file type detection and page text extraction for raw files."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    col,
    contains,
    is_valid_utf8,
    isnotnull,
    left,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sha2,
    split,
    startswith,
    substring_index,
    transform,
    when,
)

from shelfmark.functions.errors import is_instance_by_name
from shelfmark.functions.text import PAGE_BREAK, file_name, strip
from shelfmark.sources.pdf import PdfReader, UnreadablePdf, page_texts

PDF_MAGIC_BYTES = b"%PDF-"
READABLE_KINDS = ("pdf", "text")


def describe_paths(files: DataFrame) -> DataFrame:
    """Extract each file's folder, name and extension without reading its content."""
    name = file_name("path")
    return files.select(
        "path",
        left("path", length("path") - length(name) - 1).alias("folder"),
        name.alias("name"),
        when(name.contains("."), lower(substring_index(name, ".", -1))).alias(
            "extension"
        ),
        "length",
        "modification_time",
    )


def detect_file_kind(content: str = "content") -> Column:
    """Classify a file as ``gone``, ``empty``, ``pdf``, ``cut_pdf`` (truncated), ``text`` or ``unsupported``.

    Detection uses the content because file names are unreliable.
    """
    raw_bytes = col(content)
    text = raw_bytes.cast("string")
    return (
        when(raw_bytes.isNull(), "gone")
        .when(length(raw_bytes) == 0, "empty")
        .when(
            startswith(raw_bytes, lit(PDF_MAGIC_BYTES)),
            when(text.rlike(r"%%EOF\s*+\z"), "pdf").otherwise("cut_pdf"),
        )
        .when(~contains(raw_bytes, lit(b"\0")) & is_valid_utf8(text), "text")
        .otherwise("unsupported")
    )


def check_files(files: DataFrame) -> DataFrame:
    """Return each file's kind, size and SHA-256 checksum for change detection in later runs."""
    return files.withColumn("kind", detect_file_kind()).select(
        "path",
        "kind",
        col("kind").isin(*READABLE_KINDS).alias("readable"),
        length("content").cast("bigint").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    )


def parse_files(files: DataFrame, pdf_reader: PdfReader = page_texts) -> DataFrame:
    """Replace ``content`` with ``kind``, the trimmed ``pages`` and a ``problem`` for files that yield no pages.

    Only PDFs are sent to the Python UDF; text files are split on form feeds natively in Spark.
    """

    @arrow_udf("struct<pages:array<string>,problem:string>")
    def read_pdfs(contents: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"pages": pa.list_(pa.string()), "problem": pa.string()}
        )
        return pa.array(
            [_read_pdf(content, pdf_reader) for content in contents.to_pylist()],
            result_type,
        )

    kind = col("kind")
    parsed_files = files.withColumn("kind", detect_file_kind())
    parsed_files = parsed_files.withColumn(
        "pdf", read_pdfs.asNondeterministic()(when(kind == "pdf", col("content")))
    )
    text_pages = split(
        regexp_replace(col("content").cast("string"), "\\A\ufeff", ""), "\f"
    )
    pages = when(kind == "text", text_pages).otherwise(col("pdf.pages"))
    problem = when(kind.isin(*READABLE_KINDS), col("pdf.problem")).otherwise(kind)
    return parsed_files.withColumns(
        {"pages": transform(pages, strip), "problem": problem}
    ).drop("content", "pdf")


def parse_pdfs(files: DataFrame, pdf_reader: PdfReader = page_texts) -> DataFrame:
    """Apply ``parse_files`` only to files that start with the PDF magic bytes."""
    return parse_files(
        files.filter(startswith("content", lit(PDF_MAGIC_BYTES))), pdf_reader
    )


def _read_pdf(content: bytes | None, pdf_reader: PdfReader) -> dict:
    if content is None:
        return {"pages": []}
    try:
        pages = pdf_reader(content)
    except Exception as error:
        if not is_instance_by_name(error, UnreadablePdf):
            raise
        return {"pages": [], "problem": str(error)}
    return {"pages": pages, "problem": None if pages else "no pages"}


def file_pages(parsed_files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed files into one ``path, page_num, text`` row per page, including empty pages."""
    pages = parsed_files.select(
        "path", *passthrough_cols, posexplode_outer("pages").alias("place", "text")
    )
    return pages.filter(isnotnull("place")).selectExpr(
        "path", *passthrough_cols, "place + 1 AS page_num", "text"
    )


def unreadable_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files that yielded no pages, with the failure reason."""
    return parsed_files.filter(col("problem").isNotNull()).select(
        "path", "modification_time", "kind", "problem"
    )


def join_pages(pages: str = "pages") -> Column:
    """Concatenate a file's non-empty pages, separated by page break markers."""
    return array_join(array_remove(pages, ""), PAGE_BREAK)
