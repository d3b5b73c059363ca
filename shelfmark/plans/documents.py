"""Standalone document preprocessing stages, each writing to its own table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from shelfmark.functions.splitting import DOCUMENT_SPLITTER, RecursiveTextSplitter
from shelfmark.models.hosted import ChatModel, LayoutModel
from shelfmark.operators import chunking, cleaning, images, landing, layout
from shelfmark.session import checkpoint
from shelfmark.sources.files import IMAGE_FOLDER, read_files
from shelfmark.sources.filesystem import Location
from shelfmark.sources.tables import as_dataframe, overwrite_table

log = logging.getLogger(__name__)


def save_pages(spark: SparkSession, source: DataFrame | str, page_table: str) -> int:
    """Save the text of every page of every readable file and return the number of pages."""
    n_pages = overwrite_table(
        landing.file_pages(landing.parse_files(read_files(spark, source))), page_table
    )
    log.info("%d pages were saved to %s", n_pages, page_table)
    return n_pages


def save_layouts(
    spark: SparkSession,
    source: DataFrame | str,
    parsed_table: str,
    image_table: str,
    model: LayoutModel | None = None,
) -> int:
    """Save each file's layout as JSON and its page images keyed by ``image_uri``; return the number of files."""
    layouts_df = checkpoint(layout.parse_layout(read_files(spark, source), model))
    n_images = overwrite_table(layouts_df.select("path", inline("images")), image_table)
    n_files = overwrite_table(
        layouts_df.drop("images", "n_pages", "problem"), parsed_table
    )
    log.info("%d files and %d page images were saved", n_files, n_images)
    return n_files


def save_parsed_documents(
    spark: SparkSession,
    source: DataFrame | str,
    parsed_table: str = "docs_parsed",
    image_folder: str | None = None,
    model: LayoutModel | None = None,
    table_format: str | None = None,
) -> int:
    """Save each file's layout as JSON with an image reference for every page; return the number of files.

    Images are written to ``image_folder`` (by default ``parsed_images`` under the landing folder), which is
    excluded from ingestion. They are written first and never deleted, so an interrupted job cannot leave
    dangling image references. Files rejected by the model keep their row, with the reason in ``problem``.
    """
    if image_folder is None and not isinstance(source, str):
        raise ValueError("Files that come as a table need an image_folder.")
    image_folder = Location(
        spark, image_folder or f"{source}/{IMAGE_FOLDER}"
    ).qualified()
    files_df = read_files(spark, source, image_folder)
    layouts_df = checkpoint(
        layout.parse_layout(files_df, model, fall_back=False, image_folder=image_folder)
    )
    images.save_images(layouts_df.select(inline("images")), image_folder)
    return overwrite_table(layouts_df.drop("images"), parsed_table, table_format)


def save_markdown(
    spark: SparkSession,
    documents: DataFrame | str,
    clean_table: str,
    chat: ChatModel | None = None,
) -> int:
    """Save every parsed document as markdown and return the number of documents."""
    return overwrite_table(
        cleaning.clean_documents(as_dataframe(spark, documents), chat), clean_table
    )


def save_numbered_chunks(
    spark: SparkSession,
    documents: DataFrame | str,
    chunk_table: str = "docs_chunked",
    splitter: RecursiveTextSplitter = DOCUMENT_SPLITTER,
) -> int:
    """Save all chunks with sequential IDs and return the number of chunks."""
    n_chunks = overwrite_table(
        chunking.chunk_with_sequential_ids(
            as_dataframe(spark, documents), splitter=splitter
        ),
        chunk_table,
    )
    log.info("%d chunks were saved to %s", n_chunks, chunk_table)
    return n_chunks
