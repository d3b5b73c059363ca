"""Queries that split documents into pages and chunks and track changes to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, isnotnull, octet_length

from shelfmark.operators import catalog, changes, chunking
from shelfmark.operators.embedding import DOCUMENT_BATCH_SIZE, PAGE_BATCH_SIZE
from shelfmark.plans.documents import save_numbered_chunks
from shelfmark.plans.refresh import DocumentStore
from shelfmark.session import create_scratch_database, new_scratch_folder
from shelfmark.sources.tables import load, load_repartitioned, overwrite_table

PREVIEW_POSITIONS = (0, 1, 2, 3, 4, 100)


def split_markdown_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cleaned document into one row per non-empty page."""
    return chunking.split_pages(load(spark, data_dir, "clean_docs"))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents on pages, paragraphs, lines or words into chunks of up to 2000 characters (overlap up to 200)."""
    return chunking.chunk(
        load_repartitioned(spark, data_dir, "clean_docs").select(
            "path", chunking.TEXT_COLUMN
        )
    )


def locate_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its character offsets and pages, for citing and displaying sources."""
    return chunking.locate_chunks(
        load_repartitioned(spark, data_dir, "clean_docs").select(
            "path", chunking.TEXT_COLUMN
        )
    )


def chunk_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page into chunks of up to 1500 characters, preserving the page number."""
    return chunking.chunk_each_page(
        chunking.split_pages(load_repartitioned(spark, data_dir, "clean_docs"))
    )


def chunk_fixed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split plain text into overlapping 2000-character windows with their offsets."""
    return chunking.fixed_windows(
        load_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    )


def assign_chunk_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the chunk table with sequential, zero-based IDs that are independent of input partitioning."""
    table = f"{create_scratch_database(spark)}.docs_chunked"
    save_numbered_chunks(spark, load(spark, data_dir, "clean_docs"), table)
    return spark.table(table)


def chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and chunks per document and in total to help detect data loss."""
    return chunking.count_chunks(load_repartitioned(spark, data_dir, "clean_docs"))


def compare_chunk_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chunk sizes and embedding call counts for document-level and page-level chunking."""
    return chunking.compare_settings(
        {
            "document_2000_200": (
                chunk_documents(spark, data_dir),
                DOCUMENT_BATCH_SIZE,
            ),
            "page_1500_300": (chunk_pages(spark, data_dir), PAGE_BATCH_SIZE),
        }
    )


def get_current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the document store and return the current documents."""
    store = DocumentStore(spark, new_scratch_folder(spark, "documents"))
    store.rebuild(load(spark, data_dir, "clean_docs"))
    store.merge(load(spark, data_dir, "doc_changes"))
    return store.read()


def detect_chunk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the chunks of changed documents to determine which embeddings to compute, reuse or delete."""
    return changes.diff_chunks(
        load(spark, data_dir, "clean_docs"), load(spark, data_dir, "doc_changes")
    )


def evolve_chunk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the chunk table with a schema that adds a ``width`` column, then query it by name in SQL."""
    table = f"{create_scratch_database(spark)}.docs_chunked"
    chunks_df = load(spark, data_dir, "embedded_chunks")
    overwrite_table(chunks_df.drop("embedding"), table)
    evolved_df = chunks_df.filter(isnotnull("embedding")).withColumn(
        "width", F.size("embedding")
    )
    overwrite_table(evolved_df.drop("embedding"), table)
    return spark.sql(f"SELECT * FROM {table}")


def preview_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short previews of the first five stored chunks and the chunk at position 100."""
    return chunking.preview_chunks_at(
        load(spark, data_dir, "embedded_chunks"), PREVIEW_POSITIONS
    )


def build_source_path_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List indexed documents by normalized path and identify ambiguous file names."""
    return catalog.build_path_catalog(load(spark, data_dir, "embedded_chunks"))


def stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, documents and missing payloads for each build stage, and flag empty stages."""
    payload_sizes = {
        "landing_files": octet_length("content"),
        "parsed_docs": octet_length("parsed_content"),
        "clean_docs": octet_length(chunking.TEXT_COLUMN),
        "embedded_chunks": array_size("embedding"),
    }
    return catalog.stage_totals(
        {
            stage: (load(spark, data_dir, stage), size)
            for stage, size in payload_sizes.items()
        }
    )
