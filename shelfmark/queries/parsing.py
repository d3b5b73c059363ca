"""Queries on layout parser output and the markdown generated from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfmark.functions.prompts import cleaning_prompt
from shelfmark.models.hosted import HostedChat
from shelfmark.operators import parsed
from shelfmark.plans import documents, screening
from shelfmark.session import create_scratch_database
from shelfmark.sources.tables import load, load_repartitioned


def inspect_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each parsed document's pages and elements, with a breakdown by element type."""
    return parsed.summarize_layouts(load_repartitioned(spark, data_dir, "parsed_docs"))


def validate_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's parse status and quarantine failed parses for retry."""
    database = create_scratch_database(spark)
    parsed_docs = load_repartitioned(spark, data_dir, "parsed_docs")
    statuses = screening.screen_parsed(
        spark, parsed_docs, f"{database}.parsed_ok", f"{database}.parsed_quarantined"
    )
    return statuses.select("path", "status", "n_errors")


def flatten_parsed_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten parsed documents into one typed row per layout element."""
    return parsed.flatten_elements(load_repartitioned(spark, data_dir, "parsed_docs"))


def count_element_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count layout elements by type across the corpus."""
    return parsed.count_element_types(
        load_repartitioned(spark, data_dir, "parsed_docs")
    )


def render_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each parsed document as markdown with page markers, using fixed rules."""
    return parsed.with_markdown(
        load_repartitioned(spark, data_dir, "parsed_docs")
    ).select("path", "markdown")


def render_sample_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render one document to spot-check a parse run, or return a message if none is available."""
    return parsed.render_first_document(
        load_repartitioned(spark, data_dir, "parsed_docs")
    )


def build_cleaning_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's markdown cleaning prompt for a chat model and return it with its length."""
    prompts = load(spark, data_dir, "parsed_docs").select(
        "path", cleaning_prompt("parsed_content").alias("prompt")
    )
    return prompts.withColumn("n_chars", length("prompt").cast("bigint"))


def clean_markdown_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each document as markdown with the configured ``chat`` model, falling back to rules."""
    table = f"{create_scratch_database(spark)}.clean_docs"
    chat = HostedChat.configured(spark, "chat", max_tokens=None)
    documents.save_markdown(
        spark, load_repartitioned(spark, data_dir, "parsed_docs"), table, chat
    )
    return spark.table(table).select(
        "path", "modification_time", "clean_markdown_text", "cleaned_by"
    )


def validate_clean_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each cleaned document has text and no JSON or code blocks, and record failures for retry."""
    retry_table = f"{create_scratch_database(spark)}.clean_again"
    return screening.screen_markdown(
        spark, load(spark, data_dir, "clean_docs"), retry_table
    )
