"""Convert parsed documents to clean markdown and validate the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    ltrim,
    nullif,
    octet_length,
    replace,
    when,
)

from shelfmark.functions.prompts import cleaning_prompt
from shelfmark.functions.text import PAGE_MARKER, WHITESPACE, has_text
from shelfmark.models.fingerprint import model_name
from shelfmark.models.hosted import ChatModel
from shelfmark.operators.generation import call_model
from shelfmark.operators.parsed import with_markdown


def clean_documents(
    documents: DataFrame, chat_model: ChatModel | None = None
) -> DataFrame:
    """Replace ``parsed_content`` by ``clean_markdown_text``, and say in ``cleaned_by`` what wrote it.

    The chat model is asked only about documents that have text. Where there is no model, or its
    reply is refused, blank, JSON or code, the rule-based rendering stands.
    """
    rendered = with_markdown(documents).withColumn("cleaned_by", lit("rules"))
    if chat_model is not None:
        responses = call_model(
            rendered,
            when(col("markdown") != "", cleaning_prompt("parsed_content")),
            chat_model,
        )
        is_valid_reply = markdown_status(col("reply")) == "ok"
        column_updates = {
            "markdown": when(is_valid_reply, col("reply")).otherwise(col("markdown")),
            "cleaned_by": when(is_valid_reply, model_name(chat_model)).otherwise(
                col("cleaned_by")
            ),
        }
        rendered = responses.withColumns(column_updates).drop("reply", "error")
    return rendered.drop("parsed_content").withColumnRenamed(
        "markdown", "clean_markdown_text"
    )


def clean_without_fallback(
    documents: DataFrame, chat_model: ChatModel | None = None
) -> DataFrame:
    """Return ``path`` with the unvalidated reply, or an error in ``problem``. Uses rule-based rendering without a model."""
    if chat_model is None:
        responses = with_markdown(documents).withColumn(
            "reply", nullif("markdown", lit(""))
        )
        responses = responses.withColumn(
            "error", when(isnull("reply"), "the layout holds no text")
        )
    else:
        responses = call_model(
            documents.select("path", "parsed_content"),
            cleaning_prompt("parsed_content"),
            chat_model,
        )
    return responses.select(
        "path", col("reply").alias("clean_markdown_text"), col("error").alias("problem")
    )


def markdown_status(text: Column) -> Column:
    """Return the first matching status: missing, blank, json, code_block or ok."""
    return (
        when(text.isNull(), "missing")
        .when(~has_text(_strip_page_markers(text)), "blank")
        .when(ltrim(text, lit(WHITESPACE)).startswith("{"), "json")
        .when(text.contains("```"), "code_block")
        .otherwise("ok")
    )


def check_markdown(documents: DataFrame) -> DataFrame:
    """Return each document's markdown status, page marker count and length."""
    text = col("clean_markdown_text")
    marker_bytes = octet_length(text) - octet_length(_strip_page_markers(text))
    return documents.select(
        "path",
        markdown_status(text).alias("status"),
        (marker_bytes / len(PAGE_MARKER)).cast("int").alias("n_markers"),
        length(text).cast("bigint").alias("n_chars"),
    )


def _strip_page_markers(text: Column) -> Column:
    return replace(text, lit(PAGE_MARKER), lit(""))
