"""Data quality checks between stages. Each writes valid or invalid rows and returns the results for all rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.functions.vectors import DEFAULT_DIMENSION
from shelfmark.operators import cleaning, embedding, landing, parsed, requests
from shelfmark.session import checkpoint
from shelfmark.sources.files import read_files
from shelfmark.sources.tables import as_dataframe, overwrite_table

log = logging.getLogger(__name__)


def screen_files(
    spark: SparkSession,
    source: DataFrame | str,
    valid_table: str,
    quarantine_table: str,
) -> DataFrame:
    """Check the raw bytes of each file in a folder or file table to determine whether it can be parsed."""
    validated_df = landing.check_files(read_files(spark, source))
    return _write_valid_and_invalid(
        validated_df, col("readable"), quarantine_table, valid_table
    )


def screen_parsed(
    spark: SparkSession,
    documents: DataFrame | str,
    valid_table: str,
    quarantine_table: str,
) -> DataFrame:
    """Quarantine failed and incomplete parses with their raw JSON so they can be retried."""
    return _write_valid_and_invalid(
        parsed.validate_layouts(as_dataframe(spark, documents)),
        col("status") == "ok",
        quarantine_table,
        valid_table,
    )


def screen_markdown(
    spark: SparkSession, documents: DataFrame | str, retry_table: str
) -> DataFrame:
    """Write documents that need to be cleaned again to ``retry_table``."""
    return _write_valid_and_invalid(
        cleaning.check_markdown(as_dataframe(spark, documents)),
        col("status") == "ok",
        retry_table,
    )


def screen_vectors(
    spark: SparkSession,
    chunks: DataFrame | str,
    retry_table: str,
    width: int = DEFAULT_DIMENSION,
) -> DataFrame:
    """Write chunks that need re-embedding to ``retry_table``, with the failure reason."""
    validated_df = embedding.check_vectors(as_dataframe(spark, chunks), width)
    return _write_valid_and_invalid(
        validated_df,
        ~col("status").isin(*embedding.INVALID_VECTOR_STATUSES),
        retry_table,
    )


def screen_requests(
    spark: SparkSession,
    payloads: DataFrame | str,
    valid_table: str,
    quarantine_table: str,
) -> DataFrame:
    """Deduplicate requests and validate them against the agent's input schema."""
    validated_df = requests.validate_requests(
        requests.deduplicate_requests(as_dataframe(spark, payloads))
    )
    return _write_valid_and_invalid(
        validated_df, col("valid"), quarantine_table, valid_table
    )


def _write_valid_and_invalid(
    df: DataFrame, is_valid: Column, invalid_table: str, valid_table: str | None = None
) -> DataFrame:
    df = checkpoint(df)
    if valid_table:
        log.info(
            "%d rows passed into %s",
            overwrite_table(df.filter(is_valid), valid_table),
            valid_table,
        )
    log.info(
        "%d rows were set aside in %s",
        overwrite_table(df.filter(~is_valid), invalid_table),
        invalid_table,
    )
    return df
