"""Resolve the latest version of each document, even when changes arrive out of order.

A version is a row of ``path, modification_time, change_id, deleted, clean_markdown_text``. The latest
timestamp takes precedence; on a tie a change supersedes the stored document, then the higher change id wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct, when

from shelfmark.functions.splitting import DOCUMENT_SPLITTER, RecursiveTextSplitter
from shelfmark.operators.chunking import TEXT_COLUMN, chunk

VERSION_COLUMNS = ("path", "modification_time", "change_id", "deleted", TEXT_COLUMN)


def version_order() -> Column:
    """Return a sort key that is greatest for the latest version; a null change id sorts first."""
    return struct("modification_time", "change_id")


def documents_to_versions(documents: DataFrame) -> DataFrame:
    """Convert the documents of a full build to baseline versions: not deleted and with a null change id."""
    defaults = {"change_id": lit(None).cast("bigint"), "deleted": lit(False)}
    return documents.withColumns(defaults).select(*VERSION_COLUMNS)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each path, with null text for deletions.

    Uses an aggregate rather than a window: each task emits one row per path, so a hot key with
    a third of all changes is reduced before the shuffle.
    """
    if TEXT_COLUMN in versions.columns:
        versions = versions.select(*VERSION_COLUMNS).withColumn(
            TEXT_COLUMN, when(~col("deleted"), col(TEXT_COLUMN))
        )
    latest_version = max_by(struct(*versions.drop("path").columns), version_order())
    return (
        versions.groupBy("path")
        .agg(latest_version.alias("winner"))
        .select("path", "winner.*")
    )


def filter_newer_versions(
    changes: DataFrame, stored: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return each path's latest change if newer than its single stored version, if any, with that version's ``extra_cols``."""
    stored_versions = stored.select(
        "path", version_order().alias("_stored"), *extra_cols
    )
    joined = get_latest_versions(changes).join(stored_versions, "path", "left")
    return joined.filter(
        col("_stored").isNull() | (version_order() > col("_stored"))
    ).drop("_stored")


def upsert_rows(
    target: DataFrame, updates: DataFrame, key_col: str, order_by: Column
) -> DataFrame:
    """Upsert into ``target``, replacing each updated key's rows with all its updates that have the highest ``order_by``.

    An update must not tie on ``order_by`` with a target row of the same key. Only the update keys are aggregated,
    so ``target`` isn't shuffled as long as Spark can broadcast them.
    """
    latest_per_key = updates.groupBy(key_col).agg(F.max(order_by).alias("_newest"))
    joined = target.unionByName(updates).join(latest_per_key, key_col, "left")
    return joined.filter(isnull("_newest") | (order_by == col("_newest"))).select(
        target.columns
    )


def diff_chunks(
    documents: DataFrame,
    changes: DataFrame,
    splitter: RecursiveTextSplitter = DOCUMENT_SPLITTER,
) -> DataFrame:
    """Label every distinct chunk of each changed path with an action: ``keep``, ``embed`` or ``drop``."""
    changed = filter_newer_versions(
        changes, documents_to_versions(documents), col(TEXT_COLUMN).alias("old_text")
    )
    unpivoted = changed.select(
        "path",
        expr(f"stack(2, false, old_text, true, {TEXT_COLUMN})").alias("is_new", "text"),
    )
    chunk_positions = (
        chunk(unpivoted, "text", splitter)
        .groupBy("path", "chunk")
        .agg(
            F.min(when(~col("is_new"), col("chunk_no"))).alias("old_chunk_no"),
            F.min(when(col("is_new"), col("chunk_no"))).alias("new_chunk_no"),
        )
    )
    action = (
        when(isnull("old_chunk_no"), "embed")
        .when(isnull("new_chunk_no"), "drop")
        .otherwise("keep")
    )
    return chunk_positions.select(
        "path", "chunk", action.alias("action"), "old_chunk_no", "new_chunk_no"
    )
