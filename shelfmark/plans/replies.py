"""Batch inference job that sends a table of texts to a paid model and caches the replies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.operators.embedding import DOCUMENT_BATCH_SIZE
from shelfmark.operators.replies import CallReport, ReplyCache
from shelfmark.sources.tables import as_dataframe, overwrite_table


def save_replies(
    spark: SparkSession,
    texts: DataFrame | str,
    model: Callable,
    store: ReplyCache | str,
    table: str,
    text: str = "chunk",
    reply_type: str = "array<float>",
    batch_size: int | None = DOCUMENT_BATCH_SIZE,
) -> CallReport:
    """Overwrite ``table`` with the input rows, each text's ``reply`` or ``error``, and the billed run (``paid_in``).

    Only distinct texts with no cached reply are sent. The defaults suit an embedder; for a chat model,
    which takes one text at a time, pass ``reply_type="string"`` and ``batch_size=None``. An interrupted run
    leaves the table unchanged, and the next run resumes from the cached replies.
    """
    store = ReplyCache(store) if isinstance(store, str) else store
    replies_df, report = store.ask(
        as_dataframe(spark, texts), col(text), model, reply_type, batch_size
    )
    result_cols = {name: col("_call")[name] for name in ("reply", "error", "paid_in")}
    overwrite_table(replies_df.withColumns(result_cols).drop("_call"), table)
    return report
