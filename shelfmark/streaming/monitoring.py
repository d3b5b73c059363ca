"""Monitoring tables built from the agent event log with streaming aggregations in update mode.

Each micro-batch writes the rows it changed, and readers select the latest row for each key. Late events
therefore update their rows like any other event, even if they arrive days late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.history import FUNCTION_CALL, FUNCTION_CALL_OUTPUT, ERROR
from shelfmark.functions.time import millis_between, utc_hour
from shelfmark.operators.events import is_completed_item
from shelfmark.sources.folders import BATCH_COLUMN, read_batches_with_names, write_batch
from shelfmark.streaming.feeds import read_feed, start

LATE_EVENT_THRESHOLD_MS = 10 * 60 * 1000

TOOL_CALL_KEY = ("request_id", "call_id")


def track_tool_calls(
    spark: SparkSession,
    feed: DataFrame | str,
    pair_folder: str,
    checkpoint_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the table read by ``read_tool_call_pairs``. Unmatched calls and outputs are kept in state.

    If several calls or outputs share an id, the lowest event id is used, so duplicates and order have no effect.
    """

    def first_event(item_type: str) -> Column:
        return F.min(
            when(
                is_completed_item("type", item_type),
                struct("event_id", "emitted_at", "item.name"),
            )
        )

    events_df = read_feed(spark, feed, "agent_events").withColumn(
        "call_id", col("item.call_id")
    )
    tool_events_df = events_df.filter(
        isnotnull("call_id")
        & (
            is_completed_item("type", FUNCTION_CALL)
            | is_completed_item("type", FUNCTION_CALL_OUTPUT)
        )
    )
    pairs_df = tool_events_df.groupBy(*TOOL_CALL_KEY).agg(
        first_event(FUNCTION_CALL).alias("call"),
        first_event(FUNCTION_CALL_OUTPUT).alias("output"),
    )
    status = (
        when(isnull("call"), "no_call")
        .when(isnull("output"), "no_output")
        .otherwise("paired")
    )
    tool_ms = millis_between("call.emitted_at", "output.emitted_at")
    summary_df = pairs_df.select(
        *TOOL_CALL_KEY, status.alias("status"), "call.name", tool_ms.alias("tool_ms")
    )
    return _write_updates(summary_df, pair_folder, checkpoint_folder, every)


def read_tool_call_pairs(spark: SparkSession, pair_folder: str) -> DataFrame:
    """Return the latest ``status``, ``name`` and ``tool_ms`` for each tool call."""
    return _newest(spark, pair_folder, *TOOL_CALL_KEY)


def track_traffic(
    spark: SparkSession,
    feed: DataFrame | str,
    hour_folder: str,
    checkpoint_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the table read by ``read_hourly_traffic``.

    Structured Streaming doesn't support exact distinct counts, so this deduplicates and then counts. Each event
    is expanded into two rows: one for the event itself and one marking its request as active in that hour.
    """
    is_event = col("is_event")
    metric_conditions = {
        "n_events": is_event,
        "n_requests": ~is_event,
        "n_tool_calls": is_event & is_completed_item("type", FUNCTION_CALL),
        "n_errors": is_event & (col("event_type") == ERROR),
        "n_late": is_event
        & (millis_between("emitted_at", "logged_at") > LATE_EVENT_THRESHOLD_MS),
    }
    events_df = read_feed(spark, feed, "agent_events").withColumn(
        "hour_start", utc_hour("emitted_at")
    )
    facts_df = events_df.select(
        "*",
        expr("stack(2, true, event_id, false, request_id)").alias(
            "is_event", "fact_id"
        ),
    )
    dedup_keys = ["hour_start", "is_event", "fact_id"]
    deduplicated_df = (
        facts_df.withColumns(metric_conditions)
        .select(*dedup_keys, *metric_conditions)
        .dropDuplicates(dedup_keys)
    )
    hourly_df = deduplicated_df.groupBy("hour_start").agg(
        *(count_if(name).alias(name) for name in metric_conditions)
    )
    return _write_updates(hourly_df, hour_folder, checkpoint_folder, every)


def read_hourly_traffic(spark: SparkSession, hour_folder: str) -> DataFrame:
    """Return the latest counts of events, requests, tool calls, errors and late events for each UTC hour."""
    return _newest(spark, hour_folder, "hour_start")


def _write_updates(
    aggregated_df: DataFrame, folder: str, checkpoint_folder: str, every: str | None
) -> StreamingQuery:
    return start(
        aggregated_df,
        lambda df, batch_name: write_batch(df, folder, batch_name),
        checkpoint_folder,
        every,
        "update",
    )


def _newest(spark: SparkSession, folder: str, *key: str) -> DataFrame:
    df = read_batches_with_names(spark, folder)
    latest_record = max_by(struct(*df.drop(*key, BATCH_COLUMN).columns), BATCH_COLUMN)
    return df.groupBy(*key).agg(latest_record.alias("newest")).select(*key, "newest.*")
