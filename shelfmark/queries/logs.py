"""Queries on the agent's response event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import events
from shelfmark.session import create_scratch_database
from shelfmark.sources.tables import load, overwrite_table


def collect_done_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each response from the event log, with its completed items in order."""
    return events.rebuild_responses(load(spark, data_dir, "agent_events"))


def rebuild_streamed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each response's streamed text deltas and check whether they match the final answer."""
    return events.rebuild_streamed_text(load(spark, data_dir, "agent_events"))


def classify_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as ``sourced``, ``no_hits``, ``no_search``, ``unfinished`` or ``error``."""
    return events.classify_outcomes(load(spark, data_dir, "agent_events"))


def summarize_cited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate citation counts and scores for each file in the agent's search results."""
    return events.summarize_citations_by_file(load(spark, data_dir, "agent_events"))


def summarize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's requests, users, time range, tool calls and failures."""
    return events.summarize_sessions(
        load(spark, data_dir, "agent_requests"), load(spark, data_dir, "agent_events")
    )


def trace_agent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a trace table with one timed span per model or tool call, tagged with its session."""
    table = f"{create_scratch_database(spark)}.agent_traces"
    spans = events.build_trace_spans(
        load(spark, data_dir, "agent_requests"), load(spark, data_dir, "agent_events")
    )
    overwrite_table(spans, table)
    return spark.table(table)


def compute_response_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail response latency for each calling application."""
    return events.summarize_latency_by_caller(
        load(spark, data_dir, "agent_requests"), load(spark, data_dir, "agent_events")
    )
