"""Tracing spans for agent runs: one per request, model call and tool call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from shelfmark.functions import history

# Span types.
AGENT = "AGENT"
LLM = "LLM"
TOOL = "TOOL"


def runs_to_spans(runs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode the output of ``Agent.run`` into one row per span, keeping ``passthrough_columns``. Does not shuffle.

    Span 0 is the root span for the request, and the calls follow in order. ``n_items`` is the history length when
    a span starts. ``input`` is that history, or only the call for a tool span. ``output`` is the text of the item
    that the span added, or of the last item for the root span. Calls that were batched together share timestamps.
    """
    n_input_items = size("messages") - size("output")

    def build_span(
        span_type: Column,
        n_items: Column,
        item: Column,
        failed: Column,
        start: Column,
        end: Column,
    ) -> Column:
        input_start = when(span_type == TOOL, n_items).otherwise(1)
        return struct(
            span_type.alias("span_type"),
            n_items.alias("n_items"),
            F.slice("messages", input_start, n_items - input_start + 1).alias("input"),
            history.item_text(item).alias("output"),
            when(failed, "error").otherwise("ok").alias("status"),
            start.alias("started_at"),
            end.alias("ended_at"),
        )

    def build_step_span(step: Column, index: Column) -> Column:
        output_item = col("output")[index]
        return build_span(
            step["span_type"],
            n_input_items + index,
            output_item,
            step["failed"],
            step["started_at"],
            step["ended_at"],
        )

    last_item = history.last_item("output")
    root_span = build_span(
        lit(AGENT),
        n_input_items,
        last_item,
        lit(False),
        col("started_at"),
        col("ended_at"),
    )
    spans = posexplode(
        concat(array(root_span), transform("steps", build_step_span))
    ).alias("span_no", "span")
    return runs.select(*passthrough_columns, spans).select(
        *passthrough_columns, "span_no", "span.*"
    )
