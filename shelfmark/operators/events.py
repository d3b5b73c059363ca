"""Reports built from the agent's response event log.

Events may be delivered more than once. Each report selects only the columns it needs before
deduplicating. All except the rebuilt responses aggregate into fixed-size state, so a high-volume
caller or session is partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    when,
)

from shelfmark.functions.history import (
    FUNCTION_CALL,
    FUNCTION_CALL_OUTPUT,
    ERROR,
    ITEM_DONE,
    SEARCH_TOOL,
    TEXT_DELTA,
)
from shelfmark.functions.time import millis_between
from shelfmark.operators.requests import deduplicate_requests, session_id

# Matches a citation line in search output, capturing the score and the file name.
CITATION_PATTERN = r"(?s)\A\[Source [0-9]+\] \(Score: (-?[0-9]+\.[0-9]{4})\) - (.+)\z"

# Tracing groups events into buckets of this many sequence numbers so a very long response isn't a hot key.
EVENTS_PER_STRETCH = 4096

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def completed_item() -> Column:
    """Return ``item`` for item completion events, otherwise null."""
    return when(col("event_type") == ITEM_DONE, col("item"))


def is_completed_item(field: str, value: str) -> Column:
    """Check whether the event is a completed item whose ``field`` equals ``value``, using null-safe equality."""
    return (col("event_type") == ITEM_DONE) & col("item")[field].eqNullSafe(value)


def _event_order() -> Column:
    return struct("seq", "event_id")


def _collect_in_event_order(column: str) -> Column:
    """Collect a column's non-null values into an array ordered by ``seq``, then ``event_id``."""
    return sort_array(
        collect_list(when(isnotnull(column), struct("seq", "event_id", column)))
    )[column]


def rebuild_responses(events: DataFrame) -> DataFrame:
    """Return each request's event count and its completed items in event order."""
    deduplicated = events.select(
        "event_id", "request_id", "seq", completed_item().alias("done")
    ).distinct()
    return deduplicated.groupBy("request_id").agg(
        count("*").alias("n_events"), _collect_in_event_order("done").alias("output")
    )


def rebuild_streamed_text(events: DataFrame) -> DataFrame:
    """Concatenate each request's text deltas and report whether the result matches its final answer."""
    deduplicated = events.select(
        "event_id",
        "request_id",
        "seq",
        when(col("event_type") == TEXT_DELTA, col("delta")).alias("piece"),
        when(is_completed_item("role", "assistant"), col("item.content")).alias(
            "finished"
        ),
    ).distinct()
    responses = deduplicated.groupBy("request_id").agg(
        count("piece").alias("n_deltas"),
        array_join(_collect_in_event_order("piece"), "").alias("streamed_text"),
        max_by("finished", when(isnotnull("finished"), _event_order())).alias("answer"),
    )
    status = (
        when(isnull("answer"), "unfinished")
        .when(col("streamed_text") == col("answer"), "complete")
        .when(col("n_deltas") == 0, "not_streamed")
        .otherwise("differs")
    )
    return responses.select(
        "request_id", "n_deltas", "streamed_text", status.alias("status")
    )


def classify_outcomes(events: DataFrame) -> DataFrame:
    """Classify each response as error, unfinished, sourced, no_hits or no_search."""
    deduplicated = events.select(
        "event_id",
        "request_id",
        "seq",
        (col("event_type") == ERROR).alias("failed"),
        (
            is_completed_item("type", FUNCTION_CALL)
            & is_completed_item("name", SEARCH_TOOL)
        ).alias("searched"),
        (
            is_completed_item("type", FUNCTION_CALL_OUTPUT)
            & col("item.output").startswith("\n[Source ")
        ).alias("sourced"),
        is_completed_item("role", "assistant").alias("spoke"),
        when(is_completed_item("role", "assistant"), col("item.content")).alias(
            "content"
        ),
    ).distinct()
    responses = deduplicated.groupBy("request_id").agg(
        count_if("searched").alias("n_searches"),
        max_by("content", when(col("spoke"), _event_order())).alias("answer"),
        bool_or("failed").alias("failed"),
        bool_or("sourced").alias("sourced"),
    )
    outcome = (
        when(col("failed"), "error")
        .when(isnull("answer"), "unfinished")
        .when(col("sourced"), "sourced")
        .when(col("n_searches") > 0, "no_hits")
        .otherwise("no_search")
    )
    return responses.select(
        "request_id", "n_searches", "answer", outcome.alias("outcome")
    )


def summarize_citations_by_file(events: DataFrame) -> DataFrame:
    """Aggregate citation counts, request counts and scores for each file cited in search output."""
    citation_lines = F.filter(
        split("item.output", "\n"), lambda line: line.rlike(CITATION_PATTERN)
    )
    citations = (
        events.filter(is_completed_item("type", FUNCTION_CALL_OUTPUT))
        .select("event_id", "request_id", posexplode(citation_lines))
        .distinct()
    )
    score = regexp_extract("col", CITATION_PATTERN, 1).cast("double")
    return citations.groupBy(
        regexp_extract("col", CITATION_PATTERN, 2).alias("file_name")
    ).agg(
        count("*").alias("n_citations"),
        countDistinct("request_id").alias("n_requests"),
        avg(score).alias("mean_score"),
        F.max(score).alias("best_score"),
    )


def summarize_sessions(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize each session's requests, users, time range, tool calls, failures and unanswered requests."""
    session_requests = requests.select(
        "request_id", session_id().alias("session_id"), "context.user_id", "received_at"
    )
    responses = events.groupBy("request_id").agg(
        countDistinct(
            when(is_completed_item("type", FUNCTION_CALL), col("event_id"))
        ).alias("n_calls"),
        bool_or(col("event_type") == ERROR).alias("failed"),
    )
    request_stats = (
        session_requests.filter(isnotnull("session_id"))
        .distinct()
        .join(responses, "request_id", "left")
    )
    return request_stats.groupBy("session_id").agg(
        count("*").alias("n_requests"),
        countDistinct("user_id").alias("n_users"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        coalesce(F.sum("n_calls"), lit(0)).alias("n_tool_calls"),
        count_if("failed").alias("n_failed"),
        count_if(isnull("n_calls")).alias("n_silent"),
    )


def build_trace_spans(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Build one timed trace span per model call or tool call, tagged with the request's session id.

    A span ends at a completed item or an error, and otherwise stays open. The first span starts when the
    request was received, and each later span starts when the previous one ended.
    """
    event_type = col("event_type")
    item_type = col("item.type").alias("item")
    deduplicated = events.select(
        "request_id", "seq", "event_id", event_type, "emitted_at", item_type
    ).distinct()
    spans = (
        _with_span_numbers(deduplicated)
        .groupBy("request_id", "span_no")
        .agg(
            max_by(struct(event_type, "emitted_at", "item"), _event_order()).alias(
                "last"
            ),
            min_by("emitted_at", when(event_type == TEXT_DELTA, _event_order())).alias(
                "first_token_at"
            ),
        )
    )
    next_span_key = struct("request_id", (col("span_no") + 1).alias("span_no"))
    previous_spans = spans.select(
        next_span_key.alias("span"), col("last").alias("before")
    )
    spans = spans.withColumn("span", struct("request_id", "span_no")).join(
        previous_spans, "span", "left"
    )
    unique_requests = deduplicate_requests(
        requests.select("request_id", session_id().alias("session_id"), "received_at")
    )

    is_ok = col("last.event_type") == ITEM_DONE
    started_at = coalesce("before.emitted_at", "received_at")
    is_tool = when(is_ok, col("last.item") == FUNCTION_CALL_OUTPUT).otherwise(
        col("before.item") == FUNCTION_CALL
    )
    return spans.join(unique_requests, "request_id", "left").select(
        "request_id",
        "span_no",
        "session_id",
        when(is_tool, "TOOL").otherwise("LLM").alias("span_type"),
        when(is_ok, "ok")
        .when(col("last.event_type") == ERROR, "error")
        .otherwise("open")
        .alias("status"),
        started_at.alias("started_at"),
        col("last.emitted_at").alias("ended_at"),
        millis_between(started_at, "last.emitted_at").alias("duration_ms"),
        millis_between(started_at, "first_token_at").alias("first_token_ms"),
    )


def _with_span_numbers(events: DataFrame) -> DataFrame:
    """Add ``span_no``, the count of earlier span-ending events in the request. Null request ids form one group."""
    # Use a struct as the join key so rows still match when ``request_id`` or ``seq`` is null.
    bucket_key = struct(
        "request_id", floor(col("seq") / EVENTS_PER_STRETCH).alias("number")
    )
    events = events.withColumn("stretch", bucket_key)
    n_span_ends = count_if(col("event_type").isin(ITEM_DONE, ERROR))
    request_window = Window.partitionBy("stretch.request_id").orderBy("stretch.number")
    offset = (F.sum("n_ends").over(request_window) - col("n_ends")).alias("offset")
    offsets = (
        events.groupBy("stretch")
        .agg(n_span_ends.alias("n_ends"))
        .select("stretch", offset)
    )
    preceding_window = (
        Window.partitionBy("stretch")
        .orderBy("seq", "event_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return events.join(offsets, "stretch").withColumn(
        "span_no", (col("offset") + n_span_ends.over(preceding_window)).cast("int")
    )


def summarize_latency_by_caller(
    requests: DataFrame, events: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute per-caller quantiles of request-to-last-answer latency, with relative rank error at most ``1 / accuracy``."""
    answers = (
        events.filter(is_completed_item("role", "assistant"))
        .groupBy("request_id")
        .agg(max_by(struct("caller", "emitted_at"), _event_order()).alias("answer"))
    )
    answered_requests = answers.join(
        requests.groupBy("request_id").agg(F.min("received_at").alias("received_at")),
        "request_id",
    )
    latency = millis_between("received_at", "answer.emitted_at")
    summary = answered_requests.groupBy(
        coalesce("answer.caller", lit("unknown")).alias("caller")
    ).agg(
        count("*").alias("n_responses"),
        percentile_approx(latency, list(LATENCY_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
        F.max(latency).alias("max_ms"),
    )
    quantiles = (
        col("quantiles")[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)
    )
    return summary.select("caller", "n_responses", *quantiles, "max_ms")
