"""Queries that prepare requests for the tool-calling agent and run it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, transform

from shelfmark.functions import history
from shelfmark.operators import requests
from shelfmark.operators.agent_models import build_keyword_model
from shelfmark.operators.embedding import embed
from shelfmark.operators.index import VectorIndex
from shelfmark.operators.tools import (
    SEARCH_PARAMETERS,
    parse_arguments,
    make_search_tool,
)
from shelfmark.plans.screening import screen_requests
from shelfmark.plans.serve import serve_pending_calls, serve_questions, serve_requests
from shelfmark.queries.indexing import save_text_index
from shelfmark.session import checkpoint, create_scratch_database
from shelfmark.sources.tables import load, load_repartitioned


def validate_agent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any schema violations for each request and quarantine the invalid requests."""
    database = create_scratch_database(spark)
    requests_df = load(spark, data_dir, "agent_requests")
    validated_df = screen_requests(
        spark,
        requests_df,
        f"{database}.requests_valid",
        f"{database}.requests_quarantined",
    )
    return validated_df.select("request_id", "n_items", "problems", "valid")


def assemble_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend the system message to each request's history."""
    deduplicated_df = requests.deduplicate_requests(
        load(spark, data_dir, "agent_requests")
    )
    return deduplicated_df.select(
        "request_id", history.prepend_system_message("input").alias("messages")
    )


def next_agent_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the agent's next action (stop, run a tool or call the model) from each history's last item."""
    last_item = history.last_item("input")
    actions_df = load(spark, data_dir, "agent_requests").select(
        "request_id",
        last_item["role"].alias("last_role"),
        last_item["type"].alias("last_type"),
        history.next_action("input").alias("action"),
    )
    return actions_df.distinct()


def resolve_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's session ID and the field it came from."""
    sessions_df = load(spark, data_dir, "agent_requests").select(
        "request_id",
        requests.session_id().alias("session_id"),
        requests.session_id_source().alias("origin"),
    )
    return sessions_df.distinct()


def parse_tool_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each search call's arguments into typed columns with defaults, or report why the call is invalid."""
    calls_df = requests.extract_function_calls(load(spark, data_dir, "agent_requests"))
    parsed_df = parse_arguments(calls_df, history.SEARCH_TOOL, SEARCH_PARAMETERS)
    return parsed_df.select(
        "request_id", "item_no", "call_id", "status", *SEARCH_PARAMETERS
    )


def run_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all pending tool calls in one job and return their outputs."""
    search_tool = make_search_tool(
        VectorIndex.load(spark, save_text_index(spark, data_dir))
    )
    table = f"{create_scratch_database(spark)}.histories"
    results_df = serve_pending_calls(
        spark, [search_tool], load(spark, data_dir, "agent_requests"), table
    )
    return results_df.select("request_id", "call_id", "status", "output")


def agent_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent for up to ten steps and return the items it appends to each request's history."""
    requests_df = load(spark, data_dir, "agent_requests")
    table = f"{create_scratch_database(spark)}.responses"
    responses_df = serve_requests(
        spark, save_text_index(spark, data_dir), requests_df, table
    )

    def extract_type_and_text(item: Column) -> Column:
        return struct(item["type"].alias("type"), history.item_text(item).alias("text"))

    return responses_df.withColumn("output", transform("output", extract_type_and_text))


def run_agent_with_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent with tracing and return the saved spans for every request, model call and tool call."""
    requests_df = load(spark, data_dir, "agent_requests")
    database = create_scratch_database(spark)
    trace_table = f"{database}.traces"
    serve_requests(
        spark,
        save_text_index(spark, data_dir),
        requests_df,
        f"{database}.responses",
        trace_table=trace_table,
    )
    span_cols = ("span_type", "n_items", "output", "status", "started_at", "ended_at")
    return spark.table(trace_table).select(
        "request_id", "span_no", "session_id", *span_cols
    )


def agent_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent on each question with exact search, ending in the best chunk, a refusal or the step limit."""
    questions_df = load(spark, data_dir, "questions")
    table = f"{create_scratch_database(spark)}.agent_answers"
    chunks_df = checkpoint(
        embed(load_repartitioned(spark, data_dir, "embedded_chunks"), form="packed")
    )
    answers_df = serve_questions(
        spark,
        chunks_df,
        questions_df,
        table,
        model=build_keyword_model(quote_best_chunk=True),
    )
    return answers_df.select(
        "question_id", "outcome", "answer", "n_searches", "source_ids"
    )


def final_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last message of each stored conversation and whether it came from the assistant."""
    return requests.get_last_messages(load(spark, data_dir, "conversations"))
