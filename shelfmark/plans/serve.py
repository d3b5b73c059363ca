"""Batch jobs that run the agent and its tools over tables of requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, count

from shelfmark.functions.history import RUN_TOOL, last_item, next_action
from shelfmark.models.hashing import Embedder
from shelfmark.models.hosted import HostedChat
from shelfmark.operators.agent import MAX_STEPS, RESPONSE_COLUMNS, Agent
from shelfmark.operators.agent_models import (
    AgentModel,
    build_chat_model,
    build_keyword_model,
)
from shelfmark.operators.index import DEFAULT_PROBES, VectorIndex
from shelfmark.operators.requests import deduplicate_requests
from shelfmark.operators.retrieval import Questions, to_questions_df
from shelfmark.operators.tools import Tool, ToolExecutor, output_item, make_search_tool
from shelfmark.operators.tracing import runs_to_spans
from shelfmark.session import checkpoint_with_metrics
from shelfmark.sources.tables import as_dataframe, overwrite_table


def open_agent(
    spark: SparkSession,
    corpus: DataFrame | str,
    max_steps: int = MAX_STEPS,
    model: AgentModel | HostedChat | None = None,
    extra_tools: Sequence[Tool] = (),
    embedder: Embedder | None = None,
    n_probes: int | None = DEFAULT_PROBES,
) -> Agent:
    """Create an agent that searches ``corpus``: an index folder (loaded once for all runs) or embedded chunks.

    ``model`` defaults to the built-in keyword model. An extra tool with the same name as the search
    tool overrides it. An index that was not built with ``embedder`` is rejected.
    """
    search_tool = make_search_tool(
        VectorIndex.load(spark, corpus) if isinstance(corpus, str) else corpus,
        embedder,
        n_probes,
    )
    tools = list({tool.name: tool for tool in (search_tool, *extra_tools)}.values())
    if isinstance(model, HostedChat):
        model = build_chat_model(model, tools)
    return Agent(tools, model or build_keyword_model(), max_steps)


def serve_requests(
    spark: SparkSession,
    index_folder: str,
    requests: DataFrame | str,
    response_table: str,
    max_steps: int = MAX_STEPS,
    trace_table: str | None = None,
    **agent_options,
) -> DataFrame:
    """Run the agent on each distinct request; save and return the responses. See ``open_agent`` for options.

    If ``trace_table`` is set, write a timed span to it for every request, model call and tool call.
    """
    agent = open_agent(spark, index_folder, max_steps, **agent_options)
    runs_df = agent.serve(deduplicate_requests(as_dataframe(spark, requests)))
    overwrite_table(runs_df.select(*RESPONSE_COLUMNS), response_table)
    if trace_table:
        overwrite_table(runs_to_spans(runs_df, "request_id", "session_id"), trace_table)
    return spark.table(response_table)


def serve_questions(
    spark: SparkSession,
    corpus: DataFrame | str,
    questions: Questions,
    answer_table: str,
    **agent_options,
) -> DataFrame:
    """Run the agent on each question; save and return the answers with their message histories."""
    questions_df = to_questions_df(spark, questions).select("question_id", "question")
    overwrite_table(
        open_agent(spark, corpus, **agent_options).answer(questions_df), answer_table
    )
    return spark.table(answer_table)


def serve_pending_calls(
    spark: SparkSession,
    tools: Sequence[Tool],
    requests: DataFrame | str,
    history_table: str,
) -> DataFrame:
    """Execute each request's pending tool call; save and return the histories with the outputs appended."""
    pending_df = deduplicate_requests(
        as_dataframe(spark, requests).filter(next_action("input") == RUN_TOOL)
    )
    pending_df, metrics = checkpoint_with_metrics(pending_df, n_calls=count("*"))
    call, result = last_item("input"), col("result")
    with ToolExecutor(tools) as tool_executor:
        results_df = tool_executor.with_results(pending_df, call, metrics["n_calls"])
    result_cols = {
        "call_id": call["call_id"],
        "status": result["status"],
        "output": result["output"],
        "input": concat("input", array(output_item(call, result))),
    }
    overwrite_table(results_df.withColumns(result_cols).drop("result"), history_table)
    return spark.table(history_table)
