"""Models that select an agent's next action: a built-in keyword rule or a hosted chat model."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    md5,
    size,
    struct,
    to_json,
    when,
)

from shelfmark.functions import history
from shelfmark.functions.binding import bind
from shelfmark.functions.prompts import AGENT_REFUSAL
from shelfmark.functions.text import tokens
from shelfmark.models.hosted import HostedChat, HostedToolCallingModel
from shelfmark.operators.generation import with_model_call
from shelfmark.operators.tools import ERROR_PREFIX, Tool
from shelfmark.schemas import ITEM_SCHEMA, SOURCES_SCHEMA

# Per-request state passed to a model: the message history, its initial length and the latest search results.
# ``queued`` holds the items from the model's last reply that have not been appended to the history yet.
RUN_FIELDS = {
    "messages": f"array<{ITEM_SCHEMA}>",
    "n_given": "int",
    "sources": SOURCES_SCHEMA,
    "queued": f"array<{ITEM_SCHEMA}>",
}

# Prefix of the search output when there is at least one result.
SOURCE_MARKER = "\n[Source"


@dataclass(frozen=True)
class AgentModel:
    """An agent model, whose ``reply`` maps a run to its next items: one or more tool calls, or a message.

    The run is null for rows that need no reply. A model that calls an external service does so in ``ask``, which
    takes the DataFrame and the run column, and adds a ``_call`` column for ``reply`` to read.
    """

    reply: Callable[[Column], Column]
    ask: Callable[[DataFrame, Column], DataFrame] | None = None


def get_added_items(run: Column) -> Column:
    """Return the items appended to the history since the run started."""
    return F.slice(run["messages"], run["n_given"] + 1, size(run["messages"]))


def build_keyword_model(quote_best_chunk: bool = False) -> AgentModel:
    """Build a rule-based model that searches for the question's tokens, dropping a leading token on each retry.

    It answers with the first search output that has results, or with only the top chunk if
    ``quote_best_chunk`` is set, and refuses when no tokens remain.
    """

    def reply(run: Column) -> Column:
        last_output = history.last_item(run["messages"])["output"]
        answer_text = (
            coalesce(get(run["sources"], 0)["chunk"], last_output)
            if quote_best_chunk
            else last_output
        )
        search_or_refuse = coalesce(
            _build_next_search(run), history.assistant_message(AGENT_REFUSAL)
        )
        answer = when(
            last_output.startswith(SOURCE_MARKER),
            history.assistant_message(answer_text),
        )
        return array(answer.otherwise(search_or_refuse))

    return AgentModel(reply)


def _build_next_search(run: Column) -> Column:
    n_calls = size(history.get_function_calls(get_added_items(run)))
    # Hash all previous call ids so the new id differs from them and is deterministic across task retries.
    call_id = concat(lit("call_"), md5(to_json(run["messages"]["call_id"])))

    def build_search_call(terms: Column) -> Column:
        arguments = to_json(
            struct(
                array_join(F.slice(terms, n_calls + 1, size(terms)), " ").alias("query")
            )
        )
        call = history.item(
            type=history.FUNCTION_CALL,
            name=history.SEARCH_TOOL,
            call_id=call_id,
            arguments=arguments,
        )
        return when(size(terms) > n_calls, call)

    return bind(tokens(history.last_user_message(run["messages"])), build_search_call)


def build_chat_model(chat_model: HostedChat, tools: Sequence[Tool]) -> AgentModel:
    """Wrap a hosted chat model that either calls tools or answers; a rejected request ends with an error message."""
    tool_model = HostedToolCallingModel(
        chat_model.endpoint,
        chat_model.max_tokens,
        chat_model.temperature,
        [tool.spec() for tool in tools],
    )

    def ask(runs: DataFrame, run: Column) -> DataFrame:
        return with_model_call(
            runs, run["messages"], tool_model, f"array<{ITEM_SCHEMA}>"
        )

    def reply_or_error(_: Column) -> Column:
        error = history.assistant_message(concat(lit(ERROR_PREFIX), "_call.error"))
        return coalesce("_call.reply", array(error))

    return AgentModel(reply_or_error, ask)
