"""Column expressions for an agent's history: an array of messages, function calls and their outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get_json_object,
    lit,
    struct,
    try_element_at,
    when,
)

from shelfmark.functions.prompts import SYSTEM_PROMPT
from shelfmark.schemas import ITEM_SCHEMA, ITEM_FIELDS

# Item types.
MESSAGE = "message"
FUNCTION_CALL = "function_call"
FUNCTION_CALL_OUTPUT = "function_call_output"

# Event types of a streamed response.
ITEM_DONE = "response.output_item.done"
TEXT_DELTA = "response.output_text.delta"
ERROR = "error"

# Agent actions.
STOP = "stop"
RUN_TOOL = "run_tool"
CALL_MODEL = "call_model"

SEARCH_TOOL = "search_documents"


def item(**fields: Column | str) -> Column:
    """Build a history item from the given fields, setting the rest to null."""
    null = lit(None)
    return struct(*(lit(fields.get(name, null)) for name in ITEM_FIELDS)).cast(
        ITEM_SCHEMA
    )


def assistant_message(content: Column | str) -> Column:
    """Build a completed assistant message."""
    return item(type=MESSAGE, role="assistant", content=content)


def last_item(history: Column | str) -> Column:
    """Return the last item, or null if the history is null or empty."""
    return try_element_at(history, lit(-1))


def last_user_message(history: Column | str) -> Column:
    """Return the content of the last user message."""
    return last_item(F.filter(history, lambda entry: entry["role"] == "user"))[
        "content"
    ]


def get_function_calls(history: Column | str) -> Column:
    """Return the function call items in the history."""
    return F.filter(history, lambda entry: entry["type"] == FUNCTION_CALL)


def prepend_system_message(
    history: Column | str, prompt: str = SYSTEM_PROMPT
) -> Column:
    """Prepend a system message, treating a null history as empty."""
    items = coalesce(history, array().cast(f"array<{ITEM_SCHEMA}>"))
    return concat(array(item(role="system", content=prompt)), items)


def next_action(history: Column | str) -> Column:
    """Return ``stop`` after an assistant message, ``run_tool`` after a function call, else ``call_model``."""
    last = last_item(history)
    return (
        when(last["role"] == "assistant", STOP)
        .when(last["type"] == FUNCTION_CALL, RUN_TOOL)
        .otherwise(CALL_MODEL)
    )


def item_text(entry: Column) -> Column:
    """Extract an item's text: a function call's query, a tool's output or a message's content."""
    query = coalesce(get_json_object(entry["arguments"], "$.query"), entry["arguments"])
    return when(entry["type"] == FUNCTION_CALL, query).otherwise(
        coalesce(entry["output"], entry["content"])
    )
