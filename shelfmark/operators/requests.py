"""Session ids, validation and last-message extraction for agent requests and stored conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    exists,
    get,
    lit,
    map_contains_key,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfmark.functions.binding import bind
from shelfmark.functions.history import FUNCTION_CALL, FUNCTION_CALL_OUTPUT, MESSAGE

ROLES = ("system", "user", "assistant")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests by ``request_id``. Select the needed columns first to reduce the shuffle."""
    return requests.dropDuplicates(["request_id"])


def session_id() -> Column:
    """Return the custom ``session_id`` if that key is present, else the conversation id. Empty ids become null."""
    custom_id = col("custom_inputs")["session_id"]
    resolved_id = when(_has_custom_session_id(), custom_id).otherwise(
        col("context.conversation_id")
    )
    return nullif(resolved_id, lit(""))


def session_id_source() -> Column:
    """Return the source of the session id: ``custom_inputs``, ``context`` or ``none``."""
    return (
        when(session_id().isNull(), "none")
        .when(_has_custom_session_id(), "custom_inputs")
        .otherwise("context")
    )


def _has_custom_session_id() -> Column:
    return map_contains_key("custom_inputs", "session_id")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate the structure of ``input``, adding ``n_items``, ``problems`` (the failed checks) and ``valid``."""

    def is_invalid_item(item: Column) -> Column:
        return item.isNull() | ~item["type"].isin(
            MESSAGE, FUNCTION_CALL, FUNCTION_CALL_OUTPUT
        )

    def is_invalid_message(item: Column) -> Column:
        is_message = item.isNotNull() & (
            coalesce(item["type"], lit(MESSAGE)) == MESSAGE
        )
        return is_message & (
            item["content"].isNull()
            | item["role"].isNull()
            | ~item["role"].isin(*ROLES)
        )

    def is_invalid_call(item: Column) -> Column:
        is_incomplete = (
            item["name"].isNull()
            | item["call_id"].isNull()
            | item["arguments"].isNull()
        )
        return (item["type"] == FUNCTION_CALL) & is_incomplete

    n_items = coalesce(array_size("input"), lit(0))
    checks = {
        "no_input": n_items == 0,
        "bad_item": exists("input", is_invalid_item),
        "bad_message": exists("input", is_invalid_message),
        "bad_call": exists("input", is_invalid_call),
        "orphan_output": _has_orphan_output("input"),
    }
    problems = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return requests.withColumns({"n_items": n_items, "problems": problems}).withColumn(
        "valid", size("problems") == 0
    )


def _has_orphan_output(history_col: str) -> Column:
    """Check whether any function call output has no preceding call.

    After sorting by call id and position, such an output is the first item for its call id.
    """

    def to_step(item: Column, position: Column) -> Column:
        return struct(
            item["call_id"].alias("call_id"),
            position.alias("place"),
            item["type"].alias("type"),
        )

    def contains_orphan(sorted_steps: Column) -> Column:
        def is_orphan(step: Column, i: Column) -> Column:
            matches_previous_id = coalesce(
                get(sorted_steps, i - 1)["call_id"] == step["call_id"], lit(False)
            )
            return (step["type"] == FUNCTION_CALL_OUTPUT) & ~matches_previous_id

        return size(F.filter(sorted_steps, is_orphan)) > 0

    steps = transform(
        F.filter(
            history_col,
            lambda item: item["type"].isin(FUNCTION_CALL, FUNCTION_CALL_OUTPUT),
        ),
        to_step,
    )
    return bind(sort_array(steps), contains_orphan)


def extract_function_calls(requests: DataFrame) -> DataFrame:
    """Return one ``request_id, item_no, call_id, name, arguments`` row per function call in the inputs."""
    items = requests.select("request_id", posexplode("input").alias("item_no", "item"))
    calls = items.filter(col("item.type") == FUNCTION_CALL)
    return calls.select(
        "request_id", "item_no", "item.call_id", "item.name", "item.arguments"
    ).distinct()


def get_last_messages(conversations: DataFrame) -> DataFrame:
    """Return each conversation's last message and whether the assistant wrote it, ignoring duplicate rows."""
    last_messages = (
        conversations.select("conv_id", "turn", "text", "role")
        .distinct()
        .groupBy("conv_id")
        .agg(
            count("*").alias("n_messages"),
            F.max(struct("turn", "text", "role")).alias("last"),
        )
    )
    return last_messages.select(
        "conv_id",
        "n_messages",
        col("last.role").alias("last_role"),
        col("last.text").alias("answer"),
        col("last.role").eqNullSafe("assistant").alias("finished"),
    )
