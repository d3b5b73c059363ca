"""A tool-calling agent that advances a DataFrame of conversation histories in lockstep.

Each iteration runs all pending tool calls as one job, appends their outputs and calls the model for the
next step. Finished histories leave the loop, so the number of jobs depends on the step limit
rather than the number of requests.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    size,
    struct,
    timestamp_micros,
    transform,
    when,
)

from shelfmark.functions import history
from shelfmark.functions.prompts import STEP_LIMIT_REACHED
from shelfmark.operators.agent_models import RUN_FIELDS, AgentModel
from shelfmark.operators.requests import session_id
from shelfmark.operators.tools import Tool, ToolExecutor, output_item
from shelfmark.operators.tracing import LLM, TOOL
from shelfmark.session import checkpoint_with_metrics

log = logging.getLogger(__name__)

MAX_STEPS = 10

RESPONSE_COLUMNS = ("request_id", "session_id", "output", "custom_outputs")

# Per-row run state: the ``RUN_FIELDS``, the current phase, and the phase in which each item was added.
# The model runs in even phases and the tools in odd phases.
STATE_COLUMNS = ("_messages", "_n_given", "_sources", "_queued", "_phase", "_steps")


@dataclass(frozen=True)
class Agent:
    """A tool-calling agent. Each item that the ``model`` or one of the ``tools`` adds to a history counts as one step.

    Tool calls from a single response are appended and executed sequentially before the model is called again.
    """

    tools: Sequence[Tool]
    model: AgentModel
    max_steps: int = MAX_STEPS

    def run(self, requests: DataFrame) -> DataFrame:
        """Run the agent, replacing ``input`` with the final ``messages``, new ``output`` items and latest ``sources``.

        A history that reaches ``max_steps`` ends with the step-limit message. Each row also gets ``started_at``,
        ``ended_at`` and ``steps``, which holds the timing of each item's call for ``tracing.runs_to_spans``.
        """
        state = _init_run_state(requests)
        finished_dfs = []
        timer = _PhaseTimer()
        is_active = col("_next") != history.STOP
        metric_exprs = {"n_open": count_if(is_active), "n_calls": count("_pending")}
        with ToolExecutor(self.tools) as tool_executor:
            for _ in range(self.max_steps + 1):
                state, metrics = checkpoint_with_metrics(
                    self._ask_model(state), **metric_exprs
                )
                timer.end_phase()
                finished_dfs.append(state.filter(~is_active))
                log.info("%d histories are still open", metrics["n_open"])
                if metrics["n_open"] == 0:
                    break
                tool_results_df = tool_executor.with_results(
                    state.filter(is_active), col("_pending"), metrics["n_calls"]
                )
                state = tool_results_df.withColumns(self._after_tool).drop(
                    "result", "_next", "_pending"
                )
                timer.end_phase()
            else:
                raise RuntimeError(
                    "Some calls never got an output. A tool must keep all the rows that it is given."
                )

        messages = _append_if(
            "_messages",
            history.assistant_message(STEP_LIMIT_REACHED),
            self._is_out_of_steps,
        )
        result_df = reduce(DataFrame.unionByName, finished_dfs)
        result_df = result_df.withColumns(
            {**timer.timings(), "messages": messages, "sources": col("_sources")}
        )
        output = F.slice("messages", col("_n_given") + 1, size("messages"))
        return result_df.withColumn("output", output).drop(
            *STATE_COLUMNS, "_next", "_pending"
        )

    def serve(self, requests: DataFrame) -> DataFrame:
        """Call ``run`` on distinct requests, keeping their ``request_id``, ``session_id`` and ``custom_outputs``."""
        input_df = requests.select(
            "request_id",
            session_id().alias("session_id"),
            "input",
            col("custom_inputs").alias("custom_outputs"),
        )
        return self.run(input_df)

    def respond(self, requests: DataFrame) -> DataFrame:
        """Call ``serve`` and return only the ``RESPONSE_COLUMNS``."""
        return self.serve(requests).select(*RESPONSE_COLUMNS)

    def answer(self, questions: DataFrame) -> DataFrame:
        """Answer each ``question``, adding ``outcome``, ``answer``, ``n_searches``, ``source_ids`` and ``messages``."""
        requests = questions.withColumn(
            "input", array(history.item(role="user", content=col("question")))
        )
        outcome = (
            when(size("output") > self.max_steps, "max_iterations")
            .when(size("sources") > 0, "answered")
            .otherwise("refused")
        )
        return self.run(requests).select(
            *questions.columns,
            outcome.alias("outcome"),
            history.last_item("output")["content"].alias("answer"),
            size(history.get_function_calls("output")).alias("n_searches"),
            col("sources.id").alias("source_ids"),
            "messages",
        )

    def _ask_model(self, state: DataFrame) -> DataFrame:
        """Run the model step for rows that need it, then add the ``_next`` action and any ``_pending`` tool call."""
        prepared_df = state.withColumns(self._before_model)
        if self.model.ask:
            prepared_df = self.model.ask(prepared_df, col("_waiting"))
        updated_df = prepared_df.withColumn("_items", self._items).withColumns(
            self._after_model
        )
        return updated_df.withColumns(self._outlook).drop(
            "_is_due", "_waiting", "_call", "_items"
        )

    # These expressions are built once and reused across iterations and micro-batches. The phase is a column rather
    # than a literal, so iterations also share Spark's generated code.

    @cached_property
    def _before_model(self) -> dict[str, Column]:
        """Model input, null unless the run awaits a response: Spark calls external models on all rows regardless of branch."""
        is_model_turn = self._action == history.CALL_MODEL
        run = struct(*(col(f"_{field}").alias(field) for field in RUN_FIELDS))
        return {
            "_is_due": is_model_turn,
            "_waiting": when(is_model_turn & (size("_queued") == 0), run),
        }

    @cached_property
    def _items(self) -> Column:
        return when(size("_queued") > 0, col("_queued")).otherwise(
            self.model.reply(col("_waiting"))
        )

    @cached_property
    def _after_model(self) -> dict[str, Column]:
        is_model_turn = col("_is_due")
        return {
            "_messages": _append_if("_messages", get("_items", 0), is_model_turn),
            "_queued": when(
                is_model_turn, F.slice("_items", 2, size("_items"))
            ).otherwise(col("_queued")),
            "_steps": _append_if(
                "_steps",
                expr("struct(_phase AS phase, false AS failed)"),
                is_model_turn,
            ),
        }

    @cached_property
    def _outlook(self) -> dict[str, Column]:
        pending_call = when(
            self._action == history.RUN_TOOL, history.last_item("_messages")
        )
        return {"_next": self._action, "_pending": pending_call}

    @cached_property
    def _after_tool(self) -> dict[str, Column]:
        call, result = col("_pending"), col("result")
        has_result = call.isNotNull() & result.isNotNull()
        step = expr("struct(_phase + 1 AS phase, result.status != 'ok' AS failed)")
        return {
            "_messages": _append_if("_messages", output_item(call, result), has_result),
            "_sources": when(has_result, result["sources"]).otherwise(col("_sources")),
            "_steps": _append_if("_steps", step, has_result),
            "_phase": col("_phase") + 2,
        }

    @cached_property
    def _action(self) -> Column:
        return when(self._is_out_of_steps, history.STOP).otherwise(
            history.next_action("_messages")
        )

    @cached_property
    def _is_out_of_steps(self) -> Column:
        return size("_messages") - col("_n_given") >= self.max_steps


class _PhaseTimer:
    """Records the start and end of each phase. Timestamps are monotonic, even if the system clock is adjusted."""

    def __init__(self) -> None:
        self._origin = time.time_ns() - time.monotonic_ns()
        self._micros: list[int] = []
        self.end_phase()

    @property
    def phase(self) -> int:
        return len(self._micros) - 1

    def end_phase(self) -> None:
        self._micros.append((self._origin + time.monotonic_ns()) // 1000)

    def timings(self) -> dict[str, Column]:
        """Return timing columns for a finished run and its ``_steps``. A run with no steps ends after the first phase."""
        phase_starts = array(
            *(timestamp_micros(lit(micros)) for micros in self._micros)
        )

        def to_timed_step(step: Column) -> Column:
            return struct(
                when(step["phase"] % 2 == 0, LLM).otherwise(TOOL).alias("span_type"),
                step["failed"].alias("failed"),
                phase_starts[step["phase"]].alias("started_at"),
                phase_starts[step["phase"] + 1].alias("ended_at"),
            )

        last_phase = coalesce(array_max("_steps.phase"), lit(0))
        return {
            "started_at": phase_starts[0],
            "ended_at": phase_starts[last_phase + 1],
            "steps": transform("_steps", to_timed_step),
        }


def responses_to_events(responses: DataFrame) -> DataFrame:
    """Explode each response into one ``ITEM_DONE`` event per output item."""
    items = responses.select(
        "request_id", "session_id", posexplode("output").alias("item_no", "item")
    )
    return items.select(
        "request_id",
        "item_no",
        lit(history.ITEM_DONE).alias("event_type"),
        "session_id",
        "item.type",
        history.item_text(col("item")).alias("text"),
        "item.call_id",
    )


def _init_run_state(requests: DataFrame) -> DataFrame:
    """Replace each request's ``input`` with the initial ``STATE_COLUMNS``."""
    initial_state = {
        "_n_given": size("_messages"),
        "_sources": array().cast(RUN_FIELDS["sources"]),
        "_queued": array().cast(RUN_FIELDS["queued"]),
        "_phase": lit(0),
        "_steps": array().cast("array<struct<phase:int,failed:boolean>>"),
    }
    messages = history.prepend_system_message("input").cast(RUN_FIELDS["messages"])
    return (
        requests.withColumn("_messages", messages)
        .withColumns(initial_state)
        .drop("input")
    )


def _append_if(array_col: str, element: Column, condition: Column) -> Column:
    return when(condition, concat(array_col, array(element))).otherwise(col(array_col))
