"""Agent tools. Each tool deduplicates its pending calls and executes them as one DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    map_contains_key,
    map_keys,
    sha2,
    size,
    struct,
    to_json,
    when,
)

from shelfmark.functions.history import FUNCTION_CALL_OUTPUT, SEARCH_TOOL, item
from shelfmark.functions.json_values import (
    json_boolean,
    json_integer,
    json_number,
    json_string,
    with_json_object,
)
from shelfmark.functions.prompts import search_output
from shelfmark.models.hashing import Embedder
from shelfmark.operators.embedding import embed
from shelfmark.operators.index import DEFAULT_PROBES, VectorIndex
from shelfmark.operators.retrieval import (
    SEARCH_K,
    SEARCH_THRESHOLD,
    exact_search,
    index_search,
    with_sources,
)
from shelfmark.schemas import SOURCES_SCHEMA
from shelfmark.session import (
    broadcast_within_limit,
    checkpoint,
    checkpoint_with_metrics,
    spread,
)

# Schema of a single tool call's result.
RESULT_SCHEMA = f"struct<status:string,output:string,sources:{SOURCES_SCHEMA}>"

# Estimated broadcast size of a call key.
KEY_BYTES = 128

# The output of a failed call is this prefix followed by the reason.
ERROR_PREFIX = "Error: "
UNKNOWN_TOOL = "unknown_tool"

# A reader for each JSON Schema type. Each returns null for values of any other type.
JSON_READERS: dict[str, Callable[[Column], Column]] = {
    "string": json_string,
    "integer": lambda value: json_integer(value).try_cast("int"),
    "number": json_number,
    "boolean": json_boolean,
}


class ToolParameter(NamedTuple):
    """A tool parameter, required unless it has a default."""

    type: str
    description: str
    default: Any = None
    minimum: float | None = None


SEARCH_PARAMETERS = {
    "query": ToolParameter("string", "What to look for in the library."),
    "k": ToolParameter("integer", "The most passages to return.", SEARCH_K, minimum=1),
    "threshold": ToolParameter(
        "number", "The least similarity that a passage must have.", SEARCH_THRESHOLD
    ),
}


@dataclass(frozen=True)
class Tool:
    """A function that the model can call.

    ``run`` receives the valid calls with a unique ``call_key`` and a typed column per parameter. It preserves
    their rows and columns and adds ``output``, and optionally ``sources``. A tool that can reuse work across
    runs provides ``opened``, which returns a context manager yielding the tool to use for those runs.
    """

    name: str
    description: str
    parameters: Mapping[str, ToolParameter]
    run: Callable[[DataFrame], DataFrame]
    opened: Callable[[], AbstractContextManager[Tool]] | None = None

    def spec(self) -> dict:
        """Return the function-calling specification passed to a chat model."""
        properties = {
            name: {
                field: value
                for field, value in parameter._asdict().items()
                if value is not None
            }
            for name, parameter in self.parameters.items()
        }
        required = [
            name
            for name, parameter in self.parameters.items()
            if parameter.default is None
        ]
        schema = {"type": "object", "properties": properties, "required": required}
        function = {
            "name": self.name,
            "description": self.description,
            "parameters": schema,
        }
        return {"type": "function", "function": function}


def make_search_tool(
    library: VectorIndex | DataFrame,
    embedder: Embedder | None = None,
    n_probes: int | None = DEFAULT_PROBES,
) -> Tool:
    """Create a tool that searches an index, or runs exact search over a DataFrame of chunks.

    ``embedder`` must be the one that produced the library's vectors.
    """
    if isinstance(library, VectorIndex):
        library.require_embedder(embedder)
    return _build_search_tool(library, embedder, n_probes)


def _build_search_tool(
    library: VectorIndex | DataFrame, embedder: Embedder | None, n_probes: int | None
) -> Tool:
    options = {"key": "call_key", "k": col("k"), "threshold": col("threshold")}
    output = search_output(col("sources"), col("threshold"))

    def run(calls: DataFrame) -> DataFrame:
        queries = embed(
            calls.select("call_key", *SEARCH_PARAMETERS),
            "query",
            embedder,
            form="packed",
        )
        if isinstance(library, VectorIndex):
            # Checkpoint first, or each task would need one Python worker to embed and another to select the lists.
            hits = index_search(
                checkpoint(queries), library, n_probes=n_probes, **options
            )
        else:
            hits = exact_search(queries, library, width=None, **options)
        return with_sources(calls, hits, "call_key").withColumn("output", output)

    @contextmanager
    def open_tool() -> Iterator[Tool]:
        with library.keeping_lists() as index:
            yield _build_search_tool(index, embedder, n_probes)

    description = "Find the passages of the library that best match a query."
    return Tool(
        SEARCH_TOOL,
        description,
        SEARCH_PARAMETERS,
        run,
        open_tool if isinstance(library, VectorIndex) else None,
    )


def make_sql_function_tool(
    name: str, description: str, parameters: Mapping[str, ToolParameter]
) -> Tool:
    """Wrap a SQL function as a tool. Tool names can't contain dots, so ``db__function`` calls ``db.function``."""

    def run(calls: DataFrame) -> DataFrame:
        result = call_function(name.replace("__", "."), *map(col, parameters))
        return calls.withColumn("output", coalesce(result.cast("string"), lit("null")))

    return Tool(name, description, parameters, run)


def make_python_tool(
    name: str,
    description: str,
    parameters: Mapping[str, ToolParameter],
    function: Callable,
) -> Tool:
    """Wrap a Python function as a tool that runs on executors. An exception becomes that call's error output."""

    def invoke(call: dict) -> str:
        try:
            return str(
                function(**{parameter: call[parameter] for parameter in parameters})
            )
        except Exception as error:
            return f"{ERROR_PREFIX}{error}"

    def run(calls: DataFrame) -> DataFrame:
        @arrow_udf("string")
        def invoke_batch(batch: pa.Array) -> pa.Array:
            return pa.array(map(invoke, batch.to_pylist()), pa.string())

        return calls.withColumn(
            "output", invoke_batch.asNondeterministic()(struct("call_key", *parameters))
        )

    return Tool(name, description, parameters, run)


def parse_arguments(
    calls: DataFrame, tool_name: str, parameters: Mapping[str, ToolParameter]
) -> DataFrame:
    """Replace ``name`` and ``arguments`` with a ``status`` and a typed column per parameter (null unless ``ok``)."""
    return make_argument_parser(tool_name, parameters)(calls)


def make_argument_parser(
    tool_name: str, parameters: Mapping[str, ToolParameter]
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable version of ``parse_arguments`` whose column expressions are built once."""
    arguments = col("_given")
    values = {}
    is_valid = (
        size(array_except(map_keys(arguments), array(*map(lit, parameters)))) == 0
    )
    for name, parameter in parameters.items():
        parsed_value = JSON_READERS[parameter.type](arguments[name])
        values[name] = when(map_contains_key(arguments, name), parsed_value).otherwise(
            parameter.default
        )
        is_valid &= (
            isnotnull(name)
            if parameter.minimum is None
            else col(name) >= parameter.minimum
        )
    status = (
        when(~col("_tool").eqNullSafe(tool_name), UNKNOWN_TOOL)
        .when(arguments.isNull(), "bad_json")
        .when(is_valid, "ok")
        .otherwise("bad_arguments")
    )
    validated_values = {
        name: when(col("status") == "ok", col(name)) for name in parameters
    }

    def parse(calls: DataFrame) -> DataFrame:
        # Rename or drop the call's columns first to avoid collisions, since a parameter may also be called "name".
        parsed = with_json_object(
            calls, "_given", col("arguments"), "map<string,variant>"
        )
        typed = (
            parsed.withColumnRenamed("name", "_tool")
            .drop("arguments")
            .withColumns(values)
        )
        return (
            typed.withColumn("status", status)
            .withColumns(validated_values)
            .drop("_given", "_tool")
        )

    return parse


class ToolExecutor(ExitStack):
    """Executes DataFrames of tool calls while open. Results are cached, so each distinct call runs only once."""

    def __init__(self, tools: Sequence[Tool]):
        super().__init__()
        self._desks = {
            tool.name: _CachedTool(
                self.enter_context(tool.opened()) if tool.opened else tool
            )
            for tool in tools
        }

    def with_results(self, df: DataFrame, call: Column, n_calls: int) -> DataFrame:
        """Add a ``result`` struct with the ``status``, ``output`` and ``sources`` of each row's call item.

        ``n_calls`` is the number of rows that have a call. A call that can't run gets an error message as its
        output and does not affect other calls.
        """
        key_columns = call["name"].alias("name"), call["arguments"].alias("arguments")
        keyed = df.withColumn("call_key", sha2(to_json(struct(*key_columns)), 256))
        calls = keyed.select("call_key", *key_columns)
        if parts := [
            part
            for cached_tool in self._desks.values()
            if n_calls
            for part in cached_tool.serve(calls, n_calls)
        ]:
            results = reduce(DataFrame.union, (part.rows for part in parts))
            keyed = keyed.join(
                broadcast_within_limit(results, sum(part.n_bytes for part in parts)),
                "call_key",
                "left",
            )
        known_tool_result = when(
            call["name"].isin(list(self._desks)), col("result") if parts else None
        )
        return keyed.select(
            *df.columns,
            known_tool_result.otherwise(_error_result(f"'{UNKNOWN_TOOL}'")).alias(
                "result"
            ),
        )


def output_item(call: Column, result: Column) -> Column:
    """Build the history item for a tool call's output."""
    return item(
        type=FUNCTION_CALL_OUTPUT, call_id=call["call_id"], output=result["output"]
    )


class _ToolResults(NamedTuple):
    """A DataFrame of ``call_key`` and ``result``, with its estimated size in bytes."""

    rows: DataFrame
    n_bytes: int


class _CachedTool:
    """A tool with a result cache. Each result is checkpointed once, by the pass that executed its call."""

    def __init__(self, tool: Tool):
        self._tool = tool
        self._parse = make_argument_parser(tool.name, tool.parameters)
        self._saved: DataFrame | None = None
        self._n_saved = 0

    def serve(self, calls: DataFrame, n_calls: int) -> Iterator[_ToolResults]:
        """Yield the results of this tool's calls in up to three groups: invalid, cached and new.

        A single job parses, classifies and sizes the calls. Empty groups are skipped at no extra cost.
        """
        is_ok = col("status") == "ok"
        is_cached = isnotnull("_n_bytes")
        parsed, metrics = checkpoint_with_metrics(
            self._parse(self._distinct(calls, n_calls)),
            n_refused=count_if(~is_ok),
            n_new=count_if(is_ok & ~is_cached),
            n_repeated=count_if(is_cached),
            repeated_bytes=F.sum("_n_bytes"),
        )
        if metrics["n_refused"]:
            error_results = parsed.filter(~is_ok).select(
                "call_key", _error_result("status").alias("result")
            )
            yield _ToolResults(error_results, metrics["n_refused"] * 2 * KEY_BYTES)
        if metrics["n_repeated"]:
            cached_keys = broadcast_within_limit(
                parsed.filter(is_cached).select("call_key"),
                metrics["n_repeated"] * KEY_BYTES,
            )
            yield _ToolResults(
                self._saved.join(cached_keys, "call_key", "left_semi").drop("_n_bytes"),
                metrics["repeated_bytes"],
            )
        if metrics["n_new"]:
            yield self._run(parsed.filter(is_ok & ~is_cached).drop("_n_bytes"))

    def _distinct(self, calls: DataFrame, n_calls: int) -> DataFrame:
        """Deduplicate this tool's calls and add the cached result's ``_n_bytes``, or null on a cache miss."""
        tool_calls = calls.filter(col("name") == self._tool.name).distinct()
        if self._saved is None:
            tool_calls = tool_calls.withColumn("_n_bytes", lit(None).cast("bigint"))
        else:
            cached_sizes = broadcast_within_limit(
                self._saved.drop("result"), self._n_saved * KEY_BYTES
            )
            tool_calls = tool_calls.join(cached_sizes, "call_key", "left")
        return spread(tool_calls, n_calls, "call_key")

    def _run(self, calls: DataFrame) -> _ToolResults:
        outputs = self._tool.run(calls)
        sources = (
            "sources"
            if "sources" in set(outputs.columns) - set(calls.columns)
            else "array()"
        )
        results = outputs.selectExpr(
            "call_key",
            f"cast(struct(status, output, {sources}) AS {RESULT_SCHEMA}) AS result",
            # The output repeats the text of its sources, so a result is about twice the size of its output.
            f"2L * coalesce(octet_length(output), 0) + {2 * KEY_BYTES} AS _n_bytes",
        )
        results, metrics = checkpoint_with_metrics(
            results, n_rows=count("*"), n_bytes=F.sum("_n_bytes")
        )
        self._saved = results if self._saved is None else self._saved.union(results)
        self._n_saved += metrics["n_rows"] or 0
        return _ToolResults(results.drop("_n_bytes"), metrics["n_bytes"] or 0)


def _error_result(status_sql: str) -> Column:
    """Build the result struct for a call that can't run, given a SQL expression for its status."""
    return expr(
        f"cast(struct({status_sql}, concat('{ERROR_PREFIX}', {status_sql}), array()) AS {RESULT_SCHEMA})"
    )
