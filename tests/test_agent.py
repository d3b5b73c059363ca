"""Tests for requests, tools and the agent loop. All chat turns and tool calls are synthetic."""

import json
import time

import pytest
from pyspark.sql.functions import array, col, lit, size, transform, upper, when

from shelfmark.functions import history
from shelfmark.operators import requests
from shelfmark.operators.agent import Agent
from shelfmark.operators.agent_models import build_keyword_model
from shelfmark.operators.embedding import embed
from shelfmark.operators.index import VectorIndex
from shelfmark.operators.scoring import ALL_SCORERS
from shelfmark.operators.tools import (
    SEARCH_PARAMETERS,
    ToolParameter,
    Tool,
    ToolExecutor,
    parse_arguments,
    make_python_tool,
    make_search_tool,
    make_sql_function_tool,
)
from shelfmark.operators.tracing import runs_to_spans
from shelfmark.plans.evaluate import evaluate
from shelfmark.plans.screening import screen_requests
from shelfmark.plans.serve import serve_pending_calls
from shelfmark.session import broadcast_within_limit
from tests import naive
from tests.support import (
    call,
    close,
    counting_jobs,
    collect_dicts,
    make_table_df,
    item,
    collect_tuples,
)

CHUNKS = [
    {"id": n, "path": f"/library/{n}.pdf", "chunk": text}
    for n, text in enumerate(["pump seal", "lens", "pump seal", "!"])
]
CORPUS = naive.Corpus(CHUNKS, by_text=True)


def user(content):
    return item(role="user", content=content)


def output(call_id, text="nothing"):
    return item(type="function_call_output", call_id=call_id, output=text)


def make_requests_df(spark, inputs):
    return make_table_df(
        spark,
        "agent_requests",
        [
            {"request_id": n, "input": input_items}
            for n, input_items in enumerate(inputs)
        ],
    )


HISTORIES = [
    None,
    [],
    [None],
    [user(None)],
    [user("Pump seal?")],
    [user("pump seal")],
    [user("a b c lens")],
    [user("a b c d lens")],
    [user("a b c d e f g")],
    [user("x y")],
    [user("lens"), item(role="assistant", content="Done.")],
    [user("lens"), item(role="User", content="pump")],
    [user("lens"), {**call('{"query": "lens"}'), "role": "assistant"}],
    [user("a b c lens"), call("{")],
    [user("x"), call('{"query": "", "k": 2147483647, "threshold": 0}')],
    [user("lens"), call("{}", name="other")],
    [user("lens"), output("c1", "\n[Source 1] given")],
]


@pytest.fixture(scope="module")
def search(spark, tmp_path_factory):
    chunks_df = embed(make_table_df(spark, "embedded_chunks", CHUNKS))
    return make_search_tool(
        VectorIndex.learn(chunks_df, embedder="builtin").save(
            str(tmp_path_factory.mktemp("index"))
        )
    )


def test_argument_types_are_strictly_validated(spark):
    payloads = [
        None,
        "",
        "[]",
        "{}",
        '{"query": "a"} x',
        '{"query": ""}',
        '{"query": null}',
        '{"query": 1}',
        '{"Query": "a"}',
        '{"query": 1, "query": "\\u00e9\\n"}',
        '{"query": "a", "lang": null}',
        *(
            f'{{"query": "a", "k": {k}}}'
            for k in (
                "0",
                "-1",
                "2147483647",
                "2147483648",
                "1" + "0" * 30,
                "2.0",
                "1e1",
                '"5"',
                "true",
                "null",
            )
        ),
        *(
            f'{{"query": "a", "threshold": {t}}}'
            for t in (
                "1",
                "-0.25",
                "1e-3",
                "0." + "1" * 50,
                '"0.5"',
                "false",
                "null",
                "NaN",
            )
        ),
    ]
    calls = [
        *map(call, payloads),
        call("{}", name=None),
        call('{"query": "a"}', name="Search_documents"),
    ]
    parsed_df = parse_arguments(
        requests.extract_function_calls(make_requests_df(spark, [calls])),
        history.SEARCH_TOOL,
        SEARCH_PARAMETERS,
    )
    actual = collect_tuples(
        parsed_df.orderBy("item_no").select("status", *SEARCH_PARAMETERS)
    )
    assert actual == [naive.parse_call(tool_call) for tool_call in calls]


def test_screening_deduplicates_and_quarantines_malformed_requests(spark, database):
    cases = [
        (None, ["no_input"]),
        ([user("a"), call("{}"), output("c1"), output("c1")], []),
        ([output("c1"), call("{}")], ["orphan_output"]),
        ([call("{}", call_id=None), output(None)], ["bad_call", "orphan_output"]),
        ([item(), None, item(role="User", content="a")], ["bad_item", "bad_message"]),
        (
            [item(type="reasoning"), user(None), call(None)],
            ["bad_item", "bad_message", "bad_call"],
        ),
    ]
    requests_df = make_requests_df(spark, [input_items for input_items, _ in cases])
    screened_df = screen_requests(
        spark,
        requests_df.union(requests_df),
        f"{database}.valid",
        f"{database}.quarantine",
    )
    assert sorted(collect_tuples(screened_df.select("request_id", "problems"))) == [
        (n, problems) for n, (_, problems) in enumerate(cases)
    ]
    assert (
        spark.table(f"{database}.valid").count(),
        spark.table(f"{database}.quarantine").count(),
    ) == (1, 5)


def test_custom_session_id_overrides_conversation_id_even_when_empty(spark):
    context = {"conversation_id": "c"}
    cases = [
        ({"session_id": " s"}, context, (" s", "custom_inputs")),
        ({"session_id": ""}, context, (None, "none")),
        ({"session_id": None}, context, (None, "none")),
        ({"Session_id": "s"}, context, ("c", "context")),
        (None, context, ("c", "context")),
        (None, None, (None, "none")),
    ]
    requests_df = make_table_df(
        spark,
        "agent_requests",
        [
            {"custom_inputs": custom_inputs, "context": request_context}
            for custom_inputs, request_context, _ in cases
        ],
    )
    assert collect_tuples(
        requests_df.select(requests.session_id(), requests.session_id_source())
    ) == [expected for _, _, expected in cases]


@pytest.mark.parametrize("max_steps", [10, 3, 0])
def test_batched_agent_matches_per_request_reference(spark, search, max_steps):
    responses_df = Agent([search], build_keyword_model(), max_steps).respond(
        make_requests_df(spark, HISTORIES)
    )
    type_and_text = transform(
        "output",
        lambda output_item: array(output_item["type"], history.item_text(output_item)),
    )
    actual = [
        list(map(tuple, items))
        for _, items in sorted(
            collect_tuples(responses_df.select("request_id", type_and_text))
        )
    ]
    assert actual == [
        naive.run_agent(CORPUS, input_items, max_steps) for input_items in HISTORIES
    ]


def test_tool_executes_only_issued_calls_and_deduplicates_them(spark):
    executed_queries = []

    def spy_search(calls_df):
        executed_queries.extend(
            query for (query,) in collect_tuples(calls_df.select("query"))
        )
        return calls_df.withColumn(
            "output",
            when(col("query").startswith("c"), "\n[Source 1]").otherwise("none"),
        )

    agent = Agent(
        [Tool(history.SEARCH_TOOL, "Counts.", SEARCH_PARAMETERS, spy_search)],
        build_keyword_model(),
    )
    runs_df = agent.run(
        make_requests_df(
            spark,
            [[user(text)] for text in ("a b c d e", "b c d e", "B, c d e", "x c d e")],
        )
    )
    assert sorted(executed_queries) == ["a b c d e", "b c d e", "c d e", "x c d e"]
    assert sorted(
        collect_tuples(runs_df.select(size(history.get_function_calls("output"))))
    ) == [(2,), (2,), (2,), (3,)]


def test_each_iteration_joins_only_requested_results(spark, monkeypatch):
    joined_outputs = []

    def spy_broadcast(df, n_bytes):
        if "result" in df.columns:
            joined_outputs.append(
                sorted(text for (text,) in collect_tuples(df.select("result.output")))
            )
        return broadcast_within_limit(df, n_bytes)

    monkeypatch.setattr(
        "shelfmark.operators.tools.broadcast_within_limit", spy_broadcast
    )
    with ToolExecutor(
        [
            make_sql_function_tool(
                "upper", "Shouts.", {"text": ToolParameter("string", "What to shout.")}
            )
        ]
    ) as tool_executor:
        for texts in ("abc", "cd"):
            pending_df = make_requests_df(
                spark, [[call(json.dumps({"text": text}), "upper")] for text in texts]
            )
            tool_executor.with_results(
                pending_df, history.last_item("input"), len(texts)
            )
    assert joined_outputs == [["A", "B", "C"], ["C", "D"]]


def test_long_run_caches_each_result_once_and_bounds_task_growth(spark):
    call_counts = []
    task_counts = []
    tracker = spark.sparkContext.statusTracker()

    def uppercase_text(calls_df):
        call_counts.append(calls_df.count())
        return calls_df.withColumn("output", upper("text"))

    with ToolExecutor(
        [
            Tool(
                "shout",
                "Shouts.",
                {"text": ToolParameter("string", "What to shout.")},
                uppercase_text,
            )
        ]
    ) as tool_executor:
        for text in "abcdeff":
            calls = [
                call(json.dumps({"text": argument}), "shout")
                for argument in ("a", text, 5)
            ]
            pending_df = make_requests_df(
                spark, [[tool_call] for tool_call in [*calls, call("{}", None)]]
            )
            with counting_jobs(spark) as job_ids:
                outputs = collect_tuples(
                    tool_executor.with_results(
                        pending_df, history.last_item("input"), 4
                    ).select("result.output")
                )
            assert sorted(outputs) == sorted(
                zip(["A", text.upper(), "Error: bad_arguments", "Error: unknown_tool"])
            )
            stage_ids = {
                stage_id
                for job_id in job_ids
                for stage_id in tracker.getJobInfo(job_id).stageIds
            }
            task_counts.append(
                sum(
                    tracker.getStageInfo(stage_id).numCompletedTasks
                    for stage_id in stage_ids
                )
            )
    assert call_counts == [1] * 6
    assert task_counts[5] - task_counts[1] <= 2 * 4


def test_tool_spans_cover_execution_time_and_include_invalid_calls(spark):
    clock_tool = make_python_tool(
        "clock",
        "Tells the time.",
        {"zone": ToolParameter("string", "Ignored.", "")},
        lambda zone: time.time(),
    )
    inputs = [
        [call("{}", "clock")],
        [call("{", "clock")],
        [item(role="assistant", content="Done.")],
    ]
    runs_df = Agent([clock_tool], build_keyword_model(), max_steps=2).serve(
        make_requests_df(spark, inputs)
    )
    spans = collect_dicts(
        runs_to_spans(runs_df, "request_id").orderBy("request_id", "span_no")
    )
    assert [
        (span["span_type"], span["n_items"], len(span["input"]), span["status"])
        for span in spans
    ] == [
        *[("AGENT", 2, 2, "ok"), ("TOOL", 2, 1, "ok"), ("LLM", 3, 3, "ok")],
        *[("AGENT", 2, 2, "ok"), ("TOOL", 2, 1, "error"), ("LLM", 3, 3, "ok")],
        ("AGENT", 2, 2, "ok"),
    ]
    assert (
        spans[1]["started_at"].timestamp()
        < float(spans[1]["output"])
        < spans[1]["ended_at"].timestamp()
    )
    assert spans[1]["input"] == inputs[0] and spans[-1]["output"] is None


def test_sql_functions_can_be_called_as_tools(spark, search, database):
    spark.sql(
        f"CREATE FUNCTION {database}.greet(name STRING, times INT) RETURNS STRING RETURN repeat('hi ', times) || name"
    )
    parameters = {
        "name": ToolParameter("string", "Whom to greet."),
        "times": ToolParameter("integer", "How often.", 1),
    }
    greet_tool = make_sql_function_tool(f"{database}__greet", "Greets.", parameters)
    calls = [
        call(json.dumps({"name": "Ada", "times": 2}), greet_tool.name),
        call(json.dumps({"name": "Bo"}), greet_tool.name),
        call("{}", greet_tool.name),
        call('{"query": "zebra", "threshold": 1}'),
        call(None, None, None),
    ]
    results_df = serve_pending_calls(
        spark,
        [search, greet_tool],
        make_requests_df(spark, [[tool_call] for tool_call in calls] + [[user("a")]]),
        f"{database}.out",
    )
    expected_outputs = [
        "hi hi Ada",
        "hi Bo",
        "Error: bad_arguments",
        CORPUS.search_output("zebra", 3, 1),
        "Error: unknown_tool",
    ]
    assert [
        row["input"] for row in collect_dicts(results_df.orderBy("request_id"))
    ] == [
        [tool_call, output(tool_call["call_id"], text)]
        for tool_call, text in zip(calls, expected_outputs)
    ]
    assert greet_tool.spec()["function"]["parameters"]["required"] == ["name"]


def test_python_tool_exception_does_not_fail_other_calls(spark, database):
    invert_tool = make_python_tool(
        "invert",
        "Inverts.",
        {"x": ToolParameter("number", "What to invert.")},
        lambda x: 1 / x,
    )
    pending_df = make_requests_df(
        spark, [[call(json.dumps({"x": x}), "invert")] for x in (4, 0, "4")]
    )
    results_df = serve_pending_calls(
        spark, [invert_tool], pending_df, f"{database}.out"
    ).orderBy("request_id")
    valid_output, runtime_error, validation_error = (
        text for (text,) in collect_tuples(results_df.select("output"))
    )
    assert (valid_output, validation_error) == ("0.25", "Error: bad_arguments")
    assert runtime_error.startswith("Error: ") and "by zero" in runtime_error


def test_raises_when_tool_drops_calls(spark):
    faulty_tool = Tool(
        "careless",
        "Forgets.",
        {},
        lambda calls_df: calls_df.limit(0).withColumn("output", lit("")),
    )
    with pytest.raises(RuntimeError, match="never got an output"):
        Agent([faulty_tool], build_keyword_model(), max_steps=1).run(
            make_requests_df(spark, [[call("{}", "careless")]])
        )


def test_evaluation_saves_scores_and_their_means(spark, search, database):
    cases = [("lens", "Lens!"), ("pump seal", "pump valve"), ("lens", None)]
    rows = [
        {
            "case_id": n,
            "inputs": {"input": [{"role": "user", "content": question}]},
            "expected_response": expected,
        }
        for n, (question, expected) in enumerate(cases)
    ]
    agent = Agent([search], build_keyword_model(quote_best_chunk=True))
    scores_df = evaluate(
        spark,
        make_table_df(spark, "eval_cases", rows),
        agent,
        f"{database}.scores",
        f"{database}.means",
        ALL_SCORERS,
    )
    assert sorted(
        collect_tuples(scores_df.select("case_id", "exact_match", "token_f1"))
    ) == [
        (0, True, 1),
        (1, False, 0.5),
        (2, None, None),
    ]
    means = dict(collect_tuples(spark.table(f"{database}.means")))
    assert close(
        means, {"exact_match": 0.5, "token_f1": 0.75, "relevance": 1, "groundedness": 1}
    )
