"""Tests for hosted model clients, using in-process fake endpoints. No network requests are made."""

import json
import time
import uuid
from collections import Counter
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from shelfmark.functions.prompts import CLEANING_PROMPT, NO_ANSWER
from shelfmark.models.hosted import (
    Endpoint,
    HostedChat,
    HostedEmbedder,
    HostedLayoutParser,
    RequestRefused,
)
from shelfmark.operators import parsed
from shelfmark.operators.agent import Agent
from shelfmark.operators.agent_models import build_chat_model
from shelfmark.operators.answers import answer
from shelfmark.operators.cleaning import clean_documents
from shelfmark.operators.embedding import embed
from shelfmark.operators.generation import call_model
from shelfmark.operators.judges import judge_by_chat
from shelfmark.operators.tools import ToolParameter, make_sql_function_tool
from shelfmark.plans.documents import save_layouts
from shelfmark.schemas import SOURCES_SCHEMA
from tests import pdfs
from tests.support import collect_dicts, make_table_df, item, collect_tuples


def endpoint(post, **options):
    return Endpoint(
        "https://models.invalid/v1/",
        "made-up",
        **{"calls_per_second": 1e6, "first_backoff": 0, **options},
        post=post,
    )


def make_chat_endpoint(reply):
    """Return a fake chat endpoint that responds with the message ``reply(payload)``."""
    return endpoint(lambda url, payload: {"choices": [{"message": reply(payload)}]})


def make_failing_post(*statuses):
    remaining = list(statuses)

    def post(url, payload):
        if remaining:
            raise HTTPError(url, remaining.pop(0), "made up", None, None)
        return {"url": url, **payload}

    return post


def test_rate_limits_and_outages_are_retried():
    assert endpoint(make_failing_post(429, 503)).call("route", a=1) == {
        "url": "https://models.invalid/v1/route",
        "model": "made-up",
        "a": 1,
    }


@pytest.mark.parametrize(
    ("statuses", "error"),
    [([429] * 3, HTTPError), ([401], HTTPError), ([413], RequestRefused)],
)
def test_raises_on_exhausted_retries_or_non_retryable_errors(statuses, error):
    with pytest.raises(error):
        endpoint(make_failing_post(*statuses), attempts=3).call("route")


def test_rate_limit_is_split_across_concurrent_tasks():
    throttled_endpoint = endpoint(
        make_failing_post(), calls_per_second=100, concurrency=5
    )
    start_time = time.time()
    for _ in range(4):
        throttled_endpoint.call("route")
    assert time.time() - start_time >= 0.15


def test_models_are_configured_from_spark_conf(spark, settings):
    assert HostedChat.configured(spark, "chat") is None
    settings(
        {
            "spark.shelfmark.chat.url": "https://models.invalid",
            "spark.shelfmark.chat.model": "m",
            "spark.shelfmark.chat.concurrency": "2",
        }
    )
    assert HostedChat.configured(spark, "chat") == HostedChat(
        Endpoint("https://models.invalid", "m", concurrency=2), 500, 0.1
    )


def test_hosted_embedding_preserves_order_and_limits_task_size_and_concurrency(
    spark, settings
):
    def post(url, payload):
        task = TaskContext.get()
        vectors = (
            [int(text), task.stageId(), task.partitionId()] for text in payload["input"]
        )
        return {
            "data": [
                {"index": i, "embedding": vector} for i, vector in enumerate(vectors)
            ][::-1]
        }

    settings({"spark.shelfmark.maxTaskCalls": "5"})
    chunks = spark.range(600).selectExpr("id", "string(id) AS chunk")
    vectors = dict(
        collect_tuples(
            embed(chunks, embedder=HostedEmbedder(endpoint(post, concurrency=2))).drop(
                "chunk"
            )
        )
    )
    assert {key: vector[0] for key, vector in vectors.items()} == {
        n: n for n in range(600)
    }
    texts_per_task = Counter((stage, task) for _, stage, task in vectors.values())
    assert max(texts_per_task.values()) < 1.3 * 5 * 15
    assert sorted(Counter(stage for stage, _ in texts_per_task).values()) == [
        2,
        2,
        2,
        2,
    ]


def test_hosted_replies_are_cached_per_model_config(spark, settings, tmp_path):
    def get_replies(**options):
        chat = HostedChat(
            make_chat_endpoint(lambda payload: {"content": uuid.uuid4().hex}), **options
        )
        return collect_tuples(
            call_model(spark.range(1), lit("prompt"), chat).select("reply")
        )

    settings({"spark.shelfmark.replyStore": str(tmp_path)})
    assert get_replies() == get_replies() != get_replies(temperature=0.9)


def test_null_reply_raises_request_rejected_error():
    with pytest.raises(RequestRefused, match="no reply"):
        HostedLayoutParser(make_chat_endpoint(lambda payload: {"content": None}))(
            pdfs.build_from_page_texts("text")
        )


def test_rejected_question_falls_back_to_extraction(spark):
    def reply(payload):
        if "too long" in payload["messages"][0]["content"]:
            raise HTTPError("", 400, "made up", None, None)
        return {
            "content": f"{payload['max_tokens']} tokens at {payload['temperature']}"
        }

    sources = [(1, "a", "This is too big. Fine.", 0.5)]
    df = spark.createDataFrame(
        [("fine", sources), ("too long", sources), ("unsourced", [])],
        f"question string, sources {SOURCES_SCHEMA}",
    )
    answered = (
        answer(df, HostedChat(make_chat_endpoint(reply)))
        .orderBy("question")
        .select("answer", "source_id", "answered_by")
    )
    assert collect_tuples(answered) == [
        ("500 tokens at 0.1", None, "made-up"),
        ("This is too big.", 1, "extraction"),
        (NO_ANSWER, None, "extraction"),
    ]


def test_cleaning_falls_back_to_rules_on_invalid_model_output(spark):
    def tidy(prompt):
        assert prompt.startswith(CLEANING_PROMPT + '{"document"')
        return "```json" if "stubborn" in prompt else "# Rewritten"

    contents = [
        json.dumps({"document": {"elements": [{"content": text}]}})
        for text in ("willing", "stubborn")
    ] + ["{", "{}"]
    cleaned = clean_documents(
        make_table_df(
            spark, "parsed_docs", [{"parsed_content": text} for text in contents]
        ),
        tidy,
    )
    expected = [
        ("# Rewritten", "tidy"),
        ("stubborn", "rules"),
        (None, "rules"),
        ("", "rules"),
    ]
    assert (
        collect_tuples(cleaned.select("clean_markdown_text", "cleaned_by")) == expected
    )


@pytest.mark.parametrize("with_model", [False, True])
def test_saved_layouts_match_renderer_schema(spark, database, with_model):
    def reply(payload):
        layout = {"pages": [{"elements": [{"type": "title", "content": "Scanned"}]}]}
        is_image = payload["messages"][0]["content"][1]["type"] == "image_url"
        return {"content": f"```json\n{json.dumps(layout)}\n```" if is_image else "No."}

    contents = {
        "a.md": b"# Guide\n\nSome text.\fCare\n\n| a |\n\nPage 2",
        "b.pdf": pdfs.build_from_page_texts("Text layer."),
        "c.png": b"\x89PNG..",
    }
    files = make_table_df(
        spark,
        "landing_files",
        [{"path": path, "content": content} for path, content in contents.items()],
    )
    save_layouts(
        spark,
        files,
        f"{database}.parsed",
        f"{database}.images",
        HostedLayoutParser(make_chat_endpoint(reply)) if with_model else None,
    )
    validated = parsed.with_markdown(
        parsed.validate_layouts(spark.table(f"{database}.parsed")).drop("n_errors")
    ).orderBy("path")
    assert collect_tuples(validated.select("markdown", "status", "parsed_by")) == [
        (
            "# Guide\n\nSome text.\n== page ==\n## Care\n\n| a |\n\nPage 2",
            "ok",
            "rules",
        ),
        ("Text layer.", "parser_error" if with_model else "ok", "rules"),
        ("# Scanned", "ok", "made-up") if with_model else ("", "parser_error", "rules"),
    ]
    assert collect_tuples(spark.table(f"{database}.images")) == [
        ("c.png", "c.png#page=1", contents["c.png"])
    ]


def test_judge_by_chat_returns_verdicts_with_reason(spark):
    def judge(prompt):
        verdict = 'Verdict: {"relevant": true, "safe": false, "grounded": "yes", "reason": "Risky."}'
        return verdict if "one\n\ntwo" in prompt else "?"

    df = spark.createDataFrame(
        [("q", ["one", "two"], "r"), (None, None, "r")],
        "question string, passages array<string>, response string",
    )
    verdicts = judge_by_chat(df, judge).select("relevant", "safe", "grounded", "reason")
    assert collect_tuples(verdicts) == [
        (True, False, None, "Risky."),
        (None, None, None, "the reply gave no reason"),
    ]


def test_agent_executes_all_tool_calls_in_chat_reply(spark):
    def reply(payload):
        last_message = payload["messages"][-1]
        if last_message["role"] == "tool":
            roles = [message["role"] for message in payload["messages"]]
            return {
                "content": f"{roles} {last_message['tool_call_id']} {last_message['content']}"
            }
        name = payload["tools"][0]["function"]["name"]
        functions = (
            {"name": name, "arguments": json.dumps({"text": word})}
            for word in last_message["content"].split()
        )
        return {
            "tool_calls": [
                {"id": f"id-{n}", "function": function}
                for n, function in enumerate(functions)
            ]
        }

    tools = [
        make_sql_function_tool(
            "upper", "Shouts.", {"text": ToolParameter("string", "What to shout.")}
        )
    ]
    agent = Agent(tools, build_chat_model(HostedChat(make_chat_endpoint(reply)), tools))
    requests = make_table_df(
        spark,
        "agent_requests",
        [{"request_id": 1, "input": [item(role="user", content="hey you")]}],
    )
    (response,) = collect_dicts(agent.respond(requests))
    *steps, final_message = response["output"]
    assert [(step["call_id"], step["output"]) for step in steps] == [
        ("id-0", None),
        ("id-0", "HEY"),
        ("id-1", None),
        ("id-1", "YOU"),
    ]
    assert (
        final_message["content"]
        == "['system', 'user', 'assistant', 'tool', 'assistant', 'tool'] id-1 YOU"
    )
