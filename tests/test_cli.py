"""End-to-end CLI tests using synthetic manuals and chat messages."""

import io

import pytest

from shelfmark.cli import main
from shelfmark.models.fingerprint import EmbedderMismatchError
from shelfmark.operators.index import VectorIndex
from shelfmark.sources.folders import read_batches
from tests import pdfs
from tests.support import at, make_change, make_table_df, item, collect_tuples


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that uses the shared Spark session, preserves its time zone, and returns stdout."""

    def run_command(*arguments):
        time_zone = spark.conf.get("spark.sql.session.timeZone")
        main(
            [*map(str, arguments), "--conf", f"spark.sql.session.timeZone={time_zone}"]
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def saved(spark, tmp_path):
    def append_rows(table, rows):
        make_table_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / table)
        )
        return tmp_path / table

    return append_rows


@pytest.fixture
def index(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/pump.pdf").write_bytes(
        pdfs.build_from_page_texts("Drain the pump weekly.")
    )
    (tmp_path / "landing/lens.txt").write_text("Wipe the lens.")
    assert "n_vectors=2" in run(
        "build", "files", tmp_path / "landing", "--index", tmp_path / "index"
    )
    return tmp_path / "index"


def test_ask_cites_source_until_it_is_pruned(run, saved, index):
    output = run("ask", "Drain the pump weekly?", "--index", index, "-k", 1)
    assert (
        "Drain the pump weekly." in output and "[1. pump.pdf (Score: 1.0000)]" in output
    )
    run(
        "prune",
        saved("doc_changes", [make_change(1, "pump.pdf", 1, deleted=True)]),
        "--index",
        index,
    )
    run("save-anew", "--index", index)
    assert "pump.pdf" not in run("ask", "Drain the pump weekly?", "--index", index)


def test_chat_answers_each_line_with_page_citations(run, index, monkeypatch):
    monkeypatch.setattr(
        "sys.stdin", io.StringIO("Wipe the lens?\n\nDrain the pump weekly?\n")
    )
    output_lines = run("chat", "--index", index, "-k", 1).splitlines()
    assert output_lines[0::3][:2] == ["Wipe the lens.", "Drain the pump weekly."]
    assert output_lines[4] == "  1. pump.pdf, p. 1 (Score: 1.0000)"


def test_agent_supports_batch_serving_streaming_and_evaluation(
    spark, run, saved, index, tmp_path
):
    requests_path = saved(
        "agent_requests",
        [{"request_id": 1, "input": [item(role="user", content="wipe lens")]}],
    )
    expected = ["function_call", "function_call_output", "message"]
    run("serve", requests_path, "--index", index, "--output", tmp_path / "responses")
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "responses")).select("output.type")
    ) == [(expected,)]

    run(
        "serve-stream",
        requests_path,
        "--index",
        index,
        "--events",
        tmp_path / "events",
        "--checkpoint",
        tmp_path / "done",
    )
    events_df = read_batches(spark, str(tmp_path / "events")).orderBy("item_no")
    assert [
        item_type for (item_type,) in collect_tuples(events_df.select("type"))
    ] == expected

    cases_path = saved(
        "eval_cases",
        [
            {
                "case_id": 1,
                "inputs": {"input": [{"role": "user", "content": "wipe lens"}]},
            }
        ],
    )
    assert "relevance mean | 1.0" in " ".join(
        run("evaluate", cases_path, "--index", index).split()
    )


def test_sync_applies_each_change_batch_to_index(spark, run, saved, tmp_path):
    documents_path = saved(
        "clean_docs",
        [{"path": "a", "modification_time": at(0), "clean_markdown_text": "first"}],
    )
    path_args = [
        arg
        for name in ("store", "index", "checkpoint")
        for arg in (f"--{name}", tmp_path / name)
    ]
    change_batches = [
        (
            [make_change(1, "a", 1, "second"), make_change(2, "b", 1, "other")],
            [("a", "second"), ("b", "other")],
        ),
        ([make_change(3, "a", 2, deleted=True)], [("b", "other")]),
    ]
    for changes, expected in change_batches:
        run(
            "sync",
            saved("doc_changes", changes),
            "--documents",
            documents_path,
            *path_args,
        )
        entries_df = VectorIndex.load(spark, str(tmp_path / "index")).entries
        assert sorted(collect_tuples(entries_df.select("path", "chunk"))) == expected


def test_ask_on_precomputed_vectors_fails_until_embedder_is_switched(
    run, saved, tmp_path
):
    chunks_path = saved(
        "embedded_chunks",
        [{"id": 1, "path": "a", "chunk": "Wipe the lens.", "embedding": [1.0] * 1024}],
    )
    run(
        "build",
        "vectors",
        chunks_path,
        "--index",
        tmp_path / "index",
        "--embedder",
        "outside",
    )
    with pytest.raises(EmbedderMismatchError, match="outside"):
        run("ask", "Wipe what?", "--index", tmp_path / "index")
    run("switch-embedder", "--index", tmp_path / "index")
    assert "Wipe the lens." in run("ask", "Wipe what?", "--index", tmp_path / "index")


def test_runs_builtin_query_by_name(run, data_dir):
    assert run("query", "stage_totals", data_dir).count("n_without_payload") == 4


@pytest.mark.parametrize(
    "arguments", [[], ["ask", "--index", "x"], ["query", "no_such_query", "x"]]
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage: shelfmark" in capsys.readouterr().err
