"""Tests for restarting streams with new input and replaying their last micro-batch. All events are synthetic."""

import os

import pytest
from shelfmark.operators.index import VectorIndex
from shelfmark.plans.refresh import ChunkStore
from shelfmark.sources.folders import read_batches, write_batch
from shelfmark.streaming import indexing, monitoring
from tests import pdfs
from tests.support import at, call, make_change, make_table_df, item, collect_tuples


@pytest.fixture
def folders(tmp_path):
    return {
        name: str(tmp_path / name)
        for name in ("feed", "out", "quarantine", "index", "checkpoint")
    }


@pytest.fixture
def deliver(spark, folders, tmp_path):
    """Run a stream once per input batch, deleting its last checkpoint commit each time to force a replay."""

    def run_with_replay(table, batches, start_query):
        for rows in batches:
            make_table_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
                folders["feed"]
            )
            start_query().awaitTermination()
            last_batch_id = max(
                int(path.name)
                for path in (tmp_path / "checkpoint/commits").glob("[0-9]*")
            )
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (tmp_path / "checkpoint/commits" / name).unlink()
        start_query().awaitTermination()

    return run_with_replay


def read_written_rows(spark, folder, *columns):
    return sorted(collect_tuples(read_batches(spark, folder).select(*columns or "*")))


def event(
    event_id,
    request_id,
    minute,
    output_item=None,
    late=0,
    kind="response.output_item.done",
):
    timestamps = {"emitted_at": at(minute), "logged_at": at(minute + late)}
    return {
        "event_id": event_id,
        "request_id": request_id,
        "seq": 0,
        "event_type": kind,
        "item": output_item,
        **timestamps,
    }


def test_files_are_ingested_exactly_once_regardless_of_age(spark, folders, tmp_path):
    (tmp_path / "feed/_old").mkdir(parents=True)
    for name, content, mtime in [
        ("a.pdf", pdfs.build_from_page_texts("one", ""), 2e9),
        ("_old/b.txt", b"two", 1e3),
        ("c", b"\xff", 1e3),
        (".empty", b"", 1e3),
    ]:
        (tmp_path / "feed" / name).write_bytes(content)
        os.utime(tmp_path / "feed" / name, (mtime, mtime))
        query = indexing.ingest_files(
            spark,
            *(folders[name] for name in ("feed", "out", "quarantine", "checkpoint")),
        )
        query.awaitTermination()
        assert all(
            source.description.startswith("FileStreamSource")
            for source in query.lastProgress.sources
        )
    assert read_written_rows(spark, folders["out"], "path", "page_num", "text") == [
        ("_old/b.txt", 1, "two"),
        ("a.pdf", 1, "one"),
        ("a.pdf", 2, ""),
    ]
    assert read_written_rows(spark, folders["quarantine"], "path", "problem") == [
        (".empty", "empty"),
        ("c", "unsupported"),
    ]


def test_file_arriving_after_batch_failure_is_ingested_on_restart(
    spark, folders, tmp_path, monkeypatch
):
    def ingest(name):
        (tmp_path / "feed" / name).write_text(name)
        paths = (folders[key] for key in ("feed", "out", "quarantine", "checkpoint"))
        indexing.ingest_files(spark, *paths).awaitTermination()

    (tmp_path / "feed").mkdir()
    with monkeypatch.context() as patched, pytest.raises(Exception, match="by zero"):
        patched.setattr(indexing.landing, "unreadable_files", lambda files: 1 / 0)
        ingest("first")
    ingest("second")
    assert read_written_rows(spark, folders["out"], "text") == [("first",), ("second",)]


def test_late_change_does_not_overwrite_newer_change(spark, folders, deliver):
    first_batch = [
        make_change(1, "a", 9, "new"),
        make_change(2, "b", 9, deleted=True),
        make_change(3, "c", 1, deleted=True),
    ]
    second_batch = [
        make_change(4, "a", 1, "old"),
        make_change(5, "b", 1, "old"),
        make_change(6, "c", 2, "back"),
        *first_batch,
    ]
    deliver(
        "doc_changes",
        [first_batch, second_batch],
        lambda: indexing.sync_chunks(
            spark, folders["feed"], folders["out"], folders["checkpoint"]
        ),
    )
    assert sorted(
        collect_tuples(ChunkStore(spark, folders["out"]).read().select("path", "chunk"))
    ) == [
        ("a", "new"),
        ("c", "back"),
    ]


def test_vectors_are_added_to_trained_index_exactly_once(spark, folders, deliver):
    def make_chunk(chunk_id, vector):
        return {"id": chunk_id, "path": "p", "chunk": "text", "embedding": vector}

    basis_chunks = [make_chunk(1, [1.0, 0.0]), make_chunk(2, [0.0, 1.0])]
    training_df = make_table_df(spark, "embedded_chunks", basis_chunks).selectExpr(
        "*", "0 AS chunk_no"
    )
    list_ids = dict(
        collect_tuples(
            VectorIndex.learn(training_df, 1, width=2)
            .save(folders["index"])
            .entries.select("id", "list_id")
        )
    )
    deliver(
        "embedded_chunks",
        [
            [make_chunk(3, [5.0, 1.0]), make_chunk(4, None)],
            [make_chunk(5, [1.0, 5.0]), make_chunk(6, [1.0])],
        ],
        lambda: indexing.add_vectors(
            spark,
            folders["feed"],
            folders["index"],
            folders["quarantine"],
            folders["checkpoint"],
        ),
    )
    assert sorted(
        collect_tuples(
            VectorIndex.load(spark, folders["index"]).entries.select("id", "list_id")
        )
    ) == [
        (1, list_ids[1]),
        (2, list_ids[2]),
        (3, list_ids[1]),
        (5, list_ids[2]),
    ]
    assert read_written_rows(spark, folders["quarantine"], "id", "reason") == [
        (4, "missing"),
        (6, "wrong_width"),
    ]


def test_unmatched_tool_calls_persist_across_restarts(spark, folders, deliver):
    call_output = item(type="function_call_output", call_id="c1")
    first_batch = [
        event(5, 1, 3, call("{}", "second")),
        event(6, 2, 0, call("{}")),
        event(7, 3, 0, call_output),
    ]
    second_batch = [
        event(8, 1, 1, call_output, late=9999),
        event(4, 1, 2, call("{}", "first")),
        event(9, 2, 0, call_output, kind="error"),
        *first_batch,
    ]
    deliver(
        "agent_events",
        [first_batch, second_batch],
        lambda: monitoring.track_tool_calls(
            spark, folders["feed"], folders["out"], folders["checkpoint"]
        ),
    )
    assert sorted(
        collect_tuples(monitoring.read_tool_call_pairs(spark, folders["out"]))
    ) == [
        (1, "c1", "paired", "first", -60_000),
        (2, "c1", "no_output", "search_documents", None),
        (3, "c1", "no_call", None, None),
    ]


def test_late_events_update_hourly_aggregates(spark, folders, deliver):
    first_batch = [event(1, 1, 0, call("{}"), late=10), event(2, 1, 5000)]
    second_batch = [
        *first_batch,
        event(3, 1, 59, late=6000),
        event(4, 2, 30, call("{}"), late=11, kind="error"),
    ]
    deliver(
        "agent_events",
        [first_batch, second_batch],
        lambda: monitoring.track_traffic(
            spark, folders["feed"], folders["out"], folders["checkpoint"]
        ),
    )
    hourly_traffic = sorted(
        collect_tuples(monitoring.read_hourly_traffic(spark, folders["out"]))
    )
    assert hourly_traffic == [(at(0), 3, 2, 1, 1, 2), (at(4980), 1, 1, 0, 0, 0)]


def test_failure_between_count_and_state_writes_does_not_double_count(
    spark, folders, deliver, monkeypatch
):
    def start_query():
        return monitoring.track_traffic(
            spark, folders["feed"], folders["out"], folders["checkpoint"]
        )

    def write_then_fail(*args):
        write_batch(*args)
        raise ConnectionError("stopped")

    first_batch = [event(1, 1, 0), event(2, 1, 100_000)]
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(monitoring, "write_batch", write_then_fail)
        deliver("agent_events", [first_batch], start_query)
    deliver("agent_events", [[*first_batch, event(3, 1, 1)]], start_query)
    hourly_traffic = monitoring.read_hourly_traffic(spark, folders["out"])
    assert sorted(collect_tuples(hourly_traffic.select("n_events", "n_requests"))) == [
        (1, 1),
        (2, 1),
    ]
