"""Tests for the reply cache, using a fake model that logs each call to a directory."""

import json
import time
import uuid
from collections import Counter
from itertools import accumulate

import pytest

from shelfmark.models.hosted import RateLimited, RequestRefused
from shelfmark.operators.replies import CallReport, ReplyCache, RunAbortedError
from shelfmark.plans.embed import embed_table
from shelfmark.plans.replies import save_replies
from tests.support import collect_tuples


@pytest.fixture
def ledger(tmp_path):
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "replies")


def make_recording_embedder(log_dir, name="made-up", before=lambda texts: None):
    """Return a fake embedder for numeric strings that logs each successful call with its start and end times."""

    def embed(texts):
        start_time = time.time()
        before(texts)
        (log_dir / uuid.uuid4().hex).write_text(
            json.dumps([texts, start_time, time.time()])
        )
        return [[float(text)] for text in texts]

    embed.name = name
    return embed


def calls(log_dir):
    return [json.loads(file.read_text()) for file in log_dir.iterdir()]


def paid(log_dir):
    return Counter(int(text) for texts, _, _ in calls(log_dir) for text in texts)


def numbers(spark, n):
    """Return a DataFrame of numeric strings in which a third of the rows share one value and one row is null."""
    return spark.range(-1, n, 1, 3).selectExpr(
        "id", "string(nullif(if(id % 3 = 0, 0, id), -1)) AS chunk"
    )


def test_restart_reuses_cached_replies_and_retries_failed_calls(
    spark, database, ledger, folder, settings
):
    def enforce_quota(texts):
        if len(list(ledger.iterdir())) >= 5:
            raise ConnectionError("out of quota")

    settings({"spark.shelfmark.maxTaskCalls": "2"})
    table = f"{database}.vectors"
    cache = ReplyCache(folder, concurrency=2, label="first")
    with pytest.raises(RunAbortedError, match="out of quota"):
        save_replies(
            spark,
            numbers(spark, 200),
            make_recording_embedder(ledger, before=enforce_quota),
            cache,
            table,
        )
    n_cached = len(paid(ledger))
    distinct_inputs = {n if n % 3 else 0 for n in range(200)}
    assert 0 < n_cached < len(distinct_inputs) and not spark.catalog.tableExists(table)

    report = save_replies(
        spark,
        numbers(spark, 200).repartition(5),
        make_recording_embedder(ledger),
        folder,
        table,
    )
    assert (
        paid(ledger) == Counter(distinct_inputs)
        and max(len(texts) for texts, _, _ in calls(ledger)) == 15
    )
    assert (report.n_sent, report.n_reused) == (
        len(distinct_inputs) - n_cached,
        200 - len(distinct_inputs) + n_cached,
    )
    rows = collect_tuples(spark.table(table).select("chunk", "reply", "paid_in"))
    assert len(rows) == 201 and all(
        reply == (text and [float(text)]) for text, reply, _ in rows
    )
    assert (
        len({text for text, _, run_label in rows if run_label == "first"}) == n_cached
    )


def test_cache_is_keyed_by_model_name_and_rejects_unnamed_models(
    spark, database, ledger, folder
):
    for name in ("one", "other", "one"):
        save_replies(
            spark,
            numbers(spark, 3),
            make_recording_embedder(ledger, name),
            folder,
            f"{database}.vectors",
        )
    assert paid(ledger) == {0: 2, 1: 2, 2: 2}
    with pytest.raises(ValueError, match="needs a name"):
        save_replies(
            spark, numbers(spark, 3), lambda texts: [], folder, f"{database}.vectors"
        )


def test_calls_run_in_parallel_within_concurrency_limit(
    spark, database, ledger, folder
):
    cores = spark.sparkContext.defaultParallelism
    model = make_recording_embedder(ledger, before=lambda texts: time.sleep(0.3))
    cache = ReplyCache(folder, concurrency=2 * cores)
    save_replies(
        spark,
        numbers(spark, 12 * cores),
        model,
        cache,
        f"{database}.vectors",
        batch_size=1,
    )
    call_events = sorted(
        event for _, start, end in calls(ledger) for event in ((start, 1), (end, -1))
    )
    assert cores < max(accumulate(delta for _, delta in call_events)) <= 2 * cores


def test_chat_retries_after_rate_limit_and_resends_rejected_requests_on_rerun(
    spark, database, ledger, folder
):
    def chat(prompt):
        if not (ledger / prompt).exists():
            (ledger / prompt).touch()
            raise RateLimited(0.01) if prompt != "1" else RequestRefused("not now")
        return f"re: {prompt}"

    cache = ReplyCache(folder)
    table = f"{database}.replies"
    for expected_row, expected_report in [
        ((None, "not now"), CallReport(3, 1, 1, 3)),
        (("re: 1", None), CallReport(1, 3, 0, 1)),
    ]:
        options = {"reply_type": "string", "batch_size": None}
        assert (
            save_replies(
                spark,
                numbers(spark, 4),
                cache.around(chat, "chat"),
                cache,
                table,
                **options,
            )
            == expected_report
        )
        actual = collect_tuples(
            spark.table(table)
            .filter("id IN (1, 2)")
            .orderBy("id")
            .select("reply", "error")
        )
        assert actual == [expected_row, ("re: 2", None)]


def test_embedding_jobs_share_cache_through_wrapped_model(
    spark, database, ledger, folder
):
    def reject_seven(texts):
        if "7" in texts:
            raise RequestRefused("made up")

    model = ReplyCache(folder).around(
        make_recording_embedder(ledger, before=reject_seven)
    )
    table = f"{database}.vectors"
    embed_table(spark, numbers(spark, 6), table, model)
    report = embed_table(
        spark, numbers(spark, 9), f"{database}.units", model, form="unit"
    )
    assert (report.n_calls, report.n_reused, report.n_refused, report.width) == (
        1,
        7,
        1,
        1,
    )
    assert paid(ledger) == Counter([0, 1, 2, 4, 5, 8])
