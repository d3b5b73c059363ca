"""Tests that exact search matches a brute-force ranking, both within and above the broadcast limits."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfmark.functions import ranking
from shelfmark.operators import similarity, sql_functions, tiling
from shelfmark.operators.retrieval import exact_search, text_search
from shelfmark.operators.sql_functions import register_helpers, register_search
from tests import naive
from tests.support import (
    assert_same_rows,
    close,
    make_table_df,
    get_executed_plan,
    collect_tuples,
)
from tests.vectors import WIDTH, make_chunk_rows, make_question_rows

HIT_COLUMNS = ("question_id", "rank", "id", "path", "score")


def expected_hits(own_settings=False, own_folder=False):
    hits = []
    for row in make_question_rows():
        folder = row["folder"] or "" if own_folder else ""
        candidates = [
            chunk
            for chunk in make_chunk_rows()
            if chunk["path"].replace("dbfs:", "").startswith(folder)
        ]
        if naive.usable(row["embedding"], WIDTH) and candidates:
            search_args = (row["k"], row["threshold"]) if own_settings else (4,)
            matches = naive.Corpus(candidates, width=WIDTH).search(
                row["embedding"], *search_args
            )
            hits += [
                (row["question_id"], rank, hit["id"], hit["path"], hit["score"])
                for rank, hit in enumerate(matches, 1)
            ]
    return hits


@pytest.fixture
def questions(spark):
    return make_table_df(spark, "questions", make_question_rows())


@pytest.fixture
def chunks(spark):
    return make_table_df(spark, "embedded_chunks", make_chunk_rows())


def test_applies_per_question_k_and_threshold(questions, chunks, either_plan):
    hits = exact_search(
        questions, chunks, k=col("k"), threshold=col("threshold"), width=WIDTH
    )
    assert_same_rows(
        collect_tuples(hits.select(*HIT_COLUMNS)), expected_hits(own_settings=True)
    )
    assert "NestedLoop" not in get_executed_plan(
        hits
    ) and "Cartesian" not in get_executed_plan(hits)


def test_folder_filter_is_applied_before_ranking(questions, chunks, either_plan):
    hits = exact_search(questions, chunks, folder=col("folder"), width=WIDTH)
    assert_same_rows(
        collect_tuples(hits.select(*HIT_COLUMNS)), expected_hits(own_folder=True)
    )


def test_small_arrow_batches_do_not_change_results(questions, chunks, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    assert_same_rows(
        collect_tuples(
            exact_search(questions, chunks, width=WIDTH).select(*HIT_COLUMNS)
        ),
        expected_hits(),
    )


def test_pruning_duplicate_vectors_does_not_change_results(
    questions, chunks, monkeypatch
):
    monkeypatch.setattr(ranking, "MANY_QUERIES", 1)
    hits = exact_search(
        questions, chunks.coalesce(1), folder=col("folder"), width=WIDTH
    )
    assert_same_rows(
        collect_tuples(hits.select(*HIT_COLUMNS)), expected_hits(own_folder=True)
    )


def test_flushing_matches_early_does_not_change_results(
    questions, chunks, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(similarity, "MAX_HELD_MATCHES", 10)
    assert_same_rows(
        collect_tuples(
            exact_search(questions, chunks, width=WIDTH).select(*HIT_COLUMNS)
        ),
        expected_hits(),
    )


def test_does_not_broadcast_above_limits(
    questions, chunks, tiny_limits, checkpointed_plans
):
    plan = get_executed_plan(exact_search(questions, chunks, width=WIDTH)) + "".join(
        checkpointed_plans
    )
    assert "FlatMapCoGroupsInArrow" in plan and "Broadcast" not in plan


def test_prunes_blocks_that_cannot_contain_hits(spark, settings, monkeypatch):
    settings(
        {
            "spark.shelfmark.maxBroadcastVectors": "40",
            "spark.shelfmark.maxTaskVectors": "200",
        }
    )
    n_pairs = spark.sparkContext.accumulator(0)
    original = tiling.Queries

    class CountingQueries(original):
        def best_matches(self, candidates):
            n_pairs.add(len(self.rows) * len(candidates.ids))
            return original.best_matches(self, candidates)

    monkeypatch.setattr(tiling, "Queries", CountingQueries)
    rng = np.random.default_rng(0)
    vectors = (
        30 * np.eye(WIDTH)[rng.integers(0, WIDTH, 2100)]
        + rng.integers(-2, 3, (2100, WIDTH))
    ).tolist()
    chunk_rows = [
        {"id": n, "embedding": vector}
        for n, vector in enumerate([*vectors[100:], [0.0] * WIDTH])
    ]
    question_rows = [
        {"question_id": n, "embedding": vector}
        for n, vector in enumerate([*vectors[:100], [-1.0] * WIDTH])
    ]
    hits = exact_search(
        make_table_df(spark, "questions", question_rows),
        make_table_df(spark, "embedded_chunks", chunk_rows),
        width=WIDTH,
    )
    corpus = naive.Corpus(chunk_rows, width=WIDTH)
    expected = [
        (row["question_id"], rank, hit["id"], hit["score"])
        for row in question_rows
        for rank, hit in enumerate(corpus.search(row["embedding"], 4), 1)
    ]
    assert_same_rows(
        collect_tuples(hits.select("question_id", "rank", "id", "score")), expected
    )
    assert 0 < n_pairs.value < len(question_rows) * len(chunk_rows) / 5


def test_empty_input_returns_no_hits(questions, chunks, either_plan):
    assert exact_search(questions.limit(0), chunks, width=WIDTH).count() == 0
    assert exact_search(questions, chunks.limit(0), width=WIDTH).count() == 0


def test_text_search_uses_same_embedder_for_question_list_and_chunks(spark):
    def embed_vowel_counts(texts):
        return [[text.count(vowel) for vowel in "aeiou"] for text in texts]

    chunks = spark.createDataFrame(
        [(1, "banana"), (2, "kiwi"), (3, "...")], "id bigint, chunk string"
    )
    hits = text_search(
        ["iii", "?", "aaa"], chunks, k=2, embedder=embed_vowel_counts
    ).select("question_id", "rank", "id")
    assert sorted(collect_tuples(hits)) == [(0, 1, 2), (0, 2, 1), (2, 1, 1), (2, 2, 2)]


def test_text_lookup_reads_only_files_containing_hits(
    spark, questions, chunks, tmp_path
):
    chunks.repartition(20).write.parquet(str(tmp_path / "chunks"))
    stored_chunks = spark.read.parquet(str(tmp_path / "chunks"))
    file_by_id = dict(collect_tuples(stored_chunks.select("id", "_metadata.file_name")))
    expected = [hit for hit in expected_hits() if hit[0] == 0]
    hits = exact_search(questions.filter("question_id = 0"), stored_chunks, width=WIDTH)
    for name in set(file_by_id.values()) - {file_by_id[hit[2]] for hit in expected}:
        (tmp_path / "chunks" / name).write_bytes(b"made unreadable for the test")
    assert_same_rows(collect_tuples(hits.select(*HIT_COLUMNS)), expected)


def test_search_from_sql(spark, questions, chunks, database, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    chunks.repartition(3).write.saveAsTable(f"{database}.library")
    register_search(spark, f"{database}.library", "find", WIDTH)
    hits = spark.sql(
        "SELECT question_id, hit.* FROM {asked} q, LATERAL find(q.embedding, q.k, q.threshold) hit",
        asked=questions,
    )
    assert_same_rows(collect_tuples(hits), expected_hits(own_settings=True))
    assert f"FileScan parquet spark_catalog.{database}.library" in get_executed_plan(
        hits
    )

    vector = make_question_rows()[0]["embedding"]
    corpus = naive.Corpus(make_chunk_rows(), width=WIDTH)
    vector_literal = f"array({', '.join(f'{x}F' for x in vector)})"
    for extra_args, k, threshold in [
        ("", 3, 0.65),
        (", 50", 50, 0.65),
        (", threshold => 0.98", 3, 0.98),
    ]:
        result = spark.sql(
            f"SELECT id FROM find({vector_literal}{extra_args}) ORDER BY rank"
        )
        assert collect_tuples(result) == [
            (hit["id"],) for hit in corpus.search(vector, k, threshold)
        ]
        assert "Cartesian" not in get_executed_plan(result)


def test_batch_search_from_sql_unpacks_each_block_once(
    spark, questions, chunks, settings, monkeypatch
):
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.shelfmark.maxTaskVectors": "100",
        }
    )
    n_unpacked = spark.sparkContext.accumulator(0)
    as_candidates = sql_functions._as_candidates

    def counting_as_candidates(rows):
        n_unpacked.add(len(rows))
        return as_candidates(rows)

    monkeypatch.setattr(sql_functions, "_as_candidates", counting_as_candidates)
    register_search(spark, chunks, "find", WIDTH)
    questions.createOrReplaceTempView("asked")
    hits = spark.sql("EXECUTE IMMEDIATE find_for USING 'asked'")
    assert_same_rows(collect_tuples(hits), expected_hits(own_settings=True))
    corpus = naive.Corpus(make_chunk_rows(), width=WIDTH)
    assert n_unpacked.value == len(corpus.chunks)
    assert "Cartesian" not in get_executed_plan(
        hits
    ) and "Join" not in get_executed_plan(hits)

    questions.filter("question_id = 0").select(
        "question_id", "embedding"
    ).createOrReplaceTempView("plain")
    vector = make_question_rows()[0]["embedding"]
    result = (
        spark.sql("EXECUTE IMMEDIATE find_for USING 'plain'")
        .orderBy("rank")
        .select("id")
    )
    assert collect_tuples(result) == [
        (hit["id"],) for hit in corpus.search(vector, 3, 0.65)
    ]
    union_sql = "SELECT * FROM find_blocks UNION ALL SELECT * FROM find_calls(TABLE(plain), k => 999, threshold => 0.9)"
    result = spark.sql(
        f"SELECT id FROM find_match(TABLE({union_sql}) PARTITION BY stripe ORDER BY is_batch)"
    )
    assert sorted(collect_tuples(result)) == sorted(
        (hit["id"],) for hit in corpus.search(vector, 999, 0.9)
    )


def test_helpers_from_sql(spark):
    register_helpers(spark, width=2)
    expected_by_expr = {
        "cosine(array(1F, 0F), array(3F, 4F))": 0.6,
        "cosine(array(0F, 0F), array(3F, 4F))": 0.0,
        "cosine(array(1F), array(3F, 4F))": None,
        "unit_length(array(3F, 4F))": [0.6, 0.8],
        "unit_length(array(0F))": [0.0],
        "unit_length(array(float('NaN')))": None,
        "file_name('a/b.pdf')": "b.pdf",
        "chunk_text('aa bb cc', 6, 3)": ["aa bb", "bb cc"],
    }
    assert close(
        collect_tuples(spark.sql(f"SELECT {', '.join(expected_by_expr)}"))[0],
        tuple(expected_by_expr.values()),
    )
