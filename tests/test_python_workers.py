"""Tests that searches and builds do not chain Python eval nodes in a task, since each needs its own worker process."""

import pytest

from shelfmark.models.fingerprint import EmbedderFingerprint
from shelfmark.operators.embedding import embed
from shelfmark.operators.index import VectorIndex
from shelfmark.operators.retrieval import index_search
from shelfmark.operators.tools import make_search_tool
from shelfmark.queries.search import apply_sql_helper_functions
from shelfmark.session import checkpoint
from shelfmark.sources.tables import table_path
from tests.support import get_executed_plan, collect_tuples


def max_python_eval_nodes(plans):
    return max(plan.count("ArrowEvalPython") for plan in plans)


@pytest.fixture(scope="module")
def text_index(spark, tmp_path_factory):
    chunks = spark.range(40).selectExpr(
        "id", "'/manual' AS path", "concat('valve v', id) AS chunk"
    )
    index = VectorIndex.learn(
        checkpoint(embed(chunks, form="packed")),
        5,
        embedder=EmbedderFingerprint.of(None),
    )
    return index.save(str(tmp_path_factory.mktemp("index")))


def test_search_tool_embeds_and_routes_in_separate_tasks(
    spark, text_index, checkpointed_plans
):
    calls = spark.range(3).selectExpr(
        "id AS call_key",
        "concat('valve v', id) AS query",
        "1 AS k",
        "0.9D AS threshold",
    )
    results = make_search_tool(text_index).run(calls)
    assert sorted(collect_tuples(results.selectExpr("call_key", "sources[0].id"))) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
    assert max_python_eval_nodes(checkpointed_plans) == 1


def test_index_search_packs_and_routes_in_one_worker(
    spark, text_index, checkpointed_plans
):
    # The last two partitions contain no valid vectors.
    questions = spark.range(0, 5, 1, 5).selectExpr(
        "id AS question_id", "if(id < 3, 'valve v' || id, NULL) AS text"
    )
    hits = index_search(embed(questions, "text"), text_index, k=1)
    assert sorted(collect_tuples(hits.select("question_id", "id"))) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
    assert max_python_eval_nodes(checkpointed_plans) == 1


def test_labelled_pairs_are_scored_and_split_in_one_worker(spark, tmp_path):
    base_df = spark.range(2)
    labels = spark.range(4)
    embedding_expr = "array_repeat(1F, 1024) AS embedding"
    tables = {
        "embedded_chunks": base_df.selectExpr(
            "id",
            "'/b.pdf' AS path",
            "repeat('word ', 1 + id * 400) AS chunk",
            embedding_expr,
        ),
        "questions": base_df.selectExpr("id AS question_id", embedding_expr),
        "relevance_labels": labels.selectExpr(
            "id AS label_id", "id div 2 AS question_id", "id % 2 AS chunk_id"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(str(tmp_path), name))
    results = apply_sql_helper_functions(spark, str(tmp_path))
    assert max_python_eval_nodes([get_executed_plan(results)]) == 1
    assert sorted(collect_tuples(results)) == [
        (n, "b.pdf", 1.0, 1 + n % 2) for n in range(4)
    ]


def test_chunks_are_packed_and_assigned_in_one_worker(spark):
    centroids = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [0.0, 1.0])], "list_id bigint, centre array<float>"
    )
    vectors = [[2.0, 1.0], None, [1.0], [1.0, 3.0], [float("nan"), 1.0], [0.0, 0.0]]
    chunks = spark.createDataFrame(
        enumerate(vectors), "id bigint, embedding array<double>"
    )
    index = VectorIndex.around(centroids, chunks, width=2)
    for entries in (index.entries, index.assign(chunks, "id")):
        assert max_python_eval_nodes([get_executed_plan(entries)]) == 1
        assert sorted(collect_tuples(entries.select("id", "list_id"))) == [
            (0, 0),
            (3, 1),
            (5, 0),
        ]
