"""Tests that index building and answering avoid unnecessary shuffles of large vector and text columns."""

from shelfmark.operators.clustering import train_ivf_lists
from shelfmark.operators.index import VectorIndex
from shelfmark.plans import answer
from tests.support import get_executed_plan, collect_tuples


def make_circle_vectors(spark, n_rows, n_distinct):
    embedding_expr = f"array(float(cos(id % {n_distinct})), float(sin(id % {n_distinct}))) AS embedding"
    return spark.range(0, n_rows, 1, 4).selectExpr("id", embedding_expr)


def test_deduplication_does_not_shuffle_vectors(spark, settings, checkpointed_plans):
    def train_centroids():
        return sorted(
            collect_tuples(
                train_ivf_lists(
                    make_circle_vectors(spark, 130, 100), 10, width=2
                ).centres
            )
        )

    baseline_centroids = train_centroids()
    assert sum(n_vectors for _, _, n_vectors in baseline_centroids) == 130
    assert "first(embedding" not in "".join(checkpointed_plans)
    settings({"spark.shelfmark.maxBroadcastBytes": "1"})
    assert train_centroids() == baseline_centroids


def test_aggregated_sources_are_not_reshuffled(
    spark, settings, database, tmp_path, monkeypatch
):
    plans = []
    overwrite_table = answer.overwrite_table

    def record_plan_and_overwrite(df, table_name):
        plans.append(get_executed_plan(df))
        return overwrite_table(df, table_name)

    monkeypatch.setattr(answer, "overwrite_table", record_plan_and_overwrite)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    chunks = make_circle_vectors(spark, 20, 20).selectExpr(
        "*", "'/manual' AS path", "concat('valve v', id) AS chunk"
    )
    VectorIndex.learn(chunks, 10, width=2).save(str(tmp_path))
    questions = make_circle_vectors(spark, 600, 20).selectExpr(
        "id AS question_id", "'valve' AS question", "embedding"
    )
    answers = answer.answer_from_index(
        spark, str(tmp_path), questions, f"{database}.answers"
    )
    assert sorted(collect_tuples(answers.select("question_id", "answer"))) == [
        (n, f"valve v{n % 20}") for n in range(600)
    ]
    assert plans[0].count("Exchange hashpartitioning(question_id") == 2
