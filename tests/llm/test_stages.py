import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

import corpus_pipeline
from shelfmark.llm.stages import run_stages
from tests.llm.samples import documents
from tests.support import collect_tuples


def even(spark, docs, data_dir):
    return docs.filter("doc_id % 2 = 0")


def upper(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def failing(spark, docs, data_dir):
    return docs.withColumn(
        "text", when(col("doc_id") == 2, raise_error("stopped")).otherwise("half done")
    )


@pytest.fixture
def folders(spark, tmp_path):
    documents(spark, ["a", "b", "c"]).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path), f"{tmp_path}/work"


def test_failed_run_resumes_from_last_completed_stage(spark, folders):
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(spark, [("first", even), ("second", failing)], *folders)
    outputs = run_stages(spark, [("first", failing), ("second", upper)], *folders)
    assert [(output.stage, output.n_rows) for output in outputs] == [
        ("first", 2),
        ("second", 2),
    ]
    assert sorted(
        collect_tuples(spark.read.parquet(outputs[-1].folder).select("doc_id", "text"))
    ) == [(0, "A"), (2, "C")]
    assert (
        run_stages(spark, [("first", failing), ("second", failing)], *folders)
        == outputs
    )


def test_rejects_stale_outputs_when_input_changes(spark, folders):
    run_stages(spark, [("first", even), ("second", upper)], *folders)
    with pytest.raises(ValueError, match="Stage second"):
        run_stages(spark, [("other", upper), ("second", upper)], *folders)
    documents(spark, ["d"]).write.parquet(f"{folders[0]}/documents.parquet", "append")
    with pytest.raises(ValueError, match="Stage first"):
        run_stages(spark, [("first", even)], *folders)


def test_cli_reports_all_stages_including_empty_outputs(
    spark, folders, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "get_session", lambda: spark)
    stages = [
        ("even", even),
        ("none", lambda spark, docs, data_dir: docs.filter("false")),
        ("upper", upper),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main(list(folders))
    reported_counts = [
        line.split()[:2] for line in capsys.readouterr().out.splitlines()
    ]
    assert reported_counts == [["even", "2"], ["none", "0"], ["upper", "0"]]
