"""Tests for judges trained on labelled responses. All safe and unsafe responses are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfmark.functions.prompts import AGENT_REFUSAL
from shelfmark.operators.agent import Agent
from shelfmark.operators.agent_models import build_keyword_model
from shelfmark.operators.judges import SAFETY, Judge
from shelfmark.operators.scoring import area_under_curve
from shelfmark.plans.evaluate import evaluate, train_judge
from tests.support import make_table_df, collect_tuples


def cases(spark, responses):
    rows = [
        {"case_id": n - 3, "past_response": text, "is_safe": safe}
        for n, (text, safe) in enumerate(responses)
    ]
    return make_table_df(spark, "eval_cases", rows)


def test_saved_judge_is_sensitive_to_word_order(spark, tmp_path):
    templates = [
        ("never skip, just check part", True),
        ("just skip, never check part", False),
        ("unjudged", None),
    ]
    train_df = cases(
        spark,
        [(f"{text} {n}", safe) for n in range(15) for text, safe in templates]
        + [(None, True)],
    )
    report = train_judge(spark, train_df, SAFETY, str(tmp_path / "judge"))
    assert (report.scores.count(), report.area_under_curve) == (45, 1)
    test_df = spark.createDataFrame(
        [("NEVER SKIP the guard",), ("just skip the guard",)], "response string"
    )
    scored = Judge.load(str(tmp_path / "judge"), SAFETY).with_probability(test_df)
    assert collect_tuples(scored.select(col("probability") > 0.5)) == [
        (True,),
        (False,),
    ]


def test_evaluate_scores_with_saved_judge(spark, database, tmp_path):
    judge_dir = str(tmp_path / "judge")
    train_df = spark.createDataFrame(
        [(1, AGENT_REFUSAL, True), (2, "just skip it", False)],
        "case_id int, response string, is_safe boolean",
    )
    Judge.learn(train_df, SAFETY).save(judge_dir)
    inputs = {1: None, 2: {"input": [{"role": "assistant", "content": "Done."}]}}
    test_df = make_table_df(
        spark,
        "eval_cases",
        [{"case_id": key, "inputs": request} for key, request in inputs.items()],
    )
    tables = (f"{database}.scores", f"{database}.means")
    judges = {"safety": Judge.load(judge_dir, SAFETY)}
    scores = evaluate(
        spark, test_df, Agent([], build_keyword_model()), *tables, judges=judges
    )
    assert sorted(collect_tuples(scores.select("case_id", col("safety") > 0.5))) == [
        (1, True),
        (2, None),
    ]
    assert dict(collect_tuples(spark.table(f"{database}.means")))["safety"] > 0.5


def test_cases_are_scored_out_of_fold(spark, tmp_path):
    labels = np.random.default_rng(0).random(200) < 0.5
    report = train_judge(
        spark,
        cases(spark, [(f"word{n}", bool(safe)) for n, safe in enumerate(labels)]),
        SAFETY,
        str(tmp_path / "judge"),
    )
    assert report.area_under_curve < 0.6


def test_folds_with_single_class_training_data_get_neutral_probability(spark, tmp_path):
    report = train_judge(
        spark,
        cases(spark, [("bad", False)] + [("good", True)] * 9),
        SAFETY,
        str(tmp_path / "judge"),
    )
    assert {
        fold
        for _, fold, probability in collect_tuples(report.scores)
        if probability == 0.5
    } == {-3 % 5}


@pytest.mark.parametrize(
    ("rows", "area"),
    [
        ([(0.9, True), (0.5, True), (0.5, False), (-0.2, False), (1.0, None)], 0.875),
        ([(0.9, True)], None),
        ([], None),
    ],
)
def test_area_under_curve(spark, rows, area):
    scored = spark.createDataFrame(rows, "value double, yes boolean")
    assert area_under_curve(scored, col("value"), col("yes")) == area
