"""Queries that evaluate retrieval and responses against human-labeled ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from shelfmark.models.hosted import HostedChat
from shelfmark.operators import judges, quality, scoring
from shelfmark.operators.retrieval import ANSWER_K, exact_search
from shelfmark.plans.evaluate import evaluate, judge_retrieval, train_judge
from shelfmark.plans.serve import open_agent
from shelfmark.queries.indexing import save_text_index
from shelfmark.session import checkpoint, create_scratch_database, new_scratch_folder
from shelfmark.sources.tables import load, load_repartitioned


def evaluate_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent on each evaluation case and score its response against the expected one."""
    database = create_scratch_database(spark)
    agent = open_agent(spark, save_text_index(spark, data_dir))
    cases = load(spark, data_dir, "eval_cases")
    return evaluate(
        spark, cases, agent, f"{database}.case_scores", f"{database}.mean_scores"
    )


def score_recorded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recorded responses for agreement with the expected answers, relevance and groundedness."""
    responses = scoring.get_recorded_responses(
        load_repartitioned(spark, data_dir, "eval_cases")
    )
    return scoring.score(responses).select("case_id", *scoring.ALL_SCORERS)


def evaluate_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and reciprocal rank of each question's top four hits against relevance labels."""
    questions = load(spark, data_dir, "questions")
    chunks = load(spark, data_dir, "embedded_chunks")
    hits = exact_search(questions, chunks.select("id", "embedding"))
    return quality.grade_hits(
        questions, hits, load(spark, data_dir, "relevance_labels"), chunks, ANSWER_K
    )


def calibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each similarity threshold separates relevant from irrelevant chunks, and flag the best."""
    grades = quality.latest_grades(load(spark, data_dir, "relevance_labels"))
    chunks = load_repartitioned(spark, data_dir, "embedded_chunks")
    return quality.calibrate(
        quality.score_pairs(grades, load(spark, data_dir, "questions"), chunks)
    )


def train_relevance_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a judge and return the held-out probability that each recorded response addresses its question."""
    return _predict_held_out_verdicts(spark, data_dir, judges.RELEVANCE, "relevant")


def train_safety_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a judge and return the held-out probability that each recorded response gives no unsafe advice."""
    return _predict_held_out_verdicts(spark, data_dir, judges.SAFETY, "safe")


def judge_answers_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdicts and a reason per response from the configured ``chat`` model, falling back to classifiers."""
    responses = scoring.get_recorded_responses(
        load(spark, data_dir, "eval_cases")
    ).filter(isnotnull("response"))
    if chat := HostedChat.configured(spark, "chat"):
        verdicts = checkpoint(judges.judge_by_chat(responses, chat))
    else:
        verdicts = judges.judge_by_classifiers(responses)
    return verdicts.select(
        "case_id", "relevant", "safe", "grounded", "reason", "judged_by"
    )


def judge_retrieved_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each recorded passage is relevant to its question, using a judge trained on human labels."""
    training_dfs = (
        load(spark, data_dir, table)
        for table in ("relevance_labels", "questions", "embedded_chunks")
    )
    judge = judges.train_passage_judge(*training_dfs)
    table = f"{create_scratch_database(spark)}.passage_verdicts"
    return judge_retrieval(
        spark, load(spark, data_dir, "eval_cases"), judge, table
    ).verdicts


def _predict_held_out_verdicts(
    spark: SparkSession, data_dir: str, criterion: judges.Criterion, output_col: str
) -> DataFrame:
    report = train_judge(
        spark,
        load(spark, data_dir, "eval_cases"),
        criterion,
        new_scratch_folder(spark, "judge"),
    )
    return report.scores.withColumn(
        output_col, col("probability") >= judges.NEUTRAL_PROBABILITY
    )
