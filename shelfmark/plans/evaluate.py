"""Jobs that evaluate the agent and train judges for later evaluations."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    to_json,
    transform,
    unhex,
    when,
)

from shelfmark.functions import history
from shelfmark.models.hosted import ChatModel
from shelfmark.operators.agent import Agent
from shelfmark.operators.judges import (
    NEUTRAL_PROBABILITY,
    Criterion,
    Judge,
    cross_validate,
    judge_passages,
)
from shelfmark.operators.scoring import (
    RESPONSE_SCORERS,
    Scorer,
    area_under_curve,
    get_recorded_responses,
    score,
)
from shelfmark.schemas import TABLE_SCHEMAS
from shelfmark.session import checkpoint, prepare_join_lookup
from shelfmark.sources.tables import as_dataframe, overwrite_table

log = logging.getLogger(__name__)

EVALUATION_SESSION = "evaluation-session"


class JudgeReport(NamedTuple):
    """Out-of-fold ``probability`` for each case, and the ROC AUC against human labels."""

    scores: DataFrame
    area_under_curve: float | None


class PassageReport(NamedTuple):
    """Relevance verdict for each retrieved passage, and the mean precision across cases."""

    verdicts: DataFrame
    mean_precision: float | None


def evaluate(
    spark: SparkSession,
    cases: DataFrame | str,
    agent: Agent,
    score_table: str,
    summary_table: str,
    scorers: Mapping[str, Scorer] = RESPONSE_SCORERS,
    judges: Mapping[str, Judge] | None = None,
) -> DataFrame:
    """Run the agent on every case, save the per-case scores and their means, and return the per-case scores.

    Each entry in ``judges`` adds a probability column named after its key. Expected responses are
    joined only after the agent has run, so they cannot leak to any model.
    """
    judges = judges or {}
    cases = as_dataframe(spark, cases, TABLE_SCHEMAS["eval_cases"])
    input_messages = transform(
        "inputs.input",
        lambda turn: history.item(role=turn["role"], content=turn["content"]),
    )
    responses_df = agent.run(
        cases.select("case_id", input_messages.alias("input"))
    ).select(
        "case_id",
        history.last_user_message("messages").alias("question"),
        history.item_text(history.last_item("output")).alias("response"),
        size(history.get_function_calls("output")).alias("n_searches"),
        col("sources.chunk").alias("passages"),
    )
    scored_df = score(
        responses_df.join(cases.select("case_id", "expected_response"), "case_id"),
        scorers,
    )
    for name, judge in judges.items():
        scored_df = judge.with_probability(scored_df, name).withColumn(
            name, when(isnotnull("response"), col(name))
        )
    score_names = [*scorers, *judges]
    session_id = lit(EVALUATION_SESSION).alias("session_id")
    overwrite_table(
        scored_df.select("case_id", session_id, "response", "n_searches", *score_names),
        score_table,
    )

    means_df = spark.table(score_table).agg(
        *(avg(col(name).cast("double")).alias(name) for name in score_names)
    )
    overwrite_table(means_df.unpivot([], score_names, "scorer", "mean"), summary_table)
    return spark.table(score_table)


def judge_retrieval(
    spark: SparkSession,
    cases: DataFrame | str,
    judge: Judge | ChatModel,
    verdict_table: str,
) -> PassageReport:
    """Judge the relevance of each passage retrieved in a previous run to its question, and save the verdicts.

    Question-passage pairs are deduplicated case-insensitively before judging, so duplicates get the same score.
    """
    responses_df = get_recorded_responses(
        as_dataframe(spark, cases, TABLE_SCHEMAS["eval_cases"])
    )
    passages_df = responses_df.select(
        "case_id", "question", posexplode("passages").alias("passage_no", "passage")
    )
    pair_hash = unhex(sha2(to_json(array(lower("question"), lower("passage"))), 256))
    passages_df = passages_df.withColumn("pair", pair_hash)
    judged_df = judge_passages(
        passages_df.select("pair", "question", "passage").dropDuplicates(["pair"]),
        judge,
    )
    is_relevant = col("probability") >= NEUTRAL_PROBABILITY
    verdicts_df = passages_df.join(
        prepare_join_lookup(judged_df.select("pair", "probability"), length("pair")),
        "pair",
    ).select(
        "case_id",
        "passage_no",
        "probability",
        is_relevant.alias("relevant"),
        avg(is_relevant.cast("double"))
        .over(Window.partitionBy("case_id"))
        .alias("case_precision"),
    )
    overwrite_table(verdicts_df, verdict_table)
    (mean_precision,) = (
        spark.table(verdict_table)
        .filter("passage_no = 0")
        .agg(avg("case_precision"))
        .first()
    )
    log.info("The mean share of relevant passages is %s", mean_precision)
    return PassageReport(spark.table(verdict_table), mean_precision)


def train_judge(
    spark: SparkSession, cases: DataFrame | str, criterion: Criterion, judge_folder: str
) -> JudgeReport:
    """Cross-validate a judge on human labels, then save a judge trained on all labels to a new folder."""
    held_out_df, judge = cross_validate(
        get_recorded_responses(as_dataframe(spark, cases, TABLE_SCHEMAS["eval_cases"])),
        criterion,
    )
    held_out_df = checkpoint(held_out_df)
    auc = area_under_curve(held_out_df, col("probability"), col(criterion.verdict))
    log.info(
        "The judge of %s has a held-out area under the curve of %s",
        criterion.verdict,
        auc,
    )
    if judge.model is None:
        log.warning(
            "No judge was saved: %s needs both verdicts to learn from",
            criterion.verdict,
        )
    else:
        judge.save(judge_folder)
    return JudgeReport(held_out_df.select("case_id", "fold", "probability"), auc)
