"""Evaluation metrics for rows with ``question``, ``response``, ``expected_response`` and ``passages``."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    count_if,
    floor,
    isnotnull,
    lit,
    size,
    try_divide,
    when,
)

from shelfmark.functions.history import last_user_message
from shelfmark.functions.text import token_set, tokens

# Builds a score expression from the columns above and their tokens. ``response_tokens`` and
# ``expected_tokens`` are ordered sequences; ``question_tokens`` and ``passage_tokens`` are sets.
Scorer = Callable[[], Column]


def token_recall(reference: Column, candidate: Column) -> Column:
    """Return the fraction of distinct ``reference`` tokens found in ``candidate``; null if ``reference`` is empty."""
    return try_divide(
        size(array_intersect(reference, candidate)), size(array_distinct(reference))
    )


def exact_match() -> Column:
    """Check whether the response and the expected response have the same token sequence."""
    return when(
        isnotnull("expected_response"), col("response_tokens") == col("expected_tokens")
    )


def token_f1() -> Column:
    """Return the F1 score of the response and expected token sets, or 1 if both are empty."""
    total_size = size(array_distinct("response_tokens")) + size(
        array_distinct("expected_tokens")
    )
    f1 = try_divide(
        2 * size(array_intersect("response_tokens", "expected_tokens")), total_size
    )
    return when(isnotnull("expected_response"), coalesce(f1, lit(1.0)))


def relevance() -> Column:
    """Return the fraction of question tokens that appear in the response."""
    return token_recall(col("question_tokens"), col("response_tokens"))


def groundedness() -> Column:
    """Return the fraction of response tokens that appear in the passages."""
    return token_recall(col("response_tokens"), col("passage_tokens"))


RESPONSE_SCORERS: Mapping[str, Scorer] = {
    "exact_match": exact_match,
    "token_f1": token_f1,
    "relevance": relevance,
}
ALL_SCORERS: Mapping[str, Scorer] = {**RESPONSE_SCORERS, "groundedness": groundedness}


def get_recorded_responses(cases: DataFrame) -> DataFrame:
    """Map each evaluation case's recorded run to the columns that scorers and judges expect."""
    recorded = cases.withColumnsRenamed(
        {"past_response": "response", "past_context": "passages"}
    )
    return recorded.withColumn("question", last_user_message("inputs.input")).drop(
        "inputs"
    )


def score(
    responses: DataFrame, scorers: Mapping[str, Scorer] = ALL_SCORERS
) -> DataFrame:
    """Add one column per scorer. Scores are null where the response is null."""
    token_columns = {
        "question_tokens": token_set("question"),
        "response_tokens": tokens("response"),
        "expected_tokens": tokens("expected_response"),
        "passage_tokens": token_set(array_join("passages", "\n")),
    }
    scores = {
        name: when(isnotnull("response"), scorer()) for name, scorer in scorers.items()
    }
    return responses.withColumns(token_columns).withColumns(scores).drop(*token_columns)


def area_under_curve(
    df: DataFrame, value: Column, label: Column, n_bins: int = 100_000
) -> float | None:
    """Compute the ROC AUC of a value in [-1, 1], ignoring null labels. Return ``None`` unless both classes occur.

    Rows are aggregated into bins by value, so at most ``2 * n_bins`` counts are collected to the driver.
    """
    bins = (
        df.filter(label.isNotNull())
        .groupBy(floor(value * n_bins).alias("bin"))
        .agg(count_if(label).alias("positives"), count_if(~label).alias("negatives"))
        .toArrow()
        .sort_by("bin")
    )
    positives, negatives = (
        bins[name].to_numpy().astype(float) for name in ("positives", "negatives")
    )
    n_pairs = positives.sum() * negatives.sum()
    return (
        float(positives @ (negatives.cumsum() - negatives / 2) / n_pairs)
        if n_pairs
        else None
    )
