"""Answer questions from their retrieved ``sources``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    flatten,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
)

from shelfmark.functions.binding import bind
from shelfmark.functions.prompts import NO_ANSWER, scored_prompt
from shelfmark.functions.text import split_sentences, strip, token_set, tokens
from shelfmark.models.fingerprint import model_name
from shelfmark.models.hosted import ChatModel
from shelfmark.operators.generation import call_model


def select_best_sentence(question: Column, sources: Column) -> Column:
    """Return the source ``sentence`` with the highest token overlap with the question, and its ``source_id``.

    Ties are broken by source rank, then by sentence position. Returns null unless the sentence
    contains at least one and at least half of the question's distinct tokens.
    """

    def select_best_match(question_tokens: Column) -> Column:
        def score_sentences(source: Column, rank: Column) -> Column:
            return transform(
                split_sentences(source["chunk"]),
                lambda sentence, position: struct(
                    (-size(array_intersect(question_tokens, tokens(sentence)))).alias(
                        "minus_shared"
                    ),
                    rank.alias("rank"),
                    position.alias("place"),
                    sentence.alias("sentence"),
                    source["id"].alias("source_id"),
                ),
            )

        best_match = array_min(flatten(transform(sources, score_sentences)))
        return bind(
            best_match,
            lambda x: when(
                -2 * x["minus_shared"] >= greatest(size(question_tokens), lit(1)), x
            ),
        )

    return bind(token_set(question), select_best_match)


def answer(
    questions: DataFrame,
    chat_model: ChatModel | None = None,
    build_prompt: Callable[[Column, Column], Column] = scored_prompt,
) -> DataFrame:
    """Add ``prompt``, ``answer``, ``source_id`` and ``answered_by`` to rows of ``question`` and ``sources``.

    The chat model is called for every question that has sources. If there is no model or it rejects
    the request, the answer falls back to the best source sentence verbatim, which is grounded by
    construction, or to ``NO_ANSWER`` if no sentence qualifies.
    """
    question = col("question")
    sources = col("sources")
    extracted = questions.withColumn(
        "_best", select_best_sentence(question, sources)
    ).withColumns(
        {
            "prompt": build_prompt(question, sources),
            "answer": coalesce(strip("_best.sentence"), lit(NO_ANSWER)),
            "source_id": col("_best.source_id"),
            "answered_by": lit("extraction"),
        }
    )
    if chat_model is None:
        return extracted.drop("_best")
    has_reply = col("reply").isNotNull()
    generated = call_model(
        extracted, when(size(sources) > 0, col("prompt")), chat_model
    ).withColumns(
        {
            "answer": coalesce("reply", "answer"),
            "source_id": when(~has_reply, col("source_id")),
            "answered_by": when(has_reply, model_name(chat_model)).otherwise(
                col("answered_by")
            ),
        }
    )
    return generated.drop("_best", "reply", "error")
