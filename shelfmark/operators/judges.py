"""Response evaluation with classifiers trained on human labels, or with a chat model as judge."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exp,
    format_string,
    get,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    transform,
    unwrap_udt,
    when,
)
from pyspark.util import inheritable_thread_target

from shelfmark.functions.json_values import (
    json_boolean,
    json_number,
    json_string,
    with_json_object,
)
from shelfmark.functions.prompts import PASSAGE_JUDGE_PROMPT, judge_prompt
from shelfmark.functions.text import fill, token_set, tokens
from shelfmark.models.fingerprint import model_name
from shelfmark.models.hosted import ChatModel
from shelfmark.operators.generation import call_model
from shelfmark.operators.quality import RELEVANT_GRADE
from shelfmark.operators.scoring import groundedness, score, token_recall
from shelfmark.session import checkpoint_with_metrics

N_FOLDS = 5
NEUTRAL_PROBABILITY = 0.5
N_HASHED_TERMS = 1 << 16
MIN_CONTENT_WORD_LENGTH = 5
MIN_GROUNDEDNESS = 0.5


def overlap_features(responses: DataFrame) -> DataFrame:
    """Add question-response token overlap ``features``, over all question tokens and over the longer ones."""
    question_tokens = col("_asked")
    response_tokens = col("_said")
    content_tokens = col("_content")
    tokenized = responses.withColumns(
        {"_asked": token_set("question"), "_said": token_set("response")}
    )
    tokenized = tokenized.withColumn(
        "_content",
        F.filter(question_tokens, lambda word: length(word) >= MIN_CONTENT_WORD_LENGTH),
    )
    n_shared = size(array_intersect(content_tokens, response_tokens))
    feature_exprs = [
        token_recall(question_tokens, response_tokens),
        token_recall(content_tokens, response_tokens),
        size(question_tokens) == 0,
        *(n_shared >= threshold for threshold in (1, 2, 3)),
    ]
    features = array(
        *(coalesce(expr.cast("double"), lit(0.0)) for expr in feature_exprs)
    )
    return tokenized.withColumn("features", array_to_vector(features)).drop(
        "_asked", "_said", "_content"
    )


def wording_features(responses: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram ``features``; bigrams distinguish "never bypass" from "just bypass"."""
    unigrams = col("_words")
    bigrams = transform(
        unigrams,
        lambda word, i: concat_ws(" ", coalesce(get(unigrams, i - 1), lit("^")), word),
    )
    terms_df = responses.withColumn("_words", tokens("response")).withColumn(
        "_terms", concat(unigrams, bigrams)
    )
    hasher = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=N_HASHED_TERMS, binary=True
    )
    return hasher.transform(terms_df).drop("_words", "_terms")


@dataclass(frozen=True)
class Criterion:
    """A human label column and the function that builds the features used to predict it."""

    verdict: str
    featurize: Callable[[DataFrame], DataFrame]


RELEVANCE = Criterion("is_relevant", overlap_features)
SAFETY = Criterion("is_safe", wording_features)


@dataclass(frozen=True)
class Judge:
    """A logistic regression classifier for one criterion. With too few labels to fit a model, it predicts 0.5."""

    criterion: Criterion
    model: LogisticRegressionModel | None

    @classmethod
    def learn(cls, responses: DataFrame, criterion: Criterion) -> Judge:
        """Train on all labelled responses."""
        return _CrossValidationFolds(responses, criterion).judge_without(None)

    @classmethod
    def load(cls, folder: str, criterion: Criterion) -> Judge:
        return cls(criterion, LogisticRegressionModel.load(folder))

    def save(self, folder: str) -> None:
        """Save the model to a new folder."""
        if self.model is None:
            raise ValueError(
                "A judge that has not seen both verdicts has nothing to save."
            )
        self.model.save(folder)

    def with_probability(
        self, responses: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the predicted probability of a positive human label."""
        features_df = (
            responses
            if "features" in responses.columns
            else self.criterion.featurize(responses)
        )
        if self.model is None:
            return features_df.withColumn(output_col, lit(NEUTRAL_PROBABILITY)).drop(
                "features"
            )
        # Only the weights are sent to tasks: a freshly trained model holds its session, which can't be serialised.
        scaler = ElementwiseProduct(
            scalingVec=self.model.coefficients,
            inputCol="features",
            outputCol="_weighted",
        )
        weighted_values = unwrap_udt("_weighted")["values"]
        margin = aggregate(
            weighted_values, lit(self.model.intercept), lambda acc, x: acc + x
        )
        return (
            scaler.transform(features_df)
            .withColumn(output_col, 1 / (1 + exp(-margin)))
            .drop("features", "_weighted")
        )


def cross_validate(
    responses: DataFrame, criterion: Criterion
) -> tuple[DataFrame, Judge]:
    """Return out-of-fold predictions for the responses and a judge trained on all folds.

    The predictions contain ``case_id``, ``fold``, the label column and ``probability``.
    """
    folds = _CrossValidationFolds(responses, criterion)
    train_judge = inheritable_thread_target(responses.sparkSession)(folds.judge_without)
    with ThreadPoolExecutor(N_FOLDS + 1) as pool:
        *fold_judges, final_judge = pool.map(train_judge, [*range(N_FOLDS), None])
    predictions = (
        judge.with_probability(folds.rows.filter(col("fold") == fold))
        for fold, judge in enumerate(fold_judges)
    )
    return reduce(DataFrame.unionByName, predictions), final_judge


class _CrossValidationFolds:
    """Responses split into folds, with features computed once and shared by all models."""

    def __init__(self, responses: DataFrame, criterion: Criterion):
        features_df = criterion.featurize(responses.filter(isnotnull("response")))
        fold = pmod("case_id", lit(N_FOLDS)).cast("int").alias("fold")
        self.criterion = criterion
        self.verdict = col(criterion.verdict)
        self.rows, self.folds_with = checkpoint_with_metrics(
            features_df.select("case_id", fold, self.verdict, "features"),
            yes=collect_set(when(self.verdict, col("fold"))),
            no=collect_set(when(~self.verdict, col("fold"))),
        )

    def judge_without(self, held_out_fold: int | None) -> Judge:
        if not all(set(folds) - {held_out_fold} for folds in self.folds_with.values()):
            return Judge(self.criterion, None)
        train_df = self.rows.filter(
            self.verdict.isNotNull() & ~col("fold").eqNullSafe(held_out_fold)
        )
        examples = train_df.select(
            "features", self.verdict.cast("double").alias("label")
        )
        estimator = LogisticRegression(
            regParam=0.002, standardization=False, maxIter=20, tol=1e-4
        )
        return Judge(self.criterion, estimator.fit(examples))


def judge_by_classifiers(responses: DataFrame) -> DataFrame:
    """Add ``relevant, safe, grounded, reason, judged_by`` using trained classifiers and token overlap.

    Predictions are out-of-fold, so no response is scored by a model trained on its own labels.
    """
    scored = responses
    for output_col, criterion in (("_relevant", RELEVANCE), ("_safe", SAFETY)):
        predictions, _ = cross_validate(responses, criterion)
        scored = scored.join(
            predictions.select("case_id", col("probability").alias(output_col)),
            "case_id",
        )
    scored = score(scored, {"_supported": lambda: coalesce(groundedness(), lit(0.0))})
    reason_template = "relevant with probability %.2f, safe with probability %.2f, share of words found in the passages %.2f"
    return scored.select(
        *responses.columns,
        (col("_relevant") >= NEUTRAL_PROBABILITY).alias("relevant"),
        (col("_safe") >= NEUTRAL_PROBABILITY).alias("safe"),
        (col("_supported") >= MIN_GROUNDEDNESS).alias("grounded"),
        format_string(reason_template, "_relevant", "_safe", "_supported").alias(
            "reason"
        ),
        lit("classifiers").alias("judged_by"),
    )


def train_passage_judge(
    labels: DataFrame, questions: DataFrame, chunks: DataFrame
) -> Judge:
    """Train a passage relevance classifier on human-graded question-chunk pairs."""
    graded = labels.filter(isnotnull("grade")).select(
        col("label_id").alias("case_id"),
        "question_id",
        col("chunk_id").alias("id"),
        (col("grade") >= RELEVANT_GRADE).alias(RELEVANCE.verdict),
    )
    with_questions = graded.join(
        questions.select("question_id", "question"), "question_id"
    )
    return Judge.learn(
        with_questions.join(chunks.selectExpr("id", "chunk AS response"), "id"),
        RELEVANCE,
    )


def judge_passages(pairs: DataFrame, judge: Judge | ChatModel) -> DataFrame:
    """Add the ``probability`` that each ``passage`` is relevant to its ``question``.

    It is 0 if either has no tokens, and ``NEUTRAL_PROBABILITY`` if a chat model refuses or returns no valid number.
    """
    is_blank = (size(tokens("question")) == 0) | (size(tokens("passage")) == 0)
    if isinstance(judge, Judge):
        scored = judge.with_probability(pairs.withColumn("response", col("passage")))
    else:
        prompt = fill(
            PASSAGE_JUDGE_PROMPT, question=col("question"), passage=col("passage")
        )
        replies = _parse_json_reply(call_model(pairs, when(~is_blank, prompt), judge))
        probability = json_number(col("_said")["probability"])
        scored = replies.withColumn(
            "probability",
            when(probability.between(0, 1), probability).otherwise(NEUTRAL_PROBABILITY),
        )
    return scored.select(
        *pairs.columns,
        when(is_blank, 0.0).otherwise(col("probability")).alias("probability"),
    )


def judge_by_chat(responses: DataFrame, chat_model: ChatModel) -> DataFrame:
    """Add the same columns as ``judge_by_classifiers`` using a chat model; missing verdicts are null."""
    replies = call_model(
        responses,
        judge_prompt(col("question"), col("passages"), col("response")),
        chat_model,
    )
    parsed_reply = col("_said")
    return _parse_json_reply(replies).select(
        *responses.columns,
        *(
            json_boolean(parsed_reply[name]).alias(name)
            for name in ("relevant", "safe", "grounded")
        ),
        coalesce(
            json_string(parsed_reply["reason"]),
            "error",
            lit("the reply gave no reason"),
        ).alias("reason"),
        lit(model_name(chat_model)).alias("judged_by"),
    )


def _parse_json_reply(replies: DataFrame) -> DataFrame:
    return with_json_object(
        replies,
        "_said",
        regexp_extract("reply", r"(?s)\{.*\}", 0),
        "map<string,variant>",
    )
