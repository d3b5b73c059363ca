"""Batch retrieval of the top-k chunks for a table of questions."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, size

from shelfmark.functions.text import tokens
from shelfmark.functions.vectors import DEFAULT_DIMENSION, is_valid_vector
from shelfmark.models.hashing import Embedder
from shelfmark.operators.embedding import DOCUMENT_BATCH_SIZE, embed
from shelfmark.operators.index import DEFAULT_PROBES, VectorIndex
from shelfmark.operators.similarity import nearest, collect_ranked_hits
from shelfmark.sources.tables import as_dataframe

# Defaults for chunks per answer, hits per search and the minimum score of a search hit.
ANSWER_K = 4
SEARCH_K = 3
SEARCH_THRESHOLD = 0.65

SOURCE_FIELDS = ("id", "path", "chunk", "score")

# A DataFrame, a table name or a list of question strings.
Questions = DataFrame | str | Sequence[str]


def to_questions_df(
    spark: SparkSession, questions: Questions, key: str = "question_id"
) -> DataFrame:
    """Convert the questions to a DataFrame. Questions given as a list are keyed by position."""
    if isinstance(questions, DataFrame | str):
        return as_dataframe(spark, questions)
    columns = {
        key: pa.array(range(len(questions)), pa.int64()),
        "question": pa.array(questions, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def exact_search(
    questions: DataFrame,
    chunks: DataFrame,
    key: str = "question_id",
    k: Column | int = ANSWER_K,
    threshold: Column | float | None = None,
    folder: Column | None = None,
    width: int | None = DEFAULT_DIMENSION,
) -> DataFrame:
    """Run a brute-force search over all chunk embeddings, returning ``key, rank, score`` and the chunk columns.

    ``folder`` filters each question's candidates by path prefix before ranking. Questions whose embedding lacks
    ``width`` finite values get no hits; pass ``width=None`` for packed vectors, which don't need this check.
    """
    is_valid = (
        isnotnull("embedding") if width is None else is_valid_vector("embedding", width)
    )
    queries = _build_queries(questions.filter(is_valid), key, k, threshold, folder)
    return nearest(queries, chunks).withColumnRenamed("query_id", key)


def index_search(
    questions: DataFrame,
    index: VectorIndex,
    key: str = "question_id",
    k: Column | int = ANSWER_K,
    threshold: Column | float | None = None,
    n_probes: int | None = DEFAULT_PROBES,
    fill: bool = True,
    beam: int | None = None,
) -> DataFrame:
    """Approximate ``exact_search`` using the ``n_probes`` nearest lists. More probes trade speed for recall."""
    hits = index.search(
        _build_queries(questions, key, k, threshold), n_probes, fill, beam
    )
    return hits.withColumnRenamed("query_id", key)


def text_search(
    questions: Questions,
    chunks: DataFrame,
    key: str = "question_id",
    k: int = ANSWER_K,
    embedder: Embedder | None = None,
    batch_size: int = DOCUMENT_BATCH_SIZE,
) -> DataFrame:
    """Embed the ``question`` and ``chunk`` columns with the same embedder and run an exact search.

    Questions without tokens get no hits.
    """
    questions_df = to_questions_df(chunks.sparkSession, questions, key).select(
        key, "question"
    )
    questions_df = questions_df.filter(size(tokens("question")) > 0)
    embedded_questions = embed(questions_df, "question", embedder, batch_size, "packed")
    embedded_chunks = embed(
        chunks.drop("embedding"), "chunk", embedder, batch_size, "packed"
    )
    return exact_search(embedded_questions, embedded_chunks, key, k, width=None)


def with_sources(
    questions: DataFrame,
    hits: DataFrame,
    key: str = "question_id",
    fields: Sequence[str] = SOURCE_FIELDS,
) -> DataFrame:
    """Add a ``sources`` array with each question's hits in rank order, or an empty array if it has none."""
    sources = hits.groupBy(key).agg(collect_ranked_hits(*fields).alias("sources"))
    return questions.join(sources, key, "left").withColumn(
        "sources", coalesce("sources", array())
    )


def per_row_search_args() -> dict[str, Column]:
    """Return search arguments that read each row's ``k`` and ``threshold``, using the defaults for nulls."""
    return {
        "k": coalesce("k", lit(SEARCH_K)),
        "threshold": coalesce("threshold", lit(SEARCH_THRESHOLD)),
    }


def _build_queries(
    questions: DataFrame,
    key: str,
    k: Column | int,
    threshold: Column | float | None = None,
    folder: Column | None = None,
) -> DataFrame:
    return questions.select(
        col(key).alias("query_id"),
        "embedding",
        lit(k).cast("int").alias("k"),
        lit(float("-inf") if threshold is None else threshold)
        .cast("double")
        .alias("threshold"),
        lit(folder).cast("string").alias("folder"),
    )
