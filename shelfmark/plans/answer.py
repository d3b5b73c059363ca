"""Batch question-answering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if

from shelfmark.functions.prompts import plain_prompt
from shelfmark.models.hashing import Embedder
from shelfmark.models.hosted import ChatModel
from shelfmark.operators import chunking, landing
from shelfmark.operators.answers import answer
from shelfmark.operators.embedding import PAGE_BATCH_SIZE, embed
from shelfmark.operators.index import DEFAULT_PROBES, VectorIndex
from shelfmark.operators.numbering import with_running_totals
from shelfmark.operators.packing import packed
from shelfmark.operators.retrieval import (
    ANSWER_K,
    SOURCE_FIELDS,
    Questions,
    index_search,
    to_questions_df,
    text_search,
    with_sources,
)
from shelfmark.session import checkpoint, checkpoint_with_metrics, spread
from shelfmark.sources.files import read_files
from shelfmark.sources.tables import overwrite_table


def answer_from_index(
    spark: SparkSession,
    index_folder: str,
    questions: Questions,
    answer_table: str,
    key: str = "question_id",
    k: int = ANSWER_K,
    n_probes: int | None = DEFAULT_PROBES,
    embedder: Embedder | str | None = None,
    chat: ChatModel | None = None,
    width: int | None = None,
) -> DataFrame:
    """Answer questions from a saved index, deduplicated by ``key``; save and return the answers and sources.

    Questions without an ``embedding`` column are embedded first; ``embedder`` must match the one used to build
    the index. With precomputed embeddings, the embedder's name can be passed instead and is also validated.
    Raises ``ValueError`` if the vector dimension, ``width``, differs from the index's. It is inferred if omitted.
    """
    index = VectorIndex.load(spark, index_folder)
    questions_df = to_questions_df(spark, questions, key)
    if embedder is not None or "embedding" not in questions_df.columns:
        index.require_embedder(embedder)
    if "embedding" in questions_df.columns:
        vector_cols = {
            "embedding": packed("embedding", index.width),
            "width": array_size("embedding"),
        }
        questions_df = (
            questions_df.withColumns(vector_cols)
            .select(key, "question", *vector_cols)
            .dropDuplicates([key])
        )
    elif isinstance(embedder, str):
        raise ValueError(
            "Questions without vectors need the embedder itself, not just its name."
        )
    else:
        questions_df = embed(
            questions_df.select(key, "question").dropDuplicates([key]),
            "question",
            embedder,
            form="packed",
        )
        questions_df = questions_df.withColumn("width", col("embedding.width"))
    questions_df, metrics = checkpoint_with_metrics(
        questions_df,
        n_questions=count("*"),
        n_fitting=count_if(col("width") == index.width),
        widest=F.max("width"),
    )
    # Treat isolated dimension mismatches as bad records. Assume a different model only if no vector matches.
    width = width or (index.width if metrics["n_fitting"] else metrics["widest"])
    if width and width != index.width:
        raise ValueError(
            f"The questions' vectors are {width} wide, but the index's are {index.width}."
        )

    # Co-partition both sides so the aggregation, join and answer generation share one shuffle of the text.
    hits_df = index_search(questions_df, index, key, k, n_probes=n_probes).select(
        key, "rank", *SOURCE_FIELDS
    )
    questions_df, hits_df = (
        spread(df, metrics["n_questions"], key)
        for df in (questions_df.select(key, "question"), hits_df)
    )
    answers_df = answer(with_sources(questions_df, hits_df, key), chat)
    overwrite_table(
        answers_df.select(key, "question", "answer", "sources", "answered_by"),
        answer_table,
    )
    return spark.table(answer_table)


def answer_from_pages(
    spark: SparkSession,
    source: DataFrame | str,
    questions: Questions,
    k: int = ANSWER_K,
    embedder: Embedder | None = None,
    chat: ChatModel | None = None,
) -> DataFrame:
    """Answer questions from a folder or table of PDFs in one run, using exact search over all page chunks."""
    questions_df = to_questions_df(spark, questions).select("question_id", "question")
    pages_df = checkpoint(
        landing.file_pages(landing.parse_pdfs(read_files(spark, source)))
    )
    # Assign chunk IDs in reading order so that reading order breaks score ties.
    chunks_df = chunking.chunk_each_page(
        pages_df.orderBy("path", "page_num")
    ).selectExpr("path", "id AS label", "chunk")
    hits_df = text_search(
        questions_df,
        with_running_totals(chunks_df, "id"),
        k=k,
        embedder=embedder,
        batch_size=PAGE_BATCH_SIZE,
    )
    with_sources_df = with_sources(
        questions_df,
        hits_df.withColumn("id", col("label")),
        fields=("path", "id", "chunk"),
    )
    return answer(with_sources_df, chat, plain_prompt).select(
        "question_id", "question", "answer", "sources"
    )
