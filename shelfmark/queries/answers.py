"""Queries that turn retrieved chunks into prompts, citations and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from shelfmark.functions import prompts
from shelfmark.functions.text import file_name, preview
from shelfmark.functions.vectors import DEFAULT_DIMENSION
from shelfmark.models.hosted import HostedChat
from shelfmark.operators.answers import answer
from shelfmark.operators.retrieval import (
    SEARCH_K,
    SEARCH_THRESHOLD,
    exact_search,
    with_sources,
)
from shelfmark.plans.answer import answer_from_index, answer_from_pages
from shelfmark.plans.interactive import LoadedIndex, replay_questions
from shelfmark.queries.indexing import STORED_EMBEDDER_NAME, train_and_save_index
from shelfmark.queries.search import search_exact_top_k
from shelfmark.session import checkpoint, create_scratch_database
from shelfmark.sources.tables import load, load_repartitioned


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged search from a saved index, with four sources per answer."""
    index_folder = train_and_save_index(spark, data_dir).folder
    searches_df = load(spark, data_dir, "search_log")
    table = f"{create_scratch_database(spark)}.answers"
    answers_df = answer_from_index(
        spark,
        index_folder,
        searches_df,
        table,
        "search_id",
        embedder=STORED_EMBEDDER_NAME,
        width=DEFAULT_DIMENSION,
    )
    return answers_df.drop("answered_by")


def ask_loaded_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an index once, query it one question at a time, and return each answer with its sources and latency."""
    index = LoadedIndex(
        spark, train_and_save_index(spark, data_dir).folder, STORED_EMBEDDER_NAME
    )
    return replay_questions(
        index,
        load(spark, data_dir, "questions"),
        f"{create_scratch_database(spark)}.replies",
    )


def answer_questions_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer questions directly from the PDFs without persisting an index."""
    return answer_from_pages(
        spark,
        load_repartitioned(spark, data_dir, "landing_files"),
        load(spark, data_dir, "questions"),
    )


def prepare_question_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chat model prompt for each question and return it with its sources."""
    prompt = prompts.scored_prompt(col("question"), col("sources"))
    return _load_questions_with_sources(spark, data_dir).select(
        "question_id", "question", prompt.alias("prompt"), "sources"
    )


def plain_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prompt for each question with numbered sources and no scores."""
    prompt = prompts.plain_prompt(col("question"), col("sources"))
    return _load_questions_with_sources(spark, data_dir).select(
        "question_id", prompt.alias("prompt")
    )


def extract_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the best-matching sentence from each question's sources, falling back to the refusal message."""
    return answer(_load_questions_with_sources(spark, data_dir)).select(
        "question_id", "answer", "source_id"
    )


def generate_answers_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer with the configured ``chat`` model, falling back to extraction; ``answered_by`` records which was used."""
    answers_df = answer(
        _load_questions_with_sources(spark, data_dir),
        HostedChat.configured(spark, "chat"),
    )
    return checkpoint(
        answers_df.select("question_id", "question", "answer", "sources", "answered_by")
    )


def format_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each question's hits as the text the search tool returns to a model."""
    questions_df = load(spark, data_dir, "questions")
    chunks_df = load(spark, data_dir, "embedded_chunks")
    results_df = with_sources(
        questions_df,
        exact_search(questions_df, chunks_df, k=SEARCH_K, threshold=SEARCH_THRESHOLD),
    )
    output = prompts.search_output(col("sources"), lit(SEARCH_THRESHOLD))
    return results_df.select(
        "question_id", size("sources").alias("n_hits"), output.alias("output")
    )


def list_answer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each answer's sources with a citation line and a short preview."""
    return search_exact_top_k(spark, data_dir).select(
        "question_id",
        "rank",
        file_name("path").alias("file_name"),
        prompts.citation(col("rank"), col("path"), col("score")).alias("citation"),
        preview("chunk").alias("preview"),
    )


def _load_questions_with_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    questions_df = load(spark, data_dir, "questions").select("question_id", "question")
    return with_sources(questions_df, search_exact_top_k(spark, data_dir))
