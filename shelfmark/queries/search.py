"""Retrieval queries and search quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.functions.splitting import PAGE_SPLITTER
from shelfmark.operators import quality, sql_functions
from shelfmark.operators.index import DEFAULT_PROBES
from shelfmark.operators.retrieval import (
    SEARCH_K,
    SEARCH_THRESHOLD,
    exact_search,
    index_search,
    text_search,
)
from shelfmark.queries.indexing import build_serving_index, train_and_save_index
from shelfmark.session import new_scratch_folder
from shelfmark.sources.tables import load, load_repartitioned

SWEEP_K_VALUES = (1, 2, 3, 4)
SWEEP_THRESHOLD_PERCENTS = (50, 55, 60, 65, 70, 75, 80)

# A pair can have many labels, so score each distinct pair once and join the results back to the labels.
# UDFs in the same SELECT list share a Python worker; separate lists would each need their own.
INSPECT_GRADED_PAIRS = """
WITH pairs AS (SELECT DISTINCT question_id, chunk_id FROM {labels}),
scored AS (
    SELECT question_id, chunk_id, file_name(c.path) AS file_name, cosine(q.embedding, c.embedding) AS score,
           size(chunk_text(c.chunk, {size}, {overlap})) AS n_pieces
    FROM pairs JOIN {chunks} c ON c.id = chunk_id JOIN {questions} q USING (question_id))
SELECT label_id, file_name, score, n_pieces FROM {labels} JOIN scored USING (question_id, chunk_id)
"""


def search_exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 4 chunks per question using exact search over the full corpus."""
    hits = exact_search(
        load(spark, data_dir, "questions"), load(spark, data_dir, "embedded_chunks")
    )
    return hits.select("question_id", "rank", "id", "path", "chunk", "score")


def retrieve_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 4 chunks per question using only the question and chunk text."""
    hits = text_search(
        load(spark, data_dir, "questions"),
        load_repartitioned(spark, data_dir, "embedded_chunks"),
    )
    return hits.select("question_id", "rank", "id", "path", "chunk", "score")


def search_with_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 chunks per question, excluding scores below 0.65."""
    questions = load(spark, data_dir, "questions")
    chunks = load(spark, data_dir, "embedded_chunks")
    hits = exact_search(questions, chunks, k=SEARCH_K, threshold=SEARCH_THRESHOLD)
    return hits.select("question_id", "rank", "id", "path", "score")


def search_within_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 4 chunks per question, restricted to documents under the question's folder."""
    questions = load(spark, data_dir, "questions")
    chunks = load(spark, data_dir, "embedded_chunks")
    return exact_search(questions, chunks, folder=col("folder")).select(
        "question_id", "rank", "id", "path", "score"
    )


def search_nearest_list(
    spark: SparkSession, data_dir: str, n_probes: int = 1
) -> DataFrame:
    """Return the top 4 chunks per question from the nearest inverted list of the saved index."""
    index = build_serving_index(spark, data_dir).save(
        new_scratch_folder(spark, "index")
    )
    hits = index_search(
        load(spark, data_dir, "questions"), index, n_probes=n_probes, fill=False
    )
    return hits.select("question_id", "rank", "list_id", "id", "path", "score")


def search_index_approx(
    spark: SparkSession, data_dir: str, n_probes: int = DEFAULT_PROBES
) -> DataFrame:
    """Return the approximate top 4 chunks per logged search from a trained IVF index. More probes improve recall."""
    searches = _load_distinct_searches(spark, data_dir)
    index = train_and_save_index(spark, data_dir)
    hits = index_search(searches, index, "search_id", n_probes=n_probes)
    return hits.select("search_id", "rank", "id", "path", "score")


def count_out_of_scope_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches with no hits per day. This is an upper bound: the index can miss hits but has no false positives."""
    searches = _load_distinct_searches(spark, data_dir)
    index = train_and_save_index(spark, data_dir)
    hits = index_search(searches, index, "search_id", k=1, threshold=SEARCH_THRESHOLD)
    return quality.unserved_by_day(load(spark, data_dir, "search_log"), hits)


def search_with_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search from SQL, using each question's own ``k`` and threshold."""
    sql_functions.register_search(spark, load(spark, data_dir, "embedded_chunks"))
    load(spark, data_dir, "questions").createOrReplaceTempView("standing_questions")
    return spark.sql(
        "EXECUTE IMMEDIATE search_documents_for USING 'standing_questions'"
    )


def apply_sql_helper_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file name, cosine similarity and number of page-sized chunks for each labelled pair in SQL."""
    sql_functions.register_helpers(spark)
    return spark.sql(
        INSPECT_GRADED_PAIRS,
        labels=load(spark, data_dir, "relevance_labels"),
        chunks=load_repartitioned(spark, data_dir, "embedded_chunks"),
        questions=load(spark, data_dir, "questions"),
        size=PAGE_SPLITTER.size,
        overlap=PAGE_SPLITTER.overlap,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate and context size for each combination of ``k`` and threshold."""
    n_questions = load(spark, data_dir, "questions").count()
    return quality.sweep_settings(
        search_exact_top_k(spark, data_dir),
        n_questions,
        SWEEP_K_VALUES,
        SWEEP_THRESHOLD_PERCENTS,
    )


def count_document_retrievals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per document across all questions, including documents that are never retrieved."""
    return quality.hits_by_document(
        load(spark, data_dir, "embedded_chunks"), search_exact_top_k(spark, data_dir)
    )


def _load_distinct_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "search_log").dropDuplicates(["search_id"])
