"""Queries that generate, validate and normalize embeddings."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from shelfmark.functions.vectors import unit
from shelfmark.models.dry_run import DryRunEmbedder
from shelfmark.models.hashing import HashingEmbedder
from shelfmark.models.hosted import HostedEmbedder
from shelfmark.models.latent import DEFAULT_EMBEDDING_DIM
from shelfmark.operators.chunking import TEXT_COLUMN, chunk
from shelfmark.operators.embedding import (
    embed,
    summarize_vector_checks,
    with_unit_vectors,
)
from shelfmark.operators.replies import ReplyCache, RunAbortedError
from shelfmark.plans.documents import save_numbered_chunks
from shelfmark.plans.embed import (
    embed_table,
    fit_embedder,
    resume_embedding,
    compute_embedding_auc,
)
from shelfmark.plans.replies import save_replies
from shelfmark.plans.screening import screen_vectors
from shelfmark.queries.chunks import chunk_documents, get_current_documents
from shelfmark.session import (
    checkpoint,
    create_scratch_database,
    new_scratch_folder,
    spread,
)
from shelfmark.sources.tables import load, load_repartitioned


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each chunk as token counts per hash bucket and save the embedding with the chunk."""
    table = f"{create_scratch_database(spark)}.docs_with_embeddings"
    embed_table(spark, _load_chunk_texts(spark, data_dir), table)
    return spark.table(table).select("id", "path", _token_count(), "embedding")


def embed_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each search question as a unit vector using the built-in embedder."""
    searches = (
        load_repartitioned(spark, data_dir, "search_log")
        .select("search_id", "question")
        .distinct()
    )
    return embed(searches, "question").select(
        "search_id", _token_count(), unit("embedding").alias("unit")
    )


def measure_texts(texts: list[str]) -> list[list[int]]:
    """Return each text's length in code points and UTF-8 bytes, as a stub embedding for dry runs."""
    return [[len(text), len(text.encode())] for text in texts]


def embed_in_model_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a custom model in batches of at most 15 texts and return each chunk's embedding and batch."""
    table = f"{create_scratch_database(spark)}.dry_run"
    embed_table(
        spark, _load_chunk_texts(spark, data_dir), table, measure_texts, with_calls=True
    )
    return spark.table(table).select("id", "embedding", "batch_id", "batch_size")


def resume_embedding_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an embedding run halfway, resume it for the remaining chunks only, and return the table."""
    table = f"{create_scratch_database(spark)}.docs_with_embeddings"
    chunks = _load_chunk_texts(spark, data_dir)
    resume_embedding(spark, chunks, table, n_slices=2, stop_after=1)
    resume_embedding(spark, chunks, table, n_slices=1)
    return spark.table(table).select("id", "path", "chunk", "embedding", "run")


def reuse_cached_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run two builds with a shared cache and return each chunk's response and the build that paid for it.

    The first build exhausts its budget halfway and is restarted. The second applies the change feed.
    """
    database = create_scratch_database(spark)
    cache_dir = new_scratch_folder(spark, "replies")
    model = DryRunEmbedder()

    def run_build(
        build_no: int, chunks: DataFrame, budget: int | None = None
    ) -> DataFrame:
        table = f"{database}.embeddings_{build_no}"
        cache = ReplyCache(cache_dir, label=str(build_no), budget=budget)
        save_replies(spark, chunks, model, cache, table, reply_type=model.reply_type)
        return spark.table(table).selectExpr(
            f"{build_no} AS build",
            *chunks.columns,
            "reply.*",
            "int(paid_in) AS paid_in",
        )

    initial_chunks = checkpoint(chunk_documents(spark, data_dir))
    with suppress(RunAbortedError):
        run_build(
            1,
            initial_chunks,
            budget=initial_chunks.select(xxhash64("chunk")).distinct().count() // 2,
        )
    return run_build(1, initial_chunks).union(
        run_build(
            2, chunk(get_current_documents(spark, data_dir).select("path", TEXT_COLUMN))
        )
    )


def embed_with_hosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all document chunks with the configured ``embedding`` model, falling back to the built-in embedder."""
    database = create_scratch_database(spark)
    hosted_embedder = HostedEmbedder.configured(spark, "embedding")
    embedder = hosted_embedder or HashingEmbedder()
    chunk_table = f"{database}.docs_chunked"
    table = f"{database}.docs_with_embeddings"
    n_chunks = save_numbered_chunks(
        spark, load(spark, data_dir, "clean_docs"), chunk_table
    )
    if hosted_embedder:
        # Saving progress incrementally is only worthwhile for paid model calls.
        resume_embedding(spark, chunk_table, table, embedder)
    else:
        embed_table(
            spark, spread(spark.table(chunk_table), n_chunks, "id"), table, embedder
        )
    embedded = spark.table(table).select("id", "path", "chunk_no", "chunk", "embedding")
    return embedded.withColumn("embedded_by", lit(embedder.name))


def fit_text_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an embedder on the chunk texts, then embed chunks and questions as unit vectors."""
    chunks = _load_chunk_texts(spark, data_dir)
    embedder = fit_embedder(spark, chunks, new_scratch_folder(spark, "embedder"))
    questions = load(spark, data_dir, "questions").selectExpr(
        "'question'", "question_id", "coalesce(question, '')"
    )
    all_texts = chunks.selectExpr("'chunk' AS kind", "id", "chunk AS text").union(
        questions
    )
    vectors = checkpoint(
        embed(all_texts, "text", embedder, batch_size=1024).drop("text")
    )
    question_vectors = vectors.filter("kind = 'question'").withColumnRenamed(
        "id", "question_id"
    )
    compute_embedding_auc(
        load(spark, data_dir, "relevance_labels"),
        question_vectors,
        vectors.filter("kind = 'chunk'"),
        DEFAULT_EMBEDDING_DIM,
    )
    return vectors.withColumnRenamed("embedding", "unit")


def validate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored vectors by status and dimension, and record invalid ones for re-embedding."""
    chunks = load(spark, data_dir, "embedded_chunks")
    return summarize_vector_checks(
        screen_vectors(spark, chunks, f"{create_scratch_database(spark)}.embed_again")
    )


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored vector's L2 norm and its single-precision unit vector."""
    return with_unit_vectors(
        load_repartitioned(spark, data_dir, "embedded_chunks")
    ).select("id", "norm", "unit")


def _token_count() -> Column:
    """Sum the embedding to get the token count, since the built-in embedder counts each token once."""
    return expr("aggregate(embedding, 0, (total, count) -> total + int(count))").alias(
        "n_tokens"
    )


def _load_chunk_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "embedded_chunks").drop("embedding")
