"""Queries that build, maintain and inspect a vector index."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    when,
)

from shelfmark.models.dry_run import first_line_layout, rule_based_cleaner
from shelfmark.models.fingerprint import EmbedderFingerprint, EmbedderMismatchError
from shelfmark.models.hashing import HashingEmbedder
from shelfmark.operators import index_health
from shelfmark.operators.centres import refine_centroids
from shelfmark.operators.clustering import train_ivf_lists
from shelfmark.operators.embedding import embed, vector_status
from shelfmark.operators.index import VectorIndex
from shelfmark.operators.packing import pack_valid_vectors
from shelfmark.operators.retrieval import index_search, with_sources
from shelfmark.plans import build, refresh
from shelfmark.session import checkpoint, create_scratch_database, new_scratch_folder
from shelfmark.sources.tables import load, load_repartitioned, overwrite_table

# Target IVF list size for the indexes that other queries search.
VECTORS_PER_SEARCH_LIST = 50

# Name of the model that produced the stored chunk, question and search embeddings.
STORED_EMBEDDER_NAME = "outside"

PROBE_COUNTS = (1, 4, 16, 64)
INDEX_ENTRY_COLUMNS = ("path", "chunk_no", "chunk", "id", "unit", "list_id")


def build_serving_index(spark: SparkSession, data_dir: str) -> VectorIndex:
    """Build an index by assigning the stored chunks to the stored centroids, without saving it."""
    return VectorIndex.around(
        load(spark, data_dir, "list_centres"),
        load_repartitioned(spark, data_dir, "embedded_chunks"),
    )


def train_and_save_index(spark: SparkSession, data_dir: str) -> VectorIndex:
    """Train an IVF index on the stored chunk embeddings and save it."""
    chunks = load_repartitioned(spark, data_dir, "embedded_chunks")
    index = VectorIndex.learn(
        chunks, VECTORS_PER_SEARCH_LIST, embedder=STORED_EMBEDDER_NAME
    )
    return index.save(new_scratch_folder(spark, "index"))


def save_text_index(spark: SparkSession, data_dir: str) -> str:
    """Index the chunks with the built-in embedder for text queries, save the index and return its folder."""
    embedded = checkpoint(
        embed(load_repartitioned(spark, data_dir, "embedded_chunks"), form="packed")
    )
    index = VectorIndex.learn(
        embedded, VECTORS_PER_SEARCH_LIST, embedder=EmbedderFingerprint.of(None)
    )
    return index.save(new_scratch_folder(spark, "index")).folder


def build_index_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from the raw PDF and text files and return its entries."""
    return _build_index_entries(
        spark,
        build.build_from_files,
        load_repartitioned(spark, data_dir, "landing_files"),
    )


def build_index_with_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an index build with layout and cleaning models and return each file's outcome."""
    tables = build.BuildTables.in_database(create_scratch_database(spark))
    folder = new_scratch_folder(spark, "index")
    files = load_repartitioned(spark, data_dir, "landing_files")
    build.build_from_files(
        spark, files, tables, folder, layout=first_line_layout, chat=rule_based_cleaner
    )
    sorted_entries = sort_array(
        collect_list(struct("chunk_no", "chunk", "list_id"))
    ).alias("entries")
    entries_by_path = (
        VectorIndex.load(spark, folder).entries.groupBy("path").agg(sorted_entries)
    )
    file_statuses = spark.table(tables.parsed).join(
        spark.table(tables.quarantine).select("path", "status"), "path", "left"
    )
    return file_statuses.join(entries_by_path, "path", "left").select(
        "path",
        coalesce("status", lit("indexed")).alias("status"),
        "n_pages",
        coalesce("entries.chunk", array()).alias("chunks"),
        coalesce("entries.list_id", array()).alias("list_ids"),
    )


def switch_index_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search outcomes for both question embedders, before and after migrating the index to the built-in one."""
    old_index = train_and_save_index(spark, data_dir)
    build.switch_embedder(
        spark,
        old_index.folder,
        quarantine_table=f"{create_scratch_database(spark)}.chunks_quarantined",
    )
    index_by_stage = {
        "before": old_index,
        "after": VectorIndex.load(spark, old_index.folder),
    }
    questions = load(spark, data_dir, "questions")
    questions_by_embedder = {
        STORED_EMBEDDER_NAME: questions,
        HashingEmbedder.name: embed(questions, "question"),
    }
    outcomes = (
        _outcomes(embedded_questions, embedder_name, index).select(
            "question_id", lit(stage).alias("stage"), "outcome.*"
        )
        for stage, index in index_by_stage.items()
        for embedder_name, embedded_questions in questions_by_embedder.items()
    )
    return reduce(DataFrame.union, outcomes)


def build_index_from_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from the stored parse results, without rereading the files, and return its entries."""
    return _build_index_entries(
        spark,
        build.build_from_parsed,
        load_repartitioned(spark, data_dir, "parsed_docs"),
    )


def build_index_from_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from raw web pages, using ``url#page_id`` as the path, and return its entries."""
    pages = load_repartitioned(spark, data_dir, "pages").select(
        concat_ws("#", "url", "page_id").alias("path"), "html"
    )
    return _build_index_entries(spark, build.build_from_web_pages, pages)


def build_index_from_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from the stored embedding table and return its entries."""
    folder = new_scratch_folder(spark, "index")
    quarantine_table = f"{create_scratch_database(spark)}.vectors_quarantined"
    build.build_from_vectors(
        spark, load(spark, data_dir, "embedded_chunks"), folder, quarantine_table
    )
    return VectorIndex.load(spark, folder).entries.select(
        "id", "path", "unit", "list_id"
    )


def build_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a table of PDF page chunks with L2-normalized embeddings."""
    database = create_scratch_database(spark)
    files = load_repartitioned(spark, data_dir, "landing_files")
    build.build_page_table(
        spark, files, f"{database}.document_embeddings", f"{database}.pdfs_quarantined"
    )
    return spark.table(f"{database}.document_embeddings")


def refresh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the embedded chunks and return the outcome for each path."""
    store = refresh.ChunkStore(spark, new_scratch_folder(spark, "chunks"))
    store.rebuild(load_repartitioned(spark, data_dir, "clean_docs"))
    return refresh.refresh_chunks(store, load(spark, data_dir, "doc_changes"))


def update_index_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to an IVF index without retraining and return its entries."""
    config = build.BuildConfig(vectors_per_list=VECTORS_PER_SEARCH_LIST)
    store = refresh.ChunkStore(spark, new_scratch_folder(spark, "chunks"), config)
    folder = new_scratch_folder(spark, "index")
    store.rebuild(load_repartitioned(spark, data_dir, "clean_docs"))
    store.learn_index(folder)
    store.merge(load(spark, data_dir, "doc_changes"))
    return refresh.sync_index(store, folder).entries.select(*INDEX_ENTRY_COLUMNS)


def train_list_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save IVF centroids, one per 50 stored vectors."""
    table = f"{create_scratch_database(spark)}.list_centres"
    chunks = load(spark, data_dir, "embedded_chunks")
    overwrite_table(
        train_ivf_lists(pack_valid_vectors(chunks), VECTORS_PER_SEARCH_LIST).centres,
        table,
    )
    return spark.table(table).select("list_id", "centre")


def refine_list_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the serving centroids for ten iterations, save them, and return each centroid's fit and shift."""
    table = f"{create_scratch_database(spark)}.list_centres"
    refined = refine_centroids(
        load_repartitioned(spark, data_dir, "embedded_chunks"),
        load(spark, data_dir, "list_centres"),
    )
    overwrite_table(
        refined.withColumn("centre", col("centre").cast("array<float>")), table
    )
    return spark.table(table).drop("centre")


def assign_index_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the index and read back each vector's IVF list and cosine similarity to its centroid."""
    saved_index = build_serving_index(spark, data_dir).save(
        new_scratch_folder(spark, "index")
    )
    return saved_index.entries.select("id", "path", "list_id", "score")


def prune_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove deleted documents from the saved index and mark the entries of changed documents as stale."""
    folder = (
        build_serving_index(spark, data_dir)
        .save(new_scratch_folder(spark, "index"))
        .folder
    )
    pruned_index = refresh.prune(spark, folder, load(spark, data_dir, "doc_changes"))
    return pruned_index.entries.select("id", "path", "list_id", "stale")


def compute_index_list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, centroid similarity and search count of each IVF list."""
    return index_health.compute_list_stats(
        build_serving_index(spark, data_dir), load(spark, data_dir, "search_log")
    )


def index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index's size, imbalance and recommended number of lists for a rebuild."""
    return index_health.summarize_index(
        build_serving_index(spark, data_dir),
        load(spark, data_dir, "embedded_chunks").count(),
    )


def index_recall_by_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and search cost when probing 1, 4, 16 or 64 IVF lists."""
    index = build_serving_index(spark, data_dir)
    checkpointed_index = replace(
        index, entries=checkpoint(index.entries.select("id", "embedding", "list_id"))
    )
    return index_health.compute_recall_by_probes(
        checkpointed_index, load(spark, data_dir, "questions"), PROBE_COUNTS
    )


def _outcomes(
    questions: DataFrame, embedder_name: str, index: VectorIndex
) -> DataFrame:
    """Add an ``outcome`` struct with the question and index embedder names, search status and hits."""
    try:
        index.require_embedder(embedder_name)
    except EmbedderMismatchError:
        status, hits = lit("refused"), array().cast(
            "array<struct<id:bigint,score:double>>"
        )
    else:
        is_valid = vector_status(index.width) == "ok"
        questions = with_sources(
            questions,
            index_search(questions.filter(is_valid), index),
            fields=("id", "score"),
        )
        status, hits = when(is_valid, "served").otherwise("unusable"), col("sources")
    outcome = {
        "question_embedder": embedder_name,
        "index_embedder": index.embedder,
        "status": status,
        "hits": hits,
    }
    return questions.withColumn(
        "outcome", struct(*(lit(value).alias(name) for name, value in outcome.items()))
    )


def _build_index_entries(spark: SparkSession, build_fn, source: DataFrame) -> DataFrame:
    folder = new_scratch_folder(spark, "index")
    build_fn(
        spark,
        source,
        build.BuildTables.in_database(create_scratch_database(spark)),
        folder,
    )
    return VectorIndex.load(spark, folder).entries.select(*INDEX_ENTRY_COLUMNS)
