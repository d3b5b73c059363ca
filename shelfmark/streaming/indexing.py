"""Streaming jobs that incrementally update the page table, chunk store and vector index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.vectors import is_valid_vector
from shelfmark.operators import landing
from shelfmark.operators.embedding import vector_status
from shelfmark.operators.index import VectorIndex
from shelfmark.plans.build import BuildConfig
from shelfmark.plans.refresh import ChunkStore, sync_index
from shelfmark.session import checkpoint
from shelfmark.sources.folders import write_batch
from shelfmark.streaming.feeds import follow_files, read_feed, start


def ingest_files(
    spark: SparkSession,
    source: DataFrame | str,
    page_folder: str,
    quarantine_folder: str,
    checkpoint_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Parse files from a landing folder or a streaming DataFrame into the page table, exactly once per file."""

    def process_batch(files_df: DataFrame, batch_name: str) -> None:
        parsed_df = checkpoint(landing.parse_files(files_df))
        write_batch(
            landing.file_pages(parsed_df, "modification_time", "kind"),
            page_folder,
            batch_name,
        )
        write_batch(landing.unreadable_files(parsed_df), quarantine_folder, batch_name)

    if isinstance(source, str):
        return follow_files(spark, source, process_batch, checkpoint_folder, every)
    return start(source, process_batch, checkpoint_folder, every)


def sync_chunks(
    spark: SparkSession,
    feed: DataFrame | str,
    store_folder: str,
    checkpoint_folder: str,
    config: BuildConfig = BuildConfig(),
    index_folder: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Apply the document change feed to a chunk store, and to its clustered index if ``index_folder`` is set.

    The store tracks the latest version of each path, so it handles arbitrarily late and duplicate changes.
    Each micro-batch reads only the store buckets for its own paths and does not read any index entries.
    """
    store = ChunkStore(spark, store_folder, config)

    def process_batch(changes_df: DataFrame, batch_name: str) -> None:
        store.merge(changes_df, batch_name)
        if index_folder:
            sync_index(store, index_folder, changes_df)

    return start(
        read_feed(spark, feed, "doc_changes"), process_batch, checkpoint_folder, every
    )


def add_vectors(
    spark: SparkSession,
    feed: DataFrame | str,
    index_folder: str,
    quarantine_folder: str,
    checkpoint_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append newly embedded chunks to the inverted lists of a saved index without updating its centroids.

    Stop the stream before overwriting the index; appends to a superseded index version are rejected.
    """
    index = VectorIndex.load(spark, index_folder)
    is_valid = is_valid_vector("embedding", index.width)
    is_accepted = is_valid & lit(index.n_lists > 0)
    reason = (
        when(is_valid, "no_centre")
        .otherwise(vector_status(index.width))
        .alias("reason")
    )

    def process_batch(chunks_df: DataFrame, batch_name: str) -> None:
        index.add(index.assign(chunks_df.filter(is_accepted), "id"), batch_name)
        write_batch(
            chunks_df.filter(~is_accepted).select("id", "path", reason),
            quarantine_folder,
            batch_name,
        )

    return start(
        read_feed(spark, feed, "embedded_chunks"),
        process_batch,
        checkpoint_folder,
        every,
    )
