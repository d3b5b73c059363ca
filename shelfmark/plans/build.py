"""Jobs that build an index from documents at any stage of processing.

Each stage overwrites its table and the next stage reads it back, so nothing is parsed or embedded
twice and rerunning an interrupted job leaves no partial or duplicate rows. Readers and searches
continue to use the previous table or index until its replacement is complete.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from shelfmark.functions.splitting import (
    DOCUMENT_SPLITTER,
    PAGE_SPLITTER,
    RecursiveTextSplitter,
)
from shelfmark.functions.vectors import DEFAULT_DIMENSION, is_valid_vector
from shelfmark.models.fingerprint import EmbedderFingerprint
from shelfmark.models.hashing import Embedder
from shelfmark.models.hosted import ChatModel, LayoutModel
from shelfmark.operators import chunking, cleaning, embedding, landing, parsed, web
from shelfmark.operators.index import VectorIndex
from shelfmark.plans.documents import save_parsed_documents
from shelfmark.plans.embed import Check, EmbeddingReport, embed_table
from shelfmark.schemas import TABLE_SCHEMAS
from shelfmark.session import checkpoint, checkpoint_with_metrics
from shelfmark.sources.files import IMAGE_FOLDER, read_files
from shelfmark.sources.pdf import PdfReader, page_texts
from shelfmark.sources.tables import (
    append_to_table,
    as_dataframe,
    empty_dataframe,
    overwrite_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildTables:
    """Output table names for a build. ``table_format`` overrides the session's default format for new tables."""

    parsed: str = "docs_parsed"
    chunked: str = "docs_chunked"
    embedded: str = "docs_with_embeddings"
    quarantine: str = "docs_quarantined"
    table_format: str | None = None

    @classmethod
    def in_database(cls, database: str, table_format: str | None = None) -> BuildTables:
        names = (cls.parsed, cls.chunked, cls.embedded, cls.quarantine)
        return cls(*(f"{database}.{name}" for name in names), table_format)


@dataclass(frozen=True)
class BuildConfig:
    """Parsing, chunking, embedding and indexing settings. Defaults to the built-in embedder and PDF reader."""

    splitter: RecursiveTextSplitter = DOCUMENT_SPLITTER
    embedder: Embedder | None = None
    batch_size: int = embedding.DOCUMENT_BATCH_SIZE
    vectors_per_list: int = 10
    pdf_reader: PdfReader = page_texts


@dataclass(frozen=True)
class IndexReport:
    """Index build metrics; ``n_set_aside`` is the row count of the quarantine table."""

    n_chunks: int
    n_vectors: int
    width: int
    n_lists: int
    n_set_aside: int = 0


@dataclass(frozen=True)
class PageTableReport:
    """Page table metrics; ``width`` is the vector dimension, or ``None`` if there are no chunks."""

    n_pages: int
    n_chunks: int
    width: int | None
    n_set_aside: int


@dataclass(frozen=True)
class RebuildPipeline:
    """Overwrites the chunk table, the embedding table and the index, in that order.

    Each step reads the previous step's saved output. A failed step leaves its target unchanged and can
    be retried independently.
    """

    spark: SparkSession
    tables: BuildTables
    index_folder: str
    recipe: BuildConfig = BuildConfig()

    def run(
        self, documents: DataFrame, quarantined_df: DataFrame | None = None
    ) -> IndexReport:
        """Run all three steps, writing ``quarantined_df`` and any rejected chunks to the quarantine table."""
        if quarantined_df is None:
            quarantined_df = empty_dataframe(self.spark, "path string, problem string")
        n_quarantined = overwrite_table(
            quarantined_df, self.tables.quarantine, self.tables.table_format
        )
        n_chunks = self.write_chunks(documents)
        if self.write_vectors().n_refused:
            rejected_df = embedding.get_rejected_texts(
                self.spark.table(self.tables.embedded)
            )
            n_quarantined += append_to_table(
                rejected_df.select("path", "problem", "chunk_no"),
                self.tables.quarantine,
            )
        index = self.write_index()
        return _log_report(
            IndexReport(
                n_chunks, index.n_saved, index.width, index.n_lists, n_quarantined
            )
        )

    def write_chunks(self, documents: DataFrame, check: Check | None = None) -> int:
        chunks_df = chunking.locate_chunks(
            documents.select("path", chunking.TEXT_COLUMN),
            splitter=self.recipe.splitter,
        )
        chunks_df = chunks_df.withColumn("id", monotonically_increasing_id())
        return overwrite_table(
            check(chunks_df) if check else chunks_df,
            self.tables.chunked,
            self.tables.table_format,
        )

    def write_vectors(self, check: Check | None = None) -> EmbeddingReport:
        tables, config = self.tables, self.recipe
        options = {"check": check, "table_format": tables.table_format}
        return embed_table(
            self.spark,
            tables.chunked,
            tables.embedded,
            config.embedder,
            config.batch_size,
            **options,
        )

    def write_index(self, check: Check | None = None) -> VectorIndex:
        chunks_df = self.spark.table(self.tables.embedded)
        (dimension,) = chunks_df.filter(isnotnull("embedding")).select(
            size("embedding")
        ).first() or (DEFAULT_DIMENSION,)
        index = VectorIndex.learn(
            chunks_df,
            self.recipe.vectors_per_list,
            dimension,
            EmbedderFingerprint.of(self.recipe.embedder),
        )
        return (replace(index, entries=check(index.entries)) if check else index).save(
            self.index_folder
        )


def build_from_files(
    spark: SparkSession,
    source: DataFrame | str,
    tables: BuildTables,
    index_folder: str,
    recipe: BuildConfig = BuildConfig(),
    layout: LayoutModel | None = None,
    chat: ChatModel | None = None,
    image_folder: str | None = None,
) -> IndexReport:
    """Index a landing folder or a table of files. Unreadable files are quarantined with the failure reason.

    Without models, the files' text layers are indexed. With a ``layout`` model (which also supports scans) or a
    ``chat`` model for cleaning, each file is first parsed into typed elements and converted to markdown.
    Rule-based processing replaces whichever model is omitted. Files rejected by either model are quarantined
    with ``status`` set to ``not_parsed`` or ``not_cleaned``. Page images are stored in ``image_folder``, which
    defaults to ``parsed_images`` under the landing folder, or under the index folder for a table of files.
    """
    pipeline = RebuildPipeline(spark, tables, index_folder, recipe)
    if layout is None and chat is None:
        files_df = landing.parse_files(
            read_files(spark, source, image_folder), recipe.pdf_reader
        )
        overwrite_table(files_df, tables.parsed, tables.table_format)
        files_df = spark.table(tables.parsed)
        return pipeline.run(
            files_df.withColumn(chunking.TEXT_COLUMN, landing.join_pages()),
            landing.unreadable_files(files_df),
        )

    image_folder = (
        image_folder
        or f"{source if isinstance(source, str) else index_folder}/{IMAGE_FOLDER}"
    )
    save_parsed_documents(
        spark, source, tables.parsed, image_folder, layout, tables.table_format
    )
    files_df = spark.table(tables.parsed)
    cleaned_df = checkpoint(
        cleaning.clean_without_fallback(files_df.filter(isnull("problem")), chat)
    )
    parse_failures_df, cleaning_failures_df = (
        df.filter(isnotnull("problem")).select(
            "path", "problem", lit(status).alias("status")
        )
        for df, status in ((files_df, "not_parsed"), (cleaned_df, "not_cleaned"))
    )
    return pipeline.run(cleaned_df, parse_failures_df.union(cleaning_failures_df))


def build_from_parsed(
    spark: SparkSession,
    documents: DataFrame | str,
    tables: BuildTables,
    index_folder: str,
    recipe: BuildConfig = BuildConfig(vectors_per_list=50),
    chat: ChatModel | None = None,
) -> IndexReport:
    """Index a table of layout parser results. Rows with null or malformed JSON are quarantined."""
    parsed_df = as_dataframe(spark, documents, TABLE_SCHEMAS["parsed_docs"])
    cleaned_df = cleaning.clean_documents(
        parsed_df.withColumn("raw_json", col("parsed_content")), chat
    )
    is_invalid = isnull(chunking.TEXT_COLUMN)
    cleaned_df = checkpoint(
        cleaned_df.select(
            "path",
            chunking.TEXT_COLUMN,
            when(is_invalid, col("raw_json")).alias("raw_json"),
        )
    )
    failure_reason = when(isnull("raw_json"), "missing").otherwise("bad_json")
    quarantined_df = cleaned_df.filter(is_invalid).select(
        "path", failure_reason.alias("problem"), "raw_json"
    )
    return RebuildPipeline(spark, tables, index_folder, recipe).run(
        cleaned_df, quarantined_df
    )


def build_from_web_pages(
    spark: SparkSession,
    pages: DataFrame | str,
    tables: BuildTables,
    index_folder: str,
    recipe: BuildConfig = BuildConfig(),
) -> IndexReport:
    """Index a table of ``path`` and ``html``, writing each page's markdown to the parsed table."""
    elements = transform(
        "elements", lambda element: element.withField("page_id", lit(0))
    )
    documents_df = web.with_elements(as_dataframe(spark, pages)).select(
        "path", parsed.markdown(elements).alias(chunking.TEXT_COLUMN)
    )
    overwrite_table(documents_df, tables.parsed, tables.table_format)
    return build_from_markdown(spark, tables.parsed, tables, index_folder, recipe)


def build_from_markdown(
    spark: SparkSession,
    documents: DataFrame | str,
    tables: BuildTables,
    index_folder: str,
    recipe: BuildConfig = BuildConfig(),
) -> IndexReport:
    """Chunk, embed and index a table of ``path`` and ``clean_markdown_text``."""
    return RebuildPipeline(spark, tables, index_folder, recipe).run(
        as_dataframe(spark, documents)
    )


def build_from_vectors(
    spark: SparkSession,
    chunks: DataFrame | str,
    index_folder: str,
    quarantine_table: str = "vectors_quarantined",
    vectors_per_list: int = 10,
    width: int = DEFAULT_DIMENSION,
    embedder: str | None = None,
) -> IndexReport:
    """Index a table of ``id, path, chunk, embedding``. Invalid vectors are quarantined with the failure reason.

    Pass the name of the ``embedder`` that produced the vectors; otherwise the index rejects text queries.
    """
    chunks = as_dataframe(spark, chunks)
    invalid_df = embedding.check_vectors(
        chunks.filter(~is_valid_vector("embedding", width)), width
    )
    n_quarantined = overwrite_table(invalid_df, quarantine_table)
    index = VectorIndex.learn(
        chunks, vectors_per_list, width, EmbedderFingerprint(embedder)
    ).save(index_folder)
    n_vectors = index.n_saved
    return _log_report(
        IndexReport(
            n_vectors + n_quarantined, n_vectors, width, index.n_lists, n_quarantined
        )
    )


def switch_embedder(
    spark: SparkSession,
    index_folder: str,
    embedder: Embedder | None = None,
    quarantine_table: str = "chunks_quarantined",
    batch_size: int = embedding.DOCUMENT_BATCH_SIZE,
) -> IndexReport:
    """Re-embed a saved index's chunks with another embedder (the built-in one by default) and retrain the index.

    Vectors, inverted lists and the embedder fingerprint are replaced atomically, so an interrupted run leaves
    the previous index in service. Entry IDs are preserved. Entries rejected by the new embedder are quarantined.
    """
    old_index = VectorIndex.load(spark, index_folder)
    chunks_df = old_index.entries.drop("embedding", "unit", "score", "list_id", "shelf")
    embedded_df = embedding.embed(chunks_df, "chunk", embedder, batch_size, "packed")
    embedded_df, metrics = checkpoint_with_metrics(
        embedded_df, n=count("*"), widths=collect_set("embedding.width")
    )
    embedding.require_same_dimension(metrics["widths"])
    n_quarantined = overwrite_table(
        embedding.get_rejected_texts(embedded_df), quarantine_table
    )
    dimension = min(metrics["widths"], default=old_index.width)
    fingerprint = EmbedderFingerprint.of(embedder)
    new_index = VectorIndex.learn(
        embedded_df,
        old_index.layout.vectors_per_list,
        dimension,
        fingerprint,
        old_index.layout.key,
    ).save(index_folder)
    return _log_report(
        IndexReport(
            metrics["n"], new_index.n_saved, dimension, new_index.n_lists, n_quarantined
        )
    )


def build_page_table(
    spark: SparkSession,
    source: DataFrame | str,
    table: str = "document_embeddings",
    quarantine_table: str = "pdfs_quarantined",
    recipe: BuildConfig = BuildConfig(
        PAGE_SPLITTER, batch_size=embedding.PAGE_BATCH_SIZE
    ),
) -> PageTableReport:
    """Save the PDFs' page chunks with unit-length embeddings, ready for exact search."""
    pdfs_df = landing.parse_pdfs(read_files(spark, source), recipe.pdf_reader)
    pdfs_df, metrics = checkpoint_with_metrics(pdfs_df, n_pages=F.sum(size("pages")))
    n_quarantined = overwrite_table(landing.unreadable_files(pdfs_df), quarantine_table)
    chunks_df = chunking.chunk_each_page(
        landing.file_pages(pdfs_df), recipe.splitter
    ).withColumnRenamed("chunk", "text")
    embedding_report = embed_table(
        spark, chunks_df, table, recipe.embedder, recipe.batch_size, "text", form="unit"
    )
    return _log_report(
        PageTableReport(
            metrics["n_pages"] or 0,
            embedding_report.n_done,
            embedding_report.width,
            n_quarantined,
        )
    )


def _log_report(report):
    log.info("%s", report)
    return report
