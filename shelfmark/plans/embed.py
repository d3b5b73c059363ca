"""Jobs that embed a chunk table in a single pass, in resumable ID ranges, or with a model fitted to the chunks."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    size,
)

from shelfmark.models.hashing import Embedder
from shelfmark.models.latent import DEFAULT_EMBEDDING_DIM, LatentEmbedder
from shelfmark.operators.embedding import (
    DOCUMENT_BATCH_SIZE,
    VectorFormat,
    embed,
    get_rejected_texts,
    require_same_dimension,
)
from shelfmark.operators.quality import RELEVANT_GRADE, score_pairs
from shelfmark.operators.replies import CallReport
from shelfmark.operators.scoring import area_under_curve
from shelfmark.sources.tables import append_to_table, as_dataframe, overwrite_table

log = logging.getLogger(__name__)

# Validation hook applied to rows being written. If it fails a task (e.g. via ``assert_true``), existing data is kept.
Check = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class EmbeddingReport:
    """Embedding metrics: ``n_done`` of ``n_total`` chunks are saved, and this run made ``n_calls`` embedder calls.

    ``n_refused`` counts chunks rejected by the embedder in this run, which are saved without a vector.
    ``n_reused`` counts chunks served from the response cache instead of by a paid embedder call.
    """

    n_done: int
    n_total: int
    n_calls: int
    width: int | None
    seconds: float
    n_refused: int = 0
    n_reused: int = 0


def embed_table(
    spark: SparkSession,
    chunks: DataFrame | str,
    embedding_table: str,
    embedder: Embedder | None = None,
    batch_size: int = DOCUMENT_BATCH_SIZE,
    text: str = "chunk",
    form: VectorFormat = "raw",
    with_calls: bool = False,
    check: Check | None = None,
    table_format: str | None = None,
) -> EmbeddingReport:
    """Overwrite ``embedding_table`` with the chunks and their vectors. See ``embed`` for the options.

    If vector dimensions are inconsistent, the write fails and the table is left unchanged.
    """
    start_time = time.monotonic()
    monitor = _EmbeddingMonitor(text)
    embedded_df = embed(
        as_dataframe(spark, chunks),
        text,
        embedder,
        batch_size,
        form,
        True,
        monitor.paid.append,
    )
    embedded_df = monitor.watch(embedded_df, with_calls)
    n_chunks = overwrite_table(
        check(embedded_df) if check else embedded_df,
        embedding_table,
        table_format,
        monitor.accept,
    )
    return monitor.report(n_chunks, n_chunks, start_time)


def resume_embedding(
    spark: SparkSession,
    chunks: DataFrame | str,
    embedding_table: str,
    embedder: Embedder | None = None,
    batch_size: int = DOCUMENT_BATCH_SIZE,
    n_slices: int = 16,
    stop_after: int | None = None,
    quarantine_table: str | None = None,
) -> EmbeddingReport:
    """Embed chunks whose ``id`` is not yet in ``embedding_table`` and tag them with the current ``run`` number.

    Pending IDs are split into ``n_slices`` equally sized ranges, each appended on completion, so a
    failure loses at most one range of work. ``stop_after`` limits the ranges per run, e.g. to stay within
    a daily quota. Progress is derived from the output table, so there is no separate state to go stale.
    Chunks rejected by the embedder are not retried and are written to ``quarantine_table`` if provided.
    A range whose vector dimension differs from the existing rows is rejected before it is appended.
    """
    start_time = time.monotonic()
    monitor = _EmbeddingMonitor("chunk")
    pending_df = as_dataframe(spark, chunks).drop("embedding")
    n_done = 0
    run_number = 1
    if spark.catalog.tableExists(embedding_table):
        existing_df = spark.table(embedding_table)
        n_done, run_number = existing_df.agg(
            count("*"), coalesce(F.max("run"), lit(0)) + 1
        ).first()
        monitor.widths.update(
            existing_df.filter(isnotnull("embedding")).select(size("embedding")).first()
            or ()
        )
        pending_df = pending_df.join(existing_df.select("id"), "id", "left_anti")

    quantiles = percentile_approx("id", [i / n_slices for i in range(1, n_slices + 1)])
    n_pending, min_id, max_id, upper_bounds = pending_df.agg(
        count("*"), F.min("id"), F.max("id"), quantiles
    ).first()
    n_total = n_done + n_pending
    # Quantiles of large IDs lose precision, so use them only as split points and leave the outer ranges unbounded.
    # If nothing is pending, one empty range is still written to ensure the table exists.
    split_points = (
        sorted({min(max(bound, min_id), max_id - 1) for bound in upper_bounds[:-1]})
        if min_id != max_id
        else []
    )
    id_ranges = list(pairwise([None, *split_points, None]))
    for lower_bound, upper_bound in id_ranges[:stop_after]:
        range_df = (
            pending_df
            if lower_bound is None
            else pending_df.filter(col("id") > lower_bound)
        )
        range_df = (
            range_df
            if upper_bound is None
            else range_df.filter(col("id") <= upper_bound)
        )
        embedded_df = monitor.watch(
            embed(
                range_df,
                "chunk",
                embedder,
                batch_size,
                with_calls=True,
                on_paid=monitor.paid.append,
            )
        )
        n_done += append_to_table(
            embedded_df.withColumn("run", lit(run_number)),
            embedding_table,
            monitor.accept,
        )
        log.info("%d of %d chunks are embedded", n_done, n_total)
    if id_ranges[:stop_after] == id_ranges and n_done != n_total:
        raise RuntimeError(
            f"The run has ended with {n_done} of {n_total} chunks saved. Every chunk needs an id."
        )
    if quarantine_table:
        overwrite_table(
            get_rejected_texts(spark.table(embedding_table)), quarantine_table
        )
    return monitor.report(n_done, n_total, start_time)


def fit_embedder(
    spark: SparkSession,
    chunks: DataFrame | str,
    folder: str,
    width: int = DEFAULT_EMBEDDING_DIM,
) -> LatentEmbedder:
    """Fit an embedder on the chunk texts, save it to a new folder and return the reloaded model."""
    LatentEmbedder.fit(as_dataframe(spark, chunks), width).save(spark, folder)
    return LatentEmbedder.load(spark, folder)


def compute_embedding_auc(
    labels: DataFrame, questions: DataFrame, chunks: DataFrame, width: int
) -> float | None:
    """Return the ROC AUC of cosine similarity as a predictor of relevance for graded question-chunk pairs."""
    graded_df = labels.filter(isnotnull("grade")).select(
        "question_id", col("chunk_id").alias("id"), "grade"
    )
    scored_df = score_pairs(graded_df, questions, chunks, width)
    auc = area_under_curve(scored_df, col("score"), col("grade") >= RELEVANT_GRADE)
    log.info(
        "The embeddings separate the graded pairs with an area under the curve of %s",
        auc,
    )
    return auc


class _EmbeddingMonitor:
    """Counts embedder calls and validates vector dimensions across tasks during a write."""

    def __init__(self, text: str) -> None:
        self.widths: set[int] = set()
        self.paid: list[CallReport] = []
        self._text = text
        self._observations: list[Observation] = []

    def watch(self, embedded_df: DataFrame, with_calls: bool = False) -> DataFrame:
        self._observations.append(Observation())
        observed_df = embedded_df.observe(
            self._observations[-1],
            F.sum(1 / col("batch_size")).alias("n_calls"),
            collect_set(array_size("embedding")).alias("widths"),
            count_if(isnotnull(self._text) & isnull("embedding")).alias("n_refused"),
        )
        return observed_df if with_calls else observed_df.drop("batch_id", "batch_size")

    def accept(self) -> None:
        """Validate the latest observation, raising unless all vectors seen so far have the same dimension."""
        self.widths.update(self._observations[-1].get["widths"])
        require_same_dimension(self.widths)

    def report(self, n_done: int, n_total: int, start_time: float) -> EmbeddingReport:
        observed_metrics = [observation.get for observation in self._observations]
        n_calls = round(
            sum(
                [usage.n_calls for usage in self.paid]
                or [metrics["n_calls"] or 0 for metrics in observed_metrics]
            )
        )
        n_rejected = sum(metrics["n_refused"] for metrics in observed_metrics)
        n_cached = sum(usage.n_reused for usage in self.paid)
        dimension = min(self.widths, default=None)
        elapsed_seconds = time.monotonic() - start_time
        report = EmbeddingReport(
            n_done, n_total, n_calls, dimension, elapsed_seconds, n_rejected, n_cached
        )
        log.info("%s", report)
        return report
