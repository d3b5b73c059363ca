"""Refine existing list centroids on the corpus with spherical k-means (Lloyd's algorithm).

Each task emits one partial sum per list, so a skewed list with a third of the corpus costs no more than any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    isnotnull,
    try_divide,
    when,
    zip_with,
)

from shelfmark.functions.matrices import (
    group_indices_by_value,
    row_norms,
    to_matrix,
    to_unit_vectors,
    to_vectors,
    normalize_rows,
)
from shelfmark.functions.vectors import (
    SCORE_SCALE,
    DEFAULT_DIMENSION,
    inner_product,
    is_valid_vector,
    norm,
    unit,
)
from shelfmark.operators.packing import pack_valid_vectors
from shelfmark.operators.routing import CentroidTree
from shelfmark.session import SizeLimits, checkpoint, checkpoint_with_metrics

# A centroid shift below this means its assignments are unchanged; only the floating-point summation order differs.
CONVERGENCE_TOLERANCE = 1e-13


def refine_centroids(
    chunks: DataFrame,
    centroids: DataFrame,
    passes: int = 10,
    width: int = DEFAULT_DIMENSION,
) -> DataFrame:
    """Update each valid centroid to the mean direction of its vectors, ``passes`` times or until convergence.

    Returns ``list_id``, the final ``centre`` in double precision, the ``n_vectors`` and
    ``mean_score`` of the final assignment, and ``likeness``, the cosine similarity between the
    initial and final centroid. A centroid with no assigned vectors is left unchanged.
    """
    vectors = checkpoint(pack_valid_vectors(chunks.select("id", "embedding"), width))
    valid_centroids = centroids.filter(is_valid_vector("centre", width)).select(
        "list_id", unit("centre", "double").alias("start")
    )
    initial_centroids, metrics = checkpoint_with_metrics(
        valid_centroids, n_centres=count("*")
    )
    if 0 < metrics["n_centres"] <= SizeLimits.of(chunks.sparkSession).broadcast_vectors:
        fitted = _refine_by_broadcast(vectors, initial_centroids, passes)
    else:
        fitted = _refine_by_shuffle(
            vectors, initial_centroids, metrics["n_centres"], passes
        )
    return fitted.select(
        "list_id",
        "centre",
        "n_vectors",
        try_divide(inner_product("total", "centre"), col("n_vectors")).alias(
            "mean_score"
        ),
        inner_product("start", "centre").alias("likeness"),
    )


def _refine_by_broadcast(
    vectors: DataFrame, initial_centroids: DataFrame, passes: int
) -> DataFrame:
    """Run one job per pass that assigns and sums vectors within each partition and collects a row per centroid."""
    initial_table = initial_centroids.toArrow().sort_by("list_id")
    next_centroids = to_matrix(initial_table["start"])
    for _ in range(passes + 1):
        centroids = next_centroids
        n_vectors, totals = _sum_by_nearest_centroid(vectors, centroids)
        next_centroids = np.where(
            row_norms(totals)[:, None] > 0, normalize_rows(totals), centroids
        )
        if np.abs(next_centroids - centroids).max() < CONVERGENCE_TOLERANCE:
            break
    fitted = {
        "list_id": initial_table["list_id"],
        "start": initial_table["start"],
        "centre": to_vectors(centroids),
        "n_vectors": n_vectors,
        "total": to_vectors(totals),
    }
    return vectors.sparkSession.createDataFrame(pa.table(fitted))


def _sum_by_nearest_centroid(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of the unit vectors nearest to each centroid; ties go to the lowest index."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def find_nearest_centroid(
        _: pa.RecordBatch, unit_vectors: np.ndarray
    ) -> np.ndarray:
        return np.rint(unit_vectors @ centroids_bc.value.T * SCORE_SCALE).argmax(axis=1)

    list_sums = _sum_by_list(vectors, find_nearest_centroid).toArrow()
    centroids_bc.destroy()
    indices = list_sums["list_id"].to_numpy()
    n_vectors = np.zeros(len(centroids), np.int64)
    totals = np.zeros_like(centroids)
    n_vectors[indices] = list_sums["n_vectors"].to_numpy()
    totals[indices] = to_matrix(list_sums["total"]).reshape(-1, centroids.shape[1])
    return n_vectors, totals


def _refine_by_shuffle(
    vectors: DataFrame, initial_centroids: DataFrame, n_centroids: int, passes: int
) -> DataFrame:
    """Run the same passes as ``_refine_by_broadcast``, keeping the centroids in a DataFrame."""
    next_centroid = when(norm("total") > 0, unit("total", "double")).otherwise(
        col("centre")
    )
    shift = array_max(
        zip_with("centre", "following", lambda old, new: F.abs(old - new))
    )
    centroids = initial_centroids.withColumn("centre", col("start"))
    for _ in range(passes + 1):
        assigned = (
            CentroidTree.flat(centroids, n_centroids)
            .assign(vectors, "id")
            .filter(isnotnull("list_id"))
        )
        totals = _sum_by_list(assigned, lambda batch, _: batch["list_id"].to_numpy())
        updated = (
            centroids.join(totals, "list_id", "left")
            .fillna(0, ["n_vectors"])
            .withColumn("following", next_centroid)
        )
        fitted, metrics = checkpoint_with_metrics(
            updated.withColumn("shift", shift), largest=F.max("shift")
        )
        if (metrics["largest"] or 0) < CONVERGENCE_TOLERANCE:
            break
        centroids = fitted.select("list_id", "start", col("following").alias("centre"))
    return fitted


def _sum_by_list(
    vectors: DataFrame, get_list_ids: Callable[[pa.RecordBatch, np.ndarray], np.ndarray]
) -> DataFrame:
    """Aggregate to ``list_id, n_vectors, total``. ``get_list_ids`` maps a batch and its unit vectors to list ids."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = Counter(), {}
        for batch in batches:
            unit_vectors = to_unit_vectors(batch["embedding"])
            for list_id, indices in group_indices_by_value(
                get_list_ids(batch, unit_vectors)
            ).items():
                counts[list_id] += len(indices)
                totals[list_id] = totals.get(list_id, 0) + unit_vectors[indices].sum(
                    axis=0
                )
        if counts:
            sums = to_vectors(np.stack([totals[list_id] for list_id in counts]))
            yield pa.record_batch(
                {
                    "list_id": list(counts),
                    "n_vectors": list(counts.values()),
                    "total": sums,
                }
            )

    partial_sums = vectors.mapInArrow(
        sum_partition, "list_id bigint, n_vectors bigint, total array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector("total")))
    return partial_sums.groupBy("list_id").agg(
        F.sum("n_vectors").alias("n_vectors"), total.alias("total")
    )
