"""Spherical caps that bound blocks of vectors, so an exact search can prune whole blocks.

For any vector within angle ``r`` of a centroid, its angle to a query is at least the query-to-centroid angle minus
``r``. Centroids are fitted on a bounded sample. This affects only how much is pruned, not correctness, because
every vector is assigned to a block and the radii are computed over all vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, isnotnull, lit, pmod, xxhash64

from shelfmark.functions.kmeans import spherical_kmeans
from shelfmark.functions.matrices import (
    scatter,
    to_unit_vectors,
    normalize_rows,
    valid_unit_vectors,
)
from shelfmark.session import SizeLimits, checkpoint

# Cap sizes are uneven, so fit this many caps per tile of vectors.
CAPS_PER_TILE = 2

# Added to each bound. Much larger than both the rounding error in an angle and the score comparison precision.
BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SphericalCaps:
    """The valid ``vectors`` with their assigned ``block``, and a broadcast of each block's id, centroid and radius."""

    vectors: DataFrame
    n_blocks: int
    shared: Broadcast

    @classmethod
    def around(cls, vectors: DataFrame, width: int) -> SphericalCaps:
        """Cluster ``id, embedding`` rows into blocks. Zero vectors get their own block to avoid widening any cap."""
        sc = vectors.sparkSession.sparkContext
        centroids = _fit_centroids(vectors, width)
        centroids_bc = sc.broadcast(centroids)

        @arrow_udf("struct<block:bigint,angle:double>")
        def assign_block(embeddings: pa.Array) -> pa.Array:
            valid_rows, unit_vectors = valid_unit_vectors(embeddings, width)
            cosines = unit_vectors @ centroids_bc.value.T
            is_zero = ~unit_vectors.any(axis=1)
            block_ids = np.where(
                is_zero, len(centroids_bc.value), cosines.argmax(axis=1)
            )
            angles = np.where(is_zero, 0, _cosines_to_angles(cosines.max(axis=1)))
            return scatter(
                pa.StructArray.from_arrays([block_ids, angles], ["block", "angle"]),
                valid_rows,
                len(embeddings),
            )

        assigned = vectors.withColumn(
            "_cap", assign_block.asNondeterministic()("embedding")
        ).filter(isnotnull("_cap"))
        assigned = checkpoint(assigned.select(*vectors.columns, "_cap.*"))
        radii = assigned.groupBy("block").agg(F.max("angle").alias("radius")).toArrow()
        block_ids = radii["block"].to_numpy()
        block_centroids = np.vstack([centroids, np.zeros(width)])[block_ids]
        return cls(
            assigned.drop("angle"),
            len(block_ids),
            sc.broadcast((block_ids, block_centroids, radii["radius"].to_numpy())),
        )

    def nearest_block(self) -> Column:
        """Return the block whose centroid is nearest to a query's ``embedding``."""
        caps_bc = self.shared

        @arrow_udf("bigint")
        def find_nearest_block(embeddings: pa.Array) -> pa.Array:
            block_ids, centroids, _ = caps_bc.value
            return pa.array(
                block_ids[(to_unit_vectors(embeddings) @ centroids.T).argmax(axis=1)]
            )

        return find_nearest_block("embedding")

    def blocks_in_reach(self, min_score: Column) -> Column:
        """Return blocks that may contain a vector with cosine similarity >= ``min_score`` to a query's ``embedding``."""
        caps_bc = self.shared

        @arrow_udf("array<bigint>")
        def find_candidate_blocks(
            embeddings: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            block_ids, centroids, radii = caps_bc.value
            upper_bounds = np.cos(
                np.maximum(
                    _cosines_to_angles(to_unit_vectors(embeddings) @ centroids.T)
                    - radii,
                    0,
                )
            )
            query_indices, block_indices = np.nonzero(
                upper_bounds + BOUND_TOLERANCE >= min_scores.to_numpy()[:, None]
            )
            offsets = np.searchsorted(
                query_indices, np.arange(len(embeddings) + 1)
            ).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, block_ids[block_indices])

        return find_candidate_blocks("embedding", min_score)


def _fit_centroids(vectors: DataFrame, width: int) -> np.ndarray:
    limits = SizeLimits.of(vectors.sparkSession)
    n_vectors = vectors.count()
    n_tiles = max(1, ceil(n_vectors / limits.task_vectors))
    sample_df = (
        vectors.filter(pmod(xxhash64("id"), lit(n_tiles)) == 0)
        .select("embedding")
        .limit(limits.task_vectors)
    )
    _, sample = valid_unit_vectors(
        sample_df.toArrow()["embedding"].combine_chunks(), width
    )
    if len(sample) == 0:
        return np.eye(1, width)
    n_caps = max(
        1, min(CAPS_PER_TILE * n_tiles, limits.broadcast_vectors, len(sample) // 4)
    )
    return normalize_rows(spherical_kmeans(sample, np.ones(len(sample)), n_caps)[0])


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
