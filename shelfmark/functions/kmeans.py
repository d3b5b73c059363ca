"""Spherical k-means on a bounded block of vectors within a single task."""

from __future__ import annotations

import numpy as np

from shelfmark.functions.matrices import (
    row_norms,
    iter_slices,
    sum_by_group,
    normalize_rows,
)

MAX_ITERATIONS = 8

# Training stops once the fraction of vectors that change cluster falls below this value.
CONVERGENCE_THRESHOLD = 0.02

SEEDING_STEPS = 8

# Number of vectors scored against all centroids per batch.
SCORING_BATCH_ROWS = 1024

# Lower bound on a vector's distance to the seeds, so that it can still be sampled.
MIN_DISTANCE = 1e-9


def spherical_kmeans(
    units: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``k`` unit-length centroids and each unit vector's cluster label; requires ``k <= len(units)``.

    The result is deterministic, so a retried task produces the same output.
    """
    units = units.astype(np.float32, copy=False)
    centroids = units[_init_centroids(units, weights, k)]
    centroids[row_norms(centroids) == 0, 0] = 1
    labels = np.full(len(units), -1)
    for _ in range(MAX_ITERATIONS):
        nearest = [
            (units[rows] @ centroids.T).argmax(axis=1)
            for rows in iter_slices(len(units), SCORING_BATCH_ROWS)
        ]
        previous_labels = labels
        labels = np.concatenate(nearest)
        sums = sum_by_group(units, weights, labels, k)
        is_nonzero = row_norms(sums) > 0
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])
        if np.mean(previous_labels != labels) < CONVERGENCE_THRESHOLD:
            break
    return centroids, labels


def _init_centroids(units: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Sample seed indices with batched k-means++, preferring vectors far from existing seeds; zero vectors come last."""
    rng = np.random.default_rng(0)
    is_zero = row_norms(units) == 0
    is_seed = np.zeros(len(units), bool)
    distances = np.ones(len(units))
    for batch in np.array_split(np.arange(k), min(k, SEEDING_STEPS)):
        sampling_keys = rng.exponential(size=len(units)) / (weights * distances)
        sampled = np.lexsort((sampling_keys, is_zero, is_seed))[: len(batch)]
        is_seed[sampled] = True
        distances = np.clip(
            1 - (units @ units[sampled].T).max(axis=1), MIN_DISTANCE, distances
        )
    return np.flatnonzero(is_seed)
