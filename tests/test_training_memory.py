"""Tests that training IVF lists uses little memory beyond a task's input vectors."""

import numpy as np
import pyarrow as pa

from shelfmark.functions.kmeans import spherical_kmeans
from shelfmark.functions.matrices import to_packed, normalize_rows
from shelfmark.operators import clustering
from shelfmark.operators.clustering import _compute_partial_sums
from tests.test_search_memory import random_vectors, measure_peak_memory


def test_partial_sums_of_full_partition_avoid_float64_copy():
    vectors = random_vectors(8192)
    points = pa.table(
        {
            "point": np.arange(8192),
            "embedding": to_packed(vectors),
            "weight": np.ones(8192),
        }
    )
    (centroids, weights), peak_bytes = measure_peak_memory(
        lambda: _compute_partial_sums(points, 64)
    )
    assert centroids.shape == (64, 1024) and (weights > 0).all()
    assert peak_bytes < 2 * vectors.nbytes


def test_kmeans_does_not_materialize_full_similarity_matrix():
    unit_vectors = normalize_rows(random_vectors(8192, 32)).astype(np.float32)
    (centroids, labels), peak_bytes = measure_peak_memory(
        lambda: spherical_kmeans(unit_vectors, np.ones(8192), 1024)
    )
    assert np.mean((unit_vectors @ centroids.T).argmax(axis=1) == labels) > 0.98
    assert peak_bytes < 8192 * 1024 * unit_vectors.itemsize / 4


def test_partition_is_sorted_without_copying_vectors(monkeypatch):
    vectors = random_vectors(4096)
    original = clustering.spherical_kmeans
    allocated_bytes = []

    def kmeans_with_memory_tracking(unit_vectors, weights, k):
        allocated_bytes.append(pa.total_allocated_bytes())
        return original(unit_vectors, weights, k)

    monkeypatch.setattr(clustering, "spherical_kmeans", kmeans_with_memory_tracking)
    sorted_points = pa.table(
        {
            "point": np.arange(4096),
            "embedding": to_packed(vectors),
            "weight": np.arange(4096) + 1.0,
        }
    )
    shuffled_points = pa.Table.from_batches(
        sorted_points.take(np.random.default_rng(0).permutation(4096)).to_batches(1000)
    )
    baseline_bytes = pa.total_allocated_bytes()
    for actual, expected in zip(
        _compute_partial_sums(shuffled_points, 8),
        _compute_partial_sums(sorted_points, 8),
    ):
        np.testing.assert_array_equal(actual, expected)
    assert max(allocated_bytes) - baseline_bytes < vectors.nbytes / 8
