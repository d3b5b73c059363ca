"""Tests that scoring uses little memory beyond a task's input block of vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.functions.matrices import to_packed, to_vectors, normalize_rows
from shelfmark.functions.ranking import Candidates, Queries


def random_vectors(n_rows, width=1024):
    return np.random.default_rng(n_rows).standard_normal((n_rows, width), np.float32)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def top_k_ids(query_vectors, candidate_vectors, k):
    return (
        np.argsort(
            -(normalize_rows(query_vectors) @ normalize_rows(candidate_vectors).T),
            axis=1,
        )[:, :k]
        .ravel()
        .tolist()
    )


def make_query_table(embedding, k, **extra_columns):
    search_params = {
        "k": np.full(len(embedding), k),
        "threshold": np.full(len(embedding), -np.inf),
    }
    return pa.table({"embedding": embedding, **search_params, **extra_columns})


def make_candidate_table(embedding, **extra_columns):
    ids = np.arange(len(embedding))
    return pa.table({"id": ids, "tag": ids, "embedding": embedding, **extra_columns})


@pytest.mark.parametrize("form", [to_vectors, to_packed])
def test_scoring_large_block_avoids_float64_copy(form):
    query_vectors = random_vectors(300)
    candidate_vectors = random_vectors(8192)
    queries = make_query_table(form(query_vectors), 3)
    candidates = make_candidate_table(form(candidate_vectors))
    matches, peak_bytes = measure_peak_memory(
        lambda: Queries(queries).best_matches(Candidates(candidates))
    )
    assert matches.ids.tolist() == top_k_ids(query_vectors, candidate_vectors, 3)
    assert peak_bytes < 2 * candidate_vectors.nbytes


def test_memory_stays_bounded_when_probing_many_ivf_lists():
    query_vectors = random_vectors(1000, 16)
    candidate_vectors = random_vectors(2000, 16)
    queries = make_query_table(
        to_vectors(query_vectors), 40, lists=[list(range(50))] * len(query_vectors)
    )
    candidates = make_candidate_table(
        to_vectors(candidate_vectors), list_id=np.arange(len(candidate_vectors)) % 50
    )
    matches, peak_bytes = measure_peak_memory(
        lambda: Queries(queries).best_matches(Candidates(candidates))
    )
    assert matches.ids.tolist() == top_k_ids(query_vectors, candidate_vectors, 40)
    assert peak_bytes < 30 << 20


@pytest.mark.parametrize("n_chunks", [1, 4])
def test_large_packed_query_block_is_not_unpacked_all_at_once(n_chunks):
    query_vectors = random_vectors(16_384)
    candidate_vectors = random_vectors(20)
    queries = make_query_table(
        pa.chunked_array(map(to_packed, np.split(query_vectors, n_chunks))), 3
    )
    matches, peak_bytes = measure_peak_memory(
        lambda: Queries(queries).best_matches(
            Candidates(make_candidate_table(to_packed(candidate_vectors)))
        )
    )
    assert matches.ids.tolist() == top_k_ids(query_vectors, candidate_vectors, 3)
    assert peak_bytes < query_vectors.nbytes / 4
