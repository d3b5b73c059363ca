"""Tests that embedding a batch of texts uses little memory beyond the input token slots."""

import numpy as np
import pyarrow as pa

from shelfmark.functions.matrices import counts_to_packed, to_packed
from tests.test_search_memory import measure_peak_memory

SLOT_LIST_TYPE = pa.list_(pa.int32())


def test_counts_to_packed_uses_less_memory_than_dense_matrix():
    slots = np.random.default_rng(0).integers(0, 1024, (2048, 20)).tolist()
    batch = pa.array([None, *slots], SLOT_LIST_TYPE)
    vectors, peak_bytes = measure_peak_memory(lambda: counts_to_packed(batch, 1024))
    counts = np.array([np.bincount(row, minlength=1024) for row in slots], np.float32)
    assert vectors.to_pylist() == [None, *to_packed(counts).to_pylist()]
    assert peak_bytes < counts.nbytes


def test_all_null_batch_returns_nulls():
    assert counts_to_packed(pa.nulls(3, SLOT_LIST_TYPE), 1024).to_pylist() == [None] * 3
