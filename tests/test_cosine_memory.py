"""Test that the cosine similarity UDF uses little memory beyond its input batch."""

import numpy as np

from shelfmark.functions.matrices import to_vectors, normalize_rows
from shelfmark.operators.similarity import cosine_udf
from tests.test_search_memory import random_vectors, measure_peak_memory


def test_cosine_udf_scores_batch_with_bounded_memory(spark):
    left = random_vectors(2048)
    right = left[::-1].copy()
    cosine = cosine_udf(1024).func
    columns = (to_vectors(left), to_vectors(right))
    scores, peak_bytes = measure_peak_memory(lambda: cosine(*columns))
    np.testing.assert_allclose(
        scores, (normalize_rows(left) * normalize_rows(right)).sum(axis=1), atol=1e-12
    )
    assert peak_bytes < left.nbytes
