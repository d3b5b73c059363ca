"""Small synthetic vector datasets with topic clusters, exact ties, many duplicates and invalid rows."""

import math

import numpy as np

WIDTH = 12
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 5,
    [math.nan] * WIDTH,
    [math.inf] * WIDTH,
    [None] * WIDTH,
]
FOLDERS = ["/a/", "dbfs:/a/b/", "/ab/", "/c_%/"]


def make_topic_vectors(n, seed):
    topics = np.random.default_rng(0).integers(-6, 7, (9, WIDTH))
    rng = np.random.default_rng(seed)
    return (
        (topics[rng.integers(0, len(topics), n)] + rng.integers(-1, 2, (n, WIDTH)))
        .astype(float)
        .tolist()
    )


def make_chunk_rows(n=200):
    """Return chunk rows in which about a third of the valid rows share the same vector."""
    base_vectors = make_topic_vectors(n, 1)
    scaled_vectors = [[3 * x for x in vector] for vector in base_vectors[:5]]
    vectors = [
        *base_vectors,
        *scaled_vectors,
        *[base_vectors[0]] * (n // 2),
        [0.0] * WIDTH,
        *INVALID_VECTORS,
    ]
    ids = np.random.default_rng(2).permutation(len(vectors)) * 1_000_000_007 - 5
    return [
        {
            "id": int(chunk_id),
            "path": f"{FOLDERS[i % 4]}{i % 7}",
            "chunk": f"chunk {i}",
            "embedding": vector,
        }
        for i, (chunk_id, vector) in enumerate(zip(ids, vectors))
    ]


def make_question_rows(n=50):
    vectors = [
        *make_topic_vectors(n, 3),
        *[make_topic_vectors(200, 1)[0]] * (n // 2),
        [0.0] * WIDTH,
        *INVALID_VECTORS,
    ]
    return [
        {
            "question_id": i,
            "folder": [None, "/a/", "/a/b/", "/c_%/", "/A/", ""][i % 6],
            "k": [4, 1, 0, 9, 2**31 - 1, -1, 3][i % 7],
            "threshold": [-1.0, 0.0, 0.9, 1.0, math.nan][i % 5],
            "embedding": vector,
        }
        for i, vector in enumerate(vectors)
    ]


def make_centroid_rows():
    centroids = [
        *make_topic_vectors(8, 4),
        make_topic_vectors(8, 4)[0],
        *INVALID_VECTORS[1:],
    ]
    return [
        {"list_id": 5000 - 1001 * i, "centre": centroid}
        for i, centroid in enumerate(centroids)
    ]
