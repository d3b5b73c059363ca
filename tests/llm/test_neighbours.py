import math
from collections import defaultdict

import numpy as np
import pytest

from shelfmark.llm.hnsw import NO_POINT, HnswGraph
from shelfmark.llm.neighbours import build_graph_index, search_graph_index
from shelfmark.llm.queries import nearest_embeddings
from tests.llm.samples import add_conflicting_columns
from tests.support import table, collect_tuples


def vectors(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def brute_force_knn(rows, query_ids, k):
    valid_vectors = {
        vec_id: np.array(vector, np.float32).astype(float)
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    return {
        query_id: sorted(
            (math.dist(valid_vectors[query_id], vector), vec_id)
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id and len(vector) == len(valid_vectors[query_id])
        )[:k]
        for query_id in query_ids
        if query_id in valid_vectors
    }


def recall(neighbours_df, ground_truth):
    """Return the fraction of true neighbours retrieved, asserting that ranks are ordered and scores are exact."""
    retrieved = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_tuples(neighbours_df)):
        retrieved[query_id].append((score, vec_id))
        assert rank == len(retrieved[query_id])
    assert {query_id: len(hits) for query_id, hits in retrieved.items()} == {
        query_id: len(hits) for query_id, hits in ground_truth.items() if hits
    }
    assert all(hits == sorted(hits) for hits in retrieved.values())
    expected_scores = {
        (query_id, vec_id): score
        for query_id, hits in ground_truth.items()
        for score, vec_id in hits
    }
    actual_scores = {
        (query_id, vec_id): score
        for query_id, hits in retrieved.items()
        for score, vec_id in hits
    }
    true_positives = expected_scores.keys() & actual_scores.keys()
    assert all(
        actual_scores[pair] == pytest.approx(expected_scores[pair], rel=1e-12)
        for pair in true_positives
    )
    return len(true_positives) / len(expected_scores)


@pytest.mark.parametrize("spread", [0.01, 10])
def test_hnsw_finds_neighbours_in_clustered_and_noisy_data(spread):
    rng = np.random.default_rng(0)
    points = (
        1000
        + rng.normal(size=(30, 32))[rng.integers(0, 30, 3100)]
        + spread * rng.normal(size=(3100, 32))
    )
    queries, points = points[:100], points[100:]
    graph = HnswGraph.build(points, degree=16, beam=64)
    assert [layer.shape for layer in graph.layers] == [(3000, 32), (187, 16), (11, 16)]
    for layer in graph.layers:
        for point, neighbours in enumerate(layer.tolist()):
            neighbours = [
                neighbour for neighbour in neighbours if neighbour != NO_POINT
            ]
            assert (
                neighbours
                and len(set(neighbours)) == len(neighbours)
                and point not in neighbours
                and max(neighbours) < len(layer)
            )
    ground_truth = np.linalg.norm(queries[:, None] - points, axis=2).argsort(axis=1)[
        :, :10
    ]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10])
                for expected, actual in zip(ground_truth, graph.search(queries, 64))
            ]
        )
        >= 0.97
    )


def test_query_meets_recall_target(spark, data_dir):
    rows = [(row["vec_id"], row["embedding"]) for row in table(data_dir, "embeddings")]
    ground_truth = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0], 10
    )
    assert recall(nearest_embeddings(spark, data_dir), ground_truth) >= 0.95


def test_merges_shards_and_blocks_with_heavily_duplicated_vector(spark):
    points = np.random.default_rng(1).normal(size=(1500, 16))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_graph_index(vectors(spark, rows), shard_size=400)
    queries_df = vectors(spark, rows[::20])
    neighbours_df = search_graph_index(
        index, queries_df, exclude_self=True, block_size=40
    ).cache()
    assert recall(neighbours_df, brute_force_knn(rows, range(0, 1500, 20), 10)) >= 0.98
    assert [
        row[2] for row in sorted(collect_tuples(neighbours_df.filter("query_id = 0")))
    ] == list(range(3, 33, 3))


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = list(
        enumerate(
            [
                [1.0, 0.0],
                [0.0, 1.0],
                [0.0, -1.0],
                [1.0, 0.0],
                [3e38, 1.0],
                [1.0, 2.0, 3.0],
                *invalid_vectors,
            ]
        )
    )
    rows += [(None, [1.0, 1.0]), rows[1]]
    neighbours_df = search_graph_index(
        build_graph_index(vectors(spark, rows)), vectors(spark, rows), exclude_self=True
    )
    assert recall(neighbours_df, brute_force_knn(rows, range(12), 10)) == 1


def test_empty_index_or_queries(spark):
    empty_df = vectors(spark, [])
    non_empty_df = vectors(spark, [(1, [1.0])])
    assert search_graph_index(build_graph_index(empty_df), non_empty_df).isEmpty()
    assert search_graph_index(build_graph_index(non_empty_df), empty_df).isEmpty()
