"""Approximate nearest neighbour search by Euclidean distance, merging results from one HNSW graph per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from shelfmark.llm.arrays import lengths_to_offsets, concat_ranges
from shelfmark.llm.corpus import save
from shelfmark.llm.hnsw import BATCH_SIZE, NO_POINT, HnswGraph
from shelfmark.session import (
    MAX_TASKS,
    NARROW_ROW_BYTES,
    broadcast_within_limit,
    checkpoint_with_metrics,
)

# One row per shard. Point ``p`` is the vector shared by ``ids[id_offsets[p]:id_offsets[p + 1]]``. ``layers`` holds
# a flattened adjacency array per level, and ``degrees`` the number of neighbour slots per point at that level.
INDEX_SCHEMA = (
    "width int, shard long, points array<double>, ids array<long>, id_offsets array<long>, "
    "layers array<array<int>>, degrees array<int>"
)
HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
MIN_SHARDS = 4
CELL_KEY = ("width", "shard", "block")


def build_graph_index(
    vectors: DataFrame, shard_size: int = 8192, degree: int = 16, beam_width: int = 64
) -> DataFrame:
    """Index every valid ``embedding`` by ``vec_id``. The index is a plain DataFrame; write it out to keep it.

    Vectors are hash-partitioned by id into shards of up to about ``shard_size``, so duplicate vectors are spread
    evenly. Duplicates within a shard share one point. Each point is connected to ``degree`` of the
    ``beam_width`` nearest candidates found by a search.

    Rows are skipped if the id or vector is null, or if the vector is empty, all zeros, or contains a null, NaN
    or infinity. Vectors of different dimensions (``width``) are indexed separately. Duplicate rows are indexed
    once, and empty input returns an empty index. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    n_shards = greatest(ceil(count("*") / shard_size), lit(MIN_SHARDS))
    shard_counts = valid_vectors.groupBy("width").agg(n_shards.alias("n_shards"))
    shard_counts, n_partitions = _plan_join_by_width(shard_counts, col("n_shards"))
    sharded_vectors = valid_vectors.join(shard_counts, "width").select(
        "width", _hash_bucket("n_shards").alias("shard"), "vec_id", "embedding"
    )
    shards = sharded_vectors.repartition(n_partitions, "width", "shard").groupBy(
        "width", "shard"
    )
    return save(
        shards.applyInArrow(
            lambda table: _build_shard(table, degree, beam_width), INDEX_SCHEMA
        ),
        "graph-index",
    )


def search_graph_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 128,
    exclude_self: bool = False,
    block_size: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's approximate top ``k``.

    ``queries`` has ``vec_id`` and ``embedding`` and is validated like the indexed rows. A query is compared only
    with vectors of the same dimension. ``score`` is the exact distance in double precision, with ties broken by
    the smaller id. ``exclude_self`` excludes the vector with the query's id. Queries with fewer than ``k``
    candidates return fewer rows. If several rows share an id, the minimum distance is used.

    Each block of about ``block_size`` queries is searched against each shard in one task, which emits up to
    ``k`` hits per query. A larger ``beam_width`` improves recall but is slower.
    """
    valid_queries = _filter_valid_vectors(queries)
    shard_counts = index.groupBy("width").agg((F.max("shard") + 1).alias("n_shards"))
    block_counts = valid_queries.groupBy("width").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    grid, n_partitions = _plan_join_by_width(
        shard_counts.join(block_counts, "width"), col("n_shards") * col("n_blocks")
    )

    def group_by_cell(df: DataFrame) -> GroupedData:
        return df.repartition(n_partitions, *CELL_KEY).groupBy(*CELL_KEY)

    def search_cell(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            (
                _search_shard(shard, query_block, k, beam_width, exclude_self)
                if len(shard)
                else []
            ),
            HITS_SCHEMA,
        )

    shards = index.join(grid, "width").withColumn("block", _explode_range("n_blocks"))
    query_blocks = valid_queries.join(grid, "width").withColumns(
        {"block": _hash_bucket("n_blocks"), "shard": _explode_range("n_shards")}
    )
    hits = (
        group_by_cell(shards)
        .cogroup(group_by_cell(query_blocks))
        .applyInArrow(search_cell, "query_id long, vec_id long, score double")
    )

    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked_hits = (
        hits.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", rank)
    )
    return ranked_hits.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return typed_vectors.filter(is_valid).withColumn("width", size("embedding"))


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("vec_id"), col(count_col))


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _plan_join_by_width(
    counts_by_width: DataFrame, n_groups: Column
) -> tuple[DataFrame, int]:
    """Return the per-width lookup table, broadcast if small, and a partition count that keeps hash collisions rare."""
    counts_by_width, metrics = checkpoint_with_metrics(
        counts_by_width, n_widths=count("*"), n_groups=F.sum(n_groups)
    )
    n_partitions = min(MAX_TASKS, 4 * (metrics["n_groups"] or 1))
    return (
        broadcast_within_limit(counts_by_width, metrics["n_widths"] * NARROW_ROW_BYTES),
        n_partitions,
    )


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _build_shard(table: pa.Table, degree: int, beam_width: int) -> pa.Table:
    points, point_indices = np.unique(
        _lists_to_matrix(table["embedding"], table["width"][0].as_py()),
        axis=0,
        return_inverse=True,
    )
    # The insertion order depends only on the vectors, so a retried task builds the same graph.
    order = np.random.default_rng(0).permutation(len(points))
    points = points[order]
    point_indices = np.argsort(order)[point_indices]
    point_indices, ids = np.unique(
        np.column_stack([point_indices, table["vec_id"].to_numpy()]), axis=0
    ).T
    layers = HnswGraph.build(points, degree, beam_width).layers
    return pa.table(
        {
            "width": table["width"][:1],
            "shard": table["shard"][:1],
            "points": [points.ravel()],
            "ids": [ids],
            "id_offsets": [lengths_to_offsets(np.bincount(point_indices))],
            "layers": [[layer.ravel() for layer in layers]],
            "degrees": [np.array([layer.shape[1] for layer in layers], np.int32)],
        }
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    width = shard["width"][0].as_py()
    points = _lists_to_matrix(shard["points"], width)
    ids, id_offsets = (
        shard[name][0].values.to_numpy() for name in ("ids", "id_offsets")
    )
    flat_layers = zip(shard["layers"][0].values, shard["degrees"][0].as_py())
    graph = HnswGraph(
        points,
        [layer.values.to_numpy().reshape(-1, degree) for layer, degree in flat_layers],
    )
    for start in range(0, len(query_block), BATCH_SIZE):
        batch = query_block.slice(start, BATCH_SIZE)
        query_ids = batch["vec_id"].to_numpy()
        queries = _lists_to_matrix(batch["embedding"], width)
        neighbours = graph.search(queries, max(beam_width, k + 1))
        query_rows = np.nonzero(neighbours != NO_POINT)[0]
        neighbours = neighbours[neighbours != NO_POINT]
        scores = np.sqrt(
            np.square(points[neighbours] - queries[query_rows]).sum(axis=1)
        )
        # Only a point's k lowest ids can reach the top k. Take one extra in case the query's own id is excluded.
        n_ids = np.minimum(np.diff(id_offsets)[neighbours], k + 1)
        query_rows = np.repeat(query_rows, n_ids)
        scores = np.repeat(scores, n_ids)
        hit_ids = ids[concat_ranges(id_offsets[neighbours], n_ids)]
        order = np.lexsort((hit_ids, scores, query_rows))
        if exclude_self:
            order = order[hit_ids[order] != query_ids[query_rows[order]]]
        top_k = order[concat_ranges(0, np.bincount(query_rows[order])) < k]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_rows[top_k]],
                "vec_id": hit_ids[top_k],
                "score": scores[top_k],
            }
        )
