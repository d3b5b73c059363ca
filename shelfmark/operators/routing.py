"""Route vectors to their nearest inverted-list centroids, for any number of centroids.

The centroids form a tree with coarser centroids on the upper levels. Routing is a beam search that keeps
each vector's top ``beam`` nodes per level, regardless of index size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from shelfmark.functions.matrices import (
    PACKED_VECTOR_SCHEMA,
    scatter,
    iter_slices,
    to_packed,
    to_vectors,
    usable_matrix,
)
from shelfmark.functions.ranking import MATMUL_BATCH_SIZE, Candidates, Matches, Queries
from shelfmark.operators.packing import pack_valid_vectors
from shelfmark.operators.similarity import (
    find_nearest_with_tags,
    query_options_with_defaults,
    collect_ranked_hits,
)
from shelfmark.session import SizeLimits, checkpoint

NODE_SCHEMA = "list_id bigint, parent_id bigint, centre array<float>, n_vectors bigint"
NEAREST_NODES_SCHEMA = "array<struct<id:bigint,score:double,tag:bigint>>"

# Parent id of the top-level nodes.
ROOT_ID = -1

# Beam width on the upper levels. It is raised to the number of requested lists if that is larger.
DEFAULT_BEAM = 8

# Number of consecutive parent ids whose children share a tile when a level is too large to broadcast.
PARENTS_PER_BLOCK = 16


@dataclass(frozen=True)
class TreeLevel:
    """One tree level of at most ``size`` rows matching ``NODE_SCHEMA``. ``n_vectors`` is null if unknown."""

    nodes: DataFrame
    size: int

    def attach_nearest(
        self, df: DataFrame, key: str, k: int, parents: Column | None = None
    ) -> DataFrame:
        """Add ``nearest``: the top ``k`` nodes as ``(id, score, tag)``, among the children of ``parents`` if given.

        ``df`` must have a unique ``key`` column and a valid ``embedding``. No rows are dropped.
        A node's tag is its vector count, or 1 if unknown. Empty nodes are skipped.
        """
        return _descend_tree(df, key, [_BeamStep(self, k)], parents)

    def candidates(self) -> DataFrame:
        """Return the non-empty nodes as search candidates, using each node's parent id as its ``list_id``."""
        non_empty = self.nodes.filter(~col("n_vectors").eqNullSafe(0))
        return non_empty.selectExpr(
            "list_id AS id",
            "parent_id AS list_id",
            "centre AS embedding",
            "coalesce(n_vectors, 1) AS tag",
        )

    @cached_property
    def shared_candidates(self) -> Broadcast:
        """The candidates, broadcast once and reused across DataFrames. The level must fit the broadcast limit."""
        return self.nodes.sparkSession.sparkContext.broadcast(
            self.candidates().toArrow().combine_chunks()
        )


@dataclass(frozen=True)
class CentroidTree:
    """Centroid levels ordered from the top down. The leaf level holds the inverted-list centroids."""

    levels: Sequence[TreeLevel] = ()

    @classmethod
    def flat(cls, centroids: DataFrame, n_centres: int) -> CentroidTree:
        """Build a single-level tree from ``list_id, centre`` rows, for exact nearest-centroid search."""
        default_columns = (
            f"{ROOT_ID}L AS parent_id",
            "cast(NULL AS bigint) AS n_vectors",
        )
        return cls(
            [
                TreeLevel(
                    centroids.selectExpr("list_id", "centre", *default_columns),
                    n_centres,
                )
            ]
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, level_sizes: Sequence[int]
    ) -> CentroidTree:
        nodes = spark.read.schema(f"level int, {NODE_SCHEMA}").parquet(folder)
        return cls(
            [
                TreeLevel(nodes.filter(col("level") == i).drop("level"), size)
                for i, size in enumerate(level_sizes)
            ]
        )

    def save(self, folder: str) -> None:
        """Write all nodes, with their ``level``, to a new folder."""
        level_dfs = (
            level.nodes.withColumn("level", lit(i))
            for i, level in enumerate(self.levels)
        )
        reduce(DataFrame.unionByName, level_dfs).write.parquet(folder)

    @property
    def lists(self) -> TreeLevel:
        return self.levels[-1]

    def route(
        self,
        df: DataFrame,
        key: str,
        n_lists: int,
        beam: int | None = None,
        n_vectors: Column | None = None,
        width: int | None = None,
    ) -> DataFrame:
        """Add ``nearest``: each row's top ``n_lists`` lists as ``(id, score, tag)``, in rank order.

        Only lists under the top ``beam`` nodes of each upper level are considered. Every node has a list below
        it, so the default beam, which is at least ``n_lists``, always yields enough candidates. If ``n_vectors``
        is set, more nodes and lists are selected until they cover that many vectors. If ``width`` is set,
        rows are filtered and packed as in ``pack_valid_vectors``, in the same Python worker.
        """
        return _descend_tree(
            df, key, self._steps(n_lists, beam), n_vectors=n_vectors, width=width
        )

    def router(self, n_lists: int) -> Callable[[np.ndarray, int], np.ndarray] | None:
        """Return a local ``route`` that maps a one-row matrix and its ``n_vectors`` to list ids without a Spark job.

        Return ``None`` if any level exceeds the broadcast limit.
        """
        limit = SizeLimits.of(self.lists.nodes.sparkSession).broadcast_vectors
        if any(level.size > limit for level in self.levels):
            return None
        levels = [
            (Candidates(level.shared_candidates.value), min_nodes)
            for level, min_nodes in self._steps(n_lists)
        ]

        def route(matrix: np.ndarray, n_vectors: int) -> np.ndarray:
            nearest = _descend_block(
                levels,
                to_vectors(matrix),
                pa.nulls(1, pa.list_(pa.int64())),
                np.array([n_vectors]),
            )
            return nearest.values.field("id").to_numpy()

        return route

    def assign(
        self,
        df: DataFrame,
        key: str,
        beam: int = DEFAULT_BEAM,
        width: int | None = None,
    ) -> DataFrame:
        """Add the ``list_id`` and ``score`` of each row's nearest centroid. Both are null if there is none."""
        top_hit = get("nearest", 0)
        routed = self.route(df, key, 1, beam, width=width)
        return routed.withColumns(
            {"list_id": top_hit["id"], "score": top_hit["score"]}
        ).drop("nearest")

    def _steps(self, n_lists: int, beam: int | None = None) -> list[_BeamStep]:
        upper_steps = [
            _BeamStep(level, beam or max(DEFAULT_BEAM, n_lists))
            for level in self.levels[:-1]
        ]
        return [*upper_steps, _BeamStep(self.lists, n_lists)]


class _BeamStep(NamedTuple):
    """A tree level and the minimum number of its nodes to keep per vector."""

    level: TreeLevel
    least: int


def _descend_tree(
    df: DataFrame,
    key: str,
    steps: Sequence[_BeamStep],
    parents: Column | None = None,
    n_vectors: Column | None = None,
    width: int | None = None,
) -> DataFrame:
    """Add the ``nearest`` nodes of the last level. Top levels that can be broadcast are searched in a single pass."""
    limit = SizeLimits.of(df.sparkSession).broadcast_vectors
    broadcast_steps = list(takewhile(lambda step: step.level.size <= limit, steps))
    if width is not None and (
        not broadcast_steps or dict(df.dtypes)["embedding"] == PACKED_VECTOR_SCHEMA
    ):
        df, width = pack_valid_vectors(df, width), None
    if broadcast_steps:
        df = _route_by_broadcast(df, broadcast_steps, parents, n_vectors, width)
        parents = col("nearest.id")
    for step in steps[len(broadcast_steps) :]:
        df = _route_by_join(checkpoint(df), key, step, parents, n_vectors)
        parents = col("nearest.id")
    return df


def _route_by_broadcast(
    df: DataFrame,
    steps: Sequence[_BeamStep],
    parents: Column | None,
    n_vectors: Column | None,
    width: int | None,
) -> DataFrame:
    """Route rows through the broadcast levels. If ``width`` is set, array embeddings are packed in the same pass."""
    broadcast_levels = [
        (level.shared_candidates, min_nodes) for level, min_nodes in steps
    ]

    def route_block(
        levels: Sequence[tuple[Candidates, int]], queries: pa.StructArray
    ) -> pa.Array:
        embedding, lists, min_vectors = queries.flatten()
        if width is None:
            return _descend_block(levels, embedding, lists, min_vectors.to_numpy())
        valid_indices, matrix = usable_matrix(embedding, width)
        vectors = to_packed(matrix)
        nearest = _descend_block(
            levels,
            vectors,
            lists.take(valid_indices),
            min_vectors.to_numpy()[valid_indices],
        )
        return scatter(
            pa.StructArray.from_arrays([vectors, nearest], ["embedding", "nearest"]),
            valid_indices,
            len(queries),
        )

    @arrow_udf(
        NEAREST_NODES_SCHEMA
        if width is None
        else f"struct<embedding:{PACKED_VECTOR_SCHEMA},nearest:{NEAREST_NODES_SCHEMA}>"
    )
    def nearest_nodes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        levels = [
            (Candidates(nodes.value), min_nodes)
            for nodes, min_nodes in broadcast_levels
        ]
        for batch in batches:
            # Each vector may keep hundreds of nodes during the search, so process the batch in slices.
            yield from (
                route_block(levels, batch[block])
                for block in iter_slices(len(batch), MATMUL_BATCH_SIZE)
            )

    embedding = (
        col("embedding") if width is None else col("embedding").cast("array<float>")
    )
    lists = lit(parents).cast("array<bigint>")
    min_vectors = coalesce(lit(n_vectors).cast("bigint"), lit(0))
    result = nearest_nodes.asNondeterministic()(struct(embedding, lists, min_vectors))
    if width is None:
        return df.withColumn("nearest", result)
    routed = df.withColumn("_found", result).filter(isnotnull("_found"))
    return routed.withColumns(
        {name: col("_found")[name] for name in ("embedding", "nearest")}
    ).drop("_found")


def _descend_block(
    levels: Sequence[tuple[Candidates, int]],
    vectors: pa.Array,
    lists: pa.Array,
    n_vectors: np.ndarray,
) -> pa.ListArray:
    query_columns = {"embedding": vectors, "threshold": np.full(len(vectors), -np.inf)}
    for nodes, min_nodes in levels:
        max_nodes = np.maximum(np.minimum(n_vectors, len(nodes.ids)), min_nodes)
        queries = Queries(
            pa.record_batch({**query_columns, "k": max_nodes, "lists": lists})
        )
        nearest = queries.match_lists(
            _take_covering_nodes(queries.best_matches(nodes), n_vectors, min_nodes)
        )
        lists = pa.ListArray.from_arrays(nearest.offsets, nearest.values.field("id"))
    return nearest


def _take_covering_nodes(
    matches: Matches, n_vectors: np.ndarray, min_nodes: int
) -> Matches:
    """Keep each query's top ``min_nodes`` nodes, plus as many more as are needed to cover its ``n_vectors``."""
    starts = np.searchsorted(matches.rows, matches.rows)
    prefix_sums = np.cumsum(matches.tags) - matches.tags
    mask = (np.arange(len(starts)) - starts < min_nodes) | (
        prefix_sums - prefix_sums[starts] < n_vectors[matches.rows]
    )
    return Matches(*(column[mask] for column in matches))


def _route_by_join(
    df: DataFrame,
    key: str,
    step: _BeamStep,
    parents: Column | None,
    n_vectors: Column | None,
) -> DataFrame:
    """Use a join to route rows through one level that is too large to broadcast."""
    min_nodes = lit(step.least)
    nearest = col("nearest")
    max_nodes = (
        min_nodes
        if n_vectors is None
        else greatest(F.least(n_vectors, lit(step.level.size)), min_nodes)
    )
    selected = (
        nearest
        if n_vectors is None
        else F.slice(nearest, 1, greatest(_count_covering_nodes(n_vectors), min_nodes))
    )
    options = query_options_with_defaults(
        k=max_nodes.cast("int"), lists=lit(parents).cast("array<bigint>")
    )
    queries = df.select(col(key).alias("query_id"), "embedding", *options)
    hits = find_nearest_with_tags(queries, step.level.candidates(), PARENTS_PER_BLOCK)
    ranked_hits = hits.groupBy(col("query_id").alias(key)).agg(
        collect_ranked_hits("id", "score", "tag").alias("nearest")
    )
    return (
        df.drop("nearest")
        .join(ranked_hits, key, "left")
        .withColumn("nearest", coalesce(selected, array()))
    )


def _count_covering_nodes(n_vectors: Column) -> Column:
    """Count the leading ``nearest`` nodes needed to cover ``n_vectors`` vectors."""

    def accumulate(acc: Column, node: Column) -> Column:
        return when(
            acc[1] < n_vectors, array(acc[0] + 1, acc[1] + node["tag"])
        ).otherwise(acc)

    return aggregate(
        "nearest", expr("array(0L, 0L)"), accumulate, lambda acc: acc[0].cast("int")
    )
