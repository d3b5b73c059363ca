"""Tiled matching of queries and candidates when neither side can be broadcast.

The pairs to compare are partitioned into grids of tiles, each small enough for one task. A query is
replicated across one row of its grid and a candidate down one column, so each pair is scored exactly once.
Each grid is sized by its own row counts to handle skew: a list with a third of all rows just gets more tiles.
Queries without a list filter skip the candidate blocks that provably contain none of their hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from shelfmark.functions.matrices import PACKED_VECTOR_SCHEMA, iter_slices
from shelfmark.functions.ranking import Candidates, Queries
from shelfmark.operators.caps import SphericalCaps
from shelfmark.session import (
    SizeLimits,
    checkpoint,
    checkpoint_with_metrics,
    prepare_join_lookup,
    spread,
)
from shelfmark.sources.tables import empty_dataframe

TILE_COLUMNS = ("block", "row", "column")

# A query with a list filter is scored against few of a tile's candidates, so such tiles take this many times
# the usual number of queries.
LISTED_TILE_HEIGHT = 8


def match_schema(queries: DataFrame) -> str:
    """Return the DDL schema of the matches that tasks emit for these queries."""
    return f"query_id {dict(queries.dtypes)['query_id']}, k int, id bigint, score double, tag bigint"


def match_all(queries: DataFrame, n_queries: int, vectors: DataFrame) -> DataFrame:
    """Return a superset of each query's top ``k`` matches across all candidates.

    Each query first searches its nearest block. The ``k``-th score there is a lower bound for its hits, so it
    then searches only the other blocks whose spherical caps can reach that score.
    """
    is_packed = dict(queries.dtypes)["embedding"] == PACKED_VECTOR_SCHEMA
    (width,) = queries.select(
        col("embedding.width") if is_packed else size("embedding")
    ).first()
    caps = SphericalCaps.around(vectors, width)
    if caps.n_blocks == 0:
        return empty_dataframe(queries.sparkSession, match_schema(queries))
    queries = checkpoint(
        spread(queries, n_queries, "query_id").withColumn("block", caps.nearest_block())
    )
    initial_matches = checkpoint(_match_blocks(queries, caps.vectors))

    rank = row_number().over(Window.partitionBy("query_id").orderBy(desc("score")))
    lower_bounds = (
        initial_matches.withColumn("place", rank)
        .filter("place = k")
        .select("query_id", col("score").alias("floor"))
    )
    other_blocks = array_remove(
        caps.blocks_in_reach(greatest("floor", "threshold")), col("block")
    )
    pending = (
        queries.join(lower_bounds, "query_id", "left")
        .withColumn("block", other_blocks)
        .drop("floor")
    )
    pending, metrics = checkpoint_with_metrics(pending, n_visits=F.sum(size("block")))
    # Repartition first: the explode copies each query once per block, which would overload the few current tasks.
    probes = spread(pending, metrics["n_visits"], "query_id").withColumn(
        "block", explode("block")
    )
    return initial_matches.union(_match_blocks(probes, caps.vectors))


def match_by_list(
    queries: DataFrame, vectors: DataFrame, lists_per_block: int
) -> DataFrame:
    """Return each tile's top matches for queries with a ``lists`` filter.

    Adjacent lists share a grid, so a query is replicated once per block rather than once per list.
    Blocks that no query searches are dropped before the shuffle.
    """

    def get_block_id(list_id: Column) -> Column:
        return floor(list_id / lists_per_block)

    queries = queries.withColumn(
        "block", explode(array_distinct(transform("lists", get_block_id)))
    )
    queries = queries.withColumn(
        "lists",
        F.filter("lists", lambda list_id: get_block_id(list_id) == col("block")),
    )
    return _match_streamed(
        queries, vectors.withColumn("block", get_block_id(col("list_id")))
    )


def _match_blocks(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    def match_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        query_block = Queries(tile_queries)
        return query_block.match_table(
            query_block.best_matches(Candidates(tile_vectors, query_block.width))
        )

    query_tiles, vector_tiles = (
        df.groupBy(*TILE_COLUMNS) for df in _assign_tiles(queries, vectors)
    )
    return query_tiles.cogroup(vector_tiles).applyInArrow(
        match_tile, match_schema(queries)
    )


def _match_streamed(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Match with more queries per tile to reduce candidate replication, streaming the queries to bound memory."""
    limit = SizeLimits.of(queries.sparkSession).task_vectors

    def wrap_in_struct(df: DataFrame, name: str) -> DataFrame:
        data_columns = df.drop(*TILE_COLUMNS).columns
        return df.select(
            *TILE_COLUMNS,
            lit(name == "query").alias("is_query"),
            struct(*data_columns).alias(name),
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer each tile's candidates, which sort first, then stream its queries against them."""
        for _, groups in groupby(_iter_tile_groups(batches), key=itemgetter(0)):
            buffered, candidates = [], None
            for _, is_query, rows in groups:
                if not is_query:
                    buffered.append(rows)
                elif buffered or candidates:
                    for query_block in (
                        Queries(rows[row_slice])
                        for row_slice in iter_slices(len(rows), limit)
                    ):
                        candidates = candidates or Candidates(
                            pa.Table.from_batches(buffered), query_block.width
                        )
                        buffered = []
                        yield from query_block.match_table(
                            query_block.best_matches(candidates)
                        ).to_batches()

    tiled_queries, tiled_vectors = _assign_tiles(queries, vectors, LISTED_TILE_HEIGHT)
    tiles = wrap_in_struct(tiled_queries, "query").unionByName(
        wrap_in_struct(tiled_vectors, "vector"), allowMissingColumns=True
    )
    return (
        tiles.repartition(*TILE_COLUMNS)
        .sortWithinPartitions(*TILE_COLUMNS, "is_query")
        .mapInArrow(match_partition, match_schema(queries))
    )


def _assign_tiles(
    queries: DataFrame, vectors: DataFrame, height: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and vectors to their tiles, adding ``TILE_COLUMNS``.

    A tile has roughly the per-task limit of vectors and ``height`` times as many queries.
    """

    def assign_bucket(key: str, count_column: str) -> Column:
        return pmod(xxhash64(key), col(count_column)).cast("bigint")

    def explode_buckets(count_column: str) -> Column:
        return explode(sequence(lit(0).cast("bigint"), col(count_column) - 1))

    limit = SizeLimits.of(queries.sparkSession).task_vectors
    grid_heights = queries.groupBy("block").agg(
        ceil(count("*") / (height * limit)).alias("n_rows")
    )
    grid_widths = vectors.groupBy("block").agg(
        ceil(count("*") / limit).alias("n_columns")
    )
    grids = prepare_join_lookup(grid_heights.join(grid_widths, "block"))
    queries = queries.join(grids, "block")
    vectors = vectors.join(grids, "block")
    tiled_queries = queries.withColumn(
        "row", assign_bucket("query_id", "n_rows")
    ).withColumn("column", explode_buckets("n_columns"))
    tiled_vectors = vectors.withColumn(
        "column", assign_bucket("id", "n_columns")
    ).withColumn("row", explode_buckets("n_rows"))
    return tiled_queries.drop("n_rows", "n_columns"), tiled_vectors.drop(
        "n_rows", "n_columns"
    )


def _iter_tile_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], bool, pa.RecordBatch]]:
    """Split sorted batches wherever the tile or ``is_query`` changes, yielding ``(tile, is_query, rows)``."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*TILE_COLUMNS, "is_query")
            ]
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(batch)]
        ):
            *tile, is_query = keys[start].tolist()
            rows = batch["query" if is_query else "vector"][start:end]
            yield tile, bool(is_query), pa.RecordBatch.from_struct_array(rows)
