"""Exact cosine top-k search between two tables of any size.

Pairs are scored inside tasks by matrix multiplication and never materialized as rows: a task emits
only its local top ``k`` per query. Queries within the broadcast limit are broadcast, and candidates
are scored without a shuffle. Above the limit, queries are deduplicated and both sides are tiled.

Queries have ``query_id`` and ``embedding``, and optionally ``k``, ``threshold`` and one
filter: ``lists`` (the ``list_id`` values to search) or ``folder`` (a prefix of ``path``).
A null filter matches all candidates. Query vectors must be finite and have the same dimension.
Candidates have a unique ``id`` and an ``embedding``. Vectors on either side may be arrays or packed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfmark.functions.matrices import scatter, iter_slices, valid_unit_vectors
from shelfmark.functions.ranking import NO_MATCHES, Candidates, Matches, Queries
from shelfmark.functions.text import local_path
from shelfmark.functions.vectors import quantize_score
from shelfmark.operators import tiling
from shelfmark.session import (
    SizeLimits,
    broadcast_within_limit,
    checkpoint_with_metrics,
    prepare_join_lookup,
)
from shelfmark.sources.filesystem import count_input_files

# Optional query columns and the SQL expressions for their defaults.
QUERY_DEFAULTS = {
    "k": "1",
    "threshold": "double('-inf')",
    "lists": "cast(NULL AS array<bigint>)",
    "folder": "cast(NULL AS string)",
}

# Per-item sizes used to estimate the size of a broadcast.
HIT_BYTES = 96
LIST_ID_BYTES = 8

# Number of hash buckets for file paths. Bounds the size of the filter that selects files with hits.
N_FILE_TAGS = 1 << 16

# A task flushes its buffered matches once they exceed this count, which can happen for a very large k.
MAX_HELD_MATCHES = 1 << 19


@dataclass(frozen=True)
class ListReader:
    """Reader for the inverted lists that store the candidates.

    ``read`` takes a DataFrame of ``list_id`` and, if already collected, the same ids as an array. It returns the
    candidates of at least those lists. ``per_block`` is the number of adjacent lists that share a tile.
    """

    read: Callable[[DataFrame, np.ndarray | None], DataFrame] | None = None
    per_block: int = 1


def query_options_with_defaults(**overrides: Column) -> list[Column]:
    """Return all optional query columns, aliased by name, using defaults for those not overridden."""
    return [
        (overrides[name] if name in overrides else expr(sql)).alias(name)
        for name, sql in QUERY_DEFAULTS.items()
    ]


def nearest(
    queries: DataFrame, candidates: DataFrame, lists: ListReader = ListReader()
) -> DataFrame:
    """Return ``query_id, rank, id, score`` and the candidates' other columns for each hit.

    Hits are ranked by score, with ties broken by lower id. Candidates with invalid vectors are excluded.
    """
    queries, stats = _collect_query_stats(queries)
    has_list_reader = lists.read is not None
    search_candidates = candidates
    if has_list_reader and stats.n_listed == stats.n_queries:
        probed_lists = queries.select(explode("lists").alias("list_id"))
        if stats.fits_broadcast:
            query_table = queries.toArrow()
            entries = lists.read(
                probed_lists, pc.list_flatten(query_table["lists"]).to_numpy()
            ).select(candidates.columns)
            return _rank_entries(query_table, dict(queries.dtypes)["query_id"], entries)
        search_candidates = lists.read(probed_lists, None)
    tag_col = col("list_id") if has_list_reader else _file_tag(candidates)
    tagged = search_candidates.withColumn("tag", tag_col.cast("bigint"))
    if stats.fits_broadcast:
        hits = _rank_candidates(queries, stats, tagged, lists.per_block)
    else:
        hits = _rank_deduplicated(queries, tagged, lists.per_block)
    payload_columns = candidates.drop("id", "embedding").columns
    if not payload_columns:
        return hits.drop("tag")

    # Join the text columns after ranking, reading only the lists or files that contain hits. This keeps
    # them out of both the Python workers and the ranking shuffle.
    if has_list_reader:
        hits, metrics = checkpoint_with_metrics(hits, n_hits=count("*"))
        payload_df = lists.read(
            hits.select(col("tag").alias("list_id")), None
        ).withColumn("tag", tag_col)
    else:
        hits, metrics = checkpoint_with_metrics(
            hits, n_hits=count("*"), files=collect_set("tag")
        )
        payload_df = tagged.filter(
            f"tag IN ({','.join(f'{tag}L' for tag in metrics['files'] or [-1])})"
        )
    hits = broadcast_within_limit(hits, metrics["n_hits"] * HIT_BYTES)
    return hits.join(payload_df, ["id", "tag"]).select(
        "query_id", "rank", "id", "score", *payload_columns
    )


def find_nearest_with_tags(
    queries: DataFrame, candidates: DataFrame, lists_per_block: int
) -> DataFrame:
    """Return only ``query_id, rank, id, score`` and the candidates' ``tag``, without deduplicating the queries."""
    return _rank_candidates(*_collect_query_stats(queries), candidates, lists_per_block)


def collect_ranked_hits(*fields: str) -> Column:
    """Aggregate one query's hits (at most ``k``) into an array of structs in rank order."""
    ordered = sort_array(collect_list(struct("rank", *fields)))
    return transform(ordered, lambda hit: hit.dropFields("rank"))


def cosine_udf(width: int):
    """Build a cosine similarity UDF that returns 0 for a zero vector and null if either vector is invalid."""

    def score_slice(left: pa.Array, right: pa.Array) -> pa.Array:
        (left_rows, left_units), (right_rows, right_units) = valid_unit_vectors(
            left, width
        ), valid_unit_vectors(right, width)
        rows, left_indices, right_indices = np.intersect1d(
            left_rows, right_rows, return_indices=True
        )
        left_units = left_units[left_indices]
        scores = np.einsum("ij,ij->i", left_units, right_units[right_indices])
        return scatter(pa.array(scores), rows, len(left))

    @arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        scores = [
            score_slice(left[rows], right[rows]) for rows in iter_slices(len(left))
        ]
        return pa.chunked_array(scores, pa.float64()).combine_chunks()

    return cosine


@dataclass(frozen=True)
class _QueryStats:
    """Statistics of a query table, used to choose the execution plan."""

    n_queries: int
    n_listed: int
    n_foldered: int
    fits_broadcast: bool

    def vectors_of(self, candidates: DataFrame) -> DataFrame:
        """Select only the candidate columns needed to score these queries."""
        columns = [col("id"), col("embedding"), col("tag")]
        if self.n_listed:
            columns.append(col("list_id"))
        if self.n_foldered:
            columns.append(local_path("path").alias("path"))
        return candidates.select(columns)


def _collect_query_stats(queries: DataFrame) -> tuple[DataFrame, _QueryStats]:
    options = query_options_with_defaults(
        **{name: col(name) for name in QUERY_DEFAULTS.keys() & set(queries.columns)}
    )
    valid_queries = queries.select("query_id", "embedding", *options).filter(
        "k >= 1 AND NOT isnan(threshold)"
    )
    checkpointed, metrics = checkpoint_with_metrics(
        valid_queries,
        n_queries=count("*"),
        n_listed=count("lists"),
        n_foldered=count("folder"),
        restriction_bytes=F.sum(
            coalesce(array_size("lists") * LIST_ID_BYTES, octet_length("folder"))
        ),
    )
    limits = SizeLimits.of(queries.sparkSession)
    restriction_bytes = metrics.pop("restriction_bytes") or 0
    fits_broadcast = (
        metrics["n_queries"] <= limits.broadcast_vectors
        and restriction_bytes <= limits.broadcast_bytes
    )
    return checkpointed, _QueryStats(
        **{name: total or 0 for name, total in metrics.items()},
        fits_broadcast=fits_broadcast,
    )


def _file_tag(candidates: DataFrame) -> Column:
    """Return the hash bucket of each row's source file. Filtering on it lets Spark prune files before opening them.

    The tag is 0 for rows that are cached or don't come from the files of a single table.
    """
    if not count_input_files(candidates):
        return lit(0)
    try:
        return pmod(
            xxhash64(candidates.metadataColumn("_metadata")["file_path"]),
            lit(N_FILE_TAGS),
        )
    except AnalysisException:
        return lit(0)


def _rank_candidates(
    queries: DataFrame, stats: _QueryStats, candidates: DataFrame, lists_per_block: int
) -> DataFrame:
    vectors = stats.vectors_of(candidates)
    if stats.fits_broadcast:
        matches = _match_broadcast(
            queries.toArrow(), vectors, tiling.match_schema(queries)
        )
    else:
        matches = _match_tiled(queries, stats, vectors, lists_per_block)
    return _keep_top_k(matches).select("query_id", "rank", "id", "score", "tag")


def _keep_top_k(matches: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(
        quantize_score(col("score")).desc(), "id"
    )
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        "rank <= k"
    )


def _rank_entries(queries: pa.Table, id_type: str, entries: DataFrame) -> DataFrame:
    """Rank the entries of probed lists in one scan. Text columns stay in the JVM while the vectors are scored.

    An entry is emitted for each query whose running top-k in that task includes it after its batch is scored.
    """
    broadcast_queries = entries.sparkSession.sparkContext.broadcast(
        queries.combine_chunks()
    )

    @arrow_udf(f"array<struct<query_id:{id_type},k:int,score:double>>")
    def find_matching_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        query_block, top_k, n_read = Queries(broadcast_queries.value), NO_MATCHES, 0
        for batch in batches:
            positions = np.arange(n_read, n_read + len(batch) + 1)
            rows = pa.RecordBatch.from_struct_array(batch).append_column(
                "tag", pa.array(positions[:-1])
            )
            top_k = query_block.best_matches(
                Candidates(rows),
                top_k if len(top_k.ids) <= MAX_HELD_MATCHES else NO_MATCHES,
            )
            new_indices = np.flatnonzero(top_k.tags >= n_read)
            new_indices = new_indices[np.argsort(top_k.tags[new_indices])]
            batch_matches = query_block.match_table(
                Matches(*(column[new_indices] for column in top_k))
            ).drop_columns(["id", "tag"])
            fields = [column.combine_chunks() for column in batch_matches.columns]
            offsets = np.searchsorted(top_k.tags[new_indices], positions).astype(
                np.int32
            )
            n_read = positions[-1]
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, batch_matches.column_names)
            )

    payload_columns = [
        name for name in entries.columns if name not in ("id", "embedding")
    ]
    scored = entries.withColumn(
        "_finders",
        find_matching_queries.asNondeterministic()(
            struct("id", "embedding", "list_id")
        ),
    )
    matches = scored.select("id", *payload_columns, inline("_finders"))
    return _keep_top_k(matches).select(
        "query_id", "rank", "id", "score", *payload_columns
    )


def _rank_deduplicated(
    queries: DataFrame, candidates: DataFrame, lists_per_block: int
) -> DataFrame:
    """Search each distinct query once, to avoid scoring every duplicate query against every duplicate chunk."""
    dedup_columns = ["embedding", *QUERY_DEFAULTS, isnull("lists")]
    # Two hashes give a 128-bit digest, so collisions are negligible even across trillions of distinct queries.
    digest = concat_ws(
        ":", xxhash64(lit(1), *dedup_columns), xxhash64(lit(2), *dedup_columns)
    )
    distinct_queries = queries.withColumn("query_id", digest).dropDuplicates(
        ["query_id"]
    )
    hits = find_nearest_with_tags(distinct_queries, candidates, lists_per_block)
    hits_by_digest = prepare_join_lookup(
        hits.withColumnRenamed("query_id", "digest"), octet_length("digest")
    )
    return (
        queries.select("query_id", digest.alias("digest"))
        .join(hits_by_digest, "digest")
        .select(hits.columns)
    )


def _match_broadcast(queries: pa.Table, vectors: DataFrame, schema: str) -> DataFrame:
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(
        queries.combine_chunks()
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_block = Queries(broadcast_queries.value)
        top_k = NO_MATCHES
        for batch in batches:
            top_k = query_block.best_matches(
                Candidates(batch, query_block.width), top_k
            )
            if len(top_k.ids) > MAX_HELD_MATCHES:
                yield from query_block.match_table(top_k).to_batches()
                top_k = NO_MATCHES
        yield from query_block.match_table(top_k).to_batches()

    return vectors.mapInArrow(match_partition, schema)


def _match_tiled(
    queries: DataFrame, stats: _QueryStats, vectors: DataFrame, lists_per_block: int
) -> DataFrame:
    matches = []
    if stats.n_listed:
        matches.append(tiling.match_by_list(queries, vectors, lists_per_block))
    if n_without_lists := stats.n_queries - stats.n_listed:
        matches.append(
            tiling.match_all(queries.filter(isnull("lists")), n_without_lists, vectors)
        )
    return reduce(DataFrame.unionByName, matches)
