"""Spark SQL functions for search, vector comparison and text chunking."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import cache
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, arrow_udtf, lit, pmod, xxhash64

from shelfmark.functions.matrices import (
    group_indices_by_value,
    to_packed,
    usable_matrix,
)
from shelfmark.functions.ranking import Candidates, Queries
from shelfmark.functions.splitting import DOCUMENT_SPLITTER
from shelfmark.functions.vectors import SCORE_SCALE, NORM_EPSILON, DEFAULT_DIMENSION
from shelfmark.operators.retrieval import SEARCH_K, SEARCH_THRESHOLD
from shelfmark.operators.similarity import cosine_udf
from shelfmark.session import MIN_EXPENSIVE_ROWS, SizeLimits
from shelfmark.sources.tables import as_dataframe

FILE_NAME_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION file_name(path STRING) RETURNS STRING
RETURN substring_index(path, '/', -1)
"""

UNIT_LENGTH_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION unit_length(vector ARRAY<FLOAT>) RETURNS ARRAY<FLOAT>
RETURN aggregate(
    vector, 0D, (squares, x) -> squares + double(x) * x,
    squares -> CASE WHEN squares < double('inf')
        THEN transform(vector, x -> float(x / if(squares = 0, {NORM_EPSILON}, sqrt(squares)))) END)
"""

# Single-query search. Each task scans its corpus partition in blocks, and only each block's top hits are shuffled.
SEARCH_FUNCTION_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
    embedding ARRAY<FLOAT>, k INT DEFAULT {k}, threshold DOUBLE DEFAULT {threshold})
RETURNS TABLE (rank INT, id BIGINT, path STRING, score DOUBLE)
RETURN
    WITH found AS (
        SELECT coalesce(k, {k}) AS depth,
               {name}_in_block(payload, embedding, coalesce(k, {k}), coalesce(threshold, {threshold})) AS hits
        FROM {name}_scan),
    ranked AS (
        SELECT row_number() OVER (ORDER BY rint(hit.score * {scale}) DESC, hit.id) AS place, depth, hit
        FROM found LATERAL VIEW OUTER explode(hits) AS hit
        WHERE hit IS NOT NULL)
    SELECT place, hit.id, hit.path, hit.score FROM ranked WHERE place <= depth
"""

# Batch search without a join: a stripe's blocks sort first in their partition, and all query batches are then
# streamed against them. Spark allows no TABLE argument inside a SQL function, so this is a stored statement.
SEARCH_STATEMENT = """
WITH matches AS (
    SELECT * FROM {name}_match(
        TABLE(SELECT * FROM {name}_blocks UNION ALL SELECT * FROM {name}_calls(TABLE(SELECT * FROM IDENTIFIER(?))))
        PARTITION BY stripe ORDER BY is_batch)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY rint(score * {scale}) DESC, id) AS rank
    FROM matches)
SELECT question_id, rank, id, path, score FROM ranked WHERE rank <= k
"""

# An Arrow-serialized chunk block or query batch, keyed by the stripe (hash partition of the corpus) it is routed to.
STRIPE_SCHEMA = "stripe bigint, is_batch boolean, payload binary"

HIT_TYPE = pa.struct({"id": pa.int64(), "path": pa.string(), "score": pa.float64()})


def register_helpers(spark: SparkSession, width: int = DEFAULT_DIMENSION) -> None:
    """Register ``cosine(a, b)``, ``unit_length(v)``, ``file_name(path)`` and ``chunk_text(text, size, overlap)``."""

    @arrow_udf("array<string>")
    def chunk_text(texts: pa.Array, sizes: pa.Array, overlaps: pa.Array) -> pa.Array:
        # A join can repeat the same text across many rows, so memoize the split within each batch.
        split = cache(
            lambda text, size, overlap: replace(
                DOCUMENT_SPLITTER, size=size, overlap=overlap
            ).split(text)
        )
        chunks = list(
            map(split, texts.to_pylist(), sizes.to_pylist(), overlaps.to_pylist())
        )
        return pa.array(chunks, pa.list_(pa.string()))

    spark.udf.register("chunk_text", chunk_text)
    spark.udf.register("cosine", cosine_udf(width))
    spark.sql(UNIT_LENGTH_DDL)
    spark.sql(FILE_NAME_DDL)


def register_search(
    spark: SparkSession,
    chunks: DataFrame | str,
    name: str = "search_documents",
    width: int = DEFAULT_DIMENSION,
) -> None:
    """Register exact search over ``chunks``: a table, a view or a DataFrame of ``id, path, embedding``.

    ``SELECT * FROM name(embedding, k => 3, threshold => 0.65)`` runs a single query.

    ``EXECUTE IMMEDIATE name_for USING 'questions'`` runs one query per row of a table or view with ``question_id``,
    ``embedding``, and optionally ``k`` and ``threshold``. It is built from the table functions
    ``name_calls(TABLE(questions), k => 3, threshold => 0.65)`` and ``name_match``, which other statements may
    use as ``SEARCH_STATEMENT`` does. Each corpus block is sent to Python once, regardless of the number of queries.

    Every statement rereads the corpus, but it is counted only here, so register again once it has doubled in size.
    """
    vectors = as_dataframe(spark, chunks).selectExpr(
        "bigint(id) AS id", "path", "cast(embedding AS array<float>)"
    )
    n_vectors = vectors.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(n_vectors / MIN_EXPENSIVE_ROWS)
    )
    n_stripes = max(1, parallelism, ceil(n_vectors / SizeLimits.of(spark).task_vectors))
    _pack_into_blocks(vectors, n_stripes, width).createOrReplaceTempView(
        f"{name}_blocks"
    )
    _pack_into_blocks(vectors, 1, width).createOrReplaceTempView(f"{name}_scan")

    spark.udf.register(f"{name}_in_block", _make_block_search(width))
    spark.udtf.register(f"{name}_calls", _make_call_batcher(n_stripes, width))
    spark.udtf.register(f"{name}_match", _make_stripe_matcher())
    spark.sql(
        SEARCH_FUNCTION_DDL.format(
            name=name, k=SEARCH_K, threshold=SEARCH_THRESHOLD, scale=SCORE_SCALE
        )
    )
    spark.sql(
        f"DECLARE OR REPLACE {name}_for = '{SEARCH_STATEMENT.format(name=name, scale=SCORE_SCALE)}'"
    )


def _pack_into_blocks(vectors: DataFrame, n_stripes: int, width: int) -> DataFrame:
    """Pack the valid vectors into blocks. Stripes are assigned by id hash, so task retries are deterministic."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _with_packed_embeddings(batch, width)
            if stripes := group_indices_by_value(rows["stripe"].to_numpy()):
                yield _build_stripe_batch(
                    list(stripes),
                    False,
                    [
                        _serialize_batch(rows.take(indices))
                        for indices in stripes.values()
                    ],
                )

    return vectors.withColumn(
        "stripe", pmod(xxhash64("id"), lit(n_stripes))
    ).mapInArrow(to_blocks, STRIPE_SCHEMA)


def _make_call_batcher(n_stripes: int, width: int):
    @arrow_udtf(returnType=STRIPE_SCHEMA)
    class CallBatcher:
        """Serializes each query batch and replicates it to every stripe. Per-row options override the arguments."""

        def eval(
            self,
            calls: pa.RecordBatch,
            k: pa.Array | None = None,
            threshold: pa.Array | None = None,
        ):
            def resolve_option(
                name: str, argument: pa.Array | None, default: pa.Scalar
            ) -> pa.Array:
                sources = [
                    calls[name] if name in calls.column_names else None,
                    argument,
                    pa.repeat(default, len(calls)),
                ]
                return pc.coalesce(
                    *(
                        values.cast(default.type)
                        for values in sources
                        if values is not None
                    )
                )

            query_columns = {
                "query_id": calls["question_id"].cast(pa.int64()),
                "embedding": calls["embedding"].cast(pa.list_(pa.float32())),
                "k": resolve_option("k", k, pa.scalar(SEARCH_K, pa.int32())),
                "threshold": resolve_option(
                    "threshold", threshold, pa.scalar(SEARCH_THRESHOLD)
                ),
            }
            is_valid = pc.and_not(
                pc.greater(query_columns["k"], 0), pc.is_nan(query_columns["threshold"])
            )
            batch = _with_packed_embeddings(
                pa.record_batch(query_columns).filter(is_valid), width
            )
            payload = _serialize_batch(batch)
            for stripe in range(n_stripes if len(batch) else 0):
                yield _build_stripe_batch([stripe], True, [payload])

    return CallBatcher


def _make_stripe_matcher():
    @arrow_udtf(
        returnType="question_id bigint, k int, id bigint, score double, path string"
    )
    class StripeMatcher:
        """Buffers a stripe's blocks, then returns their top matches for each subsequent query batch."""

        def __init__(self):
            self.blocks: list[pa.RecordBatch] = []
            self.stripe: Candidates | None = None

        def eval(self, rows: pa.RecordBatch):
            for is_batch, payload in zip(rows["is_batch"].to_pylist(), rows["payload"]):
                if not is_batch:
                    self.blocks.append(_deserialize_batch(payload.as_buffer()))
                elif self.blocks:
                    self.stripe = self.stripe or _as_candidates(
                        pa.concat_batches(self.blocks)
                    )
                    queries = Queries(_deserialize_batch(payload.as_buffer()))
                    matches = queries.match_table(queries.best_matches(self.stripe))
                    paths = self.stripe.rows["path"].take(matches["tag"])
                    yield matches.drop_columns("tag").append_column(
                        "path", paths
                    ).rename_columns({"query_id": "question_id"})

    return StripeMatcher


def _make_block_search(width: int):
    @arrow_udf("array<struct<id:bigint,path:string,score:double>>")
    def search_in_block(
        blocks: pa.Array, vectors: pa.Array, ks: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        queries = pa.table({"embedding": vectors, "k": ks, "threshold": thresholds})
        valid_rows = np.intersect1d(
            usable_matrix(vectors, width)[0], np.flatnonzero(ks.to_numpy() >= 1)
        )
        hits: list[list[tuple]] = [[] for _ in range(len(queries))]
        # In a LATERAL join, consecutive rows may share a block. Deserialize it once for all of their queries.
        for block, rows in groupby(
            valid_rows.tolist(), lambda row: blocks[row].as_buffer()
        ):
            rows = list(rows)
            candidates = _as_candidates(_deserialize_batch(block))
            matches = Queries(queries.take(rows)).best_matches(candidates)
            paths = candidates.rows["path"].take(matches.tags).to_pylist()
            for row, *hit in zip(
                matches.rows, matches.ids.tolist(), paths, matches.scores.tolist()
            ):
                hits[rows[row]].append(tuple(hit))
        return pa.array(hits, pa.list_(HIT_TYPE))

    return search_in_block


def _with_packed_embeddings(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    valid_rows, matrix = usable_matrix(rows["embedding"], width)
    return (
        rows.drop_columns("embedding")
        .take(valid_rows)
        .append_column("embedding", to_packed(matrix))
    )


def _as_candidates(rows: pa.RecordBatch) -> Candidates:
    return Candidates(rows.append_column("tag", pa.array(np.arange(len(rows)))))


def _build_stripe_batch(
    stripes: list[int], is_batch: bool, payloads: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {"stripe": stripes, "is_batch": [is_batch] * len(stripes), "payload": payloads}
    )


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()
