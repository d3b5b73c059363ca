"""Generate embeddings for a text column and validate stored vectors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    countDistinct,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from shelfmark.functions.errors import is_instance_by_name
from shelfmark.functions.matrices import (
    PACKED_VECTOR_SCHEMA,
    scatter,
    to_packed,
    to_vectors,
    true_indices,
    normalize_rows,
)
from shelfmark.functions.vectors import (
    DEFAULT_DIMENSION,
    divide_by_norm,
    is_finite,
    norm,
    unit,
)
from shelfmark.models.hashing import Embedder, HashingEmbedder
from shelfmark.models.hosted import RequestRefused
from shelfmark.operators.packing import packed, packed_count_vector
from shelfmark.operators.replies import CallReport, ReplyCache

# Texts per embedder call for document chunks and for the shorter page chunks.
DOCUMENT_BATCH_SIZE = 15
PAGE_BATCH_SIZE = 50

# Output formats: raw model output, unit-normalized doubles, or packed for search.
VectorFormat = Literal["raw", "unit", "packed"]
VECTOR_FORMATS = {
    "raw": ("array<float>", to_vectors),
    "unit": ("array<double>", lambda matrix: to_vectors(normalize_rows(matrix))),
    "packed": (PACKED_VECTOR_SCHEMA, to_packed),
}

INVALID_VECTOR_STATUSES = ("missing", "wrong_width", "not_finite")


def embed(
    df: DataFrame,
    text: Column | str = "chunk",
    embedder: Embedder | None = None,
    batch_size: int = DOCUMENT_BATCH_SIZE,
    form: VectorFormat = "raw",
    with_calls: bool = False,
    on_paid: Callable[[CallReport], None] | None = None,
) -> DataFrame:
    """Embed each row's text into the ``embedding`` column. Null texts are skipped and get a null embedding.

    Embedders that implement ``as_column``, including the default, run in the JVM. Others are called with at most
    ``batch_size`` texts. A rejected batch is retried one text at a time, and only texts that are rejected again
    get null. Paid embedders are called through the reply cache, and ``on_paid`` receives the call report.
    ``with_calls`` adds the ``batch_id`` and ``batch_size`` of the call that included the row, if any.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1.")
    model = embedder or HashingEmbedder()
    text = col(text) if isinstance(text, str) else text
    call, null_call = col("_call"), lit(None).cast(
        "struct<batch_id:string,batch_size:int>"
    )
    if cache := ReplyCache.of(df.sparkSession, model):
        df, report = cache.ask(df, text, model, "array<float>", batch_size)
        vector = _to_vector_format("_call.reply", form)
        if on_paid:
            on_paid(report)
    elif form == "packed" and hasattr(model, "slot_column"):
        # Packed vectors omit zeros, so there is no need to build the dense vector in the JVM first.
        vector, call = (
            packed_count_vector(
                when(text.isNotNull(), model.slot_column(text)), model.width
            ),
            null_call,
        )
    elif hasattr(model, "as_column"):
        # Wrap in explode so the vector is evaluated once, however many filters and functions reference it.
        df = df.withColumn(
            "_call", explode(array(when(text.isNotNull(), model.as_column(text))))
        )
        vector, call = _to_vector_format("_call", form), null_call
    else:
        df = df.withColumn("_call", _embed_with_udf(text, model, batch_size, form))
        vector = call["embedding"]
    batch_columns = {
        name: call[name] for name in ("batch_id", "batch_size") if with_calls
    }
    return df.withColumns({"embedding": vector, **batch_columns}).drop("_call")


def require_same_dimension(dimensions: Collection[int]) -> None:
    """Raise ``ValueError`` if the embedder's vectors have inconsistent dimensions."""
    if len(set(dimensions)) > 1:
        raise ValueError(
            f"The embedder returned vectors of uneven widths: {sorted(set(dimensions))}."
        )


def _to_vector_format(vector_col: str, form: VectorFormat) -> Column:
    if form == "packed":
        return packed(vector_col, width=None)
    return unit(vector_col, "double") if form == "unit" else col(vector_col)


def _embed_with_udf(
    text: Column, model: Embedder, batch_size: int, form: VectorFormat
) -> Column:
    column_type, to_column = VECTOR_FORMATS[form]

    @arrow_udf(f"struct<embedding:{column_type},batch_id:string,batch_size:int>")
    def embed_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dimensions: set[int] = set()
        for batch in batches:
            texts = batch.drop_null().to_pylist()
            text_batches = [
                texts[start : start + batch_size]
                for start in range(0, len(texts), batch_size)
            ]
            vectors = [
                vector
                for text_batch in text_batches
                for vector in _embed_batch(model, text_batch, dimensions)
            ]
            valid_indices = np.flatnonzero([vector is not None for vector in vectors])
            matrix = (
                np.stack([vectors[i] for i in valid_indices])
                if len(valid_indices)
                else np.empty((0, 0), np.float32)
            )
            batch_indices = np.arange(len(texts)) // batch_size
            fields = {
                "embedding": scatter(to_column(matrix), valid_indices, len(texts)),
                "batch_id": pa.array(
                    [uuid.uuid4().hex for _ in text_batches], pa.string()
                ).take(batch_indices),
                "batch_size": pa.array(map(len, text_batches), pa.int32()).take(
                    batch_indices
                ),
            }
            results = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            yield scatter(results, true_indices(batch.is_valid()), len(batch))

    # Mark as non-deterministic so the optimizer never duplicates a paid call into a filter.
    return embed_udf.asNondeterministic()(text)


def _embed_batch(
    model: Embedder, texts: list[str], dimensions: set[int]
) -> list[np.ndarray | None]:
    try:
        return list(_validate_embeddings(model(texts), len(texts), dimensions))
    except Exception as error:
        if not is_instance_by_name(error, RequestRefused):
            raise
        return (
            [_embed_batch(model, [text], dimensions)[0] for text in texts]
            if len(texts) > 1
            else [None]
        )


def get_rejected_texts(df: DataFrame, text_col: str = "chunk") -> DataFrame:
    """Return rows that have text but no embedding, with the rejection recorded in ``problem``."""
    rejected = df.filter(isnull("embedding") & isnotnull(text_col)).drop("embedding")
    return rejected.withColumn("problem", lit("refused by the embedder"))


def _validate_embeddings(vectors, n_texts: int, dimensions: set[int]) -> np.ndarray:
    if len(vectors) != n_texts:
        raise ValueError(
            f"The embedder returned {len(vectors)} vectors for {n_texts} texts."
        )
    dimensions.update(map(len, vectors))
    require_same_dimension(dimensions)
    return np.asarray(vectors, np.float32)


def with_unit_vectors(df: DataFrame) -> DataFrame:
    """Add the ``norm`` and float32 ``unit`` vector of ``embedding``. Both are null unless the embedding is finite."""
    with_norm = df.withColumn("norm", when(is_finite("embedding"), norm("embedding")))
    return with_norm.withColumn(
        "unit", when(col("norm").isNotNull(), divide_by_norm("embedding", col("norm")))
    )


def vector_status(width: int = DEFAULT_DIMENSION) -> Column:
    """Return the first matching status for ``embedding``: missing, wrong_width, not_finite, zero or ok."""
    vector = col("embedding")
    return (
        when(vector.isNull(), "missing")
        .when(size(vector) != width, "wrong_width")
        .when(~is_finite(vector), "not_finite")
        .when((array_max(vector) == 0) & (array_min(vector) == 0), "zero")
        .otherwise("ok")
    )


def check_vectors(chunks: DataFrame, width: int = DEFAULT_DIMENSION) -> DataFrame:
    """Return each chunk's ``id`` and ``path`` with its vector's validation ``status`` and ``width``."""
    actual_width = coalesce(array_size("embedding"), lit(0))
    return chunks.select(
        "id", "path", vector_status(width).alias("status"), actual_width.alias("width")
    )


def summarize_vector_checks(checks: DataFrame) -> DataFrame:
    """Count chunks and documents by vector status and width."""
    return checks.groupBy("status", "width").agg(
        count("*").alias("n_chunks"),
        countDistinct("path").alias("n_paths"),
        F.min("id").alias("first_id"),
    )
