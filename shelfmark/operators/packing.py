"""Convert between ``embedding`` arrays and packed unit vectors, which are cheap to shuffle, store and score."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull

from shelfmark.functions import matrices
from shelfmark.functions.matrices import PACKED_VECTOR_SCHEMA
from shelfmark.functions.vectors import DEFAULT_DIMENSION


def pack_valid_vectors(df: DataFrame, width: int = DEFAULT_DIMENSION) -> DataFrame:
    """Filter to rows whose ``embedding`` has ``width`` finite elements, and pack it if not already packed."""
    if dict(df.dtypes)["embedding"] == PACKED_VECTOR_SCHEMA:
        return df.filter(col("embedding.width") == width)
    return df.withColumn("embedding", packed("embedding", width)).filter(
        isnotnull("embedding")
    )


def packed(vector_col: str, width: int | None = DEFAULT_DIMENSION) -> Column:
    """Pack an array column; return null unless it has ``width`` finite elements (``None`` allows any dimension)."""

    @arrow_udf(PACKED_VECTOR_SCHEMA)
    def pack(vectors: pa.Array) -> pa.Array:
        def pack_for_width(target_width: int) -> pa.Array:
            valid_indices, matrix = matrices.usable_matrix(vectors, target_width)
            return matrices.scatter(
                matrices.to_packed(matrix), valid_indices, len(vectors)
            )

        widths = (
            [width]
            if width
            else [
                length
                for length in vectors.value_lengths().unique().to_pylist()
                if length
            ]
        )
        return (
            pc.coalesce(*map(pack_for_width, widths))
            if len(widths) > 1
            else pack_for_width(max(widths, default=1))
        )

    # Mark the UDF non-deterministic so that the optimizer doesn't evaluate it again for the filter.
    return pack.asNondeterministic()(col(vector_col).cast("array<float>"))


def packed_count_vector(indices: Column, width: int) -> Column:
    """Build a packed vector counting the occurrences of each index below ``width`` in an array; nulls are preserved."""

    @arrow_udf(PACKED_VECTOR_SCHEMA)
    def pack(arrays: pa.Array) -> pa.Array:
        return matrices.counts_to_packed(arrays, width)

    return pack.asNondeterministic()(indices)


def unpack_to_unit_vector(vector_col: Column | str = "embedding") -> Column:
    """Unpack a vector into a unit-norm float32 array; zero vectors and nulls are preserved."""

    @arrow_udf("array<float>")
    def unpack(vectors: pa.Array) -> pa.Array:
        unit_vectors = matrices.to_unit_vectors(vectors.drop_null()).astype(np.float32)
        return matrices.scatter(
            matrices.to_vectors(unit_vectors),
            matrices.true_indices(vectors.is_valid()),
            len(vectors),
        )

    return unpack(vector_col)
