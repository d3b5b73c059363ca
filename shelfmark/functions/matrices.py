"""Conversions between Arrow vector columns and NumPy matrices, for vectorized arithmetic inside tasks.

A vector column is either an array of numbers or a packed unit vector: a bitmap of the non-zero
entries, their float32 values as bytes, and the norm to divide them by. Spark copies bytes directly
but converts arrays element by element, and the zeros of sparse vectors aren't stored. Packing is
lossless, so cosine similarities are exact and ties are preserved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfmark.functions.vectors import NORM_EPSILON

PACKED_VECTOR_SCHEMA = "struct<width:int,norm:double,present:binary,values:binary>"

Vectors = pa.Array | pa.ChunkedArray

# Number of vectors materialized at a time when processing a larger block.
SLICE_ROWS = 256

# Blocks with more packed vectors than this stay packed, and their rows are unpacked on each access.
MAX_UNPACKED_ROWS = 2048


class UnitVectors:
    """A block of equal-width vectors, stored in their original precision.

    ``units[rows]`` normalizes only those rows, as ``to_unit_vectors`` would, so the full block is never
    materialized in double precision.
    """

    def __init__(self, vectors: Vectors | np.ndarray):
        if isinstance(vectors, np.ndarray) or not pa.types.is_struct(vectors.type):
            self._held = (
                vectors if isinstance(vectors, np.ndarray) else to_matrix(vectors)
            )
            self.width = self._held.shape[1]
            norms = np.empty(len(vectors))
            for rows in iter_slices(len(vectors)):
                norms[rows] = row_norms(self._held[rows].astype(np.float64))
        else:
            self.width = vectors[0]["width"].as_py() if len(vectors) else 0
            self._held = (
                _combine_chunks(vectors)
                if len(vectors) > MAX_UNPACKED_ROWS
                else _unpack_vectors(vectors, self.width)
            )
            norms = pc.struct_field(vectors, "norm").to_numpy()
        self._divisors = _divisors(norms)

    @classmethod
    def usable(cls, vectors: Vectors, width: int) -> tuple[np.ndarray, UnitVectors]:
        """Return the indices of the vectors with ``width`` finite entries, and a block of those vectors."""
        indices, valid_vectors = (
            _filter_valid_packed if pa.types.is_struct(vectors.type) else usable_matrix
        )(vectors, width)
        return indices, cls(valid_vectors)

    def unscaled(self, rows: np.ndarray | slice) -> np.ndarray:
        """Return the selected rows without normalizing them."""
        if isinstance(self._held, np.ndarray):
            return self._held[rows]
        return _unpack_vectors(
            self._held[rows] if isinstance(rows, slice) else self._held.take(rows),
            self.width,
        )

    def __getitem__(self, rows: np.ndarray | slice) -> np.ndarray:
        return self.unscaled(rows) / self._divisors[rows]


def iter_slices(length: int, step: int = SLICE_ROWS) -> Iterator[slice]:
    """Yield consecutive slices of size ``step`` that cover ``length`` elements."""
    return (slice(start, start + step) for start in range(0, length, step))


def to_matrix(vectors: Vectors) -> np.ndarray:
    """Convert arrays to matrix rows; all arrays must be non-null and of equal width."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_packed(matrix: np.ndarray) -> pa.StructArray:
    """Convert each row of a float32 matrix to a packed unit vector; non-finite rows become null."""
    is_nonzero = matrix != 0
    bitmaps = np.packbits(is_nonzero, axis=1)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))
    fields = {
        "width": np.full(len(matrix), matrix.shape[1], np.int32),
        "norm": norms,
        "present": _to_binary(bitmaps, np.full(len(matrix), bitmaps.shape[1])),
        "values": _to_binary(matrix[is_nonzero], np.count_nonzero(is_nonzero, axis=1)),
    }
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=pa.array(~np.isfinite(norms))
    )


def counts_to_packed(feature_indices: pa.Array, width: int) -> pa.StructArray:
    """Convert each array of feature indices (all below ``width``) to a packed count vector, preserving nulls."""

    def pack_batch(batch: pa.Array) -> pa.StructArray:
        row_offsets = np.repeat(
            np.arange(len(batch)) * width, batch.value_lengths().to_numpy()
        )
        counts = np.bincount(
            row_offsets + batch.flatten().to_numpy(), minlength=len(batch) * width
        )
        return to_packed(counts.astype(np.float32).reshape(len(batch), width))

    non_null = feature_indices.drop_null()
    vectors = pa.concat_arrays(
        [pack_batch(non_null[rows]) for rows in iter_slices(max(len(non_null), 1))]
    )
    return scatter(
        vectors, true_indices(feature_indices.is_valid()), len(feature_indices)
    )


def to_unit_vectors(vectors: Vectors) -> np.ndarray:
    """Convert equal-width arrays or packed vectors to L2-normalized float64 rows; zero vectors stay zero."""
    if not pa.types.is_struct(vectors.type):
        return normalize_rows(to_matrix(vectors))
    if len(vectors) == 0:
        return np.empty((0, 0))
    return UnitVectors(vectors)[:]


def usable_matrix(arrays: Vectors, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the arrays with exactly ``width`` finite entries, and a matrix of those arrays."""
    lengths = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy()
    indices = np.flatnonzero(lengths == width)
    if len(indices) == 0:
        return indices, np.empty((0, width), np.float32)
    values = pc.list_flatten(arrays).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    matrix = sliding_window_view(values, width)[starts[indices]]
    is_finite = np.isfinite(matrix).all(axis=1)
    return (
        (indices, matrix)
        if is_finite.all()
        else (indices[is_finite], matrix[is_finite])
    )


def valid_unit_vectors(vectors: Vectors, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the valid arrays or packed vectors, and their rows normalized as in ``to_unit_vectors``."""
    if not pa.types.is_struct(vectors.type):
        indices, matrix = usable_matrix(vectors, width)
        return indices, normalize_rows(matrix)
    indices, valid_vectors = _filter_valid_packed(vectors, width)
    return indices, to_unit_vectors(valid_vectors).reshape(-1, width)


def true_indices(mask: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the indices at which a boolean column is true."""
    return np.flatnonzero(mask.to_numpy(zero_copy_only=False))


def scatter(values: pa.Array, indices: np.ndarray, length: int) -> pa.Array:
    """Build an array with ``values`` at the given ascending indices and nulls elsewhere."""
    if len(indices) == length:
        return values
    source_indices = np.full(length, -1)
    source_indices[indices] = np.arange(len(indices))
    return values.take(pa.array(source_indices, mask=source_indices < 0))


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a float64 copy with L2-normalized rows; zero rows stay zero."""
    normalized = matrix.astype(np.float64)
    normalized /= _divisors(row_norms(normalized))
    return normalized


def group_indices_by_value(values: np.ndarray) -> dict:
    """Map each distinct value to the indices at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def sum_by_group(
    matrix: np.ndarray, weights: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return a matrix whose row ``g`` is the weighted sum of the rows in group ``g``."""
    sums = np.zeros((n_groups, matrix.shape[1]), matrix.dtype)
    for group, rows in group_indices_by_value(groups).items():
        sums[group] = (matrix[rows] * weights[rows, None].astype(matrix.dtype)).sum(
            axis=0
        )
    return sums


def _filter_valid_packed(vectors: Vectors, width: int) -> tuple[np.ndarray, Vectors]:
    indices = np.flatnonzero(
        pc.struct_field(vectors, "width").to_numpy(zero_copy_only=False) == width
    )
    return indices, vectors if len(indices) == len(vectors) else vectors.take(indices)


def _unpack_vectors(vectors: Vectors, width: int) -> np.ndarray:
    """Unpack vectors into dense float32 rows without normalizing them."""
    matrix = np.zeros((len(vectors), width), np.float32)
    for rows in iter_slices(len(vectors)):
        _, _, bitmaps, values = vectors[rows].flatten()
        bits = _from_binary(bitmaps, np.uint8).reshape(len(bitmaps), -1)
        matrix[rows][np.unpackbits(bits, axis=1, count=width).view(bool)] = (
            _from_binary(values, np.float32)
        )
    return matrix


def _combine_chunks(vectors: Vectors) -> pa.Array:
    """Combine a column's chunks once, since Arrow would otherwise concatenate them on every ``take``."""
    if isinstance(vectors, pa.Array):
        return vectors
    return vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()


def _divisors(norms: np.ndarray) -> np.ndarray:
    return np.where(norms == 0, NORM_EPSILON, norms)[:, None]


def _to_binary(values: np.ndarray, row_lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(row_lengths) * values.itemsize]).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _from_binary(column: Vectors, dtype: type) -> np.ndarray:
    """Read the concatenated bytes of a binary column as a flat array of ``dtype``."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.large_binary())
    _, offsets, data = combined.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [combined.offset, combined.offset + len(combined)]
    ]
    return np.frombuffer(data[start:end], dtype)
