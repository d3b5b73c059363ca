"""Column expressions for embedding vectors and similarity scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    lit,
    rint,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from shelfmark.functions.binding import bind

DEFAULT_DIMENSION = 1024

# Replaces a zero norm to avoid division by zero, so that a zero vector stays zero.
NORM_EPSILON = 1e-12

# Scores are compared at nine decimal places, so floating-point summation order can't break a tie.
SCORE_SCALE = 1e9


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite elements.

    Unlike ``exists``, ``array_contains`` supports codegen. It returns null if it finds a null element and no match.
    """
    nan, pos_inf, neg_inf = (
        array_contains(vector, lit(value).cast("float"))
        for value in ("NaN", "Inf", "-Inf")
    )
    return coalesce(~(nan | pos_inf | neg_inf), lit(False))


def is_valid_vector(vector: Column | str, dimension: int = DEFAULT_DIMENSION) -> Column:
    """Check that the vector has exactly ``dimension`` elements, all finite. Never returns null."""
    return (size(vector) == dimension) & is_finite(vector)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def inner_product(left: Column | str, right: Column | str) -> Column:
    """Compute the inner product in double precision."""
    return aggregate(
        zip_with(left, right, lambda a, b: a.cast("double") * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def divide_by_norm(
    vector: Column | str, l2_norm: Column, element: str = "float"
) -> Column:
    """Divide a vector by its precomputed ``l2_norm``; a zero vector stays zero."""
    safe_norm = when(l2_norm == 0, NORM_EPSILON).otherwise(l2_norm)
    return bind(
        safe_norm,
        lambda divisor: transform(vector, lambda x: (x / divisor).cast(element)),
    )


def unit(vector: Column | str, element: str = "float") -> Column:
    """L2-normalize a vector, so that inner product equals cosine similarity."""
    return bind(norm(vector), lambda l2_norm: divide_by_norm(vector, l2_norm, element))


def quantize_score(score: Column | float) -> Column:
    """Quantize a score to the fixed-point scale used to compare scores and thresholds."""
    return rint(lit(score) * SCORE_SCALE)
