"""Let bindings (local variables) for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark doesn't eliminate common subexpressions inside lambda functions, so an expensive value
    would otherwise be recomputed for every array element that uses it.
    """
    return transform(array(value), lambda bound: body(bound))[0]
