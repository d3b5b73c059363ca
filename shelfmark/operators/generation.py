"""Calling an outside model once per row, inside tasks and within the model's limits."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfmark.functions.errors import is_instance_by_name
from shelfmark.models.hosted import NO_REPLY_ERROR, RequestRefused
from shelfmark.operators.replies import ReplyCache


def call_model(
    rows: DataFrame, request: Column, model: Callable, reply_type: str = "string"
) -> DataFrame:
    """Add the fields of ``with_call`` as the columns ``reply`` and ``error``."""
    called = with_model_call(rows, request, model, reply_type)
    return called.withColumns(
        {"reply": col("_call.reply"), "error": col("_call.error")}
    ).drop("_call")


def with_model_call(
    rows: DataFrame, request: Column, model: Callable, reply_type: str = "string"
) -> DataFrame:
    """Add the struct of ``model_call`` as ``_call``. A paid model is asked through the store of its replies."""
    if store := ReplyCache.of(rows.sparkSession, model):
        return store.ask(rows, request, model, reply_type)[0]
    return rows.withColumn("_call", model_call(request, model, reply_type))


def model_call(request: Column, model: Callable, reply_type: str = "string") -> Column:
    """A struct of the model's ``reply`` to a non-null request, or the ``error`` with which it refused.

    A null reply is a refusal. Any other failure, such as a wrong key, stops the job instead of filling a
    table with errors.
    """
    shape = f"struct<reply:{reply_type},error:string>"
    arrow_shape = to_arrow_type(DataType.fromDDL(shape))

    def answer(one) -> pa.Scalar:
        try:
            reply = None if one is None else model(one)
            if reply is None and one is not None:
                raise RequestRefused(NO_REPLY_ERROR)
            return pa.scalar({"reply": reply}, arrow_shape)
        except Exception as error:
            if not (
                is_instance_by_name(error, RequestRefused)
                or isinstance(error, pa.ArrowTypeError | pa.ArrowInvalid)
            ):
                raise
            return pa.scalar({"error": str(error)}, arrow_shape)

    @arrow_udf(shape)
    def replies(requests: pa.Array) -> pa.Array:
        return pa.array([answer(one) for one in requests.to_pylist()], arrow_shape)

    # Marked non-deterministic so that the optimizer never copies a paid call into a filter.
    return replies.asNondeterministic()(request)
