"""Strictly typed JSON parsing using Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shelfmark.functions.binding import bind


def with_json_object(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Add column ``name`` with ``text`` parsed as ``schema``, or null if it isn't a JSON object.

    Fields that don't match ``schema`` become null individually. For duplicate keys the last value
    is used, provided the session was configured with ``session.apply_tuning_defaults``.
    """
    # Spark's parser ignores trailing content after the first value. Parse "[text, sentinel]" and check
    # that the sentinel is the second element to verify that the text is exactly one value.
    sentinel = xxhash64(text)
    parsed_pair = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    value = bind(
        parsed_pair,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", schema),
        ),
    )
    return df.withColumn(name, value)


def json_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, else null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return the variant's value if it is a JSON integer, else null (including for ``"5"`` and ``5.0``)."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return the variant's value if it is a JSON number, else null."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)"),
        value.try_cast("double"),
    )


def json_boolean(value: Column) -> Column:
    """Return the variant's value if it is a JSON boolean, else null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))
