"""Tests for text, numeric, vector, time and JSON column expressions."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfmark.functions import prompts, text, vectors
from shelfmark.functions.json_values import with_json_object
from shelfmark.schemas import SOURCES_SCHEMA
from tests import naive, wording
from tests.support import close, collect_tuples


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_tuples(df.select(column_fn(col("value"))))]


def test_strip_removes_only_unicode_whitespace(spark):
    values = [
        f"{naive.WHITESPACE}a b{naive.WHITESPACE}",
        "​a﻿",
        "\x1fa",
        "\xa0",
        "",
        None,
    ]
    assert apply_column_function(spark, text.strip, values) == [
        "a b",
        "​a﻿",
        "\x1fa",
        "",
        "",
        None,
    ]
    assert apply_column_function(spark, text.has_text, values) == [
        True,
        True,
        True,
        False,
        False,
        None,
    ]


def test_tokens_are_alphanumeric_sequences(spark):
    values = ["Café CAFÉ x_y 3m² 𝒜b 漢字!", "ΟΔΟΣ İx", "--", None]
    assert apply_column_function(spark, text.tokens, values) == [
        naive.tokens(value) for value in values
    ]


def test_format_score_rounds_half_to_even(spark):
    scores = [0.0625, 0.1875, 0.06249999999999999, -0.0001, 1.0, -0.5]
    formatted = apply_column_function(
        spark, lambda score: text.format_score(score, 3), scores, "double"
    )
    assert formatted == ["0.062", "0.188", "0.062", "0.000", "1.000", "-0.500"]


def test_thresholds_are_formatted_without_scientific_notation(spark):
    numbers = [0.65, 0.0, 1.0, -2.5, 0.0001, -0.000012, 1e7, 12345678.5, 1.25e10]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert (
        apply_column_function(spark, text.shortest_decimal, numbers, "double")
        == expected
    )


def test_extracts_file_name_and_local_path(spark):
    assert apply_column_function(spark, text.file_name, ["a/b/c.pdf", "c", "a/"]) == [
        "c.pdf",
        "c",
        "",
    ]
    assert apply_column_function(spark, text.local_path, ["dbfs:/a/dbfs:b", "/a"]) == [
        "/a/b",
        "/a",
    ]


def test_placeholders_in_interpolated_text_are_not_expanded(spark):
    sources = [(1, "a/{file}.pdf", "%s {question} $1", 0.5)]
    df = spark.createDataFrame(
        [("{context}", sources), (None, [])],
        f"question string, sources {SOURCES_SCHEMA}",
    )
    rendered_df = df.select(
        prompts.scored_prompt(df.question, df.sources),
        prompts.search_output(df.sources, lit(0.5)),
    )
    assert collect_tuples(rendered_df) == [
        (
            prompts.SCORED_PROMPT.format(
                context="Source 1 (Score: 0.500)\n%s {question} $1",
                question="{context}",
            ),
            "\n[Source 1] (Score: 0.5000) - {file}.pdf\n%s {question} $1",
        ),
        (
            prompts.SCORED_PROMPT.format(context="", question=""),
            prompts.NO_HITS_TEMPLATE.format(threshold=0.5),
        ),
    ]


def test_valid_vectors_require_finite_values_and_expected_dimension(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    is_valid = apply_column_function(
        spark,
        lambda vector: vectors.is_valid_vector(vector, 2),
        [[1.0, 2.0], [0.0, 0.0], *invalid_vectors],
        "array<float>",
    )
    assert is_valid == [True, True] + [False] * len(invalid_vectors)


def test_normalization_handles_extreme_magnitudes(spark):
    unit_vectors = apply_column_function(
        spark,
        vectors.unit,
        [[3.0, 4.0], [3e37, 4e37], [3e-30, 4e-30], [0.0, 0.0], []],
        "array<float>",
    )
    assert close(unit_vectors, [[0.6, 0.8]] * 3 + [[0, 0], []])


def test_json_parsing_accepts_only_a_single_object(spark):
    valid_inputs = ['{"a": 1}', ' \n{"a": 0, "a": 1}\t']
    invalid_inputs = [
        None,
        "",
        "null",
        "[]",
        '"a"',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{}',
        '{"a": 1},0]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    df = spark.createDataFrame(
        [(raw_json,) for raw_json in valid_inputs + invalid_inputs], "text string"
    )
    parsed_df = with_json_object(df, "value", col("text"), "struct<a:int>").select(
        "value"
    )
    assert collect_tuples(parsed_df) == [({"a": 1},)] * len(valid_inputs) + [
        (None,)
    ] * len(invalid_inputs)


@pytest.mark.parametrize("name", [name for name in vars(wording) if name.isupper()])
def test_prompt_constants_match_expected_text(name):
    assert getattr(prompts, name) == getattr(wording, name)
