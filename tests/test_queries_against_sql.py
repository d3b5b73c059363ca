"""Tests that queries expressible in SQL return the same rows as their reference SQL in DuckDB."""

import pytest

from shelfmark.queries import (
    answers,
    answers_sql,
    chunks,
    logs,
    logs_sql,
    parsing,
    parsing_sql,
    search,
)
from tests.support import assert_same_rows, collect_dicts, run_sql, collect_tuples


def test_sample_document_is_first_non_empty_rendered_document(spark, data_dir):
    rendered = {
        row["path"]: row["markdown"]
        for row in run_sql(data_dir, parsing_sql.RENDERED_MARKDOWN).to_pylist()
    }
    first_path = min(path for path, markdown in rendered.items() if markdown)
    assert collect_tuples(parsing.render_sample_document(spark, data_dir)) == [
        (first_path, rendered[first_path], None)
    ]


def test_cleaning_without_model_falls_back_to_rules(spark, data_dir):
    cleaned = parsing.clean_markdown_with_model(spark, data_dir).drop(
        "modification_time"
    )
    expected = run_sql(data_dir, parsing_sql.RENDERED_MARKDOWN).to_pylist()
    assert_same_rows(
        collect_tuples(cleaned),
        [(row["path"], row["markdown"], "rules") for row in expected],
    )


def test_answering_without_model_falls_back_to_extraction(spark, data_dir):
    answered = answers.generate_answers_with_model(spark, data_dir).select(
        "question_id", "answer", "answered_by"
    )
    expected = run_sql(data_dir, answers_sql.EXTRACTED_ANSWERS_SQL).to_pylist()
    assert_same_rows(
        collect_tuples(answered),
        [(row["question_id"], row["answer"], "extraction") for row in expected],
    )


def test_latency_quantile_rank_error_is_within_one_percent(spark, data_dir):
    latencies = {
        row["caller"]: row["latencies"]
        for row in run_sql(data_dir, logs_sql.RESPONSE_LATENCIES).to_pylist()
    }
    actual = collect_dicts(logs.compute_response_latency_quantiles(spark, data_dir))
    assert sorted(row["caller"] for row in actual) == sorted(latencies)
    for row in actual:
        sorted_latencies, n = latencies[row["caller"]], row["n_responses"]
        assert (n, row["max_ms"]) == (len(sorted_latencies), sorted_latencies[-1])
        for column, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert row[column] in [
                latency
                for rank, latency in enumerate(sorted_latencies, 1)
                if abs(rank - q * n) <= 0.01 * n + 1
            ]
