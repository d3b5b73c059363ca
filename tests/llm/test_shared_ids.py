"""Test that rows are not merged when a large number of them have duplicate or null IDs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, sha2

from shelfmark.llm.line_dedup import remove_repeated_lines
from shelfmark.llm.pretokens import load_tokenizer, resolve_tokenizer_path
from shelfmark.llm.queries import TOKENIZER_FILENAME
from shelfmark.llm.substring_dedup import remove_repeated_strings
from shelfmark.llm.token_counts import count_tokens
from tests.llm.samples import sort_rows, documents
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def rows(spark):
    """Return a synthetic text and two rows that share an ID: its duplicate and an unrelated text with the same 32-bit hash."""
    text_col = concat_ws(
        "\n", *(sha2(concat(lit(salt), "id"), 256) for salt in "abcd")
    ).alias("text")
    hash_groups_df = (
        spark.range(400_000)
        .select(text_col)
        .groupBy(F.hash("text"))
        .agg(F.min("text"), F.max("text"))
    )
    _, duplicate_text, colliding_text = (
        hash_groups_df.toDF("hash", "one", "other")
        .filter("one != other")
        .orderBy("hash")
        .first()
    )
    return [(0, duplicate_text), (1, duplicate_text), (1, colliding_text)]


def test_line_dedup_affects_only_duplicate_row(spark, rows):
    deduped_df = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert sort_rows(collect_tuples(deduped_df)) == sort_rows(
        [rows[0], (1, ""), rows[2]]
    )


def test_substring_dedup_affects_only_duplicate_rows(spark, rows):
    deduped_df = remove_repeated_strings(documents(spark, rows)).select(
        "doc_id", col("kept").cast("string")
    )
    assert sort_rows(collect_tuples(deduped_df)) == sort_rows(
        [(0, ""), (1, ""), rows[2]]
    )


def test_tokens_are_counted_per_row(spark, rows):
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    encode = load_tokenizer(tokenizer_path).encode
    counts_df = count_tokens(documents(spark, rows), tokenizer_path).select(
        "doc_id", "n_tokens"
    )
    assert sort_rows(collect_tuples(counts_df)) == sort_rows(
        (doc_id, len(encode(text, add_special_tokens=False))) for doc_id, text in rows
    )
