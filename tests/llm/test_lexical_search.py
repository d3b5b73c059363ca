import random

import pytest
from pyspark.sql.functions import col

from shelfmark.llm import lexical_search
from shelfmark.llm.lexical_search import (
    Bm25Params,
    group_identical_bags,
    rank_documents,
)
from shelfmark.llm.queries import benchmark_matches
from shelfmark.llm.queries_sql import BENCHMARK_MATCHES
from tests.llm import naive
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, run_sql, table, collect_tuples


def items(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string").coalesce(2)
    )


def make_edge_case_tables():
    rng = random.Random(0)
    words = ["a", "A", "b", "é", "É", "c_d", "x9", "𝒜", "never", "asked"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 6))) for _ in range(300)]
    long_text = generate_prose(1, 100_000)
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, *["a b"] * 150, f"{long_text} needle"]),
        (None, "x9"),
        (None, "lone"),
        (7, "x9"),
    ]
    queries = [
        *EDGE_CASE_TEXTS,
        "a",
        "a a b",
        "É c-D x9",
        "NEEDLE lone",
        "unknown",
        long_text[:3000],
    ]
    return [*docs, docs[-1]], [
        *enumerate(queries),
        (None, "𝒜"),
        (50, "b"),
        (50, "b"),
        (50, "é"),
    ]


@pytest.mark.parametrize(
    ("k", "k1", "b", "block_bytes"),
    [(10, 8, 75, 9999), (3, 12, 100, 500), (1000, 0, 0, 9999)],
)
def test_edge_cases_match_brute_force_for_any_block_size(
    spark, monkeypatch, k, k1, b, block_bytes
):
    monkeypatch.setattr(lexical_search, "SCORES_PER_SLICE", 300)
    docs, queries = make_edge_case_tables()
    result_df = rank_documents(
        add_conflicting_columns(documents(spark, docs)),
        items(spark, queries),
        k,
        Bm25Params(k1, b),
        block_bytes,
    )
    assert sort_rows(collect_tuples(result_df)) == sort_rows(
        naive.ranked_documents(docs, queries, k, k1, b)
    )


def test_hash_collisions_do_not_merge_distinct_bags(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_bag_hash", lambda: col("m") % 2)
    docs, queries = make_edge_case_tables()
    result_df = rank_documents(documents(spark, docs), items(spark, queries))
    assert sort_rows(collect_tuples(result_df)) == sort_rows(
        naive.ranked_documents(docs, queries)
    )


def test_large_groups_are_limited_to_lowest_ids_before_shuffle(spark):
    bags_df = spark.range(0, 900, 1, 4).selectExpr(
        "899 - id AS doc_id",
        "array(1) AS terms",
        "array(if(id % 3 = 0, 1, 2)) AS counts",
        "id % 3 div 2 AS m",
    )
    groups_df = group_identical_bags(bags_df, 2)
    assert sorted(row[-1] for row in collect_tuples(groups_df)) == [
        [0, 3],
        [1, 4],
        [2, 5],
    ]
    plan = get_executed_plan(groups_df).split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "Partial" in plan.split("Exchange")[1]


def test_query_matches_brute_force_and_sql(spark, data_dir):
    docs = [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")]
    queries = [(row["item_id"], row["text"]) for row in table(data_dir, "benchmark")]
    sql_rows = (
        row.values() for row in run_sql(data_dir, BENCHMARK_MATCHES).to_pylist()
    )
    assert (
        sort_rows(collect_tuples(benchmark_matches(spark, data_dir)))
        == sort_rows(naive.ranked_documents(docs, queries))
        == sort_rows(sql_rows)
    )


@pytest.mark.parametrize(
    ("texts", "asked"),
    [([], [(1, "a")]), (["a"], []), ([None, "?"], [(1, "a")]), (["a"], [(1, "")])],
)
def test_returns_no_hits_when_either_input_has_no_rows_or_terms(spark, texts, asked):
    result_df = rank_documents(documents(spark, texts), items(spark, asked))
    assert result_df.isEmpty() and result_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]
