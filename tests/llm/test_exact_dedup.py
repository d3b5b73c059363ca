import random

import pytest

from shelfmark.llm.exact_dedup import (
    DigestIndex,
    compute_text_digests,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from shelfmark.llm.queries import exact_copy_groups
from shelfmark.llm.queries_sql import EXACT_COPY_GROUPS
from tests.llm import naive
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, run_sql, table, collect_tuples


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex.open(spark, str(tmp_path / "the team's index"), n_buckets=5)


def make_edge_case_rows():
    rng = random.Random(0)
    long_text = generate_prose(1, 200_000)
    texts = [
        "".join(rng.choices(["a", "𝒜", " ", "\n", "\x0b", "\xa0"], k=rng.randint(0, 5)))
        for _ in range(150)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                long_text,
                long_text.replace(" ", "\t\t"),
                f"{long_text}.",
            ]
        )
    )
    return [
        *rows,
        (None, "no id"),
        (900, "noid "),
        (None, "alone"),
        (901, "twice"),
        (901, "twice"),
        (901, "other"),
    ]


@pytest.mark.parametrize("n_deliveries", [1, 3])
def test_edge_cases_match_brute_force_for_any_batch_count(spark, index, n_deliveries):
    result_df = find_exact_duplicates(
        add_conflicting_columns(documents(spark, make_edge_case_rows())),
        index,
        n_deliveries,
    )
    assert sort_rows(collect_tuples(result_df)) == sort_rows(
        naive.exact_copies(make_edge_case_rows())
    )


def test_query_matches_brute_force_and_sql_without_python_udfs(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")]
    result_df = exact_copy_groups(spark, data_dir)
    sql_rows = (
        row.values() for row in run_sql(data_dir, EXACT_COPY_GROUPS).to_pylist()
    )
    assert (
        sort_rows(collect_tuples(result_df))
        == sort_rows(naive.exact_copies(rows))
        == sort_rows(sql_rows)
    )
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "ExistingRDD")
    )


def test_joining_a_batch_does_not_shuffle_the_index(spark, index):
    index.add(compute_text_digests(documents(spark, ["old", "worse"])))
    unseen_df = index.unseen(
        compute_text_digests(
            documents(spark, [(5, "old"), (6, "w o r s e"), (7, "new"), (8, "new")])
        )
    )
    assert sorted(row[1] for row in collect_tuples(unseen_df)) == [6, 7]
    assert any(
        "SortMergeJoin" in line and "LeftAnti" in line
        for line in get_executed_plan(unseen_df).splitlines()
    )
    for df in (
        unseen_df,
        index.verdicts(compute_text_digests(documents(spark, ["old"]))),
    ):
        plan = get_executed_plan(df).split("== Initial Plan ==")[0].splitlines()
        (scan_index,) = [i for i, line in enumerate(plan) if "Bucketed: true" in line]
        assert not any("Exchange" in line for line in plan[scan_index - 3 : scan_index])


def test_index_survives_drop_table_and_batches_are_idempotent(spark, index, tmp_path):
    first_df = add_conflicting_columns(
        documents(spark, [(2, "one"), (3, "two"), (3, "two")])
    )
    second_df = documents(spark, [(1, "o n e"), (4, "three"), (None, None)])
    assert drop_exact_duplicates(first_df, index).columns == first_df.columns
    spark.sql(f"DROP TABLE {index.table}")
    reopened = DigestIndex.open(
        spark.newSession(), str(tmp_path / "the team's index"), n_buckets=99
    )
    assert reopened.n_buckets == 5 and reopened.keepers().count() == 2
    for _ in range(2):
        assert sort_rows(
            collect_tuples(
                drop_exact_duplicates(second_df, index).select("doc_id", "text")
            )
        ) == [(4, "three"), (None, None)]
    assert sort_rows(
        collect_tuples(drop_exact_duplicates(first_df, index).select("doc_id", "text"))
    ) == [(2, "one"), (3, "two")]
    assert spark.table(index.table).count() == 4


def test_index_compaction_drops_superseded_rows(spark, index, tmp_path):
    for row in [(1, "ab"), (2, "a b")]:
        index.add(compute_text_digests(documents(spark, [row])))
    compacted = DigestIndex.open(spark, str(tmp_path / "rewritten"), n_buckets=2)
    compacted.add(index.keepers())
    assert spark.table(index.table).count() == 2
    assert collect_tuples(spark.table(compacted.table).select("doc_id", "n_chars")) == [
        (2, 3)
    ]


def test_empty_input(spark, index):
    assert find_exact_duplicates(documents(spark, []), index).isEmpty()
