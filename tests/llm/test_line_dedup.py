import random

import pytest

from corpus_pipeline import dedup_lines
from shelfmark.llm import line_dedup
from shelfmark.llm.line_dedup import (
    drop_repeated_lines,
    compute_line_hashes,
    find_matching_runs,
    remove_repeated_lines,
    winnow,
)
from shelfmark.llm.queries import repeated_line_removal
from tests.llm import naive
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import table, collect_tuples


def expected_rows(rows, min_lines=1, min_words=50):
    for (doc_id, text), removed in zip(
        rows,
        naive.find_repeated_lines([text for _, text in rows], min_lines, min_words),
    ):
        lines = text.split("\n") if text else []
        remaining_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, remaining_text, len(lines), len(removed), removed


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (2, 8), (3, 50), (6, 8)])
def test_random_runs_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", " a\r", "", " ", "d e f", "g h i j k l m n"]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    "\n".join(rng.choices(lines, k=rng.randint(1, 25)))
                    for _ in range(60)
                ),
            ]
        )
    )
    result_df = remove_repeated_lines(
        add_conflicting_columns(documents(spark, rows)), min_lines, min_words
    )
    assert sort_rows(collect_tuples(result_df)) == sort_rows(
        expected_rows(rows, min_lines, min_words)
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = sorted((row["doc_id"], row["text"]) for row in table(data_dir, "documents"))
    assert sort_rows(
        collect_tuples(repeated_line_removal(spark, data_dir))
    ) == sort_rows(expected_rows(rows))


def test_keeps_only_first_occurrence_of_single_line_footer(spark):
    # The texts and the footer are synthetic.
    bodies = [generate_prose(seed, 20, words_per_line=5) for seed in range(30)]
    footer = "All rights reserved."
    docs_df = documents(spark, [f"{body}\n{footer}" for body in bodies])
    expected = list(enumerate([f"{bodies[0]}\n{footer}", *bodies[1:]]))
    for result_df in (remove_repeated_lines(docs_df), dedup_lines(spark, docs_df, "")):
        assert sorted(collect_tuples(result_df.select("doc_id", "text"))) == expected


def test_detects_repeated_passage_by_extending_winnowed_fingerprints(
    spark, monkeypatch
):
    winnow_results = []

    def winnow_spy(*args):
        winnow_results.append(winnow(*args))
        return winnow_results[-1]

    monkeypatch.setattr(line_dedup, "winnow", winnow_spy)
    passage = generate_prose(0, 300, words_per_line=3)
    docs_df = documents(spark, [f"footer\n{passage}", f"head\n{passage}\nfooter"])
    assert sorted(collect_tuples(remove_repeated_lines(docs_df)))[1][1] == "head"
    first_pass_lines, second_pass_lines = (
        sorted(line for (line,) in collect_tuples(df.filter("doc = 1").select("line")))
        for df in winnow_results
    )
    assert len(first_pass_lines) < 65 and second_pass_lines == [0, 101]
    runs = collect_tuples(
        find_matching_runs(winnow(compute_line_hashes(docs_df, 50), 3, 50)).select(
            "run.*"
        )
    )
    assert {line for first, last in runs for line in range(first, last + 1)} == set(
        range(1, 101)
    )


def test_detects_run_whose_lines_first_occurred_separately(spark):
    result_df = remove_repeated_lines(
        documents(spark, ["c\nx\nb\ny\na", "a\nb\nc", "z\na\nb\nc"]), min_lines=3
    )
    assert [row[1] for row in sorted(collect_tuples(result_df))] == [
        "c\nx\nb\ny\na",
        "a\nb\nc",
        "z",
    ]


def test_very_long_texts(spark):
    long_text = generate_prose(0, 40_000, words_per_line=2)
    docs_df = documents(
        spark, [long_text, f"head\n{long_text}\ntail", "same\n" * 20_000]
    )
    assert [
        row[1] for row in sorted(collect_tuples(remove_repeated_lines(docs_df, 3)))
    ] == [long_text, "head\ntail", "same\n"]
    # With this many two-word lines, some are duplicates by chance.
    deduplicated_text = "\n".join(dict.fromkeys(long_text.split("\n")))
    assert [
        row[1] for row in sorted(collect_tuples(remove_repeated_lines(docs_df)))
    ] == [deduplicated_text, "head\ntail", "same\n"]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "a\nb\nc\nown"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (7, "other"),
        (8, "a\nb\nc\n"),
    ]
    rows += [(9, None), (10, " ")]
    docs_df = add_conflicting_columns(documents(spark, rows))
    result_df = drop_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert sort_rows(collect_tuples(result_df.select("doc_id", "text"))) == sort_rows(
        [(None, "own"), *rows[1:4], *rows[5:]]
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
