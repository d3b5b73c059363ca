import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfmark.llm import substring_dedup
from shelfmark.llm.arrays import flatten_bytes
from shelfmark.llm.corpus import row_key_columns
from shelfmark.llm.prefix_free import suffix_array
from shelfmark.llm.queries import repeated_string_removal
from shelfmark.llm.substring_dedup import (
    find_unique_runs,
    remove_repeated_strings,
    shard_fragments,
    find_candidate_fragments,
)
from tests.llm import naive
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, table, collect_tuples

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"\0",
    b"\xff",
    b"ab" * 20,
    b"\0" * 30,
    generate_prose(1, 20).encode(),
    generate_prose(2, 8).encode(),
]


def assert_matches_brute_force(spark, rows, length, **options):
    deduped_df = remove_repeated_strings(
        add_conflicting_columns(documents(spark, rows)), length, **options
    )
    actual = (
        (doc_id, size, [tuple(span.values()) for span in spans], deduped_text)
        for doc_id, size, spans, deduped_text in collect_tuples(deduped_df)
    )
    expected = zip(
        rows, naive.find_repeated_strings([text for _, text in rows], length)
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in expected
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=12).map(b"".join), min_size=1
    ),
    st.sampled_from([1, 7, 40]),
)
def test_prefix_free_suffix_array_matches_naive_sort(texts, min_length):
    data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    suffixes = {
        start + pos: text[pos:]
        for text, start in zip(texts, offsets)
        for pos in range(len(text))
    }
    suffixes = {
        start: suffix for start, suffix in suffixes.items() if len(suffix) >= min_length
    }
    order = suffix_array(data, offsets, min_length).tolist()
    assert sorted(order) == list(suffixes)
    assert [suffixes[start] for start in order] == sorted(suffixes.values())


@pytest.mark.parametrize(
    ("length", "max_per_anchor"), [(1, 4096), (13, 4096), (13, 1), (20, 5)]
)
def test_random_strings_match_brute_force_including_skewed_anchors(
    spark, length, max_per_anchor
):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(["a", "b", "é", "abab", "bbbbbbb"], k=rng.randint(0, 90)))
        for _ in range(120)
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "xyz"])), length, max_per_anchor=max_per_anchor
    )


def make_near_duplicates(n_copies):
    """Return copies of a synthetic text, each with one word replaced by a unique token."""
    words = generate_prose(3, 120).split()
    rng = random.Random(3)
    positions = (rng.randrange(len(words)) for _ in range(n_copies))
    return [
        " ".join([*words[:pos], f"{i}x{i}", *words[pos + 1 :]])
        for i, pos in enumerate(positions)
    ]


def test_shard_size_and_unique_run_growth_are_bounded_for_near_duplicates(spark):
    run_counts = []
    for n_copies in (800, 4000):
        texts_df = documents(spark, make_near_duplicates(n_copies)).select(
            *row_key_columns(), col("text").cast("binary")
        )
        shards_df = shard_fragments(
            texts_df, find_candidate_fragments(texts_df, 200), 200, max_per_anchor=1024
        )
        assert shards_df.groupBy("shard").count().agg(F.max("count")).first()[0] <= 1024
        run_counts.append(find_unique_runs(shards_df, 200).count())
    assert run_counts[1] < 10 * run_counts[0] and run_counts[1] < 10 * 4000


def test_near_duplicates_match_brute_force_after_repeated_shard_splits(spark):
    assert_matches_brute_force(
        spark, list(enumerate(make_near_duplicates(1500))), 200, max_per_anchor=16
    )


def test_handles_length_boundaries_overlaps_and_edge_case_rows(spark):
    exact_text, short_text, split_text, repeated_text = (
        generate_prose(seed, 60)[:size]
        for seed, size in enumerate([200, 199, 200, 230])
    )
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{exact_text}2",
        exact_text,
        f"3{short_text}4",
        f"5{short_text}6",
        split_text[:100],
        split_text[100:],
        split_text,
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "xw" * 101,
        f"{repeated_text}|{repeated_text}",
        f"é{generate_prose(7, 70)}é",
        f"©{generate_prose(7, 70)}è",
    ]
    long_text = generate_prose(8, 60_000)
    rows = [
        *enumerate([*texts, long_text, long_text[150_000:150_300], "q" * 100_000]),
        (None, exact_text),
        (7, "same id"),
    ]
    assert_matches_brute_force(spark, [*rows, *[(99, generate_prose(9, 80))] * 2], 200)


def test_query_matches_brute_force(spark, data_dir):
    docs = table(data_dir, "documents")
    expected = [
        (
            row["doc_id"],
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for row, (spans, deduped_text) in zip(
            docs, naive.find_repeated_strings([row["text"] for row in docs], 200)
        )
        for size in [len((row["text"] or "").encode())]
    ]
    assert sort_rows(
        row[:5] for row in collect_tuples(repeated_string_removal(spark, data_dir))
    ) == sort_rows(expected)


def test_texts_are_shuffled_once(spark, data_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduped_df = remove_repeated_strings(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    deduped_df.collect()
    assert any(
        "ReusedExchange" in line and "text#" in line
        for line in get_executed_plan(deduped_df).splitlines()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()


def test_skewed_shards_use_one_python_worker_per_task(spark, monkeypatch):
    plans, original_save = [], substring_dedup.save

    def spy_save(df, purpose):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_save(df, purpose)

    monkeypatch.setattr(substring_dedup, "save", spy_save)
    assert_matches_brute_force(
        spark, list(enumerate(make_near_duplicates(60))), 200, max_per_anchor=16
    )
    assert len(plans) > 4 and max(plan.count("MapInArrow") for plan in plans) == 1
