"""Tests for splitting text into pages, chunks and windows, and for assigning chunk IDs."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfmark.functions.splitting import (
    DOCUMENT_SPLITTER,
    PAGE_SPLITTER,
    RecursiveTextSplitter,
)
from shelfmark.operators import chunking
from shelfmark.operators.numbering import with_running_totals
from tests import naive
from tests.support import make_table_df, get_executed_plan, collect_tuples

FRAGMENTS = [
    "a",
    "bcd",
    "𝒜",
    "x" * 25,
    " ",
    "\xa0",
    "\n",
    "\n\n",
    ", ",
    "== page ==",
    "\n== page ==\n",
]
SEPARATOR_LISTS = [
    DOCUMENT_SPLITTER.separators,
    PAGE_SPLITTER.separators,
    ("\n", " "),
    (),
]


def documents(spark, texts):
    return make_table_df(
        spark,
        "clean_docs",
        [{"path": path, chunking.TEXT_COLUMN: text} for path, text in texts.items()],
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60),
    st.integers(1, 40),
    st.integers(0, 39),
    st.sampled_from(SEPARATOR_LISTS),
)
def test_splitter_matches_naive_reference(fragments, size, overlap, separators):
    text, overlap = "".join(fragments), overlap % size
    assert RecursiveTextSplitter(size, overlap, separators).split(text) == naive.split(
        text, size, overlap, separators
    )


def test_locate_chunks_returns_source_offsets_and_page_numbers(spark):
    rng = random.Random(0)
    texts = {str(n): "".join(rng.choices(FRAGMENTS, k=n % 50)) for n in range(300)} | {
        "null": None
    }
    for splitter in (
        RecursiveTextSplitter(30, 12, DOCUMENT_SPLITTER.separators),
        RecursiveTextSplitter(7, 2, (" ", "")),
    ):
        chunks_df = chunking.locate_chunks(
            documents(spark, texts).drop("modification_time"), splitter=splitter
        )
        expected = [
            (path, chunk_no, *chunk)
            for path, text in texts.items()
            for chunk_no, chunk in enumerate(
                naive.split_with_offsets(
                    text, splitter.size, splitter.overlap, splitter.separators
                )
            )
        ]
        assert collect_tuples(chunks_df) == expected


def test_page_chunk_offsets_are_relative_to_page(spark):
    pages_df = chunking.split_pages(
        documents(spark, {"a": "one== page == 𝒜 same same"})
    )
    chunks_df = chunking.chunk_each_page(
        pages_df, RecursiveTextSplitter(6, 0, (" ",)), offsets=True
    )
    actual = collect_tuples(
        chunks_df.select("page_num", "chunk", "char_start", "char_end")
    )
    assert actual == [(1, "one", 0, 3), (2, "𝒜 same", 0, 6), (2, "same", 7, 11)]


def test_text_without_separators_splits_into_overlapping_chunks():
    assert [len(chunk) for chunk in DOCUMENT_SPLITTER.split("z" * 5000)] == [
        2000,
        2000,
        1400,
    ]


def test_overlap_must_be_less_than_chunk_size():
    with pytest.raises(ValueError, match="overlap"):
        RecursiveTextSplitter(10, 10, ("",))


def test_chunking_avoids_shuffle_and_evaluates_udf_once(spark):
    texts = {"null": None, "empty": "", "blank": " \n\xa0", "twice": "same\n\nsame"}
    chunks_df = chunking.chunk(
        documents(spark, texts).drop("modification_time"),
        splitter=RecursiveTextSplitter(7, 0, ("\n\n",)),
    )
    assert collect_tuples(chunks_df) == [("twice", 0, "same"), ("twice", 1, "same")]
    assert (
        "Exchange" not in get_executed_plan(chunks_df)
        and get_executed_plan(chunks_df).count("ArrowEvalPython") == 1
    )


def test_dropping_empty_pages_preserves_page_numbers(spark):
    pages_df = chunking.split_pages(
        documents(spark, {"a": "== page ==one== page ==== page == \xa0two", "b": None})
    )
    assert collect_tuples(pages_df) == [("a", 2, "one"), ("a", 4, "two")]


@pytest.mark.parametrize(("size", "overlap"), [(5, 2), (4, 0), (3, 2)])
def test_fixed_windows_match_string_slices(spark, size, overlap):
    texts = ["ab𝒜\nd      \xa0  efg𝒜hij"[:length] for length in range(22)]
    expected = [
        (
            doc_id,
            window_no,
            start,
            min(start + size, len(text)),
            text[start : start + size],
        )
        for doc_id, text in enumerate(texts)
        for window_no, start in enumerate(
            range(0, max(len(text) - overlap, 1), size - overlap)
        )
        if text[start : start + size].strip()
    ]
    df = spark.createDataFrame(
        [*enumerate(texts), (-1, None)], "doc_id int, text string"
    )
    assert (
        sorted(collect_tuples(chunking.fixed_windows(df, size=size, overlap=overlap)))
        == expected
    )


def test_ids_follow_code_point_order_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = {
        f"{prefix}{n}": "word " * (n * 97 % 900) for prefix in "aZ￮𝒜" for n in range(12)
    }
    expected = [
        (path, chunk_no)
        for path in sorted(texts)
        for chunk_no in range(len(naive.split_document(texts[path])))
    ]
    numbered_df = chunking.chunk_with_sequential_ids(
        documents(spark, texts).repartition(5)
    ).drop("chunk")
    assert sorted(collect_tuples(numbered_df)) == [
        (n, *key) for n, key in enumerate(expected)
    ]


def test_running_total_skips_empty_partitions(spark):
    df = spark.range(0, 40, 1, 8).filter("id < 7 OR id > 30")
    ids = [*range(7), *range(31, 40)]
    totals_df = with_running_totals(df, "number", before=col("id"))
    assert sorted(collect_tuples(totals_df)) == [
        (key, sum(ids[:i]), i) for i, key in enumerate(ids)
    ]
