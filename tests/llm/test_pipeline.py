from itertools import pairwise

import pytest

import corpus_pipeline
from shelfmark.llm.corpus import save
from shelfmark.sources.tables import load
from tests.llm import naive
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples


def collect_outputs(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = save(stage(spark, docs, str(data_dir)), name)
    return outputs


@pytest.fixture(scope="module")
def staged(spark, data_dir, tmp_path_factory):
    docs = load(spark, data_dir, "documents")
    clean_docs = docs.join(
        load(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    ).filter("lang = 'en'")
    words = (
        clean_docs.filter("length(text) > 3000")
        .orderBy("doc_id")
        .first()
        .text.split()[::-1]
    )
    # Synthetic rows: a text, an exact duplicate, a near duplicate with no shared lines, and a document that quotes the text.
    text = " ".join(words[:200])
    near_duplicate = " ".join(words[:199])
    unique_text = " ".join(words[200:])
    synthetic_rows = [
        (-4, text),
        (-3, text),
        (-2, near_duplicate),
        (-1, f"{unique_text}\n{text}"),
        (None, unique_text[::-1]),
        *[(-5, unique_text[:900])] * 2,
    ]
    synthetic_rows += [
        (-100 - i, edge_case)
        for i, edge_case in enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(1, 30_000, "漢字かな")]
        )
    ]
    # A ten-line text and a near duplicate that line deduplication reduces to its one edited line.
    lines = [" ".join(words[start::10]) for start in range(10)]
    synthetic_rows += [
        (-7, "\n".join(lines)),
        (-6, "\n".join([*lines[:9], f"{lines[9]} and more"])),
    ]
    return collect_outputs(
        spark,
        add_conflicting_columns(docs.union(documents(spark, synthetic_rows))),
        tmp_path_factory.mktemp("planted"),
    )


def texts(df):
    return {row["doc_id"]: row["text"] for row in collect_dicts(df)}


def test_each_stage_consumes_previous_stage_output(staged):
    *stage_dfs, packed_df = staged.values()
    assert all(
        df.schema.simpleString() == stage_dfs[0].schema.simpleString()
        for df in stage_dfs
    )
    assert all(
        texts(output_df).keys() < texts(input_df).keys()
        for input_df, output_df in pairwise(stage_dfs[:-1])
    )
    assert sort_rows(collect_tuples(staged["source_mixing"])) == sort_rows(
        collect_tuples(staged["near_dedup"])
    )
    assert {row["doc_id"] for row in collect_dicts(packed_df)} == texts(
        stage_dfs[-1]
    ).keys()
    assert all(
        row["n_chars"] == len(row["text"]) for row in collect_dicts(stage_dfs[-1])
    )


def test_synthetic_rows_are_filtered_by_expected_stages(staged):
    after_language_id, after_line_dedup, after_near_dedup = (
        texts(staged[name]) for name in ("language_id", "line_dedup", "near_dedup")
    )
    assert {-5, -4, -3, -2, -1} <= after_language_id.keys() and not {
        -100,
        -101,
        -102,
        -107,
    } & after_language_id.keys()
    assert (
        -3 not in after_line_dedup
        and after_line_dedup[-1] == after_language_id[-1].split("\n")[0]
        and after_line_dedup[-4] == after_language_id[-4]
    )
    assert (
        -2 in after_line_dedup
        and -2 not in after_near_dedup
        and staged["near_dedup"].filter("doc_id = -5").count() == 1
    )


def test_drops_near_duplicate_after_line_dedup_removes_shared_lines(staged):
    after_line_dedup = texts(staged["line_dedup"])
    after_near_dedup = texts(staged["near_dedup"])
    assert (
        after_line_dedup[-7].count("\n") == 9 and after_line_dedup[-6].count("\n") == 0
    )
    assert -7 in after_near_dedup and -6 not in after_near_dedup


def test_near_dedup_keeps_only_lowest_id_per_cluster(staged):
    after_line_dedup = texts(staged["line_dedup"])
    originals = texts(staged["input"])
    versions = sorted(
        {
            (doc_id, text)
            for doc_id in after_line_dedup.keys() - {None}
            for text in (after_line_dedup[doc_id], originals[doc_id])
        }
    )
    clusters = {doc_id: {doc_id} for doc_id, _ in versions}
    for (doc_id, _), (_, canonical_index) in zip(
        versions, naive.find_near_duplicates([text for _, text in versions], 5, 0.8)
    ):
        merged = clusters[doc_id] | clusters[versions[canonical_index][0]]
        clusters.update(dict.fromkeys(merged, merged))
    assert texts(staged["near_dedup"]).keys() - {None} == set(
        map(min, clusters.values())
    )


def test_sequence_ids_follow_write_order_across_files(spark):
    # Each synthetic text fills more than half a sequence. Later files are larger than earlier ones.
    texts = [generate_prose(i, 1300 + 20 * i) for i in range(12)]
    mixed_df = save(
        documents(spark, texts)
        .repartitionByRange(4, "doc_id")
        .sortWithinPartitions("doc_id"),
        "mix",
    )
    assert collect_tuples(mixed_df.select("doc_id")) != [
        (doc_id,) for doc_id in range(12)
    ]
    first_pieces_df = (
        corpus_pipeline.pack_sequences(spark, mixed_df, "")
        .filter("piece = 0")
        .orderBy("sequence_id")
    )
    assert collect_tuples(first_pieces_df.select("doc_id", "offset")) == [
        (doc_id, 0) for doc_id in range(12)
    ]


@pytest.mark.parametrize(
    "name", ["line_dedup", "near_dedup", "source_mixing", "packing"]
)
def test_downstream_stages_handle_nulls_empty_texts_and_ties(spark, data_dir, name):
    rows = [(1, None), (2, ""), (None, None), (3, "ab"), (4, "cd")]
    output_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, rows), data_dir
    )
    assert sort_rows(collect_tuples(output_df.select("doc_id"))) == sort_rows(
        row[:1] for row in rows
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and {"doc_id", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
