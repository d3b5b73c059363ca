"""Tests for training, saving, searching, refitting and pruning a vector index."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from shelfmark.operators.centres import refine_centroids
from shelfmark.operators.clustering import train_ivf_lists
from shelfmark.operators.index import MAX_INDEX_PARTITIONS, VectorIndex
from shelfmark.operators.retrieval import index_search
from shelfmark.plans.interactive import LoadedIndex
from shelfmark.plans.refresh import prune
from tests import naive
from tests.support import (
    assert_same_rows,
    at,
    close,
    counting_jobs,
    collect_dicts,
    make_table_df,
    get_executed_plan,
    collect_tuples,
)
from tests.vectors import (
    INVALID_VECTORS,
    WIDTH,
    make_centroid_rows,
    make_chunk_rows,
    make_question_rows,
)

CORPUS = naive.Corpus(make_chunk_rows(), width=WIDTH)
CENTROIDS = naive.Corpus(
    [
        {"id": row["list_id"], "embedding": row["centre"]}
        for row in make_centroid_rows()
    ],
    width=WIDTH,
)
VALID_QUESTIONS = [
    row for row in make_question_rows() if naive.usable(row["embedding"], WIDTH)
]


@pytest.fixture
def chunks(spark):
    return make_table_df(spark, "embedded_chunks", make_chunk_rows())


@pytest.fixture
def saved(spark, chunks, tmp_path):
    centroids_df = make_table_df(spark, "list_centres", make_centroid_rows())
    return VectorIndex.around(centroids_df, chunks, WIDTH).save(
        str(tmp_path / "new/index")
    )


def nearest_list_id(vector):
    return CENTROIDS.search(vector, 1)[0]["id"]


@pytest.mark.parametrize("vectors_per_list", [1, 10, 100])
def test_trained_ivf_lists_are_complete_and_cohesive(
    spark, either_plan, vectors_per_list
):
    valid_df = make_table_df(spark, "embedded_chunks", CORPUS.chunks)
    ivf_lists = train_ivf_lists(valid_df, vectors_per_list, WIDTH)
    list_ids, centroids, sizes = zip(*sorted(collect_tuples(ivf_lists.centres)))
    list_id_by_chunk = dict(
        collect_tuples(ivf_lists.assign(valid_df).select("id", "list_id"))
    )
    assignments = [list_id_by_chunk[chunk["id"]] for chunk in CORPUS.chunks]

    assert list_ids == tuple(range(len(CORPUS.chunks) // vectors_per_list))
    np.testing.assert_allclose(np.linalg.norm(centroids, axis=1), 1, atol=1e-6)
    assert list(sizes) == list(np.bincount(assignments, minlength=len(sizes)))
    duplicate_ids = [
        row["id"]
        for row in CORPUS.chunks
        if row["embedding"] == CORPUS.chunks[0]["embedding"]
    ]
    assert len({list_id_by_chunk[chunk_id] for chunk_id in duplicate_ids}) == 1
    baseline_centroids = CORPUS.units[np.argsort(CORPUS.ids)][
        vectors_per_list - 1 :: vectors_per_list
    ]
    baseline_assignments = (CORPUS.units @ baseline_centroids.T).argmax(axis=1)
    assert naive.compute_cohesion(
        CORPUS.units, assignments
    ) >= 0.95 * naive.compute_cohesion(CORPUS.units, baseline_assignments)


@pytest.mark.parametrize(
    "vectors",
    [[[0.0, 0.0]] * 30, [[float(n), 0.0] for n in range(1, 121)]],
    ids=["zeros", "one direction"],
)
def test_ivf_training_handles_zero_and_collinear_vectors(spark, tiny_limits, vectors):
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    ivf_lists = train_ivf_lists(vectors_df, 10, width=2)
    assert sorted(collect_tuples(ivf_lists.centres.drop("n_vectors"))) == [
        (n, [1.0, 0.0]) for n in range(len(vectors) // 10)
    ]
    assert ivf_lists.assign(vectors_df).count() == len(vectors)


def test_trained_index_returns_k_hits_with_high_recall(
    spark, chunks, tmp_path, either_plan
):
    index = VectorIndex.learn(chunks, 10, WIDTH).save(str(tmp_path))
    hits_df = index_search(
        make_table_df(spark, "questions", make_question_rows()),
        index,
        k=col("k"),
        n_probes=3,
    )
    approx_hits = {
        (row["question_id"], row["rank"]): row["id"] for row in collect_dicts(hits_df)
    }
    exact_hits = {
        (row["question_id"], rank): hit["id"]
        for row in VALID_QUESTIONS
        for rank, hit in enumerate(CORPUS.search(row["embedding"], row["k"]), 1)
    }
    assert approx_hits.keys() == exact_hits.keys()
    assert (
        np.mean(
            [approx_hits[key] == exact_hits[key] for key in exact_hits if key[1] <= 4]
        )
        >= 0.95
    )


@pytest.mark.parametrize("n_probes", [1, 3, 99])
def test_search_probes_exactly_the_nearest_lists(spark, saved, either_plan, n_probes):
    expected = []
    for row in VALID_QUESTIONS:
        probed_list_ids = {
            centroid["id"] for centroid in CENTROIDS.search(row["embedding"], n_probes)
        }
        hits = [
            hit
            for hit in CORPUS.search(row["embedding"], len(CORPUS.ids))
            if nearest_list_id(hit["embedding"]) in probed_list_ids
        ]
        expected += [
            (row["question_id"], rank, hit["id"], hit["chunk"], hit["score"])
            for rank, hit in enumerate(hits[:4], 1)
        ]
    hits = index_search(
        make_table_df(spark, "questions", make_question_rows()),
        saved,
        n_probes=n_probes,
        fill=False,
    )
    assert_same_rows(
        collect_tuples(hits.select("question_id", "rank", "id", "chunk", "score")),
        expected,
    )


def test_read_lists_uses_dynamic_partition_pruning(spark, saved):
    for list_id in {nearest_list_id(chunk["embedding"]) for chunk in CORPUS.chunks}:
        entries_df = saved.read_lists(
            spark.range(list_id, list_id + 1).toDF("list_id")
        ).select("id")
        assert sorted(collect_tuples(entries_df)) == sorted(
            (row["id"],)
            for row in CORPUS.chunks
            if nearest_list_id(row["embedding"]) == list_id
        )
        assert "dynamicpruningexpression(shelf#" in get_executed_plan(entries_df)


def test_search_reads_vectors_and_text_only_from_probed_lists(spark, saved, tmp_path):
    probed_list_id = nearest_list_id(VALID_QUESTIONS[0]["embedding"])
    for file in tmp_path.glob("**/shelf=*/*.parquet"):
        if file.parent.name != f"shelf={probed_list_id % MAX_INDEX_PARTITIONS}":
            file.write_bytes(b"made unreadable for the test")
    # The first search needs an extra job to fetch the centroids.
    for max_jobs in (6, 5):
        with counting_jobs(spark) as jobs:
            hits_df = index_search(
                make_table_df(spark, "questions", VALID_QUESTIONS[:1]),
                saved,
                n_probes=1,
                fill=False,
            )
            assert [hit.list_id for hit in hits_df.collect()] == [probed_list_id] * 4
        assert len(jobs) <= max_jobs
    scan, *_ = [
        line
        for line in get_executed_plan(hits_df).splitlines()
        if "FileScan" in line and "shelf#" in line
    ]
    assert "dynamicpruningexpression(shelf#" in scan and "OrEqual(list_id" in scan
    assert not any(
        "chunk#" in line
        for line in get_executed_plan(hits_df).splitlines()
        if "ArrowEvalPython" in line
    )
    assert "chunk#" not in get_executed_plan(hits_df.select("id", "score"))


def test_loaded_index_runs_one_job_per_question(spark, chunks, tmp_path, settings):
    index = VectorIndex.learn(chunks, 10, WIDTH, "made up").save(str(tmp_path))
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    batch_hits = collect_dicts(
        index_search(
            make_table_df(spark, "questions", VALID_QUESTIONS[:3]), index, n_probes=2
        ).orderBy("rank")
    )

    def assert_same_sources(loaded_index, row):
        expected = [
            (hit["id"], hit["score"])
            for hit in batch_hits
            if hit["question_id"] == row["question_id"]
        ]
        response = loaded_index.ask("chunk", row["embedding"])
        assert close(
            [(source["id"], source["score"]) for source in response.sources], expected
        )
        assert response.answer == response.sources[0]["chunk"]

    loaded_index = LoadedIndex(spark, index.folder, "made up", n_probes=2)
    with counting_jobs(spark) as jobs:
        for row in VALID_QUESTIONS[:3]:
            assert_same_sources(loaded_index, row)
        assert all(
            loaded_index.ask(None, vector).sources == [] for vector in INVALID_VECTORS
        )
    assert len(jobs) == 3
    assert (
        "Question:\nwhy"
        in LoadedIndex(spark, index.folder, "made up", chat=str)
        .ask("why", [1.0] * WIDTH)
        .answer
    )
    settings({"spark.shelfmark.maxBroadcastVectors": "6"})
    assert_same_sources(
        LoadedIndex(spark, index.folder, "made up", n_probes=2), VALID_QUESTIONS[0]
    )


def test_large_k_probes_only_as_many_lists_as_needed(spark, chunks, either_plan):
    index = VectorIndex.learn(chunks, 5, WIDTH)
    questions_df = make_table_df(spark, "questions", VALID_QUESTIONS[:9]).withColumn(
        "wanted", col("question_id") * 10
    )
    routed_df = index.tree.route(
        questions_df, "question_id", n_lists=2, beam=1, n_vectors=col("wanted")
    )
    for min_vectors, sizes in collect_tuples(routed_df.select("wanted", "nearest.tag")):
        assert sum(sizes) >= min_vectors and (
            len(sizes) <= 2 or sum(sizes[:-1]) < min_vectors
        )


def test_single_pass_routing_matches_join_based_routing_at_any_level(
    spark, chunks, settings
):
    settings({"spark.shelfmark.maxTaskVectors": "40"})
    tree = VectorIndex.learn(chunks, 5, WIDTH).tree
    questions_df = make_table_df(spark, "questions", VALID_QUESTIONS[:12]).withColumn(
        "wanted", expr("nullif(question_id, 3) * 10 - 10")
    )

    def route_questions():
        return tree.route(questions_df, "question_id", 2, 1, col("wanted")).select(
            "question_id", "nearest.id"
        )

    assert (
        len(tree.levels) > 2
        and get_executed_plan(route_questions()).count("ArrowEvalPython") == 1
    )
    expected = sorted(collect_tuples(route_questions()))
    for broadcast_limit in (tree.levels[-2].size, 0):
        settings({"spark.shelfmark.maxBroadcastVectors": str(broadcast_limit)})
        assert sorted(collect_tuples(route_questions())) == expected


def test_list_cache_loads_each_list_once_across_searches(spark, saved, monkeypatch):
    loaded_lists = []
    original_read_lists = VectorIndex.read_lists

    def spy_read_lists(index, lists, list_ids):
        loaded_lists.extend(collect_tuples(lists))
        return original_read_lists(index, lists, list_ids)

    def collect_hits(index, n_questions):
        return collect_tuples(
            index_search(
                make_table_df(spark, "questions", VALID_QUESTIONS[:n_questions]),
                index,
                n_probes=1,
                fill=False,
            )
        )

    expected = {
        n_questions: collect_hits(saved, n_questions) for n_questions in (1, 20)
    }
    monkeypatch.setattr(VectorIndex, "read_lists", spy_read_lists)
    with saved.keeping_lists() as cached_index:
        for n_questions in (1, 20, 1):
            assert_same_rows(
                collect_hits(cached_index, n_questions), expected[n_questions]
            )
    assert sorted(loaded_lists) == sorted(
        {(nearest_list_id(row["embedding"]),) for row in VALID_QUESTIONS[:20]}
    )


def test_save_replaces_index_without_affecting_open_readers(spark, chunks, saved):
    VectorIndex.learn(
        make_table_df(spark, "embedded_chunks", CORPUS.chunks[:20]), 10, WIDTH
    ).save(saved.folder)
    reloaded_index = VectorIndex.load(spark, saved.folder)
    assert (reloaded_index.entries.count(), reloaded_index.centres.count()) == (20, 2)
    assert (saved.entries.count(), saved.centres.count()) == (
        len(CORPUS.chunks),
        len(CENTROIDS.chunks),
    )


def test_add_restores_deleted_entry_but_rejects_stale_version_and_schema_mismatch(
    spark, saved
):
    entry_df = saved.entries.filter(col("id") == CORPUS.chunks[0]["id"])
    saved.update(entry_df.selectExpr("id", "bigint(NULL) AS list_id"))
    assert (
        VectorIndex.load(spark, saved.folder).entries.count() == len(CORPUS.chunks) - 1
    )
    saved.add(entry_df)
    assert VectorIndex.load(spark, saved.folder).save(saved.folder).n_saved == len(
        CORPUS.chunks
    )
    with pytest.raises(RuntimeError, match="has been replaced"):
        saved.add(entry_df)
    with pytest.raises(ValueError, match="holds no column"):
        VectorIndex.load(spark, saved.folder).add(entry_df.withColumn("path", lit(1)))


def test_load_raises_for_missing_index(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no index"):
        VectorIndex.load(spark, str(tmp_path))


def test_index_is_empty_without_valid_centroids(spark, chunks, tmp_path):
    invalid_centroids_df = make_table_df(
        spark, "list_centres", make_centroid_rows()[9:]
    )
    assert (
        VectorIndex.around(invalid_centroids_df, chunks, WIDTH)
        .save(str(tmp_path))
        .entries.count()
        == 0
    )


def test_refine_centroids_matches_lloyds_algorithm(spark, chunks, either_plan):
    refined_df = refine_centroids(
        chunks,
        make_table_df(spark, "list_centres", make_centroid_rows()),
        passes=2,
        width=WIDTH,
    )
    initial_centroids = sorted(
        (centroid["id"], centroid["embedding"]) for centroid in CENTROIDS.chunks
    )
    assert_same_rows(
        collect_tuples(refined_df.drop("centre")),
        naive.refine(CORPUS.units, initial_centroids, 2),
    )


def test_prune_applies_latest_change_and_is_idempotent(spark, saved):
    change_history = [
        ("dbfs:/a/0", False, 1),
        ("/a/0", True, 2),
        ("/a/b/1", True, 1),
        ("/a/b/1", False, 1),
        ("/gone", True, 1),
    ]
    changes_df = make_table_df(
        spark,
        "doc_changes",
        [
            {
                "change_id": n,
                "path": path,
                "deleted": is_deleted,
                "modification_time": at(time_offset),
            }
            for n, (path, is_deleted, time_offset) in enumerate(change_history)
        ]
        * 2,
    )
    expected = [
        (row["id"], nearest_list_id(row["embedding"]), row["path"] == "dbfs:/a/b/1")
        for row in CORPUS.chunks
        if row["path"] != "/a/0"
    ]
    pruned_once = prune(spark, saved.folder, changes_df)
    pruned_twice = prune(spark, saved.folder, changes_df)
    n_affected = sum(row["path"] in ("/a/0", "dbfs:/a/b/1") for row in CORPUS.chunks)
    assert (
        spark.read.parquet(f"{pruned_twice.version.folder}/updates").count()
        == n_affected
    )
    assert pruned_twice.save(saved.folder).n_saved == len(expected)
    for pruned_index in (
        pruned_once,
        pruned_twice,
        VectorIndex.load(spark, saved.folder),
    ):
        assert_same_rows(
            collect_tuples(pruned_index.entries.select("id", "list_id", "stale")),
            expected,
        )
        assert_same_rows(
            collect_tuples(pruned_index.centres), collect_tuples(saved.centres)
        )
