"""Test that jobs return complete results under data skew (one key holds a third of the rows) and task failures."""

import math
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfmark.operators import clustering, events, tiling
from shelfmark.operators.catalog import build_path_catalog
from shelfmark.operators.index import VectorIndex
from shelfmark.operators.similarity import nearest
from shelfmark.plans.build import (
    BuildTables,
    IndexReport,
    BuildConfig,
    build_from_markdown,
)
from shelfmark.session import SizeLimits, get_shared_folder, apply_tuning_defaults
from tests.support import at, call, make_table_df, get_executed_plan, collect_tuples


@pytest.fixture
def small_partitions(settings, tiny_limits):
    """Lower the AQE thresholds for coalescing small partitions and splitting skewed ones."""
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def test_path_catalog_uses_skew_join_for_hot_file_name(spark, small_partitions):
    file_name_expr = "if(id % 3 = 0, 'index.pdf', id || '.pdf')"
    catalog_df = build_path_catalog(
        spark.range(0, 30_000, 1, 8).selectExpr(
            f"md5(string(id)) || '/' || {file_name_expr} AS path"
        )
    )
    assert (
        sorted(row[-1] for row in collect_tuples(catalog_df))
        == [1] * 20_000 + [10_000] * 10_000
    )
    assert "skew=true" in get_executed_plan(catalog_df)


def test_builds_trace_spans_across_segments_of_long_response(spark, monkeypatch):
    # Every seventh synthetic event completes a call. The data includes null seq and request_id values.
    event_types = ["response.output_text.delta"] * 6 + ["response.output_item.done"]
    rows = [
        {
            "event_id": n,
            "request_id": request_id,
            "seq": n or None,
            "emitted_at": at(n),
            "event_type": event_types[n % 7],
        }
        for request_id in (1, None)
        for n in range(40)
    ]
    events_df = make_table_df(
        spark, "agent_events", [row | {"item": call("{}")} for row in rows] * 2
    )
    monkeypatch.setattr(events, "EVENTS_PER_STRETCH", 3)
    spans_df = events.build_trace_spans(
        make_table_df(spark, "agent_requests", []), events_df
    )
    assert set(
        collect_tuples(
            spans_df.select("request_id", "span_no", "status", "started_at", "ended_at")
        )
    ) == {
        (
            request_id,
            n,
            "ok" if n < 5 else "open",
            at(7 * n - 1) if n else None,
            at(min(7 * n + 6, 39)),
        )
        for request_id in (1, None)
        for n in range(6)
    }


def test_skewed_ivf_list_is_written_by_multiple_tasks(
    spark, small_partitions, tmp_path
):
    centroids_df = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [0.0, 1.0])], "list_id bigint, centre array<float>"
    )
    chunks_df = spark.range(0, 6000, 1, 8).selectExpr(
        "id", "array(float(id), 9F) AS embedding"
    )
    index = VectorIndex.around(centroids_df, chunks_df, width=2).save(str(tmp_path))
    assert index.entries.count() == 6000
    assert len(list(tmp_path.glob("**/shelf=0/*.parquet"))) > 1


def test_tile_size_is_bounded_when_both_sides_are_skewed(
    spark, tiny_limits, monkeypatch
):
    max_vectors = 2 * SizeLimits.of(spark).task_vectors
    original_cls = tiling.Queries

    class BoundedQueries(original_cls):
        def best_matches(self, candidates):
            if max(len(self.rows), len(candidates.ids)) > max_vectors:
                raise MemoryError("the tile is too large")
            return original_cls.best_matches(self, candidates)

    monkeypatch.setattr(tiling, "Queries", BoundedQueries)
    vectors_df = spark.range(600).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 50) AS list_id",
        "array(float(cos(id)), float(sin(id))) AS embedding",
    )
    hits_df = nearest(
        vectors_df.selectExpr("id AS query_id", "embedding", "array(list_id) AS lists"),
        vectors_df,
    )
    assert sorted(collect_tuples(hits_df.select("query_id", "id"))) == [
        (n, n) for n in range(600)
    ]


def test_repeated_queries_are_deduplicated_before_search(
    spark, tiny_limits, checkpointed_plans
):
    vectors_df = spark.range(300).selectExpr(
        "id", "array(float(id % 3), 1F) AS embedding"
    )
    hits_df = nearest(
        vectors_df.selectExpr("id AS query_id", "embedding", "2 AS k"), vectors_df
    )
    assert sorted(collect_tuples(hits_df.drop("score"))) == [
        (n, 1 + i, n % 3 + 3 * i) for n in range(300) for i in range(2)
    ]
    assert "FlatMapCoGroupsInArrow" not in "".join(checkpointed_plans)


def test_cell_size_is_bounded_with_many_near_duplicate_vectors(
    spark, settings, monkeypatch
):
    settings({"spark.shelfmark.maxTaskVectors": "400"})
    original_kmeans = clustering.spherical_kmeans

    def bounded_kmeans(unit_vectors, weights, k):
        if len(unit_vectors) > 500:
            raise MemoryError("the cell is too large")
        return original_kmeans(unit_vectors, weights, k)

    monkeypatch.setattr(clustering, "spherical_kmeans", bounded_kmeans)
    vectors = [
        [float(n + 1), 0.0] if n % 3 == 0 else [math.cos(n), math.sin(n)]
        for n in range(3000)
    ]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    ivf_lists = clustering.train_ivf_lists(vectors_df, 10, width=2)
    assert sorted(collect_tuples(ivf_lists.centres.select("list_id"))) == [
        (n,) for n in range(300)
    ]
    assert (
        ivf_lists.assign(vectors_df).count()
        == ivf_lists.centres.agg(F.sum("n_vectors")).first()[0]
        == 3000
    )


def test_clustering_is_distributed_even_for_small_corpus(spark, monkeypatch):
    original_kmeans = clustering.spherical_kmeans

    def bounded_kmeans(unit_vectors, weights, k):
        if len(unit_vectors) > 700:
            raise MemoryError("one task holds most of the corpus")
        return original_kmeans(unit_vectors, weights, k)

    monkeypatch.setattr(clustering, "spherical_kmeans", bounded_kmeans)
    vectors_df = spark.range(1000).selectExpr(
        "array(float(cos(id)), float(sin(id))) AS embedding"
    )
    assert (
        clustering.train_ivf_lists(vectors_df, 10, width=2)
        .centres.agg(F.sum("n_vectors"))
        .first()[0]
        == 1000
    )


def test_build_counts_and_stores_each_chunk_once_despite_task_retries(
    spark, settings, database, tmp_path
):
    calls = []

    def flaky_embedder(texts):
        calls.append(texts)
        if (
            len(calls) == 2
            and TaskContext.get()
            and TaskContext.get().attemptNumber() == 0
        ):
            raise ConnectionError("the machine went away")
        return [[1.0, float(text) if text.isdigit() else -1.0] for text in texts]

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    documents_df = spark.range(0, 60, 1, 3).selectExpr(
        "string(id) AS path", "string(id) AS clean_markdown_text"
    )
    tables = BuildTables.in_database(database)
    config = BuildConfig(embedder=flaky_embedder)
    assert build_from_markdown(
        spark, documents_df, tables, str(tmp_path), config
    ) == IndexReport(60, 60, 2, 6)
    stored_df = VectorIndex.load(spark, str(tmp_path)).entries.selectExpr("int(chunk)")
    assert sorted(collect_tuples(stored_df)) == [(n,) for n in range(60)]


def test_shared_folder_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=yarn_context, conf={}))


def test_tuning_defaults_do_not_override_user_config(spark, settings):
    settings({"spark.sql.parquet.columnarReaderBatchSize": "7"})
    assert (
        apply_tuning_defaults(spark).conf.get(
            "spark.sql.parquet.columnarReaderBatchSize"
        )
        == "7"
    )


def test_ivf_list_is_not_replicated_per_query_batch(spark, tiny_limits, monkeypatch):
    n_candidates_loaded = spark.sparkContext.accumulator(0)
    original_cls = tiling.Candidates

    class CountingCandidates(original_cls):
        def __init__(self, rows, width):
            n_candidates_loaded.add(len(rows))
            original_cls.__init__(self, rows, width)

    monkeypatch.setattr(tiling, "Candidates", CountingCandidates)
    vectors_df = spark.range(300).selectExpr(
        "id", "0L AS list_id", "array(float(cos(id)), float(sin(id))) AS embedding"
    )
    hits_df = nearest(
        vectors_df.selectExpr("id AS query_id", "embedding", "array(list_id) AS lists"),
        vectors_df,
    )
    assert sorted(collect_tuples(hits_df.select("query_id", "id"))) == [
        (n, n) for n in range(300)
    ]
    assert n_candidates_loaded.value == 300
