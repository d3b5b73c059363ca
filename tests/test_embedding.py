"""Tests for embedders, batching, resumable embedding and vector validation."""

import math

import numpy as np
import pytest

from shelfmark.models.hashing import TOKEN_PATTERN, HashingEmbedder
from shelfmark.models.hosted import RequestRefused
from shelfmark.models.latent import LatentEmbedder
from shelfmark.operators.embedding import embed, with_unit_vectors
from shelfmark.operators.packing import packed
from shelfmark.plans.embed import embed_table, fit_embedder, resume_embedding
from shelfmark.plans.screening import screen_vectors
from tests import naive
from tests.support import close, make_table_df, get_executed_plan, collect_tuples


def numbers(spark, n_rows):
    return spark.range(0, n_rows, 1, 2).selectExpr("id", "string(id) AS chunk")


def test_token_pattern_matches_exactly_unicode_letters_and_numbers():
    all_code_points = " ".join(map(chr, range(0x110000))).lower()
    assert TOKEN_PATTERN.findall(all_code_points) == naive.tokens(all_code_points)


def test_hashing_counts_tokens_per_bucket_in_python_and_jvm(spark):
    texts = [
        "Pump, pump; PUMP valve",
        "",
        "?!",
        "naïve 𝒜 m²",
        "ΟΔΟΣ ΟΔΟΣ.Α Σ İx\xa0a\x1fb",
        "long-" * 30,
    ]
    expected = [naive.hash_embed(text) for text in texts]
    np.testing.assert_array_equal(HashingEmbedder()(texts), expected)
    chunks_df = spark.createDataFrame(
        [(text,) for text in [*texts, None]], "chunk string"
    )
    assert collect_tuples(embed(chunks_df).select("embedding")) == [
        *((vector.tolist(),) for vector in expected),
        (None,),
    ]
    low_dim_embedder = HashingEmbedder(3)
    assert [
        row[1] for row in collect_tuples(embed(chunks_df, embedder=low_dim_embedder))
    ][:-1] == low_dim_embedder(texts).tolist()
    plan = get_executed_plan(embed(chunks_df).filter("embedding[0] > 0"))
    assert "Python" not in plan and "Exchange" not in plan and plan.count("md5(") == 1


@pytest.mark.parametrize(
    "texts",
    [["Pump, pump valve", None, "", "?!", "naïve 𝒜 m²", "long-" * 3000], [None], [""]],
)
def test_packing_from_hash_buckets_matches_packing_from_arrays(spark, texts):
    chunks_df = spark.createDataFrame(zip(texts), "chunk string").coalesce(1)
    model = HashingEmbedder(11)
    expected_df = embed(chunks_df, embedder=model).withColumn(
        "embedding", packed("embedding", 11)
    )
    assert collect_tuples(
        embed(chunks_df, embedder=model, form="packed")
    ) == collect_tuples(expected_df)


def test_embeddings_stay_aligned_with_input_rows(spark):
    def embed_lengths(texts):
        assert 1 <= len(texts) <= 2 and None not in texts
        return [[len(text)] for text in texts]

    texts = [None, "a", None, "bbb", "", "cc", "dddd", None]
    chunks_df = spark.createDataFrame([(text,) for text in texts], "chunk string")
    for input_df in (chunks_df, chunks_df.coalesce(1)):
        embedded_df = embed(input_df, embedder=embed_lengths, batch_size=2)
        assert collect_tuples(embedded_df) == [
            (text, None if text is None else [len(text)]) for text in texts
        ]


def test_filtering_on_embedding_does_not_reevaluate_udf(spark):
    embedded_df = embed(numbers(spark, 5), embedder=lambda texts: [[1.0]] * len(texts))
    assert (
        get_executed_plan(embedded_df.filter("embedding[0] > 0")).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("model", "complaint"),
    [
        (lambda texts: [[1.0]] * (len(texts) + 1), "6 vectors for 5 texts"),
        (
            lambda texts: [[1.0] * (1 + int(text) % 2) for text in texts],
            "uneven widths",
        ),
        (
            lambda texts: [[1.0] * (1 + int(text) // 5) for text in texts],
            "uneven widths",
        ),
    ],
    ids=["count", "width within a call", "width across tasks"],
)
def test_invalid_model_output_raises_and_preserves_existing_rows(
    spark, database, model, complaint
):
    table = f"{database}.vectors"
    embed_table(spark, numbers(spark, 1), table, lambda texts: [[7.0]])
    with pytest.raises(Exception, match=complaint):
        embed_table(
            spark, numbers(spark, 10).selectExpr("*", "true AS new"), table, model
        )
    assert collect_tuples(spark.table(table)) == [(0, "0", [7.0])]


def test_resume_rejects_dimension_mismatch(spark, database):
    chunks_df = numbers(spark, 10)
    table = f"{database}.vectors"
    resume_embedding(
        spark, chunks_df, table, HashingEmbedder(2), n_slices=2, stop_after=1
    )
    with pytest.raises(ValueError, match="uneven widths"):
        resume_embedding(spark, chunks_df, table, HashingEmbedder(3), n_slices=1)
    assert (
        collect_tuples(spark.table(table).selectExpr("size(embedding)")) == [(2,)] * 5
    )


def test_report_counts_chunks_and_model_calls(spark, database):
    for embedder, n_calls in ((lambda texts: HashingEmbedder()(texts), 6), (None, 0)):
        report = embed_table(spark, numbers(spark, 62), f"{database}.vectors", embedder)
        assert (report.n_done, report.n_total, report.n_calls, report.width) == (
            62,
            62,
            n_calls,
            1024,
        )


def test_resume_after_failure_skips_already_embedded_chunks(spark, database):
    def make_embedder(allowed_ids):
        def embed_batch(texts):
            if not all(int(text) in allowed_ids for text in texts):
                raise ConnectionError("out of quota")
            return [[int(text)] for text in texts]

        return embed_batch

    chunks_df = numbers(spark, 40)
    table = f"{database}.vectors"
    with pytest.raises(Exception, match="out of quota"):
        resume_embedding(spark, chunks_df, table, make_embedder(range(25)), n_slices=4)
    report = resume_embedding(
        spark, chunks_df, table, make_embedder(range(20, 40)), n_slices=2
    )
    assert (report.n_done, report.n_total, report.width) == (40, 40, 1)
    assert resume_embedding(spark, chunks_df, table, make_embedder(())).n_calls == 0
    assert sorted(collect_tuples(spark.table(table))) == [
        (n, str(n), [n], 1 + n // 20) for n in range(40)
    ]


@pytest.mark.parametrize("ids", [f"{2**60}L + id", f"-{2**60}L - id", "xxhash64(id)"])
def test_ids_exceeding_double_precision_are_embedded_exactly_once(spark, database, ids):
    chunks_df = numbers(spark, 40).selectExpr(f"{ids} AS id", "chunk")
    table = f"{database}.vectors"
    assert (
        0
        < resume_embedding(spark, chunks_df, table, n_slices=2, stop_after=1).n_done
        < 40
    )
    resume_embedding(spark, chunks_df, table, n_slices=2)
    assert sorted(collect_tuples(spark.table(table).select("id", "chunk"))) == sorted(
        collect_tuples(chunks_df)
    )


def test_full_run_raises_when_a_chunk_is_skipped(spark, database):
    chunks_df = numbers(spark, 10).selectExpr("nullif(id, 3) AS id", "chunk")
    with pytest.raises(RuntimeError, match="9 of 10"):
        resume_embedding(spark, chunks_df, f"{database}.vectors", n_slices=2)


def test_rejected_text_is_quarantined_without_failing_its_batch(spark, database):
    def embed_or_reject(texts):
        if "7" in texts:
            raise RequestRefused("made up")
        return [[int(text)] for text in texts]

    table = f"{database}.vectors"
    quarantine_table = f"{database}.refused"
    report = resume_embedding(
        spark,
        numbers(spark, 20),
        table,
        embed_or_reject,
        n_slices=1,
        quarantine_table=quarantine_table,
    )
    assert (report.n_done, report.n_refused) == (20, 1)
    assert dict(collect_tuples(spark.table(table).select("id", "embedding"))) == {
        n: [n] for n in range(20)
    } | {7: None}
    assert collect_tuples(spark.table(quarantine_table).select("id", "problem")) == [
        (7, "refused by the embedder")
    ]
    assert (
        resume_embedding(spark, numbers(spark, 20), table, embed_or_reject).n_calls == 0
    )


def test_latent_embedder_gives_cooccurring_words_similar_vectors(spark, tmp_path):
    topics = [
        "pump valve pressure seal",
        "battery voltage charger cell",
        "lens focus aperture shutter",
    ]
    texts = [
        " ".join(words[:n] + words[n + 1 :])
        for words in map(str.split, topics)
        for n in range(4)
    ]
    chunks_df = spark.createDataFrame(
        [(text,) for text in [*texts, "loner", ""]], "chunk string"
    )
    embedder = fit_embedder(spark, chunks_df, str(tmp_path / "model"), width=3)
    pump, pump_uppercase, valve, lens, isolated, unknown = embedder(
        ["pump", "PUMP!", "valve", "lens", "loner", "zebra"]
    )
    assert pump @ valve > 0.9 and abs(pump @ lens) < 0.1
    assert (
        np.allclose(pump, pump_uppercase)
        and np.isclose(np.linalg.norm(isolated), 1)
        and not unknown.any()
    )
    assert np.array_equal(
        LatentEmbedder.load(spark, str(tmp_path / "model"))(texts), embedder(texts)
    )


def test_vector_validation_and_normalization(spark, database):
    vectors_by_status = {
        "missing": None,
        "wrong_width": [],
        "not_finite": [1.0, math.nan],
        "zero": [0.0, -0.0],
        "ok": [0.0, -2.0],
    }
    chunks_df = make_table_df(
        spark,
        "embedded_chunks",
        [
            {"id": n, "path": status, "embedding": vector}
            for n, (status, vector) in enumerate(vectors_by_status.items())
        ],
    )
    validation_df = screen_vectors(spark, chunks_df, f"{database}.retry", width=2)
    assert collect_tuples(validation_df.select("status", "width")) == list(
        zip(vectors_by_status, [0, 0, 2, 2, 2])
    )
    assert sorted(collect_tuples(spark.table(f"{database}.retry").select("id"))) == [
        (0,),
        (1,),
        (2,),
    ]
    normalized = collect_tuples(with_unit_vectors(chunks_df).select("norm", "unit"))
    assert close(
        normalized, [(None, None), (0, []), (None, None), (0, [0, 0]), (2, [0, -1])]
    )
