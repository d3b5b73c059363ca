import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm.crf import LinearChainCRF
from shelfmark.llm.line_features import LineBatch
from shelfmark.llm.quality import (
    PRIOR_MODEL,
    PRIOR_WEIGHTS,
    evaluate_quality,
    train_line_model,
)
from shelfmark.llm.queries import quality_verdicts
from shelfmark.sources.tables import load
from tests.llm import naive
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_dicts, get_executed_plan, table, collect_tuples


def enumerate_labellings(model, features):
    """Return all possible label sequences for one chain and their probabilities."""
    paths = np.array(list(product((0, 1), repeat=len(features))))
    weights = np.exp(
        paths @ (features @ model.weights)
        + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    return paths, weights / weights.sum()


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 3))
    offsets = np.array([0, 7, 7, 8, 12])
    chains = [
        enumerate_labellings(model, features[start:end])
        for start, end in [(0, 7), (7, 8), (8, 12)]
    ]
    expected_labels = [
        label for paths, probs in chains for label in paths[probs.argmax()]
    ]
    assert model.decode(features, offsets).tolist() == expected_labels
    marginals, transitions = model.expected_counts(features, offsets)
    assert marginals == pytest.approx(
        np.concatenate([probs @ paths for paths, probs in chains])
    )
    for prev_label, next_label in product((0, 1), repeat=2):
        expected_counts = (
            probs
            @ ((paths[:, :-1] == prev_label) & (paths[:, 1:] == next_label)).sum(axis=1)
            for paths, probs in chains
        )
        assert transitions[prev_label, next_label] == pytest.approx(
            sum(expected_counts)
        )


def test_training_learns_label_transitions():
    rng = np.random.default_rng(0)
    labels = np.repeat(rng.integers(0, 2, 200), 10)
    offsets = np.arange(0, 2001, 40)
    features = np.column_stack([np.ones(2000), labels + rng.normal(0, 0.7, 2000)])
    model = LinearChainCRF(np.zeros(2), np.zeros((2, 2))).refit(
        features, offsets, labels
    )
    assert (model.decode(features, offsets) == labels).mean() > (
        (features[:, 1] > 0.5) == labels
    ).mean() + 0.1


def test_edge_case_counts_match_brute_force(spark):
    passage = generate_prose(3, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        passage,
        passage,
        f"{passage}\n \n \n{passage}\n{passage} ",
        "<#*$%&|>!",
    ]
    rows = [
        *enumerate([*texts, generate_prose(4, 100_000, "ab", 9)]),
        (None, passage),
        (3, texts[3]),
    ]
    quality_df = evaluate_quality(add_conflicting_columns(documents(spark, rows)))
    assert sort_rows(row[:7] for row in collect_tuples(quality_df)) == sort_rows(
        (doc_id, *naive.compute_quality_counts(text)) for doc_id, text in rows
    )
    assert "Exchange" not in get_executed_plan(quality_df)


def test_content_share_determines_whether_document_is_kept(spark):
    menu = "\n".join(f"Home {n} | Shop | Cart {n} | Help | Login" for n in range(6))
    docs = documents(
        spark,
        [
            f"{menu}\n\n{generate_prose(1, 200, words_per_line=50)}",
            f"{menu}\n{generate_prose(2, 12)}",
        ],
    )
    actual = [
        (row["base_failed"], row["kept"], row["boilerplate_lines"])
        for row in collect_dicts(evaluate_quality(docs))
    ]
    assert actual == [
        (False, True, [0, 1, 2, 3, 4, 5]),
        (False, False, [0, 1, 2, 3, 4, 5]),
    ]


def test_quality_results_match_enumeration(spark):
    rng = random.Random(0)
    boilerplate = [
        "Home | Shop | Cart",
        "BUY NOW!!! FREE!!!",
        "12 345 6789",
        "go go go go",
        "Read on",
    ]
    line_pools = (
        [
            *boilerplate,
            *(generate_prose(9 * seed + n_words, n_words) for n_words in (2, 5, 9, 14)),
        ]
        for seed in range(60)
    )
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for pool in line_pools]
    expected = []
    for doc_id, text in enumerate(texts):
        features = LineBatch(pa.array([text])).features()
        paths, probs = enumerate_labellings(
            PRIOR_MODEL, np.column_stack([features[name] for name in PRIOR_WEIGHTS])
        )
        best_path = paths[probs.argmax()]
        line_lengths = [len("".join(line.split())) for line in text.split("\n")]
        content_share = best_path @ line_lengths / sum(line_lengths)
        base_failed = naive.compute_quality_counts(text)[-1]
        expected.append(
            (
                doc_id,
                base_failed,
                not base_failed and content_share >= 0.5,
                content_share,
                np.flatnonzero(best_path == 0).tolist(),
            )
        )
    quality_df = evaluate_quality(documents(spark, texts))
    assert (
        sorted(collect_tuples(quality_df.select("doc_id", *quality_df.columns[-4:])))
        == expected
    )
    assert {row[1:3] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_label_ties_resolve_to_content(spark):
    uniform_model = LinearChainCRF(np.zeros(len(PRIOR_WEIGHTS)), np.zeros((2, 2)))
    quality_df = evaluate_quality(
        documents(spark, [generate_prose(1, 40, words_per_line=8)]), uniform_model
    )
    assert collect_tuples(
        quality_df.select("kept", "content_share", "boilerplate_lines")
    ) == [(True, 1.0, [])]


def test_query_counts_match_brute_force(spark, data_dir):
    actual = collect_tuples(quality_verdicts(spark, data_dir))
    expected = (
        (row["doc_id"], *naive.compute_quality_counts(row["text"]))
        for row in table(data_dir, "documents")
    )
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert not any(row[6] and row[7] for row in actual)


def test_held_out_accuracy(spark, data_dir):
    docs = load(spark, data_dir, "documents")
    labels_df = load(spark, data_dir, "labels")
    quality_df = evaluate_quality(
        docs, train_line_model(docs, labels_df.filter("doc_id % 2 = 0"))
    ).filter("n_words > 0")
    held_out = collect_dicts(
        quality_df.join(
            labels_df.filter("doc_id % 2 = 1 AND quality IS NOT NULL"), "doc_id"
        )
    )
    assert sum(row["kept"] == row["quality"] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_invalid_labels_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                None,
                generate_prose(1, 50),
                (1, generate_prose(1, 50)),
                generate_prose(2, 50).upper(),
            ],
        )
    )
    labels_df = spark.createDataFrame(
        [(0, 1), (1, 1), (3, 0), (3, 1), (None, 0), (9, None)],
        "doc_id long, quality int",
    )
    assert np.isfinite(train_line_model(docs, labels_df).weights).all()
    assert train_line_model(docs, labels_df.filter("quality IS NULL")) is PRIOR_MODEL
    assert evaluate_quality(documents(spark, [])).isEmpty()
    assert collect_tuples(evaluate_quality(documents(spark, [None]))) == [
        (0, 0, 0, 0, 0, 0, True, False, 0.0, [])
    ]
