import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfmark.llm import near_dedup
from shelfmark.llm.components import connected_components
from shelfmark.llm.minhash import MinHash
from shelfmark.llm.near_dedup import drop_near_duplicates, find_near_copies
from shelfmark.llm.prefix_filter import rare_shingle_buckets
from shelfmark.llm.queries import near_copy_groups
from shelfmark.llm.queries_sql import NEAR_COPY_GROUPS
from tests.llm import naive
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import run_sql, collect_tuples


def make_near_duplicate_cluster(seed, size):
    """Generate texts that each differ from an earlier one by a few words, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_prose(seed, 100)]
    while len(texts) < size:
        words = rng.choice(texts).split()
        for i in rng.sample(range(100), rng.randint(1, 4)):
            words[i] = f"edit{rng.random()}"
        texts.append(" ".join(words))
    return rng.sample(texts, size)


def expected_clusters(texts, minhash):
    clusters = naive.find_near_duplicates(
        texts, minhash.shingle_words, minhash.threshold
    )
    return [
        (doc_id, size, canonical_id, doc_id == canonical_id)
        for doc_id, (size, canonical_id) in enumerate(clusters)
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_estimates_are_unbiased_and_match_spark(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    words = [f"w{i}" for i in range(30_100)]
    sketch = minhash.sketch(
        pa.array(
            " ".join(words[start : start + 200]) for start in range(0, 30_000, 100)
        )
    )
    signatures = np.array(sketch["signature"].to_pylist()).view(np.uint64)
    assert signatures.shape[1] * 64 == 256 * bits
    overlap_estimates = minhash.estimates(signatures[1:], signatures[:-1])
    assert overlap_estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert minhash.estimates(signatures[2:], signatures[:-2]).mean() == pytest.approx(
        0, abs=0.01
    )
    collision_prob = 1 / 3 + 2 / 3 / 2**bits
    assert overlap_estimates.std() < 1.15 * np.sqrt(
        collision_prob * (1 - collision_prob) / 256
    ) / (1 - 2.0**-bits)
    pair_df = spark.createDataFrame(
        [sketch["signature"].to_pylist()[:2]], "one array<long>, other array<long>"
    )
    assert pair_df.select(minhash.estimate(col("one"), col("other"))).first()[
        0
    ] == pytest.approx(overlap_estimates[0])


def test_clusters_and_edge_case_texts_match_brute_force(spark):
    words = generate_prose(9, 22).lower().split()
    # Sharing 17 of 20 shingles is exactly at the threshold; 16 of 19 is just below it.
    boundary_texts = [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[::-1][:21]),
        " ".join(words[::-1][:18]),
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one",
        "one two three",
        "É a",
        "é a",
        "x x x",
        "x x x x x",
        "x x",
    ]
    long_text = generate_prose(5, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_cluster(1, 70),
        *make_near_duplicate_cluster(2, 20),
        *boundary_texts,
        *short_texts,
        long_text,
        f"{long_text} more",
    ]
    minhash = MinHash(3, 0.85)
    clusters_df = find_near_copies(
        add_conflicting_columns(documents(spark, texts)), minhash, block_size=8
    )
    assert sorted(collect_tuples(clusters_df)) == expected_clusters(texts, minhash)


def test_tiles_find_all_edges_without_pivot_links(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup,
        "_pivot_links",
        lambda members, *_: members.select("node", "pivot").limit(0),
    )
    texts = make_near_duplicate_cluster(3, 60)
    assert sorted(
        collect_tuples(find_near_copies(documents(spark, texts), block_size=5))
    ) == expected_clusters(texts, MinHash())


def test_prefix_filter_covers_all_similar_pairs(spark):
    words = generate_prose(9, 22).split()
    texts = [
        *make_near_duplicate_cluster(4, 80),
        " ".join(words),
        " ".join(words[:19]),
        "a",
        "A",
        "",
    ]
    minhash = MinHash(3, 0.85)
    nodes_df = spark.createDataFrame(
        [(node, 0, text) for node, text in enumerate(texts)],
        ["node", "variant", "text"],
    )
    buckets = defaultdict(set)
    leading_buckets = defaultdict(set)
    for bucket, node, is_leading in collect_tuples(
        rare_shingle_buckets(nodes_df, minhash)
    ):
        buckets[node].add(bucket)
        if is_leading:
            leading_buckets[node].add(bucket)
    edges = np.argwhere(np.triu(minhash.links(pa.array(texts)), 1)).tolist()
    assert len(edges) > 20 and all(
        leading_buckets[src] & buckets[dst] or buckets[src] & leading_buckets[dst]
        for src, dst in edges
    )


def test_tiles_scale_linearly_on_templated_texts_without_losing_edges(
    spark, monkeypatch
):
    row_counts, original_tiles = [], near_dedup._tiles

    def spy_on_tiles(members):
        row_counts.append(original_tiles(members).count())
        return original_tiles(members)

    monkeypatch.setattr(near_dedup, "_tiles", spy_on_tiles)
    for n_texts in (120, 480):
        texts = [
            f"{generate_prose(0, 100)} {generate_prose(i + 1, 21)}"
            for i in range(n_texts)
        ]
        # Give a few texts a near duplicate that shares only some of their non-template words.
        texts += [
            " ".join([*text.split()[:110], generate_prose(-1000 - i, 8)])
            for i, text in enumerate(texts[-10:])
        ]
        expected = expected_clusters(texts, MinHash())
        assert sum(not is_canonical for *_, is_canonical in expected) == 10
        assert (
            sorted(
                collect_tuples(find_near_copies(documents(spark, texts), block_size=4))
            )
            == expected
        )
    assert row_counts[1] <= 4 * row_counts[0] and row_counts[1] < 10 * 480


def test_dedup_also_matches_earlier_document_versions(spark):
    text = generate_prose(1, 200)
    docs = documents(spark, [(1, text), (2, "what is left"), (3, "another rest")])
    earlier_docs = documents(
        spark, [(2, f"{text} what is left"), (3, generate_prose(2, 200))]
    )
    assert sort_rows(
        collect_tuples(
            drop_near_duplicates(docs, earlier=earlier_docs).select("doc_id")
        )
    ) == [(1,), (3,)]


def test_dedup_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = generate_prose(1, 300)
    other_text = generate_prose(2, 300)
    rows = [
        (-5, text),
        (-5, text),
        (None, text),
        (3, None),
        (4, None),
        (7, other_text),
        (7, f"{text} x"),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, *((100 + i, f"{text} {i}") for i in range(1500))])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(collect_tuples(deduped_df.select("doc_id", "text"))) == sort_rows(
        rows[1:5]
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = (row.values() for row in run_sql(data_dir, NEAR_COPY_GROUPS).to_pylist())
    assert sort_rows(collect_tuples(near_copy_groups(spark, data_dir))) == sort_rows(
        expected
    )


def test_connected_components_on_long_shuffled_chain(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (301, 300), (300, 301), (5, 5), (None, 7)],
        "a long, b long",
    )
    assert sorted(collect_tuples(connected_components(edges_df))) == [
        *((node, 0) for node in range(1, 200)),
        (301, 300),
    ]


def test_empty_input(spark):
    assert find_near_copies(documents(spark, [])).isEmpty()
