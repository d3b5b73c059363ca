import pytest
from pyspark.sql.functions import lit, replace

from shelfmark.llm.manifest import (
    PROOF_PATH_SCHEMA,
    build_manifest,
    inclusion_proofs,
    has_valid_proof,
    manifest_nodes,
    find_unlisted_documents,
    verify_documents,
    with_proofs,
)
from tests.llm import naive
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_dicts, get_executed_plan, collect_tuples

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
PROOF_COLUMNS = ("doc_id", "leaf", "subroot", "root", "siblings", "folded_root")

# Synthetic sources with sizes at and around powers of three. The last two sort differently in UTF-16.
SOURCE_SIZES = {
    None: 4,
    "": 1,
    "a": 2,
    "b": 3,
    "B": 9,
    "c": 10,
    "d": 28,
    "hot": 85,
    "é": 27,
    "￮": 1,
    "𝒜": 5,
}


def make_corpus():
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    texts = [*EDGE_CASE_TEXTS, "-", "1:a"]
    rows = [
        (
            n * 7919 % 1009 - 500,
            source,
            [None, "en", ""][n % 3],
            [n, None][n % 2],
            texts[n % len(texts)],
        )
        for n, source in enumerate(sources)
    ]
    duplicate_row = (2000, "a", "en", 1, "twice\nover")
    long_text = generate_prose(0, 90_000, "ab", 9)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (2000, "a", "en", 1, "other"),
        (None, "c", None, None, long_text),
    ]


def joined_lines(row):
    """Simulate data corruption by removing newlines from the row's text."""
    return *row[:4], row[4] and row[4].replace("\n", "")


def make_df(spark, rows):
    return add_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(3))


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("manifest") / "blocks")
    build_manifest(make_df(spark, make_corpus()), block_height=2).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.mark.parametrize(("fanout", "block_height"), [(3, 5), (2, 2)])
def test_digests_match_brute_force_for_any_block_size(
    spark, settings, fanout, block_height
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    manifest_df = build_manifest(make_df(spark, make_corpus()), fanout, block_height)
    result_df = verify_documents(
        manifest_df, make_df(spark, list(map(joined_lines, make_corpus())))
    )
    expected = [
        (*row, row[5] == row[3])
        for row in naive.compute_merkle_proofs(make_corpus(), joined_lines, fanout)
    ]
    assert sort_rows(
        collect_tuples(result_df.select(*PROOF_COLUMNS, "verified"))
    ) == sort_rows(expected)
    assert (
        max(len(ids) for (ids,) in collect_tuples(manifest_df.select("doc_ids")))
        <= fanout**block_height
    )


def test_saved_manifest_provides_inclusion_proof_for_each_leaf(manifest):
    expected = [
        row[:5] for row in naive.compute_merkle_proofs(make_corpus(), joined_lines)
    ]
    assert sort_rows(
        collect_tuples(inclusion_proofs(manifest).select(*PROOF_COLUMNS[:5]))
    ) == sort_rows(expected)


def test_new_version_copies_one_path_and_shares_all_other_nodes(spark, manifest):
    shared_nodes = dict(collect_tuples(manifest_nodes(manifest)))

    def collect_leaves(digest, copied_nodes):
        children = copied_nodes.get(digest) or shared_nodes.get(digest)
        return (
            [leaf for child in children for leaf in collect_leaves(child, copied_nodes)]
            if children
            else [digest]
        )

    versions = collect_dicts(
        verify_documents(
            manifest, make_df(spark, list(map(joined_lines, make_corpus())))
        )
    )
    original_leaves = collect_leaves(versions[0]["root"], {})
    assert sorted(original_leaves) == sorted(map(naive.merkle_leaf, make_corpus()))
    assert 0 < sum(version["verified"] for version in versions) < len(versions)
    for version in versions:
        copied_nodes = {node["digest"]: node["children"] for node in version["copied"]}
        leaf_pairs = zip(
            original_leaves,
            collect_leaves(version["folded_root"], copied_nodes),
            strict=True,
        )
        expected_changes = (
            [] if version["verified"] else [(version["leaf"], version["new_leaf"])]
        )
        assert [(old, new) for old, new in leaf_pairs if old != new] == expected_changes
        assert (
            len(copied_nodes) == len(expected_changes) * len(version["path"])
            and not copied_nodes.keys() & shared_nodes.keys()
        )


def test_reports_missing_moved_and_added_documents(spark, manifest):
    missing, moved, *unchanged = make_corpus()
    docs_df = make_df(
        spark,
        [
            (moved[0], "elsewhere", *moved[2:]),
            *unchanged,
            (5000, "a", None, None, "new"),
        ],
    )
    failed_df = (
        verify_documents(manifest, docs_df)
        .filter("NOT verified")
        .selectExpr("doc_id", "folded_root IS NULL")
    )
    assert sort_rows(collect_tuples(failed_df)) == sort_rows(
        [(missing[0], True), (moved[0], False)]
    )
    assert [
        row[0] for row in collect_tuples(find_unlisted_documents(manifest, docs_df))
    ] == [5000]


def test_release_subset_can_be_verified_against_root_without_manifest(spark, manifest):
    root = next(naive.compute_merkle_proofs(make_corpus(), joined_lines))[3]
    subset = [*make_corpus()[:40], *make_corpus()[-4:]]
    docs_df = make_df(spark, [*subset, (5000, "a", None, None, "new")]).withColumn(
        "proof", lit("stale")
    )
    with_proofs_df = with_proofs(manifest, docs_df)
    assert with_proofs_df.columns == docs_df.columns
    received_df = spark.createDataFrame(with_proofs_df.toArrow())
    result_df = received_df.select(
        "doc_id", has_valid_proof(root), has_valid_proof("0" * 64)
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        [*((row[0], True, False) for row in subset), (5000, False, False)]
    )
    assert "Exchange" not in get_executed_plan(result_df)
    valid_df = received_df.withColumn("text", replace("text", lit("\n"))).filter(
        has_valid_proof(root)
    )
    assert sort_rows(collect_tuples(valid_df.select("doc_id"))) == sort_rows(
        row[:1] for row in subset if joined_lines(row) == row
    )


def test_rejects_forged_proof_paths(spark):
    # The forgeries are synthetic. The text of the only genuine document is the forged document's leaf hash.
    forged_row = (2, None, None, None, "forged")
    genuine_row = (1, None, None, None, naive.merkle_leaf(forged_row))
    leaf = naive.merkle_leaf(genuine_row)
    second_preimage_path = [(["1:1---64:", genuine_row[4]], 1), ([leaf], 0)]
    assert naive.sha256(*second_preimage_path[0][0]) == leaf
    paths = [
        second_preimage_path,
        *([([leaf], pos)] for pos in (0, 1, -1, None)),
        [([None], 0)],
        [(None, 0)],
        [None],
        [],
        None,
    ]
    rows = [(*genuine_row, [([leaf], 0)]), *((*forged_row, path) for path in paths)]
    result_df = spark.createDataFrame(
        rows, f"{SCHEMA}, proof {PROOF_PATH_SCHEMA}"
    ).select(has_valid_proof(naive.sha256(leaf)))
    assert [is_valid for (is_valid,) in result_df.collect()] == [True] + [False] * len(
        paths
    )


def test_single_leaf_is_its_own_root(spark):
    row = (None,) * 5
    docs_df = make_df(spark, [row])
    leaf = naive.sha256("-----")
    result_df = verify_documents(build_manifest(docs_df), docs_df).select(
        *PROOF_COLUMNS, "verified"
    )
    assert collect_tuples(result_df) == [(None, leaf, leaf, leaf, [], leaf, True)]


def test_empty_input(spark):
    assert verify_documents(
        build_manifest(make_df(spark, [])), make_df(spark, [])
    ).isEmpty()
