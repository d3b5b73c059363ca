import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.bin_completion import (
    best_fit_decreasing,
    lower_bound,
    solve_bin_packing,
)
from shelfmark.llm.packing import tokenize_and_split, assemble_sequences, pack_pieces
from shelfmark.llm.pretokens import load_tokenizer, resolve_tokenizer_path
from shelfmark.llm.queries import (
    TOKENIZER_FILENAME,
    packed_sequences,
    tokenize_with_defaults,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_dicts, table


def min_bin_count(sizes, capacity):
    @cache
    def search(item_index, residuals):
        if item_index == len(sizes):
            return len(residuals)
        size = sizes[item_index]
        next_states = [
            (*residuals[:i], residual - size, *residuals[i + 1 :])
            for i, residual in enumerate(residuals)
            if residual >= size
        ]
        return min(
            search(item_index + 1, tuple(sorted(state)))
            for state in [*next_states, (*residuals, capacity - size)]
        )

    return search(0, ())


def expected_pieces(rows, capacity):
    encode = load_tokenizer(resolve_tokenizer_path(TOKENIZER_FILENAME)).encode
    for doc_id, text in rows:
        token_ids = np.array(
            [*encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, piece_index, start, len(
                token_ids[start : start + capacity]
            ), token_ids[start : start + capacity].tobytes()


def group_into_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece["length"] for piece in sequence), initial=0)
        assert [piece["offset"] for piece in sequence] == offsets and total <= capacity
    return sequences


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=9)
    | st.lists(st.integers(6, 15), min_size=7, max_size=10)
)
def test_solver_is_optimal_with_high_step_limit(sizes):
    bins = solve_bin_packing(sizes, 30, 10**6)
    assert_valid_packing(bins, sizes, 30)
    assert lower_bound(sizes, 30) <= len(bins) == min_bin_count(sizes, 30)


def test_solver_uses_fewer_bins_than_best_fit_decreasing():
    sizes = [5, 4, 4, 3, 2, 2]
    assert (
        len(best_fit_decreasing(sizes, 10)),
        len(solve_bin_packing(sizes, 10, 1000)),
    ) == (3, 2)
    sizes = random.Random(0).choices(range(600, 1900), k=3000)
    assert len(solve_bin_packing(sizes, 4096, 60_000)) < len(
        best_fit_decreasing(sizes, 4096)
    )


@pytest.mark.parametrize("max_steps", [0, 1, 17, 400])
def test_solver_packs_all_items_when_step_limit_is_reached(max_steps):
    sizes = random.Random(max_steps).choices(range(20, 50), k=200)
    bins = solve_bin_packing(sizes, 100, max_steps)
    assert_valid_packing(bins, sizes, 100)
    assert len(bins) <= len(best_fit_decreasing(sizes, 100))


@pytest.mark.parametrize("keep_order", [False, True])
def test_edge_case_rows_round_trip_through_packing(spark, keep_order):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        "a " * 63,
        "a " * 64,
        *(generate_prose(seed, seed % 25) for seed in range(80)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, texts[5]), (5, "same id")]
    pieces_df = tokenize_and_split(
        add_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        end_id=1,
        capacity=64,
    )
    packed_df = pack_pieces(pieces_df, 64, keep_order, group_size=200)
    packed_pieces = collect_dicts(packed_df)
    assert sort_rows(list(piece.values())[:5] for piece in packed_pieces) == sort_rows(
        expected_pieces(rows, 64)
    )
    tokens_by_sequence = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert tokens_by_sequence == {
        sequence_id: b"".join(piece["ids"] for piece in sequence)
        for sequence_id, sequence in group_into_sequences(packed_pieces, 64).items()
    }


def test_merges_partially_filled_sequences_across_groups(spark):
    lengths = random.Random(0).choices(range(1, 200), k=600)
    pieces_df = spark.createDataFrame(
        [(i, length, i) for i, length in enumerate(lengths)],
        "id long, length long, position long",
    )
    packed_pieces = collect_dicts(pack_pieces(pieces_df, 1000, group_size=50))
    assert sorted((piece["id"], piece["length"]) for piece in packed_pieces) == list(
        enumerate(lengths)
    )
    assert (
        len(group_into_sequences(packed_pieces, 1000)) <= lower_bound(lengths, 1000) + 1
    )


def test_keep_order_packs_only_nearby_documents_together(spark):
    docs = documents(spark, [generate_prose(seed, 5) for seed in range(300)])
    packed_df = pack_pieces(
        tokenize_and_split(docs, resolve_tokenizer_path(TOKENIZER_FILENAME), 1, 64),
        64,
        keep_order=True,
        group_size=20,
    )
    assert all(
        np.ptp([piece["doc_id"] for piece in sequence]) < 20
        for sequence in group_into_sequences(collect_dicts(packed_df), 64).values()
    )


def test_query_preserves_all_tokens_with_near_optimal_packing(spark, data_dir):
    packed_pieces = collect_dicts(packed_sequences(spark, data_dir))
    expected = expected_pieces(
        ((row["doc_id"], row["text"]) for row in table(data_dir, "documents")), 4096
    )
    assert sort_rows(list(piece.values())[:5] for piece in packed_pieces) == sort_rows(
        (*row, zlib.crc32(token_bytes)) for *row, token_bytes in expected
    )
    assert (
        len(group_into_sequences(packed_pieces, 4096))
        <= 1.001 * lower_bound([piece["length"] for piece in packed_pieces], 4096) + 1
    )


def test_empty_input(spark):
    assert pack_pieces(tokenize_with_defaults(documents(spark, []))).isEmpty()
