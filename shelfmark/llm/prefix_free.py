"""Suffix array construction for repetitive texts using prefix-free parsing (Boucher et al., 2019).

A trigger is a short window whose rolling hash is below a threshold. Each phrase spans from one trigger
through the next, so no phrase suffix longer than a trigger is a proper prefix of another. Text suffixes are
therefore ordered by their leading phrase suffix, with ties broken by the sequence of phrases that follows.
The first order comes from the dictionary's suffix array and the second from the parse's. Bytes are compared
only within the dictionary, where repeated phrases are deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfmark.llm.arrays import flatten_bytes, lengths_to_offsets, concat_ranges

TRIGGER_BYTES = 6
MEAN_PHRASE_BYTES = 16
HASH_BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Vectorized Karp-Rabin hash of every window, using prefix sums modulo 2**64. The high bits are well mixed."""

    def __init__(self, width: int):
        self._width = width
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        if len(data) > len(self._powers):
            bases = (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
            self._powers, self._inverses = (
                np.full(2 * len(data), base, np.uint64).cumprod() for base in bases
            )
            self._powers *= np.uint64(HASH_BASE)
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        n_windows = max(0, len(data) - self._width + 1)
        return (prefix_sums[self._width :] - prefix_sums[:n_windows]) * self._inverses[
            :n_windows
        ]


def suffix_array(
    data: np.ndarray, offsets: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the start offsets of all suffixes of at least ``min_length`` bytes, in lexicographic order.

    ``offsets`` splits ``data`` into texts, and suffixes stop at text boundaries. Equal suffixes are adjacent.
    """
    starts, ends, text_indices = _parse(data, offsets)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[concat_ranges(starts, ends - starts)]),
    ]
    phrases = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    parse, (dictionary, dictionary_offsets) = phrases.indices.to_numpy(), flatten_bytes(
        phrases.dictionary
    )

    # Each phrase in the parse covers the suffixes that start within it, up to the start of the next phrase.
    n_suffixes = (
        np.minimum(
            np.append(starts[1:], len(data)), offsets[text_indices + 1] - min_length + 1
        )
        - starts
    ).clip(0)
    n_entry_suffixes = np.ones(len(dictionary_offsets) - 1, np.int64)
    np.maximum.at(n_entry_suffixes, parse, n_suffixes)
    dictionary_ranks = _rank_byte_strings(
        dictionary,
        concat_ranges(dictionary_offsets[:-1], n_entry_suffixes),
        np.repeat(dictionary_offsets[1:], n_entry_suffixes),
    )
    phrase_rank_offsets = lengths_to_offsets(n_entry_suffixes)[parse]

    parse_ends = np.searchsorted(text_indices, text_indices, side="right")
    parse_ranks = _rank_symbol_suffixes(
        dictionary_ranks[phrase_rank_offsets], parse_ends
    )
    next_ranks = np.where(
        np.arange(len(parse)) + 1 < parse_ends, np.roll(parse_ranks, -1) + 1, 0
    )

    sort_keys = dictionary_ranks[concat_ranges(phrase_rank_offsets, n_suffixes)] * (
        len(parse) + 1
    ) + np.repeat(next_ranks, n_suffixes)
    return concat_ranges(starts, n_suffixes)[np.argsort(sort_keys)]


def _parse(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each phrase's start offset, end offset and text index. Text boundaries also delimit phrases."""
    triggers = np.flatnonzero(
        RollingHash(TRIGGER_BYTES)(data) < np.uint64((1 << 64) // MEAN_PHRASE_BYTES)
    )
    triggers = triggers[
        triggers + TRIGGER_BYTES
        <= offsets[np.searchsorted(offsets, triggers, side="right")]
    ]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[triggers] = is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    return (
        starts,
        np.minimum(
            np.append(starts[1:], len(data)) + TRIGGER_BYTES, offsets[text_indices + 1]
        ),
        text_indices,
    )


def _rank_byte_strings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Rank byte strings, seven bytes at a time. Each key's eighth byte holds the remaining length, capped at 8."""
    words = np.ndarray(
        len(data) + 1, ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    ).astype(np.uint64)
    masks = np.array(
        [(1 << 64) - (1 << 8 * (8 - min(n_bytes, 7))) for n_bytes in range(9)],
        np.uint64,
    )

    def read_keys(indices: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        positions = starts[indices] + 7 * depth
        n_remaining = np.minimum(ends[indices] - positions, 8)
        return (
            words[positions] & masks[n_remaining] | n_remaining.astype(np.uint64),
            n_remaining == 8,
        )

    return _compute_ranks(len(starts), read_keys)


def _rank_symbol_suffixes(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank all suffixes of sequences of non-negative integers."""

    def read_keys(indices: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        has_more = indices + depth + 1 < ends[indices]
        return 2 * symbols[indices + depth] + has_more, has_more

    return _compute_ranks(len(symbols), read_keys)


def _compute_ranks(
    n_strings: int,
    read_keys: Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Compute the inverse suffix array: for each string, the number of strictly smaller strings.

    ``read_keys(indices, depth)`` returns the strings' next sort keys and whether more keys follow.
    Only tied strings are read at the next depth.
    """
    ranks = np.zeros(n_strings, np.int64)
    tied = np.arange(n_strings)
    depth = 0
    while len(tied):
        keys, has_more = read_keys(tied, depth)
        order = np.argsort(keys)
        positions = np.arange(len(tied))
        if depth:
            order = order[np.sort(ranks[tied[order]] << 32 | positions) & 0xFFFFFFFF]
        tied, keys = tied[order], keys[order]
        prev_ranks = ranks[tied]
        is_group_start = np.append(True, prev_ranks[1:] != prev_ranks[:-1])
        is_subgroup_start = is_group_start | np.append(True, keys[1:] != keys[:-1])
        ranks[tied] = (
            prev_ranks
            + np.maximum.accumulate(positions * is_subgroup_start)
            - np.maximum.accumulate(positions * is_group_start)
        )
        tied = tied[
            has_more[order]
            & ~(is_subgroup_start & np.append(is_subgroup_start[1:], True))
        ]
        depth = depth + 1
    return ranks
