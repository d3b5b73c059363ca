"""Helpers for vectorized text processing on Arrow batches, using flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded term sequences: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_idx = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(ids, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment; empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def expand_terms(
    terms: TokenizedTexts, values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace term ``t`` with ``values[offsets[t]:offsets[t + 1]]``; return the flat values and per-text offsets."""
    lengths = np.diff(offsets)[terms.ids]
    return (
        values[concat_ranges(offsets[terms.ids], lengths)],
        lengths_to_offsets(lengths)[terms.offsets],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most ``n_bytes`` of ``text`` plus one extra row."""
    for batch in filter(len, batches):
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        bounds = [
            0,
            *(np.flatnonzero(np.diff(byte_offsets // n_bytes)) + 1),
            len(batch),
        ]
        for start, end in pairwise(bounds):
            yield batch.slice(start, end - start)


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the numeric sort key, combining small groups into about ``n_rows`` rows."""
    for batch in _align_batches_to_groups(batches, key):
        keys = batch[key].to_numpy()
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        for start, end in pairwise(
            [*group_starts[np.diff(group_starts // n_rows, prepend=-1) > 0], len(keys)]
        ):
            yield batch.slice(start, end - start)
