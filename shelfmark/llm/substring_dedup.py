"""Remove long substrings that occur more than once in the corpus, using sharded suffix arrays.

A window is the first ``length`` bytes of a suffix, and equal windows must be co-located in one suffix array.
A window's anchor (its minimizer) is the smallest hash of its n-grams of a third of that length, so equal windows
share an anchor and adjacent windows usually do. The job runs in four steps:

1. Split texts into fragments (runs of windows that share an anchor) and count the anchors. A window whose
   anchor occurs only once can't be a duplicate, which prunes most of a corpus without shuffling text.
2. Fetch the bytes of each distinct remaining fragment once, and shard them by anchor.
3. Each shard is now highly repetitive text. Sort its suffixes using prefix-free parsing: a window
   is a duplicate if an adjacent suffix in sorted order starts with it.
4. Join the results back to the documents and remove the duplicate spans.

A shard with too many distinct fragments is split again using longer anchors, which equal windows still share.
This repeats until every shard is within the limit or the anchor covers the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    size,
    struct,
)

from shelfmark.llm.arrays import (
    iter_group_batches,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_batches_by_bytes,
)
from shelfmark.llm.corpus import (
    ROW_KEY,
    doc_id,
    repartition_and_sort,
    row_key_columns,
    save,
    text_or_empty,
)
from shelfmark.llm.prefix_free import RollingHash, suffix_array
from shelfmark.session import (
    NARROW_ROW_BYTES,
    broadcast_within_limit,
    checkpoint_with_metrics,
    prepare_join_lookup,
)

SLICE_BYTES = 2 << 20
SPLIT_SLICE_BYTES = 256 << 10
WINDOWS_PER_SLICE = 1 << 15
MAX_FRAGMENT_WINDOWS = 256

# Small shards are batched into one suffix array of roughly this many fragments.
FRAGMENTS_PER_ARRAY = 256

FRAGMENTS_SCHEMA = "doc long, variant long, start int, n_windows int, anchor long, digest long, periodic boolean"
FETCHED_SCHEMA = (
    "shard long, copied boolean, doc long, variant long, start int, text binary"
)
RUNS_SCHEMA = "doc long, variant long, start int, n_windows int"
DEDUPED_TEXT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
)


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, max_per_anchor: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    Texts are treated as UTF-8 bytes. A byte is removed if it is in a substring of ``length`` bytes that also occurs
    elsewhere in the input, including overlapping matches in the same document. All occurrences are removed, and
    substrings never cross document boundaries. ``spans`` are the maximal removed ranges, as ``start`` and exclusive
    ``end``. A span boundary may split a multi-byte character, so decode ``kept`` leniently.

    ``max_per_anchor`` limits the distinct fragments that one suffix array must hold and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Every row is a separate
    document, even with a null or duplicate id, so identical rows count as duplicates. Empty input gives an empty
    result. Long texts are searched without truncation, and other columns are ignored.
    """
    if length < 1:
        raise ValueError("A repeated string must have at least one byte.")
    texts = docs.select(
        doc_id(), *row_key_columns(), text_or_empty().cast("binary").alias("text")
    )
    candidates = find_candidate_fragments(texts, length)
    unique_runs = find_unique_runs(
        shard_fragments(texts, candidates, length, max_per_anchor), length
    )
    runs = (
        candidates.select(unique_runs.columns)
        .withColumn("lone", lit(False))
        .union(unique_runs.withColumn("lone", lit(True)))
    )
    runs_by_row = runs.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "n_windows", "lone")).alias("marks")
    )
    return texts.join(runs_by_row, ROW_KEY, "left").mapInArrow(
        partial(_cut, length), DEDUPED_TEXT_SCHEMA
    )


def find_candidate_fragments(texts: DataFrame, length: int) -> DataFrame:
    """Return fragments that may contain a duplicate window. ``texts`` needs ``ROW_KEY`` and a binary ``text``."""
    fragments = save(
        texts.select(*ROW_KEY, "text").mapInArrow(
            partial(_extract_fragments, length), FRAGMENTS_SCHEMA
        ),
        "fragments",
    )
    anchor_counts = fragments.groupBy("anchor").agg(
        F.sum(col("periodic").cast("int") + 1).alias("n")
    )
    repeated_anchors = save(anchor_counts.filter("n > 1").select("anchor"), "anchors")
    return save(fragments.drop("periodic").join(repeated_anchors, "anchor"), "suspects")


def shard_fragments(
    texts: DataFrame, candidates: DataFrame, length: int, max_per_anchor: int
) -> DataFrame:
    """Fetch the bytes of the distinct candidates into size-bounded shards that co-locate equal windows.

    A ``copied`` fragment represents several identical fragments, so all of its windows are duplicates.
    """
    first_location = F.min(struct(*ROW_KEY, "start", "n_windows")).alias("at")
    deduped = candidates.groupBy("anchor", "digest").agg(
        first_location, (count("*") > 1).alias("copied")
    )
    within_limit, oversized = _split_by_shard_size(
        deduped.select(col("anchor").alias("shard"), "copied", "at.*"), max_per_anchor
    )
    fetch_bytes = partial(_fetch_fragment_bytes, length)
    gram_length = _initial_gram_length(length)
    # Use the same left join as the final join with the results, so both reuse one shuffle of the texts.
    shards = [
        texts.join(_collect_fragments_by_row(within_limit), ROW_KEY, "left").mapInArrow(
            fetch_bytes, FETCHED_SCHEMA
        )
    ]
    if oversized is not None:
        fragment_lookup = prepare_join_lookup(
            _collect_fragments_by_row(oversized), size("wanted") * NARROW_ROW_BYTES
        )
        oversized = texts.join(fragment_lookup, ROW_KEY)
        if gram_length == length:
            oversized = oversized.mapInArrow(fetch_bytes, FETCHED_SCHEMA)
    while oversized is not None and gram_length < length:
        # The first pass splits a fragment in two, the next splits each part in four, and so on.
        gram_length = length - (length - gram_length) // 2 ** len(shards)
        within_limit, oversized = _split_by_shard_size(
            _reanchor_fragments(oversized, length, gram_length), max_per_anchor
        )
        shards.append(within_limit)
    # Any shard still oversized has one distinct window, in runs of at most MAX_FRAGMENT_WINDOWS different lengths.
    return reduce(
        DataFrame.unionByName, shards if oversized is None else [*shards, oversized]
    )


def find_unique_runs(shards: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows that match no adjacent suffix in their shard's suffix array."""
    return repartition_and_sort(shards, "shard").mapInArrow(
        partial(_search_shards, length), RUNS_SCHEMA
    )


def _initial_gram_length(length: int) -> int:
    return (length + 2) // 3


def _split_by_shard_size(
    fragments: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split fragments into those in shards of at most ``limit`` rows and those in larger shards (``None`` if empty)."""
    fragments = save(fragments, "shards")
    oversized = (
        fragments.groupBy("shard").count().filter(col("count") > limit).select("shard")
    )
    oversized, metrics = checkpoint_with_metrics(oversized, n=count("*"))
    if not metrics["n"]:
        return fragments, None
    oversized = broadcast_within_limit(oversized, metrics["n"] * NARROW_ROW_BYTES)
    return fragments.join(oversized, "shard", "left_anti"), fragments.join(
        oversized, "shard", "left_semi"
    )


def _collect_fragments_by_row(fragments: DataFrame) -> DataFrame:
    fragment_list = collect_list(struct("shard", "copied", "start", "n_windows"))
    return fragments.groupBy(*ROW_KEY).agg(fragment_list.alias("wanted"))


def _reanchor_fragments(
    fragments: DataFrame, length: int, gram_length: int
) -> DataFrame:
    """Split fragments by anchors of ``gram_length`` bytes and deduplicate. Locations only matter for unique parts.

    If the input still has a ``wanted`` column, the bytes are fetched in the same ``mapInArrow`` call, because each
    additional Python operator in a task needs its own worker process.
    """
    read_fragments = (
        partial(_fetch_fragment_bytes, length)
        if "wanted" in fragments.columns
        else iter
    )
    parts = fragments.mapInArrow(
        lambda batches: _split_fragments(length, gram_length, read_fragments(batches)),
        FETCHED_SCHEMA,
    )
    is_duplicate = (bool_or("copied") | (count("*") > 1)).alias("copied")
    return parts.groupBy("shard", "text").agg(
        is_duplicate, *(F.min(name).alias(name) for name in (*ROW_KEY, "start"))
    )


def _extract_fragments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text's windows into fragments. A ``periodic`` fragment repeats its anchor, so it may match itself."""
    gram_length = _initial_gram_length(length)
    hasher = RollingHash(gram_length)
    for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        if len(data) < length:
            continue
        run_starts, anchors, recurrences = _find_anchor_runs(
            data, length, gram_length, hasher
        )
        stops = np.maximum(offsets[:-1], offsets[1:] - length + 1)
        boundaries = np.unique(np.concatenate([run_starts, offsets, stops]))
        rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        n_parts = np.where(
            boundaries[:-1] < stops[rows],
            -(-np.diff(boundaries) // MAX_FRAGMENT_WINDOWS),
            0,
        )
        rows = np.repeat(rows, n_parts)
        starts = np.repeat(
            boundaries[:-1], n_parts
        ) + MAX_FRAGMENT_WINDOWS * concat_ranges(0, n_parts)
        ends = np.minimum(
            starts + MAX_FRAGMENT_WINDOWS, np.repeat(boundaries[1:], n_parts)
        )
        digests = map(
            xxhash.xxh3_64_digest, _iter_memoryviews(data, starts, ends + length - 1)
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "variant": batch["variant"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "n_windows": (ends - starts).astype(np.int32),
                "anchor": anchors[
                    np.searchsorted(run_starts, starts, side="right") - 1
                ].view(np.int64),
                "digest": np.frombuffer(b"".join(digests), np.int64),
                "periodic": np.searchsorted(recurrences, starts, side="right")
                < np.searchsorted(recurrences, ends),
            }
        )


def _find_anchor_runs(
    data: np.ndarray, length: int, gram_length: int, hasher: RollingHash
) -> tuple[np.ndarray, ...]:
    """Return the start and anchor of each run, and the windows where the current anchor recurs as the last n-gram.

    If two windows in a run are equal, the anchor's last occurrence in the second extends past the first,
    so there must be a recurrence between them.
    """
    run_starts = []
    anchors = []
    recurrences = []
    n_grams = length - gram_length + 1
    for slice_start in range(0, len(data) - length + 1, WINDOWS_PER_SLICE):
        first_window = max(0, slice_start - 1)
        min_hashes = hashes = hasher(
            data[first_window : slice_start + WINDOWS_PER_SLICE + length - 1]
        )
        n_covered = 1
        while n_covered < n_grams:
            step = min(n_covered, n_grams - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        is_unchanged = min_hashes[1:] == min_hashes[:-1]
        change_indices = np.flatnonzero(np.append(slice_start == 0, ~is_unchanged))
        run_starts.append(first_window + change_indices)
        anchors.append(min_hashes[change_indices])
        recurrences.append(
            first_window
            + 1
            + np.flatnonzero(is_unchanged & (hashes[n_grams:] == min_hashes[1:]))
        )
    return (
        np.concatenate(run_starts),
        np.concatenate(anchors),
        np.concatenate(recurrences),
    )


def _fetch_fragment_bytes(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row with the bytes of each fragment in ``wanted``, skipping consecutive rows with the same key."""
    last_key = None
    for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
        keys = [last_key, *zip(*batch.select(ROW_KEY).to_pydict().values())]
        batch = batch.filter([key != prev_key for prev_key, key in pairwise(keys)])
        last_key = keys[-1]
        data, offsets = flatten_bytes(batch["text"])
        rows = batch["wanted"].value_parent_indices().to_numpy()
        fragments = batch["wanted"].flatten()
        shard, is_duplicate, start, n_windows = fragments.flatten()
        starts = offsets[rows] + start.to_numpy()
        texts = pa.array(
            _iter_memoryviews(data, starts, starts + n_windows.to_numpy() + length - 1),
            pa.binary(),
        )
        yield pa.record_batch(
            [
                shard,
                is_duplicate,
                batch["doc"].take(rows),
                batch["variant"].take(rows),
                start,
                texts,
            ],
            ["shard", "copied", *ROW_KEY, "start", "text"],
        )


def _split_fragments(
    length: int, gram_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split fetched fragments into runs of windows that share an anchor of ``gram_length`` bytes.

    The longer anchors are aligned to the initial anchor, with a stride chosen so that exactly one fits in a window.
    Equal windows have their initial anchor at the same offset, so they also share the longer anchor.
    """
    initial_gram_length = _initial_gram_length(length)
    stride = length - gram_length + 1
    initial_hasher = RollingHash(initial_gram_length)
    extended_hasher = RollingHash(gram_length)
    for batch in slice_batches_by_bytes(batches, SPLIT_SLICE_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        n_grams = np.diff(offsets) - initial_gram_length + 1
        n_windows = np.diff(offsets) - length + 1
        gram_starts = concat_ranges(offsets[:-1], n_grams)
        window_starts = concat_ranges(offsets[:-1], n_windows)
        hashes = initial_hasher(data)[gram_starts]
        anchor_starts = gram_starts[
            hashes
            == np.repeat(
                np.minimum.reduceat(hashes, lengths_to_offsets(n_grams)[:-1]), n_grams
            )
        ]
        anchors = extended_hasher(data)[
            window_starts
            + (
                anchor_starts[np.searchsorted(anchor_starts, window_starts)]
                - window_starts
            )
            % stride
        ]

        rows = offsets_to_segment_ids(lengths_to_offsets(n_windows))
        boundaries = np.flatnonzero(
            np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]))
        )
        starts, rows = window_starts[boundaries], rows[boundaries]
        ends = starts + np.diff(boundaries, append=len(window_starts)) + length - 1
        yield pa.record_batch(
            {
                "shard": anchors[boundaries].view(np.int64),
                **{name: batch[name].take(rows) for name in ("copied", *ROW_KEY)},
                "start": (
                    batch["start"].to_numpy()[rows] + starts - offsets[rows]
                ).astype(np.int32),
                "text": pa.array(_iter_memoryviews(data, starts, ends), pa.binary()),
            }
        )


def _search_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the runs of windows that occur exactly once."""
    for batch in iter_group_batches(batches, "shard", FRAGMENTS_PER_ARRAY):
        data, offsets = flatten_bytes(batch["text"])
        fragment_ids = offsets_to_segment_ids(offsets)
        suffix_order = suffix_array(data, offsets, length)
        is_group_start = np.append(
            True, ~_windows_equal(data, suffix_order[:-1], suffix_order[1:], length)
        )
        is_unique = np.zeros(len(data), bool)
        is_unique[
            suffix_order[is_group_start & np.append(is_group_start[1:], True)]
        ] = True
        unique_starts = np.flatnonzero(
            is_unique & ~batch["copied"].to_numpy(zero_copy_only=False)[fragment_ids]
        )

        boundaries = np.flatnonzero(
            np.diff(unique_starts + fragment_ids[unique_starts], prepend=-2) != 1
        )
        rows = fragment_ids[unique_starts[boundaries]]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "variant": batch["variant"].take(rows),
                "start": (
                    batch["start"].to_numpy()[rows]
                    + unique_starts[boundaries]
                    - offsets[rows]
                ).astype(np.int32),
                "n_windows": np.diff(boundaries, append=len(unique_starts)).astype(
                    np.int32
                ),
            }
        )


def _iter_memoryviews(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[memoryview]:
    view = memoryview(data)
    return (view[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def _windows_equal(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    """Compare the windows at each pair of offsets, last byte first since sorted neighbours usually differ there."""
    windows = sliding_window_view(data, length)
    is_equal = data[left + length - 1] == data[right + length - 1]
    candidate_pairs = np.flatnonzero(is_equal)
    for chunk_start in range(0, len(candidate_pairs), 2048):
        pairs = candidate_pairs[chunk_start : chunk_start + 2048]
        is_equal[pairs] = (windows[left[pairs]] == windows[right[pairs]]).all(axis=1)
    return is_equal


def _cut(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the candidate fragments' windows from each text, excluding windows found to be unique."""
    for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        # Leave a gap of one position between texts so that runs never merge across documents.
        padded_offsets = offsets + np.arange(len(offsets))
        start, n_windows, _ = batch["marks"].flatten().flatten()
        starts = (
            padded_offsets[batch["marks"].value_parent_indices().to_numpy()]
            + start.to_numpy()
        )
        # Candidates are disjoint and contain the unique runs, so boundaries with an odd count delimit the duplicate runs.
        boundaries, counts = np.unique(
            np.append(starts, starts + n_windows.to_numpy()), return_counts=True
        )
        starts, ends = boundaries[counts % 2 == 1].reshape(-1, 2).T
        ends = ends + length - 1
        merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, merge_indices + 1)
        ends = np.delete(ends, merge_indices)

        span_offsets = np.searchsorted(starts, padded_offsets)
        rows = offsets_to_segment_ids(span_offsets)
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[rows], ends - padded_offsets[rows]],
            ["start", "end"],
        )
        run_lengths = np.diff(
            np.column_stack([starts - rows, ends - rows]).ravel(),
            prepend=0,
            append=len(data),
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        kept_offsets = offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
        buffers = [
            None,
            pa.py_buffer(kept_offsets.astype(np.int32)),
            pa.py_buffer(kept_bytes),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
            }
        )
