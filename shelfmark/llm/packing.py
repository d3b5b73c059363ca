"""Tokenize documents and pack them into training sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from shelfmark.llm.arrays import (
    iter_group_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches_by_bytes,
)
from shelfmark.llm.bin_completion import solve_bin_packing
from shelfmark.llm.corpus import doc_id, save, text_or_empty
from shelfmark.llm.pretokens import PreTokenizer, load_tokenizer
from shelfmark.session import MAX_TASKS

SLICE_BYTES = 4 << 20
PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, position long"
)
PLACEMENT_COLUMNS = ["sequence_id", "offset", "room"]


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian uint32 token ids) and ``position``, a unique id that is consecutive within each input
    partition. Does not shuffle.

    A null or empty text yields one piece containing only ``end_id``. Each row is a separate document, even if
    its id is null or duplicated. Texts are never truncated, other columns are ignored, and empty input returns
    no pieces.
    """
    # Workers reuse a broadcast value across tasks, so the token id cache carries over too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (load_tokenizer(tokenizer_path), {})
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer, token_cache = tokenizer_broadcast.value
        encoder, n_emitted = PreTokenizer(tokenizer), 0
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"], token_cache)
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                n_tokens[doc_indices] - piece_indices * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(lengths)),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(doc_indices), buffers
                    ).cast(pa.binary()),
                    "position": (batch["partition"][0].as_py() << 33)
                    + n_emitted
                    + np.arange(len(doc_indices)),
                }
            )
            n_emitted += len(doc_indices)

    return docs.select(
        doc_id(), text_or_empty(), spark_partition_id().alias("partition")
    ).mapInArrow(tokenize_partition, PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    keep_order: bool = False,
    group_size: int = 8192,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, using as few sequences as the search can find.

    ``pieces`` needs the ``length`` and ``position`` columns from ``tokenize_and_split``. Other columns are passed
    through, so drop ``ids`` first if only the packing plan is needed. Any existing ``sequence_id`` or ``offset``
    is overwritten. The input is materialized so that retried tasks see the same pieces. The rows of each
    sequence are returned in order.

    Pieces are partitioned into groups of about ``group_size``, and each group is packed by bin completion with a
    budget of ``steps_per_piece`` search steps per piece. If the budget runs out, the best packing so far is used,
    so every piece is always assigned. Groups are uniform samples of all pieces, regardless of id or source, and
    partially filled sequences are then repacked across groups. With ``keep_order``, groups are instead
    contiguous ranges that are packed independently, which preserves any data mixture encoded in the input
    order and avoids a shuffle.

    Pieces of equal length are assigned in ``position`` order. A length that is null or outside 1 to
    ``capacity`` raises an error. Empty input returns an empty result.
    """
    pieces = save(pieces.drop("sequence_id", "offset"), "pieces")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_group_batches(batches, "group"):
            lengths = group["length"].to_pylist()
            positions = group["position"].to_pylist()
            sequence_ids, offsets = _place(
                lengths,
                positions,
                capacity,
                steps_per_piece * max(len(group), group_size),
            )
            # Keep the existing assignment unless the new packing uses fewer sequences.
            if "offset" in group.column_names and np.sum(
                group["offset"].to_numpy() == 0
            ) <= np.sum(offsets == 0):
                sequence_ids = group["sequence_id"].to_numpy()
                offsets = group["offset"].to_numpy()
            _, sequence_indices = np.unique(sequence_ids, return_inverse=True)
            free_space = (
                capacity
                - np.bincount(sequence_indices, lengths).astype(np.int64)[
                    sequence_indices
                ]
            )
            placements = pa.record_batch(
                [group["piece"], sequence_ids, offsets, free_space],
                ["piece", *PLACEMENT_COLUMNS],
            )
            yield from map(
                placements.take,
                np.array_split(
                    np.lexsort((offsets, sequence_ids)), len(group) // 1024 + 1
                ),
            )

    def pack_groups(grouped_pieces: DataFrame) -> DataFrame:
        schema = StructType(
            [
                grouped_pieces.schema["piece"],
                *(StructField(name, LongType()) for name in PLACEMENT_COLUMNS),
            ]
        )
        return grouped_pieces.sortWithinPartitions("group", "position").mapInArrow(
            pack_partition, schema
        )

    if keep_order:
        packed = pack_groups(_group_by_position(pieces, group_size))
    else:
        packed = _repack_partial_sequences(
            pack_groups(_group_randomly(pieces, group_size)),
            pack_groups,
            capacity,
            group_size,
        )
    return packed.select("piece.*", "sequence_id", "offset").drop("position")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and the pieces' ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _repack_partial_sequences(
    packed: DataFrame,
    pack_groups: Callable[[DataFrame], DataFrame],
    capacity: int,
    group_size: int,
) -> DataFrame:
    """Repack partial sequences while their free space totals at least ``capacity`` and each pass at least halves it.

    Whole sequences are grouped in order of free space (``room``), so the emptiest ones are repacked together.
    """
    prev_total_free = inf
    while True:
        packed = save(packed, "packed")
        partially_filled = packed.filter("room > 0")
        counts = partially_filled.groupBy("room").agg(
            count("*"), count_if(col("offset") == 0)
        )
        counts = sorted(counts.collect(), reverse=True)
        total_free = sum(
            free_space * n_sequences for free_space, _, n_sequences in counts
        )
        if not capacity <= total_free <= prev_total_free / 2:
            return packed
        free_space_values, n_pieces, _ = zip(*counts)
        *range_starts, total_pieces = accumulate(n_pieces, initial=0)
        piece_ranges = packed.sparkSession.createDataFrame(
            pa.table(
                {"room": free_space_values, "first": range_starts, "n_pieces": n_pieces}
            )
        )
        group_id = (
            (col("first") + pmod(xxhash64("sequence_id"), "n_pieces")) / group_size
        ).cast("int")
        grouped_pieces = partially_filled.join(broadcast(piece_ranges), "room").select(
            group_id.alias("group"),
            "piece.position",
            "piece.length",
            "piece",
            "sequence_id",
            "offset",
        )
        repacked = pack_groups(
            grouped_pieces.repartitionById(
                min(ceil(total_pieces / group_size), MAX_TASKS), col("group")
            )
        )
        packed = packed.filter("room = 0").union(repacked)
        prev_total_free = total_free


def _group_by_position(pieces: DataFrame, group_size: int) -> DataFrame:
    return _assign_groups(pieces, col("position") - col("position") % group_size)


def _group_randomly(pieces: DataFrame, group_size: int) -> DataFrame:
    n_groups = max(1, ceil(pieces.count() / group_size))
    grouped_pieces = _assign_groups(
        pieces, pmod(xxhash64("position"), lit(n_groups)).cast("int")
    )
    return grouped_pieces.repartitionById(min(n_groups, MAX_TASKS), col("group"))


def _assign_groups(pieces: DataFrame, group_id: Column) -> DataFrame:
    return pieces.select(
        group_id.alias("group"), "position", "length", struct("*").alias("piece")
    )


def _place(
    lengths: list[int], positions: list[int], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id and offset. A sequence's id is the position of its first piece."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens.")
    rows_by_length = defaultdict(list)
    for row in reversed(range(len(lengths))):
        rows_by_length[lengths[row]].append(row)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for sizes in solve_bin_packing(lengths, capacity, max_steps):
        sequence_id = positions[rows_by_length[sizes[0]][-1]]
        offset = 0
        for size in sizes:
            row = rows_by_length[size].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += size
    return sequence_ids, offsets
